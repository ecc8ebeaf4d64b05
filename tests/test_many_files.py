"""Tests that scanning many small delivery files launches few Spark tasks."""

from uuid import uuid4

from tallyhouse.contracts import MOVEMENT_V1
from tallyhouse.sources.csv_files import read_lines
from tallyhouse.sources.inbox import Inbox
from tests.support import session_settings, collect_sorted_tuples, write_file


def test_small_files_are_listed_opened_and_read_in_few_tasks(spark, tmp_path):
    sc = spark.sparkContext
    job_group = uuid4().hex
    inbox = Inbox(spark, str(tmp_path))
    names = [f"{i:05d}.csv" for i in range(20 * sc.defaultParallelism)]
    for name in names:
        write_file(tmp_path, name, f"reason\n{name}")

    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "8m"}):
            df = inbox.read(
                inbox.listed(inbox.openable_rows(inbox.listing())), MOVEMENT_V1
            )
            assert collect_sorted_tuples(df.select("delivery", "reason")) == [
                (name, name) for name in names
            ]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

    tracker = sc.statusTracker()
    jobs = [
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(job_group)
    ]
    stages = filter(
        None,
        [tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds],
    )
    assert max(stage.numTasks for stage in stages) <= len(names) // 4


def test_large_file_has_one_partition_per_split(spark, tmp_path):
    write_file(tmp_path, "large.csv", "some,cells\n" * 10_000)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert read_lines(spark, [str(tmp_path)]).rdd.getNumPartitions() == 110
