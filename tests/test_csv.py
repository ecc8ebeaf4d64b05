import re
from datetime import datetime
from random import Random

import pytest

from tallyhouse.contracts import MOVEMENT_V1
from tallyhouse.plans.assign_ids import store_with_ids
from tallyhouse.plans.bulk_load import bulk_load
from tallyhouse.plans.convert import ParquetCopy
from tallyhouse.queries import audits, jobs
from tallyhouse.sources.csv_files import (
    csv_writer,
    read_records,
    read_written,
    scan_feed,
)
from tallyhouse.sources.csv_splits import UnclosedQuoteError
from tallyhouse.sources.csv_text import parse_records
from tests import by_hand
from tests.awkward import csv_text
from tests.support import (
    assert_same_rows,
    create_df,
    physical_plan,
    read_rows,
    session_settings,
    collect_sorted_tuples,
    write_file,
)

UUID_V4 = "^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$"


def random_cell(rng):
    """Generate a random cell value that exercises CSV special characters."""
    return "".join(
        rng.choices([*'a ,"\n\r\\#\t\0é📦', "\r\n"], k=rng.choice([0, 0, 1, 2, 6]))
    )


@pytest.fixture
def feed_files(awkward_dir, tmp_path):
    """Write the edge-case CSV files to the ``feed`` directory and return their contents by file name."""
    texts = {
        f"{row['file_id']}.csv": row["csv_text"]
        for row in read_rows(awkward_dir, "csv_files")
    }
    texts["in parts.csv/part 0.csv"] = "sku\nSKU-00001"
    for name, text in texts.items():
        write_file(tmp_path / "feed", name, text, modified=1_000)
    write_file(tmp_path / "feed", "notes.txt", "sku\nnot a feed")
    return texts


def make_split_config(split_bytes, batch_lines=10_000):
    return {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.maxPartitionNum": "8",
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_lines),
    }


@pytest.mark.parametrize(
    ("split_bytes", "batch_lines"), [(10**6, 10_000), (200, 1), (150, 4), (7, 10_000)]
)
def test_records_are_independent_of_split_and_batch_size(
    spark, tmp_path, split_bytes, batch_lines
):
    rng, expected = Random(1), []
    for file_id in range(40):
        records = [
            [random_cell(rng) for _ in range(rng.randint(1, 4))]
            for _ in range(rng.randint(1, 25))
        ]
        name = f"[{file_id}] é+%41.csv"
        write_file(tmp_path, name, csv_text(rng, records))
        expected += [
            (name, record_no, records[0], cells)
            for record_no, cells in enumerate(records)
        ][1:]

    with session_settings(spark, make_split_config(split_bytes, batch_lines)):
        records_df = read_records(spark, [str(tmp_path)], {})
        actual = [
            (row.file.rpartition("/")[2], row.record_no, row.header, row.cells)
            for row in records_df.collect()
        ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("split_bytes", [10**6, 5])
def test_file_reader_matches_text_parser_on_trailing_cr_and_malformed_quotes(
    spark, tmp_path, split_bytes
):
    rng = Random(3)
    texts = [
        "a,b\n1,x\r",
        "a,b\n1,x\r\n",
        "\ufeffa,b\n1,x\r",
        'a,b\n1,"x',
        'a,b\n1,"x\n',
        "\n" * 20 + "a\n\r",
    ]
    # Fuzz with random input to cover malformed quoting.
    texts += [
        "".join(rng.choices('ab,""\n\n\r', k=rng.randrange(40))) for _ in range(60)
    ]
    for file_id, text in enumerate(texts):
        write_file(tmp_path, str(file_id), text)
    expected = parse_records(
        create_df(spark, "number int, text string", enumerate(texts)),
        "text",
        {},
        first_record=0,
    )
    with session_settings(spark, make_split_config(split_bytes)):
        rows = read_records(spark, [str(tmp_path)], {}, first_record=0).collect()
    actual = [(int(row.file.rpartition("/")[2]), *row[1:]) for row in rows]
    assert_same_rows(actual, expected)
    assert (0, ["a", "b"], 1, ["1", "x\r"]) in actual


def test_single_line_records_avoid_shuffle_and_unclosed_quote_raises(spark, tmp_path):
    write_file(tmp_path, "good.csv", "a,b\n" + '1,"x,y"\n' * 5_000)
    write_file(tmp_path, "bad.csv", 'a,b\n1,"x\n' + "2,y\n" * 5_000)
    with session_settings(spark, make_split_config(4_000)):
        records_df = read_records(
            spark, [str(tmp_path / "good.csv")], {}, max_record_bytes=1_000
        )
        assert not re.search("Exchange|parquet", physical_plan(records_df))
        assert collect_sorted_tuples(records_df.select("record_no")) == [
            (record_no,) for record_no in range(1, 5_001)
        ]
        for limit in (1_000, 10_000):
            with pytest.raises(UnclosedQuoteError, match="bad.csv"):
                read_records(spark, [str(tmp_path)], {}, max_record_bytes=limit)


def test_long_quoted_cell_is_not_truncated(spark):
    texts_df = create_df(
        spark, "text string", [('a,b\n"' + 'x""\n,' * 200_000 + '",end',)]
    )
    assert parse_records(texts_df, "text", {}).first().cells == [
        'x"\n,' * 200_000,
        "end",
    ]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rng = Random(2)
    values = [
        (random_cell(rng), datetime(2024, 3, 31, 2, 30, 0, n), random_cell(rng))
        for n in range(400)
    ]
    df = create_df(spark, "a string, at timestamp_ntz, b string", values)
    csv_writer(df).save(str(tmp_path / "out"))
    assert_same_rows(read_written(spark, str(tmp_path / "out"), df.schema), values)


def test_columns_are_resolved_from_each_file_header(spark, tmp_path, feed_files):
    columns = ["sku", "label", "movement_id", "reason", "supplier_id"]
    expected = [
        (name, *cells)
        for name, text in feed_files.items()
        for cells in by_hand.select_cells(text, columns)
    ]
    assert_same_rows(scan_feed(spark, str(tmp_path / "feed"), columns), expected)


def test_header_drift(spark, awkward_dir, sample_dir):
    for data_dir in (awkward_dir, sample_dir):
        csv_files = read_rows(data_dir, "csv_files")
        expected = [
            (
                row["file_id"],
                *by_hand.expected_header_drift(row["feed"], row["csv_text"]),
            )
            for row in csv_files
        ]
        assert_same_rows(audits.header_drift(spark, data_dir), expected)


def test_ids_are_generated_only_when_id_column_is_missing(spark, awkward_dir):
    expected = [
        (
            row["file_id"],
            *cells,
            "movement_id" not in by_hand.parse_csv(row["csv_text"])[0],
        )
        for row in read_rows(awkward_dir, "csv_files")
        if row["feed"] == "movements"
        for cells in by_hand.select_cells(
            row["csv_text"], ["sku", "quantity", "occurred_at", "movement_id"]
        )
    ]
    df = jobs.default_movement_id(spark, awkward_dir)
    assert_same_rows(df.drop("movement_id"), expected)
    assert df.filter(
        "NOT defaulted AND movement_id IS DISTINCT FROM given_id"
    ).isEmpty()
    generated_ids_df = (
        df.filter(df.defaulted & df.movement_id.rlike(UUID_V4))
        .select("movement_id")
        .distinct()
    )
    assert generated_ids_df.count() == sum(row[-1] for row in expected) > 0


def test_stored_ids_are_stable_across_reruns(spark, tmp_path):
    texts_df = create_df(
        spark, "name string, text string", [("a", "sku\nSKU-00001\nSKU-00001")]
    )
    first_run_ids = collect_sorted_tuples(
        store_with_ids(texts_df, "name", "text", str(tmp_path))
        .read()
        .select("movement_id")
    )
    assert (
        collect_sorted_tuples(
            store_with_ids(texts_df, "name", "text", str(tmp_path))
            .read()
            .select("movement_id")
        )
        == first_run_ids
    )
    assert len(set(first_run_ids)) == 2


def test_conversion_skips_unchanged_files_and_replaces_modified_files(
    spark, tmp_path, feed_files
):
    feed_dir = tmp_path / "feed"
    parquet_copy = ParquetCopy(spark, str(tmp_path / "copy"), MOVEMENT_V1)
    assert parquet_copy.refresh(str(feed_dir)) == len(feed_files)
    assert parquet_copy.refresh(str(feed_dir)) == 0

    changed_files = {
        "0.csv": "site,occurred_at\nnorth,2024-01-02",
        "1.csv": "",
        "new.csv": "occurred_at\nsoon",
    }
    for name, text in changed_files.items():
        write_file(feed_dir, name, text, modified=2_000)
    assert parquet_copy.refresh(str(feed_dir)) == 3
    expected = [
        (name, *by_hand.time_coverage(text, "occurred_at"))
        for name, text in (feed_files | changed_files).items()
    ]
    assert_same_rows(parquet_copy.time_coverage("occurred_at"), expected)
    parquet_df = spark.read.parquet(*parquet_copy.folders(), mergeSchema=True)
    assert collect_sorted_tuples(
        parquet_df.filter("file_name = '0.csv'").select("site")
    ) == [("north",)]
    assert parquet_df.count() == sum(row[1] for row in expected)


def test_bulk_load_is_atomic_per_file_and_overwrites_table(spark, tmp_path, feed_files):
    header = ",".join(MOVEMENT_V1.names)
    line = ',NA,odd,MOVE,0,"",2024-01-01'
    lenient_csv = f"{header}\n{line}"
    extra_files = {
        "lenient.csv": lenient_csv,
        "twice.csv": f"{lenient_csv}\n{line}",
        "wide.csv": f"{lenient_csv},",
    }
    for name, text in extra_files.items():
        write_file(tmp_path / "feed", name, text)
    expected = {
        name: by_hand.expected_bulk_load_rows(text)
        for name, text in (feed_files | extra_files).items()
    }

    for _ in range(2):
        result = bulk_load(spark, str(tmp_path / "feed"), str(tmp_path / "table"))
    assert_same_rows(
        result.rows.read(),
        [(name, *row) for name, rows in expected.items() for row in rows or []],
    )
    rejection_reasons = {
        row.file_name: row.fault for row in result.refused.read().collect()
    }
    assert set(rejection_reasons) == {
        name for name, rows in expected.items() if rows is None
    }
    assert [rejection_reasons.get(name) for name in extra_files] == [
        None,
        "movement_id:repeated",
        "cell_count",
    ]
