from pathlib import Path
from random import Random

import numpy as np

import corpus_pipeline
from tallyhouse.llm.byte_pairs import BytePairCodec
from tallyhouse.scratch import scratch_folder, scratch_scope
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    random_words,
)
from tests.support import create_df


def write_inputs(spark, data_dir, documents, benchmark_items):
    create_df(spark, f"{DOCUMENTS_SCHEMA}, kept string", documents).write.parquet(
        str(data_dir / "documents.parquet")
    )
    create_df(spark, "item_id bigint, text string", benchmark_items).write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return str(data_dir)


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    rng = Random(15)
    clean, prefix, suffix, long_text = [
        random_words(rng, length) for length in (200, 100, 100, 20_000)
    ]
    duplicate_passage = random_words(rng, 60)
    question = random_words(rng, 20)
    other_question = random_words(rng, 20)
    cases = [
        (clean, clean),
        (clean, None),
        (clean[:-1] + ["changed"], None),
        (["spam"] * 100, None),
        (prefix + duplicate_passage, prefix),
        (duplicate_passage + suffix, suffix),
        (duplicate_passage, None),
        (random_words(rng, 50) + question, None),
        (long_text + other_question, long_text),
    ]
    rows = [
        (doc_id, " ".join(words), None, "web")
        for doc_id, (words, _) in enumerate(cases)
    ]
    rows += [
        rows[0],
        *[(100 + index, text) for index, text in enumerate(EDGE_CASE_TEXTS)],
    ]
    data_dir = write_inputs(
        spark, tmp_path, rows, [(1, " ".join(question)), (2, " ".join(other_question))]
    )

    codec = BytePairCodec()
    result = collect_sorted_by_id(corpus_pipeline.run(spark, data_dir))
    decoded = [
        (row.doc_id, codec.decode(np.array(row.token_ids)).decode().split())
        for row in result
    ]
    assert decoded == [
        (doc_id, words) for doc_id, (_, words) in enumerate(cases) if words
    ]
    assert all(row.round_trip for row in result)


def test_each_stage_handles_edge_case_rows(spark, tmp_path):
    data_dir = write_inputs(spark, tmp_path, [], [(None, None)])
    docs = create_df(
        spark,
        f"{DOCUMENTS_SCHEMA}, kept string",
        [(None, None), *enumerate(EDGE_CASE_TEXTS)],
    )
    results = [stage(spark, docs, data_dir) for _, stage in corpus_pipeline.STAGES]
    assert [len(result.collect()) for result in results] == [0, *[docs.count()] * 4]
    assert all(result.dtypes == docs.drop("kept").dtypes for result in results[:-1])


def test_checkpoint_dir_retains_only_stage_outputs(spark, tmp_path):
    data_dir = write_inputs(
        spark, tmp_path, [(1, " ".join(random_words(Random(16), 50)))], []
    )
    with scratch_scope(spark):
        assert [
            row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()
        ] == [1]
        remaining_outputs = [
            path.name.split("-")[0]
            for path in Path(scratch_folder(spark, "any")).parent.iterdir()
        ]
    assert sorted(remaining_outputs) == sorted(
        name for name, _ in corpus_pipeline.STAGES
    )


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [], [])).collect()
        == []
    )
