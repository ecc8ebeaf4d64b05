"""Deterministic stratified sampling of labelled texts, with hard size limits, for training a classifier."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, octet_length, xxhash64

from tallyhouse.llm.frames import stored
from tallyhouse.operators.joins import join_lookup

# Maximum fraction of the sample's byte limit that a single text may use.
MAX_SAMPLE_FRACTION = 1 / 16


@dataclass(frozen=True)
class SampleLimits:
    """Maximum row count and total text bytes of a training sample."""

    rows: int = 20_000
    text_bytes: int = 24 << 20


def labelled_sample(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> pa.Table:
    """Return a shuffled sample of untruncated ``text`` from ``docs`` with its ``label``, joined on ``doc_id``.

    Classes are balanced as far as their sizes allow, so rare labels stay represented. Rows with a null ``doc_id``,
    ``text`` or ``label`` are dropped, as are duplicates.
    """
    labels = labels.select("doc_id", "label").dropna()
    label_counts = stored(labels.groupBy("label").agg(count("*").alias("size")))
    # Approximate each row's rank within its label by scaling a uniform hash by the label's row count.
    approx_rank = (xxhash64("doc_id") / 2.0**64 + 0.5) * col("size")
    ranked = join_lookup(
        labels, label_counts, ["label"], spread="doc_id", how="inner"
    ).withColumn("turn", approx_rank)
    candidates = ranked.filter(col("turn") <= 2 * limits.rows).distinct()
    selected = candidates.orderBy("turn", "doc_id", "label").limit(limits.rows)

    texts = docs.select("doc_id", "text", octet_length("text").alias("bytes"))
    texts = texts.filter(col("bytes") <= limits.text_bytes * MAX_SAMPLE_FRACTION).join(
        broadcast(selected), "doc_id"
    )
    texts = stored(
        texts.distinct().withColumn("draw", xxhash64("doc_id", "text", "label"))
    )
    top_rows = (
        texts.select("turn", "draw", "bytes")
        .orderBy("turn", "draw")
        .limit(limits.rows)
        .toArrow()
    )
    sample_keys = top_rows.filter(
        np.cumsum(top_rows["bytes"].to_numpy(), dtype=np.int64) <= limits.text_bytes
    ).select(["draw"])
    sample = texts.join(
        broadcast(docs.sparkSession.createDataFrame(sample_keys, "draw bigint")),
        "draw",
        "left_semi",
    )
    return sample.toArrow().sort_by("draw").select(["text", "label"])
