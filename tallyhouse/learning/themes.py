"""Cluster free-text movement reasons into themes, to explain stock gains and losses.

Most reasons are boilerplate phrases with a number or a remark added. After stripping numbers and IDs, each
word is mapped to the most frequent phrase containing it. Each phrase is then linked to the candidate with the
highest word overlap, and the root phrases become the theme names. This keeps the clustering in Spark and
avoids an all-pairs comparison.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    lower,
    min_by,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    when,
)

from tallyhouse.functions.measures import is_issue, quantity, safe_ratio, sum_if
from tallyhouse.operators.graph import find_roots
from tallyhouse.operators.joins import join_lookup
from tallyhouse.scratch import materialize

NO_REASON, OTHER = "(no reason)", "(other)"

# Minimum fraction of a parent phrase's words that a phrase must contain to be linked to it.
MIN_OVERLAP = 0.6


def reason_themes(movements: DataFrame, max_themes: int | None = None) -> DataFrame:
    """Aggregate stock gains and losses by theme. Each movement belongs to exactly one theme.

    ``shrinkage_qty`` is outflow other than goods issues, such as breakage and stock count discrepancies,
    and ``shrinkage_share`` is the theme's share of total shrinkage. With ``max_themes``, only that many top
    themes by movement share plus shrinkage share are kept; the rest are grouped under ``OTHER``.
    """
    metrics = {
        "movement_count": count("*"),
        "gain_qty": sum_if(quantity() > 0, quantity()),
        "loss_qty": sum_if(quantity() < 0, quantity()),
        "net_qty": F.sum("quantity"),
        "shrinkage_qty": sum_if((quantity() < 0) & ~is_issue(), -quantity()),
    }
    phrases = materialize(
        movements.groupBy(_normalize_reason(col("reason")).alias("phrasing")).agg(
            *[expr.alias(metric) for metric, expr in metrics.items()]
        )
    )
    roots = find_roots(_link_to_parent_phrases(phrases)).select(
        col("node").alias("phrasing"), "root"
    )
    theme_name = when(col("phrasing") == "", NO_REASON).otherwise(
        coalesce("root", "phrasing")
    )
    sum_exprs = [F.sum(metric).alias(metric) for metric in ("phrasings", *metrics)]
    phrases_with_roots = phrases.join(roots, "phrasing", "left").withColumn(
        "phrasings", lit(1)
    )
    themes = materialize(
        phrases_with_roots.groupBy(theme_name.alias("theme")).agg(*sum_exprs)
    )

    def share_of_total(metric: str) -> Column:
        return safe_ratio(col(metric), phrases.agg(F.sum(metric)).scalar())

    if max_themes is not None:
        weighted = themes.withColumn(
            "weight", share_of_total("movement_count") + share_of_total("shrinkage_qty")
        )
        top_themes = (
            weighted.filter(col("theme") != NO_REASON)
            .orderBy(desc("weight"), "theme")
            .take(max_themes)
        )
        is_retained = col("theme").isin(NO_REASON, *[row.theme for row in top_themes])
        themes = themes.groupBy(
            when(is_retained, col("theme")).otherwise(OTHER).alias("theme")
        ).agg(*sum_exprs)
    themes = themes.withColumn("shrinkage_share", share_of_total("shrinkage_qty"))
    return themes.orderBy(desc("shrinkage_qty"), desc("movement_count"), "theme")


def _normalize_reason(reason: Column) -> Column:
    """Lowercase the reason, drop tokens containing digits and deduplicate its words. Empty if no words remain."""
    without_codes = regexp_replace(lower(reason), r"(?<!\S)[^\s0-9]*+[0-9]\S*+", "")
    return concat_ws(
        " ", array_distinct(regexp_extract_all(without_codes, lit(r"[\p{L}\p{M}]+"), 0))
    )


def _link_to_parent_phrases(phrases: DataFrame) -> DataFrame:
    """Build ``(node, parent)`` edges to more frequent phrases (shorter ones on ties) that meet ``MIN_OVERLAP``."""
    words = split("phrasing", " ")
    rank = struct(
        (-col("movement_count")).alias("rarity"),
        size(words).alias("length"),
        "phrasing",
    )
    phrase_words = phrases.filter("phrasing != ''").select(
        "phrasing", rank.alias("rank"), explode(words).alias("word")
    )
    top_phrase_by_word = materialize(
        phrase_words.groupBy("word").agg(F.min("rank").alias("relative"))
    )
    candidate_words = split("relative.phrasing", " ")
    overlap = size(array_intersect(candidate_words, words)) / size(candidate_words)
    return materialize(
        join_lookup(
            phrase_words, top_phrase_by_word, ["word"], spread="phrasing", how="inner"
        )
        .filter((col("relative") < col("rank")) & (overlap >= MIN_OVERLAP))
        .groupBy(col("phrasing").alias("node"))
        .agg(min_by("relative.phrasing", struct(-overlap, "relative")).alias("parent"))
    )
