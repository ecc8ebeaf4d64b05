"""Find co-occurring item pairs without enumerating every pair in the largest groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tallyhouse.functions.measures import ceil_fraction_of
from tallyhouse.operators.joins import join_lookup, materialize_for_size_estimate
from tallyhouse.scratch import materialize
from tallyhouse.session import shuffle_partitions

TILE_ROWS = 512
# Each group excluded from an item's prefix costs one lookup per candidate pair; the rest use the tiled join.
MAX_EXCLUDED_GROUPS = 32


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Equi-join ``left`` (keys and ``a``) with ``right`` (keys and ``b``), splitting skewed keys into tiles.

    The skew is in the join's output, which adaptive query execution cannot detect. Each tile holds about
    ``tile_rows`` rows of ``right``, and a key's tiles are distributed across tasks.
    """
    tile_counts = materialize_for_size_estimate(
        right.groupBy(*keys)
        .agg(ceil(count("*") / tile_rows).alias("tiles"))
        .filter("tiles > 1")
    )
    num_tiles = coalesce("tiles", lit(1))
    join_keys = [*keys, "a_tile", "b_tile"]

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return (
            join_lookup(df, tile_counts, keys, spread=side)
            .withColumn(f"{side}_tile", pmod(xxhash64(side), num_tiles))
            .withColumn(f"{other_side}_tile", explode(sequence(lit(0), num_tiles - 1)))
            .select(*join_keys, side)
            .repartition(shuffle_partitions(df.sparkSession), *join_keys)
        )

    return (
        assign_tiles(left, "a", "b")
        .join(assign_tiles(right, "b", "a").hint("merge"), join_keys)
        .select(*keys, "a", "b")
    )


def frequent_pairs(
    memberships: DataFrame, min_support: int, min_share: float = 0
) -> DataFrame:
    """Return the exact pairs ``(item_a < item_b, shared)`` that co-occur in at least ``min_support`` groups.

    ``memberships`` holds distinct ``(group, item)`` rows and is read several times. Set ``min_share`` if only
    pairs sharing that fraction of each item's groups are needed; other pairs may then be omitted.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). Each item's prefix excludes its
    ``min_support - 1`` largest groups. A qualifying pair must still share a group in both prefixes,
    so a large group generates no candidates among the items that exclude it. The excluded groups are then
    checked for the candidate pairs only.
    """
    group_sizes = materialize_for_size_estimate(
        memberships.groupBy("group").count().filter(col("count") > 1)
    )
    ranked = materialize(
        join_lookup(
            memberships, group_sizes, ["group"], spread="item", how="inner"
        ).select("group", "item", struct("count", "group").alias("rank"))
    )
    excluded = materialize(_select_excluded_groups(ranked, min_support, min_share))
    prefixes = join_lookup(
        ranked, excluded.select("item", "cut"), ["item"], spread="group"
    )
    prefixes = materialize(
        prefixes.filter(col("cut").isNull() | (col("rank") < col("cut"))).drop("rank")
    )

    # ``a`` is the item with the lower cutoff, so a shared group is either in both prefixes or excluded by ``a``.
    sides = [
        prefixes.select("group", struct("cut", "item").alias(side)) for side in "ab"
    ]
    candidates = materialize(
        tiled_join(*sides, ["group"])
        .filter(col("a") < col("b"))
        .groupBy(col("a.item").alias("a"), col("b.item").alias("b"))
        .agg(count("*").alias("shared"))
    )
    probes = join_lookup(
        candidates,
        excluded.select(col("item").alias("a"), "groups"),
        ["a"],
        spread="b",
        how="inner",
    )
    probes = probes.select("a", "b", explode("groups").alias("group"))
    matched_probes = probes.join(
        memberships.withColumnRenamed("item", "b"), ["group", "b"], "left_semi"
    )
    return (
        candidates.unionByName(matched_probes.select("a", "b", lit(1).alias("shared")))
        .groupBy(least("a", "b").alias("item_a"), greatest("a", "b").alias("item_b"))
        .agg(F.sum("shared").alias("shared"))
        .filter(col("shared") >= min_support)
    )


def _select_excluded_groups(
    ranked: DataFrame, min_support: int, min_share: float
) -> DataFrame:
    """Return each item's largest ``groups``, too few to qualify a pair alone, and their minimum rank as ``cut``."""
    position = col("place")
    row_number = F.row_number().over(Window.partitionBy("item").orderBy(desc("rank")))
    top_groups = ranked.withColumn("place", row_number)
    if min_share:
        required_support = ranked.groupBy("item").agg(
            ceil_fraction_of(count("*"), min_share).alias("needed")
        )
        is_large_and_excludable = (col("rank.count") > TILE_ROWS) & (
            position < col("needed")
        )
        top_groups = top_groups.filter(
            position < min_support + MAX_EXCLUDED_GROUPS
        ).join(required_support, "item")
        top_groups = top_groups.filter(
            (position < min_support) | is_large_and_excludable
        )
    else:
        top_groups = top_groups.filter(position < min_support)
    return top_groups.groupBy("item").agg(
        F.min("rank").alias("cut"), collect_list("group").alias("groups")
    )
