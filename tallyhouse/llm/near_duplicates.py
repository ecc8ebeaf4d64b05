"""Near-duplicate clustering using SetSketch LSH bands, a likelihood-based estimate and exact Jaccard verification.

1. Documents with identical shingle sets are deduplicated into a single node.
2. The minimum node ID in each LSH bucket is its leader, and buckets with the same leader form a *candidate group*.
   Any two nodes that share a band share a group, and a node belongs to at most one group per band.
3. Groups are split into blocks of bounded size. Each task compares one block plus its leader, and emits only a
   spanning edge per node. This resolves all but very large groups, and those too if their members are highly similar.
4. In a large group that still spans several components, an exact bound prunes members with too many shingles unique
   to their component. The remaining members outside the largest component are compared with every block of the
   group, in tiles (pairs of blocks).

Candidate pairs are never materialized and bucket sizes are not capped.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    RangeHasher,
    lengths_to_offsets,
    mix64,
    parent_row_indices,
    concat_ranges,
    row_sums,
    run_start_mask,
    to_list_array,
)
from tallyhouse.llm.blocks import map_blocks, with_block_results
from tallyhouse.llm.frames import repartition_result, stored
from tallyhouse.llm.screening import bloom_might_contain, bloom_prefilter
from tallyhouse.llm.set_sketch import SetSketch
from tallyhouse.llm.words import UNCASED_WHITESPACE_TOKENIZER, TokenizedBlock
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.joins import join_lookup

FINGERPRINT_COLUMNS = ["set_low", "set_high"]

# Per-node overhead added to the text size, so that a block is bounded in member count as well as in bytes.
NODE_BYTES = 4096

# Maximum number of salts when joining a bucket to its leader, one for each bit of a bigint.
BUCKET_SALTS = 64

# A pair is verified on its full shingle sets unless its estimate is this many standard errors below the threshold.
ESTIMATE_MARGIN = 6


@dataclass(frozen=True)
class LshMatcher:
    """Matches texts whose sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``threshold``.

    ``miss_rate`` is the LSH false negative rate for a pair exactly at the threshold; it is lower for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-5
    sketch: SetSketch = SetSketch()

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    @property
    def ratio(self) -> Fraction:
        """The threshold as an integer ratio, so that a pair exactly at the threshold matches."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @property
    def band_width(self) -> int:
        return self.sketch.band_width(self.threshold, self.miss_rate)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct shingle hashes of each text, concatenated, and the number of hashes per text."""
        words = TokenizedBlock(texts, UNCASED_WHITESPACE_TOKENIZER)
        row_indices, starts, stops = words.shingles(self.shingle_words)
        hashes = RangeHasher(words.hashes())(starts, stops)
        for row_hashes in np.split(hashes, np.flatnonzero(run_start_mask(row_indices))):
            row_hashes.sort()
        distinct = run_start_mask(row_indices, hashes)
        return hashes[distinct], np.bincount(
            row_indices[distinct], minlength=len(texts)
        )

    def summarise(self, texts: pa.Array) -> list:
        """Return the size, 128-bit fingerprint and sketch registers of each text's shingle set."""
        hashes, sizes = self.shingle_sets(texts)
        fingerprint = [
            row_sums(values, lengths_to_offsets(sizes)).view(np.int64)
            for values in (hashes, mix64(hashes))
        ]
        return [
            sizes,
            *fingerprint,
            [row.tobytes() for row in self.sketch.registers(hashes, sizes)],
        ]

    def holders(self, texts: pa.Array, nodes: pa.Array, components: pa.Array) -> list:
        """Return each shingle in a block with its min and max component IDs and, if they are equal, its nodes."""
        hashes, sizes = self.shingle_sets(texts)
        order = np.argsort(hashes)
        row_indices = parent_row_indices(sizes)[order]
        starts = np.flatnonzero(run_start_mask(hashes[order]))
        low, high = [
            ufunc.reduceat(components.to_numpy()[row_indices], starts)
            for ufunc in (np.minimum, np.maximum)
        ]
        node_counts = np.diff(np.append(starts, len(row_indices))) * (low == high)
        node_lists = to_list_array(
            nodes.to_numpy()[row_indices[concat_ranges(starts, node_counts)]],
            lengths_to_offsets(node_counts),
        )
        return [hashes[order[starts]].view(np.int64), low, high, node_lists]

    def link(self, tile: pa.Table) -> pa.Table:
        """Merge the components of a tile's matching texts. Return an edge ``(a, b)`` for each merged into a lower ID."""
        hashes, sizes = self.shingle_sets(tile["text"].combine_chunks())
        registers = self.sketch.registers(hashes, sizes)
        offsets = lengths_to_offsets(sizes)
        width = self.band_width
        shingle_ids = np.unique(hashes, return_inverse=True)[1]
        in_row = np.zeros(len(hashes), np.int32)
        min_ratio = self.ratio
        std_error = math.sqrt(self.threshold * (1 - self.threshold) / self.sketch.size)

        initial_labels = tile["component"].to_numpy()
        labels = initial_labels.copy()
        for row in range(len(labels) - 1):
            candidates = row + 1 + np.flatnonzero(labels[row + 1 :] != labels[row])
            candidates = candidates[
                self.sketch.share_band(registers[row], registers[candidates], width)
            ]
            if not len(candidates) or not sizes[row]:
                continue
            estimates = self.sketch.similarity(
                registers[row], sizes[row], registers[candidates], sizes[candidates]
            )
            candidates = candidates[
                estimates >= self.threshold - ESTIMATE_MARGIN * std_error
            ]

            row_shingles = shingle_ids[offsets[row] : offsets[row + 1]]
            in_row[row_shingles] = 1
            intersection = row_sums(
                in_row[
                    shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
                ],
                lengths_to_offsets(sizes[candidates]),
            )
            in_row[row_shingles] = 0
            union = sizes[row] + sizes[candidates] - intersection
            matches = candidates[
                intersection.astype(np.int64) * min_ratio.denominator
                >= union * min_ratio.numerator
            ]
            if len(matches):
                labels_to_merge = labels[np.append(matches, row)]
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        changed_labels, first_indices = np.unique(
            initial_labels[labels != initial_labels], return_index=True
        )
        return pa.table(
            {"a": changed_labels, "b": labels[labels != initial_labels][first_indices]}
        )


def cluster_near_duplicates(
    docs: DataFrame, matcher: LshMatcher = LshMatcher(), block_bytes: int = 4 << 20
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Requires an integer ``doc_id`` and ``text``. Words are split on ASCII whitespace, with A-Z lowercased; a text
    shorter than a shingle counts as one shingle. ``component_id`` is the minimum ID in the connected component, and
    ``kept`` flags the document with that ID. ``block_bytes`` bounds the work per task and does not affect the result.

    A text that is null or has no words has no shingles and matches nothing. Texts are never truncated. Rows that
    share an ID are treated as one document and get the same component. A row with a null ID is kept and has a null
    component. Other columns are ignored.
    """
    texts = docs.select("text", col("doc_id").cast("bigint").alias("node"))
    schema = "n_shingles bigint, set_low bigint, set_high bigint, registers binary"
    weighted_texts = texts.withColumn(
        "weight", octet_length("text").cast("bigint") + NODE_BYTES
    )
    summaries = stored(
        with_block_results(weighted_texts, matcher.summarise, schema).drop("text")
    )
    linkable = summaries.filter(col("node").isNotNull() & (col("n_shingles") > 0))
    first_node = F.min(struct("node", "n_shingles", "weight", "registers")).alias(
        "first"
    )
    nodes = stored(
        linkable.groupBy(*FINGERPRINT_COLUMNS)
        .agg(first_node)
        .select(*FINGERPRINT_COLUMNS, "first.*")
    )
    canonical_nodes = nodes.select(*FINGERPRINT_COLUMNS, col("node").alias("b"))
    exact_edges = join_lookup(
        linkable.select(*FINGERPRINT_COLUMNS, col("node").alias("a")),
        canonical_nodes,
        FINGERPRINT_COLUMNS,
        "a",
        "inner",
    )

    groups = stored(_build_candidate_groups(nodes, matcher))
    texts = stored(
        bloom_prefilter(texts, groups, "node")
        .join(groups, "node", "left_semi")
        .distinct()
    )
    group_sizes = groups.groupBy("leader").agg(
        ceil(F.sum("weight") / block_bytes).alias("blocks")
    )
    large_groups = stored(group_sizes.filter(col("blocks") > 1))
    edges = _find_matching_edges(
        _build_leader_tiles(groups, large_groups), texts, matcher
    )
    components = stored(
        connected_components(
            edges.union(exact_edges.filter("a != b").select("a", "b"))
        ).drop("size")
    )

    if not large_groups.isEmpty():
        members = join_lookup(
            groups.filter("node != leader"),
            large_groups.select("leader"),
            ["leader"],
            "node",
            "inner",
        )
        components = _resolve_large_groups(
            _with_component(members, components),
            components,
            texts,
            matcher,
            block_bytes,
        )

    return _with_component(summaries, components).select(
        col("node").alias("doc_id"),
        "n_shingles",
        col("component").alias("component_id"),
        col("node").eqNullSafe(col("component")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, matcher: LshMatcher = LshMatcher()
) -> DataFrame:
    """Return the rows that ``cluster_near_duplicates`` keeps, with all columns, deduplicated on ID and text.

    Most retained rows with a unique ID bypass the shuffle.
    """
    status_counts = (
        cluster_near_duplicates(docs, matcher).groupBy("doc_id", "kept").count()
    )
    duplicates = stored(status_counts.filter(~col("kept") | (col("count") > 1)))
    maybe_duplicate = bloom_might_contain(
        col("doc_id").cast("bigint"), duplicates, "doc_id"
    )
    retained = docs.filter(maybe_duplicate).join(
        duplicates.filter(~col("kept")), "doc_id", "left_anti"
    )
    return docs.filter(~maybe_duplicate).unionByName(
        retained.dropDuplicates(["doc_id", "text"])
    )


def _build_candidate_groups(nodes: DataFrame, matcher: LshMatcher) -> DataFrame:
    """Return ``leader``, ``node``, ``n_shingles`` and ``weight`` for the members of buckets with multiple nodes."""
    width = matcher.band_width
    node_columns = ["node", "n_shingles", "weight"]
    band_starts = explode(
        sequence(lit(1), lit(matcher.sketch.size - width + 1), lit(width))
    ).alias("start")
    members = nodes.select(*node_columns, "registers", band_starts).select(
        xxhash64("start", substring("registers", col("start"), width)).alias("bucket"),
        pmod(F.hash("node"), lit(BUCKET_SALTS)).alias("salt"),
        *node_columns,
    )
    salt_bitmask = expr("bit_or(shiftleft(1L, salt))").alias("salts")
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.max("node").alias("last"), salt_bitmask
    )
    salts = F.filter(
        sequence(lit(0), lit(BUCKET_SALTS - 1)),
        lambda salt: bit_get("salts", salt) == 1,
    )
    shared_buckets = repartition_result(buckets.filter("leader < last").drop("last"))
    leaders = stored(
        shared_buckets.select("bucket", explode(salts).alias("salt"), "leader")
    )
    return (
        bloom_prefilter(members, leaders, "bucket")
        .join(leaders, ["bucket", "salt"])
        .select("leader", *node_columns)
        .distinct()
    )


def _build_leader_tiles(groups: DataFrame, large: DataFrame) -> DataFrame:
    n_blocks = coalesce("blocks", lit(1))
    tiles = when(
        col("node") == col("leader"), sequence(lit(0), n_blocks - 1)
    ).otherwise(array(_assign_block(n_blocks)))
    members = join_lookup(groups, large, ["leader"], spread="node")
    return members.select(
        "leader", "node", col("node").alias("component"), explode(tiles).alias("tile")
    )


def _resolve_large_groups(
    members: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    matcher: LshMatcher,
    block_bytes: int,
) -> DataFrame:
    """Return the components updated with cross-block matches in large candidate groups."""
    members = stored(members)
    group_flags = members.groupBy("leader").agg(
        (F.min("component") < F.max("component")).alias("mixed")
    )
    mixed_groups = stored(group_flags.filter("mixed").select("leader"))
    if mixed_groups.isEmpty():
        return components
    members = stored(
        _filter_linkable_members(
            join_lookup(members, mixed_groups, ["leader"], "node", "inner"),
            texts,
            matcher,
        )
    )
    edges = stored(
        _find_matching_edges(_tiles_of_strays(members, block_bytes), texts, matcher)
    )
    if edges.isEmpty():
        return components
    merged = stored(connected_components(edges).select("node", "component"))
    relabelled = join_lookup(
        components, merged.toDF("component", "merged"), ["component"], spread="node"
    )
    # Nodes that get their first edge in this pass are missing from the existing components.
    newly_linked = merged.join(components, "node", "left_anti")
    return relabelled.select(
        "node", coalesce("merged", "component").alias("component")
    ).union(newly_linked)


def _filter_linkable_members(
    members: DataFrame, texts: DataFrame, matcher: LshMatcher
) -> DataFrame:
    """Keep the members that could reach the threshold with a member of another component in their group.

    Uses an upper bound on Jaccard similarity. Private shingles (those unique to one component) cannot be in a
    cross-component intersection. The other member adds to the union at least its own private shingles, or the number
    by which its set size exceeds this member's non-private shingle count.
    """
    member_texts = texts.join(
        members.select("node", "component").distinct(), "node"
    ).select("text", "node", "component")
    shingle_index = map_blocks(
        member_texts,
        matcher.holders,
        "shingle bigint, low bigint, high bigint, nodes array<bigint>",
    )
    # A shingle has one row per block, regardless of how many texts contain it.
    by_shingle = Window.partitionBy("shingle")
    shingle_index = shingle_index.withColumn(
        "is_private", F.min("low").over(by_shingle) == F.max("high").over(by_shingle)
    )
    private = shingle_index.filter("is_private").select(explode("nodes").alias("node"))
    private = private.groupBy("node").agg(count("*").alias("private"))
    # Skip IDs with multiple texts: their counts are summed, which would invalidate the bound.
    private = private.join(
        member_texts.groupBy("node").count().filter("count = 1"), "node", "left_semi"
    )
    members = stored(members.join(private, "node", "left").fillna({"private": 0}))

    group_minimums = members.groupBy("leader").agg(
        F.min("n_shingles").alias("smallest"), F.min("private").alias("plainest")
    )
    max_intersection = col("n_shingles") - col("private")
    min_union = col("n_shingles") + greatest(
        col("smallest") - max_intersection, "plainest"
    )
    with_minimums = join_lookup(
        members, stored(group_minimums), ["leader"], spread="node", how="inner"
    )
    linkable = with_minimums.filter(
        max_intersection * matcher.ratio.denominator
        >= min_union * matcher.ratio.numerator
    )
    return linkable.select("leader", "node", "component", "weight")


def _tiles_of_strays(members: DataFrame, block_bytes: int) -> DataFrame:
    """Build tiles pairing each block of members outside a group's largest component with every block of the group."""
    component_weights = members.groupBy("leader", "component").agg(
        F.sum("weight").alias("weight")
    )
    block_counts = component_weights.groupBy("leader").agg(
        F.max(struct("weight", "component"))["component"].alias("main"),
        ceil(F.max("weight") / block_bytes).alias("main_blocks"),
        ceil((F.sum("weight") - F.max("weight")) / block_bytes).alias("stray_blocks"),
    )
    with_counts = join_lookup(
        members,
        stored(block_counts.filter("stray_blocks > 0")),
        ["leader"],
        spread="node",
        how="inner",
    )
    in_main = col("component") == col("main")
    main_blocks = col("main_blocks")
    other_blocks = col("stray_blocks")
    block = when(in_main, other_blocks + _assign_block(main_blocks)).otherwise(
        _assign_block(other_blocks)
    )
    partner = explode(
        sequence(
            lit(0),
            when(in_main, other_blocks).otherwise(other_blocks + main_blocks) - 1,
        )
    )
    paired = with_counts.select(
        "leader", "node", "component", block.alias("block"), partner.alias("partner")
    )
    return paired.withColumn(
        "tile", array(least("block", "partner"), greatest("block", "partner"))
    )


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("leader", "node"), n_blocks)


def _find_matching_edges(
    tiles: DataFrame, texts: DataFrame, matcher: LshMatcher
) -> DataFrame:
    tile_texts = tiles.join(texts, "node").select("leader", "tile", "component", "text")
    edges = tile_texts.groupBy("leader", "tile").applyInArrow(
        lambda tile: matcher.link(tile), "a bigint, b bigint"
    )
    return repartition_result(edges)


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
