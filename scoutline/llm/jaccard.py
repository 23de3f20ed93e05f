"""An exact self-join of documents on the Jaccard similarity of their word n-grams.

The join uses prefix filtering: sufficiently similar sets must share a shingle in their prefixes,
the few rarest shingles of each. Identical sets are deduplicated first. The distinct sets are
partitioned into bounded blocks that co-locate near-duplicates, and the blocks are joined on their
prefix shingles. Each pair of overlapping blocks forms a tile, which receives only the sets that
overlap the other block. Each candidate pair is filtered and verified once, in a single tile, and a
large cluster of near-duplicates is spread over many tiles instead of one skewed task.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from scoutline.llm.links import (
    SHUFFLE_CLEANUP_CONF,
    LINK_SUMMARY_SCHEMA,
    resolve_classes,
    summarize_links,
)
from scoutline.llm.prefix_filters import Tile
from scoutline.llm.shingles import build_ordered_sets, shingle_count
from scoutline.operators.lookup import join_lookup
from scoutline.session import get_shuffle_partitions, with_settings
from scoutline.sources.scratch import materialize

WIDTH = 5
THRESHOLD = 0.8

# Upper bounds on the expected number of sets and tokens per block.
BLOCK_SETS = 1000
BLOCK_TOKENS = 500_000


def jaccard_join(
    docs: DataFrame, width: int = WIDTH, threshold: float = THRESHOLD
) -> DataFrame:
    """Link documents whose ``width``-word shingle sets have a similarity of at least ``threshold``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected
    component), ``n_links`` (the number of other directly linked documents) and ``n_rows``. Only
    ``doc_id`` and ``text`` are read, and texts are never truncated. Null and empty texts have no
    links. Rows that share an id are counted in ``n_rows`` and treated as one document with the
    union of their shingles. A row with a null id has no links and a null component. Empty input
    gives empty output.
    """
    ratio = _threshold_fraction(width, threshold)

    def summarize_tile(rows: pa.Table) -> pa.Table:
        tile = Tile(rows)
        left, right, _ = tile.links(ratio)
        return summarize_links(tile.nodes, tile.copies, left, right)

    sets, distinct_sets = _build_sets_and_classes(docs, width, ratio)
    components = resolve_classes(
        distinct_sets,
        _group_by_tile(distinct_sets).applyInArrow(summarize_tile, LINK_SUMMARY_SCHEMA),
    )
    with_components = join_lookup(sets.drop("shared"), components, ["digest"])
    null_id_docs = docs.where(F.col("doc_id").isNull()).select(
        shingle_count(F.col("text"), width).alias("n_shingles"),
        F.lit(1).alias("n_rows"),
    )
    return with_components.unionByName(null_id_docs, allowMissingColumns=True).select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        "n_rows",
    )


def similar_pairs(
    docs: DataFrame, width: int = WIDTH, threshold: float = THRESHOLD
) -> tuple[DataFrame, DataFrame]:
    """List the pairs that ``jaccard_join`` links, representing identical sets by their smallest id.

    Returns the pairs (``left_id`` < ``right_id``, ``similarity``) and a mapping from ``doc_id`` to
    its representative ``class_id`` for every document that may be in a pair.
    """
    ratio = _threshold_fraction(width, threshold)

    def list_pairs(rows: pa.Table) -> pa.Table:
        tile = Tile(rows)
        x, y, overlap = tile.links(ratio)
        similarity = overlap / (tile.sizes[x] + tile.sizes[y] - overlap)
        columns = [
            tile.nodes[np.minimum(x, y)],
            tile.nodes[np.maximum(x, y)],
            similarity,
        ]
        return pa.table(columns, ["left_id", "right_id", "similarity"])

    sets, distinct_sets = _build_sets_and_classes(docs, width, ratio)
    class_ids = distinct_sets.select("digest", F.col("node").alias("class_id"))
    members = join_lookup(sets.where("n_prefix > 0"), class_ids, ["digest"]).select(
        "doc_id", "class_id"
    )
    schema = "left_id long, right_id long, similarity double"
    return _group_by_tile(distinct_sets).applyInArrow(list_pairs, schema), members


def drop_near_duplicates(
    docs: DataFrame, width: int = WIDTH, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the document with the smallest id in each connected component, with all its columns.

    If several rows share that id, one with the longest text is kept. Rows with a null id and texts
    without words are never treated as near-duplicates, and are kept.
    """
    is_canonical = F.col("doc_id") == F.col("component_id")
    duplicates = jaccard_join(docs, width, threshold).where(
        ~is_canonical | (F.col("n_rows") > 1)
    )
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.struct("*").alias("row")
    )
    flagged = join_lookup(
        rows, duplicates.select("doc_id", is_canonical.alias("leads")), ["doc_id"]
    )
    sort_key = F.struct(F.length("row.text"), F.xxhash64(F.to_json("row")))
    deduplicated = (
        flagged.where("leads")
        .groupBy("doc_id")
        .agg(F.max_by("row", sort_key).alias("row"))
    )
    return (
        flagged.where("leads IS NULL")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def _threshold_fraction(width: int, threshold: float) -> Fraction:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "The width must be positive, and the threshold above 0 and at most 1"
        )
    return Fraction(threshold).limit_denominator(1_000_000)


def _build_sets_and_classes(
    docs: DataFrame, width: int, ratio: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return every document's shingle set, and one row per distinct set that could have a match."""
    with with_settings(docs.sparkSession, SHUFFLE_CLEANUP_CONF):
        sets = materialize(build_ordered_sets(docs, width, ratio), "shingle-sets")
    distinct_sets = (
        sets.where("n_prefix > 0")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("node"),
            F.count("*").alias("copies"),
            *(
                F.first(name).alias(name)
                for name in ("n_shingles", "n_prefix", "shared")
            ),
        )
    )
    return sets, materialize(distinct_sets, "distinct-sets")


def _blocks(distinct_sets: DataFrame) -> DataFrame:
    """Return the ``block`` and shared prefix tokens of each set whose prefix overlaps another's.

    The block assignment does not affect the links found. Blocking on each set's most frequent
    prefix token co-locates near-duplicates, so few of them are replicated to multiple tiles.
    """
    prefix = F.slice("shared", 1, F.col("n_prefix").cast("int"))
    postings = distinct_sets.select(
        "node", "n_shingles", F.explode(prefix).alias("token")
    )
    # Materialize so that both join sides are plain shuffles, which lets Spark split skewed tokens.
    shared_tokens = materialize(
        postings.groupBy("token").count().where("count > 1"), "prefix-tokens"
    )
    anchored = (
        postings.join(shared_tokens, "token")
        .groupBy("node", "n_shingles")
        .agg(
            F.max(F.struct("count", "token"))["token"].alias("anchor"),
            F.collect_list("token").alias("meeting"),
        )
    )
    anchored = materialize(anchored, "anchors")

    block_fraction = F.greatest(
        F.col("n_shingles") / BLOCK_TOKENS, F.lit(1 / BLOCK_SETS)
    )
    skewed_anchors = (
        anchored.groupBy("anchor")
        .agg(F.ceil(F.sum(block_fraction)).alias("parts"))
        .where("parts > 1")
    )
    salt = F.pmod(F.xxhash64("node"), F.coalesce("parts", F.lit(1)))
    return join_lookup(anchored, skewed_anchors, ["anchor"]).select(
        "node", "meeting", F.xxhash64("anchor", salt).alias("block")
    )


def _group_by_tile(distinct_sets: DataFrame) -> GroupedData:
    """Group sets by tile. In a cross-block tile, ``guest`` flags the block with the larger id."""
    blocks = _blocks(distinct_sets)
    block_tokens = blocks.select(
        "block", F.explode("meeting").alias("token")
    ).distinct()
    block_pairs = (
        block_tokens.join(block_tokens.withColumnRenamed("block", "other"), "token")
        .where(F.col("block") != F.col("other"))
        .groupBy("block", "other")
        .agg(F.collect_list("token").alias("common"))
    )
    cross_block = blocks.join(block_pairs, "block").where(
        F.arrays_overlap("meeting", "common")
    )
    same_block = blocks.select("node", "block", F.col("block").alias("other"))
    tile_assignments = same_block.union(
        cross_block.select("node", "block", "other")
    ).select(
        "node",
        F.least("block", "other").alias("host_block"),
        F.greatest("block", "other").alias("guest_block"),
        (F.col("block") > F.col("other")).alias("guest"),
    )
    tile_keys = ["host_block", "guest_block"]
    sets = tile_assignments.join(distinct_sets.drop("digest"), "node")
    return sets.repartition(
        get_shuffle_partitions(distinct_sets.sparkSession), *tile_keys
    ).groupBy(*tile_keys)
