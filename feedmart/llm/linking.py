"""Near-duplicate clustering from LSH-banded sketches, without materializing all pairs in a group.

Documents with the same digest are collapsed into one node. Nodes that share a band and pass a cheap signature
check form *candidate clusters*. Matches within a cluster are verified exactly on the full texts, so a text is
shuffled for its single cluster rather than for each of its bands.

Both stages use the same algorithm to link the members of a group. Tasks process blocks of bounded size, skip
members that are already connected, and emit at most one edge per member. A group of similar members therefore
takes one linear pass, regardless of size. Members outside the largest component are then compared with all other
members, block by block, so no match is missed. Only this second pass scales with the product of the two counts.
A *tile* is the unit of comparison: a pair of blocks, or one block paired with itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.llm.frames import stored, uniform, text_or_empty
from feedmart.operators.components import find_connected_components
from feedmart.operators.sizing import (
    broadcast_if_small,
    build_lookup_table,
    repartition_without_coalescing,
)

# Takes a block's payloads and returns a predicate that compares one payload with an array of others, by index.
Matcher = Callable[[Sequence[bytes]], Callable[[int, np.ndarray], np.ndarray]]

MAX_BLOCK_MEMBERS = 512
# Longer texts count as multiple members when sizing blocks.
_BYTES_PER_MEMBER = 8_192
# Approximate number of members replicated to every block of a group to connect the per-block results.
_NUM_ANCHORS = 8
_TILE_KEYS = ["group", "low", "high"]
_EDGE_SCHEMA = pa.schema({"group": pa.int64(), "node": pa.int64(), "other": pa.int64()})


def cluster_near_duplicates(
    docs: DataFrame,
    sketches: DataFrame,
    screen: Matcher,
    confirm: Matcher,
    block_members: int = MAX_BLOCK_MEMBERS,
    bytes_per_member: int = _BYTES_PER_MEMBER,
) -> DataFrame:
    """Add `component_id` (the cluster's minimum doc_id) and `kept` to the materialized sketches of `docs`.

    `sketches` has columns doc_id, n_bytes, `digest` (equal for equivalent texts, null for texts that cannot
    match), `signature` and `bands`. `screen` compares signatures and `confirm` compares UTF-8 texts.
    """
    valid_sketches = sketches.filter(
        F.col("digest").isNotNull() & F.col("doc_id").isNotNull()
    )
    sketch_aggs = (F.first(name).alias(name) for name in ("signature", "bands"))
    weight = F.floor(F.max("n_bytes") / bytes_per_member) + 1
    nodes = stored(
        valid_sketches.groupBy("digest").agg(
            F.min("doc_id").alias("node"), weight.alias("weight"), *sketch_aggs
        )
    )

    signatures = nodes.select("node", F.col("signature").alias("payload"))
    candidates = _find_components(
        stored(_build_lsh_buckets(nodes)), signatures, screen, block_members
    )
    cluster_members = candidates.select(
        F.col("component").alias("group"), F.explode(F.array("node", "component"))
    )
    clusters = stored(
        cluster_members.toDF("group", "node")
        .distinct()
        .join(nodes.select("node", "weight"), "node")
    )

    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("node"),
        text_or_empty().cast("binary").alias("payload"),
    )
    texts = stored(
        texts.join(
            broadcast_if_small(clusters.select("node")), "node", "semi"
        ).distinct()
    )
    confirmed = _find_components(clusters, texts, confirm, block_members)

    components = nodes.join(confirmed, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("least")
    )
    clustered = sketches.join(components, "digest", "left").withColumn(
        "component_id", F.coalesce("least", "doc_id")
    )
    return clustered.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    ).drop("least")


def deduplicate_by_cluster(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the rows of `docs` marked as `kept` in `clusters`, deduplicated on (doc_id, text).

    Rows with a null id cannot be identified in a cluster, so one is retained per distinct text.
    """
    id_stats = clusters.groupBy("doc_id").agg(
        F.count("*").alias("rows"), F.bool_or("kept").alias("kept")
    )
    duplicate_ids = stored(id_stats.filter(~F.col("kept") | (F.col("rows") > 1)))

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        id_lookup = broadcast_if_small(ids.select("doc_id")).alias("listed")
        return docs.alias("doc").join(
            id_lookup, F.col("doc.doc_id").eqNullSafe(F.col("listed.doc_id")), how
        )

    retained_ids = duplicate_ids.filter(F.col("kept") | F.col("doc_id").isNull())
    return filter_by_ids(duplicate_ids, "anti").unionByName(
        filter_by_ids(retained_ids, "semi").dropDuplicates(["doc_id", "text"])
    )


def _build_lsh_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of LSH buckets with at least two nodes. Buckets with identical members form one group."""
    node_bands = nodes.select("node", F.explode("bands").alias("band"))
    group_id = F.bit_xor(F.xxhash64("node")).alias("group")
    buckets = build_lookup_table(
        node_bands, ["band"], F.count("*").alias("members"), group_id
    )
    members = node_bands.join(
        buckets.filter(F.col("members") > 1).hint("shuffle_hash"), "band"
    )
    return members.select("group", "node", F.lit(1).alias("weight")).distinct()


def _find_components(
    members: DataFrame, payloads: DataFrame, matcher: Matcher, block_members: int
) -> DataFrame:
    """Find connected components of within-group matches, given (group, node, weight) and (node, payload) rows."""

    def count_blocks(weight: Column) -> Column:
        return F.ceil(weight / block_members).cast("int")

    def find_edges(tiles: DataFrame) -> DataFrame:
        sorted_tiles = repartition_without_coalescing(
            tiles.join(payloads, "node"), *_TILE_KEYS
        ).sortWithinPartitions(*_TILE_KEYS, "later", "node")
        rows = sorted_tiles.select(*_TILE_KEYS, "later", "node", "part", "payload")
        return stored(
            rows.mapInArrow(
                partial(_link_tiles, matcher), "group bigint, node bigint, other bigint"
            )
        )

    group_sizes = build_lookup_table(
        members,
        ["group"],
        F.count("*").alias("members"),
        count_blocks(F.sum("weight")).alias("blocks"),
    )
    sized_members = members.join(group_sizes, "group")
    edges = find_edges(_assign_intra_block_tiles(sized_members))

    if not group_sizes.filter(F.col("blocks") > 1).isEmpty():
        roots = edges.groupBy("group", "node").agg(F.min("other").alias("root"))
        multi_block_members = sized_members.filter(F.col("blocks") > 1).join(
            roots, ["group", "node"], "left"
        )
        multi_block_members = stored(
            multi_block_members.select(
                "group", "node", "weight", F.coalesce("root", "node").alias("part")
            )
        )
        component_weights = multi_block_members.groupBy("group", "part").agg(
            F.sum("weight").alias("weight")
        )
        block_layout = build_lookup_table(
            component_weights,
            ["group"],
            F.max(F.struct("weight", "part"))["part"].alias("core"),
            count_blocks(F.max("weight")).alias("core_blocks"),
            count_blocks(F.sum("weight") - F.max("weight")).alias("rest_blocks"),
        )
        edges = edges.union(
            find_edges(
                _assign_cross_block_tiles(
                    multi_block_members.join(
                        block_layout.filter(F.col("rest_blocks") > 0), "group"
                    )
                )
            )
        )
    return find_connected_components(edges)


def _assign_intra_block_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each group into blocks. Anchors sort first in every block, so they become component roots."""
    is_anchor = uniform("group", "node") * F.col("members") < _NUM_ANCHORS
    block_ids = F.when(is_anchor, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
        F.array(_assign_block("blocks"))
    )
    assigned = members.withColumn("low", F.explode(block_ids))
    return assigned.withColumns(
        {"high": F.col("low"), "later": ~is_anchor, "part": F.col("node")}
    )


def _assign_cross_block_tiles(members: DataFrame) -> DataFrame:
    """Pair each block outside the largest component (the core) with every block, skipping core-to-core pairs."""
    in_core = F.col("part") == F.col("core")
    non_core_blocks = F.col("rest_blocks")
    block_id = F.when(
        in_core, non_core_blocks + _assign_block("core_blocks")
    ).otherwise(_assign_block("rest_blocks"))
    num_partners = non_core_blocks + F.when(in_core, 0).otherwise(F.col("core_blocks"))
    paired = members.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), num_partners - 1))
    )
    partner_id = F.col("partner")
    return paired.withColumns(
        {
            "low": F.least(block_id, partner_id),
            "high": F.greatest(block_id, partner_id),
            "later": block_id > partner_id,
        }
    )


def _assign_block(num_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(num_blocks_col)).cast("int")


def _link_tiles(
    matcher: Matcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*(c.to_numpy(zero_copy_only=False).tolist() for c in batch))
    )
    edges = []
    for (group, low, high), tile in groupby(rows, lambda row: row[:3]):
        later_flags, nodes, component_ids, payloads = list(zip(*tile))[3:]
        roots = _merge_components(
            component_ids,
            0 if low == high else later_flags.count(False),
            matcher(payloads),
        )
        edges += [
            (group, node, component_ids[root])
            for node, component_id, root in zip(nodes, component_ids, roots)
            if component_ids[root] != component_id
        ]
        if len(edges) > 10_000:
            yield _to_edge_batch(edges)
            edges = []
    yield _to_edge_batch(edges)


def _merge_components(
    component_ids: Sequence[int],
    split_idx: int,
    matches: Callable[[int, np.ndarray], np.ndarray],
) -> list[int]:
    """Merge matching components and return, for each member, the index of the first member of its component.

    Members before `split_idx` are compared with those at or after it. If it is 0, all pairs are compared.
    """
    root_by_component = {}
    roots = np.array(
        [
            root_by_component.setdefault(component_id, idx)
            for idx, component_id in enumerate(component_ids)
        ]
    )
    for idx in range(split_idx or len(component_ids) - 1):
        start = split_idx or idx + 1
        candidates = start + np.flatnonzero(roots[start:] != roots[idx])
        if len(candidates) and len(matched := candidates[matches(idx, candidates)]):
            merge_mask = np.zeros(len(component_ids), bool)
            merge_mask[roots[matched]] = merge_mask[roots[idx]] = True
            roots[merge_mask[roots]] = merge_mask.argmax()
    return roots.tolist()


def _to_edge_batch(edges: list[tuple[int, int, int]]) -> pa.RecordBatch:
    return pa.record_batch(
        list(np.array(edges, np.int64).reshape(-1, 3).T), _EDGE_SCHEMA
    )
