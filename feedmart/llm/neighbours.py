"""Approximate nearest neighbour search by inner product, using a kd-tree of low-dimensional stable projections.

The top levels of the tree are fitted on a bounded sample and partition the rows into cells. Oversized cells, such
as those with many identical vectors, are split into shards, and each task builds the rest of the tree for its
shard. A query first searches one shard of its home cell. The resulting score bound determines which other cells
to probe, using the chi-square test in `projected_search`.

Pruning effectiveness depends on the data. For clustered vectors, most cells are skipped. For uniformly
distributed high-dimensional vectors, nearly all are probed and the cost approaches a blocked brute-force search.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.llm.frames import stored, uniform
from feedmart.llm.kd_tree import KdTree, build_kd_tree, compute_tree_depth
from feedmart.llm.projected_search import NO_ID, BlockSearch, Projection
from feedmart.operators.sizing import repartition_without_coalescing

_SAMPLES_PER_CELL = 16
_ROUTING_BATCH_SIZE = 512
_TASK_KEYS = ["cell", "shard", "block"]


@dataclass(frozen=True)
class VectorIndex:
    """A sharded vector index. `rows` holds (vec_id, vector, cell) and `cells` holds the shard count per tree leaf.

    There are fewer cells than sampled rows, so the tree and per-cell tables are small enough to broadcast.
    """

    projection: Projection
    tree: KdTree
    rows: DataFrame
    cells: DataFrame
    block_rows: int


def build_index(
    embeddings: DataFrame,
    dimensions: int = 8,
    confidence: float = 0.95,
    block_rows: int = 4_096,
    sample_rows: int = 100_000,
    seed: int = 0,
) -> VectorIndex:
    """Index all valid (vec_id, embedding) rows, fitting the tree on at most `sample_rows` of them.

    A search finds each true neighbour with probability at least `confidence`. Rows are excluded if the id is null,
    or if the vector is null, empty, zero or contains a null or non-finite component. Shorter vectors are
    zero-padded. Other columns are ignored.
    """
    valid_embeddings = _filter_valid_embeddings(embeddings)
    count, width, radius = valid_embeddings.agg(
        F.count("*"), F.max(F.size("vector")), F.max(_l2_norm())
    ).first()
    projection = Projection(width or 1, radius or 1.0, dimensions, confidence, seed)

    def project_vectors(vectors: pa.Array) -> pa.Array:
        return pa.array(
            list(projection.of_vectors(_matrix(vectors, projection.width))),
            pa.list_(pa.float64()),
        )

    sample_key = uniform(F.lit(seed), "vec_id")
    sampled = valid_embeddings.filter(sample_key * count < sample_rows).select(
        "vec_id", F.arrow_udf(project_vectors, "array<double>")("vector")
    )
    sample = _matrix(
        sampled.orderBy(sample_key).limit(sample_rows).toArrow()[1].combine_chunks(),
        dimensions,
    )
    tree, _ = build_kd_tree(
        sample,
        min(
            compute_tree_depth(count, block_rows),
            compute_tree_depth(len(sample), _SAMPLES_PER_CELL),
        ),
    )

    def assign_cells(vectors: pa.Array) -> pa.Array:
        return pa.array(
            tree.leaves_of(projection.of_vectors(_matrix(vectors, projection.width)))
        )

    rows = stored(
        valid_embeddings.withColumn(
            "cell", F.arrow_udf(assign_cells, "bigint")("vector")
        )
    )
    cells = stored(
        rows.groupBy("cell").agg(F.ceil(F.count("*") / block_rows).alias("shards"))
    )
    return VectorIndex(projection, tree, rows, cells, block_rows)


def find_nearest_neighbours(
    index: VectorIndex, queries: DataFrame, k: int
) -> DataFrame:
    """Return the approximate top k neighbours of each valid (vec_id, embedding) query.

    The result has columns query_id, rank (1-based), vec_id and score. The score is the double-precision inner
    product of the original vectors, with ties broken by the smaller id. A query never matches its own id, and
    returns all other rows if there are fewer than k. Duplicate rows count once.
    """
    projection, tree = index.projection, index.tree
    route_udf = F.arrow_udf(
        lambda vectors, min_scores: _find_candidate_cells(
            projection, tree, vectors, min_scores
        ),
        "array<bigint>",
    )
    valid_queries = (
        _filter_valid_embeddings(queries)
        .withColumnRenamed("vec_id", "query_id")
        .distinct()
    )
    valid_queries = stored(
        valid_queries.withColumn("home", route_udf("vector", F.lit(np.inf))[0])
    )
    home_shard = F.pmod(F.xxhash64("query_id"), "shards")

    home_probes = valid_queries.withColumns(
        {"cell": F.col("home"), "floor": F.lit(-np.inf)}
    ).join(F.broadcast(index.cells), "cell")
    home_hits = stored(
        _search_shards(index, home_probes.withColumn("shard", home_shard), k)
    )

    min_scores = home_hits.groupBy("query_id").agg(
        F.when(F.count("*") == k, F.min("score")).alias("floor")
    )
    bounded_queries = valid_queries.join(min_scores, "query_id", "left").fillna(
        {"floor": -np.inf}
    )
    routed_queries = stored(
        bounded_queries.withColumn("cells", route_udf("vector", "floor"))
    )
    probes = routed_queries.withColumn("cell", F.explode("cells")).join(
        F.broadcast(index.cells), "cell"
    )
    probes = probes.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    )
    remaining_hits = _search_shards(
        index,
        probes.filter(
            (F.col("cell") != F.col("home")) | (F.col("shard") != home_shard)
        ),
        k,
    )

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        home_hits.union(remaining_hits)
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
    )


def _search_shards(index: VectorIndex, probes: DataFrame, k: int) -> DataFrame:
    """Search each shard for the queries routed to it. Hot shards are replicated, once per block of queries."""
    num_blocks = F.ceil(
        F.count("*") / F.count_distinct("shard") / index.block_rows
    ).alias("blocks")
    blocks_per_cell = F.broadcast(probes.groupBy("cell", "shards").agg(num_blocks))
    query_rows = probes.join(blocks_per_cell, ["cell", "shards"]).withColumn(
        "block", F.pmod(F.hash("query_id"), "blocks")
    )
    index_rows = index.rows.join(blocks_per_cell, "cell").withColumn(
        "shard", F.pmod(F.xxhash64("vec_id"), "shards")
    )
    index_rows = index_rows.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    cogroup_inputs = query_rows.select(
        *_TASK_KEYS, "query_id", "vector", "floor"
    ), index_rows.select(*_TASK_KEYS, "vec_id", "vector")
    left, right = (
        repartition_without_coalescing(df, *_TASK_KEYS).groupBy(*_TASK_KEYS)
        for df in cogroup_inputs
    )
    projection = index.projection

    def search_shard(queries: pa.Table, shard: pa.Table) -> pa.Table:
        query_ids = queries["query_id"].to_numpy()
        min_scores = queries["floor"].to_numpy()
        searcher = BlockSearch(
            projection,
            query_ids,
            _matrix(queries["vector"], projection.width),
            min_scores,
            k,
        )
        if len(queries) and len(shard):
            ids, first_indices = np.unique(
                shard["vec_id"].to_numpy(), return_index=True
            )
            searcher.search(
                ids, _matrix(shard["vector"], projection.width)[first_indices]
            )
        is_hit = searcher.ids != NO_ID
        hits = [
            np.repeat(query_ids, is_hit.sum(1)),
            searcher.ids[is_hit],
            searcher.scores[is_hit],
        ]
        return pa.table(hits, ["query_id", "vec_id", "score"])

    return left.cogroup(right).applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, score double"
    )


def _find_candidate_cells(
    projection: Projection, tree: KdTree, vectors: pa.Array, min_scores: pa.Array
) -> pa.Array:
    """Return the cells that may beat each query's minimum score. A minimum of +inf selects only its home cell."""
    cells = []
    for start in range(0, len(vectors), _ROUTING_BATCH_SIZE):
        queries = _matrix(vectors.slice(start, _ROUTING_BATCH_SIZE), projection.width)
        max_sq_distances = projection.reach(
            np.linalg.norm(queries, axis=1),
            min_scores.slice(start, _ROUTING_BATCH_SIZE).to_numpy(),
        )
        cells += map(
            np.flatnonzero,
            ~(
                tree.squared_distances(projection.of_queries(queries))
                > max_sq_distances[:, None]
            ),
        )
    return pa.array(cells, pa.list_(pa.int64()))


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    rows = embeddings.select(
        F.col("vec_id").cast("bigint"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    # A null component makes the norm null, and Spark orders NaN above infinity, so both are filtered out.
    return rows.filter(F.col("vec_id").isNotNull() & (F.log(_l2_norm()) < np.inf))


def _l2_norm() -> Column:
    return F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x))


def _matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded or truncated to `width`."""
    sizes = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(width, sizes.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :width]
