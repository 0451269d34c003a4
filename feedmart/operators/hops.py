"""Minimum hop counts from each place to its nearest source, computed per system.

Space is partitioned into overlapping tiles, and each tile's places into shards of bounded size. Any two places
within one hop of each other share at least one shard pair. In each iteration, the pairs with updated places run
a local breadth-first search to completion, and each place keeps its best candidate. One iteration therefore
crosses a whole tile rather than a single hop, and the edges are never materialized.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.functions.geo import EARTH_RADIUS_M, to_cartesian
from feedmart.operators.proximity import PLACES_PER_SHARD
from feedmart.operators.sizing import repartition_without_coalescing
from feedmart.session import materialize

NODE_KEYS = ["system_id", "node"]
HOPS_PER_TILE = 32
_AXES = ["x", "y", "z"]
_TILE_KEYS = ["system_id", *(f"tile_{axis}" for axis in _AXES)]
_TASK_KEYS = [*_TILE_KEYS, "low", "high"]
_REACHED_SCHEMA = "system_id bigint, node string, hops int, source string"

# Pickle the search code by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compute_min_hops(
    places: DataFrame, radius_m: float, places_per_shard: int = PLACES_PER_SHARD
) -> DataFrame:
    """Return each reachable place's minimum `hops` from a `source`, breaking ties by the smallest source.

    A hop spans at most radius_m. `places` has system_id, node (an identifier), place and a nullable source.
    """
    chord_m = 2 * EARTH_RADIUS_M * math.sin(radius_m / (2 * EARTH_RADIUS_M))
    sharded = materialize(
        _replicate_to_shard_pairs(places, radius_m, places_per_shard), bulky=True
    )
    reached = places.dropna(subset="source").select(
        *NODE_KEYS, F.lit(0).alias("hops"), "source", F.lit(True).alias("new")
    )
    while not reached.filter("new").isEmpty():
        state = sharded.join(reached, NODE_KEYS, "left")
        active = repartition_without_coalescing(
            state.join(state.filter("new"), _TASK_KEYS, "semi"), *_TASK_KEYS
        )
        updates = active.groupBy(*_TASK_KEYS).applyInArrow(
            lambda group: _run_local_bfs(chord_m, group), _REACHED_SCHEMA
        )
        candidates = reached.withColumn("new", F.lit(False)).unionByName(
            updates.withColumn("new", F.lit(True))
        )
        best = candidates.groupBy(*NODE_KEYS).agg(
            F.min(F.struct("hops", "source", "new")).alias("best")
        )
        reached = materialize(best.select(*NODE_KEYS, "best.*"), bulky=True)
    return reached.drop("new")


def _replicate_to_shard_pairs(
    places: DataFrame, radius_m: float, places_per_shard: int
) -> DataFrame:
    """Replicate each place to every shard pair it belongs to. Adjacent tiles overlap by one hop."""
    tile_width = HOPS_PER_TILE * radius_m
    tiled = places.select(
        *NODE_KEYS,
        *(
            value.alias(axis)
            for axis, value in zip(_AXES, to_cartesian(F.col("place")))
        ),
    )
    for axis in _AXES:
        tiles = F.sequence(
            F.floor((F.col(axis) - radius_m) / tile_width),
            F.floor(F.col(axis) / tile_width),
        )
        tiled = tiled.withColumn(f"tile_{axis}", F.explode(tiles))
    shard_counts = tiled.groupBy(*_TILE_KEYS).agg(
        F.ceil(F.count("*") / places_per_shard).alias("shards")
    )
    paired = tiled.join(shard_counts, _TILE_KEYS).withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    )
    shard_id = F.pmod(F.xxhash64("node"), "shards")
    shard_pair = F.least(shard_id, "partner").alias("low"), F.greatest(
        shard_id, "partner"
    ).alias("high")
    return paired.select(*_TILE_KEYS, *shard_pair, "node", *_AXES)


def _run_local_bfs(chord_m: float, places: pa.Table) -> pa.Table:
    """Run a breadth-first search from the places already reached and return those whose (hops, source) improved."""
    points = np.column_stack([places[axis].to_numpy() for axis in _AXES])
    source_names, source_codes = np.unique(
        places["source"].fill_null("").to_numpy(), return_inverse=True
    )
    hops = places["hops"].cast(pa.float64()).fill_null(math.inf).to_numpy().copy()
    improved = np.zeros(len(hops), bool)
    level = hops.min()
    while level < math.inf:
        for node in np.flatnonzero(hops == level):
            candidates = np.flatnonzero(
                (hops > level + 1)
                | ((hops == level + 1) & (source_codes > source_codes[node]))
            )
            neighbours = candidates[
                ((points[candidates] - points[node]) ** 2).sum(1) <= chord_m**2
            ]
            hops[neighbours], source_codes[neighbours], improved[neighbours] = (
                level + 1,
                source_codes[node],
                True,
            )
        level = hops[hops > level].min(initial=math.inf)
    updates = (
        places.select(NODE_KEYS)
        .filter(improved)
        .append_column("hops", pa.array(hops[improved], pa.int32()))
    )
    return updates.append_column(
        "source", pa.array(source_names[source_codes[improved]], pa.string())
    )
