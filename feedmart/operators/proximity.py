"""Grid-based spatial joins that find nearby places within a system without a cross join."""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.functions.geo import to_cartesian, haversine_distance_m
from feedmart.operators.sizing import repartition_without_coalescing
from feedmart.session import materialize

PLACES_PER_SHARD = 1000
_RADIUS_LEVELS = 6
_AXES = ["_x", "_y", "_z"]
_CELL_KEYS = ["system_id", "_radius", *_AXES]
_CORNERS_SQL = (
    f"array({', '.join(f'array{corner}' for corner in product((0, 1), repeat=3))})"
)


def join_within_radius(
    left: DataFrame,
    right: DataFrame,
    radius_m: float | Column,
    places_per_shard: int = PLACES_PER_SHARD,
) -> DataFrame:
    """Join rows of the same system whose `place` columns are at most radius_m apart, adding distance_m.

    Columns from `right` are prefixed with other_. Space is divided into cubic cells twice the radius wide, so
    all matches for a place lie in the eight surrounding cells and an equi-join can be used. Dense cells are
    split into shards; this requires counting `right`, so it should be materialized. Stations that share a
    position, such as placeholders, should be grouped into one place first. The radius may be a column
    present on both sides, in which case only rows with the same radius are matched.
    """
    # A chord is shorter than its arc; the extra metre only allows for rounding error.
    padded_radius = radius_m + 1
    radius = F.lit(radius_m).alias("_radius")
    coords = dict(zip(_AXES, to_cartesian(F.col("place"))))
    cell_cols = (
        F.floor(coord / (2 * padded_radius)).alias(name)
        for name, coord in coords.items()
    )
    prefixed_cols = (
        F.col(name).alias(f"other_{name}")
        for name in right.columns
        if name != "system_id"
    )
    targets = right.select("system_id", radius, *cell_cols, *prefixed_cols)
    neighbour_cell_cols = {
        name: F.floor((coord - padded_radius) / (2 * padded_radius))
        + F.col("_corner")[index]
        for index, (name, coord) in enumerate(coords.items())
    }
    probes = left.select(
        "*", radius, F.explode(F.expr(_CORNERS_SQL)).alias("_corner")
    ).withColumns(neighbour_cell_cols)
    return (
        _join_by_cell(probes, targets, places_per_shard)
        .drop("_corner", "_radius", *_AXES)
        .withColumn(
            "distance_m", haversine_distance_m(F.col("place"), F.col("other_place"))
        )
        .filter(F.col("distance_m") <= radius_m)
    )


def join_nearest_candidates(
    left: DataFrame, right: DataFrame, k: int, radius_m: float
) -> DataFrame:
    """Join like join_within_radius, but guarantee only each left row's `k` nearest and any within a metre of those.

    If a row's grid cell contains at least `k` right rows, its search radius shrinks to just cover that cell. This
    keeps the number of candidate pairs low even in dense areas. Identical left rows are deduplicated.
    """
    radii = F.lit([radius_m / 3**level for level in range(_RADIUS_LEVELS)])
    radius = F.col("_within")
    cell_keys = ["system_id", "_within", "_patch"]

    def explode_radius_levels(df: DataFrame) -> DataFrame:
        return df.withColumn("_within", F.explode(radii)).withColumn(
            "_patch", grid_cell_id(F.col("place"), radius)
        )

    targets = explode_radius_levels(right)
    dense_cells = targets.groupBy(*cell_keys).count().filter(F.col("count") >= k)
    search_radius = F.min(
        F.when(F.col("count").isNotNull(), radius).otherwise(radius_m)
    )
    probes = (
        explode_radius_levels(left)
        .join(dense_cells, cell_keys, "left")
        .groupBy(*left.columns)
        .agg(search_radius.alias("_within"))
    )
    return join_within_radius(probes, targets.drop("_patch"), radius).drop(
        "_within", "other__within"
    )


def sum_within_radius(
    places: DataFrame, value_col: str, group_col: str, radius_m: float
) -> DataFrame:
    """For each place, sum `value_col` by `group_col` over all places within radius_m, including itself.

    Adds other_<value_col> and other_<group_col> to `places`, which should be materialized. Grid cells entirely
    within the radius use pre-aggregated totals. Only boundary cells need a distance check for each place.
    """
    cell_keys = ["system_id", group_col, "_patch"]
    cell_diameter = radius_m / 4
    members = places.select(
        *cell_keys[:-1],
        grid_cell_id(F.col("place"), cell_diameter).alias("_patch"),
        "place",
        value_col,
    )
    extents = (F.max(coord) - F.min(coord) for coord in to_cartesian(F.col("place")))
    bbox_diagonal = F.sqrt(sum(extent * extent for extent in extents)) * 1.001
    cells = members.groupBy(*cell_keys).agg(
        F.min("place").alias("place"), bbox_diagonal.alias("spread"), F.sum(value_col)
    )
    cells = cells.toDF(*cell_keys, "place", "spread", value_col)
    nearby_cells = materialize(
        join_within_radius(places, cells, radius_m + cell_diameter), bulky=True
    )

    distance = F.col("distance_m")
    margin = F.col("other_spread")
    other_members = members.toDF(
        "system_id", *(f"other_{name}" for name in members.columns[1:])
    )
    boundary_cells = nearby_cells.filter(
        (distance + margin > radius_m) & (distance - margin <= radius_m)
    )
    boundary_pairs = boundary_cells.drop("other_place", f"other_{value_col}").join(
        other_members, other_members.columns[: len(cell_keys)]
    )
    boundary_matches = boundary_pairs.filter(
        haversine_distance_m(F.col("place"), F.col("other_place")) <= radius_m
    )
    interior_cells = nearby_cells.filter(distance + margin <= radius_m)
    grouped = interior_cells.unionByName(boundary_matches).groupBy(
        *places.columns, f"other_{group_col}"
    )
    return grouped.agg(F.sum(f"other_{value_col}").alias(f"other_{value_col}"))


def grid_cell_id(place: Column, radius_m: float | Column) -> Column:
    """Return the id of a place's cubic grid cell, sized so that any two places in it are within radius_m."""
    side_length = (radius_m - 1) / math.sqrt(3)
    return F.concat_ws(
        " ", *(F.floor(coord / side_length) for coord in to_cartesian(place))
    )


def _join_by_cell(
    probes: DataFrame, targets: DataFrame, places_per_shard: int
) -> DataFrame:
    """Join on the grid cell, salting dense cells to avoid skew.

    Adaptive query execution would not split these cells, because their input is small and only their output is large.
    """
    shard_counts = targets.groupBy(*_CELL_KEYS).agg(
        F.ceil(F.count("*") / places_per_shard).alias("_shards")
    )
    if shard_counts.filter(F.col("_shards") > 1).isEmpty():
        return probes.join(targets, _CELL_KEYS)
    hashed_shard = F.pmod(F.xxhash64(*targets.columns), "_shards")
    all_shards = F.explode(F.sequence(F.lit(0), F.col("_shards") - 1))
    join_keys = [*_CELL_KEYS, "_shard"]
    salted_targets, replicated_probes = (
        repartition_without_coalescing(
            df.join(shard_counts, _CELL_KEYS)
            .withColumn("_shard", shard)
            .drop("_shards"),
            *join_keys,
        )
        for df, shard in ((targets, hashed_shard), (probes, all_shards))
    )
    return replicated_probes.join(salted_targets, join_keys).drop("_shard")
