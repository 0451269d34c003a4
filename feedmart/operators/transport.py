"""Approximate optimal transport: match surpluses to deficits, moving many units over short distances.

The solver applies window functions to a table of sender-receiver pairs within range. Sinkhorn iterations
(Sinkhorn, 1967) compute a dual price for each site. Sender and receiver capacity is then allocated greedily by
descending margin (gain minus both prices). Any set of prices also yields an upper bound on the optimal score,
so a plan is only returned once it is verified to be close enough to optimal.

Co-located senders are pooled, as are co-located receivers. A placeholder location shared by many sites
therefore produces a single pair, whose shipments are allocated to the individual sites afterwards.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedmart.operators.proximity import join_within_radius
from feedmart.session import materialize

# (Sinkhorn iterations, final temperature), from fastest to most precise. The first nearly always suffices.
_PRECISION_SCHEDULE = (8, 0.02), (24, 0.005), (96, 0.002)
_INITIAL_TEMPERATURE = 0.4
_STEPS_PER_CHECKPOINT = 4
_PAIR_KEYS = ["system_id", "from_id", "to_id"]
_POOL_KEYS = ["system_id", "place", "sends"]


def plan_shipments(
    sites: DataFrame, radius_m: float, min_score_ratio: float = 0.85
) -> DataFrame:
    """Plan shipments from sites with a positive `balance` to sites in the same system with a negative one.

    `sites` needs system_id, site_id, place and balance, and should be materialized. Each unit scores `radius_m`
    minus the distance shipped in metres. Returns system_id, from_id, to_id and units for a plan that reaches at
    least `min_score_ratio` of the optimal score. Raises RuntimeError if no such plan is found.
    """
    imbalanced = sites.filter(F.col("balance") != 0).withColumn(
        "sends", F.col("balance") > 0
    )
    pools = materialize(
        imbalanced.groupBy(*_POOL_KEYS).agg(
            F.min("site_id").alias("pool"), F.sum("balance").alias("balance")
        )
    )
    pool_members = imbalanced.join(pools.drop("balance"), _POOL_KEYS)
    plan = _solve_and_verify_plan(
        _build_candidate_pairs(pools, radius_m), min_score_ratio
    )
    return _allocate_to_sites(
        _allocate_to_sites(plan, pool_members, "from_id", "to_id"),
        pool_members,
        "to_id",
        "from_id",
    )


def _solve_and_verify_plan(pairs: DataFrame, min_score_ratio: float) -> DataFrame:
    for num_steps, temperature in _PRECISION_SCHEDULE:
        priced = _with_dual_prices(
            pairs, np.geomspace(_INITIAL_TEMPERATURE, temperature, num_steps).tolist()
        )
        shipments = _round_to_shipments(priced, temperature)
        if (
            shipments.agg(F.sum(F.col("units") * F.col("gain"))).first()[0] or 0
        ) >= min_score_ratio * _compute_dual_bound(priced):
            return shipments.drop("gain")
    raise RuntimeError(
        f"No shipment plan could be shown to reach {min_score_ratio:.0%} of the best score."
    )


def _allocate_to_sites(
    plan: DataFrame, pool_members: DataFrame, id_col: str, other_id_col: str
) -> DataFrame:
    """Allocate each pool's shipments to its member sites, replacing the pool IDs in `id_col` with site IDs.

    Running totals turn a pool's site balances and shipments into intervals; each overlap becomes a shipment.
    """
    pool_window = Window.partitionBy("system_id", "pool").rowsBetween(
        Window.unboundedPreceding, 0
    )

    def compute_running_total(
        df: DataFrame, order_col: str, units: Column
    ) -> DataFrame:
        return df.select(
            "system_id",
            "pool",
            order_col,
            F.sum(units).over(pool_window.orderBy(order_col)).alias("until"),
        )

    sites = compute_running_total(pool_members, "site_id", F.abs("balance"))
    shipments = compute_running_total(
        plan.withColumnRenamed(id_col, "pool"), other_id_col, F.col("units")
    )
    end_desc = F.desc("until")
    interval_start = F.lead("until", default=0).over(
        Window.partitionBy("system_id", "pool").orderBy(end_desc)
    )
    overlaps = sites.unionByName(shipments, allowMissingColumns=True).select(
        "system_id",
        F.last("site_id", ignorenulls=True)
        .over(pool_window.orderBy(end_desc))
        .alias(id_col),
        F.last(other_id_col, ignorenulls=True)
        .over(pool_window.orderBy(end_desc))
        .alias(other_id_col),
        (F.col("until") - interval_start).alias("units"),
    )
    return overlaps.filter(
        F.col(other_id_col).isNotNull() & (F.col("units") > 0)
    ).select(*_PAIR_KEYS, "units")


def _build_candidate_pairs(pools: DataFrame, radius_m: float) -> DataFrame:
    balance = F.col("balance")
    pairs = join_within_radius(
        pools.filter(balance > 0), pools.filter(balance < 0), radius_m
    ).select(
        "system_id",
        F.col("pool").alias("from_id"),
        F.col("other_pool").alias("to_id"),
        balance.alias("from_units"),
        (-F.col("other_balance")).alias("to_units"),
        (radius_m - F.col("distance_m")).alias("gain"),
    )
    pairs = materialize(pairs.filter(F.col("gain") > 0), bulky=True)
    return pairs.join(
        pairs.groupBy("system_id").agg(F.max("gain").alias("best_gain")), "system_id"
    )


def _with_dual_prices(pairs: DataFrame, temperatures: list[float]) -> DataFrame:
    """Alternately update sender and receiver dual prices, floored at 0, so soft flows fit each site's capacity."""
    priced = pairs.withColumns({"from_price": F.lit(0.0), "to_price": F.lit(0.0)})
    for step, temperature in enumerate(temperatures, 1):
        for side in ("from", "to"):
            log_flow_ratio = F.log(
                F.sum(_soft_flow(temperature)).over(_site_window(side))
                / F.col(f"{side}_units")
            )
            price = F.greatest(
                temperature * F.col("best_gain") * log_flow_ratio, F.lit(0.0)
            )
            priced = priced.withColumn(f"{side}_price", F.lit(0.0)).withColumn(
                f"{side}_price", price
            )
        if step % _STEPS_PER_CHECKPOINT == 0:
            priced = materialize(priced, bulky=True)
    return priced


def _round_to_shipments(priced: DataFrame, temperature: float) -> DataFrame:
    """Round soft flows to whole units within capacity limits, then greedily allocate the remaining capacity."""
    pair_capacity = F.least("from_units", "to_units")
    pairs = _apply_capacity_limits(
        priced.withColumn("units", F.lit(0)),
        F.round(_soft_flow(temperature)).cast("bigint"),
    )
    while True:
        pairs = materialize(_apply_capacity_limits(pairs, pair_capacity), bulky=True)
        if pairs.filter(pair_capacity > 0).isEmpty():
            return pairs.select(*_PAIR_KEYS, "units", "gain")


def _apply_capacity_limits(pairs: DataFrame, requested_units: Column) -> DataFrame:
    """Allocate the requested units by descending margin, capped by sender supply and then by receiver demand."""
    moved = F.col("moved")
    pairs = pairs.withColumn("moved", requested_units)
    for side in ("from", "to"):
        margin_window = (
            _site_window(side)
            .orderBy(_margin().desc(), *_PAIR_KEYS)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        remaining_units = F.col(f"{side}_units") - (
            F.sum(moved).over(margin_window) - moved
        )
        pairs = pairs.withColumn(
            "moved", F.least(moved, F.greatest(remaining_units, F.lit(0)))
        )
    for side in ("to", "from"):
        pairs = pairs.withColumn(
            f"{side}_units",
            F.col(f"{side}_units") - F.sum(moved).over(_site_window(side)),
        )
    pairs = pairs.withColumn("units", F.col("units") + moved)
    return pairs.filter((F.col("units") > 0) | (F.least("from_units", "to_units") > 0))


def _compute_dual_bound(priced: DataFrame) -> float:
    """Return an upper bound on any plan's score: the dual objective at prices that cover every pair's gain."""
    dual_objective = F.lit(0.0)
    for side, other_side in (("from", "to"), ("to", "from")):
        price = F.greatest(
            F.max(F.col("gain") - F.col(f"{other_side}_price")).over(
                _site_window(side)
            ),
            F.lit(0.0),
        )
        priced = priced.withColumns(
            {
                f"{side}_price": price,
                f"{side}_pairs": F.count("*").over(_site_window(side)),
            }
        )
        dual_objective += (
            F.col(f"{side}_price") * F.col(f"{side}_units") / F.col(f"{side}_pairs")
        )
    return priced.agg(F.sum(dual_objective)).first()[0] or 0


def _soft_flow(temperature: float) -> Column:
    return F.least("from_units", "to_units") * F.exp(
        _margin() / (temperature * F.col("best_gain"))
    )


def _margin() -> Column:
    return F.col("gain") - F.col("from_price") - F.col("to_price")


def _site_window(side: str) -> WindowSpec:
    return Window.partitionBy("system_id", f"{side}_id")
