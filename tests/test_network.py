"""Test spatial joins, graph searches and shipment plans against brute-force reference implementations."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from feedmart.functions.geo import EARTH_RADIUS_M
from feedmart.operators.components import EDGES_PER_TASK, with_components
from feedmart.operators.hops import compute_min_hops
from feedmart.operators.proximity import (
    PLACES_PER_SHARD,
    join_nearest_candidates,
    join_within_radius,
    sum_within_radius,
)
from feedmart.operators.transport import plan_shipments
from feedmart.plans.network.neighbours import (
    hops_to_stocked_station,
    walkable_station_clusters,
)
from feedmart.plans.network.supply import TRUCK_RANGE_M, rebalancing_plan
from tests.compare import get_reference_rows
from tests.optimum import solve_max_gain_flow
from tests.tables import (
    at,
    create_df,
    listing,
    raw,
    rows,
    make_station_list,
    status,
    write_tables,
)

PLACE_SCHEMA = "place struct<latitude: double, longitude: double>"
EDGES_SCHEMA = "system_id bigint, node string, other string"
# System 1 has a chain, a star and a triangle; system 2 reuses some of their node names for a single edge.
GRAPH_EDGES = [
    *((1, f"chain{i}", f"chain{i + 1}") for i in range(8)),
    *((1, "hub", f"spoke{i}") for i in range(12)),
    *((1, *pair) for pair in itertools.combinations("xyz", 2)),
    (2, "hub", "x"),
]
GRAPH_NODES = sorted(
    {(system, node) for system, *nodes in GRAPH_EDGES for node in nodes}
    | {(1, "alone"), (3, "hub")}
)


def haversine_metres(origin, destination):
    (lat1, lon1), (lat2, lon2) = (
        np.moveaxis(np.radians(place), -1, 0) for place in (origin, destination)
    )
    haversine = (
        np.sin((lat2 - lat1) / 2) ** 2
        + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(haversine, 1)))


def compute_all_pairs_hops(nodes: list[tuple], edges: list[tuple]) -> dict[tuple, int]:
    """Return the minimum hop count for every connected pair of nodes, using the Floyd-Warshall algorithm."""
    hops = {}
    for system, src, dst in edges:
        hops[(system, src), (system, dst)] = hops[(system, dst), (system, src)] = 1
    hops.update({(node, node): 0 for node in nodes})
    for via, start, end in itertools.product(nodes, repeat=3):
        if (start, via) in hops and (via, end) in hops:
            hops[start, end] = min(
                hops.get((start, end), math.inf), hops[start, via] + hops[via, end]
            )
    return hops


@pytest.mark.parametrize("centre", [(48.0, 11.0), (-17.0, 180.0), (89.995, 0.0)])
@pytest.mark.parametrize("places_per_shard", [PLACES_PER_SHARD, 3])
def test_join_within_radius_returns_each_nearby_pair_once(
    spark, centre, places_per_shard
):
    rng = random.Random(3)
    spread = 0.005 / math.cos(math.radians(centre[0]))
    points = [
        (
            centre[0] + rng.uniform(-0.005, 0.005),
            centre[1] + rng.uniform(-spread, spread),
        )
        for _ in range(120)
    ]
    sites = [
        (i % 2, i, (latitude, (longitude + 180) % 360 - 180))
        for i, (latitude, longitude) in enumerate(points)
    ]
    expected = sorted(
        (a[1], b[1])
        for a in sites
        for b in sites
        if a[0] == b[0] and haversine_metres(a[2], b[2]) <= 300
    )
    places_df = create_df(spark, sites, f"system_id bigint, id int, {PLACE_SCHEMA}")
    assert (
        rows(
            join_within_radius(places_df, places_df, 300, places_per_shard),
            "id",
            "other_id",
        )
        == expected
    )


def test_nearest_join_prunes_pairs_and_radius_sums_are_exact_on_dense_points(spark):
    points = np.random.default_rng(5).uniform(0, 0.005, (900, 2))
    distances = haversine_metres(points[:, None], points)
    records = [(1, i, tuple(point), 1) for i, point in enumerate(points.tolist())]
    places_df = create_df(
        spark, records, f"system_id bigint, id int, {PLACE_SCHEMA}, amount bigint"
    )

    candidate_pairs = set(
        rows(join_nearest_candidates(places_df, places_df, 3, 1000), "id", "other_id")
    )
    assert {
        (i, j)
        for i, distance_row in enumerate(distances)
        for j in distance_row.argsort()[:3]
    } <= candidate_pairs
    assert len(candidate_pairs) < 0.2 * distances.size
    totals_df = sum_within_radius(
        places_df.selectExpr("*", "'all' AS kind"), "amount", "kind", 400
    )
    assert rows(totals_df, "id", "other_amount") == list(
        enumerate((distances <= 400).sum(1))
    )


@pytest.mark.parametrize("edges_per_task", [EDGES_PER_TASK, 3])
def test_connected_components(spark, edges_per_task):
    nodes_df = create_df(spark, GRAPH_NODES, "system_id bigint, node string")
    edges_df = create_df(spark, GRAPH_EDGES * 2, EDGES_SCHEMA)
    labelled = rows(with_components(nodes_df, edges_df, ["system_id"], edges_per_task))
    connected_pairs = {
        (a[:2], b[:2])
        for a in labelled
        for b in labelled
        if (a[0], a[2]) == (b[0], b[2])
    }
    assert len(labelled) == len(GRAPH_NODES) and connected_pairs == set(
        compute_all_pairs_hops(GRAPH_NODES, GRAPH_EDGES)
    )


@pytest.mark.parametrize("places_per_shard", [PLACES_PER_SHARD, 20, 4])
def test_min_hops_selects_nearest_source_and_breaks_ties_by_name(
    spark, places_per_shard
):
    rng = random.Random(7)
    system_sizes = {1: 50, 2: 10, 3: 40}
    places = {
        (system, f"p{i}"): (rng.uniform(0, 0.015), rng.uniform(0, 0.015))
        for system, size in system_sizes.items()
        for i in range(size)
    }
    sources = [(1, "p1"), (1, "p2"), (1, "p3"), (2, "p4")]
    edges = [
        (*a, b[1])
        for a in places
        for b in places
        if a[0] == b[0] and haversine_metres(places[a], places[b]) <= 400
    ]
    hops = compute_all_pairs_hops(list(places), edges)
    reachable = {
        node: [(hops[node, end], end[1]) for end in sources if (node, end) in hops]
        for node in places
    }

    records = [
        (*node, place, node[1] if node in sources else None)
        for node, place in places.items()
    ]
    nodes_df = create_df(
        spark, records, f"system_id bigint, node string, {PLACE_SCHEMA}, source string"
    )
    min_hops_df = compute_min_hops(nodes_df, 400, places_per_shard)
    expected = sorted(
        (*node, *min(candidates))
        for node, candidates in reachable.items()
        if candidates
    )
    assert rows(min_hops_df, "system_id", "node", "hops", "source") == expected


def test_clusters_and_hops_handle_long_chain_and_colocated_stations(spark, data):
    chain = [listing(f"line{i:03}", lat=0.003 * i) for i in range(300)]
    colocated = [listing(f"crowd{i:04}", lat=-5) for i in range(3000)]
    stocked = make_station_list(status("line000", 10), status("crowd0007", 10))
    write_tables(
        data,
        information=[raw(at(), make_station_list(*chain, *colocated))],
        status=[raw(at(), stocked)],
    )

    clusters = Counter(
        rows(
            walkable_station_clusters(spark, data),
            "cluster_id",
            "cluster_size",
            "neighbours",
        )
    )
    assert clusters == {
        ("line000", 300, 1): 2,
        ("line000", 300, 2): 298,
        ("crowd0000", 3000, 2999): 3000,
    }
    hops = Counter(
        rows(hops_to_stocked_station(spark, data), "source_station_id", "hops")
    )
    assert hops == {
        ("crowd0007", 0): 1,
        ("crowd0007", 1): 2999,
        **{("line000", i): 1 for i in range(300)},
    }


def test_hops_handle_long_chain_ending_in_dense_cluster(spark, data):
    chain = [listing(f"line{i:02}", lat=0.003 * i) for i in range(60)]
    cluster = [
        listing(f"crowd{i}", lat=0.18 + i // 30 * 6e-6, lon=20 + i % 30 * 6e-6)
        for i in range(900)
    ]
    stocked = make_station_list(status("line00", 10))
    write_tables(
        data,
        information=[raw(at(), make_station_list(*chain, *cluster))],
        status=[raw(at(), stocked)],
    )
    assert Counter(rows(hops_to_stocked_station(spark, data), "hops")) == {
        (60,): 900,
        **{(i,): 1 for i in range(60)},
    }


@pytest.mark.parametrize("seed", range(40))
def test_max_gain_flow_matches_brute_force_optimum(seed):
    rng = np.random.default_rng(seed)
    gain = rng.integers(-2, 9, (3, 3)).astype(float)
    supply = rng.integers(1, 4, 3)
    demand = rng.integers(1, 4, 3)
    flows = np.indices([4] * 9).reshape(3, 3, -1).transpose(2, 0, 1)
    feasible_flows = flows[
        (flows.sum(axis=2) <= supply).all(axis=1)
        & (flows.sum(axis=1) <= demand).all(axis=1)
    ]
    flow = solve_max_gain_flow(gain, supply, demand)
    assert (feasible_flows == flow).all(axis=(1, 2)).any()
    assert (flow * gain).sum() == (feasible_flows * gain).sum(axis=(1, 2)).max()


def compute_optimality_ratio(sites: dict, shipments: list[tuple]) -> float:
    """Assert that the shipments are feasible and return their score as a fraction of the optimum.

    `sites` maps (system, id) to (place, balance). Each shipment is (sender, receiver, units).
    """
    units_by_site, score = Counter(), 0.0
    for sender, receiver, units in shipments:
        distance = haversine_metres(sites[sender][0], sites[receiver][0])
        assert (
            units > 0
            and distance <= TRUCK_RANGE_M
            and sites[sender][1] > 0 > sites[receiver][1]
        )
        units_by_site.update({sender: units, receiver: units})
        score += units * (TRUCK_RANGE_M - distance)
    assert all(units <= abs(sites[site][1]) for site, units in units_by_site.items())

    optimal_score = 0.0
    for system in {system for system, _ in sites}:
        places, balances = map(
            np.array,
            zip(*(details for site, details in sites.items() if site[0] == system)),
        )
        gain = TRUCK_RANGE_M - haversine_metres(
            places[balances > 0, None], places[balances < 0]
        )
        optimal_score += (
            solve_max_gain_flow(gain, balances[balances > 0], -balances[balances < 0])
            * gain
        ).sum()
    return score / optimal_score


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_rebalancing_plan_is_feasible_and_near_optimal(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sites = {
        row[:2]: (row[2:4], row[4])
        for row in get_reference_rows("station_balances", data_dir)
    }
    plan = rows(rebalancing_plan(spark, data_dir))
    assert [row[:3] for row in plan] == sorted(
        (*site, balance) for site, (_, balance) in sites.items() if balance > 0
    )
    shipments = [
        ((system, sender), (system, receiver), bikes)
        for system, sender, _, moves in plan
        for receiver, bikes in moves
    ]
    assert compute_optimality_ratio(sites, shipments) > 0.95


@pytest.mark.parametrize("count, degrees", [(400, 0.02), (400, 0.12), (3000, 0.5)])
def test_shipment_plan_is_near_optimal_for_dense_and_large_systems(
    spark, count, degrees
):
    rng = random.Random(4)
    sites = {
        (1, f"s{i}"): (
            (rng.uniform(0, degrees), rng.uniform(0, degrees)),
            rng.randint(-9, 9),
        )
        for i in range(count)
    }
    records = [(*site, *details) for site, details in sites.items()]
    sites_df = create_df(
        spark,
        records,
        f"system_id bigint, site_id string, {PLACE_SCHEMA}, balance bigint",
    )
    plan = rows(plan_shipments(sites_df, TRUCK_RANGE_M))
    assert (
        compute_optimality_ratio(
            sites,
            [
                ((1, sender), (1, receiver), units)
                for _, sender, receiver, units in plan
            ],
        )
        > 0.95
    )


def test_shipment_plan_is_near_optimal_for_colocated_sites(spark):
    rng = random.Random(5)
    places = [(rng.uniform(0, 0.03), rng.uniform(0, 0.03)) for _ in range(25)]
    sites = {
        (system, f"s{i}"): (rng.choice(places), rng.randint(-9, 9))
        for system in (1, 2)
        for i in range(150)
    }
    records = [(*site, *details) for site, details in sites.items()]
    sites_df = create_df(
        spark,
        records,
        f"system_id bigint, site_id string, {PLACE_SCHEMA}, balance bigint",
    )
    plan = rows(plan_shipments(sites_df, TRUCK_RANGE_M))
    assert len({row[:3] for row in plan}) == len(plan)
    shipments = [
        ((system, sender), (system, receiver), units)
        for system, sender, receiver, units in plan
    ]
    assert compute_optimality_ratio(sites, shipments) > 0.95


def test_shipment_plan_meets_demand_with_ten_billion_pairs_at_placeholder_coordinates(
    spark,
):
    place_expr = "named_struct('latitude', 0d, 'longitude', 0d) AS place"
    sites_df = spark.range(200_000).selectExpr(
        "1L AS system_id", "id AS site_id", place_expr, "id % 2 * 8 - 3 AS balance"
    )
    sent, received = Counter(), Counter()
    for _, sender, receiver, units in rows(plan_shipments(sites_df, TRUCK_RANGE_M)):
        sent[sender] += units
        received[receiver] += units
    assert received == dict.fromkeys(range(0, 200_000, 2), 3)
    assert all(sender % 2 and units <= 5 for sender, units in sent.items())
