"""Tests comparing approximate aggregates with exact results, and trained models with held-out data or ground truth."""

import math
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.clustering import KMeansModel

from feedmart.plans.learning.next_hour import (
    forecast_bikes_next_hour,
    predict_empty_station,
)
from feedmart.plans.learning.station_types import (
    FILL_FEATURE_COLUMNS,
    station_usage_clusters,
)
from feedmart.plans.learning.unmet_demand import unmet_demand_estimate
from feedmart.plans.monitoring.stations import (
    AGE_PERCENTILES,
    approx_distinct_reports,
    approx_report_age_quantiles,
)
from tests.compare import (
    assert_matches_reference,
    assert_same_rows,
    run_reference_query,
    get_reference_rows,
)
from tests.tables import (
    at,
    listing,
    make_observation,
    raw,
    rows,
    make_station_list,
    status,
    write_tables,
)

parametrize_datasets = pytest.mark.parametrize(
    "data_dir", ["sample", "awkward"], indirect=True
)


@pytest.fixture
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@parametrize_datasets
def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_rows = get_reference_rows("exact_distinct_reports", data_dir)
    for estimate, expected in zip(
        rows(approx_distinct_reports(spark, data_dir)), exact_rows, strict=True
    ):
        assert estimate[:3] == expected[:3] and estimate[3:] == pytest.approx(
            expected[3:], rel=0.05
        )


@parametrize_datasets
def test_approx_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact_rows = get_reference_rows("sorted_report_ages", data_dir)
    for estimate, (system_id, ages) in zip(
        rows(approx_report_age_quantiles(spark, data_dir)), exact_rows, strict=True
    ):
        n = len(ages)
        assert estimate[:3] == (system_id, n, ages[-1])
        for percentile, age in zip(AGE_PERCENTILES, estimate[3:]):
            min_rank = math.floor((percentile - 0.5) * n / 100)
            max_rank = math.ceil((percentile + 0.5) * n / 100)
            assert ages[max(min_rank, 1) - 1] <= age <= ages[min(max_rank, n) - 1]


def test_forecast_outperforms_previous_hour_baseline(spark, sample):
    forecast_df = forecast_bikes_next_hour(spark, sample)
    holdout = run_reference_query("held_out_hours", sample)
    assert_same_rows(
        forecast_df.drop("predicted_bikes"),
        holdout.drop_columns(["had_bikes", "ran_empty"]),
    )
    previous, actual, predicted = np.array(
        rows(forecast_df, "previous_bikes", "actual_bikes", "predicted_bikes")
    ).T
    assert predicted.min() >= 0
    assert np.mean((predicted - actual) ** 2) < 0.7 * np.mean((previous - actual) ** 2)


def test_empty_station_risk_exceeds_auc_threshold(spark, sample):
    risks_df = predict_empty_station(spark, sample)
    holdout = run_reference_query("held_out_hours", sample).drop_columns(
        ["previous_bikes", "actual_bikes"]
    )
    assert_same_rows(
        risks_df.drop("risk"),
        holdout.filter(holdout["had_bikes"]).drop_columns("had_bikes"),
    )
    ran_empty, risk = np.array(rows(risks_df, "ran_empty", "risk")).T
    assert 0 <= risk.min() <= risk.max() <= 1
    assert np.greater.outer(risk[ran_empty == 1], risk[ran_empty == 0]).mean() > 0.85


@pytest.mark.parametrize(
    "job, column",
    [(forecast_bikes_next_hour, "predicted_bikes"), (predict_empty_station, "risk")],
)
def test_predictions_have_no_target_leakage(spark, data, job, column):
    def get_predictions(final_count: int) -> list[float]:
        counts = [*random.Random(5).choices(range(6), k=60), 3, final_count]
        polls = [
            raw(at(hours=hour), make_station_list(status("a", count)))
            for hour, count in enumerate(counts)
        ]
        result_df = job(spark, write_tables(f"{data}-{final_count}", status=polls))
        return [value for _, value in rows(result_df, "hour_start", column)]

    assert get_predictions(0) == pytest.approx(get_predictions(30))


def test_edge_case_rows_get_valid_predictions(spark, awkward):
    holdout = run_reference_query("held_out_hours", awkward)
    forecast_df = forecast_bikes_next_hour(spark, awkward)
    assert_same_rows(
        forecast_df.drop("predicted_bikes"),
        holdout.drop_columns(["had_bikes", "ran_empty"]),
    )
    assert all(
        0 <= bikes < math.inf for (bikes,) in rows(forecast_df, "predicted_bikes")
    )
    risks = rows(predict_empty_station(spark, awkward), "risk")
    assert len(risks) == holdout.filter(holdout["had_bikes"]).num_rows and all(
        0 <= risk <= 1 for (risk,) in risks
    )


def test_never_empty_station_has_zero_risk_and_refit_keeps_previous_model(
    spark, data, warehouse
):
    write_tables(
        data,
        status=[
            raw(at(hours=hour), make_station_list(status("a", 5))) for hour in range(20)
        ],
    )
    for _ in range(2):
        assert set(rows(predict_empty_station(spark, data, warehouse), "risk")) == {
            (0,)
        }
    assert sorted(
        path.name for path in Path(warehouse, "models", "empty_risk").iterdir()
    ) == ["1", "2"]
    assert set(rows(forecast_bikes_next_hour(spark, data), "predicted_bikes")) == {(5,)}


def test_forecast_falls_back_to_last_count_without_training_data(spark, data):
    write_tables(
        data,
        status=[
            raw(at(minutes=minutes), make_station_list(status("a", minutes)))
            for minutes in (59, 110)
        ],
    )
    assert rows(
        forecast_bikes_next_hour(spark, data), "actual_bikes", "predicted_bikes"
    ) == [(110, 59)]


@parametrize_datasets
def test_stations_are_assigned_to_nearest_centroid(spark, data_dir, warehouse):
    clusters_df = station_usage_clusters(spark, data_dir, warehouse)
    assert_matches_reference(clusters_df.drop("cluster_id"), "fill_profiles", data_dir)
    values = np.array(rows(clusters_df, "cluster_id", *FILL_FEATURE_COLUMNS))
    cluster_ids = values[:, 0]
    profiles = values[:, 1:]
    assert set(cluster_ids) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    assert (
        np.linalg.norm(profiles[:, None] - centroids, axis=2).argmin(axis=1)
        == cluster_ids
    ).mean() >= 0.99
    saved_model = KMeansModel.load(str(Path(warehouse, "models", "station_types", "1")))
    assert np.allclose(saved_model.clusterCenters(), centroids, atol=0.01)


def test_rare_profiles_get_own_clusters_among_many_duplicates(spark, data):
    noon_counts = [9] * 500 + [1, 4, 7]
    initial_snapshot = make_station_list(
        *(status(station_id, 9) for station_id in range(len(noon_counts)))
    )
    write_tables(
        data,
        status=[
            raw(at(), initial_snapshot),
            raw(
                at(0.5),
                make_station_list(*map(status, range(len(noon_counts)), noon_counts)),
            ),
        ],
    )
    cluster_sizes_df = station_usage_clusters(spark, data).groupBy("cluster_id").count()
    assert rows(cluster_sizes_df, "count") == [(1,), (1,), (1,), (500,)]


@parametrize_datasets
def test_unmet_demand_occurs_only_at_empty_or_full_stations(spark, data_dir):
    estimate_df = unmet_demand_estimate(spark, data_dir).dropna(subset="observed_hours")
    for hours_col, lost_col in (
        ("empty_hours", "lost_rentals"),
        ("full_hours", "lost_returns"),
    ):
        blocked_hours, trips = np.array(rows(estimate_df, hours_col, lost_col)).T
        assert (
            np.isfinite(trips).all()
            and trips.min() >= 0 < trips.max()
            and not trips[blocked_hours == 0].any()
        )


def test_unmet_demand_approximates_simulated_lost_trips(spark, data):
    """Simulate only rentals at "hill" and only returns at "valley", with higher demand in daytime and dry weather."""
    rng = random.Random(6)
    capacity = 20
    directions = {"hill": -1, "valley": 1, "unused": 0}
    bikes = dict.fromkeys(directions, 10)
    lost_trips = dict.fromkeys(directions, 0)
    polls, weather = [], []
    for hour in range(24 * 30):
        is_raining = rng.random() < 0.3
        weather.append(
            raw(
                at(hours=hour),
                make_observation(
                    at(hours=hour), condition="Rain" if is_raining else "Clear"
                ),
            )
        )
        for minutes in range(0, 60, 15):
            entries = (
                status(name, count, num_docks_available=capacity - count)
                for name, count in bikes.items()
            )
            polls.append(
                raw(at(hours=hour, minutes=minutes), make_station_list(*entries))
            )
            for name, direction in directions.items():
                if rng.random() < (0.8 if 6 <= hour % 24 < 18 else 0.1) * (
                    0.3 if is_raining else 1
                ):
                    is_served = 0 <= bikes[name] + direction <= capacity
                    bikes[name] += direction * is_served
                    lost_trips[name] += not is_served
                if bikes[name] in (0, capacity) and rng.random() < 0.04:
                    bikes[name] = 10
    info_row = raw(
        at(), make_station_list(*(listing(name, capacity) for name in directions))
    )
    estimate_df = unmet_demand_estimate(
        spark, write_tables(data, status=polls, weather=weather, information=[info_row])
    )

    hill, unused, valley = rows(
        estimate_df, "station_id", "lost_rentals", "lost_returns", "docks_to_add"
    )
    assert hill[1:3] == pytest.approx((lost_trips["hill"], 0), rel=0.1)
    assert valley[1:3] == pytest.approx((0, lost_trips["valley"]), rel=0.1)
    assert unused[1:] == (0, 0, 0) and valley[3] == pytest.approx(
        lost_trips["valley"] / 30, rel=0.15
    )
