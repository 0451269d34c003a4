"""Predict next-hour station availability from the previous hour and the station's hourly profile.

The first 80% of the history is used for training and the rest is held out. To avoid data leakage, the
prediction for an hour uses only data loaded before that hour.
"""

from __future__ import annotations

import warnings

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.feeds import STATION_KEYS, STATUS
from feedmart.functions.times import (
    HOUR,
    MICROSECOND,
    floor_time,
    time_bucket_index,
    time_bucket_start,
)
from feedmart.operators.series import with_neighbours
from feedmart.plans.usage.readings import get_bike_counts
from feedmart.session import materialize
from feedmart.sources.inputs import Inputs
from feedmart.sources.warehouse import Warehouse, partition_by_system

HOURLY_PROFILE_KEYS = [*STATION_KEYS, "hour_of_day"]
# Shrink profile features towards zero, as if this many extra days had shown no change.
PROFILE_PRIOR_DAYS = 2


def forecast_bikes_next_hour(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Forecast each station's mean bike count in every held-out hour.

    A linear regression predicts the change from the last observed count, using the recent trend, the station's
    typical change at that hour and its deviation from its typical level.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    station_hours = build_station_hour_features(
        Inputs(spark, data_dir), warehouse, "bike_forecast_habits"
    )
    examples = station_hours.withColumn("label", F.col("change"))
    features = [F.col("trend"), F.col("usual_change"), F.col("below_usual")]
    regression = LinearRegression(solver="normal", regParam=1e-3)
    model_path = warehouse.new_model_path("bike_forecast")
    scored = fit_and_score(
        regression,
        examples,
        features,
        model_path,
        score=F.col("prediction"),
        untrained=F.lit(0.0),
    )
    return scored.select(
        *STATION_KEYS,
        "hour_start",
        F.col("previous.mean").alias("previous_bikes"),
        F.col("mean").alias("actual_bikes"),
        F.greatest(F.col("previous.last") + F.col("score"), F.lit(0.0)).alias(
            "predicted_bikes"
        ),
    )


def predict_empty_station(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Predict the probability of running empty in each held-out hour, for stations never empty the hour before."""
    warehouse = Warehouse(spark, warehouse_dir)
    station_hours = build_station_hour_features(
        Inputs(spark, data_dir), warehouse, "empty_risk_habits"
    )
    ran_empty = F.col("least") <= 0
    examples = station_hours.filter(F.col("previous.least") > 0).withColumn(
        "label", ran_empty.cast("double")
    )
    last_count = F.col("previous.last")
    expected_count = F.greatest(last_count + F.col("usual_change"), F.lit(0.0))
    features = [
        F.log(last_count),
        F.log1p(expected_count),
        F.col("usual_change"),
        F.col("trend"),
        F.col("usually_empty"),
    ]
    classifier = LogisticRegression(
        family="binomial", regParam=1e-3, maxIter=25, tol=1e-4
    )
    model_path = warehouse.new_model_path("empty_risk")
    probability = vector_to_array("probability")[1]
    scored = fit_and_score(
        classifier,
        examples,
        features,
        model_path,
        score=probability,
        untrained=1 / (1 + last_count),
    )
    return scored.select(
        *STATION_KEYS,
        "hour_start",
        ran_empty.alias("ran_empty"),
        F.col("score").alias("risk"),
    )


def fit_and_score(
    estimator: Estimator,
    examples: DataFrame,
    features: list[Column],
    model_path: str,
    score: Column,
    untrained: Column,
) -> DataFrame:
    """Fit on the training examples, save the model, and score the held-out examples with the reloaded model.

    If the history is too short to provide training examples, warn and fall back to the `untrained` expression.
    """
    examples = examples.withColumn("features", array_to_vector(F.array(*features)))
    train_df = materialize(
        examples.filter(~F.col("held_out")).select("features", "label"), bulky=True
    )
    if train_df.isEmpty():
        warnings.warn(
            "The history is too short to learn from. No model is stored; a rule of thumb gives the scores."
        )
        return examples.filter("held_out").withColumn("score", untrained)
    model = estimator.fit(train_df)
    model.save(model_path)
    return (
        type(model)
        .load(model_path)
        .transform(examples.filter("held_out"))
        .withColumn("score", score)
    )


def build_station_hour_features(
    inputs: Inputs, warehouse: Warehouse, profile_table: str
) -> DataFrame:
    """Build lag (`previous`) and profile features for each station-hour whose preceding hour has bike counts.

    Profiles are aggregated by hour of day from data before the cutoff and written to `profile_table`. Each training
    example is excluded from its own profile (leave-one-out), or target leakage would make the models overfit.
    """
    by_station_hour = get_bike_counts(inputs).groupBy(
        *STATION_KEYS, floor_time("loaded_at", HOUR).alias("hour_start")
    )
    hourly_stats = by_station_hour.agg(
        F.avg("bikes").alias("mean"),
        F.min("bikes").alias("least"),
        F.max(F.struct("loaded_at", "bikes"))["bikes"].alias("last"),
    )
    lagged = with_neighbours(
        hourly_stats, STATION_KEYS, "hour_start", ["mean", "least", "last"], back=HOUR
    ).drop("next")
    last_count = F.col("previous.last")
    derived_columns = {
        "held_out": F.col("hour_start") >= get_train_test_cutoff(inputs),
        "hour_of_day": F.hour("hour_start"),
        "change": F.col("mean") - last_count,
        "trend": last_count - F.col("previous.mean"),
    }
    examples = materialize(
        lagged.filter(F.col("previous").isNotNull()).withColumns(derived_columns),
        bulky=True,
    )

    measures = {
        "days": F.lit(1),
        "change": F.col("change"),
        "level": last_count,
        "empty": (F.col("least") <= 0).cast("int"),
    }
    train_groups = examples.filter(~F.col("held_out")).groupBy(*HOURLY_PROFILE_KEYS)
    profile_sums = train_groups.agg(
        *(F.sum(value).alias(f"{name}_sum") for name, value in measures.items())
    )
    profiles = warehouse.publish(
        profile_table, profile_sums, partition_by_system(*HOURLY_PROFILE_KEYS)
    )

    def leave_one_out_sum(name: str) -> Column:
        return F.coalesce(f"{name}_sum", F.lit(0)) - F.when(
            F.col("held_out"), 0
        ).otherwise(measures[name])

    smoothed_days = leave_one_out_sum("days") + PROFILE_PRIOR_DAYS
    return examples.join(profiles, HOURLY_PROFILE_KEYS, "left").withColumns(
        {
            "usual_change": leave_one_out_sum("change") / smoothed_days,
            "below_usual": (
                leave_one_out_sum("level") - leave_one_out_sum("days") * last_count
            )
            / smoothed_days,
            "usually_empty": leave_one_out_sum("empty") / smoothed_days,
        }
    )


def get_train_test_cutoff(inputs: Inputs) -> Column:
    """Return the timestamp 80% of the way through the status table's loaded_at range, floored to the hour."""
    bounds = (
        time_bucket_index(agg_func("loaded_at"), MICROSECOND)
        for agg_func in (F.min, F.max)
    )
    start_us, end_us = inputs.raw(STATUS).agg(*bounds).fillna(0).first()
    return time_bucket_start(
        F.lit((start_us + (end_us - start_us) * 4 // 5) // (HOUR // MICROSECOND)), HOUR
    )
