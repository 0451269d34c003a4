"""Station availability baselines and anomaly detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.feeds import STATION_KEYS
from feedmart.functions.numbers import total
from feedmart.functions.times import to_date
from feedmart.operators.order_statistics import median, with_ranks
from feedmart.operators.sizing import repartition_without_coalescing
from feedmart.plans.usage.readings import readings
from feedmart.sources.inputs import Inputs

HOURS_PER_BLOCK = 3
MIN_READINGS = 8
MAD_THRESHOLD = 5


def station_weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's typical bike count by UTC weekday (1 is Monday) and hour."""
    time_cols = {
        "day_of_week": F.weekday("loaded_at") + 1,
        "hour_of_day": F.hour("loaded_at"),
    }
    group_keys = [*STATION_KEYS, *time_cols]
    bikes = F.col("bikes")
    count = F.col("count")
    counts = (
        readings(Inputs(spark, data_dir), **time_cols)
        .groupBy(*group_keys, "bikes")
        .count()
    )
    return (
        with_ranks(counts, group_keys, "bikes")
        .groupBy(*group_keys)
        .agg(
            F.sum(count).alias("readings"),
            (F.sum(bikes * count) / F.sum(count)).alias("avg_bikes"),
            median("bikes").alias("median_bikes"),
            (total(F.when(bikes <= 0, count)) / F.sum(count)).alias("empty_share"),
        )
    )


def availability_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag readings far from a station's median for that time of day.

    Spread is the median absolute deviation (MAD), which is robust to outliers. Both medians are computed
    from daily frequencies of each bike count and joined back only to days that contain an outlier.
    The readings are already partitioned by day, so neither the count nor the join reshuffles them.
    """
    group_keys = [*STATION_KEYS, "part_of_day"]
    time_cols = {
        "part_of_day": F.floor(F.hour("loaded_at") / HOURS_PER_BLOCK),
        "day": to_date("loaded_at"),
    }
    # Spark infers this filter on only one side of the join. Applying it to both lets them share a scan and shuffle.
    bucketed_readings = readings(Inputs(spark, data_dir), **time_cols).filter(
        F.col("day").isNotNull()
    )

    def with_median(counts: DataFrame, value_col: str, output_col: str) -> DataFrame:
        return with_ranks(counts, group_keys, value_col).withColumn(
            output_col, median(value_col, Window.partitionBy(*group_keys))
        )

    daily_counts = repartition_without_coalescing(
        bucketed_readings.groupBy(*group_keys, "day", "bikes").count(), *group_keys
    )
    counts_with_median = with_median(daily_counts, "bikes", "usual_bikes")
    deviation = F.abs(F.col("bikes") - F.col("usual_bikes"))
    deviations = counts_with_median.withColumn("deviation", deviation)
    is_outlier = deviation > MAD_THRESHOLD * F.greatest("spread", F.lit(1))
    outliers = with_median(deviations, "deviation", "spread").filter(
        is_outlier & (F.col("total") >= MIN_READINGS)
    )
    outlier_days = outliers.select(
        *group_keys, "day", "usual_bikes", "spread"
    ).distinct()
    anomalies = bucketed_readings.join(outlier_days, [*group_keys, "day"]).filter(
        is_outlier
    )
    return anomalies.select(
        *STATION_KEYS, "loaded_at", "bikes", "usual_bikes", "spread"
    )
