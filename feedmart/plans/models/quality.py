"""Data quality reports: run the models' data tests and trace failures to their source."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.feeds import INFORMATION, STATION_KEYS, STATUS, WEATHER
from feedmart.operators.data_tests import (
    preaggregate_for_tests,
    find_not_null_failures,
    unpivot_test_results,
    passed,
    run_tests,
)
from feedmart.operators.ranking import rank
from feedmart.plans.models import marts
from feedmart.plans.models.marts import AVAILABILITY_MART, MARTS, WEATHER_MART, Mart
from feedmart.plans.models.staging import (
    STAGING_MODELS,
    STG_INFORMATION,
    STG_STATUS,
    STG_WEATHER,
    StagingModel,
)
from feedmart.session import run_concurrently, materialize
from feedmart.sources.inputs import RAW_COLUMNS, Inputs
from feedmart.sources.warehouse import PartitionLayout, Warehouse

DATA_TESTS = {model.name: model.tests for model in (*STAGING_MODELS, *MARTS)}


def parse_once(
    staged: Mapping[StagingModel, DataFrame],
) -> tuple[dict[str, DataFrame], dict[Mart, DataFrame]]:
    """Return the staging test inputs and the mart DataFrames from a single scan of each raw table."""
    latest = F.max(rank(marts.STATUS_ORDER_COLUMNS)).alias("latest")
    dated_weather = marts.with_weather_date(staged[STG_WEATHER])
    information, weather, status = run_concurrently(
        dated_weather.sparkSession,
        lambda: materialize(staged[STG_INFORMATION]),
        lambda: materialize(
            preaggregate_for_tests(
                dated_weather,
                STG_WEATHER.tests,
                marts.WEATHER_DAY_KEY,
                *marts.build_weather_aggregates(),
            )
        ),
        lambda: materialize(
            preaggregate_for_tests(
                staged[STG_STATUS], STG_STATUS.tests, STATION_KEYS, latest
            )
        ),
    )
    mart_dfs = {
        WEATHER_MART: marts.summarise_weather(weather),
        AVAILABILITY_MART: marts.station_availability(
            information, status.select(*STATION_KEYS, "latest.*")
        ),
    }
    return {
        STG_WEATHER.name: weather,
        STG_STATUS.name: status,
        STG_INFORMATION.name: information,
    }, mart_dfs


def data_tests_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run every data test on the staging views and marts, and report failures per system.

    Marts are read from the warehouse if one is given, otherwise computed from the raw data. No table is
    modified, and a failing test does not stop the others.
    """
    inputs = Inputs(spark, data_dir)
    if warehouse_dir:
        test_inputs = {
            model.name: _select_tested_columns(inputs, model)
            for model in STAGING_MODELS
        }
        mart_dfs = {
            mart: mart.table(Warehouse(spark, warehouse_dir)).read() for mart in MARTS
        }
    else:
        staged = {
            model: marts.stage_for_marts(model, inputs.raw(model.feed), strict=False)
            for model in STAGING_MODELS
        }
        test_inputs, mart_dfs = parse_once(staged)
    results = run_tests(
        test_inputs | {mart.name: df for mart, df in mart_dfs.items()},
        DATA_TESTS,
        inputs.loads(),
    )
    return unpivot_test_results(results, DATA_TESTS).withColumn(
        "passed", F.col("failures") == 0
    )


def audit_stored_marts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Test the stored marts without modifying them, and reconcile their keys against the raw history per system.

    missing_keys counts keys that a rebuild would add, and surplus_keys counts keys found only in the stored mart.
    A mart that was never built is treated as empty.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    systems = materialize(inputs.loads().select("system_id").distinct())
    expected_keys = {
        WEATHER_MART: marts.with_weather_date(inputs.weather("observed_at")).select(
            *marts.WEATHER_DAY_KEY
        ),
        AVAILABILITY_MART: _select_tested_columns(inputs, STG_INFORMATION).select(
            *STATION_KEYS
        ),
    }

    def audit_mart(mart: Mart, keys: DataFrame) -> DataFrame:
        stored = mart.table(warehouse).read()
        all_keys = stored.select(*keys.columns, F.lit(True).alias("stored")).union(
            keys.select("*", F.lit(False))
        )
        key_presence = (
            all_keys.dropna()
            .groupBy(*keys.columns)
            .agg(F.max("stored").alias("ever"), F.min("stored").alias("only"))
        )
        mismatch_counts = key_presence.groupBy("system_id").agg(
            F.count_if(~F.col("ever")).alias("missing_keys"),
            F.count_if("only").alias("surplus_keys"),
        )
        test_results = run_tests({mart.name: stored}, DATA_TESTS, systems).join(
            systems, "system_id", "semi"
        )
        mart_result = F.col(mart.name)
        return test_results.join(mismatch_counts, "system_id", "left").select(
            "system_id",
            F.lit(mart.name).alias("model_name"),
            mart_result["row_count"].alias("stored_rows"),
            mart_result["failures"][0].alias("null_keys"),
            mart_result["failures"][1].alias("repeated_keys"),
            passed(mart.name).alias("passed"),
            *(
                F.coalesce(name, F.lit(0)).alias(name)
                for name in ("missing_keys", "surplus_keys")
            ),
        )

    return reduce(
        DataFrame.union,
        (audit_mart(mart, keys) for mart, keys in expected_keys.items()),
    )


def not_null_failing_rows(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the source load and array position of each row that fails a staging not-null test."""
    inputs = Inputs(spark, data_dir)
    failure_dfs = (
        find_not_null_failures(
            _select_tested_columns(inputs, model), model.tests
        ).withColumn("model_name", F.lit(model.name))
        for model in STAGING_MODELS
    )
    failures = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), failure_dfs
    ).select(
        "model_name",
        "column_name",
        "system_id",
        "logical_date",
        "loaded_at",
        "entry_position",
    )
    return Warehouse(spark, warehouse_dir).publish(
        "not_null_failing_rows", failures, PartitionLayout("model_name")
    )


def unique_grain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys across each feed's full history.

    The expected grain is one row per system and observation time for weather, and one entry per
    station and load for both station feeds.
    """
    inputs = Inputs(spark, data_dir)
    records = inputs.weather("observed_at").select(
        F.lit(WEATHER.name).alias("feed"),
        "system_id",
        F.lit(None).cast("string").alias("station_id"),
        F.col("observed_at").alias("grain_time"),
    )
    for feed, read_feed in ((STATUS, inputs.status), (INFORMATION, inputs.information)):
        entries = read_feed("station_id").dropna(subset="station_id")
        records = records.union(
            entries.select(F.lit(feed.name), *STATION_KEYS, "loaded_at")
        )
    counts = records.dropna(subset="grain_time").groupBy(*records.columns).count()
    return counts.filter(F.col("count") > 1).withColumnRenamed("count", "record_count")


def _select_tested_columns(inputs: Inputs, model: StagingModel) -> DataFrame:
    """Read a staging model with only its lineage columns and the fields that its tests check."""
    fields = sorted({test.column for test in model.tests} - set(RAW_COLUMNS))
    return model.read(inputs.raw(model.feed), model.feed, fields, False)
