"""Profile raw JSON payloads for schema drift, value distributions and cast failures."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from feedmart.feeds import INFORMATION, STATUS, WEATHER, Field
from feedmart.functions.json_values import FieldType, extract_primitive, cast_primitive
from feedmart.functions.numbers import total
from feedmart.plans.models.marts import COUNT_FIELDS
from feedmart.plans.models.staging import STAGING_MODELS, StagingModel, newest_documents
from feedmart.sources.documents import (
    ENTRIES_PATH,
    as_variant,
    filter_suspect_documents,
)
from feedmart.sources.inputs import Inputs
from feedmart.sources.responses import responses_to_raw_rows

# JSON paths of the weather objects to inspect, mapped to the prefix used for their field names in the output.
WEATHER_OBJECT_PREFIXES = {"$": "", "$.main": "main.", "$.wind": "wind."}
PROFILED_WEATHER_FIELDS = [
    "temp_c",
    "humidity_pct",
    "pressure_hpa",
    "wind_speed_ms",
    "visibility_m",
]
# Maps a variant's SQL type to its JSON type. Any other type is a number.
JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT": "object",
    "ARRAY": "array",
}


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each feed's observed fields and JSON types, with occurrence counts and first and last load times.

    Covers the top-level, main and wind fields of weather documents and the fields of station entries,
    whether or not a model reads them.
    """
    inputs = Inputs(spark, data_dir)
    map_type = "map<string, variant>"
    weather_objects = (
        F.struct(
            F.try_variant_get("raw_json", path, map_type).alias("members"),
            F.lit(prefix).alias("prefix"),
        )
        for path, prefix in WEATHER_OBJECT_PREFIXES.items()
    )
    objects = as_variant(inputs.raw(WEATHER)).select(
        F.lit(WEATHER.name).alias("feed"),
        "system_id",
        "loaded_at",
        F.inline(F.array(*weather_objects)),
    )
    entries = F.explode(
        F.try_variant_get("raw_json", f"$.{ENTRIES_PATH}", f"array<{map_type}>")
    )
    for feed in (STATUS, INFORMATION):
        raw = as_variant(inputs.raw(feed))
        objects = objects.union(
            raw.select(F.lit(feed.name), "system_id", "loaded_at", entries, F.lit(""))
        )

    sql_type = F.substring_index(F.schema_of_variant(F.col("value")), "<", 1).alias(
        "sql_type"
    )
    field_stats = (
        objects.select("*", F.explode("members"))
        .groupBy("feed", "system_id", "prefix", "key", sql_type)
        .agg(
            F.count("*").alias("count"),
            F.min("loaded_at").alias("first"),
            F.max("loaded_at").alias("last"),
        )
    )
    type_lookup = F.create_map(*(F.lit(x) for pair in JSON_TYPES.items() for x in pair))
    json_type = F.coalesce(
        F.try_element_at(type_lookup, "sql_type"), F.lit("number")
    ).alias("json_type")
    return field_stats.groupBy(
        "feed", "system_id", F.concat("prefix", "key").alias("field_name"), json_type
    ).agg(
        F.sum("count").alias("occurrences"),
        F.min("first").alias("first_loaded_at"),
        F.max("last").alias("last_loaded_at"),
    )


def numeric_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the main numeric fields of all feeds per system: nulls, distinct values, range and mean."""
    inputs = Inputs(spark, data_dir)
    sources = (
        (inputs.weather, PROFILED_WEATHER_FIELDS),
        (inputs.status, COUNT_FIELDS),
        (inputs.information, ["capacity"]),
    )
    values = reduce(
        DataFrame.union, (_unpivot(read(*fields), fields) for read, fields in sources)
    )
    value, count = F.col("value"), F.col("count")
    return (
        values.groupBy(*values.columns)
        .count()
        .groupBy("system_id", "field_name")
        .agg(
            F.sum(count).alias("records"),
            total(F.when(value.isNull(), count)).alias("null_values"),
            F.count(value).alias("distinct_values"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            (F.sum(value * count) / F.sum(F.when(value.isNotNull(), count))).alias(
                "mean_value"
            ),
        )
    )


def unconvertible_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every value that would fail a strict build, with its load, entry position and field.

    Checks historical loads and pending loadable responses; only the latter have a response_id.
    Unstaged fields and superseded station lists cannot fail a build, so they are excluded.
    """
    inputs = Inputs(spark, data_dir)
    pending_raw = responses_to_raw_rows(inputs.responses(optional=True))
    failure_dfs = []
    for model in STAGING_MODELS:
        feed = model.feed
        staged = (
            newest_documents(inputs.raw(feed))
            if feed is INFORMATION
            else inputs.raw(feed)
        )
        history = filter_suspect_documents(staged, feed).withColumn(
            "feed", F.lit(feed.name)
        )
        pending = filter_suspect_documents(
            pending_raw.filter(F.col("feed") == feed.name), feed
        )
        failure_dfs.append(
            _find_unconvertible_values(
                as_variant(history.unionByName(pending, allowMissingColumns=True)),
                model,
            )
        )
    return reduce(DataFrame.union, failure_dfs)


def _find_unconvertible_values(raw: DataFrame, model: StagingModel) -> DataFrame:
    """Find cast failures in each document. Part 0 is the document root, and the remaining parts are its entries."""
    feed = model.feed

    def build_cast_check_sql(field: Field) -> str:
        raw_value = f"try_variant_get(part, '{field.json_path}', 'variant')"
        applies_to_part = "number > 0" if field in feed.entry_fields else "number = 0"
        cast_failed = f"{applies_to_part} AND ({cast_primitive(extract_primitive(raw_value, field.kind), field.kind)}) IS NULL"
        return f"struct('{field.name}' AS field_name, if({cast_failed}, CAST({raw_value} AS STRING), NULL) AS sent_value)"

    staged_fields = (
        field
        for field in feed.document_fields + feed.entry_fields
        if field.name in model.columns
    )
    fields = [field for field in staged_fields if field.kind is not FieldType.TEXT]
    lineage_cols = ["feed", "system_id", "loaded_at", "response_id"]
    entries_sql = f"coalesce(try_variant_get(raw_json, '$.{ENTRIES_PATH}', 'array<variant>'), array())"
    parts = raw.selectExpr(
        *lineage_cols, f"posexplode(array(raw_json) || {entries_sql}) AS (number, part)"
    )
    checks_sql = f"inline(array({', '.join(map(build_cast_check_sql, fields))}))"
    return parts.selectExpr(
        *lineage_cols, "nullif(number, 0) - 1 AS entry_position", checks_sql
    ).dropna(subset="sent_value")


def _unpivot(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Unpivot to one row per field. `whole` distinguishes large integers that are equal when cast to double."""
    field_structs = (
        F.struct(
            F.lit(name).alias("field_name"),
            F.col(name).cast("double").alias("value"),
            (
                F.col(name) if df.schema[name].dataType == LongType() else F.lit(None)
            ).alias("whole"),
        )
        for name in fields
    )
    return df.select("system_id", F.inline(F.array(*field_structs)))
