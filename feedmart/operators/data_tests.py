"""Declarative not-null and unique tests, evaluated for all models and systems in one aggregation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOT_NULL, UNIQUE = "not_null", "unique"
# Number of model rows that a pre-aggregated row represents.
_WEIGHT_COLUMN = "_rows"
# SQL for each test's failure count in a group of `n` rows with the same `value`.
_FAILURE_EXPRESSIONS = {
    NOT_NULL: "if(value IS NULL, n, 0)",
    UNIQUE: "if(value IS NOT NULL AND n > 1, 1, 0)",
}


@dataclass(frozen=True)
class DataTest:
    """A column test: not_null fails once per null; unique fails once per duplicated value and ignores nulls."""

    column: str
    name: str

    @property
    def tested_value(self) -> str:
        """SQL expression for the value under test. For not_null, all non-null values map to an empty string."""
        return (
            f"CAST({self.column} AS STRING)"
            if self.name == UNIQUE
            else f"if({self.column} IS NULL, NULL, '')"
        )


def not_null(column: str) -> DataTest:
    return DataTest(column, NOT_NULL)


def unique(column: str) -> DataTest:
    return DataTest(column, UNIQUE)


def run_tests(
    models: Mapping[str, DataFrame],
    tests: Mapping[str, Sequence[DataTest]],
    systems: DataFrame,
) -> DataFrame:
    """Return one row per system, with a struct per model holding its row_count and failure counts in test order.

    Every system_id in `systems` gets a row, even if no model has rows for it.
    """
    value_dfs, result_exprs = [], []
    for model, df in models.items():
        values = ", ".join(test.tested_value for test in tests[model])
        weight = _WEIGHT_COLUMN if _WEIGHT_COLUMN in df.columns else "1"
        select_exprs = (
            f"'{model}' AS model",
            f"posexplode(array({values})) AS (test, value)",
            f"{weight} AS n",
        )
        value_dfs.append(df.selectExpr("system_id", *select_exprs))
        failures = ", ".join(
            _conditional_sum_sql(model, index, _FAILURE_EXPRESSIONS[test.name])
            for index, test in enumerate(tests[model])
        )
        result_exprs.append(
            f"struct({_conditional_sum_sql(model, 0, 'n')} AS row_count, array({failures}) AS failures) AS {model}"
        )

    grouped = reduce(DataFrame.union, value_dfs).groupBy(
        "system_id", "model", "test", "value"
    )
    counts = grouped.agg(F.sum("n").alias("n")).unionByName(
        systems.select("system_id"), allowMissingColumns=True
    )
    return counts.groupBy("system_id").agg(*map(F.expr, result_exprs))


def passed(*models: str) -> Column:
    """Return a predicate on run_tests output that is true when all tests of the given models passed."""
    return F.expr(" AND ".join(f"array_max({model}.failures) = 0" for model in models))


def unpivot_test_results(
    results: DataFrame, tests: Mapping[str, Sequence[DataTest]]
) -> DataFrame:
    """Unpivot run_tests output into system_id, model_name, column_name, test_name and failures."""
    structs_sql = ", ".join(
        f"named_struct('model_name', '{model}', 'column_name', '{test.column}', 'test_name', '{test.name}', "
        f"'failures', {model}.failures[{index}])"
        for model, model_tests in tests.items()
        for index, test in enumerate(model_tests)
    )
    return results.selectExpr("system_id", f"inline(array({structs_sql}))")


def preaggregate_for_tests(
    df: DataFrame, tests: Sequence[DataTest], keys: Sequence[str], *measures: Column
) -> DataFrame:
    """Pre-aggregate a large model by keys while preserving its run_tests results.

    This lets a model's tests and its downstream mart share one scan of the raw table. A key produces
    multiple output rows when a test needs to distinguish between its input rows.
    """
    group_cols = list(
        dict.fromkeys([*keys, *(test.column for test in tests if test.name == UNIQUE)])
    )
    not_null_cols = list(
        dict.fromkeys(test.column for test in tests if test.column not in group_cols)
    )
    null_flags = {f"_no_{name}": F.col(name).isNull() for name in not_null_cols}
    representative_values = [F.max(name).alias(name) for name in not_null_cols]
    grouped = df.withColumns(null_flags).groupBy(*group_cols, *null_flags)
    return grouped.agg(
        F.count("*").alias(_WEIGHT_COLUMN), *representative_values, *measures
    ).drop(*null_flags)


def find_not_null_failures(df: DataFrame, tests: Sequence[DataTest]) -> DataFrame:
    """Return each row once per not-null test that it fails, with the tested column in column_name."""
    failed_cols = [
        F.when(F.col(test.column).isNull(), test.column)
        for test in tests
        if test.name == NOT_NULL
    ]
    return df.withColumn("column_name", F.explode(F.array(*failed_cols))).dropna(
        subset="column_name"
    )


def _conditional_sum_sql(model: str, test_index: int, value_sql: str) -> str:
    return f"sum(if(model = '{model}' AND test = {test_index}, {value_sql}, 0))"
