"""Exact data profiling for any table: null counts, moments, quartiles, histograms and correlations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, get, lit
from pyspark.sql.types import NumericType

from shelfcast.functions.numeric import correlation_sql, coalesce_zero, fast_round
from shelfcast.functions.text import most_frequent
from shelfcast.operators.ordering import quantile_columns, rank_values, running_total
from shelfcast.operators.reshape import aggregate_to_rows
from shelfcast.session import materialized

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def get_numeric_columns(rows: DataFrame) -> list[str]:
    return [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]


def profile_nulls(rows: DataFrame) -> DataFrame:
    """Return the data type, row count and null counts of every column in a single pass."""
    return aggregate_to_rows(
        rows,
        (
            {
                "column_name": f"'{name}'",
                "data_type": f"'{data_type}'",
                "row_count": "count(*)",
                "null_count": f"count(*) - count({name})",
                "non_null_count": f"count({name})",
            }
            for name, data_type in rows.dtypes
        ),
    )


def profile_numeric_columns(rows: DataFrame) -> DataFrame:
    """Return the count, min, max, mean and sample standard deviation of every numeric column."""
    centred = _centred_id_expressions(rows)
    return aggregate_to_rows(
        rows,
        (
            {
                "column_name": f"'{name}'",
                "value_count": f"count({name})",
                "min_value": f"double(min({name}))",
                "max_value": f"double(max({name}))",
                "mean_value": f"avg(double({name}))",
                "stddev_value": f"stddev_samp({centred.get(name, name)}) * int(min({name}) < max({name}))",
            }
            for name in get_numeric_columns(rows)
        ),
    )


def _centred_id_expressions(rows: DataFrame) -> dict[str, str]:
    """Build SQL that centres each bigint column on one of its values, since large ids lose precision as doubles."""
    ids = rows.select(
        *[name for name, data_type in rows.dtypes if data_type == "bigint"]
    )
    if not ids.columns:
        return {}
    centres = ids.dropna().first() or ids.agg(*map(F.max, ids.columns)).first()
    return {
        name: f"if(({name} < 0) = {centre < 0}, double({name} - {centre}L), double({name}) - {centre}L)"
        for name, centre in centres.asDict().items()
        if centre is not None
    }


def value_counts(rows: DataFrame, names: Sequence[str], data_type: str) -> DataFrame:
    """Return (``column_name``, ``value``, ``count``) for the given columns' non-null values, cast to ``data_type``."""
    casts = ", ".join(f"CAST({name} AS {data_type})" for name in names)
    values = rows.selectExpr(f"posexplode(array({casts})) AS (position, value)").filter(
        "value IS NOT NULL"
    )
    name = get(lit(list(names)), "position").alias("column_name")
    return values.groupBy("position", "value").count().select(name, "value", "count")


def describe(rows: DataFrame) -> DataFrame:
    """Return one row per column: moments and exact quartiles if numeric, otherwise distinct count and mode."""
    numeric_columns = get_numeric_columns(rows)
    text_columns = [name for name in rows.columns if name not in numeric_columns]
    columns_by_profiler = {
        _compute_text_stats: text_columns,
        _compute_numeric_stats: numeric_columns,
    }
    stats = [
        profiler(rows, names)
        for profiler, names in columns_by_profiler.items()
        if names
    ]
    combined_stats = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), stats
    )
    all_columns = rows.sparkSession.tvf.explode(lit(rows.columns)).toDF("column_name")
    return all_columns.join(combined_stats, "column_name", "left").fillna(
        0, ["value_count"]
    )


def _compute_text_stats(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    counts = value_counts(rows, names, "string")
    return counts.groupBy("column_name").agg(
        F.sum("count").alias("value_count"),
        count("*").alias("distinct_count"),
        most_frequent("value").alias("top_value"),
        F.max("count").alias("top_count"),
    )


def _compute_numeric_stats(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute statistics from ranked distinct values, taking moments about the median for numerical stability."""
    ranked = rank_values(value_counts(rows, names, "double"), ["column_name"])
    quartiles = ranked.groupBy("column_name").agg(*quantile_columns(QUARTILES))
    sum_dev, sum_sq_dev = (
        f"sum(count * pow(value - p50, {power}))" for power in (1, 2)
    )
    return (
        ranked.join(broadcast(quartiles), "column_name")
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("value_count"),
            expr(f"max(p50) + {sum_dev} / sum(count) AS mean_value"),
            expr(
                f"sqrt(try_divide({sum_sq_dev} - pow({sum_dev}, 2) / sum(count), sum(count) - 1)) AS stddev_value"
            ),
            F.min("value").alias("min_value"),
            *[F.max(name).alias(name) for name in QUARTILES],
            F.max("value").alias("max_value"),
        )
    )


def compute_histograms(
    rows: DataFrame, names: Sequence[str], bins: int = 100
) -> DataFrame:
    """Compute an equal-width histogram per column, including empty bins. Only the last bin includes its upper edge."""
    counts = value_counts(rows, names, "double").withColumnRenamed(
        "column_name", "feature"
    )
    padding = "if(min(value) = max(value), 0.5D, 0D)"
    ranges = counts.groupBy("feature").agg(
        expr(f"min(value) - {padding} AS low"), expr(f"max(value) + {padding} AS high")
    )
    # Multiply before dividing so rounding error cannot move an integer off a bin edge.
    bin_counts = (
        counts.join(broadcast(ranges), "feature")
        .groupBy(
            "feature",
            expr(
                f"int(least(floor((value - low) * {bins} / (high - low)), {bins - 1})) AS bin"
            ),
        )
        .agg(F.sum("count").alias("row_count"))
    )
    edges = ranges.withColumn(
        "bin", expr(f"explode(sequence(0, {bins - 1}))")
    ).selectExpr(
        "feature",
        "bin",
        f"low + bin * (high - low) / {bins} AS lower_edge",
        f"low + (bin + 1) * (high - low) / {bins} AS upper_edge",
    )
    return edges.join(bin_counts, ["feature", "bin"], "left").withColumn(
        "row_count", coalesce_zero("row_count")
    )


def compute_target_correlations(
    rows: DataFrame, target: str, names: Sequence[str]
) -> DataFrame:
    """Compute each column's correlation with ``target`` over the rows where both are non-null."""
    return aggregate_to_rows(
        rows.dropna(subset=[target]),
        (
            {
                "feature": f"'{name}'",
                "pair_count": f"count({name})",
                "correlation": correlation_sql(
                    name, f"if({name} IS NULL, NULL, {target})"
                ),
            }
            for name in names
        ),
    )


def compute_correlation_matrices(
    rows: DataFrame, matrices: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute named long-format correlation matrices in one pass, dropping rows with a null in any of their columns."""
    return aggregate_to_rows(
        rows.dropna(subset=[name for names in matrices.values() for name in names]),
        (
            {
                "matrix": f"'{matrix}'",
                "column_a": f"'{a}'",
                "column_b": f"'{b}'",
                "correlation": correlation_sql(a, b),
            }
            for matrix, names in matrices.items()
            for a in names
            for b in names
        ),
    )


def compute_drift(rows: DataFrame, names: Sequence[str], is_train: str) -> DataFrame:
    """Measure each column's drift between the training rows (matching ``is_train``) and the remaining test rows.

    ``ks_distance`` is the exact Kolmogorov-Smirnov statistic. ``outside_share`` is the fraction of test values
    outside the training range. Columns are omitted unless they have values in both splits.
    """
    counts = materialized(
        rows.selectExpr(
            f"{is_train} AS is_train", *[f"double({name})" for name in names]
        )
        .unpivot("is_train", list(names), "feature", "value")
        .filter("value IS NOT NULL")
        # Round so that values differing only by floating-point noise are grouped together.
        .groupBy("feature", fast_round(col("value"), 9).alias("value"))
        .agg(
            expr("count_if(is_train) AS train"), expr("count_if(NOT is_train) AS test")
        )
    )
    split_stats = counts.groupBy("feature").agg(
        F.sum("train").alias("train_rows"),
        F.sum("test").alias("test_rows"),
        expr("min(value) FILTER (WHERE train > 0) AS low"),
        expr("max(value) FILTER (WHERE train > 0) AS high"),
    )
    shares = counts.join(
        broadcast(split_stats.filter("train_rows > 0 AND test_rows > 0")), "feature"
    ).selectExpr("*", "train / train_rows - test / test_rows AS gap")
    return (
        running_total(shares, "gap", [col("value")], ["feature"])
        .groupBy("feature")
        .agg(
            expr("sum(value * train) / sum(train) AS train_mean"),
            expr("sum(value * test) / sum(test) AS test_mean"),
            expr("max(abs(running_total)) AS ks_distance"),
            expr(
                "sum(if(value BETWEEN low AND high, 0, test)) / sum(test) AS outside_share"
            ),
        )
    )
