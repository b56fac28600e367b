"""Build model features for future dates.

A product's *state* holds what is needed to compute features for its next sale day: first and last sale date, number
of sale days, total quantity, and the last seven sale days' quantities in ``recent``, newest first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    desc,
    expr,
    flatten,
    lead,
    lit,
    sort_array,
)

from shelfcast.functions.dates import calendar_columns

RECENT_DAYS = 7
PRICE_COLUMNS = ["avg_selling_price", "discount_rate", "has_discount"]


def product_state(daily: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Return one state row per product, including ``extra_columns`` from its latest sale day."""
    newest_first = Window.partitionBy("product_id").orderBy(desc("sale_date"))
    full_window = newest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    recent = array(
        *[
            lead("total_quantity", offset).over(newest_first)
            for offset in range(RECENT_DAYS)
        ]
    )
    return (
        daily.select(
            "product_id",
            F.min("sale_date").over(full_window).alias("first_sale_date"),
            F.max("sale_date").over(full_window).alias("last_sale_date"),
            count("*").over(full_window).alias("active_days"),
            F.sum("total_quantity").over(full_window).alias("units"),
            recent.alias("recent"),
            "sale_date",
            *extra_columns,
        )
        .filter("sale_date = last_sale_date")
        .withColumn("recent", array_compact("recent"))
        .drop("sale_date")
    )


def update_product_state(prev_state: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Return the new state of the products in ``updates``, whose ``total_quantity`` increased by ``added_quantity``.

    ``prev_state`` is an earlier result. Its ``recent_days`` keep their dates so late-arriving sales merge in order.
    """
    partials = updates.selectExpr(
        "product_id",
        "sale_date AS first_sale_date",
        "bigint(total_quantity = added_quantity) AS active_days",
        "added_quantity AS units",
        "array(struct(sale_date, total_quantity)) AS recent_days",
    )
    if prev_state is not None:
        partials = partials.union(
            prev_state.join(
                updates.select("product_id"), "product_id", "left_semi"
            ).select(*partials.columns)
        )
    # Deduplicate by date. Totals only increase, so the largest entry, which sorts first, is the latest.
    deduplicated = "filter(entries, (day, i) -> i = 0 OR day.sale_date != get(entries, i - 1).sale_date)"
    return (
        partials.groupBy("product_id")
        .agg(
            F.min("first_sale_date").alias("first_sale_date"),
            expr("max(recent_days[0].sale_date) AS last_sale_date"),
            *[F.sum(name).alias(name) for name in ("active_days", "units")],
            sort_array(flatten(collect_list("recent_days")), asc=False).alias(
                "entries"
            ),
        )
        .selectExpr(
            "* EXCEPT (entries)",
            f"slice({deduplicated}, 1, {RECENT_DAYS}) AS recent_days",
        )
        .withColumn("recent", col("recent_days.total_quantity"))
    )


def build_product_state(daily: DataFrame, master: DataFrame) -> DataFrame:
    """Build each listed product's state with its latest price, discount and categories, filling nulls with 0."""
    categories = master.select("product_id", "l1_category_id", "l2_category_id")
    state = product_state(daily, PRICE_COLUMNS).join(categories, "product_id")
    return state.fillna(0, ["discount_rate", "l1_category_id", "l2_category_id"])


def history_feature_columns() -> dict[str, Column]:
    """Return next-day lag and rolling features derived from the state, matching the feature table's definitions."""
    week = f"slice(recent, 1, {RECENT_DAYS - 1})"
    mean = f"aggregate({week}, 0D, (total, q) -> total + q) / size({week})"
    sum_of_squares = f"aggregate({week}, 0D, (total, q) -> total + pow(q - {mean}, 2))"
    return {
        "qty_lag1": expr("recent[0]"),
        "qty_lag7": expr(f"coalesce(get(recent, {RECENT_DAYS - 1}), 0)"),
        "rolling_mean_7": expr(mean),
        "rolling_std_7": expr(
            f"sqrt({sum_of_squares} / greatest(size({week}) - 1, 1))"
        ),
        "product_avg_qty": expr("units / active_days"),
    }


def with_next_day_features(state: DataFrame) -> DataFrame:
    """Add ``prediction_date`` (the day after the last sale) and its features, assuming an unchanged price."""
    return state.withColumn(
        "prediction_date", date_add("last_sale_date", 1)
    ).withColumns(
        {
            **calendar_columns("prediction_date"),
            **history_feature_columns(),
            "price_change_pct": lit(0.0),
            "product_age_days": datediff("prediction_date", "first_sale_date"),
        }
    )


def advance_state(state: DataFrame, quantity: str) -> DataFrame:
    """Advance the state by one day, recording ``quantity`` as that day's sales."""
    return state.withColumns(
        {
            "last_sale_date": date_add("last_sale_date", 1),
            "active_days": expr("active_days + 1"),
            "units": expr(f"units + {quantity}"),
            "recent": expr(
                f"slice(concat(array({quantity}), recent), 1, {RECENT_DAYS})"
            ),
        }
    )
