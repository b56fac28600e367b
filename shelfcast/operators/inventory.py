"""Backtest reorder policies by simulating inventory against actual daily demand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    datediff,
    explode,
    expr,
    sequence,
    sort_array,
    struct,
)

from shelfcast.operators.features import product_date_window
from shelfcast.operators.replenishment import (
    BASELINE_DAYS,
    BASELINE_POLICY,
    ReorderPolicy,
    compute_undiscounted_orders,
    with_baseline_quantiles,
)
from shelfcast.operators.rollups import PRODUCT_DAY_KEYS
from shelfcast.operators.time_series import last_day

# SQL for each policy's order-up-to level (on hand plus on order) on a ``day`` in a product's ``days`` array.
_TARGETS = {"rolling": "day.target", "static": "days[0].target"}


def replay_policies(
    daily: DataFrame, segments: DataFrame, policy: ReorderPolicy = BASELINE_POLICY
) -> DataFrame:
    """Return inventory metrics per product and policy, simulated over days preceded by a full baseline period.

    Each day depends on the previous one, so a product's days are folded as one array, bounded by the date range.
    """
    day = struct(
        "sale_date",
        col("reorder_qty").alias("target"),
        expr("nvl(total_quantity, 0) AS demand"),
    )
    outcomes = (
        f"'{name}', {_build_replay_sql(target, policy.lead_time_days)}"
        for name, target in _TARGETS.items()
    )
    return (
        compute_undiscounted_orders(_compute_daily_baselines(daily), segments, policy)
        .groupBy("product_id")
        .agg(
            sort_array(collect_list(day)).alias("days"),
            F.sum(day["demand"]).alias("demand_units"),
        )
        .selectExpr("*", f"explode(map({', '.join(outcomes)})) AS (policy, outcome)")
        .selectExpr(
            "product_id",
            "policy",
            "days[0].target AS opening_stock",
            "demand_units",
            *[
                f"outcome.{name}"
                for name in ("lost_units", "ordered_units", "stockout_days")
            ],
            "outcome.stock_days / size(days) AS mean_stock",
            "outcome.stock AS closing_stock",
            "outcome.on_order",
        )
    )


def _compute_daily_baselines(daily: DataFrame) -> DataFrame:
    """Compute the fallback forecast for each product and calendar day from the preceding days."""
    date_ranges = (
        daily.groupBy("product_id")
        .agg(F.min("sale_date").alias("first"))
        .withColumn("last", last_day(daily))
    )
    return with_baseline_quantiles(
        date_ranges.select(
            "product_id", "first", explode(sequence("first", "last")).alias("sale_date")
        )
        .join(
            daily.select(*PRODUCT_DAY_KEYS, "total_quantity"), PRODUCT_DAY_KEYS, "left"
        )
        .withColumn(
            "sold",
            collect_list("total_quantity").over(
                product_date_window().rowsBetween(-BASELINE_DAYS, -1)
            ),
        )
        .filter(datediff("sale_date", "first") >= BASELINE_DAYS)
    )


def _build_replay_sql(target: str, lead_time_days: int) -> str:
    """Build the SQL fold over ``days``: receive the oldest order, order up to the target, then fulfill demand."""
    available = "(past.stock + past.orders[0])"
    order_qty = f"greatest({target} - past.stock - past.on_order, 0)"
    closing_stock = f"greatest({available} - day.demand, 0)"
    lost_sales = f"greatest(day.demand - {available}, 0)"
    # Map each accumulator field to its initial value and daily update expression.
    state = {
        "stock": ("days[0].target", closing_stock),
        "orders": (
            f"array_repeat(0L, {lead_time_days})",
            f"array_append(slice(past.orders, 2, {lead_time_days}), {order_qty})",
        ),
        "on_order": ("0L", f"past.on_order - past.orders[0] + {order_qty}"),
        "ordered_units": ("0L", f"past.ordered_units + {order_qty}"),
        "lost_units": ("0L", f"past.lost_units + {lost_sales}"),
        "stockout_days": ("0L", f"past.stockout_days + int({lost_sales} > 0)"),
        "stock_days": ("0L", f"past.stock_days + {closing_stock}"),
    }
    initial, update = (
        ", ".join(f"{exprs[step]} AS {name}" for name, exprs in state.items())
        for step in (0, 1)
    )
    return f"aggregate(days, struct({initial}), (past, day) -> struct({update}))"
