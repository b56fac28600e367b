from __future__ import annotations

from datetime import date
from statistics import stdev

import pytest

from shelfcast.operators import features, segments, time_series
from tests.support.compare import assert_same_rows
from tests.support.tables import make_daily_facts, day


def test_history_features_use_prior_sale_days_and_exclude_current_day(spark):
    daily_df = make_daily_facts(spark, [(1, 3 * i, i, 10) for i in range(1, 41)])
    first, *_, last = (
        features.add_demand_history(daily_df).orderBy("sale_date").collect()
    )
    assert (
        first.qty_lag1,
        first.rolling_mean_7,
        first.price_lag1,
        first.price_change_pct,
    ) == (0, 0, 0, None)
    assert (last.qty_lag1, last.qty_lag7, last.qty_lag28, last.rolling_max_30) == (
        39,
        33,
        12,
        39,
    )
    assert (last.rolling_mean_7, last.rolling_mean_30, last.product_avg_qty) == (
        36.5,
        25,
        20,
    )
    assert last.rolling_std_7 == pytest.approx(stdev(range(34, 40)))
    assert (last.price_change_pct, last.product_age_days) == (0, 117)


def test_history_features_do_not_leak_future_sales(spark):
    facts = [
        (product, offset, 1 + offset * product % 5, 10 + offset % 3)
        for product in (1, 2)
        for offset in range(40)
    ]
    actual_df = features.add_demand_history(make_daily_facts(spark, facts)).filter(
        f"sale_date < DATE '{day(30)}'"
    )
    assert_same_rows(
        actual_df,
        features.add_demand_history(
            make_daily_facts(spark, [fact for fact in facts if fact[1] < 30])
        ),
    )


def test_new_years_sunday_is_weekday_zero_in_last_iso_week_of_previous_year(spark):
    offset = (date(2023, 1, 1) - day(0)).days
    row = features.add_demand_history(
        make_daily_facts(spark, [(1, offset, 1, 10)])
    ).first()
    assert (
        row.day_of_week,
        row.is_weekend,
        row.week_of_year,
        row.year,
        row.day_of_year,
    ) == (0, 1, 52, 2023, 1)


@pytest.mark.parametrize(
    ("revenues", "classes"),
    [
        ([80, 15, 5], "ABC"),
        ([96, 4], "CC"),
        ([0, 0], "CC"),
        ([0.1] * 20, "A" * 16 + "BBBC"),
    ],
    ids=["on the borders", "giant", "no revenue", "ties"],
)
def test_abc_classes(spark, revenues, classes):
    daily_df = make_daily_facts(
        spark, [(product, 0, 1, revenue) for product, revenue in enumerate(revenues)]
    )
    assert (
        "".join(row.abc_class for row in sorted(segments.abc_xyz(daily_df).collect()))
        == classes
    )


def test_xyz_boundary_values_fall_in_more_variable_class(spark):
    histories = [[7], [1, 2, 3], [1, 1, 1, 5]]
    facts = [
        (product, offset, qty, 1)
        for product, history in enumerate(histories)
        for offset, qty in enumerate(history)
    ]
    rows = sorted(segments.abc_xyz(make_daily_facts(spark, facts)).collect())
    assert [row.cov for row in rows] == pytest.approx([0, 0.5, 1])
    assert [row.xyz_class for row in rows] == ["X", "Y", "Z"]


def test_decomposition_recovers_linear_trend_and_weekly_seasonality(spark):
    pattern = [3, -1, -2, 0, 1, 4, -5]
    facts = [
        (1, offset, 20 + 2 * offset + pattern[offset % 7], 1) for offset in range(28)
    ] + [(2, offset, 5, 1) for offset in range(13)]
    rows = sorted(
        time_series.decompose_product_demand(make_daily_facts(spark, facts)).collect()
    )
    assert [row.seasonal for row in rows] == pattern * 4
    assert [row.trend for row in rows] == [None] * 3 + [
        20 + 2 * offset for offset in range(3, 25)
    ] + [None] * 3
    assert {row.residual for row in rows} == {None, 0}


def test_flags_sales_gaps_as_stockouts_only_for_steady_sellers(spark):
    closed_day = 25
    steady_sales = [
        (1, offset, 4, 1)
        for offset in [*range(20), *range(23, 40)]
        if offset != closed_day
    ]
    other_sales = [
        (2, offset, 1, 1) for offset in range(40) if offset != closed_day
    ] + [(3, offset, 1, 1) for offset in range(0, 40, 6)]
    gaps_df = time_series.detect_sales_gaps(
        make_daily_facts(spark, steady_sales + other_sales), max_chance=0.001
    )
    assert gaps_df.collect() == [(1, day(19), day(23), 3, pytest.approx(22**-3), 12)]
