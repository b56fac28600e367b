from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

import pytest

from shelfcast.operators import rollups, staging
from tests.support.tables import make_input_df, line, listing


def test_clean_products_trims_only_spaces_and_fills_only_nulls_with_unknown(spark):
    listings = [
        listing(1, brand_name="  ÖL\t", manufacturer_name=None),
        listing(2, brand_name="  "),
        listing(None),
    ]
    cleaned_df = staging.clean_products(make_input_df(spark, "raw_products", listings))
    assert sorted(
        cleaned_df.select("product_id", "brand_name", "manufacturer_name").collect()
    ) == [
        (1, "öl\t", "unknown"),
        (2, "", "ölund mills"),
    ]
    assert sorted(staging.clean_products(cleaned_df).collect()) == sorted(
        cleaned_df.collect()
    )


@pytest.mark.parametrize(
    ("price", "cost", "margin", "share"),
    [
        (10, 6, "4", "0.4"),
        (8, 7.9996, "0.0004", "0.0001"),
        (8, 8.00005, "-0.0001", "0"),
        (0, 6, "-6", None),
        (0.01, 20000, "-19999.99", None),
    ],
)
def test_margins_round_half_away_from_zero_and_are_null_where_undefined(
    spark, price, cost, margin, share
):
    sales_df = make_input_df(
        spark,
        "raw_sales",
        [line(quantity=3, price=price, total_weighted_landing_price=cost)],
    )
    staged_row = staging.clean_sales(sales_df).first()
    assert (staged_row.gross_margin, staged_row.margin_pct) == (
        Decimal(margin),
        share and Decimal(share),
    )


def test_margin_pct_matches_decimal_division_at_and_near_rounding_ties(spark):
    rng, lines, expected = random.Random(3), [], []
    for _ in range(3_000):
        price = (
            Decimal(
                rng.choice([1, 2, 200]) * rng.randrange(1, 4 * 10 ** rng.randrange(8))
            )
            / 100
        )
        cost_at_tie = (
            price
            * (rng.randrange(int(10**12 / max(price, 5_000))) + Decimal("0.5"))
            / 10_000
        )
        cost = abs(
            round(cost_at_tie, 6) + rng.choice([-1, 0, 0, 1]) * Decimal("0.000001")
        )
        margin_pct = ((price - cost) / price).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        lines.append(line(price=price, total_weighted_landing_price=cost))
        expected.append(margin_pct if abs(margin_pct) < 10_000 else None)
    assert [
        row.margin_pct
        for row in staging.clean_sales(
            make_input_df(spark, "raw_sales", lines)
        ).collect()
    ] == expected


def test_every_line_is_staged_or_quarantined_with_all_failure_reasons(spark):
    sales_df = make_input_df(
        spark,
        "raw_sales",
        [
            line(),
            line(product=None, quantity=0),
            line(total_weighted_landing_price=None),
        ],
    )
    assert [row.id for row in staging.clean_sales(sales_df, keep=["id"]).collect()] == [
        1
    ]
    assert dict(
        staging.get_invalid_sales(sales_df).select("id", "reasons").collect()
    ) == {
        2: ["missing_product", "invalid_quantity"],
        3: ["invalid_cost"],
    }


def test_equal_average_prices_are_identical_doubles_regardless_of_line_count(spark):
    lines = [
        line(on=day_offset, price=0.1)
        for day_offset, count in enumerate([1, 3, 7, 49])
        for _ in range(count)
    ]
    daily_df = rollups.sales_daily(
        staging.clean_sales(make_input_df(spark, "raw_sales", lines))
    )
    assert {
        row.avg_selling_price for row in daily_df.select("avg_selling_price").collect()
    } == {0.1}


def test_max_quantity_and_price_do_not_overflow(spark):
    max_value_line = line(
        quantity=2**31 - 1, price=99_999_999.99, total_discount_amount=None
    )
    daily_row = rollups.sales_daily(
        staging.clean_sales(make_input_df(spark, "raw_sales", [max_value_line] * 3))
    ).first()
    assert (daily_row.total_quantity, daily_row.avg_selling_price) == (
        3 * (2**31 - 1),
        99_999_999.99,
    )
    assert (
        daily_row.total_discount,
        daily_row.has_discount,
        daily_row.discount_rate,
    ) == (None, 0, None)
