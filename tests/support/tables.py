"""Builders for small input tables. All products, cities and sales are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.schemas import (
    PRODUCT_SCHEMA,
    SALES_LINE_SCHEMA,
    TABLE_SCHEMAS,
    to_ddl,
)

FIRST_DAY = date(2022, 11, 21)
MAX_ID = 2**63 - 1

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(14,6)": pa.decimal128(14, 6),
}
_DAYS = 75
_CITIES = [
    "Arlow",
    "Arlow",
    "Brixa",
    " Brixa ",
    "brixa",
    "Corvo\t",
    "Émont",
    "",
    "  ",
    None,
]


def day(offset: int) -> date:
    return FIRST_DAY + timedelta(days=offset)


def timestamp_at_hour(hours: float) -> datetime:
    return datetime.combine(FIRST_DAY, datetime.min.time()) + timedelta(hours=hours)


def line(
    product: int | None = 1,
    on: int | None = 0,
    quantity: int | None = 1,
    price: float | None = 10,
    **more,
) -> dict:
    """Build an order line with valid defaults."""
    return {
        "date_": None if on is None else day(on),
        "city_name": "Arlow",
        "order_id": 1,
        "cart_id": 1,
        "dim_customer_key": 1,
        "procured_quantity": quantity,
        "unit_selling_price": price,
        "total_discount_amount": 0,
        "product_id": product,
        "total_weighted_landing_price": 6,
        **more,
    }


def listing(product: int | None = 1, category: int | None = 10, **more) -> dict:
    return {
        "product_id": product,
        "product_name": f" Item {product} ",
        "unit": "1 KG",
        "product_type": "Grocery",
        "brand_name": "Ölund",
        "manufacturer_name": "Ölund Mills",
        "l0_category": "Pantry",
        "l1_category": f"Shelf {category}",
        "l2_category": "Boxed\t",
        "l0_category_id": 1,
        "l1_category_id": category,
        "l2_category_id": category and 10 * category + (product or 0) % 2,
        **more,
    }


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build input table ``name``. The first column defaults to a 1-based row number; other missing values are null."""
    schema = TABLE_SCHEMAS[name]
    numbered_rows = [
        {next(iter(schema)): row_number, **row}
        for row_number, row in enumerate(rows, start=1)
    ]

    def build_column(column: str, data_type: str) -> pa.Array:
        values = [row.get(column) for row in numbered_rows]
        if data_type.startswith("decimal"):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        return pa.array(values, _ARROW_TYPES[data_type])

    return pa.table(
        {
            column: build_column(column, data_type)
            for column, data_type in schema.items()
        }
    )


def make_input_df(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(name, rows), to_ddl(TABLE_SCHEMAS[name])
    )


def make_daily_facts(
    spark: SparkSession, facts: Iterable[tuple[int, int, int, float]]
) -> DataFrame:
    """Build undiscounted daily facts from (product ID, day offset, quantity, price) tuples."""
    rows = [
        {
            "product_id": product,
            "sale_date": day(offset),
            "total_quantity": quantity,
            "avg_selling_price": float(price),
        }
        for product, offset, quantity, price in facts
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows)).selectExpr(
        "*", "0 AS has_discount", "0D AS discount_rate"
    )


def add_input_file(source: str | Path, name: str, table: pa.Table) -> None:
    """Atomically add a Parquet file to the input table ``name``."""
    table_dir = Path(source, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, table_dir / ".arriving")
    (table_dir / ".arriving").rename(
        table_dir / f"{len(list(table_dir.iterdir())):03d}.parquet"
    )


def write_source(source_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to ``source_dir`` and return its path. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        add_input_file(source_dir, name, make_arrow_table(name, tables.get(name, [])))
    return str(source_dir)


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build small tables with nulls, duplicates, extreme values and skew (one product has a third of the lines)."""
    rng = random.Random(7)
    sales = _make_sales(rng)
    return {
        "raw_sales": sales,
        "raw_products": _make_products(),
        "sales_feed": _make_change_feed(rng, len(sales)),
        "product_updates": _make_product_updates(),
        "sales_csv": [
            {"file_name": "sales.csv", "line": text} for text in SALES_EXPORT_LINES
        ],
        "products_csv": [{"line": text} for text in PRODUCT_EXPORT_LINES],
        "service_requests": _make_requests(rng),
        "stock_counts": _make_stock_counts(rng),
    }


def _make_sales(rng: random.Random) -> list[dict]:
    daily_rates = {
        1: 14,
        2: 6,
        3: 5,
        4: 4,
        5: 3,
        6: 2,
        7: 2,
        8: 1,
        9: 0.7,
        10: 0.3,
        99: 2,
    }
    lines = []
    for product, rate in daily_rates.items():
        for day_offset in (
            day_offset for day_offset in range(_DAYS) if day_offset != 33
        ):
            price_factor = (
                rng.choice([0.8, 0.9, 1, 1, 1.1, 1.25]) if product != 5 else 1
            )
            for _ in range(
                math.floor(
                    rate * price_factor**-1.5 * rng.uniform(0.7, 1.3) + rng.random()
                )
            ):
                order_index = rng.randrange(12)
                sale = line(
                    product,
                    day_offset,
                    rng.choice([1, 1, 1, 2, 3]),
                    round(price_factor * (9.9 + product), 2),
                )
                sale.update(
                    city_name=rng.choice(_CITIES),
                    order_id=100 * day_offset + order_index,
                    dim_customer_key=(7 * day_offset + order_index) % 90,
                    total_discount_amount=rng.choice([0, 0, 0, 0, 0, 0, 0, 1.5]),
                    total_weighted_landing_price=round(rng.uniform(3, 20), 5),
                )
                lines.append(sale)
    for column in SALES_LINE_SCHEMA:
        lines += [{**sale, column: None} for sale in rng.sample(lines, 6)]
    lines += [
        *rng.sample(lines, 10),
        *[line(2, 3, quantity) for quantity in (0, -2)],
        line(2, 3, price=-4),
        line(2, 3, price=-4, total_weighted_landing_price=None),
        line(2, 3, total_weighted_landing_price=-0.5),
        line(3, 4, total_discount_amount=-30),
        line(3, 5, total_discount_amount=10.01),
        line(11, 2, price=0, total_discount_amount=2),
        line(
            11,
            9,
            price=0.01,
            total_weighted_landing_price=99_999_999.999999,
            total_discount_amount=None,
        ),
        line(11, 40, price=8, total_weighted_landing_price=7.9996),
        *[line(product, 20, price=33.33) for product in (13, 12, -5)],
        line(14, 8, total_weighted_landing_price=None),
        line(
            MAX_ID,
            74,
            order_id=MAX_ID,
            cart_id=-MAX_ID,
            total_weighted_landing_price=10.00005,
        ),
    ]
    rng.shuffle(lines)
    return lines


def _make_products() -> list[dict]:
    categories = {
        1: 10,
        2: 10,
        3: 10,
        4: 20,
        5: 30,
        6: 20,
        7: None,
        8: 20,
        9: 40,
        10: 40,
        11: 40,
        12: 40,
        50: 50,
    }
    return [
        *[listing(product, category) for product, category in categories.items()],
        listing(2, 10, product_name="ITEM 2"),
        listing(3, 20, brand_name=None, l0_category_id=None),
        listing(13, 40, brand_name="  ", manufacturer_name=None),
        listing(-5, 40, brand_name=" ÖLUND ", manufacturer_name=None),
        listing(MAX_ID, 40, brand_name=" Ölund", product_name="long " * 900),
        {**dict.fromkeys(PRODUCT_SCHEMA), "product_id": 14},
        listing(None),
        listing(None),
    ]


def _make_change_feed(rng: random.Random, num_sales: int) -> list[dict]:
    ids = [
        None,
        *rng.sample(range(1, num_sales), 25),
        *range(num_sales + 1, num_sales + 60),
    ]
    changes = []
    for change_id in range(1, 160):
        payload = line(
            rng.choice([1, 1, 2, 9, 10, 12, 60, 99, None]),
            rng.choice([3, 33, 75, 75, 76, 77, None]),
        )
        payload.update(
            procured_quantity=rng.choice([0, 1, 1, 2, 9, None]),
            total_discount_amount=rng.choice([0, 0.25, None]),
            order_id=rng.randrange(9),
        )
        received_at = rng.choice(
            [None, *[timestamp_at_hour(24 * _DAYS + rng.uniform(44, 52))] * 9]
        )
        changes.append(
            {
                "change_id": change_id,
                "received_at": received_at,
                "id": rng.choice(ids),
                **payload,
            }
        )
    return _shuffle_with_duplicates(rng, changes)


def _make_product_updates() -> list[dict]:
    def make_delete(product: int) -> dict:
        return {"deleted": True, "product_id": product}

    updates = [
        *[
            make_delete(6),
            listing(6, 10, deleted=False),
            listing(8, 10),
            make_delete(8),
            make_delete(404),
        ],
        *[
            listing(99, 20),
            listing(60, 40, brand_name=None),
            listing(4, None),
            listing(None),
        ],
    ]
    changes = [
        {"change_id": n, "changed_at": timestamp_at_hour(-n), **update}
        for n, update in enumerate(updates, start=1)
    ]
    return changes[::-1] + changes[:3]


def _make_requests(rng: random.Random) -> list[dict]:
    endpoints = [
        *["forecast", "elasticity", "segment", "recommendation"] * 3,
        "Recommendation",
        "segment ",
        None,
    ]
    requests = [
        {
            "request_id": request_id,
            "requested_at": rng.choice([None, timestamp_at_hour(request_id)]),
            "endpoint": rng.choice(endpoints),
            "product_id": rng.choice([1, 1, 1, 2, 3, 5, 7, 9, 50, 99, 404, None]),
            "category_id": rng.choice([10, 20, 30, 50, 404, None]),
            "upcoming_discount": rng.choice([True, False, None]),
        }
        for request_id in range(1, 240)
    ]
    return _shuffle_with_duplicates(rng, requests)


def _make_stock_counts(rng: random.Random) -> list[dict]:
    counts = [
        {
            "count_id": count_id,
            "counted_at": rng.choice(
                [None, *[timestamp_at_hour(24 * 70 + 6 * shift) for shift in range(3)]]
            ),
            "product_id": rng.choice([1, 1, 2, 3, 10, 12, 99, None]),
            "city_name": rng.choice(_CITIES),
            "on_hand": rng.choice([-2, 0, 3, 8, 20, None]),
        }
        for count_id in range(1, 150)
    ]
    return _shuffle_with_duplicates(rng, counts)


def _shuffle_with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Duplicate every fifth row and return all rows in random order."""
    return rng.sample(rows + rows[::5], len(rows) + len(rows[::5]))


# Synthetic CSV export lines, some deliberately malformed, mapped to their expected rejection reason (if any).
SALES_EXPORT_LINES = {
    "id,unnamed_0_1,unnamed_0,date_": None,
    None: None,
    "": None,
    "1,0,0,2022-11-01,Arlow,5,6,7,2,10.00,0.00,1,6.5": None,
    '2,0,0, 2022-11-01 ," Brixa, ""old"" town ",5,6,7,2.5,10.005,-0.005, 12.0 ,6.0000005': None,
    '3,,"",,"",,,,-2.5,,,,': None,
    "4,0,0,2022-11-01, back\\slash #1 ,5,6,7,2,99999999.99,0,9223372036854775807,6": None,
    '15,0,0,2022-11-01,"two\r\nlines",5,6,7,2,10,0,1,6': None,
    "16,0,0,2022-11-01,two\nlines\x00,5,6,7,2,10,0,1,6": None,
    "17,0,0,2022-11-01,Arlow,5,6,7,2,10,0,1,6\r": "unreadable_total_weighted_landing_price",
    '5,0,0,2022-11-01,"Arlow,5,6,7,2,10,0,1,6': "unclosed_quote",
    "6,0,0,2022-11-01,Arlow,5,6,7,2,10,0,1": "wrong_field_count",
    "7,0,0,2022-11-01,Arlow,5,6,7,2,10,0,1,6,": "wrong_field_count",
    "   ": "wrong_field_count",
    "8,0,0,2022-02-30,Arlow,5,6,7,2,10,0,1,6": "unreadable_date_",
    "9,0,0,01/11/2022,Arlow,5,6,7,2,10,0,1,6": "unreadable_date_",
    "10,0,0,2022-11-01,Arlow,5,6,7,two,10,0,1,6": "unreadable_procured_quantity",
    "11,0,0,2022-11-01,Arlow,5,6,7,2147483647.5,10,0,1,6": "unreadable_procured_quantity",
    "12,0,0,2022-11-01,Arlow,5,6,7,2,99999999.995,0,1,6": "unreadable_unit_selling_price",
    "13,0,0,2022-11-01,Arlow, ,6,7,2,10,0,1,6": "unreadable_order_id",
    "14,0,0,2022-11-01,Arlow,5,6,7,2,10,1e1,1,6": "unreadable_total_discount_amount",
}
PRODUCT_EXPORT_LINES = {
    "Unnamed: 0,product_id,product_name": None,
    None: None,
    '0,12.0," Crème, ""extra"" ",1 kg,Dairy,,"",Fresh,Cream\t, ,1,10.5,-100.5': None,
    '1,13,"""","""""",",","""a"",""b""",null,NaN,\\N,#,1,10,100': None,
    "not read,,Nameless,,,,,,,,,,": None,
    '2,14,"Open,1 kg,Dairy,A,B,C,D,E,1,10,100': "unclosed_quote",
    "3,15,Short": "wrong_field_count",
    "4,twelve,Oats,1 kg,Cereal,A,B,C,D,E,1,10,100": "unreadable_product_id",
    "5,16,Oats,1 kg,Cereal,A,B,C,D,E,1,9223372036854775808,100": "unreadable_l1_category_id",
}
