"""Definitions and dependencies of the staging, core and feature tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache, partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import features, rollups, segments, staging
from shelfcast.plans.inputs import InputReader, make_source_reader
from shelfcast.session import materialized
from shelfcast.sources.layout import UNPARTITIONED_LAYOUT, Layout
from shelfcast.sources.warehouse import Warehouse

CLEAN_PRODUCTS = "staging.products_cleaned"
CLEAN_SALES = "staging.sales_cleaned"
DAILY = "core.sales_daily"
DAILY_CITY = "core.sales_daily_city"
PRICES = "core.price_history"
PRODUCTS = "core.products"
SEGMENTS = "feature.abc_xyz"
GEO_INDEX = "feature.geo_demand_index"
FEATURES = "feature.ml_features"

# Listed in dependency order.
TABLE_DEFINITIONS: dict[str, Callable[[Layers], DataFrame]] = {
    CLEAN_PRODUCTS: lambda layers: staging.clean_products(layers.raw("raw_products")),
    CLEAN_SALES: lambda layers: staging.clean_sales(layers.raw("raw_sales")),
    DAILY: lambda layers: rollups.sales_daily(
        layers[CLEAN_SALES], DAILY in layers.wanted_whole
    ),
    DAILY_CITY: lambda layers: rollups.sales_daily_city(
        layers[CLEAN_SALES], DAILY_CITY in layers.wanted_whole
    ),
    PRICES: lambda layers: rollups.price_history(layers[DAILY]),
    PRODUCTS: lambda layers: rollups.build_product_summary(
        layers[CLEAN_PRODUCTS], layers[DAILY]
    ),
    SEGMENTS: lambda layers: segments.abc_xyz(layers[DAILY]),
    GEO_INDEX: lambda layers: rollups.geo_demand_index(
        layers[DAILY], layers[DAILY_CITY]
    ),
    FEATURES: lambda layers: features.build_feature_table(
        layers[DAILY], layers[PRODUCTS], layers[SEGMENTS]
    ),
}

# Tables with per-product history. Files are sorted by product and date, so lookups can skip most of each file.
HISTORY_TABLES = [CLEAN_SALES, DAILY, DAILY_CITY, PRICES, FEATURES]
HISTORY_SORT_KEYS = ("product_id", "sale_date")
# Daily fact columns used by models, segments and the fallback forecast. Omits the far more expensive distinct counts.
DEMAND_FACT_COLUMNS = [
    *HISTORY_SORT_KEYS,
    "total_quantity",
    "avg_selling_price",
    "has_discount",
    "discount_rate",
]

# The feature table without its segment columns, which require ranking the catalog. Never written to the warehouse.
PRODUCT_DAYS = "product_days"


class Layers:
    """Provides access to the layer tables for a single job.

    Tables listed in ``stored`` or written by the job are read from the warehouse. All others are lazy plans over the
    raw tables, so Spark can prune the columns that the job does not use.
    """

    def __init__(
        self, warehouse: Warehouse, reader: InputReader, stored: Iterable[str] = ()
    ):
        self.warehouse = warehouse
        self.raw = reader
        self.wanted_whole: set[str] = set()
        self._tables: dict[str, Callable[[], DataFrame]] = {
            name: partial(warehouse.read, name) for name in stored
        }
        self._plan = cache(self._derive)

    @classmethod
    def open(
        cls, spark: SparkSession, source: str, output: str | None = None
    ) -> Layers:
        """Create an instance that derives the layers from the input tables in ``source``."""
        return cls(Warehouse(spark, output), make_source_reader(spark, source))

    @classmethod
    def built(cls, warehouse: Warehouse, reader: InputReader) -> Layers:
        """Create an instance backed by a previous build. Reading a missing table raises an error."""
        return cls(warehouse, reader, stored=TABLE_DEFINITIONS)

    def __getitem__(self, name: str) -> DataFrame:
        if name == PRODUCT_DAYS and FEATURES in self._tables:
            name = FEATURES
        return self._tables[name]() if name in self._tables else self._plan(name)

    def store(self, *names: str, clustered: bool = False) -> DataFrame:
        """Overwrite the tables, given in dependency order, in a single transaction and return the last one.

        Tables are written concurrently, each waiting only for its dependencies. If ``clustered`` is set, each
        product's history is also co-located in as few files as possible.
        """

        def write_table(name: str) -> DataFrame:
            layout = (
                Layout(order=HISTORY_SORT_KEYS, clustered=clustered)
                if name in HISTORY_TABLES
                else UNPARTITIONED_LAYOUT
            )
            if clustered and name == FEATURES:
                df = features.build_feature_table(
                    self[DAILY], self[PRODUCTS], self[SEGMENTS], clustered=True
                )
                return self.warehouse.replace(name, df, layout, gathered=True)
            if clustered and name in (DAILY, DAILY_CITY):
                # Range partitioning reads its input twice, so materialize it to avoid repeating the aggregation.
                return self.warehouse.replace(
                    name, materialized(self._derive(name)), layout
                )
            return self.warehouse.replace(name, self._derive(name), layout)

        self.wanted_whole.update(names)
        with self.warehouse.transaction(), ThreadPoolExecutor(len(names)) as pool:
            for name in names:
                self._tables[name] = pool.submit(
                    inheritable_thread_target(self.warehouse.spark)(write_table), name
                ).result
            return [self[name] for name in names][-1]

    def adopt(self, *names: str) -> None:
        """Register the tables as stored, so that subsequent reads come from the warehouse."""
        self._tables.update(
            {name: partial(self.warehouse.read, name) for name in names}
        )

    def compute_once(self, name: str, columns: Sequence[str] = ("*",)) -> DataFrame:
        """Materialize the selected columns of a table for reuse within the job, without publishing them."""
        df = materialized(self[name].select(*columns))
        self._tables[name] = lambda: df
        return df

    def master(self) -> DataFrame:
        """Return the product master, deduplicated to one row per product."""
        return staging.deduplicate_products(self.raw("raw_products"))

    def _derive(self, name: str) -> DataFrame:
        if name == PRODUCT_DAYS:
            return features.with_product_attributes(
                features.add_demand_history(self[DAILY]), self[CLEAN_PRODUCTS]
            )
        return TABLE_DEFINITIONS[name](self)
