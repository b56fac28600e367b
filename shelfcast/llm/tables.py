"""Intermediate tables materialized on shared storage, and salted joins for skewed keys."""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import Any, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from shelfcast.session import eager_shuffle_cleanup, new_scratch_path

T = TypeVar("T")

# Keys with more rows than this are split into salt buckets of about this size.
LANE_ROWS = 1_000
# Caps the broadcast list of hot keys. Any key beyond the cap holds under 1/100,000 of the rows.
MAX_HOT_KEYS = 100_000
# Exact duplicate rows stay in one bundle up to this size.
BUNDLE_BYTES = 4 << 20

_BUNDLES_PER_TASK = 32
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": 16 << 20,
}


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` on shared storage so they survive executor loss, and free their shuffle files."""
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    with eager_shuffle_cleanup(spark):
        rows.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def part_count(rows: DataFrame, size: Column, part_size: int) -> int:
    """Return the partition count for a target ``part_size``, and at least ``spark.sql.shuffle.partitions``."""
    return _partition_count(
        rows.sparkSession, rows.agg(F.sum(size)).first()[0], part_size
    )


def _partition_count(spark: SparkSession, total: int | None, part_size: int) -> int:
    return max(
        math.ceil((total or 0) / part_size),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def assign_bundles(
    rows: DataFrame, row_key: Column, size: Column, bundle_bytes: int = BUNDLE_BYTES
) -> tuple[DataFrame, int]:
    """Add a ``bundle`` salt so hash partitioning can distribute duplicates. Return the rows and their ``part_count``.

    ``row_key`` is a compact value shared by duplicate rows. A bundle holds one row, or duplicates whose total ``size``
    is at most ``bundle_bytes``. Usually no key needs a second bundle, and checking this shuffles only the keys.
    Otherwise duplicates are counted within each task and exploded again across many tasks. Bundle numbers depend
    only on row values, so they are deterministic.
    """
    capacity = greatest(floor(bundle_bytes / size), lit(1))
    key_stats = rows.groupBy(row_key).agg(
        F.sum(size).alias("size"), (count("*") > F.min(capacity)).alias("crowded")
    )
    total, has_overflow = key_stats.agg(F.sum("size"), bool_or("crowded")).first()
    num_partitions = _partition_count(rows.sparkSession, total, bundle_bytes)
    if not has_overflow:
        return rows.withColumn("bundle", lit(0).cast("long")), num_partitions
    bundle_starts = sequence(lit(0), col("count") - 1, capacity)
    bundles = (
        rows.groupBy(*rows.columns).count().withColumn("bundle", explode(bundle_starts))
    )
    bundles = bundles.repartition(
        _partition_count(rows.sparkSession, num_partitions, _BUNDLES_PER_TASK),
        row_key,
        "bundle",
    )
    copies = sequence(lit(1), least(capacity, col("count") - col("bundle")))
    return bundles.withColumn("count", explode(copies)).drop("count"), num_partitions


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


class HotKeySalts:
    """Salts for hot keys. ``key_counts`` has one row per key and two columns: the key and its row count."""

    def __init__(self, key_counts: DataFrame):
        hot_keys = key_counts.toDF("key", "size").filter(col("size") > LANE_ROWS)
        hot_keys = hot_keys.select(
            xxhash64("key").alias("hash"), ceil(col("size") / LANE_ROWS).alias("lanes")
        )
        self._hot = (
            hot_keys.orderBy(desc("lanes"), "hash")
            .limit(MAX_HOT_KEYS)
            .groupBy("hash")
            .max("lanes")
        )

    def spread(
        self, rows: DataFrame, key: str, by: Column | str, salt_col: str = "lane"
    ) -> DataFrame:
        """Assign each row to one of its key's salt buckets by hashing ``by``.

        The hash includes the partition id, so rows with the same ``by`` value are also distributed. It does not depend
        on row order within the partition, so a retried task assigns the same salts.
        """
        row_hash = xxhash64(by, spark_partition_id())
        return self._with_lane(
            rows, key, salt_col, lambda num_salts: pmod(row_hash, num_salts)
        )

    def replicate(self, rows: DataFrame, key: str, salt_col: str = "lane") -> DataFrame:
        """Replicate each row across all of its key's salt buckets."""
        return self._with_lane(
            rows,
            key,
            salt_col,
            lambda num_salts: explode(sequence(lit(0), num_salts - 1)),
        )

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        key: str,
        by: Column | str,
        how: str = "inner",
    ) -> DataFrame:
        """Join the skewed ``rows`` with ``lookup`` on the key and salt."""
        salt_col = unique_column_name(rows, "_lane")
        return (
            self.spread(rows, key, by, salt_col)
            .join(self.replicate(lookup, key, salt_col), [key, salt_col], how)
            .drop(salt_col)
        )

    def _with_lane(
        self,
        rows: DataFrame,
        key: str,
        salt_col: str,
        salt_fn: Callable[[Column], Column],
    ) -> DataFrame:
        hash_col = unique_column_name(rows, "_hash")
        num_salts_col = unique_column_name(rows, "_lanes")
        hot_keys = F.broadcast(self._hot.toDF(hash_col, num_salts_col))
        rows = rows.join(hot_keys, xxhash64(key) == col(hash_col), "left")
        return rows.withColumn(salt_col, salt_fn(coalesce(num_salts_col, lit(1)))).drop(
            hash_col, num_salts_col
        )


def broadcast_lazy(
    spark: SparkSession, build: Callable[[Any], T], data: Any
) -> Callable[[], T]:
    """Broadcast ``data`` and return a getter that tasks call to lazily compute ``build(data)``.

    The caller must bound the size of ``data``. Python workers cache broadcast values between tasks, so the built
    object is reused too.
    """
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["data"])
        return cache["built"]

    return get_or_build
