"""Persist tree models as table rows. Bin edges and trees are plain arrays, so loading executes no stored code."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfcast.models.array_sums import serialize_array, deserialize_array
from shelfcast.models.ensembles import TreeModel
from shelfcast.models.settings import TreeSettings

_SCHEMA = pa.schema(
    {
        "model": pa.string(),
        "inputs": pa.list_(pa.string()),
        "settings": pa.string(),
        "checksum": pa.string(),
        "edges": pa.binary(),
        "constant": pa.float64(),
        "forest": pa.binary(),
        "levels": pa.list_(pa.int32()),
    }
)


def models_to_table(spark: SparkSession, models: Mapping[str, TreeModel]) -> DataFrame:
    rows = [
        {
            "model": name,
            "inputs": model.inputs,
            "settings": json.dumps(asdict(model.settings)),
            "checksum": model.checksum,
            "edges": serialize_array(model.edges),
            "constant": model.constant,
            "forest": serialize_array(model.forest),
            "levels": model.levels,
        }
        for name, model in models.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, _SCHEMA))


def models_from_table(models_df: DataFrame) -> dict[str, TreeModel]:
    return {
        row.model: TreeModel(
            tuple(row.inputs),
            TreeSettings(**json.loads(row.settings)),
            row.checksum,
            deserialize_array(row.edges),
            row.constant,
            deserialize_array(row.forest),
            tuple(row.levels),
        )
        for row in models_df.select(*_SCHEMA.names).collect()
    }
