"""Persist a fitted model's arrays to any Spark-writable location, so it can be fitted once and reused across corpora."""

from __future__ import annotations

import io
import json
from collections.abc import Mapping
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from lakemart.session import create_local_dataframe


def save_model(
    spark: SparkSession, folder: str, metadata: Mapping[str, Any], packed: bytes
) -> None:
    """Write one Parquet row to a new folder: the metadata as JSON and the arrays from :func:`pack_arrays`."""
    row = json.dumps(metadata), packed
    create_local_dataframe(spark, [row], "details string, arrays binary").write.parquet(
        folder
    )


def load_model(spark: SparkSession, folder: str) -> tuple[dict[str, Any], bytes]:
    metadata_json, packed = spark.read.parquet(folder).first()
    return json.loads(metadata_json), packed


def pack_arrays(arrays: Mapping[str, np.ndarray]) -> bytes:
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    return buffer.getvalue()


def unpack_arrays(packed: bytes) -> dict[str, np.ndarray]:
    return dict(np.load(io.BytesIO(packed)))
