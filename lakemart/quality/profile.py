"""Exact column profiles for choosing checks and detecting skewed keys."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakemart.session import create_local_dataframe

_COUNTS = ("row_count", "null_count", "distinct_count", "top_count")


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's row, null and distinct counts, top value frequency and maximum string length."""
    profiles = reduce(
        DataFrame.unionByName,
        (
            _profile_table(df).withColumn("table_name", F.lit(name))
            for name, df in tables.items()
        ),
    )
    columns = [
        (name, column, index)
        for name, df in tables.items()
        for index, column in enumerate(df.columns)
    ]
    columns_df = create_local_dataframe(
        profiles.sparkSession,
        columns,
        "table_name string, column_name string, index int",
    )
    return columns_df.join(profiles, ["table_name", "index"], "left").select(
        "table_name",
        "column_name",
        *(F.zeroifnull(metric).alias(metric) for metric in _COUNTS),
        "max_length",
    )


def _profile_table(df: DataFrame) -> DataFrame:
    """Profile all columns with one scan and one shuffle of distinct values.

    Values are unpivoted into one column per data type, which preserves their types.
    """
    dtypes = list(dict.fromkeys(field.dataType for field in df.schema))
    value_cols = [f"slot_{type_index}" for type_index in range(len(dtypes))]
    stack_args = [
        expr
        for index, field in enumerate(df.schema)
        for expr in (
            F.lit(index),
            *(
                F.col(field.name) if dtype == field.dataType else F.lit(None)
                for dtype in dtypes
            ),
        )
    ]
    grouped = df.select(
        F.stack(F.lit(len(df.columns)), *stack_args).alias("index", *value_cols)
    ).groupBy("index", *value_cols)

    is_null = reduce(and_, (F.col(name).isNull() for name in value_cols))
    string_col = (
        F.col(value_cols[dtypes.index(StringType())])
        if StringType() in dtypes
        else F.lit(None).cast("string")
    )
    return (
        grouped.count()
        .groupBy("index")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(is_null, F.col("count"))).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
            F.max(F.when(~is_null, F.col("count"))).alias("top_count"),
            F.max(F.length(string_col)).cast("bigint").alias("max_length"),
        )
    )
