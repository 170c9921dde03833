"""Row-level diff for reconciling two tables that should be identical."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def diff_tables(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return the keys whose rows differ, using null-safe equality. Both tables must be unique by ``key``.

    ``difference`` is ``missing`` (source only), ``surplus`` (target only) or ``changed``. For changed rows,
    ``changed_columns`` lists the columns that differ. Columns that exist only in the target are ignored.
    """
    value_cols = [name for name in source.columns if name != key]
    expected = F.col("_wanted")
    actual = F.col("_found")
    joined = source.select(key, F.struct(*value_cols).alias("_wanted")).join(
        target.select(key, F.struct(*value_cols).alias("_found")), key, "full"
    )
    diff_type = (
        F.when(actual.isNull(), "missing")
        .when(expected.isNull(), "surplus")
        .otherwise("changed")
    )
    changed_cols = F.concat_ws(
        ",",
        *(
            F.when(~expected[name].eqNullSafe(actual[name]), name)
            for name in value_cols
        ),
    )
    return joined.filter(~expected.eqNullSafe(actual)).select(
        key,
        diff_type.alias("difference"),
        F.when(diff_type == "changed", changed_cols).alias("changed_columns"),
    )
