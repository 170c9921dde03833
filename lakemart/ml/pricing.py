"""Price elasticity of demand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def estimate_category_elasticity(
    order_items: DataFrame, products: DataFrame
) -> DataFrame:
    """Estimate elasticity per category as the OLS slope of log quantity on log price, with product fixed effects.

    With fixed effects, the slope is a ratio of summed per-product moments, which a single aggregation computes.
    It is null if no product in the category was sold at more than one price.
    """
    valid_items = order_items.filter(
        (F.col("quantity") > 0) & (F.col("unit_price") > 0)
    )
    log_quantity = F.log("quantity")
    log_price = F.log("unit_price")
    price_varies = F.min("unit_price") < F.max("unit_price")
    moments = valid_items.groupBy("product_id").agg(
        F.count("*").alias("lines"),
        F.when(price_varies, F.regr_sxy(log_quantity, log_price)).alias("sxy"),
        F.when(price_varies, F.regr_sxx(log_quantity, log_price)).alias("sxx"),
    )
    return (
        moments.join(products.select("product_id", "category"), "product_id")
        .groupBy("category")
        .agg(
            F.sum("lines").alias("line_count"),
            F.count("*").alias("product_count"),
            F.try_divide(F.sum("sxy"), F.sum("sxx")).alias("elasticity"),
        )
    )
