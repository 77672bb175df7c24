"""Change detection between full snapshots of the product catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillstone.operators.frames import union_with_label


def diff_catalogues(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the products 'added', 'removed' or 'changed' between two Silver catalogues, with their lowest prices.

    Product ids are not unique, so each id's set of (name, category, price) combinations is compared. Duplicate rows
    and change timestamps are ignored.
    """
    snapshots = union_with_label({"old": old_df, "new": new_df}, "side").where(
        "product_id IS NOT NULL"
    )
    variants = snapshots.groupBy(
        "product_id", "product_name", "category", "unit_price"
    ).agg(expr("any(side = 'old') AS in_old"), expr("any(side = 'new') AS in_new"))
    products = variants.groupBy("product_id").agg(
        expr("""CASE WHEN NOT any(in_old) THEN 'added'
                    WHEN NOT any(in_new) THEN 'removed'
                    WHEN any(in_old != in_new) THEN 'changed' END AS change_type"""),
        expr("min(if(in_old, unit_price, NULL)) AS old_price"),
        expr("min(if(in_new, unit_price, NULL)) AS new_price"),
    )
    return products.where("change_type IS NOT NULL")
