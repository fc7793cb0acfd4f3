"""Inventory reports: stock and value rollups, top products by value, and stock shortfalls."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.money import exact_sum
from tallymill.functions.numeric import is_missing
from tallymill.operators.projection import with_columns_once
from tallymill.operators.ranking import top_n_per_group
from tallymill.plans.orders.lines import is_open_line
from tallymill.plans.products.cleaning import read_cleaned_products
from tallymill.sources.tables import read_table


def product_inventory_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Roll up stock and inventory value by category and brand, by category, and overall."""
    inventory_value = F.nanvl("inventory_value", F.lit(0.0))
    rollup_df = (
        read_cleaned_products(spark, tables)
        .rollup("category", "brand")
        .agg(
            _grain().alias("grain"),
            F.count("*").alias("product_count"),
            F.count_if("is_available").alias("available_count"),
            F.coalesce(F.sum("stock"), F.lit(0)).alias("total_stock"),
            exact_sum(inventory_value).alias("total_value"),
            exact_sum(F.when(F.col("is_available"), inventory_value)).alias(
                "available_value"
            ),
        )
    )
    return rollup_df.select(
        "grain", *[name for name in rollup_df.columns if name != "grain"]
    )


def product_top_inventory(
    spark: SparkSession, tables: str, count: int = 10
) -> DataFrame:
    """Return the top `count` products by inventory value in each category."""
    products_df = read_cleaned_products(spark, tables)
    valid_df = with_columns_once(
        products_df, {"inventory_value": F.col("inventory_value")}
    ).filter(~is_missing(F.col("inventory_value")))
    order_by = [F.desc("inventory_value"), "product_id"]
    return top_n_per_group(
        valid_df, ["category"], order_by, count, "value_rank"
    ).select(
        "product_id",
        "category",
        "value_rank",
        "name",
        "brand",
        "inventory_value",
        "is_available",
    )


def product_stock_shortfall(spark: SparkSession, tables: str) -> DataFrame:
    """Return the products whose open order quantity exceeds their available stock.

    Order lines are deduplicated, so a line ingested twice counts only once.
    """
    quantity = F.col("l_quantity")
    demand_df = (
        read_table(spark, tables, "order_lines")
        .filter(is_open_line() & (quantity > 0) & ~F.isnan(quantity))
        .select(
            F.col("l_partkey").alias("product_id"),
            "l_orderkey",
            "l_linenumber",
            quantity,
        )
        .distinct()
        .groupBy("product_id")
        .agg(
            F.count_distinct("l_orderkey").alias("open_orders"),
            F.sum(quantity).alias("open_quantity"),
        )
    )
    usable_stock = F.when(
        F.col("is_available"), F.greatest("stock", F.lit(0))
    ).otherwise(0)
    supply_df = read_cleaned_products(spark, tables).withColumn(
        "usable_stock", usable_stock
    )
    shortfall = (F.col("open_quantity") - F.col("usable_stock")).alias("shortfall")
    return (
        supply_df.join(demand_df, "product_id")
        .select(
            "product_id",
            "category",
            "open_orders",
            "open_quantity",
            "usable_stock",
            shortfall,
        )
        .filter(F.col("shortfall") > 0)
    )


def _grain() -> Column:
    return (
        F.when(F.grouping("category") == 1, "total")
        .when(F.grouping("brand") == 1, "category")
        .otherwise("brand")
    )
