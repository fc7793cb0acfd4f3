"""Lateness by supplier, trade lane, product category, ship mode and month."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.operators.projection import explode_records
from tallymill.operators.ranking import percentile, rank_descending
from tallymill.operators.skew import is_hot_key
from tallymill.plans.orders.features import read_features
from tallymill.plans.orders.lines import delay_days, order_line_features
from tallymill.plans.products.cleaning import read_cleaned_products
from tallymill.sources.folders import materialize
from tallymill.sources.tables import fits_broadcast, read_table

# A theta sketch retains 2^14 keys: exact up to that cardinality, about 0.8% relative error above.
_SKETCH_BITS = 14


def supplier_lateness_scorecard(spark: SparkSession, tables: str) -> DataFrame:
    """Compute lateness metrics per supplier, ranked by late ratio within each country."""
    days_late = F.when(F.col("is_late") == 1, delay_days())
    supplier_metrics = (
        order_line_features(spark, tables)
        .groupBy("l_suppkey", "s_nationkey")
        .agg(
            *_line_counts(),
            F.count_distinct("o_orderkey").alias("order_count"),
            F.avg("is_late").alias("late_ratio"),
            F.avg(days_late).alias("avg_days_late"),
            F.max(days_late).alias("max_days_late"),
            F.avg("expected_lead_time").alias("avg_expected_lead_time"),
        )
    )
    return rank_descending(
        supplier_metrics, ["s_nationkey"], "late_ratio", "nation_rank"
    )


def supplier_rolling_lateness(
    spark: SparkSession, tables: str, days: int = 90
) -> DataFrame:
    """Compute the late line ratio over the trailing `days` days, per supplier and receipt date.

    Daily and trailing counts share one window, so lines are shuffled by supplier only once.
    Hot suppliers are pre-aggregated by day, which limits their partitions to one row per date.
    Counts are differences of running totals because Spark recomputes a sliding frame for each row.
    """
    day_no = F.unix_date("l_receiptdate").alias("day_no")
    lines = materialize(
        order_line_features(spark, tables).select("l_suppkey", day_no, "is_late")
    )
    is_hot = is_hot_key(lines, "l_suppkey")
    hot_daily_counts = (
        lines.filter(is_hot).groupBy("l_suppkey", "day_no").agg(*_line_counts())
    )
    non_hot_lines = lines.filter(~is_hot).select(
        "l_suppkey",
        "day_no",
        F.lit(1).alias("line_count"),
        F.col("is_late").alias("late_lines"),
    )
    window = Window.partitionBy("l_suppkey").orderBy("day_no")

    def trailing_sum(col_name: str, num_days: int) -> Column:
        running_total = F.sum(col_name).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        expired = F.sum(col_name).over(
            window.rangeBetween(Window.unboundedPreceding, -num_days)
        )
        return running_total - F.coalesce(expired, F.lit(0))

    counts = {
        "day_lines": trailing_sum("line_count", 1),
        "day_late_lines": trailing_sum("late_lines", 1),
        "trailing_lines": trailing_sum("line_count", days),
        "trailing_late_lines": trailing_sum("late_lines", days),
    }
    is_last_row_of_day = ~F.lead("day_no").over(window).eqNullSafe(F.col("day_no"))
    return (
        hot_daily_counts.unionByName(non_hot_lines)
        .withColumns({**counts, "ends_day": is_last_row_of_day})
        .filter("ends_day")
        .select(
            "l_suppkey", F.date_from_unix_date("day_no").alias("l_receiptdate"), *counts
        )
        .withColumn(
            "trailing_late_ratio",
            F.col("trailing_late_lines") / F.col("trailing_lines"),
        )
    )


def trade_lane_lateness(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate volume, expected lead time and lateness by supplier and customer country."""
    lanes = (
        order_line_features(spark, tables)
        .groupBy("s_nationkey", "c_nationkey", "logistic_distance")
        .agg(
            *_line_counts(),
            F.avg("is_late").alias("late_ratio"),
            F.sum("l_quantity").alias("total_volume"),
            F.avg("expected_lead_time").alias("avg_expected_lead_time"),
        )
    )
    countries = read_table(spark, tables, "countries").select("n_nationkey", "n_name")
    keys = lanes.columns[:2]
    measures = lanes.columns[2:]
    return (
        lanes.join(
            countries.toDF("s_nationkey", "supplier_nation"), "s_nationkey", "left"
        )
        .join(countries.toDF("c_nationkey", "customer_nation"), "c_nationkey", "left")
        .select(*keys, "supplier_nation", "customer_nation", *measures)
    )


def category_lateness(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate lateness by product category. Lines with no matching product form one group.

    Joining a large catalogue spreads each order's lines across partitions, so the distinct order
    count shuffles nearly one row per line. To keep those rows narrow, they hold only the order key
    and a category ID. Measures go in separate rows that are pre-aggregated before the shuffle.
    """
    products, categories = _index_categories(read_cleaned_products(spark, tables))
    join_condition = F.col("l_partkey") == F.col("product_id")
    lines = order_line_features(spark, tables).join(products, join_condition, "left")
    if not fits_broadcast(products):
        lines = lines.select("category_no", _explode_order_and_amount_rows())
    return (
        lines.groupBy("category_no")
        .agg(
            *_line_counts(counted="is_late"),
            F.count_distinct("o_orderkey").alias("order_count"),
            F.sum("l_quantity").alias("total_volume"),
        )
        .join(categories, "category_no", "left")
        .select(
            F.col("category_no").isNotNull().alias("in_catalog"),
            "category",
            "line_count",
            "late_lines",
            "order_count",
            (F.col("late_lines") / F.col("line_count")).alias("late_ratio"),
            "total_volume",
        )
    )


def monthly_order_lateness(spark: SparkSession, tables: str) -> DataFrame:
    """Compute monthly feature means and late order share, alongside the prior-year share."""
    monthly_metrics = (
        read_features(spark, tables, "o_orderdate")
        .groupBy(F.trunc("o_orderdate", "month").alias("order_month"))
        .agg(
            F.count("*").alias("order_count"),
            F.sum("is_late").alias("late_orders"),
            F.avg("is_late").alias("late_share"),
            F.avg("total_volume").alias("mean_volume"),
            F.avg("avg_expected_lead_time").alias("mean_lead_time"),
            F.avg("avg_logistic_distance").alias("mean_distance"),
        )
    )
    month_window = Window.partitionBy(F.month("order_month")).orderBy(
        F.year("order_month")
    )
    prior_year_share = F.max("late_share").over(month_window.rangeBetween(-1, -1))
    return monthly_metrics.withColumn("late_share_year_before", prior_year_share)


def approx_delay_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute p50, p90 and p99 delays by ship mode, for domestic and cross-border lines.

    Delays are whole days, so a histogram is as compact as a sketch and gives exact results.
    """
    group_cols = ["l_shipmode", "logistic_distance"]
    histogram = (
        order_line_features(spark, tables)
        .groupBy(*group_cols, delay_days().alias("delay"))
        .agg(F.count("*").alias("lines"))
    )
    # The date range limits the distinct delays per group, so a plain window is safe from skew.
    group_window = Window.partitionBy(*group_cols)
    totals = {
        "lines_before": F.sum("lines").over(group_window.orderBy("delay"))
        - F.col("lines"),
        "lines_total": F.sum("lines").over(group_window),
    }
    return (
        histogram.withColumns(totals)
        .groupBy(*group_cols)
        .agg(
            F.sum("lines").alias("line_count"),
            *[
                percentile("delay", "lines", p).alias(f"p{p}_delay")
                for p in (50, 90, 99)
            ],
        )
    )


def approx_late_customers(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate distinct customers and orders with late lines, by supplier country and year.

    Rollup subtotals union the finest-grain sketches. A merged theta sketch retains the smallest
    key hashes, so estimates are unaffected by row order or duplicates.
    """
    keys = {"customers_hit": "o_custkey", "orders_hit": "o_orderkey"}
    sketches = (
        order_line_features(spark, tables)
        .filter(F.col("is_late") == 1)
        .groupBy("s_nationkey", F.year("l_receiptdate").alias("receipt_year"))
        .agg(
            F.count("*").alias("late_lines"),
            *[
                F.theta_sketch_agg(key, _SKETCH_BITS).alias(name)
                for name, key in keys.items()
            ],
        )
    )
    estimates = [
        F.theta_sketch_estimate(F.theta_union_agg(c, _SKETCH_BITS)).alias(c)
        for c in keys
    ]
    grain = (
        F.when(F.isnull("s_nationkey"), "total")
        .when(F.isnull("receipt_year"), "nation")
        .otherwise("year")
    )
    return (
        sketches.rollup("s_nationkey", "receipt_year")
        .agg(F.sum("late_lines").alias("late_lines"), *estimates)
        .select(grain.alias("grain"), "*")
    )


def _index_categories(products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return lookups from `product_id` and from `category` (including null) to `category_no`.

    Materializing them keeps the generated IDs stable and gives Spark real sizes for join planning.
    """
    names = products.select("category").distinct()
    categories = materialize(
        names.withColumn("category_no", F.monotonically_increasing_id())
    )
    indexed = products.join(
        categories, products["category"].eqNullSafe(categories["category"])
    )
    return materialize(indexed.select("product_id", "category_no")), categories


def _explode_order_and_amount_rows() -> Column:
    """Explode each line into two rows: one with only the order key, one with only the measures."""
    null = F.lit(None)
    order_key = {"o_orderkey": F.col("o_orderkey"), "is_late": null, "l_quantity": null}
    measures = {
        "o_orderkey": null,
        "is_late": F.col("is_late"),
        "l_quantity": F.col("l_quantity"),
    }
    return explode_records([order_key, measures])


def _line_counts(counted: str = "*") -> list[Column]:
    return [F.count(counted).alias("line_count"), F.sum("is_late").alias("late_lines")]
