"""Year-over-year feature drift, used to decide when to retrain."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.projection import explode_records
from tallymill.operators.ranking import running_totals
from tallymill.plans.orders.features import MODEL_INPUTS, read_features

_GROUP_KEY = ["feature", "order_year"]
_COUNT_COLUMNS = ["orders", "earlier_orders"]


def order_feature_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each feature's distribution in each order year with the previous year's.

    `ks_distance` is the exact Kolmogorov-Smirnov distance: the maximum difference between the two
    years' empirical CDFs, from 0 for identical distributions to 1 for non-overlapping ones. A year
    is included only if both it and the previous year have orders.
    """
    year = F.year("o_orderdate").alias("order_year")
    value_counts = (
        read_features(spark, tables, "o_orderdate")
        .unpivot(year, list(MODEL_INPUTS), "feature", "value")
        .groupBy(*_GROUP_KEY, "value")
        .count()
    )
    order_count = F.col("count")
    zero = F.lit(0).cast("long")
    year_records = explode_records(
        [
            {
                "order_year": F.col("order_year"),
                "orders": order_count,
                "earlier_orders": zero,
            },
            {
                "order_year": F.col("order_year") + 1,
                "orders": zero,
                "earlier_orders": order_count,
            },
        ]
    )
    paired_counts = (
        value_counts.select("feature", "value", year_records)
        .groupBy(*_GROUP_KEY, "value")
        .agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])
    )
    cdf_diff = F.abs(_cumulative_share("orders") - _cumulative_share("earlier_orders"))
    return (
        running_totals(paired_counts, _GROUP_KEY, ["value"], _COUNT_COLUMNS)
        .groupBy(*_GROUP_KEY)
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("earlier_orders").alias("order_count_year_before"),
            F.max(cdf_diff).alias("ks_distance"),
        )
        .filter(F.col("ks_distance").isNotNull())
    )


def _cumulative_share(column: str) -> Column:
    return F.try_divide(
        F.col(f"{column}_before") + F.col(column), F.col(f"{column}_total")
    )
