"""Product version history with validity intervals (SCD Type 2).

Updates can be heavily skewed towards one product, so states are numbered with `running_totals` and
adjacent rows are matched by a self-join on that number instead of a window partitioned by product.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.ranking import top_n_per_group, running_totals
from tallymill.plans.products.catalog import clean_changes
from tallymill.plans.products.cleaning import CLEAN_CELLS, clean_products
from tallymill.sources.folders import resolve_output_folder, scratch_space
from tallymill.sources.sinks import write_parquet
from tallymill.sources.tables import read_table


def product_version_history(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write each product's versions and their validity intervals to `<output>/history`.

    Updates that leave the cleaned record unchanged create no version, and a withdrawal only closes
    one. `valid_from` is null for the initial catalogue; `valid_to` is null for current versions.
    """
    path = f"{resolve_output_folder(spark, output, 'product_version_history')}/history"
    products, updates = (
        read_table(spark, tables, n) for n in ("products", "product_updates")
    )
    with scratch_space(spark) as store:
        states = store(_number_states(_build_states(products, updates)))
        lagged = _with_offset_value(states, -1, F.col("record").alias("before"))
        changes = store(
            _number_states(lagged.filter(~F.col("record").eqNullSafe(F.col("before"))))
        )
        history = (
            _with_offset_value(changes, 1, F.col("changed_at").alias("valid_to"))
            .filter(F.col("record").isNotNull())
            .select(
                "product_id",
                "version_no",
                F.col("changed_at").alias("valid_from"),
                "valid_to",
                "update_id",
                "record.*",
            )
        )
        write_parquet(history, path)
    return spark.read.schema(history.schema).parquet(path)


def _build_states(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the cleaned `record` per product and change timestamp, or null for a withdrawal."""
    keys = ["product_id", "changed_at"]
    deduplicated = clean_changes(
        top_n_per_group(updates, keys, [F.desc("update_id")], 1, "place")
    )
    initial_states = clean_products(products).withColumn("withdrawn", F.lit(False))
    record = F.when(~F.col("withdrawn"), F.struct(*CLEAN_CELLS)).alias("record")
    states = deduplicated.unionByName(initial_states, allowMissingColumns=True)
    return states.select(*keys, "update_id", record)


def _number_states(states: DataFrame) -> DataFrame:
    """Add a per-product row index (`place`) and a `version_no` that does not count withdrawals."""
    counts = {"states": F.lit(1), "listed": F.col("record").isNotNull().cast("int")}
    totals = running_totals(
        states.withColumns(counts), ["product_id"], ["changed_at"], [*counts]
    )
    return totals.select(
        "product_id",
        "changed_at",
        "update_id",
        "record",
        F.col("states_before").alias("place"),
        (F.col("listed_before") + 1).cast("int").alias("version_no"),
    )


def _with_offset_value(states: DataFrame, offset: int, column: Column) -> DataFrame:
    """Add `column` from the product's state `offset` rows ahead (lead, or lag if negative)."""
    shifted = states.select(
        "product_id", (F.col("place") - offset).alias("place"), column
    )
    return states.join(shifted, ["product_id", "place"], "left")
