"""End-to-end lateness job: read pipe-delimited files, compare models and export predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.numeric import is_infinite
from tallymill.operators.projection import union_with_label
from tallymill.operators.split import split_counts
from tallymill.plans.orders.features import FEATURE_COLUMNS, build_feature_table
from tallymill.plans.orders.lines import OrderTables, read_order_file
from tallymill.plans.orders.models import (
    TRAINERS,
    export_predictions,
    model_names,
    split_examples,
)
from tallymill.plans.orders.validation import compute_lateness_metrics
from tallymill.session import run_concurrently
from tallymill.sources.folders import materialize, scratch_space
from tallymill.sources.sinks import write_csv
from tallymill.sources.tables import create_small_dataframe


def predict_late_orders(
    spark: SparkSession, source: str, output: str, files: int | None = None
) -> DataFrame:
    """Train and evaluate the lateness classifiers on the five `.tbl` files in a folder.

    Writes CSV under `output`: the order `features`, each model's test `predictions`, the `counts`
    of lines, orders, classes and splits, and the `metrics` of the two models. Returns the metrics.
    """
    with scratch_space(spark) as store:
        features = build_feature_table(
            OrderTables.from_tbl(spark, source), "line_count"
        )
        examples = split_examples(features, store)
        write_csv(examples.select(*FEATURE_COLUMNS), f"{output}/features", files)
        # The distance feature compares nation keys, so the countries table is only counted.
        country_count = read_order_file(spark, source, "countries").count()
        counts = {"countries": country_count, **_count_examples(examples)}
        predictions = run_concurrently(
            spark, lambda m: export_predictions(examples, m, output), TRAINERS
        )
    write_csv(
        create_small_dataframe(spark, counts.items(), "measure string, count bigint"),
        f"{output}/counts",
        1,
    )

    all_predictions = union_with_label(dict(zip(TRAINERS, predictions)), "model")
    count_cols = ("total_orders", "late_orders", "train_rows", "test_rows")
    metrics = materialize(
        compute_lateness_metrics(all_predictions, model_names(spark)).select(
            "model",
            *[F.lit(counts[name]).cast("long").alias(name) for name in count_cols],
            *("tp", "fp", "tn", "fn", "auc", "accuracy", "f1"),
        )
    )
    write_csv(metrics, f"{output}/metrics", files=1, order=["model"])
    return metrics


def _count_examples(examples: DataFrame) -> dict[str, int]:
    is_late = F.col("is_late") == 1
    totals = examples.agg(
        F.coalesce(F.sum("line_count"), F.lit(0)).alias("complete_lines"),
        F.count("*").alias("total_orders"),
        F.count_if(is_late).alias("late_orders"),
        F.count_if(~is_late).alias("on_time_orders"),
        F.count_if(is_infinite(F.col("total_volume"))).alias("infinite_volume_orders"),
        *split_counts(),
    )
    return totals.first().asDict()
