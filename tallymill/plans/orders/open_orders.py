"""Lateness risk scoring for open orders."""

from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.orders.features import (
    MODEL_INPUTS,
    select_feature_table,
    build_feature_table,
    compute_order_sums,
    with_features,
)
from tallymill.plans.orders.lines import OrderTables, is_open_line, order_join_condition
from tallymill.plans.orders.models import score, train_logistic
from tallymill.sources.folders import materialize, resolve_output_folder
from tallymill.sources.sinks import write_csv


def train_on_completed_orders(
    tables: OrderTables, model_path: str
) -> PipelineModel | None:
    """Fit the logistic model on orders with no open lines, then save and reload it.

    Returns None and saves nothing if there are no such orders.
    """
    model = train_logistic(
        build_feature_table(tables).join(
            _get_open_order_keys(tables), order_join_condition(), "left_anti"
        )
    )
    if model is None:
        return None
    model.write().overwrite().save(model_path)
    return PipelineModel.load(model_path)


def open_order_risks(tables: OrderTables, model: PipelineModel | None) -> DataFrame:
    """Score the orders that have an open line, ignoring receipt dates."""
    open_order_lines = tables.lines.join(
        materialize(_get_open_order_keys(tables)), "l_orderkey", "left_semi"
    )
    order_sums = compute_order_sums(
        replace(tables, lines=open_order_lines), received=False
    )
    features = select_feature_table(with_features(order_sums)).select(
        "o_orderkey", *MODEL_INPUTS
    )
    scores = score(model, features)
    return scores.select(*features.columns, "p_late", "prediction")


def score_open_orders(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train on completed orders, save the model to `<output>/model` and score the open orders.

    The scores are exported to `<output>/scores`.
    """
    output = resolve_output_folder(spark, output, "score_open_orders")
    order_tables = OrderTables.from_parquet(spark, tables)
    model = train_on_completed_orders(order_tables, f"{output}/model")
    scores = materialize(open_order_risks(order_tables, model))
    write_csv(scores, f"{output}/scores")
    return scores


def _get_open_order_keys(tables: OrderTables) -> DataFrame:
    return tables.lines.filter(is_open_line()).select("l_orderkey").distinct()
