"""Training and scoring for the two lateness classifiers."""

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import ElementwiseProduct, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.numeric import is_finite, clamp_to_finite
from tallymill.operators.split import SEED, TEST, TRAIN, filter_split, split_by_key
from tallymill.operators.training import as_nominal, task_count, prepare_training_data
from tallymill.plans.orders.features import MODEL_INPUTS, read_features
from tallymill.sources.folders import (
    Store,
    materialize,
    resolve_output_folder,
    scratch_space,
)
from tallymill.sources.sinks import write_csv
from tallymill.sources.tables import create_small_dataframe

log = logging.getLogger(__name__)

# Model hyperparameters. Anything not listed uses the Spark ML default.
LOGISTIC_SETTINGS = {"maxIter": 50}
FOREST_SETTINGS = {"numTrees": 20, "maxDepth": 10, "seed": SEED}

PREDICTION_COLUMNS = ("o_orderkey", "is_late", "prediction", "p_on_time", "p_late")

_LINEAR_TASKS, _TREE_TASKS = 2, 4

# A trainer returns None if the training set is empty.
Trainer = Callable[[DataFrame], PipelineModel | None]


@dataclass(frozen=True)
class TrainingSet:
    """Prepared training data with its row count and maximum absolute volume."""

    rows: DataFrame
    row_count: int
    largest_volume: float

    @classmethod
    def of(
        cls, rows: DataFrame, orders: Column, keys: list[str], tasks: int
    ) -> "TrainingSet":
        """Prepare training rows, dropping infinite volumes. `orders` is each row's order count."""
        volume = F.abs("total_volume")
        finite = is_finite(volume)
        row_count, max_volume, excluded_count = rows.agg(
            F.count_if(finite),
            F.max(F.when(finite, volume)),
            F.sum(F.when(~finite, orders)),
        ).first()
        if excluded_count:
            log.warning(
                "%d orders of infinite volume are not learnt from", excluded_count
            )
        prepared = prepare_training_data(
            rows.filter(finite), keys, task_count(row_count, tasks)
        )
        return cls(prepared, row_count, max_volume or 0.0)

    def rescaler(self) -> ElementwiseProduct:
        """Build the stage that outputs `scaled` regression inputs, whose squares cannot overflow.

        The volume is divided by a power of two, which loses no precision and does not affect the fit.
        """
        factor = math.ldexp(1, -math.frexp(max(self.largest_volume, 1))[1])
        factors = [factor if name == "total_volume" else 1.0 for name in MODEL_INPUTS]
        return ElementwiseProduct(
            scalingVec=factors, inputCol="features", outputCol="scaled"
        )

    def fit(self, *stages: ElementwiseProduct | Estimator) -> PipelineModel | None:
        """Fit a pipeline of the assembler and `stages`. Return None if there are no rows."""
        if self.row_count == 0:
            log.warning("there are no orders to learn from; every order gets even odds")
            return None
        return Pipeline(stages=[build_assembler(), *stages]).fit(self.rows)


def build_assembler() -> VectorAssembler:
    """Build the stage that assembles the model inputs into the `features` vector."""
    return VectorAssembler(inputCols=list(MODEL_INPUTS), outputCol="features")


def split_examples(features: DataFrame, store: Store = materialize) -> DataFrame:
    """Assign each order a `split` and materialize the result for reuse across training passes."""
    return store(split_by_key(features, "o_orderkey"))


def weighted_cases(orders: DataFrame) -> TrainingSet:
    """Build regression training data: distinct feature and label rows, weighted by order count.

    The weighted rows give the same likelihood as the individual orders. Since volumes and lead
    times repeat, the row count grows far more slowly than the number of orders.
    """
    keys = [*MODEL_INPUTS, "is_late"]
    with scratch_space(orders.sparkSession) as store:
        weighted_rows = store(orders.groupBy(*keys).agg(F.count("*").alias("orders")))
        return TrainingSet.of(weighted_rows, F.col("orders"), keys, _LINEAR_TASKS)


def labelled_orders(orders: DataFrame) -> TrainingSet:
    """Build forest training data: one row per order, as each tree draws a bootstrap sample."""
    examples = orders.select(
        "o_orderkey", *MODEL_INPUTS, as_nominal(F.col("is_late"), "label", 2)
    )
    # Sort by features: similar rows follow similar tree paths, which is much faster when adjacent.
    return TrainingSet.of(
        examples, F.lit(1), [*reversed(MODEL_INPUTS), "o_orderkey"], _TREE_TASKS
    )


def fit_forest(rows: TrainingSet, **settings: object) -> PipelineModel | None:
    """Fit the random forest on `labelled_orders`, with `settings` overriding `FOREST_SETTINGS`."""
    return rows.fit(RandomForestClassifier(**(FOREST_SETTINGS | settings)))


def train_forest(orders: DataFrame, **settings: object) -> PipelineModel | None:
    """Fit the random forest on rows of the feature table."""
    return fit_forest(labelled_orders(orders), **settings)


def train_logistic(orders: DataFrame) -> PipelineModel | None:
    """Fit the logistic regression, with an intercept and no regularization."""
    # Do not mark the label as binary: with that metadata, Spark ML always predicts class 1 when
    # the training data contains only one class, even if it is class 0.
    regression = LogisticRegression(
        labelCol="is_late", weightCol="orders", **LOGISTIC_SETTINGS
    )
    training_set = weighted_cases(orders)
    return training_set.fit(
        training_set.rescaler(), regression.setFeaturesCol("scaled")
    )


TRAINERS: dict[str, Trainer] = {
    "logistic_regression": train_logistic,
    "random_forest": train_forest,
}


def model_names(spark: SparkSession) -> DataFrame:
    """Return one row per `model` name in `TRAINERS`."""
    return create_small_dataframe(spark, [(name,) for name in TRAINERS], "model string")


def score(model: PipelineModel | None, orders: DataFrame) -> DataFrame:
    """Add `prediction`, `p_on_time` and `p_late`. Both probabilities are 0.5 if `model` is None."""
    inputs = [clamp_to_finite(F.col(name)).alias(name) for name in MODEL_INPUTS]
    df = orders.select(F.struct("*").alias("order"), *inputs)
    probabilities = F.lit([0.5, 0.5])
    if model is not None:
        df = model.transform(df)
        probabilities = vector_to_array(F.col("probability"))
    p_on_time = F.col("chances")[0]
    p_late = F.col("chances")[1]
    return df.select("order", probabilities.alias("chances")).select(
        "order.*",
        (p_late > 0.5).cast("int").alias("prediction"),
        p_on_time.alias("p_on_time"),
        p_late.alias("p_late"),
    )


def predict_held_out(examples: DataFrame, trainer: Trainer) -> DataFrame:
    """Train on the training split of `split_examples` and score the test split."""
    scored = score(trainer(filter_split(examples, TRAIN)), filter_split(examples, TEST))
    return scored.select(*PREDICTION_COLUMNS)


def export_predictions(examples: DataFrame, model_name: str, output: str) -> DataFrame:
    """Train a model and write its test predictions to `<output>/predictions/<model_name>`."""
    predictions = materialize(predict_held_out(examples, TRAINERS[model_name]))
    write_csv(predictions, f"{output}/predictions/{model_name}")
    return predictions


def order_train_test_split(spark: SparkSession, tables: str) -> DataFrame:
    """Assemble each order's feature vector and assign the order to the training or test split."""
    examples = build_assembler().transform(
        split_by_key(read_features(spark, tables), "o_orderkey")
    )
    feature_array = vector_to_array(F.col("features")).alias("features")
    return examples.select("o_orderkey", feature_array, "is_late", "split")


def order_logistic_predictions(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train the logistic model, then score and export the held-out orders."""
    return _all_orders_with_predictions(spark, tables, output, "logistic_regression")


def order_forest_predictions(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train the random forest, then score and export the held-out orders."""
    return _all_orders_with_predictions(spark, tables, output, "random_forest")


def _all_orders_with_predictions(
    spark: SparkSession, tables: str, output: str | None, model_name: str
) -> DataFrame:
    examples = split_examples(read_features(spark, tables))
    predictions = export_predictions(
        examples, model_name, resolve_output_folder(spark, output, model_name)
    )
    train_rows = filter_split(examples, TRAIN).select("o_orderkey", "is_late", "split")
    test_rows = predictions.withColumn("split", F.lit(TEST))
    return train_rows.unionByName(test_rows, allowMissingColumns=True)
