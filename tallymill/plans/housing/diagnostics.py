"""Feature importances and loss curves for the trained housing models."""

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.operators.one_against_rest import against_rest
from tallymill.plans.housing.examples import Examples, labelled_vectors
from tallymill.plans.housing.features import (
    BAND,
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    read_features,
)
from tallymill.plans.housing.models import train_boosted, train_forest
from tallymill.session import run_concurrently
from tallymill.sources.folders import materialize
from tallymill.sources.tables import create_small_dataframe


def housing_feature_importance(
    spark: SparkSession, tables: str, **settings: object
) -> DataFrame:
    """Rank the sixteen features by the random forest's impurity-based importance.

    Importances sum to 1. The two household-size features are identical, so their importance is
    split between them. `settings` override the forest's default hyperparameters.
    """
    examples = Examples.of(read_features(spark, tables))
    feature_names = [*NUMERIC_FEATURES, *CATEGORICAL_FEATURES]
    importances = [0.0] * len(feature_names)
    if examples.encoder.row_count:
        importances = train_forest(
            examples.learnt, examples.encoder, **settings
        ).importances()
    ranked = sorted(zip(feature_names, importances), key=lambda feature: -feature[1])
    return create_small_dataframe(
        spark,
        [(*feature, rank) for rank, feature in enumerate(ranked, start=1)],
        "feature string, importance double, importance_rank int",
    )


def housing_boosting_curve(
    spark: SparkSession, tables: str, **settings: object
) -> DataFrame:
    """Compute each band's train and test log loss after every boosting iteration.

    `is_best` marks the iteration with the lowest held-out loss; trees after it do not help.
    `settings` override the default boosting hyperparameters.
    """
    examples = Examples.of(read_features(spark, tables))
    points = (
        _compute_loss_curves(examples, settings) if examples.encoder.row_count else []
    )
    curves = create_small_dataframe(
        spark,
        points,
        f"{BAND} string, iteration int, train_loss double, test_loss double",
    )
    loss_rank = F.row_number().over(
        Window.partitionBy(BAND).orderBy("test_loss", "iteration")
    )
    return curves.withColumn(
        "is_best", (loss_rank == 1) & F.col("test_loss").isNotNull()
    )


def _compute_loss_curves(
    examples: Examples, settings: dict[str, object]
) -> list[tuple]:
    encoder = examples.encoder
    models = train_boosted(examples.learnt, encoder, **settings).models
    train_losses = _compute_log_losses(
        models, labelled_vectors(examples.learnt, encoder)
    )
    test_losses = _compute_log_losses(models, labelled_vectors(examples.test, encoder))
    return [
        (band, iteration, *losses)
        for band, label in encoder.listing(BAND).collect()
        for iteration, losses in enumerate(
            zip(train_losses[label], test_losses[label]), start=1
        )
    ]


def _compute_log_losses(
    models: list[GBTClassificationModel], vectors: DataFrame
) -> list[list[float | None]]:
    """Return the per-iteration log loss of each label's model. Losses are None for empty input."""
    vectors = materialize(vectors)
    if vectors.isEmpty():
        return [[None] * model.getNumTrees for model in models]

    def compute_curve(label: int) -> list[float]:
        # Spark ML reports the deviance, which is twice the log loss.
        deviances = models[label].evaluateEachIteration(against_rest(vectors, label))
        return [deviance / 2 for deviance in deviances]

    return run_concurrently(vectors.sparkSession, compute_curve, range(len(models)))
