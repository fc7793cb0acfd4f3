"""Regression estimates for block groups with a missing house value."""

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.numeric import is_finite
from tallymill.operators.split import SEED, TEST, TRAIN, filter_split, split_by_key
from tallymill.operators.training import task_count, prepare_training_data
from tallymill.plans.housing.examples import fit_encoder, tree_bins, with_vector
from tallymill.plans.housing.features import (
    BAND,
    VALUE,
    build_feature_table,
    select_scorable_blocks,
)
from tallymill.sources.folders import materialize, resolve_output_folder
from tallymill.sources.sinks import write_csv
from tallymill.sources.tables import read_table

UNVALUED = "unvalued"

# The depth limit caps this forest at about 40,000 nodes, so it can train on any number of rows.
REGRESSION_SETTINGS = {
    "numTrees": 20,
    "maxDepth": 10,
    "featureSubsetStrategy": "0.6",
    "seed": SEED,
}

_MIN_TASKS = 4


def housing_value_estimates(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    files: int | None = None,
) -> DataFrame:
    """Estimate missing house values with a random forest and export them to `<output>/estimates`.

    The held-out block groups are scored too, and their mean absolute error is written to
    `<output>/metrics`. Rows with an infinite house value are excluded from training.
    """
    output = resolve_output_folder(spark, output, "housing_value_estimates")
    blocks = read_table(spark, tables, "block_groups")
    labelled = split_by_key(build_feature_table(blocks), "block_id")
    unlabelled = select_scorable_blocks(blocks).filter(F.col(BAND).isNull())
    to_score = filter_split(labelled, TEST).unionByName(
        unlabelled.withColumns({"split": F.lit(UNVALUED), VALUE: F.lit(None)})
    )
    base_columns = ["block_id", "split", F.col(VALUE).alias("known_value")]
    train = filter_split(labelled, TRAIN)
    estimates = materialize(
        _add_estimated_value(to_score, train).select(*base_columns, "estimated_value")
    )

    imputed = filter_split(estimates, UNVALUED).select("block_id", "estimated_value")
    write_csv(imputed, f"{output}/estimates", files)
    absolute_error = F.abs(F.col("estimated_value") - F.col("known_value"))
    metrics = F.count("*").alias("test_rows"), F.avg(absolute_error).alias(
        "mean_absolute_error"
    )
    write_csv(filter_split(estimates, TEST).agg(*metrics), f"{output}/metrics")
    return train.select(*base_columns).unionByName(estimates, allowMissingColumns=True)


def _add_estimated_value(blocks: DataFrame, train: DataFrame) -> DataFrame:
    """Add `estimated_value`, which is null if there are no valid training rows."""
    valid_train = train.filter(is_finite(F.col(VALUE)))
    encoder = fit_encoder(valid_train)
    if encoder.row_count == 0:
        return blocks.withColumn("estimated_value", F.lit(None).cast("double"))
    vectors = with_vector(valid_train, encoder).select("block_id", "features", VALUE)
    training_data = prepare_training_data(
        vectors, ["block_id"], task_count(encoder.row_count, _MIN_TASKS)
    )
    regressor = RandomForestRegressor(maxBins=tree_bins(encoder), **REGRESSION_SETTINGS)
    model = (
        regressor.setLabelCol(VALUE)
        .setPredictionCol("estimated_value")
        .fit(training_data)
    )
    return model.transform(with_vector(blocks, encoder))
