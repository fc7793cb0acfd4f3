"""Predict value bands for a stream of block groups using a pretrained random forest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallymill.operators.encoding import CategoryEncoder
from tallymill.operators.forest import Forest
from tallymill.operators.forest_table import ForestTable
from tallymill.plans.housing.examples import fit_encoder, rows_to_learn
from tallymill.plans.housing.features import (
    BAND,
    build_feature_table,
    select_scorable_blocks,
)
from tallymill.plans.housing.models import predict_bands, train_forest
from tallymill.sources.batch_log import BatchLog
from tallymill.sources.folders import Store, list_committed_folders
from tallymill.sources.sinks import write_parquet
from tallymill.streaming.plumbing import for_each_batch


def save_band_forest(
    blocks_df: DataFrame,
    model_folder: str,
    max_rows: int | None = None,
    **forest_params: object,
) -> None:
    """Train and save the forest and its category indexes.

    Training uses all complete raw block groups, limited to `max_rows` if given. The indexes are
    written last, so their presence marks a fully saved model. Such a model is never overwritten,
    which keeps predictions consistent across stream restarts.
    """
    if "indexes" in list_committed_folders(blocks_df.sparkSession, model_folder):
        return
    features_df = build_feature_table(blocks_df)
    if max_rows is not None:
        features_df = rows_to_learn(features_df, max_rows)
    encoder = fit_encoder(features_df)
    if encoder.row_count == 0:
        raise ValueError("there is no complete block group to learn value bands from")
    train_forest(features_df, encoder, as_table=True, **forest_params).save(
        f"{model_folder}/forest"
    )
    write_parquet(encoder.indexes, f"{model_folder}/indexes")


def start_band_scoring(
    blocks_df: DataFrame, model_folder: str, output: str, interval: str | None = None
) -> StreamingQuery:
    """Score incoming block groups with a saved forest, appending to `<output>/predictions`."""
    spark = blocks_df.sparkSession
    encoder = CategoryEncoder.of(spark.read.parquet(f"{model_folder}/indexes"))
    forest_path = f"{model_folder}/forest"
    forest = (ForestTable if ForestTable.is_saved(spark, forest_path) else Forest).load(
        spark, forest_path
    )

    def process_batch(batch_df: DataFrame, batch_number: int, store: Store) -> None:
        predictions_df = predict_bands(
            forest, encoder, batch_df, keep=["block_id", BAND]
        ).select("block_id", F.col(BAND).alias("known_band"), "predicted_band")
        _open_predictions(spark, output).append(batch_number, store(predictions_df))

    return for_each_batch(
        select_scorable_blocks(blocks_df), output, process_batch, interval
    )


def read_band_predictions(spark: SparkSession, output: str) -> DataFrame:
    """Read the predictions written so far by `start_band_scoring`."""
    return _open_predictions(spark, output).read()


def _open_predictions(spark: SparkSession, output: str) -> BatchLog:
    schema = "block_id bigint, known_band string, predicted_band string"
    return BatchLog(spark, f"{output}/predictions", schema, ["block_id"])
