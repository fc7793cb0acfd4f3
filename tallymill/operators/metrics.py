"""Class balance and classifier metrics as aggregations.

Spark ML's evaluators rescore the test set for every metric and model. These functions evaluate
multiple models at once, identified by `group_cols`, and aggregate counts before shuffling.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numeric import safe_divide
from tallymill.operators.projection import explode_records, alias_columns
from tallymill.operators.ranking import running_totals

CLASS_COUNTS = ("true_rows", "predicted_rows", "correct_rows")
CLASS_SCORES = ("precision_score", "recall_score", "f1_score")


def class_balance(
    df: DataFrame, label_col: str, classes: Sequence[int | str]
) -> DataFrame:
    """Compute the count (`rows`) and `share` of each of `classes` present, in a single pass."""
    counts = F.array(*[F.count_if(F.col(label_col) == value) for value in classes])
    totals_df = df.agg(counts.alias("counts"), F.count("*").alias("total"))
    class_records = explode_records(
        {label_col: F.lit(value), "rows": F.col("counts")[index]}
        for index, value in enumerate(classes)
    )
    observed_df = totals_df.select(class_records, "total").filter(F.col("rows") > 0)
    return observed_df.select(
        label_col, "rows", (F.col("rows") / F.col("total")).alias("share")
    )


def confusion_matrix(
    predictions_df: DataFrame,
    label_col: str,
    prediction_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Count the `rows` for each observed pair of true and predicted classes."""
    return predictions_df.groupBy(*group_cols, label_col, prediction_col).agg(
        F.count("*").alias("rows")
    )


def class_scores(
    confusion_df: DataFrame,
    label_col: str,
    prediction_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute counts, precision, recall and F1 per true class of a confusion matrix. 0/0 gives 0."""
    row_count = F.col("rows")
    zero = F.lit(0).cast("long")
    correct_count = F.when(
        F.col(label_col) == F.col(prediction_col), row_count
    ).otherwise(zero)
    label_record = dict(
        zip(
            (label_col, *CLASS_COUNTS),
            (F.col(label_col), row_count, zero, correct_count),
        )
    )
    prediction_record = dict(
        zip((label_col, *CLASS_COUNTS), (F.col(prediction_col), zero, row_count, zero))
    )
    counts_df = (
        confusion_df.select(
            *group_cols, explode_records([label_record, prediction_record])
        )
        .groupBy(*group_cols, label_col)
        .agg(*[F.sum(name).alias(name) for name in CLASS_COUNTS])
    )
    actual, predicted, correct = map(F.col, CLASS_COUNTS)
    return counts_df.filter(actual > 0).withColumns(
        {
            "precision_score": safe_divide(correct, predicted),
            "recall_score": safe_divide(correct, actual),
            "f1_score": _f1(correct, actual, predicted),
        }
    )


def weighted_scores(
    class_scores_df: DataFrame, group_cols: Sequence[Column | str]
) -> DataFrame:
    """Sum the counts from `class_scores` and average its scores, weighted by class support."""
    weight = F.col("true_rows")
    return class_scores_df.groupBy(*group_cols).agg(
        *[F.sum(name).alias(name) for name in CLASS_COUNTS],
        *[
            (F.sum(F.col(name) * weight) / F.sum(weight)).alias(name)
            for name in CLASS_SCORES
        ],
    )


def with_binary_scores(counts_df: DataFrame) -> DataFrame:
    """Add `accuracy` and class-weighted `f1` from `tp`, `fp`, `tn`, `fn` (null if all are zero)."""
    tp, fp, tn, fn = map(F.col, ("tp", "fp", "tn", "fn"))
    positives, negatives = tp + fn, tn + fp
    weighted_f1_sum = positives * _f1(tp, positives, tp + fp) + negatives * _f1(
        tn, negatives, tn + fn
    )
    return counts_df.withColumns(
        {
            "accuracy": F.try_divide(tp + tn, positives + negatives),
            "f1": F.try_divide(weighted_f1_sum, positives + negatives),
        }
    )


def outcome_counts(predicted_positive: Column) -> dict[str, Column]:
    """Build `tp`, `fp`, `tn` and `fn` aggregations over the `positives` and `negatives` counts."""
    outcomes = {
        "tp": (predicted_positive, "positives"),
        "fp": (predicted_positive, "negatives"),
        "tn": (~predicted_positive, "negatives"),
        "fn": (~predicted_positive, "positives"),
    }
    return {
        name: F.coalesce(F.sum(F.when(condition, F.col(count_col))), F.lit(0))
        for name, (condition, count_col) in outcomes.items()
    }


def threshold_sweep(
    counts_df: DataFrame,
    thresholds: Sequence[int],
    predicts_positive: Callable[[Column], Column],
    groups_df: DataFrame | None = None,
) -> DataFrame:
    """Compute a rule's confusion counts and scores at each `threshold` from `label_counts` output.

    Results cover every row of `groups_df`, or the whole input if omitted, even with no counts.
    """
    if groups_df is None:
        groups_df = counts_df.sparkSession.range(1, numPartitions=1).drop("id")
    return with_binary_scores(
        counts_df.unionByName(groups_df, allowMissingColumns=True)
        .withColumn("threshold", F.explode(F.lit(list(thresholds))))
        .groupBy(*groups_df.columns, "threshold")
        .agg(*alias_columns(outcome_counts(predicts_positive(F.col("threshold")))))
    )


def label_counts(
    predictions_df: DataFrame, label_col: str, group_cols: Sequence[Column | str]
) -> DataFrame:
    """Count the `positives` and `negatives` of a 0/1 label per group."""
    return predictions_df.groupBy(*group_cols).agg(
        F.count_if(F.col(label_col) == 1).alias("positives"),
        F.count_if(F.col(label_col) == 0).alias("negatives"),
    )


def area_under_roc() -> Column:
    """Compute ROC AUC from `positives`, `negatives` and `negatives_before` by ascending score.

    AUC is the fraction of positive-negative pairs where the positive scores higher, with ties
    counting half. It is null unless both classes occur. Pairs are counted without a cross join.
    """
    concordant_pairs = F.sum(
        F.col("positives") * (F.col("negatives_before") + F.col("negatives") / 2)
    )
    return F.try_divide(
        concordant_pairs, F.sum("positives").cast("double") * F.sum("negatives")
    )


def binary_metrics(
    predictions_df: DataFrame,
    score_col: str,
    label_col: str,
    group_cols: Sequence[str],
    threshold: float = 0.5,
) -> DataFrame:
    """Compute class counts, exact `auc` and metrics per group, predicting 1 above `threshold`."""
    score_counts_df = label_counts(predictions_df, label_col, [*group_cols, score_col])
    totals_df = (
        running_totals(score_counts_df, group_cols, [score_col], ["negatives"])
        .groupBy(*group_cols)
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            *alias_columns(outcome_counts(F.col(score_col) > threshold)),
            area_under_roc().alias("auc"),
        )
    )
    return with_binary_scores(totals_df)


def _f1(correct: Column, actual: Column, predicted: Column) -> Column:
    return safe_divide(correct * 2, actual + predicted)
