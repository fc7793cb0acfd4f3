"""Lateness model validation: calibration, thresholds, backtesting, tuning and coefficients."""

from collections.abc import Sequence

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.numeric import safe_divide
from tallymill.operators.metrics import binary_metrics, label_counts, threshold_sweep
from tallymill.operators.projection import union_with_label
from tallymill.operators.split import TEST, TRAIN, assign_fold, filter_split
from tallymill.plans.orders.features import MODEL_INPUTS, read_features
from tallymill.plans.orders.models import (
    TRAINERS,
    TrainingSet,
    fit_forest,
    labelled_orders,
    model_names,
    predict_held_out,
    score,
    split_examples,
    train_forest,
    train_logistic,
    weighted_cases,
)
from tallymill.session import run_concurrently
from tallymill.sources.folders import Store, materialize, scratch_space
from tallymill.sources.tables import create_small_dataframe

ALERT_PERCENTS = tuple(range(5, 100, 5))
BACKTEST_YEARS = (2022, 2023, 2024)
CANDIDATE_DEPTHS = (2, 5, 10)


def compute_lateness_metrics(scored: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute `binary_metrics` of scored orders per group, including groups with no orders."""
    metrics = binary_metrics(scored, "p_late", "is_late", groups.columns)
    count_cols = ["positives", "negatives", "tp", "fp", "tn", "fn"]
    return groups.join(metrics, groups.columns, "left").fillna(0, count_cols)


def order_model_calibration(
    spark: SparkSession, tables: str, bins: int = 10
) -> DataFrame:
    """Compare both models' probabilities with the share of held-out orders that were late."""
    bin_index = F.least(F.floor(F.col("p_late") * bins), F.lit(bins - 1)).cast("int")
    observed = (
        _predict_held_out_all_models(spark, tables)
        .groupBy("model", bin_index.alias("probability_bin"))
        .agg(
            F.count("*").alias("order_count"),
            F.sum("is_late").alias("late_orders"),
            F.avg("is_late").alias("observed_share"),
            F.avg("p_late").alias("mean_p_late"),
        )
    )
    grid = [(model, i) for model in TRAINERS for i in range(bins)]
    all_bins = create_small_dataframe(spark, grid, "model string, probability_bin int")
    return all_bins.join(observed, all_bins.columns, "left").fillna(
        0, ["order_count", "late_orders"]
    )


def order_model_thresholds(
    spark: SparkSession, tables: str, percents: Sequence[int] = ALERT_PERCENTS
) -> DataFrame:
    """Compute both models' confusion matrix, precision and recall at each alert threshold.

    False negatives and false positives rarely cost the same, so 0.5 may not be the best threshold.
    """
    # Rounding up to a whole percent preserves `>` comparisons against integer thresholds.
    percent = F.ceil(F.col("p_late") * 100).alias("percent")
    counts = label_counts(
        _predict_held_out_all_models(spark, tables), "is_late", ["model", percent]
    )
    models = model_names(spark)
    metrics = threshold_sweep(
        counts, percents, lambda cutoff: F.col("percent") > cutoff, models
    )
    tp, fp, fn = map(F.col, ("tp", "fp", "fn"))
    return metrics.withColumnRenamed("threshold", "threshold_percent").withColumns(
        {
            "precision_score": safe_divide(tp, tp + fp),
            "recall_score": safe_divide(tp, tp + fn),
        }
    )


def order_model_backtest(
    spark: SparkSession, tables: str, years: Sequence[int] = BACKTEST_YEARS
) -> DataFrame:
    """Run a walk-forward backtest of the logistic model: train on prior years, test on the next.

    Training uses only orders placed and fully received before the test year. If the training set
    lacks late or on-time orders, no model is fitted and that year's metrics are null.
    """
    orders = materialize(
        read_features(spark, tables, "o_orderdate", "last_receiptdate")
    )
    is_late = F.col("is_late") == 1

    def is_train(year: int) -> Column:
        return F.year(F.greatest("o_orderdate", "last_receiptdate")) < year

    def is_test(year: int) -> Column:
        return F.year("o_orderdate") == year

    def count_split_rows(year: int) -> Column:
        return F.struct(
            F.count_if(is_train(year)).alias("train"),
            F.count_if(is_train(year) & is_late).alias("train_late"),
            F.count_if(is_test(year)).alias("test"),
            F.count_if(is_test(year) & is_late).alias("test_late"),
        )

    counts = dict(zip(years, orders.agg(*map(count_split_rows, years)).first()))

    def score_year(year: int) -> DataFrame:
        if not 0 < counts[year].train_late < counts[year].train:
            return create_small_dataframe(spark, [], "is_late int, p_late double")
        model = train_logistic(orders.filter(is_train(year)))
        return score(model, orders.filter(is_test(year))).select("is_late", "p_late")

    scored = union_with_label(
        dict(zip(years, run_concurrently(spark, score_year, years))), "test_year"
    )
    report = create_small_dataframe(
        spark,
        [
            (year, size.train, size.test, size.test_late)
            for year, size in counts.items()
        ],
        "test_year int, train_rows bigint, test_rows bigint, test_late_rows bigint",
    )
    metrics = binary_metrics(scored, "p_late", "is_late", ["test_year"])
    return report.join(
        metrics.select("test_year", "auc", "accuracy", "f1"), "test_year", "left"
    )


def order_forest_tuning(
    spark: SparkSession,
    tables: str,
    depths: Sequence[int] = CANDIDATE_DEPTHS,
    folds: int = 3,
) -> DataFrame:
    """Cross-validate forest depths on the training set, then evaluate the best on the test set."""
    with scratch_space(spark) as store:
        examples = split_examples(read_features(spark, tables), store)
        train_df = filter_split(examples, TRAIN)
        trials = _cross_validate(train_df, depths, folds, store).collect()
        best_depth = min(
            trials, key=lambda row: (-(row.mean_auc or 0), row.max_depth)
        ).max_depth

        scored = score(
            train_forest(train_df, maxDepth=best_depth), filter_split(examples, TEST)
        )
        test_auc = binary_metrics(scored, "p_late", "is_late", []).first().auc
        counts = examples.agg(F.count("*"), F.count_if(F.col("split") == TRAIN)).first()
    return create_small_dataframe(
        spark,
        [
            (
                depth,
                *counts,
                *aucs,
                depth == best_depth,
                test_auc if depth == best_depth else None,
            )
            for depth, *aucs in sorted(trials)
        ],
        "max_depth int, total_orders bigint, train_rows bigint, mean_auc double, min_auc double,"
        " max_auc double, is_best boolean, test_auc double",
    )


def order_logistic_coefficients(spark: SparkSession, tables: str) -> DataFrame:
    """Fit the logistic model on all orders and return its coefficients and odds ratios.

    Iteratively reweighted least squares reaches the maximum likelihood estimate to full precision
    in a few iterations. Unless both classes occur, no estimate exists and coefficients are null.
    """
    with scratch_space(spark) as store:
        orders = store(read_features(spark, tables).select(*MODEL_INPUTS, "is_late"))
        total = orders.count()
        coefficients = _fit_logistic_coefficients(weighted_cases(orders))
    terms = zip(["intercept", *MODEL_INPUTS], coefficients)
    return create_small_dataframe(
        spark, terms, "term string, coefficient double"
    ).withColumns(
        {"odds_ratio": F.exp("coefficient"), "order_count": F.lit(total).cast("long")}
    )


def _fit_logistic_coefficients(training_set: TrainingSet) -> list[float | None]:
    """Return the fitted intercept and coefficients on the original feature scale."""
    if training_set.rows.select("is_late").distinct().count() < 2:
        return [None] * (1 + len(MODEL_INPUTS))
    regression = GeneralizedLinearRegression(
        family="binomial",
        featuresCol="scaled",
        labelCol="is_late",
        weightCol="orders",
        tol=1e-9,
    )
    _, rescaler, model = training_set.fit(training_set.rescaler(), regression).stages
    coefficients = model.coefficients.toArray() * rescaler.getScalingVec().toArray()
    return [model.intercept, *coefficients.tolist()]


def _predict_held_out_all_models(spark: SparkSession, tables: str) -> DataFrame:
    examples = split_examples(read_features(spark, tables))
    scored = run_concurrently(
        spark, lambda trainer: predict_held_out(examples, trainer), TRAINERS.values()
    )
    return union_with_label(dict(zip(TRAINERS, scored)), "model")


def _cross_validate(
    train_df: DataFrame, depths: Sequence[int], folds: int, store: Store
) -> DataFrame:
    """Return the mean, minimum and maximum ROC AUC across validation folds for each depth."""
    spark = train_df.sparkSession
    train_df = train_df.withColumn("fold", assign_fold("o_orderkey", folds))

    def score_fold(fold: int) -> DataFrame:
        is_held_out = F.col("fold") == fold
        training_set = labelled_orders(train_df.filter(~is_held_out))

        def score_depth(depth: int) -> DataFrame:
            scored = score(
                fit_forest(training_set, maxDepth=depth), train_df.filter(is_held_out)
            )
            return store(scored.select("is_late", "p_late"))

        return union_with_label(
            dict(zip(depths, run_concurrently(spark, score_depth, depths))), "max_depth"
        )

    scored = union_with_label(
        dict(enumerate(run_concurrently(spark, score_fold, range(folds)))), "fold"
    )
    fold_metrics = binary_metrics(scored, "p_late", "is_late", ["max_depth", "fold"])
    return (
        create_small_dataframe(spark, [(depth,) for depth in depths], "max_depth int")
        .join(fold_metrics, "max_depth", "left")
        .groupBy("max_depth")
        .agg(F.avg("auc").alias("mean_auc"), F.min("auc"), F.max("auc"))
    )
