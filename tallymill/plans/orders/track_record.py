"""Point-in-time supplier and customer lateness features, as of each order's date."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.operators.projection import explode_records
from tallymill.operators.skew import is_hot_key
from tallymill.plans.orders.lines import order_line_features
from tallymill.sources.folders import materialize, resolve_output_folder, scratch_space
from tallymill.sources.sinks import write_csv

_ORDER_COLUMNS = ("o_orderkey", "o_orderdate", "o_custkey")


def order_track_record_features(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    files: int | None = None,
) -> DataFrame:
    """Write each order's historical supplier and customer late ratios to `<output>/features`.

    Only lines that were both ordered and received before the order date are counted, which
    prevents future data from leaking into the features.
    """
    output = resolve_output_folder(spark, output, "order_track_record_features")
    late_ratio = F.try_divide("past_late_lines", "past_lines")
    with scratch_space(spark) as store:
        valid_lines = order_line_features(spark, tables)
        lines = store(
            valid_lines.select(*_ORDER_COLUMNS, "l_suppkey", "l_receiptdate", "is_late")
        )
        with_supplier_ratio = store(
            _with_party_history(lines, "l_suppkey").select(
                *_ORDER_COLUMNS,
                "l_receiptdate",
                "is_late",
                late_ratio.alias("supplier_record"),
            )
        )
        features = materialize(
            _with_party_history(with_supplier_ratio, "o_custkey")
            .groupBy(*_ORDER_COLUMNS, "past_lines", "past_late_lines")
            .agg(
                F.count("*").alias("line_count"),
                F.count("supplier_record").alias("rated_lines"),
                F.avg("supplier_record").alias("avg_supplier_late_ratio"),
                (F.sum("is_late") * 2 > F.count("*")).cast("int").alias("is_late"),
            )
            .select(
                "o_orderkey",
                "o_orderdate",
                "line_count",
                "rated_lines",
                "avg_supplier_late_ratio",
                F.col("past_lines").alias("customer_past_lines"),
                late_ratio.alias("customer_late_ratio"),
                "is_late",
            )
        )
    write_csv(features, f"{output}/features", files)
    return features


def _with_party_history(lines: DataFrame, party_key: str) -> DataFrame:
    """Add `past_lines` and `past_late_lines` per `party_key`, as of the order date.

    Expects materialized `lines`. Most keys need only one shuffle and a window. Hot keys have too
    many lines for one task, so they are joined to daily counts instead, a join Spark can split.
    """
    is_hot = is_hot_key(lines, party_key)
    hot_lines = lines.filter(is_hot)
    return _compute_history_by_line(lines.filter(~is_hot), party_key).unionByName(
        hot_lines.join(
            _compute_history_by_day(hot_lines, party_key), [party_key, "o_orderdate"]
        )
    )


def _compute_history_by_line(lines: DataFrame, party_key: str) -> DataFrame:
    """Add each party's `past_lines` and `past_late_lines` as of the order date, in one shuffle.

    After the shuffle, each line also emits a receipt event with a null order key, dated when its
    outcome became known. Receipts sort after same-day orders, so they count from the next day on.
    """
    order_event = {
        "o_orderdate": F.col("o_orderdate"),
        "o_orderkey": F.col("o_orderkey"),
    }
    receipt_event = {"o_orderdate": _outcome_known_date(), "o_orderkey": F.lit(None)}
    is_receipt = F.col("o_orderkey").isNull()
    outcome = F.when(is_receipt, F.col("is_late"))
    window = (
        Window.partitionBy(party_key)
        .orderBy("o_orderdate", F.asc_nulls_last("o_orderkey"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    counts = {
        "past_lines": F.count(outcome),
        "past_late_lines": F.count_if(outcome == 1),
    }
    return (
        lines.repartition(party_key)
        .select(
            *lines.drop(*order_event).columns,
            explode_records([order_event, receipt_event]),
        )
        .withColumns({name: count.over(window) for name, count in counts.items()})
        .filter(~is_receipt)
    )


def _compute_history_by_day(lines: DataFrame, party_key: str) -> DataFrame:
    """Compute `past_lines` and `past_late_lines` for each party and order date.

    Lines are pre-aggregated by day, so even a hot key's window has at most one row per date.
    """
    known_date = _outcome_known_date()
    one = F.lit(1)
    zero = F.lit(0)
    events = explode_records(
        [
            {
                "day": known_date,
                "lines": one,
                "late_lines": F.col("is_late"),
                "placed": zero,
            },
            {
                "day": F.col("o_orderdate"),
                "lines": zero,
                "late_lines": zero,
                "placed": one,
            },
        ]
    )
    window = (
        Window.partitionBy(party_key)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts = {
        f"past_{c}": F.coalesce(F.sum(c).over(window), zero)
        for c in ("lines", "late_lines")
    }
    return (
        lines.select(party_key, events)
        .groupBy(party_key, "day")
        .agg(*[F.sum(name).alias(name) for name in ("lines", "late_lines", "placed")])
        .withColumns(counts)
        .filter(F.col("placed") > 0)
        .select(party_key, F.col("day").alias("o_orderdate"), *counts)
    )


def _outcome_known_date() -> Column:
    """Return the date a line's outcome became known: the later of its order and receipt dates."""
    return F.greatest("o_orderdate", "l_receiptdate")
