"""DuckDB reference queries that compute expected order results from the raw tables for tests."""

from tallymill.functions.sql import PARSE_DATE_SQL
from tallymill.plans.products.sql import CLEAN_PRODUCTS_SQL

_VALIDATED_LINES_SQL = f"""
    SELECT *,
           {PARSE_DATE_SQL.format(text="o_orderdate")} AS ordered,
           {PARSE_DATE_SQL.format(text="l_commitdate")} AS promised,
           {PARSE_DATE_SQL.format(text="l_receiptdate")} AS received,
           CASE WHEN o_orderkey IS NULL THEN 'no_order'
                WHEN s_suppkey IS NULL THEN 'no_supplier'
                WHEN c_custkey IS NULL THEN 'no_customer'
                WHEN ordered IS NULL THEN 'bad_order_date'
                WHEN promised IS NULL THEN 'bad_commit_date'
                WHEN l_receiptdate IS NULL THEN 'not_received'
                WHEN received IS NULL THEN 'bad_receipt_date'
                WHEN l_quantity IS NULL OR isnan(l_quantity) THEN 'no_quantity'
                WHEN s_nationkey IS NULL THEN 'no_supplier_nation'
                WHEN c_nationkey IS NULL THEN 'no_customer_nation' END AS reason
    FROM order_lines
    LEFT JOIN order_headers ON l_orderkey = o_orderkey
    LEFT JOIN supplier_accounts ON l_suppkey = s_suppkey
    LEFT JOIN customer_accounts ON o_custkey = c_custkey"""

_LINE_COUNTS_SQL = "count(*) AS line_count, sum(is_late)::bigint AS late_lines"

LINE_FEATURES_SQL = f"""
    SELECT o_orderkey, l_linenumber, l_partkey, l_suppkey, o_custkey, s_nationkey, c_nationkey,
           l_quantity, l_shipmode, ordered AS o_orderdate, promised AS l_commitdate,
           received AS l_receiptdate, (received > promised)::int AS is_late,
           (s_nationkey <> c_nationkey)::int AS logistic_distance,
           (promised - ordered)::int AS expected_lead_time
    FROM ({_VALIDATED_LINES_SQL}) WHERE reason IS NULL"""

LINE_REJECTS_SQL = f"""
    SELECT l_orderkey, l_linenumber, reason, count(*) AS copies
    FROM ({_VALIDATED_LINES_SQL}) WHERE reason IS NOT NULL GROUP BY ALL"""


def per_order_sql(extra_aggs: str = "") -> str:
    """Build the order feature query, adding `extra_aggs` computed over each order's lines."""
    return f"""
    SELECT o_orderkey, sum(l_quantity) AS total_volume,
           avg(expected_lead_time) AS avg_expected_lead_time,
           avg(logistic_distance) AS avg_logistic_distance, avg(line.is_late) AS late_ratio,
           (avg(line.is_late) > 0.5)::int AS is_late, {extra_aggs}
    FROM ({LINE_FEATURES_SQL}) line GROUP BY o_orderkey HAVING NOT isnan(total_volume)"""


_LOAD_NUMBER_SQL = """
    CASE WHEN l_receiptdate < '2024-01-01' THEN 1 WHEN l_receiptdate <= '2024-06-30' THEN 2
         WHEN l_receiptdate <= '2024-09-30' THEN 3 ELSE 4 END"""

ORDER_FEATURES_SQL = per_order_sql()

FEATURES_WITH_LOADS_SQL = per_order_sql(
    f"count(*) AS line_count, min({_LOAD_NUMBER_SQL}) AS first_load, max({_LOAD_NUMBER_SQL}) AS last_load"
)

CLASS_BALANCE_SQL = f"""
    SELECT is_late, count(*) AS order_count, count(*) / sum(count(*)) OVER () AS order_share
    FROM ({ORDER_FEATURES_SQL}) GROUP BY is_late"""

STAGE_COUNTS_SQL = f"""
    WITH judged AS ({_VALIDATED_LINES_SQL})
    SELECT 1 AS stage_no, 'read' AS stage, count(*) AS row_count,
           count(DISTINCT l_orderkey) AS order_count FROM judged
    UNION ALL SELECT 2, 'with_order', count(*), count(DISTINCT l_orderkey) FROM judged
        WHERE o_orderkey IS NOT NULL
    UNION ALL SELECT 3, 'with_supplier', count(*), count(DISTINCT l_orderkey) FROM judged
        WHERE o_orderkey IS NOT NULL AND s_suppkey IS NOT NULL
    UNION ALL SELECT 4, 'with_customer', count(*), count(DISTINCT l_orderkey) FROM judged
        WHERE s_suppkey IS NOT NULL AND c_custkey IS NOT NULL
    UNION ALL SELECT 5, 'complete', count(*), count(DISTINCT l_orderkey) FROM judged
        WHERE reason IS NULL
    UNION ALL SELECT 6, 'per_order', count(*), count(*) FROM ({ORDER_FEATURES_SQL})"""

FEATURE_AUC_SQL = f"""
    WITH ranked AS (
        SELECT feature, is_late,
               rank() OVER (PARTITION BY feature ORDER BY score)
               + (count(*) OVER (PARTITION BY feature, score) - 1) / 2 AS mid_rank
        FROM (UNPIVOT ({ORDER_FEATURES_SQL})
              ON total_volume, avg_expected_lead_time, avg_logistic_distance
              INTO NAME feature VALUE score))
    SELECT feature, count(*) FILTER (is_late = 1) AS late_orders,
           count(*) FILTER (is_late = 0) AS on_time_orders,
           (sum(mid_rank * is_late) - late_orders * (late_orders + 1) / 2)
           / nullif(late_orders * on_time_orders, 0) AS auc
    FROM (VALUES ('total_volume'), ('avg_expected_lead_time'), ('avg_logistic_distance')) f(feature)
    LEFT JOIN ranked USING (feature) GROUP BY feature"""

LEAD_TIME_RULE_METRICS_SQL = f"""
    WITH outcomes AS (
        SELECT threshold_days::int AS threshold_days,
               count(*) FILTER (avg_expected_lead_time < threshold_days AND is_late = 1) AS tp,
               count(*) FILTER (avg_expected_lead_time < threshold_days AND is_late = 0) AS fp,
               count(*) FILTER (avg_expected_lead_time >= threshold_days AND is_late = 0) AS tn,
               count(*) FILTER (avg_expected_lead_time >= threshold_days AND is_late = 1) AS fn
        FROM range(0, 91, 5) t(threshold_days)
        LEFT JOIN (SELECT *, unnest(range(0, 91, 5)) AS threshold_days FROM ({ORDER_FEATURES_SQL}))
            USING (threshold_days)
        GROUP BY ALL)
    SELECT *, (tp + tn) / nullif(tp + fp + tn + fn, 0) AS accuracy,
           ((tp + fn) * if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn))
            + (tn + fp) * if(tn = 0, 0, 2 * tn / (2 * tn + fp + fn)))
           / nullif(tp + fp + tn + fn, 0) AS f1
    FROM outcomes"""

SUPPLIER_SCORECARD_SQL = f"""
    SELECT *, (rank() OVER (PARTITION BY s_nationkey ORDER BY late_ratio DESC))::int AS nation_rank
    FROM (
        SELECT l_suppkey, s_nationkey, {_LINE_COUNTS_SQL}, count(DISTINCT o_orderkey) AS order_count,
               late_lines / line_count AS late_ratio,
               avg(l_receiptdate - l_commitdate) FILTER (is_late = 1) AS avg_days_late,
               (max(l_receiptdate - l_commitdate) FILTER (is_late = 1))::int AS max_days_late,
               avg(expected_lead_time) AS avg_expected_lead_time
        FROM ({LINE_FEATURES_SQL}) GROUP BY l_suppkey, s_nationkey)"""

SUPPLIER_ROLLING_LATENESS_SQL = f"""
    WITH days AS (
        SELECT l_suppkey, l_receiptdate, count(*) AS day_lines,
               sum(is_late)::bigint AS day_late_lines
        FROM ({LINE_FEATURES_SQL}) GROUP BY ALL)
    SELECT *, (sum(day_lines) OVER recent)::bigint AS trailing_lines,
           (sum(day_late_lines) OVER recent)::bigint AS trailing_late_lines,
           trailing_late_lines / trailing_lines AS trailing_late_ratio
    FROM days
    WINDOW recent AS (PARTITION BY l_suppkey ORDER BY l_receiptdate
                      RANGE BETWEEN INTERVAL 89 DAYS PRECEDING AND CURRENT ROW)"""

TRADE_LANE_LATENESS_SQL = f"""
    SELECT s_nationkey, c_nationkey, origin.n_name AS supplier_nation,
           destination.n_name AS customer_nation, logistic_distance, {_LINE_COUNTS_SQL},
           avg(is_late) AS late_ratio, sum(l_quantity) AS total_volume,
           avg(expected_lead_time) AS avg_expected_lead_time
    FROM ({LINE_FEATURES_SQL})
    LEFT JOIN countries origin ON s_nationkey = origin.n_nationkey
    LEFT JOIN countries destination ON c_nationkey = destination.n_nationkey
    GROUP BY ALL"""

CATEGORY_LATENESS_SQL = f"""
    SELECT product_id IS NOT NULL AS in_catalog, category, {_LINE_COUNTS_SQL},
           count(DISTINCT o_orderkey) AS order_count, avg(is_late) AS late_ratio,
           sum(l_quantity) AS total_volume
    FROM ({LINE_FEATURES_SQL}) LEFT JOIN ({CLEAN_PRODUCTS_SQL}) ON l_partkey = product_id
    GROUP BY ALL"""

MONTHLY_LATENESS_SQL = f"""
    WITH months AS (
        SELECT date_trunc('month', o_orderdate)::date AS order_month, count(*) AS order_count,
               sum(is_late)::bigint AS late_orders, avg(is_late) AS late_share,
               avg(total_volume) AS mean_volume, avg(avg_expected_lead_time) AS mean_lead_time,
               avg(avg_logistic_distance) AS mean_distance
        FROM ({per_order_sql("min(o_orderdate) AS o_orderdate")}) GROUP BY ALL)
    SELECT months.*, earlier.late_share AS late_share_year_before
    FROM months LEFT JOIN months earlier
        ON earlier.order_month + INTERVAL 1 YEAR = months.order_month"""

FEATURE_DRIFT_SQL = f"""
    WITH compared AS (
        SELECT feature, value, placed_in, unnest([placed_in, placed_in + 1]) AS order_year
        FROM (UNPIVOT ({per_order_sql("year(min(o_orderdate))::int AS placed_in")})
              ON total_volume, avg_expected_lead_time, avg_logistic_distance
              INTO NAME feature VALUE value)),
    shares AS (
        SELECT feature, order_year,
               count(*) FILTER (placed_in = order_year) OVER whole AS order_count,
               count(*) FILTER (placed_in < order_year) OVER whole AS order_count_year_before,
               count(*) FILTER (placed_in = order_year) OVER so_far / order_count
               - count(*) FILTER (placed_in < order_year) OVER so_far / order_count_year_before
                   AS gap
        FROM compared
        WINDOW whole AS (PARTITION BY feature, order_year),
               so_far AS (PARTITION BY feature, order_year ORDER BY value))
    SELECT * EXCLUDE (gap), max(abs(gap)) AS ks_distance
    FROM shares WHERE order_count > 0 AND order_count_year_before > 0 GROUP BY ALL"""

DELAY_QUANTILES_SQL = f"""
    SELECT l_shipmode, logistic_distance, len(delays) AS line_count,
           delays[(50 * line_count + 99) // 100] AS p50_delay,
           delays[(90 * line_count + 99) // 100] AS p90_delay,
           delays[(99 * line_count + 99) // 100] AS p99_delay
    FROM (SELECT l_shipmode, logistic_distance,
                 list_sort(list((l_receiptdate - l_commitdate)::int)) AS delays
          FROM ({LINE_FEATURES_SQL}) GROUP BY ALL)"""

EXACT_LATE_CUSTOMERS_SQL = f"""
    SELECT ['year', 'nation', NULL, 'total'][grouping(s_nationkey, receipt_year) + 1] AS grain,
           s_nationkey, receipt_year, count(*) AS late_lines,
           count(DISTINCT o_custkey) AS customers_hit, count(DISTINCT o_orderkey) AS orders_hit
    FROM (SELECT *, year(l_receiptdate)::int AS receipt_year FROM ({LINE_FEATURES_SQL}))
    WHERE is_late = 1 GROUP BY ROLLUP (s_nationkey, receipt_year) HAVING count(*) > 0"""

OPEN_ORDER_INPUTS_SQL = f"""
    SELECT o_orderkey, sum(l_quantity) AS total_volume,
           avg(promised - ordered) AS avg_expected_lead_time,
           avg((s_nationkey <> c_nationkey)::int) AS avg_logistic_distance
    FROM ({_VALIDATED_LINES_SQL})
    WHERE promised - ordered IS NOT NULL AND s_nationkey IS NOT NULL AND c_nationkey IS NOT NULL
      AND NOT isnan(l_quantity)
      AND o_orderkey IN (SELECT l_orderkey FROM order_lines WHERE l_linestatus = 'O')
    GROUP BY o_orderkey"""

TRACK_RECORD_SQL = f"""
    WITH lines AS MATERIALIZED ({LINE_FEATURES_SQL}),
    past AS (SELECT *, greatest(l_receiptdate, o_orderdate) AS known_on FROM lines),
    rated AS (
        SELECT *, (SELECT avg(is_late) FROM past
                   WHERE l_suppkey = line.l_suppkey AND known_on < line.o_orderdate) AS record
        FROM lines line),
    placed AS (
        SELECT o_orderkey, o_orderdate, o_custkey, count(*) AS line_count,
               count(record) AS rated_lines, avg(record) AS avg_supplier_late_ratio,
               avg(is_late) > 0.5 AS late
        FROM rated GROUP BY ALL)
    SELECT * EXCLUDE (o_custkey, late), late::int AS is_late
    FROM placed, LATERAL (
        SELECT count(*) AS customer_past_lines, avg(past.is_late) AS customer_late_ratio
        FROM past WHERE o_custkey = placed.o_custkey AND known_on < placed.o_orderdate)"""
