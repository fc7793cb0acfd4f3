"""Registry of the CLI reports over the raw Parquet tables, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallymill.plans.housing import (
    baseline,
    diagnostics,
    estimates,
    examples,
    statistics,
)
from tallymill.plans.housing import features as housing_table
from tallymill.plans.housing import models as housing_models
from tallymill.plans.housing import quality as housing_quality
from tallymill.plans.housing import reports as housing_reports
from tallymill.plans.landing import csv_drops, headers, ingest, inspection
from tallymill.plans.landing import orders as landed_orders
from tallymill.plans.orders import (
    baselines,
    drift,
    lines,
    loads,
    open_orders,
    track_record,
    validation,
)
from tallymill.plans.orders import features as order_table
from tallymill.plans.orders import models as order_models
from tallymill.plans.orders import quality as order_quality
from tallymill.plans.orders import reports as order_reports
from tallymill.plans.products import catalog, history, inventory, summary
from tallymill.plans.products import quality as product_quality

_PRODUCT_REPORTS = (
    summary.product_category_summary,
    product_quality.product_repair_audit,
    product_quality.product_spelling_variants,
    product_quality.product_duplicate_listings,
    inventory.product_inventory_rollup,
    inventory.product_top_inventory,
    inventory.product_stock_shortfall,
    catalog.product_catalog_upsert,
    history.product_version_history,
)
_ORDER_REPORTS = (
    lines.order_line_features,
    order_table.order_features,
    loads.order_features_upsert,
    track_record.order_track_record_features,
    order_quality.order_stage_counts,
    order_quality.order_line_rejects,
    baselines.order_class_balance,
    baselines.order_feature_auc,
    baselines.order_lead_time_rule_metrics,
    order_reports.supplier_lateness_scorecard,
    order_reports.supplier_rolling_lateness,
    order_reports.trade_lane_lateness,
    order_reports.category_lateness,
    order_reports.monthly_order_lateness,
    order_reports.approx_delay_quantiles,
    order_reports.approx_late_customers,
    drift.order_feature_drift,
    order_models.order_train_test_split,
    order_models.order_logistic_predictions,
    order_models.order_forest_predictions,
    validation.order_logistic_coefficients,
    validation.order_model_calibration,
    validation.order_model_thresholds,
    validation.order_model_backtest,
    validation.order_forest_tuning,
    open_orders.score_open_orders,
)
_HOUSING_REPORTS = (
    housing_table.housing_derived_columns,
    housing_table.housing_features,
    housing_quality.housing_row_rejects,
    housing_quality.housing_input_profile,
    housing_reports.housing_band_distribution,
    housing_reports.housing_segment_summary,
    housing_reports.housing_distance_rings,
    housing_reports.housing_nearest_comparables,
    statistics.housing_feature_correlations,
    statistics.approx_housing_quantiles,
    statistics.approx_housing_feature_auc,
    baseline.housing_baseline_confusion,
    baseline.housing_baseline_metrics,
    examples.housing_train_test_split,
    examples.housing_split_leakage,
    examples.housing_category_indexes,
    examples.housing_feature_vectors,
    housing_models.housing_forest_predictions,
    housing_models.housing_boosted_predictions,
    diagnostics.housing_feature_importance,
    diagnostics.housing_boosting_curve,
    estimates.housing_value_estimates,
)
_LANDING_REPORTS = (
    ingest.ingest_lineitem_files,
    ingest.ingest_orders_files,
    ingest.ingest_dimension_files,
    ingest.ingest_product_files,
    ingest.ingest_housing_files,
    inspection.audit_landed_files,
    inspection.infer_file_schemas,
    landed_orders.order_features_from_files,
    csv_drops.product_summary_from_files,
    csv_drops.housing_features_from_files,
    headers.csv_header_check,
    headers.product_all_columns_job,
)

REPORTS: dict[str, Callable[..., DataFrame]] = {
    report.__name__: report
    for report in (
        *_PRODUCT_REPORTS,
        *_ORDER_REPORTS,
        *_HOUSING_REPORTS,
        *_LANDING_REPORTS,
    )
}
