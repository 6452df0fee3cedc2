"""Jobs against reference SQL on the small and the odd copy of the tables."""

import os

import pytest

from liftframe.plans import examples, market_reports, reference_sql, upload_reports
from tests.reference import assert_same_rows, duckdb_rows

CASES = {
    "event_ingest_dedup": (market_reports.event_ingest_dedup, reference_sql.EVENT_INGEST_DEDUP_SQL),
    "arm_assignment_resolution": (market_reports.arm_assignment_resolution, reference_sql.ARM_ASSIGNMENT_RESOLUTION_SQL),
    "build_panel": (market_reports.build_panel, reference_sql.BUILD_PANEL_SQL),
    "split_periods": (market_reports.split_periods, reference_sql.SPLIT_PERIODS_SQL),
    "order_series": (market_reports.order_series, reference_sql.ORDER_SERIES_SQL),
    "period_moments": (market_reports.period_moments, reference_sql.PERIOD_MOMENTS_SQL),
    "period_gaps": (market_reports.period_gaps, reference_sql.PERIOD_GAPS_SQL),
    "baseline_ratio": (market_reports.baseline_ratio, reference_sql.BASELINE_RATIO_SQL),
    "paired_differences": (market_reports.paired_differences, reference_sql.PAIRED_DIFFERENCES_SQL),
    "baseline_adjust": (market_reports.baseline_adjust, reference_sql.BASELINE_ADJUST_SQL),
    "counterfactual": (market_reports.counterfactual, reference_sql.COUNTERFACTUAL_SQL),
    "daily_lift": (market_reports.daily_lift, reference_sql.DAILY_LIFT_SQL),
    "synthetic_series": (market_reports.synthetic_series, reference_sql.SYNTHETIC_SERIES_SQL),
    "bayes_priors": (market_reports.bayes_priors, reference_sql.BAYES_PRIORS_SQL),
    "design_validation": (market_reports.design_validation, reference_sql.DESIGN_VALIDATION_SQL),
    "parallel_trends_check": (market_reports.parallel_trends_check, reference_sql.PARALLEL_TRENDS_CHECK_SQL),
    "two_sample_ttest": (market_reports.two_sample_ttest, reference_sql.TWO_SAMPLE_TTEST_SQL),
    "did": (market_reports.did, reference_sql.DID_SQL),
    "flagship_event_type_did": (examples.flagship_event_type_did, reference_sql.FLAGSHIP_EVENT_TYPE_DID_SQL),
    "resolve_columns": (upload_reports.resolve_columns, reference_sql.RESOLVE_COLUMNS_SQL),
    "coerce_metrics": (upload_reports.coerce_metrics, reference_sql.COERCE_METRICS_SQL),
    "normalize_dates": (upload_reports.normalize_dates, reference_sql.NORMALIZE_DATES_SQL),
}


@pytest.mark.parametrize("copy", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, copy, name):
    folder = os.path.join(data_root, copy)
    job, sql = CASES[name]
    df = job(spark, folder)
    assert_same_rows(df.collect(), duckdb_rows(folder, sql))
