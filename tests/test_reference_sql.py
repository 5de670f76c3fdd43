"""Each job with a fixed result is compared with DuckDB SQL that states the
same result independently, on sf0.01 and on the small table copy with
nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck

from riskframe.plans import (application, assembly, bureau, credit_card, drift, installments, monitoring, pos_cash,
                             previous, profiles)
from riskframe.streaming import request_log

# (job, reference SQL, key columns)
CASES = {
    "application_cleaning": (application.application_cleaning, application.CLEANED_APPLICATIONS_SQL, ["SK_ID_CURR"]),
    "document_flag_stats": (application.document_flag_stats, application.DOCUMENT_FLAG_STATS_SQL, ["SK_ID_CURR"]),
    "age_range": (application.age_range, application.AGE_RANGE_SQL, ["SK_ID_CURR"]),
    "ext_source_stats": (application.ext_source_stats, application.EXT_SOURCE_STATS_SQL, ["SK_ID_CURR"]),
    "application_ratios": (application.application_ratios, application.APPLICATION_RATIOS_SQL, ["SK_ID_CURR"]),
    "peer_group_stats": (application.peer_group_stats, application.PEER_GROUP_STATS_SQL, ["SK_ID_CURR"]),
    "label_encoding": (application.label_encoding, application.LABEL_ENCODING_SQL, ["column_name", "value"]),
    "segment_default_rates": (application.segment_default_rates, application.SEGMENT_DEFAULT_RATES_SQL,
                              ["AGE_RANGE", "CODE_GENDER"]),
    "bureau_credit_ratios": (bureau.bureau_credit_ratios, bureau.BUREAU_CREDIT_RATIOS_SQL, ["SK_ID_BUREAU"]),
    "bureau_balance_features": (bureau.bureau_balance_features, bureau.BUREAU_BALANCE_FEATURES_SQL,
                                ["SK_ID_BUREAU"]),
    "bureau_status_shares": (bureau.bureau_status_shares, bureau.BUREAU_STATUS_SHARES_SQL, ["SK_ID_BUREAU"]),
    "bureau_cohort_means": (bureau.bureau_cohort_means, bureau.BUREAU_COHORT_MEANS_SQL, ["MONTHS_BALANCE_SIZE"]),
    "bureau_history_summary": (bureau.bureau_history_summary, bureau.BUREAU_HISTORY_SUMMARY_SQL, ["SK_ID_CURR"]),
    "bureau_loan_type_aggregates": (bureau.bureau_loan_type_aggregates, bureau.BUREAU_LOAN_TYPE_AGGREGATES_SQL,
                                    ["SK_ID_CURR", "segment"]),
    "bureau_active_closed_aggregates": (bureau.bureau_active_closed_aggregates,
                                        bureau.BUREAU_ACTIVE_CLOSED_AGGREGATES_SQL, ["SK_ID_CURR"]),
    "bureau_last_overdue": (bureau.bureau_last_overdue, bureau.BUREAU_LAST_OVERDUE_SQL, ["SK_ID_CURR"]),
    "previous_application_cleaning": (application.previous_application_cleaning, previous.CLEANED_PREVIOUS_SQL,
                                      ["SK_ID_PREV"]),
    "previous_application_ratios": (previous.previous_application_ratios, previous.PREVIOUS_APPLICATION_RATIOS_SQL,
                                    ["SK_ID_PREV"]),
    "active_loan_repayment": (previous.active_loan_repayment, previous.ACTIVE_LOAN_REPAYMENT_SQL, ["SK_ID_CURR"]),
    "previous_category_shares": (previous.previous_category_shares, previous.PREVIOUS_CATEGORY_SHARES_SQL,
                                 ["SK_ID_CURR", "column_name", "value"]),
    "late_previous_loans": (previous.late_previous_loans, previous.LATE_PREVIOUS_LOANS_SQL, ["SK_ID_CURR"]),
    "approved_refused_summary": (previous.approved_refused_summary, previous.APPROVED_REFUSED_SUMMARY_SQL,
                                 ["SK_ID_CURR"]),
    "recent_previous_applications": (previous.recent_previous_applications,
                                     previous.RECENT_PREVIOUS_APPLICATIONS_SQL, ["SK_ID_CURR", "months"]),
    "previous_loan_type_aggregates": (previous.previous_loan_type_aggregates,
                                      previous.PREVIOUS_LOAN_TYPE_AGGREGATES_SQL, ["SK_ID_CURR", "segment"]),
    "pos_loan_rollup": (pos_cash.pos_loan_rollup, pos_cash.POS_LOAN_ROLLUP_SQL, ["SK_ID_CURR"]),
    "pos_recent_loans_late": (pos_cash.pos_recent_loans_late, pos_cash.POS_RECENT_LOANS_LATE_SQL, ["SK_ID_CURR"]),
    "pos_status_shares": (pos_cash.pos_status_shares, pos_cash.POS_STATUS_SHARES_SQL, ["SK_ID_CURR"]),
    "instalment_payment_flags": (installments.instalment_payment_flags, installments.INSTALMENT_PAYMENT_FLAGS_SQL,
                                 None),
    "instalment_trends": (installments.instalment_trends, installments.INSTALMENT_TRENDS_SQL, ["SK_ID_CURR"]),
    "last_loan_instalment_stats": (installments.last_loan_instalment_stats,
                                   installments.LAST_LOAN_INSTALMENT_STATS_SQL, ["SK_ID_CURR"]),
    "instalment_group_statistics": (installments.instalment_group_statistics,
                                    installments.INSTALMENT_GROUP_STATISTICS_SQL, ["SK_ID_CURR"]),
    "recent_loan_instalments": (installments.recent_loan_instalments, installments.RECENT_LOAN_INSTALMENTS_SQL,
                                ["SK_ID_CURR", "months"]),
    "instalment_summary": (installments.instalment_summary, installments.INSTALMENT_SUMMARY_SQL, ["SK_ID_CURR"]),
    "card_usage_ratios": (credit_card.card_usage_ratios, credit_card.CARD_USAGE_RATIOS_SQL,
                          ["SK_ID_PREV", "MONTHS_BALANCE"]),
    "card_latest_month": (credit_card.card_latest_month, credit_card.CARD_LATEST_MONTH_SQL, ["SK_ID_CURR"]),
    "card_recent_activity": (credit_card.card_recent_activity, credit_card.CARD_RECENT_ACTIVITY_SQL,
                             ["SK_ID_CURR", "months"]),
    "card_summary": (credit_card.card_summary, credit_card.CARD_SUMMARY_SQL, ["SK_ID_CURR"]),
    "score_decisions": (monitoring.score_decisions, monitoring.SCORE_DECISIONS_SQL, ["sk_id_curr"]),
    "score_outcome_table": (monitoring.score_outcome_table, monitoring.SCORE_OUTCOME_TABLE_SQL,
                            ["decision", "true_class"]),
    "score_parity": (monitoring.score_parity, monitoring.SCORE_PARITY_SQL, None),
    "request_validation": (monitoring.request_validation, monitoring.REQUEST_VALIDATION_SQL, ["request_id"]),
    "score_lookup": (monitoring.score_lookup, monitoring.SCORE_LOOKUP_SQL, ["request_id"]),
    "monitoring_metrics": (monitoring.monitoring_metrics, monitoring.MONITORING_METRICS_SQL, None),
    "score_histogram": (monitoring.score_histogram, monitoring.SCORE_HISTOGRAM_SQL, ["bin", "risk_label"]),
    "request_history": (monitoring.request_history, monitoring.REQUEST_HISTORY_SQL, ["rank"]),
    "user_activity_report": (monitoring.user_activity_report, monitoring.USER_ACTIVITY_REPORT_SQL, ["user_id"]),
    "stream_request_metrics": (request_log.stream_request_metrics, monitoring.HOURLY_REQUEST_METRICS_SQL, ["hour"]),
    "stream_score_lookup": (request_log.stream_score_lookup, monitoring.SCORE_LOOKUP_SQL, ["request_id"]),
    "drift_split": (drift.drift_split, drift.DRIFT_SPLIT_SQL, ["SK_ID_CURR"]),
    "id_distribution": (drift.id_distribution, drift.ID_DISTRIBUTION_SQL, ["side", "bin"]),
    "sparse_column_pruning": (profiles.sparse_column_pruning, profiles.SPARSE_COLUMN_PRUNING_SQL, ["column_name"]),
    "quasi_constant_pruning": (profiles.quasi_constant_pruning, profiles.QUASI_CONSTANT_PRUNING_SQL,
                               ["column_name"]),
    "applicant_history_counts": (assembly.applicant_history_counts, assembly.APPLICANT_HISTORY_COUNTS_SQL,
                                 ["SK_ID_CURR"]),
    "orphan_child_rows": (assembly.orphan_child_rows, assembly.ORPHAN_CHILD_ROWS_SQL, ["table_name"]),
    "credit_to_income_exposure": (assembly.credit_to_income_exposure, assembly.CREDIT_TO_INCOME_EXPOSURE_SQL,
                                  ["SK_ID_CURR"]),
    "debug_subset": (assembly.debug_subset, assembly.DEBUG_SUBSET_SQL, ["table_name"]),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, folder):
    job, sql, keys = CASES[name]
    base = data_dir(folder)
    want = duck(base).execute(sql).df()
    got = job(spark, base).toPandas()
    assert_same_rows(got, want, columns=list(want.columns), keys=keys, rel=1e-9, abs_=1e-9)
