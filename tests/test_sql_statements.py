"""Each query against a plain SQL statement of its result, run in DuckDB over the same tables."""

import os

import pytest

from ledgerlake.plans import lakehouse_queries, reports, stream_jobs, table_jobs
from tests.compare import assert_same_rows, duckdb_rows, rows_of

CASES = {
    "large_amount_query": (reports.large_amount_query, reports.LARGE_AMOUNT_SQL),
    "drop_duplicates": (reports.drop_duplicates, reports.DROP_DUPLICATES_SQL),
    "drop_missing": (reports.drop_missing, reports.DROP_MISSING_SQL),
    "keep_positive": (reports.keep_positive, reports.KEEP_POSITIVE_SQL),
    "reject_self_transfers": (reports.reject_self_transfers, reports.REJECT_SELF_TRANSFERS_SQL),
    "currency_rule": (reports.currency_check, reports.CURRENCY_RULE_SQL),
    "clean_transactions": (reports.clean_transactions, reports.CLEAN_TRANSACTIONS_SQL),
    "rule_row_counts": (reports.rule_row_counts, reports.RULE_ROW_COUNTS_SQL),
    "violation_report": (reports.violation_report, reports.VIOLATION_REPORT_SQL),
    "validate_email": (reports.validate_email, reports.VALIDATE_EMAIL_SQL),
    "validate_birth_dates": (reports.validate_birth_dates, reports.VALIDATE_BIRTH_DATES_SQL),
    "high_water_mark": (reports.high_water_mark, reports.HIGH_WATER_MARK_SQL),
    "incremental_slice": (reports.incremental_slice, reports.INCREMENTAL_SLICE_SQL),
    "incremental_anti_join": (reports.incremental_anti_join, reports.INCREMENTAL_ANTI_JOIN_SQL),
    "late_arrival_backfill": (reports.late_arrival_backfill, reports.LATE_ARRIVAL_BACKFILL_SQL),
    "bronze_silver_reconciliation": (reports.bronze_silver_reconciliation,
                                     reports.BRONZE_SILVER_RECONCILIATION_SQL),
    "calendar_columns": (reports.calendar_columns_query, reports.CALENDAR_COLUMNS_SQL),
    "month_lookup_join": (reports.month_lookup_join, reports.MONTH_LOOKUP_JOIN_SQL),
    "preview": (reports.preview, reports.PREVIEW_SQL),
    "row_index": (reports.row_index, reports.ROW_INDEX_SQL),
    "conform_fraud_labels": (reports.conform_fraud_labels, reports.CONFORM_FRAUD_LABELS_SQL),
    "classify_counterparties": (reports.classify_counterparties,
                                reports.CLASSIFY_COUNTERPARTIES_SQL),
    "fraud_label_join": (reports.fraud_label_join, reports.FRAUD_LABEL_JOIN_SQL),
    "counterparty_flows": (reports.counterparty_flows, reports.COUNTERPARTY_FLOWS_SQL),
    "account_balances": (reports.account_balances, reports.ACCOUNT_BALANCES_SQL),
    "running_balance": (reports.running_balance, reports.RUNNING_BALANCE_SQL),
    "daily_closing_balances": (reports.daily_closing_balances,
                               reports.DAILY_CLOSING_BALANCES_SQL),
    "top_senders": (reports.top_senders, reports.TOP_SENDERS_SQL),
    "daily_summary": (reports.daily_summary, reports.DAILY_SUMMARY_SQL),
    "hourly_activity": (reports.hourly_activity, reports.HOURLY_ACTIVITY_SQL),
    "monthly_totals": (reports.monthly_totals, reports.MONTHLY_TOTALS_SQL),
    "shared_devices": (reports.shared_devices, reports.SHARED_DEVICES_SQL),
    "client_fraud_exposure": (reports.client_fraud_exposure, reports.CLIENT_FRAUD_EXPOSURE_SQL),
    "fraud_rate_by_counterparty_class": (reports.fraud_rate_by_counterparty_class,
                                         reports.FRAUD_RATE_BY_COUNTERPARTY_CLASS_SQL),
    "quality_scorecard": (reports.quality_scorecard, reports.QUALITY_SCORECARD_SQL),
    "bronze_to_silver": (table_jobs.bronze_to_silver, table_jobs.BRONZE_TO_SILVER_SQL),
    "bronze_to_silver_strict": (table_jobs.bronze_to_silver_strict,
                                table_jobs.BRONZE_TO_SILVER_STRICT_SQL),
    "daily_catchup_load": (table_jobs.daily_catchup_load, table_jobs.DAILY_CATCHUP_LOAD_SQL),
    "silver_upsert": (table_jobs.silver_upsert, table_jobs.SILVER_UPSERT_SQL),
    "repair_silver_duplicates": (table_jobs.repair_silver_duplicates,
                                 table_jobs.REPAIR_SILVER_DUPLICATES_SQL),
    "load_clients": (table_jobs.load_clients, table_jobs.LOAD_CLIENTS_SQL),
    "conform_clients": (reports.conform_clients, table_jobs.CONFORM_CLIENTS_SQL),
    "parse_timestamp": (reports.parse_timestamp, table_jobs.PARSE_TIMESTAMP_SQL),
    "load_fraud_labels": (table_jobs.load_fraud_labels, table_jobs.LOAD_FRAUD_LABELS_SQL),
    "client_snapshot_upsert": (table_jobs.client_snapshot_upsert,
                               table_jobs.CLIENT_SNAPSHOT_UPSERT_SQL),
    "seed_months": (table_jobs.seed_months, table_jobs.SEED_MONTHS_SQL),
    "table_round_trip": (table_jobs.table_round_trip, table_jobs.TABLE_ROUND_TRIP_SQL),
    "partitioned_bronze_layout": (table_jobs.partitioned_bronze_layout,
                                  table_jobs.PARTITIONED_BRONZE_LAYOUT_SQL),
    "create_table_as_select": (table_jobs.create_table_as_select,
                               table_jobs.CREATE_TABLE_AS_SELECT_SQL),
    "recreate_table": (table_jobs.recreate_table, table_jobs.RECREATE_TABLE_SQL),
    "append_by_name": (table_jobs.append_by_name, table_jobs.APPEND_BY_NAME_SQL),
    "quarantine_bad_transactions": (table_jobs.quarantine_bad_transactions,
                                    table_jobs.QUARANTINE_BAD_TRANSACTIONS_SQL),
    "drain_messages": (stream_jobs.drain_messages, stream_jobs.DRAIN_MESSAGES_SQL),
    "parse_json": (reports.parse_json, reports.PARSE_JSON_SQL),
    "message_lateness": (reports.message_lateness, reports.MESSAGE_LATENESS_SQL),
    "malformed_message_quarantine": (table_jobs.malformed_message_quarantine,
                                     reports.MALFORMED_MESSAGES_SQL),
    "stream_to_bronze": (stream_jobs.stream_to_bronze, stream_jobs.STREAM_TO_BRONZE_SQL),
    "stream_malformed_count": (stream_jobs.stream_malformed_count,
                               stream_jobs.STREAM_MALFORMED_COUNT_SQL),
    "stream_dedupe": (stream_jobs.stream_dedupe, stream_jobs.STREAM_DEDUPE_SQL),
    "stream_hourly_volume": (stream_jobs.stream_hourly_volume,
                             stream_jobs.STREAM_HOURLY_VOLUME_SQL),
    "stream_balance_updates": (stream_jobs.stream_balance_updates,
                               stream_jobs.STREAM_BALANCE_UPDATES_SQL),
    "insert_select": (table_jobs.insert_select, table_jobs.INSERT_SELECT_SQL),
    "sql_over_view": (reports.sql_over_view, reports.INCREMENTAL_ANTI_JOIN_SQL),
    "client_landing_quarantine": (reports.client_landing_quarantine,
                                  reports.CLIENT_LANDING_QUARANTINE_SQL),
    "label_quality_report": (reports.label_quality_report, reports.LABEL_QUALITY_REPORT_SQL),
    "silver_partition_audit": (reports.silver_partition_audit,
                               reports.SILVER_PARTITION_AUDIT_SQL),
    "overdraft_events": (reports.overdraft_events, reports.OVERDRAFT_EVENTS_SQL),
    "stream_to_silver": (stream_jobs.stream_to_silver, stream_jobs.STREAM_TO_SILVER_SQL),
    "duplicate_id_conflicts": (reports.duplicate_id_conflicts,
                               reports.DUPLICATE_ID_CONFLICTS_SQL),
    "parse_json_by_sample": (reports.parse_json_by_sample, reports.PARSE_JSON_BY_SAMPLE_SQL),
    "validate_types": (reports.validate_types, reports.VALIDATE_TYPES_SQL),
    "bootstrap_lakehouse": (table_jobs.bootstrap_lakehouse, table_jobs.BOOTSTRAP_LAKEHOUSE_SQL),
    "client_history": (table_jobs.client_history, table_jobs.CLIENT_HISTORY_SQL),
    "fraud_features": (reports.fraud_features, reports.FRAUD_FEATURES_SQL),
    "message_schema_drift": (reports.message_schema_drift, reports.MESSAGE_SCHEMA_DRIFT_SQL),
    "stream_fraud_matches": (stream_jobs.stream_fraud_matches, stream_jobs.STREAM_FRAUD_MATCHES_SQL),
    "audited_silver_load": (lakehouse_queries.audited_silver_load, lakehouse_queries.AUDITED_SILVER_LOAD_SQL),
    "reload_silver_period": (lakehouse_queries.reload_silver_period, lakehouse_queries.RELOAD_SILVER_PERIOD_SQL),
    "trace_flagged_money": (reports.trace_flagged_money, reports.TRACE_FLAGGED_MONEY_SQL),
    "transaction_facts": (table_jobs.transaction_facts, table_jobs.TRANSACTION_FACTS_SQL),
    "apply_client_changes": (stream_jobs.apply_client_changes, stream_jobs.APPLY_CLIENT_CHANGES_SQL),
    "bronze_time_range": (lakehouse_queries.bronze_time_range, lakehouse_queries.BRONZE_TIME_RANGE_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql_statement(spark, data_dir, name, scale):
    folder = os.path.join(data_dir, scale)
    fn, sql = CASES[name]
    cols, rows = rows_of(fn(spark, folder))
    dcols, drows = duckdb_rows(folder, sql)
    assert_same_rows(cols, rows, dcols, drows, name)
