"""Expected output schema of each job: the column names, order and types that downstream consumers rely on."""

import re

from muster.schemas import TABLE_SCHEMAS

_RESULT_SCHEMAS = f"""
sync_clients upsert_clients:
    client_id bigint, name string, legal_name string, acronym string, doc_type int, doc_number bigint, city_id bigint,
    client_type int, active boolean
sync_points sync_atms upsert_points upsert_atms backfill_sites:
    site_key string, serial string, client_id bigint, local_code string, name string, short_name string,
    billing_name string, address string, branch_id bigint, city_id bigint, added_on date, site_type int, active boolean
sync_cycle sync_cycle_quarantine:
    master string, client_id bigint, site_key string, serial string, name string, doc_number bigint, address string,
    branch_id bigint, city_id bigint, added_on date, site_type int, active boolean
feed_completeness:
    cycle_no bigint, entity string, status string, payloads bigint, failed bigint, unreadable bigint, records bigint,
    unrouted bigint
sync_resume:
    cycle_no bigint, committed bigint, new_clients bigint, new_sites bigint, client_rows bigint, site_rows bigint
blocked_codes:
    entity string, code_key string, cycle_no bigint, ord bigint, outcome string, failed_ord bigint, reason string,
    last_committed_cycle_no bigint, missed_cycles bigint
batch_outcomes:
    cycle_no bigint, entity string, batch_no bigint, records bigint, outcome string, failed_ord bigint, reason string
scan_catalog:
    cycle_no bigint, entity string, ord bigint, raw string, is_object boolean
committed_prefix:
    cycle_no bigint, entity string, batch_no bigint, ord bigint, raw string
sync_counts:
    cycle_no bigint, entity string, records bigint, committed bigint, rolled_back bigint, skipped bigint,
    quarantined bigint
first_per_key:
    doc_number bigint, client_id bigint, name string, legal_name string
allocate_client_ids:
    client_id bigint, seq bigint, client_code string, generated boolean
mask_logs:
    log_id bigint, line string, changed boolean
log_leak_audit:
    log_id bigint, field string, worker string, ts timestamp_ntz, leaks bigint
log_cycle_runs:
    start_log_id bigint, worker string, started_at timestamp_ntz, ended_at timestamp_ntz, records bigint, errors bigint,
    finished boolean, failing_streak bigint
log_batch_counts:
    log_date date, entity string, batches bigint, records bigint, rolled_back_batches bigint,
    rolled_back_records bigint, workers bigint
approx_batch_latency:
    log_date date, entity string, batches bigint, p50_micros bigint, p95_micros bigint, p99_micros bigint
route_payloads:
    payload_id bigint, entity string, cycle_no bigint, state string, records bigint
ingest_clients:
    cycle_no bigint, ord bigint, is_object boolean, id string, client_code string, business_name string,
    commercial_name string, identification_type string, tax_identification string, client_type string, acronym string,
    is_active boolean
ingest_points:
    cycle_no bigint, ord bigint, is_object boolean, id string, code string, name string, address string, branch string
ingest_atms:
    cycle_no bigint, ord bigint, is_object boolean, id string, internal_code string, client_code string, name string,
    brand string, model string, client_name string
flag_rejects:
    cycle_no bigint, entity string, ord bigint, reason string
payload_schema_drift:
    cycle_no bigint, entity string, field string, json_type string, objects bigint, share double, expected boolean,
    first_cycle_no bigint
feed_field_profile:
    entity string, cycle_no bigint, field string, records bigint, null_values bigint, blank_values bigint,
    over_width bigint, lost_chars bigint, max_length int
approx_feed_cardinality:
    entity string, cycle_no bigint, records bigint, approx_codes bigint, approx_codes_so_far bigint
approx_field_lengths:
    entity string, field string, width int, value_count bigint, max_length int, p50 int, p90 int, p99 int
approx_heavy_owners:
    client_id bigint, approx_records bigint, total_records bigint
truncation_collisions:
    code_key string, full_codes bigint, records bigint, winning_code string
collation_impact:
    comparison string, entity string, seq bigint, action string, branch_id bigint, city_id bigint,
    default_action string, default_branch_id bigint, default_city_id bigint
reconcile_sites:
    client_id bigint, listed_codes bigint, stored_codes bigint, in_both bigint, only_listed bigint, only_stored bigint
stale_sites:
    site_key string, serial string, client_id bigint, site_type int, last_cycle_no bigint
orphan_sites:
    site_key string, serial string, client_id bigint, owner_state string, branch_known boolean, city_known boolean
site_code_clashes:
    code_key string, point_records bigint, atm_records bigint, shared_cycles bigint, last_entity string,
    last_name string, stored_rows bigint
atm_owner_conflicts:
    code_key string, seq bigint, stated_id bigint, prefix_id bigint, stored_id bigint
duplicate_sites:
    client_id bigint, city_id bigint, address_key string, codes bigint, active_codes bigint, oldest_code string
conform_clients:
    seq bigint, code_number bigint, name string, legal_name string, acronym string, doc_type int, doc_number bigint,
    client_type int, active boolean
match_clients:
    seq bigint, client_id bigint, match_rule string
client_change_set:
    client_id bigint, action string, changed_fields string, old_doc_number bigint, new_doc_number bigint
client_rerun_drift:
    client_id bigint, drift string, old_name string, new_name string, old_doc_number bigint, new_doc_number bigint
client_overwrites:
    cycle_no bigint, client_id bigint, records bigint, codes bigint, winning_seq bigint, winning_code bigint
resolve_points:
    seq bigint, site_key string, client_id bigint, local_code string, name string, address string, branch_id bigint,
    city_id bigint, branch_found boolean, city_found boolean
resolve_atm_owners:
    seq bigint, site_key string, client_id bigint, owner_source string, local_code string, name string
collapse_point_repeats:
    first_seq bigint, cycle_no bigint, last_seq bigint, records bigint, site_key string, name string, address string,
    branch string
match_sites:
    entity string, seq bigint, action string, matched_rows bigint
allocate_serials:
    entity string, seq bigint, site_key string, client_id bigint, serial string
site_change_set:
    site_key string, serial string, field string, old_value string, new_value string
serial_high_water:
    client_id bigint, sites bigint, high_water bigint, seeded boolean, next_serial bigint, in_range boolean,
    overflows boolean
serial_collisions:
    serial_number bigint, sites bigint, codes bigint, owners bigint, lowest_owner bigint, highest_owner bigint
serial_gaps:
    client_id bigint, gap_start bigint, gap_end bigint, missing bigint
catalog_snapshot_diff:
    entity string, cycle_no bigint, code_key string, change_type string, old_seq bigint, new_seq bigint
point_history:
    code_key string, version_no int, from_cycle bigint, to_cycle bigint, name string, address string, branch_id bigint,
    city_id bigint
point_code_lineage:
    code_key string, first_code string, current_code string, codes bigint, source_ids bigint
branch_lookup_report:
    branch_key string, records bigint, share double, branch_matches bigint, city_matches bigint, branch_id bigint,
    city_id bigint
branch_name_suggestions:
    seq bigint, branch_key string, suggested_id bigint, edits int
consolidate_clients:
    client_id bigint, doc_number bigint, survivor_id bigint, group_size bigint, survivor_name string,
    sites_to_move bigint, group_sites bigint
tax_id_losses:
    seq bigint, cause string, repaired string, stored_doc_number bigint
client_identity_groups:
    client_id bigint, group_id bigint, group_ids bigint, group_documents bigint, group_records bigint
similar_client_names:
    left_id bigint, right_id bigint, similarity double, same_document boolean
client_portfolio:
    client_id bigint, name string, sites bigint, points bigint, atms bigint, active_sites bigint, city_count bigint,
    last_added_on date, size_rank bigint
site_coverage_totals:
    depth int, branch_id bigint, city_id bigint, site_type int, branch_name string, sites bigint, active_sites bigint,
    owners bigint
atm_fleet_by_model:
    client_id bigint, brand string, model string, atms bigint, listed_atms bigint, share double
predict_point_branch:
    seq bigint, subset string, label_id bigint, predicted_id bigint
score_client_duplicates:
    review_id bigint, subset string, same_client boolean, score double
stream_mask_logs:
    log_id bigint, line string
stream_log_error_windows:
    window_start timestamp_ntz, logger string, records bigint, warnings bigint, errors bigint, error_share double,
    last_error_at timestamp_ntz
stream_payload_intake:
    cycle_no bigint, entity string, payloads bigint, unusable bigint, records bigint, rejects bigint,
    last_fetched_at timestamp_ntz
stream_latest_points:
    code_key string, site_key string, client_id bigint, name string, address string, branch_id bigint, city_id bigint,
    first_cycle_no bigint, last_cycle_no bigint, records bigint
apply_site_defaults:{TABLE_SCHEMAS["site_master"]}
"""
_COLUMNS_BY_JOB = {
    job: [tuple(column.split()) for column in columns.split(",")]
    for jobs, columns in re.findall(r"(.+):((?:\n .+)+)", _RESULT_SCHEMAS)
    for job in jobs.split()
}


def assert_columns(df, job):
    assert df.dtypes == _COLUMNS_BY_JOB[job]
