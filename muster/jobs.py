"""Registry of the batch jobs available from the CLI, keyed by name."""

from __future__ import annotations

from muster.plans import (
    branches,
    client_audits,
    clients,
    history,
    ingest,
    logs,
    portfolio,
    predictions,
    previews,
    profiles,
    resumable,
    serial_audits,
    site_audits,
    sites,
    sync,
)

JOBS = {
    job.__name__: job
    for job in (
        sync.sync_clients,
        sync.sync_points,
        sync.sync_atms,
        sync.sync_cycle,
        sync.sync_cycle_quarantine,
        sync.feed_completeness,
        resumable.sync_resume,
        previews.blocked_codes,
        previews.batch_outcomes,
        previews.scan_catalog,
        previews.committed_prefix,
        previews.sync_counts,
        previews.first_per_key,
        previews.allocate_client_ids,
        previews.apply_site_defaults,
        logs.mask_logs,
        logs.log_leak_audit,
        logs.log_cycle_runs,
        logs.log_batch_counts,
        logs.approx_batch_latency,
        ingest.route_payloads,
        ingest.ingest_clients,
        ingest.ingest_points,
        ingest.ingest_atms,
        ingest.flag_rejects,
        ingest.payload_schema_drift,
        profiles.feed_field_profile,
        profiles.approx_feed_cardinality,
        profiles.approx_field_lengths,
        profiles.approx_heavy_owners,
        site_audits.truncation_collisions,
        site_audits.collation_impact,
        site_audits.reconcile_sites,
        site_audits.stale_sites,
        site_audits.orphan_sites,
        site_audits.site_code_clashes,
        site_audits.atm_owner_conflicts,
        site_audits.duplicate_sites,
        clients.conform_clients,
        clients.match_clients,
        clients.upsert_clients,
        clients.client_change_set,
        clients.client_rerun_drift,
        clients.client_overwrites,
        sites.resolve_points,
        sites.resolve_atm_owners,
        sites.collapse_point_repeats,
        sites.match_sites,
        sites.allocate_serials,
        sites.upsert_points,
        sites.upsert_atms,
        sites.backfill_sites,
        sites.site_change_set,
        serial_audits.serial_high_water,
        serial_audits.serial_collisions,
        serial_audits.serial_gaps,
        history.catalog_snapshot_diff,
        history.point_history,
        history.point_code_lineage,
        branches.branch_lookup_report,
        branches.branch_name_suggestions,
        client_audits.consolidate_clients,
        client_audits.tax_id_losses,
        client_audits.client_identity_groups,
        client_audits.similar_client_names,
        portfolio.client_portfolio,
        portfolio.site_coverage_totals,
        portfolio.atm_fleet_by_model,
        predictions.predict_point_branch,
        predictions.score_client_duplicates,
    )
}
