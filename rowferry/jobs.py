"""Job registry, keyed by name. Each job takes a SparkSession as its first argument and returns a DataFrame."""

from rowferry.plans.audits import payloads, resends, upserts
from rowferry.plans.changelogs import topics
from rowferry.plans.dimensions import history, links, shop
from rowferry.plans.ingest import changes, decoding, validation
from rowferry.plans.loads import backfill, compaction, maintenance, merges, versions
from rowferry.plans.monitoring import offsets, traffic, volume
from rowferry.plans.routing import accounting, outputs
from rowferry.plans.rules import replays, reports, sink_tables, suggestions
from rowferry.streaming import (
    changelogs,
    consumers,
    counters,
    dimension_sync,
    enrichment,
    live,
    publishing,
    recovery,
    rule_state,
    takeover,
)

STREAMING_JOBS = (
    dimension_sync.dim_sync_stream,
    dimension_sync.dim_sync_evolving_schema,
    dimension_sync.upsert_event_time_stream,
    live.dim_sync_live,
    takeover.dim_takeover_stream,
    recovery.recovery_drill,
    rule_state.rule_sync_stream,
    consumers.route_stream,
    consumers.change_table_resume,
    publishing.topic_relay_once,
    publishing.changelog_publish_stream,
    publishing.change_select_stream,
    enrichment.order_line_enrich_stream,
    counters.feed_window_counts_stream,
    counters.feed_dedup_stream,
    changelogs.changelog_materialize_stream,
    changelogs.changelog_totals_stream,
    changelogs.changelog_join_stream,
)

BATCH_JOBS = (
    backfill.dim_sync_batch,
    backfill.upsert_selected_sources,
    backfill.upsert_whole_row,
    backfill.first_load,
    merges.dim_sync_merge_existing,
    merges.upsert_with_deletes,
    merges.parked_replay,
    dimension_sync.quarantine_replay,
    versions.store_daily_versions,
    versions.dim_snapshot_as_of,
    compaction.store_compact_bucketed,
    decoding.record_decode,
    decoding.payload_exact_text,
    validation.envelope_quarantine,
    validation.feed_failfast_gate,
    changes.change_table_view,
    changes.update_column_diffs,
    outputs.route_project,
    outputs.upsert_statements,
    accounting.route_counts,
    accounting.route_unmatched,
    reports.rule_validate,
    reports.rule_history,
    reports.rule_fold_evict_renamed,
    replays.rule_change_impact,
    replays.rule_onboard_backfill,
    suggestions.rule_suggest,
    sink_tables.sink_ddl,
    sink_tables.sink_provision,
    sink_tables.sink_schema_rejects,
    sink_tables.sink_migrations,
    history.dim_history,
    shop.dim_sku_wide,
    shop.order_line_enrich_as_of,
    links.dim_orphan_references,
    links.category_paths,
    links.key_move_resolve,
    upserts.upsert_null_vs_absent,
    upserts.upsert_skip_unchanged,
    upserts.store_net_changes,
    upserts.key_collisions,
    upserts.key_shard_moves,
    upserts.stale_overwrites,
    payloads.payload_schema_drift,
    payloads.payload_type_inference,
    payloads.change_chain_breaks,
    resends.bootstrap_runs,
    resends.bootstrap_reconcile,
    offsets.feed_offset_audit,
    offsets.consumer_lag,
    traffic.feed_delay_quantiles,
    traffic.dim_cardinality_approx,
    traffic.hot_keys_approx,
    volume.feed_volume_forecast,
    volume.feed_silences,
    topics.changelog_typed_table,
    topics.changelog_compact,
    topics.changelog_retractions,
)

MAINTENANCE_JOBS = (
    maintenance.store_table,
    maintenance.store_versions,
    maintenance.store_restore,
    maintenance.store_export,
    maintenance.store_unused_folders,
    rule_state.late_rule_changes,
)

JOBS = {job.__name__: job for job in (*STREAMING_JOBS, *BATCH_JOBS, *MAINTENANCE_JOBS)}
