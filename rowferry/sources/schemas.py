"""Input schemas, key columns and ordering columns."""

RULE_FIELDS = (
    "source_table",
    "source_type",
    "sink_table",
    "sink_type",
    "sink_columns",
    "sink_pk",
    "sink_extend",
)
RULE_SCHEMA = ", ".join(f"{field} STRING" for field in RULE_FIELDS)
RECORD_SCHEMA = "shard BIGINT, log_offset BIGINT, arrived_at TIMESTAMP"

SCHEMAS = {
    "change_feed": f"{RECORD_SCHEMA}, msg_key STRING, body STRING",
    "route_rules": f"rule_no BIGINT, {RULE_SCHEMA}",
    "rule_changes": "seq BIGINT, arrived_at TIMESTAMP, body STRING",
    "dim_store": "sink_table STRING, pk STRING, col STRING, val STRING, written_at TIMESTAMP",
    "sink_catalog": "sink_table STRING, col STRING, col_no INT, is_key BOOLEAN",
    "keyed_changelog": f"topic STRING, {RECORD_SCHEMA}, msg_key STRING, msg_value STRING",
    "offset_commits": "commit_id BIGINT, group_name STRING, shard BIGINT, next_offset BIGINT, committed_at TIMESTAMP",
    "parked_records": "parked_id BIGINT, arrived_at TIMESTAMP, raw_body BINARY",
}

# A log position uniquely identifies a record; rows with the same position are duplicate deliveries.
POSITION_COLUMNS = ("shard", "log_offset")
# Total ordering of records by arrival, independent of their order in files or batches.
ARRIVAL_ORDER = ("arrived_at", *POSITION_COLUMNS)
COMMIT_ORDER = ("committed_at", "commit_id")

# Key columns for a dimension table row, and for a single cell in that row.
ROW_KEY_COLUMNS = ("sink_table", "pk")
CELL_KEY_COLUMNS = (*ROW_KEY_COLUMNS, "col")
