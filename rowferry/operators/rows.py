"""Dimension row history in wide format, with one DataFrame column per dimension column.

When only a few columns are needed, or a write needs its full row, this is cheaper than cells: there
is one row per write instead of one per value. Each written value is wrapped in a struct with a `val`
field. A null struct means the write omits the column, and a null `val` means it sets the column to null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.operators.catalog import get_sink_layouts
from rowferry.operators.joins import lookup
from rowferry.operators.latest import aggregate_by_key
from rowferry.operators.routing import writes
from rowferry.operators.sequences import RANGE_BUCKET_COLUMNS, with_previous_non_null
from rowferry.sources.schemas import ARRIVAL_ORDER, POSITION_COLUMNS, ROW_KEY_COLUMNS
from rowferry.workspace import materialize


def _write_value_sql(name_sql: str) -> str:
    """Return SQL for the value a write assigns to a column. `name_sql` evaluates to the column name."""
    is_present_sql = (
        f"map_contains_key(data, {name_sql}) AND array_contains(names, {name_sql})"
    )
    return f"if({is_present_sql}, struct(nullif(data[{name_sql}], '') AS val), NULL)"


def _stored_value_sql(name_sql: str) -> str:
    return f"if(col = {name_sql}, struct(val), NULL)"


def get_column_changes(
    stored: DataFrame,
    feed: DataFrame,
    rules: DataFrame,
    sinks: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """What sets `columns` (plain identifiers) in `sinks`: a row per write, and one without arrival per stored cell."""
    sink_filter = F.col("sink_table").isin(list(sinks))
    write_exprs = (f"{_write_value_sql(repr(name))} AS `{name}`" for name in columns)
    stored_exprs = (f"{_stored_value_sql(repr(name))} AS `{name}`" for name in columns)
    changes = writes(feed, rules.filter(sink_filter)).selectExpr(
        *ROW_KEY_COLUMNS, *ARRIVAL_ORDER, *write_exprs
    )
    return changes.unionByName(
        stored.filter(sink_filter).selectExpr(*ROW_KEY_COLUMNS, *stored_exprs),
        allowMissingColumns=True,
    )


def get_current_rows(
    stored: DataFrame,
    feed: DataFrame,
    rules: DataFrame,
    sinks: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Return the latest string values of `columns` for every row in `sinks`, using a single shuffle."""
    arrival_sql = f"struct({', '.join(ARRIVAL_ORDER)})"
    latest_values = (
        F.expr(f"max_by(`{name}`.val, nvl2(`{name}`, {arrival_sql}, NULL)) AS `{name}`")
        for name in columns
    )
    return aggregate_by_key(
        get_column_changes(stored, feed, rules, sinks, columns),
        ROW_KEY_COLUMNS,
        *latest_values,
    )


def build_final_images(
    routed_writes: DataFrame, layouts: DataFrame, max_columns: int
) -> DataFrame:
    """Return each row's final state as an `image` map of its sink's `columns` in `layouts` (at most `max_columns`).

    The writes are shuffled once. All sinks share one aggregation, with their columns aligned by position.
    """
    values_sql = "transform(columns, name -> if(map_contains_key(payload, name), struct(payload[name] AS val), NULL))"
    writes_with_layout = lookup(
        routed_writes, layouts, ["sink_table"], POSITION_COLUMNS, "inner"
    )
    positional_writes = writes_with_layout.selectExpr(
        *ROW_KEY_COLUMNS,
        f"struct({', '.join(ARRIVAL_ORDER)}) AS arrival",
        f"{values_sql} AS sent",
    )
    latest_exprs = (
        f"max_by(nullif(get(sent, {i}).val, ''), nvl2(get(sent, {i}), arrival, NULL))"
        for i in range(max_columns)
    )
    final_rows = aggregate_by_key(
        positional_writes,
        ROW_KEY_COLUMNS,
        F.expr(f"array({', '.join(latest_exprs)}) AS last"),
    )
    image_sql = "map_from_arrays(columns, slice(last, 1, size(columns))) AS image"
    return lookup(final_rows, layouts, ["sink_table"], ["pk"], "inner").selectExpr(
        *ROW_KEY_COLUMNS, image_sql
    )


def lookup_as_of(
    facts: DataFrame,
    join_key: str,
    changes: DataFrame,
    sink: str,
    columns: Mapping[str, str],
) -> DataFrame:
    """As-of join deduplicated facts to `sink` on `join_key`, adding `columns` as of just before each fact arrived.

    `changes` comes from `get_column_changes`, and `columns` maps its columns to output names. Facts
    and changes are sorted together per key, which avoids pairing facts with superseded changes.
    """
    history = changes.filter(
        (F.col("sink_table") == sink) & F.coalesce(*columns).isNotNull()
    ).selectExpr(
        f"pk AS `{join_key}`",
        *ARRIVAL_ORDER,
        "true AS _is_change",
        *(f"`{name}` AS `_{name}`" for name in columns),
    )
    timeline = facts.withColumn("_is_change", F.lit(False)).unionByName(
        history, allowMissingColumns=True
    )
    fill_columns = {f"_{name}": output_name for name, output_name in columns.items()}
    enriched_facts = with_previous_non_null(
        timeline, [join_key], [*ARRIVAL_ORDER, "_is_change"], fill_columns
    ).filter("NOT _is_change")
    return enriched_facts.selectExpr(
        *facts.columns,
        *(
            f"`{output_name}`.val AS `{output_name}`"
            for output_name in columns.values()
        ),
    )


def get_row_changes(
    feed: DataFrame, rules: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Return the writes that change their row, with `before` and `after` images. `stored` is the initial state.

    Both images are arrays aligned with `columns`, the sink's sorted column names from the `rules`
    snapshot. `row_known` indicates whether the row already existed. Each write keeps its arrival
    order columns, `change_type` and `RANGE_BUCKET_COLUMNS`.

    All sinks share one query plan, with their columns aligned by position.
    """
    layouts = materialize(
        get_sink_layouts(rules).select(
            "sink_table", F.sort_array("columns").alias("columns")
        )
    )
    column_indices = range(layouts.selectExpr("max(size(columns))").first()[0] or 1)

    def with_layout(df: DataFrame, row_id_columns: Sequence[str]) -> DataFrame:
        return lookup(df, layouts, ["sink_table"], row_id_columns, "inner")

    def to_positional_columns(
        df: DataFrame, value_sql: str, *extra_columns: str
    ) -> DataFrame:
        # Use a single transform: one expression per column would generate code too large for the JVM to compile.
        with_values = df.selectExpr(
            *ROW_KEY_COLUMNS,
            *extra_columns,
            f"transform(columns, name -> {value_sql}) AS sent",
        )
        return with_values.selectExpr(
            *ROW_KEY_COLUMNS,
            *extra_columns,
            *(f"get(sent, {i}) AS sent_{i}" for i in column_indices),
        )

    timeline = to_positional_columns(
        with_layout(writes(feed, rules), POSITION_COLUMNS),
        _write_value_sql("name"),
        *ARRIVAL_ORDER,
        "change_type",
    )
    if stored is not None:
        initial_state = to_positional_columns(
            with_layout(stored, ["pk"]), _stored_value_sql("name")
        )
        timeline = timeline.unionByName(initial_state, allowMissingColumns=True)
    fill_columns = {"is_row": "was_row"} | {
        f"sent_{i}": f"prior_{i}" for i in column_indices
    }
    with_previous = with_previous_non_null(
        timeline.withColumn("is_row", F.lit(True)),
        ROW_KEY_COLUMNS,
        ARRIVAL_ORDER,
        fill_columns,
    )
    is_changed_sql = " OR ".join(
        f"(sent_{i} IS NOT NULL AND sent_{i}.val IS DISTINCT FROM prior_{i}.val)"
        for i in column_indices
    )
    before_sql = ", ".join(f"prior_{i}.val" for i in column_indices)
    after_sql = ", ".join(f"coalesce(sent_{i}, prior_{i}).val" for i in column_indices)
    return with_layout(
        with_previous.filter(is_changed_sql), POSITION_COLUMNS
    ).selectExpr(
        *ROW_KEY_COLUMNS,
        *ARRIVAL_ORDER,
        *RANGE_BUCKET_COLUMNS,
        "change_type",
        "was_row IS NOT NULL AS row_known",
        "columns",
        f"slice(array({before_sql}), 1, size(columns)) AS before",
        f"slice(array({after_sql}), 1, size(columns)) AS after",
    )
