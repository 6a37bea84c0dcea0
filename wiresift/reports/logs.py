"""Sensor log profiling: line counts, cardinalities and distributions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wiresift.functions.expressions import (
    array,
    literal,
    aliased_columns,
    inline_structs,
    struct,
)
from wiresift.models.event_encoder import MAX_INDICATOR_VALUES, TEXT_CELLS
from wiresift.models.scaling import QUARTILES
from wiresift.operators.histograms import histograms
from wiresift.operators.log_flows import TOTAL_BYTES
from wiresift.operators.quantiles import compute_quantiles
from wiresift.session import create_small_dataframe
from wiresift.sources.sensor_log import (
    EVENT,
    IS_BLANK,
    NUMBER_COLUMNS,
    TEXT_COLUMNS,
    WIDE_COLUMNS,
    WIDE_PROJECTION,
    parse_lines,
)
from wiresift.storage import materialize

LOG_HISTOGRAM_BINS = 60
WHISKER_IQR_MULTIPLIER = 1.5
BOX_PLOT_FIELDS = tuple(NUMBER_COLUMNS)[:5]

# A HyperLogLog sketch with 2^14 registers has about 0.8% relative error and is exact at low cardinalities.
SKETCH_BITS = 14

# Duplicate each per-file row under 'ALL' so it also contributes to the grand total.
LOG_FILE_WITH_TOTAL_EXPR = "explode(array(log_file, 'ALL')) AS log_file"

LINE_KIND = f"""CASE WHEN event IS NULL THEN if({IS_BLANK}, 'blank', 'malformed')
    ELSE CASE {EVENT.value("event_type", "string")} WHEN 'flow' THEN 'flows' WHEN 'alert' THEN 'alerts'
        ELSE 'other_events' END END"""
LINE_KINDS = ("blank", "malformed", "flows", "alerts", "other_events")


def ingest_stats(lines: DataFrame) -> DataFrame:
    """Count lines of each kind and distinct alerted flows, per log file and overall ('ALL')."""
    classified_lines = parse_lines(lines).selectExpr(
        "log_file", f"{LINE_KIND} AS kind", "event"
    )
    grouped = classified_lines.groupBy(
        "log_file",
        "kind",
        *aliased_columns(
            flow_id=f"if(kind = 'alerts', {EVENT.number('flow_id')}, NULL)"
        ),
    )
    zero_counts = create_small_dataframe(
        lines.sparkSession, [("ALL", 0)], "log_file string, count bigint"
    )
    agg_columns = aliased_columns(
        line_count="sum(count)",
        **{kind: f"sum(if(kind = '{kind}', count, 0))" for kind in LINE_KINDS},
        unique_alert_flows="count(DISTINCT flow_id)",
    )
    counts_with_total = grouped.count().selectExpr(
        LOG_FILE_WITH_TOTAL_EXPR, "kind", "flow_id", "count"
    )
    return (
        counts_with_total.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("log_file")
        .agg(*agg_columns)
    )


def archive_line_counts(verified_archives: DataFrame, lines: DataFrame) -> DataFrame:
    """Add blank and malformed line counts to each archive. The counts are null unless its status is 'ok'."""
    unparsed_by_file = parse_lines(lines).filter("event IS NULL").groupBy("file_path")
    counts = unparsed_by_file.agg(
        *aliased_columns(
            blank=f"count_if({IS_BLANK})", malformed=f"count_if(NOT {IS_BLANK})"
        )
    )
    count_exprs = {
        kind: f"if(status = 'ok', coalesce({kind}, 0), NULL)"
        for kind in ("blank", "malformed")
    }
    return verified_archives.join(counts, "file_path", "left").select(
        *verified_archives.columns, *aliased_columns(**count_exprs)
    )


def _fill_missing_text_fields(counts: DataFrame) -> DataFrame:
    """Append a zero-count row per text field so that every field is reported, even for an empty log."""
    zero_rows = [("ALL", field, 0) for field in TEXT_COLUMNS]
    zero_counts = create_small_dataframe(
        counts.sparkSession, zero_rows, "log_file string, field string, present bigint"
    )
    return counts.unionByName(zero_counts, allowMissingColumns=True)


def cardinalities(events: DataFrame) -> DataFrame:
    """Return the exact cardinality and resulting encoder type for each text field of wide-format events."""
    grouped = (
        events.selectExpr(TEXT_CELLS)
        .filter("text IS NOT NULL")
        .groupBy("field", "text")
    )
    agg_columns = aliased_columns(
        present="sum(present)",
        distinct_values="count(text)",
        encoder=f"if(count(text) <= {MAX_INDICATOR_VALUES}, 'onehot', 'ordinal')",
    )
    return (
        _fill_missing_text_fields(grouped.agg(*aliased_columns(present="count(*)")))
        .groupBy("field")
        .agg(*agg_columns)
    )


def estimated_cardinalities(lines: DataFrame) -> DataFrame:
    """Estimate text field cardinalities per log file and for 'ALL', using HLL sketches to avoid shuffling values."""
    text_values = parse_lines(lines).select(
        "log_file",
        *aliased_columns(
            **{column: WIDE_PROJECTION[column] for column in TEXT_COLUMNS.values()}
        ),
    )
    # Hash the values first because hll_sketch_agg ignores empty strings.
    sketches = array(
        struct(
            field=literal(field),
            present=f"count({column})",
            sketch=f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {SKETCH_BITS})",
        )
        for field, column in TEXT_COLUMNS.items()
    )
    file_sketches = text_values.groupBy("log_file").agg(
        *aliased_columns(fields=sketches)
    )
    sketches_with_total = file_sketches.selectExpr(
        LOG_FILE_WITH_TOTAL_EXPR, "fields"
    ).selectExpr("log_file", "inline(fields)")
    agg_columns = aliased_columns(
        present="sum(present)",
        distinct_estimate="hll_sketch_estimate(hll_union_agg(sketch, true))",
    )
    return (
        _fill_missing_text_fields(sketches_with_total)
        .groupBy("log_file", "field")
        .agg(*agg_columns)
    )


def box_statistics(
    events: DataFrame, fields: Sequence[str] = BOX_PLOT_FIELDS
) -> DataFrame:
    """Compute box plot quartiles, whiskers and outlier counts for numeric fields of wide-format events."""
    field_columns = {field: WIDE_COLUMNS[field] for field in fields}
    numeric_values = materialize(events.select(*field_columns.values()))
    agg_exprs = {}
    for field, summary in compute_quantiles(
        numeric_values, field_columns, QUARTILES
    ).items():
        q1, median, q3 = (summary.quantile(fraction) for fraction in QUARTILES)
        max_whisker_length = (
            WHISKER_IQR_MULTIPLIER * (q3 - q1) if summary.count else 0.0
        )
        is_inlier = f"{field_columns[field]} BETWEEN {literal((q1 or 0.0) - max_whisker_length)} AND {literal((q3 or 0.0) + max_whisker_length)}"
        agg_exprs[field_columns[field]] = struct(
            field=literal(field),
            present=f"count({field_columns[field]})",
            **{
                name: f"double({literal(value)})"
                for name, value in dict(q1=q1, median=median, q3=q3).items()
            },
            whisker_low=f"bigint(min({field_columns[field]}) FILTER (WHERE {is_inlier}))",
            whisker_high=f"bigint(max({field_columns[field]}) FILTER (WHERE {is_inlier}))",
            outliers=f"count_if(NOT {is_inlier})",
        )
    return numeric_values.agg(*aliased_columns(**agg_exprs)).selectExpr(
        inline_structs(agg_exprs)
    )


def volume_histogram(flows: DataFrame) -> DataFrame:
    """Compute a histogram of bytes per logged flow. Materialize ``flows`` first, as it is scanned twice."""
    return histograms(flows, {"bytes": TOTAL_BYTES}, LOG_HISTOGRAM_BINS).drop("series")
