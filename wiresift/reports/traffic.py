"""Anomaly breakdowns by time, source, protocol and port. Every report takes flows joined with their predictions."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from wiresift.functions.expressions import (
    columns,
    floor_to_multiple,
    literal,
    aliased_columns,
)
from wiresift.operators.histograms import histograms
from wiresift.operators.ordering import top_n_rows
from wiresift.operators.quantiles import compute_quantiles
from wiresift.operators.sampling import SEED, sample_rows
from wiresift.reports.scores import (
    AUTOENCODER_FLAG,
    BINS,
    FOREST_FLAG,
    FOREST_LABEL_CONDITIONS,
)
from wiresift.storage import materialize, materialize_with_metrics

HOUR_MS = 3_600_000
PLOT_SAMPLE_SIZE = 5000
FOREST_LABEL_EXPR = f"if({FOREST_FLAG}, 'anomaly', 'normal')"

HOURLY_COUNTS = {
    "flows": "count(*)",
    "forest_anomalies": f"count_if({FOREST_FLAG})",
    "autoencoder_anomalies": f"count_if({AUTOENCODER_FLAG})",
}
HOURLY_RATES = {
    f"{model}_pct": f"100 * {model}_anomalies / flows"
    for model in ("forest", "autoencoder")
}

# Timestamps outside the years 1678 to 2261 are treated as invalid because charting tools cannot represent them.
EARLIEST_MS, TOO_LATE_MS = (
    int(datetime(year, 1, 1, tzinfo=UTC).timestamp()) * 1000 for year in (1678, 2262)
)


def hourly_anomalies(flows: DataFrame) -> DataFrame:
    """Compute flow counts, anomaly counts and anomaly percentages per UTC hour of ``first_seen``."""
    return (
        flows.filter(f"first_seen >= {EARLIEST_MS} AND first_seen < {TOO_LATE_MS}")
        .groupBy(
            *aliased_columns(
                hour_start=f"timestamp_millis({floor_to_multiple('first_seen', HOUR_MS)})"
            )
        )
        .agg(*aliased_columns(**HOURLY_COUNTS))
        .withColumns(columns(**HOURLY_RATES))
    )


def top_values_by_prediction(flows: DataFrame, column: str, count: int) -> DataFrame:
    """Return the most frequent non-null values of ``column`` for each isolation forest label."""
    counts = (
        flows.dropna(subset=column)
        .groupBy(*aliased_columns(verdict=FOREST_LABEL_EXPR), column)
        .agg(*aliased_columns(flows="count(*)"))
    )
    return top_n_rows(counts, [desc("flows"), column], count, per=["verdict"]).select(
        "verdict", "place", column, "flows"
    )


def protocol_distribution(flows: DataFrame, count: int = 10) -> DataFrame:
    """Return the most frequent protocols for normal and for anomalous flows."""
    return top_values_by_prediction(flows, "protocol", count)


def port_distribution(flows: DataFrame, count: int = 15) -> DataFrame:
    """Return flow counts for the ``count`` lowest-numbered ports among either label's top destination ports.

    A label's count is reported as 0 for ports outside its own top N.
    """
    agg_columns = aliased_columns(
        normal_flows="sum(if(verdict = 'normal', flows, 0))",
        anomalous_flows="sum(if(verdict = 'anomaly', flows, 0))",
    )
    return (
        top_values_by_prediction(flows, "dst_port", count)
        .groupBy("dst_port")
        .agg(*agg_columns)
        .orderBy("dst_port")
        .limit(count)
    )


def top_anomalous_sources(flows: DataFrame, count: int = 10) -> DataFrame:
    """Return the source IPs with the most isolation forest anomalies, excluding null and empty addresses."""
    counts = (
        flows.filter(f"{FOREST_FLAG} AND src_ip != ''")
        .groupBy("src_ip")
        .agg(*aliased_columns(anomalies="count(*)"))
    )
    return top_n_rows(counts, [desc("anomalies"), "src_ip"], count).select(
        "place", "src_ip", "anomalies"
    )


def duration_distribution(flows: DataFrame) -> DataFrame:
    """Compute a duration histogram per isolation forest label, with the p99 of normal flows as a chart axis limit."""
    duration_exprs = {
        label: f"if({condition}, double(last_seen) - first_seen, NULL)"
        for label, condition in FOREST_LABEL_CONDITIONS.items()
    }
    durations = materialize(flows.select(*aliased_columns(**duration_exprs)))
    series = {label: label for label in duration_exprs}
    summaries = compute_quantiles(durations, series, [0.99])
    bounds = {
        label: (summary.low, summary.high) for label, summary in summaries.items()
    }
    return histograms(durations, series, BINS, bounds).selectExpr(
        "series AS verdict",
        "bin_no",
        "bin_low / 1000 AS bin_low_s",
        "flows",
        f"double({literal(summaries['normal'].quantile(0.99))}) / 1000 AS normal_p99_s",
    )


def _numbered_sample(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    materialized, metrics = materialize_with_metrics(df, rows="count(*)")
    sampled = sample_rows(materialized, key, size, metrics["rows"], seed)
    return top_n_rows(sampled, [key], size).selectExpr("place AS draw_no", *df.columns)


def plot_sample(
    flows: DataFrame, size: int = PLOT_SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Return a fixed-size uniform sample for scatter plots, numbered in ``row_id`` order."""
    plot_data = flows.select(
        "row_id", "packets", "bytes", "isolation_forest", "isolation_forest_score"
    )
    return _numbered_sample(plot_data, "row_id", size, seed)


def directionality_sample(
    logged_flows: DataFrame, size: int = PLOT_SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Return a uniform sample of scored log flows with byte counts per direction, numbered in ``line_id`` order."""
    plot_data = logged_flows.select(
        "line_id", "bytes_toserver", "bytes_toclient", "is_anomaly"
    )
    return _numbered_sample(plot_data, "line_id", size, seed)
