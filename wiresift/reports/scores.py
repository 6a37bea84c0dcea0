"""Reports on a run's predictions: score distributions, thresholds, triage lists and agreement between models."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, broadcast, desc

from wiresift.functions.expressions import (
    array,
    finite_or_null,
    is_finite,
    literal,
    aliased_columns,
    safe_divide,
    inline_structs,
    struct,
)
from wiresift.models.isolation_forest import NEUTRAL_SCORE
from wiresift.models.unsupervised import CONTAMINATION, ERROR_PERCENTILE
from wiresift.operators.histograms import bin_number, histograms, value_bounds
from wiresift.operators.ordering import number_rows, top_n_rows
from wiresift.operators.quantiles import quantile, compute_quantiles
from wiresift.schemas import DETECTOR_SCORES
from wiresift.session import create_small_dataframe
from wiresift.storage import materialize, materialize_with_metrics

BINS = 50
THRESHOLD_FRACTIONS = {
    "isolation_forest": CONTAMINATION,
    "autoencoder": ERROR_PERCENTILE,
}
THRESHOLD_PERCENTILES = (10, 95, 99)
PERCENTILE_ACCURACY = 10_000

FOREST_FLAG = "(isolation_forest <=> -1)"
AUTOENCODER_FLAG = "(autoencoder <=> -1)"
FLAGS = {"isolation_forest": FOREST_FLAG, "autoencoder": AUTOENCODER_FLAG}
FOREST_LABEL_CONDITIONS = {"normal": f"NOT {FOREST_FLAG}", "anomaly": FOREST_FLAG}


def score_histograms(predictions: DataFrame) -> DataFrame:
    """Compute a 50-bin histogram of each detector's finite scores, with its percentile threshold."""
    summaries = compute_quantiles(
        predictions, DETECTOR_SCORES, list(THRESHOLD_FRACTIONS.values())
    )
    bounds = {
        model: (summary.low, summary.high) for model, summary in summaries.items()
    }
    thresholds = literal(
        {
            model: summaries[model].quantile(fraction)
            for model, fraction in THRESHOLD_FRACTIONS.items()
        }
    )
    binned = histograms(predictions, DETECTOR_SCORES, BINS, bounds).withColumnRenamed(
        "series", "model"
    )
    return binned.select("*", *aliased_columns(cut_off=f"double({thresholds}[model])"))


def score_pair_grid(predictions: DataFrame) -> DataFrame:
    """Compute a 50x50 histogram of isolation forest scores and reconstruction errors, omitting empty bins."""
    scored = predictions.filter(" AND ".join(map(is_finite, DETECTOR_SCORES.values())))
    axes = dict(zip(("score_bin", "error_bin"), DETECTOR_SCORES.values()))
    bin_exprs = {
        axis: bin_number(axes[axis], low, high, BINS)
        for axis, (low, high) in value_bounds(scored, axes).items()
    }
    return scored.groupBy(*aliased_columns(**bin_exprs)).agg(
        *aliased_columns(flows="count(*)", forest_anomalies=f"count_if({FOREST_FLAG})")
    )


def exact_percentiles(
    predictions: DataFrame, percentiles: tuple[int, ...] = THRESHOLD_PERCENTILES
) -> DataFrame:
    """Compute exact percentiles of each detector's finite scores using linear interpolation."""
    summaries = compute_quantiles(
        predictions, DETECTOR_SCORES, [pct / 100 for pct in percentiles]
    )
    rows = [
        (model, pct, summary.count, summary.quantile(pct / 100))
        for model, summary in summaries.items()
        for pct in percentiles
    ]
    return create_small_dataframe(
        predictions.sparkSession,
        rows,
        "model string, pct int, value_count bigint, value double",
    )


def estimated_percentiles(
    predictions: DataFrame, percentiles: tuple[int, ...] = THRESHOLD_PERCENTILES
) -> DataFrame:
    """Approximate percentiles of each detector's finite scores in one pass, within a relative rank error of 0.0001."""
    fractions = literal(pct / 100 for pct in percentiles)
    agg_exprs = {
        model: struct(
            n=f"count({finite_or_null(score_column)})",
            at=f"percentile_approx({finite_or_null(score_column)}, {fractions}, {PERCENTILE_ACCURACY})",
        )
        for model, score_column in DETECTOR_SCORES.items()
    }
    estimates = inline_structs(
        struct(
            model=literal(model),
            pct=str(pct),
            value_count=f"{model}.n",
            estimate=f"{model}.at[{index}]",
        )
        for model in agg_exprs
        for index, pct in enumerate(percentiles)
    )
    return predictions.agg(*aliased_columns(**agg_exprs)).selectExpr(estimates)


def rethreshold(predictions: DataFrame, contamination: float) -> DataFrame:
    """Recompute isolation forest predictions for ``contamination`` and for the fixed ``NEUTRAL_SCORE`` threshold."""
    score_column = DETECTOR_SCORES["isolation_forest"]
    offset = f"double({literal(quantile(predictions, score_column, contamination))})"
    decision_columns = aliased_columns(
        score_offset=offset,
        decision=f"{score_column} - {offset}",
        verdict=f"if({score_column} < {offset}, -1, 1)",
        auto_verdict=f"if({score_column} < {literal(NEUTRAL_SCORE)}, -1, 1)",
    )
    return predictions.filter(is_finite(score_column)).select(
        "row_id", *decision_columns
    )


def errors_by_verdict(predictions: DataFrame) -> DataFrame:
    """Return the reconstruction error and threshold for each flow with an autoencoder prediction.

    Rows are numbered from 0, normal flows first. Non-finite errors are returned as null.
    """
    error_column = DETECTOR_SCORES["autoencoder"]
    labelled_errors = predictions.filter("autoencoder IN (1, -1)").select(
        "row_id",
        *aliased_columns(
            verdict=f"if({AUTOENCODER_FLAG}, 'anomaly', 'normal')",
            reconstruction_error=finite_or_null(error_column),
        ),
    )
    threshold = aliased_columns(
        threshold=f"double({literal(quantile(predictions, error_column, ERROR_PERCENTILE))})"
    )
    numbered = number_rows(
        labelled_errors, [desc("verdict"), "row_id"], "point_no", start=0
    )
    return numbered.select(
        "row_id", "verdict", "point_no", "reconstruction_error", *threshold
    )


def top_anomalies(
    predictions: DataFrame, flows: DataFrame, count: int = 100
) -> DataFrame:
    """Return each detector's top anomalies with flow endpoints. Predictions with no matching flow keep their rank."""
    sort_orders = {"isolation_forest": asc("score"), "autoencoder": desc("score")}
    top_per_model = [
        top_n_rows(
            predictions.filter(is_finite(score_column)).select(
                "row_id", *aliased_columns(model=literal(model), score=score_column)
            ),
            [sort_orders[model], "row_id"],
            count,
        )
        for model, score_column in DETECTOR_SCORES.items()
    ]
    # Both DataFrames are safe to broadcast: each has at most 2 * ``count`` rows.
    top_predictions = materialize(reduce(DataFrame.union, top_per_model))
    matched_flows = flows.join(broadcast(top_predictions), "row_id", "semi")
    return top_predictions.join(broadcast(matched_flows), "row_id", "left").select(
        "model", "place", "row_id", "score", "src_ip", "dst_ip", "dst_port", "protocol"
    )


def _pearson(x: str, y: str) -> str:
    x, y = f"double({x})", f"double({y})"
    has_variance = f"min({x}) < max({x}) AND min({y}) < max({y})"
    stddev_product = f"stddev_pop({x}) * stddev_pop({y})"
    return (
        f"if({has_variance}, try_divide(covar_pop({x}, {y}), {stddev_product}), NULL)"
    )


def model_agreement(predictions: DataFrame) -> DataFrame:
    """Compute the overlap of the two detectors' flags and their correlations with each other and the cluster ID."""
    both_flagged_count = f"count_if({FOREST_FLAG} AND {AUTOENCODER_FLAG})"
    return predictions.agg(
        *aliased_columns(
            flows="count(*)",
            both_anomaly=both_flagged_count,
            only_forest=f"count_if({FOREST_FLAG} AND NOT {AUTOENCODER_FLAG})",
            only_autoencoder=f"count_if({AUTOENCODER_FLAG} AND NOT {FOREST_FLAG})",
            neither=f"count_if(NOT ({FOREST_FLAG} OR {AUTOENCODER_FLAG}))",
            forest_share=safe_divide(f"count_if({FOREST_FLAG})", "count(*)"),
            autoencoder_share=safe_divide(f"count_if({AUTOENCODER_FLAG})", "count(*)"),
            both_share=safe_divide(both_flagged_count, "count(*)"),
            equal_share=safe_divide(
                f"count_if({FOREST_FLAG} = {AUTOENCODER_FLAG})", "count(*)"
            ),
            corr_forest_autoencoder=_pearson(FOREST_FLAG, AUTOENCODER_FLAG),
            corr_forest_cluster=_pearson(FOREST_FLAG, "kmeans_cluster"),
            corr_autoencoder_cluster=_pearson(AUTOENCODER_FLAG, "kmeans_cluster"),
        )
    )


def cluster_anomaly_rates(predictions: DataFrame) -> DataFrame:
    """Compute each cluster's size, fraction of all flows and isolation forest anomaly percentage."""
    cluster_counts = predictions.groupBy("kmeans_cluster").agg(
        *aliased_columns(flows="count(*)", anomalies=f"count_if({FOREST_FLAG})")
    )
    cluster_counts, metrics = materialize_with_metrics(
        cluster_counts, flows="sum(flows)"
    )
    rates = aliased_columns(
        anomaly_pct="100 * anomalies / flows",
        normal_pct="100 * (flows - anomalies) / flows",
        flow_share=f"flows / {literal(metrics['flows'])}",
    )
    return cluster_counts.select("*", *rates)


def smallest_cluster(predictions: DataFrame) -> int | None:
    """Return the smallest cluster's ID, breaking ties by lowest ID, or None if there are fewer than two clusters."""
    smallest = (
        predictions.groupBy("kmeans_cluster")
        .count()
        .orderBy("count", "kmeans_cluster")
        .take(2)
    )
    return smallest[0].kmeans_cluster if len(smallest) == 2 else None


def prediction_counts(predictions: DataFrame) -> DataFrame:
    """Return the count and fraction of flows each detector predicts as normal and as anomalous."""
    counts = array(
        struct(
            model=literal(model),
            verdict=literal(label),
            flows=count_expr,
            share=safe_divide(count_expr, "count(*)"),
        )
        for model, flag in FLAGS.items()
        for label, count_expr in {
            "normal": f"count_if(NOT {flag})",
            "anomaly": f"count_if({flag})",
        }.items()
    )
    return predictions.agg(*aliased_columns(counts=counts)).selectExpr("inline(counts)")
