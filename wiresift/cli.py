"""Command-line interface with one subcommand per job and options derived from the job's signature."""

import argparse
import dataclasses
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from typing import Any, get_args, get_origin

from pyspark.sql.streaming import StreamingQuery

from wiresift.errors import InputError
from wiresift.plans import (
    capture_files,
    capture_run,
    evaluation,
    explanation,
    flow_extraction,
    flow_payloads,
    log_anomalies,
    log_files,
    payloads,
    preprocessing,
    single_models,
    supervised,
    unsupervised,
)
from wiresift.session import build_session
from wiresift.streaming import correlation, hourly, log_ingest, metering, scoring
from wiresift.streaming.payloads import stream_payloads

JOBS: tuple[Callable, ...] = (
    log_files.audit_log_archives,
    log_files.merge_log_archives,
    log_files.export_index_dumps,
    log_files.tabulate_log,
    log_anomalies.score_log_flows,
    log_anomalies.score_log_volumes,
    log_anomalies.scan_events,
    capture_files.check_captures,
    capture_files.upsert_captures,
    capture_files.merge_captures,
    capture_files.decode_captures,
    flow_extraction.extract_flows,
    flow_extraction.extract_extended_flows,
    flow_extraction.measure_flows,
    preprocessing.downsample_flows,
    preprocessing.preprocess_flows,
    preprocessing.reduce_matrix,
    preprocessing.load_labelled_csvs,
    preprocessing.scale_labelled_flows,
    single_models.rank_features,
    single_models.choose_cluster_count,
    single_models.cluster_flows,
    single_models.train_autoencoder,
    single_models.tune_model,
    unsupervised.search_parameters,
    unsupervised.train_models,
    unsupervised.tune_and_train,
    evaluation.align_run,
    evaluation.evaluate_run,
    evaluation.export_anomalies,
    evaluation.write_chart_tables,
    explanation.explain_run,
    capture_run.run_capture_analysis,
    supervised.train_two_stage,
    supervised.predict_two_stage,
    supervised.judge_packets,
    supervised.check_attack_types,
    supervised.check_drift,
    supervised.train_on_packets,
    flow_payloads.link_flow_payloads,
    payloads.ingest_payloads,
    payloads.match_payload_hashes,
    payloads.match_similar_payloads,
    payloads.fix_payload_lengths,
    payloads.train_byte_classifier,
    log_ingest.stream_log,
    metering.stream_flows,
    hourly.stream_hourly_counts,
    correlation.stream_alert_summaries,
    scoring.stream_scores,
    scoring.stream_verdicts,
    stream_payloads,
)


def _get_parameters(function: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for name, parameter in inspect.signature(function).parameters.items()
        if name != "spark"
    ]


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    """Add one option per parameter, expanding dataclass parameters into one option per field."""
    for parameter in _get_parameters(function):
        option = "--" + parameter.name.replace("_", "-")
        annotation = parameter.annotation
        default = parameter.default
        arg_type = next(
            (
                candidate
                for candidate in (int, float)
                if candidate in (annotation, *get_args(annotation))
            ),
            str,
        )
        if dataclasses.is_dataclass(default):
            _add_options(parser, annotation)
        elif annotation is bool:
            parser.add_argument(option, action="store_true")
        elif get_origin(annotation) is Sequence:
            parser.add_argument(option, nargs="*", default=default)
        elif default is parameter.empty:
            parser.add_argument(option, type=arg_type, required=True)
        else:
            parser.add_argument(
                option, type=arg_type, default=default, help="default: %(default)s"
            )


def _build_arguments(function: Callable, options: argparse.Namespace) -> dict[str, Any]:
    def resolve_value(parameter: inspect.Parameter) -> Any:
        if dataclasses.is_dataclass(parameter.default):
            return parameter.annotation(
                **_build_arguments(parameter.annotation, options)
            )
        return getattr(options, parameter.name)

    return {
        parameter.name: resolve_value(parameter)
        for parameter in _get_parameters(function)
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wiresift", description="Network-flow anomaly and intrusion analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=description.splitlines()[0]
        )
        subparser.description = description
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested job and return its exit code. Streaming jobs block until the query terminates."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wiresift").setLevel(logging.INFO)
    try:
        result = options.job(build_session(), **_build_arguments(options.job, options))
    except InputError as error:
        print(f"wiresift: {error}", file=sys.stderr)
        return 1
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    return 0
