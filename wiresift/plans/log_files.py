"""Jobs that validate, merge, parse and export raw log files."""

from pyspark.sql import DataFrame, SparkSession

from wiresift.errors import InputError
from wiresift.functions.expressions import aliased_columns
from wiresift.operators.joins import Lookup
from wiresift.operators.log_flows import first_flows
from wiresift.reports import logs as reports
from wiresift.session import run_concurrently
from wiresift.sources import sensor_log
from wiresift.sources.files import Source
from wiresift.sources.index_dumps import explode_dumps, read_dumps
from wiresift.sources.log_archives import (
    read_archive_lines,
    read_merged_lines,
    read_archives,
    verify_archives,
)
from wiresift.sources.sinks import OutputFolder
from wiresift.storage import materialize, materialize_with_metrics


def audit_log_archives(
    spark: SparkSession, archives: Source, output_dir: str
) -> DataFrame:
    """Audit each rotated gzip log for corruption and for blank or malformed lines.

    Writes ``files`` and the totals in ``audit.json``.
    """
    output = OutputFolder(spark, output_dir)
    files = read_archives(spark, archives)
    file_statuses = verify_archives(files)
    audit, totals = materialize_with_metrics(
        reports.archive_line_counts(
            file_statuses, read_archive_lines(files, file_statuses)
        ),
        good_files="count_if(status = 'ok')",
        bad_files="count_if(status != 'ok')",
    )
    output.csv("files", audit)
    output.report("audit", totals)
    return audit


def merge_log_archives(
    spark: SparkSession, archives: Source, output_dir: str
) -> DataFrame:
    """Merge rotated gzip logs into a single log in path order, skipping corrupt files.

    Writes ``merged_log`` (part files ordered by name), ``failed_files`` and ``merge.json``.
    """
    output = OutputFolder(spark, output_dir)
    files = read_archives(spark, archives)
    file_statuses = verify_archives(files)
    count_exprs = aliased_columns(
        merged_files="count_if(status = 'ok')",
        failed_files="count_if(status != 'ok')",
        lines="coalesce(sum(line_count), 0)",
    )
    totals = file_statuses.agg(*count_exprs).first()
    if totals.failed_files and not totals.merged_files:
        raise InputError(f"None of the {totals.failed_files} log archives is good.")
    lines = read_merged_lines(files, file_statuses)
    run_concurrently(
        spark,
        lambda: output.text("merged_log", lines.select("line_text")),
        lambda: output.csv(
            "failed_files", file_statuses.filter("status != 'ok'").drop("line_count")
        ),
    )
    output.report("merge", totals.asDict())
    return lines


def export_index_dumps(
    spark: SparkSession, dumps: Source, output_dir: str
) -> DataFrame:
    """Extract the source documents from search-index dumps and return them as a DataFrame.

    Writes ``documents`` as JSON lines with all their fields, ``unreadable_files`` and ``export.json``.
    """
    output = OutputFolder(spark, output_dir)
    elements = materialize(explode_dumps(read_dumps(spark, dumps)))
    # Large files are parsed in chunks; reject the whole file if any chunk is unreadable.
    unreadable_files = Lookup.of(
        elements.filter("NOT readable")
        .selectExpr("file_path", "true AS refused")
        .distinct()
    )
    documents = unreadable_files.attach_to(
        elements, ["file_path"], "element_no"
    ).filter("refused IS NULL")
    documents = documents.filter("document IS NOT NULL")
    document_count, unreadable_count, *_ = run_concurrently(
        spark,
        documents.count,
        unreadable_files.frame.count,
        lambda: output.text("documents", documents.select("document")),
        lambda: output.csv(
            "unreadable_files", unreadable_files.frame.select("file_path")
        ),
    )
    output.report(
        "export", {"documents": document_count, "unreadable_files": unreadable_count}
    )
    return documents.drop("document", "readable", "refused")


def tabulate_log(
    spark: SparkSession, log: Source, output_dir: str, max_flows: int | None = None
) -> DataFrame:
    """Parse a sensor log into typed tables, profile its contents and return the ingestion statistics.

    Writes ``flows`` and ``alerts`` (limited to the first ``max_flows`` flows, if set), the flattened ``events``,
    and the reports ``ingest_stats``, ``cardinalities``, ``box_statistics`` and ``volume_histogram``.
    """
    output = OutputFolder(spark, output_dir)
    lines = sensor_log.read_log(spark, log)
    flows = sensor_log.flow_events(lines)
    alerts = sensor_log.alert_events(lines)
    if max_flows is not None:
        flows, alerts = first_flows(flows, alerts, max_flows)
    written_flows, events, stats, _ = run_concurrently(
        spark,
        lambda: output.table("flows", flows),
        lambda: output.table("events", sensor_log.wide_events(lines)),
        lambda: materialize(reports.ingest_stats(lines)),
        lambda: output.table("alerts", alerts),
    )
    run_concurrently(
        spark,
        lambda: output.csv("ingest_stats", stats),
        lambda: output.csv("cardinalities", reports.cardinalities(events)),
        lambda: output.csv("box_statistics", reports.box_statistics(events)),
        lambda: output.csv("volume_histogram", reports.volume_histogram(written_flows)),
    )
    return stats
