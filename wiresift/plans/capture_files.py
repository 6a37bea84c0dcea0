"""Jobs that validate, repair, merge and decode capture files."""

from pyspark.sql import DataFrame, SparkSession

from wiresift.functions.expressions import columns, literal, aliased_columns
from wiresift.operators.joins import join_lookup
from wiresift.operators.ordering import number_rows
from wiresift.session import run_concurrently
from wiresift.sources.batch_table import BatchTable
from wiresift.sources.captures import (
    PART_SCHEMA,
    Captures,
    audit_captures,
    audit_totals,
    capture_packets,
    capture_parts,
    capture_records,
    read_captures,
    require_sound_file,
)
from wiresift.sources.sinks import OutputFolder
from wiresift.storage import absolute_path, materialize, materialize_with_metrics

STORE_SCHEMA = """file_path string, kept_fetch_id bigint, fetches bigint, state string, sha256 string,
    last_fetch_id bigint, last_sha256 string"""


def write_damage_report(output: OutputFolder, audit: DataFrame) -> None:
    """Write the list of ``damaged_files`` and the totals in ``files.json``."""
    run_concurrently(
        output.spark,
        lambda: output.csv(
            "damaged_files", audit.filter("status != 'ok'").drop("packet_count")
        ),
        lambda: output.report("files", audit_totals(audit)),
    )


def check_captures(
    spark: SparkSession, captures: Captures, output_dir: str
) -> DataFrame:
    """Validate each capture file's compression, format and completeness. Corrupt files do not fail the job.

    Writes ``damaged_files`` and ``files.json``.
    """
    audit = audit_captures(read_captures(spark, captures))
    write_damage_report(OutputFolder(spark, output_dir), audit)
    return audit


def decode_captures(
    spark: SparkSession, captures: Captures, output_dir: str
) -> DataFrame:
    """Decode valid capture files into a packet table, including payloads.

    Writes ``packets``, ``damaged_files`` and ``files.json``.
    """
    output = OutputFolder(spark, output_dir)
    files = read_captures(spark, captures)
    audit = audit_captures(files)
    packets, _ = run_concurrently(
        spark,
        lambda: output.table("packets", capture_packets(files, audit)),
        lambda: write_damage_report(output, audit),
    )
    return packets


def merge_captures(
    spark: SparkSession, captures: Captures, output_dir: str
) -> DataFrame:
    """Merge valid capture files into one packet sequence per origin, numbered in timestamp order.

    Writes ``merged_packets`` (with frames, partitioned by origin and sorted), ``damaged_files`` and ``files.json``.
    """
    output = OutputFolder(spark, output_dir)
    files = read_captures(spark, captures)
    audit = audit_captures(files)
    require_sound_file(audit_totals(audit))
    # Sorting samples its input first, so materialize it to avoid parsing the files twice.
    records = materialize(capture_records(files, audit))
    merged_df = number_rows(
        records, ["ts", "file_path", "packet_no"], "merged_no", per=["origin"]
    )
    run_concurrently(
        spark,
        lambda: output.table(
            "merged_packets",
            merged_df.sortWithinPartitions("origin", "merged_no"),
            ["origin"],
        ),
        lambda: write_damage_report(output, audit),
    )
    return merged_df


def _store_updates(fetches: DataFrame, store: DataFrame) -> DataFrame:
    """Build the rows to upsert into the store for paths with unprocessed fetches."""
    joined_df = join_lookup(
        fetches, store.select("file_path", "last_fetch_id"), ["file_path"], "fetch_id"
    )
    fetch_struct = "struct(fetch_id, sha256, status = 'ok' AS sound)"
    new_fetch_stats = (
        joined_df.filter("last_fetch_id IS NULL OR fetch_id > last_fetch_id")
        .groupBy("file_path")
        .agg(
            *aliased_columns(
                arrived="count(*)",
                earliest=f"min({fetch_struct})",
                latest=f"max({fetch_struct})",
                verified=f"min({fetch_struct}) FILTER (WHERE status = 'ok')",
            )
        )
    )
    state_expr = "coalesce(state, if(earliest.sound, 'good', 'damaged'))"
    is_repaired = f"{state_expr} = 'damaged' AND verified IS NOT NULL"
    update_cols = aliased_columns(
        kept_fetch_id=f"if({is_repaired}, verified.fetch_id, coalesce(kept_fetch_id, earliest.fetch_id))",
        fetches="coalesce(fetches, 0) + arrived",
        state=f"if({is_repaired}, 'repaired', {state_expr})",
        sha256=f"if({is_repaired}, verified.sha256, coalesce(sha256, earliest.sha256))",
        last_fetch_id="latest.fetch_id",
        last_sha256="latest.sha256",
    )
    return new_fetch_stats.join(store, "file_path", "left").select(
        "file_path", *update_cols
    )


def _folder_fetches(
    spark: SparkSession, folder: str, store: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Read a folder as the next fetches; return its files and an audit of new or changed files by relative path."""
    files = read_captures(
        spark,
        folder,
        store.agg(*aliased_columns(next="coalesce(max(last_fetch_id), 0) + 1"))
        .first()
        .next,
    )
    root = literal(absolute_path(spark, folder) + "/")
    relative_path_cols = columns(
        file_path=f"substring(file_path, instr(file_path, {root}) + length({root}))"
    )
    last_digests = store.select("file_path", *aliased_columns(sha256="last_sha256"))
    return files, audit_captures(files, with_digest=True).withColumns(
        relative_path_cols
    ).join(last_digests, last_digests.columns, "anti")


def upsert_captures(
    spark: SparkSession, captures: str | DataFrame, store_dir: str
) -> DataFrame:
    """Upsert one copy per capture path into a persistent store. Only a valid copy replaces a corrupt one.

    A path's ``state`` is 'good', 'repaired' or 'damaged'. The ``paths`` table records each path's retained fetch, and
    ``copies`` holds that fetch's bytes; see ``read_stored_captures``. Fetches can be loaded in consecutive batches,
    and reapplying a batch is idempotent. Also writes ``not_good`` and ``store.json``.
    """
    output = OutputFolder(spark, store_dir)
    paths_table = BatchTable(spark, output.path("paths"), STORE_SCHEMA)
    store = paths_table.latest("file_path")
    batch_no = paths_table.next_batch()
    if isinstance(captures, DataFrame):
        files = captures
        fetches = audit_captures(captures, with_digest=True)
    else:
        files, fetches = _folder_fetches(spark, captures, store)
    updates = materialize(_store_updates(fetches, store))
    retained_fetches = updates.selectExpr("kept_fetch_id AS fetch_id", "sha256")
    retained_files = join_lookup(
        files, retained_fetches, ["fetch_id"], "fetch_id", "inner"
    )
    # Write the copies first so an interrupted job cannot leave a path that references a missing copy.
    BatchTable(spark, output.path("copies"), PART_SCHEMA).write(
        capture_parts(retained_files), batch_no
    )
    paths_table.write(updates, batch_no)
    count_exprs = {
        f"{state}_paths": f"count_if(state = '{state}')"
        for state in ("good", "repaired", "damaged")
    }
    store, totals = materialize_with_metrics(
        paths_table.latest("file_path").drop("last_fetch_id", "last_sha256"),
        **count_exprs,
    )
    output.csv("not_good", store.filter("state != 'good'"))
    output.report("store", totals)
    return store


def read_stored_captures(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read the retained copy of each ``file_path`` as ``file_bytes`` chunks indexed by ``part_no``."""
    paths = BatchTable(spark, f"{store_dir}/paths", STORE_SCHEMA).latest("file_path")
    parts = BatchTable(spark, f"{store_dir}/copies", PART_SCHEMA).read()
    retained_fetches = paths.selectExpr("file_path", "kept_fetch_id AS fetch_id")
    return join_lookup(parts, retained_fetches, ["fetch_id"], "part_no", "inner")
