"""Parse an intrusion sensor's JSON Lines log into typed tables.

An event is a line that contains exactly one JSON object. Blank and malformed lines are skipped, duplicate lines
are kept, and fields that are missing, null or of the wrong type are read as null. The projections work on both
batch and streaming DataFrames.
"""

from pyspark.sql import DataFrame, SparkSession

from wiresift.functions.expressions import aliased_columns
from wiresift.functions.json_fields import JsonFields, parse_json_column
from wiresift.sources.files import FILE_POSITION, Source, add_row_numbers
from wiresift.sources.tables import BATCH_BYTES, spread, stream_reader
from wiresift.storage import require_path

IS_BLANK = r"(line_text RLIKE r'^[ \t\r\n]*+\z')"
COUNTERS = ["bytes_toserver", "bytes_toclient", "pkts_toserver", "pkts_toclient"]

# The only fields read from an event, which may have hundreds of other keys.
EVENT = JsonFields(
    "event",
    [
        *(
            "event_type",
            "timestamp",
            "flow_id",
            "src_ip",
            "dest_ip",
            "dst_ip",
            "src_port",
            "dest_port",
        ),
        *("proto", "app_proto", "ja3", "fileinfo", "dns.query"),
        *(f"flow.{key}" for key in (*COUNTERS, "start", "end", "state", "vlan", "age")),
        *(
            f"alert.{key}"
            for key in ("signature", "signature_id", "category", "severity")
        ),
        *(
            f"http.{key}"
            for key in ("hostname", "http_method", "status", "request_body")
        ),
        *(f"ssh.{side}.software_version" for side in ("client", "server")),
    ],
)

# In a stream, each micro-batch's line IDs are offset by the batch ID shifted left by this many bits.
BATCH_LINE_BITS = 36
LINE_IDENTITY = ["file_mark", "line_no", "line_hash"]

DESTINATION = f"coalesce(nullif({EVENT.text('dest_ip')}, ''), {EVENT.text('dst_ip')})"

FLOW_FIELDS = {
    "flow_id": EVENT.number("flow_id"),
    "src_ip": EVENT.text("src_ip"),
    "dst_ip": DESTINATION,
    "src_port": EVENT.number("src_port", "int"),
    "dst_port": EVENT.number("dest_port", "int"),
    "proto": EVENT.text("proto"),
    "app_proto": EVENT.text("app_proto"),
    **{
        counter: f"coalesce({EVENT.number(f'flow.{counter}')}, 0)"
        for counter in COUNTERS
    },
    "start_ts": EVENT.instant("flow.start"),
    "end_ts": EVENT.instant("flow.end"),
    "state": EVENT.text("flow.state"),
    "vlan": f"coalesce({EVENT.number('flow.vlan[0]', 'int')}, {EVENT.number('flow.vlan', 'int')})",
    "flow_age": EVENT.number("flow.age"),
}

ALERT_FIELDS = {
    "flow_id": EVENT.number("flow_id"),
    "alert_ts": EVENT.instant("timestamp"),
    "signature": EVENT.text("alert.signature"),
    "signature_id": EVENT.number("alert.signature_id"),
    "category": EVENT.text("alert.category"),
    "severity": EVENT.number("alert.severity", "int"),
    **{
        name: FLOW_FIELDS[name]
        for name in ["src_ip", "dst_ip", "src_port", "dst_port", "proto"]
    },
}

# The twenty fields extracted for every event type, keyed by dotted path.
WIDE_FIELDS = {
    "event_type": "string",
    "proto": "string",
    "src_ip": "string",
    "dest_ip": "string",
    "src_port": "int",
    "dest_port": "int",
    "alert.signature": "string",
    "alert.category": "string",
    "alert.severity": "int",
    "flow.bytes_toserver": "bigint",
    "flow.bytes_toclient": "bigint",
    "flow.pkts_toserver": "bigint",
    "flow.pkts_toclient": "bigint",
    "http.hostname": "string",
    "http.http_method": "string",
    "http.status": "int",
    "dns.query.rrname": "string",
    "dns.query.rrtype": "string",
    "ssh.client.software_version": "string",
    "ssh.server.software_version": "string",
}
WIDE_COLUMNS = {path: path.replace(".", "_") for path in WIDE_FIELDS}
TEXT_COLUMNS = {
    path: name for path, name in WIDE_COLUMNS.items() if WIDE_FIELDS[path] == "string"
}
NUMBER_COLUMNS = {
    path: name for path, name in WIDE_COLUMNS.items() if WIDE_FIELDS[path] != "string"
}


def _read_text_lines(reader, path: str) -> DataFrame:
    lines_df = reader.options(recursiveFileLookup=True, lineSep="\n").text(path)
    return lines_df.select(
        *aliased_columns(line_text="make_valid_utf8(value)", **FILE_POSITION)
    )


def with_line_ids(lines_df: DataFrame, batch_id: int = 0) -> DataFrame:
    """Add ``log_file``, a per-file ``line_no`` and a ``line_id`` in log order to lines read from text files.

    ``file_mark`` is a hash of the file's first non-blank line, so it is stable across appends and renames.
    """
    if "line_id" in lines_df.columns:
        return spread(lines_df, "line_id")
    fingerprint_expr = f"if({IS_BLANK}, NULL, xxhash64(line_text))"
    numbered_df = add_row_numbers(
        lines_df,
        "line_id",
        "line_no",
        (batch_id << BATCH_LINE_BITS) + 1,
        file_mark=fingerprint_expr,
    )
    return numbered_df.withColumnRenamed("source_file", "log_file")


def read_log(spark: SparkSession, source: Source) -> DataFrame:
    """Read the lines of a log file, or of all plain and gzip files under a directory, numbered in path order."""
    return (
        source
        if isinstance(source, DataFrame)
        else with_line_ids(_read_text_lines(spark.read, require_path(spark, source)))
    )


def read_log_stream(
    spark: SparkSession, source: Source, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream lines from files arriving under a directory. Use ``with_line_ids`` to number each micro-batch."""
    if isinstance(source, DataFrame):
        return source
    return _read_text_lines(
        stream_reader(spark, batch_bytes), require_path(spark, source)
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add the parsed ``event`` column, which is null for blank and malformed lines."""
    return parse_json_column(lines_df, "line_text", EVENT.layout, "event")


def events(lines_df: DataFrame, keywords: tuple[str, ...] = ()) -> DataFrame:
    """Return parsed events. Given ``keywords``, skip parsing lines that cannot contain any as a JSON string."""
    if keywords:
        # Keep lines with Unicode escapes, which could encode any keyword.
        predicates = [
            f"contains(line_text, '\"{keyword}\"')" for keyword in keywords
        ] + [r"contains(line_text, r'\u')"]
        lines_df = lines_df.filter(" OR ".join(predicates))
    return parse_lines(lines_df).filter("event IS NOT NULL")


def events_of_type(
    lines_df: DataFrame, event_type: str, fields: dict[str, str]
) -> DataFrame:
    """Select ``line_id`` and the given fields from events whose type exactly matches ``event_type``."""
    events_df = events(lines_df, (event_type,)).filter(
        f"{EVENT.value('event_type', 'string')} = '{event_type}'"
    )
    return events_df.select("line_id", *aliased_columns(**fields))


def flow_events(lines_df: DataFrame) -> DataFrame:
    """Return one row per flow event; missing byte and packet counters default to 0."""
    return events_of_type(lines_df, "flow", FLOW_FIELDS)


def alert_events(lines_df: DataFrame) -> DataFrame:
    """Return one row per alert event, whether or not its flow was logged."""
    return events_of_type(lines_df, "alert", ALERT_FIELDS)


def read_alerts(spark: SparkSession, source: Source) -> DataFrame:
    """Read a log's alert events without ``line_id``, avoiding the cost of numbering every line."""
    if not isinstance(source, DataFrame):
        source = _read_text_lines(spark.read, require_path(spark, source)).selectExpr(
            "line_text", "NULL AS line_id"
        )
    return alert_events(source).drop("line_id")


def _wide_field_expr(path: str, data_type: str) -> str:
    if data_type != "string":
        return EVENT.number(path, data_type)
    if path.startswith("dns.query."):
        return f"coalesce({EVENT.text(path)}, {EVENT.text(path.replace('query', 'query[0]'))})"
    return EVENT.text(path)


WIDE_PROJECTION = {
    WIDE_COLUMNS[path]: _wide_field_expr(path, data_type)
    for path, data_type in WIDE_FIELDS.items()
}


def wide_events(lines_df: DataFrame) -> DataFrame:
    """Return one row of ``WIDE_FIELDS`` per event of any type. If an event lists several DNS queries, use the first."""
    return events(lines_df).select("line_id", *aliased_columns(**WIDE_PROJECTION))


def extract_payloads(lines_df: DataFrame) -> DataFrame:
    """Extract non-empty payloads: the file description for events with ``fileinfo``, otherwise the request body.

    The ``LINE_IDENTITY`` columns identify a line across reads, even if its file has been renamed.
    """
    has_fileinfo = EVENT.has("fileinfo")
    fields = aliased_columns(
        file_mark="file_mark" if "file_mark" in lines_df.columns else "0L",
        line_no="line_no" if "file_mark" in lines_df.columns else "line_id",
        line_hash="xxhash64(line_text)",
        source=f"if({has_fileinfo}, 'fileinfo', 'http')",
        sha256=EVENT.text("fileinfo.sha256"),
        payload=f"if({has_fileinfo}, {EVENT.text('fileinfo.magic')}, {EVENT.text('http.request_body')})",
    )
    return (
        events(lines_df, ("magic", "request_body"))
        .select("line_id", *fields)
        .filter("payload != ''")
    )
