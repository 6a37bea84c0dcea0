"""Jobs that process sensor log text payloads and raw packet payloads."""

from pyspark.sql import DataFrame, SparkSession

from wiresift.functions.expressions import columns, aliased_columns
from wiresift.functions.flow_features import FIXED_PAYLOAD_BYTES, fixed_payload
from wiresift.functions.labels import binary_label
from wiresift.models.byte_classifier import ByteClassifier
from wiresift.operators import similarity
from wiresift.operators.fuzzy_matching import find_fuzzy_matches, with_fuzzy_hash
from wiresift.operators.metering import packet_order
from wiresift.operators.ordering import number_rows
from wiresift.operators.sampling import HOLDOUT_FRACTION, SEED, in_sample
from wiresift.plans.flow_extraction import read_origin_packets
from wiresift.reports.classification import (
    BINARY_CLASSES,
    binary_class,
    class_report,
    confusion,
)
from wiresift.sources import sensor_log
from wiresift.sources.batch_table import BatchTable
from wiresift.sources.captures import capture_packets, read_captures
from wiresift.sources.files import Source
from wiresift.sources.sensor_log import LINE_IDENTITY
from wiresift.sources.sinks import OutputFolder
from wiresift.storage import materialize

STORE_COLUMNS = ["line_id", "payload_no", "source", "sha256", "size", "payload"]
STORE_SCHEMA = """line_id bigint, payload_no bigint, source string, sha256 string, size int, payload string,
    file_mark bigint, line_no bigint, line_hash bigint"""
HASHED_FIELDS = "load_no int, line_id bigint, copies bigint, sha256 string, size int, fuzzy_hash string"
HASH_SCHEMA = f"{HASHED_FIELDS}, digest string"
MATCH_SCHEMA = f"{HASHED_FIELDS}, earlier_load_no int, earlier_line_id bigint, score int, place int"


def ingest_payloads(spark: SparkSession, log: Source, store_dir: str) -> DataFrame:
    """Append a log's file and request payloads to a persistent store and return all stored payloads.

    ``payload_no`` continues from the previous batch. Lines are keyed by their text, their line number and the
    first line of their file rather than by file name, so ingestion is idempotent even after the file has been
    appended to, rotated or compressed.
    """
    store = BatchTable(spark, f"{store_dir}/payloads", STORE_SCHEMA)
    new_payloads = materialize(
        sensor_log.extract_payloads(sensor_log.read_log(spark, log)).withColumns(
            columns(size="length(payload)")
        )
    )
    batch_no, next_payload_no = store.next_batch(), 1
    if batch_no:
        existing_payloads = store.read()
        new_payloads = new_payloads.join(existing_payloads, LINE_IDENTITY, "anti")
        next_payload_no = existing_payloads.count() + 1
    numbered_payloads = number_rows(
        new_payloads, ["line_id"], "payload_no", next_payload_no
    )
    store.write(numbered_payloads.select(*STORE_COLUMNS, *LINE_IDENTITY), batch_no)
    return store.read().select(*STORE_COLUMNS)


def match_payload_hashes(spark: SparkSession, log: Source, store_dir: str) -> DataFrame:
    """Compute a piecewise fuzzy hash for each distinct logged payload and rank its matches among earlier payloads.

    Each call appends a batch, identified by ``load_no``, to the persistent ``hashes`` and ``matches`` tables. New
    payloads are also matched against previous loads, and payloads that are already stored are skipped. Returns the
    matches from all loads; an unmatched payload has one row with null match columns.
    """
    hash_table = BatchTable(spark, f"{store_dir}/hashes", HASH_SCHEMA)
    match_table = BatchTable(spark, f"{store_dir}/matches", MATCH_SCHEMA)
    load_no = match_table.next_batch()
    existing_hashes = hash_table.read(before=load_no)
    payloads = similarity.distinct_payloads(
        sensor_log.extract_payloads(sensor_log.read_log(spark, log)), "sha256"
    )
    batch = payloads.withColumns(
        columns(
            load_no=str(load_no), size="length(payload)", digest="sha2(payload, 256)"
        )
    )
    hash_table.write(
        with_fuzzy_hash(batch.join(existing_hashes, "digest", "anti")).drop("payload"),
        load_no,
    )

    new_hashes = hash_table.read_batch(load_no)
    sort_key = columns(line_id="struct(load_no, line_id)")
    pairs = find_fuzzy_matches(
        new_hashes.withColumns(sort_key),
        existing_hashes.withColumns(sort_key) if load_no else None,
    )
    earlier_key_cols = aliased_columns(
        earlier_load_no="earlier_line_id.load_no",
        earlier_line_id="earlier_line_id.line_id",
    )
    matches = new_hashes.join(
        pairs.select("line_id.*", *earlier_key_cols, "score", "place"),
        ["load_no", "line_id"],
        "left",
    )
    match_table.write(matches.drop("digest"), load_no)
    hash_table.compact(load_no)
    return match_table.read()


def match_similar_payloads(
    spark: SparkSession,
    log: Source,
    output_dir: str,
    threshold: float = similarity.MIN_SIMILARITY,
    approximate: bool = False,
) -> DataFrame:
    """Find similar earlier payloads for each distinct logged payload, ranked by descending similarity.

    The ``approximate`` search misses a few of the least similar pairs. Writes ``matches``.
    """
    payloads = similarity.distinct_payloads(
        sensor_log.extract_payloads(sensor_log.read_log(spark, log))
    )
    find_pairs = (
        similarity.likely_similar_pairs if approximate else similarity.similar_pairs
    )
    matches = similarity.rank_matches(
        find_pairs(similarity.with_shingles(payloads), threshold)
    )
    return OutputFolder(spark, output_dir).table("matches", matches)


def fix_payload_lengths(
    spark: SparkSession, packets: Source, output_dir: str
) -> DataFrame:
    """Truncate or pad each non-null packet payload to 1,500 bytes, as input for byte-level models.

    Writes ``fixed_payloads``.
    """
    packets_df = (
        packets
        if isinstance(packets, DataFrame)
        else capture_packets(read_captures(spark, packets))
    )
    packets_df = packets_df.filter("payload IS NOT NULL")
    payload_cols = aliased_columns(
        kept_bytes=f"least(length(payload), {FIXED_PAYLOAD_BYTES})",
        was_cut=f"length(payload) > {FIXED_PAYLOAD_BYTES}",
        fixed_payload=fixed_payload(),
    )
    return OutputFolder(spark, output_dir).table(
        "fixed_payloads", packets_df.select(*packet_order(packets_df), *payload_cols)
    )


def train_byte_classifier(
    spark: SparkSession,
    attack: Source,
    benign: str | None,
    output_dir: str,
    epochs: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Train a convolutional network to classify packets as attack or benign using only their payload bytes.

    Holds out a random 20% of packets. Writes ``model.npz``, ``training.json`` and the holdout ``class_report``.
    """
    output = OutputFolder(spark, output_dir)
    packets = read_origin_packets(
        spark, attack, benign, f"substring(payload, 1, {FIXED_PAYLOAD_BYTES})"
    )
    key_cols = packet_order(packets)
    label_and_split_cols = aliased_columns(
        binary_label=binary_label("origin"),
        held_out=in_sample(", ".join(key_cols), HOLDOUT_FRACTION, seed),
    )
    labelled_df = packets.filter("payload IS NOT NULL").select(
        *key_cols, *label_and_split_cols, "payload"
    )
    train_df = labelled_df.filter("NOT held_out").withColumns(
        columns(packet=f"struct({', '.join(key_cols)})")
    )
    model = ByteClassifier.fit(train_df, "packet", epochs, seed=seed)
    scored_df = materialize(
        labelled_df.withColumn("attack_probability", model.attack_probability()).drop(
            "payload"
        )
    )
    predictions = scored_df.withColumns(
        columns(is_attack="int(attack_probability >= 0.5)")
    )
    prediction_exprs = {"payload_bytes": binary_class("is_attack = 1")}
    confusion_matrix = confusion(
        predictions.filter("held_out"),
        binary_class("binary_label = 1"),
        prediction_exprs,
        BINARY_CLASSES,
    )
    output.csv("class_report", class_report(confusion_matrix))
    model.save(spark, output.path("model.npz"))
    output.report("training", {"losses": model.losses.tolist()})
    return predictions
