"""Streaming inference on flows with saved models."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from wiresift.functions.labels import with_derived_features
from wiresift.models.preprocessor import FlowPreprocessor
from wiresift.models.two_stage import TwoStageDetector
from wiresift.models.unsupervised import UnsupervisedModels
from wiresift.session import default_setting, over_wide_rows
from wiresift.sources.files import Source
from wiresift.sources.tables import BATCH_BYTES, read_stream
from wiresift.streaming.runner import start_appending

STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def _drop_local_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch pre-shuffle; on a stream, Spark would send all duplicates of a record to one task."""
    for batch in batches:
        yield batch.take(np.unique(batch["record_id"].to_numpy(), return_index=True)[1])


def stream_scores(
    spark: SparkSession,
    flows: Source,
    preprocessor: str,
    models: str,
    output_dir: str,
    interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Score incoming flow records with a saved preprocessor and unsupervised models, appending to the ``scores`` table.

    Duplicates are dropped however late they arrive, so the streaming state retains every ``record_id`` seen.
    State is stored off-heap in RocksDB unless the session configures another state store provider.
    """
    flow_stream = read_stream(spark, flows, "flow_records", batch_bytes)
    features = FlowPreprocessor.load(spark, preprocessor).transform(
        flow_stream, keep=("record_id", "origin")
    )
    scores = UnsupervisedModels.load(spark, models).predict(features)
    deduplicated = scores.mapInArrow(
        _drop_local_duplicates, scores.schema
    ).dropDuplicates(["record_id"])
    with default_setting(spark, STATE_STORE_PROVIDER_CONF, ROCKSDB_PROVIDER):
        return start_appending(deduplicated, output_dir, "scores", interval)


@over_wide_rows
def stream_verdicts(
    spark: SparkSession,
    flows: Source,
    model_dir: str,
    output_dir: str,
    interval: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Predict each flow's attack verdict and type with a saved two-stage detector, appending to the ``verdicts`` table.

    Tree inference costs far more than a shuffle, so each batch is repartitioned across all cores regardless of file count.
    """
    flow_stream = read_stream(spark, flows, "labelled_flows", batch_bytes).repartition(
        spark.sparkContext.defaultParallelism
    )
    verdicts = TwoStageDetector.load(spark, model_dir).predict(
        with_derived_features(flow_stream), ["sample_id"]
    )
    return start_appending(verdicts, output_dir, "verdicts", interval)
