"""Helpers for inspecting executed plans and task metrics in the Spark event log."""

import json
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession

UNSCALABLE_OPERATORS = {
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
}


def _iter_plan_operators(plan: dict) -> Iterator[str]:
    yield plan["nodeName"]
    for child in plan["children"]:
        yield from _iter_plan_operators(child)


@dataclass
class SparkEventLog:
    events: list[dict] = field(default_factory=list)

    @property
    def plan_steps(self) -> set[str]:
        """Operator names from all physical plans, including those executed before a checkpoint or table write."""
        return {
            operator
            for event in self.events
            if "sparkPlanInfo" in event
            for operator in _iter_plan_operators(event["sparkPlanInfo"])
        }

    def tasks(self) -> Iterator[tuple[dict, dict]]:
        """Yield the stage submission event and metrics for each task."""
        stages = {
            e["Stage Info"]["Stage ID"]: e
            for e in self.events
            if e["Event"] == "SparkListenerStageSubmitted"
        }
        return (
            (stages[e["Stage ID"]], e["Task Metrics"])
            for e in self.events
            if "Task Metrics" in e
        )

    def rows_read_per_batch(self) -> list[int]:
        row_counts = Counter()
        for stage, metrics in self.tasks():
            if batch_id := stage["Properties"].get("streaming.sql.batchId"):
                row_counts[int(batch_id)] += metrics["Input Metrics"]["Records Read"]
        return [row_counts[batch_id] for batch_id in sorted(row_counts)]


@contextmanager
def recorded(spark: SparkSession, scratch: Path) -> Iterator[SparkEventLog]:
    """Log Spark events to a scratch directory while the context is active. The yielded log is populated on exit."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_dir = scratch / f"events-{uuid.uuid4().hex}"
    log_dir.mkdir()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    event_log = SparkEventLog()
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield event_log
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    event_log.events += map(json.loads, (log_dir / "log").read_bytes().splitlines())
