"""Task-level scan and shuffle metrics, read from an event log scoped to the jobs under test."""

import json
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path


@dataclass
class JobMetrics:
    events: list[dict] = field(default_factory=list)

    @property
    def rows_shuffled(self) -> int:
        return sum(
            task["Task Metrics"]["Shuffle Write Metrics"]["Shuffle Records Written"]
            for task in self._tasks()
        )

    @property
    def bytes_shuffled(self) -> int:
        return sum(
            task["Task Metrics"]["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            for task in self._tasks()
        )

    def rows_read(self, column: str) -> int:
        """Return the total output row count of the Parquet scans that read ``column``."""
        plans, metric_ids = [
            event["sparkPlanInfo"] for event in self.events if "sparkPlanInfo" in event
        ], set()
        while plans:
            node = plans.pop()
            plans += node["children"]
            if f"{column}:" in node["metadata"].get("ReadSchema", ""):
                metric_ids |= {
                    m["accumulatorId"]
                    for m in node["metrics"]
                    if m["name"] == "number of output rows"
                }
        updates = (
            update
            for task in self._tasks()
            for update in task["Task Info"]["Accumulables"]
        )
        return sum(
            int(update["Update"]) for update in updates if update["ID"] in metric_ids
        )

    def _tasks(self) -> list[dict]:
        return [event for event in self.events if "Task Metrics" in event]


@contextmanager
def recorded(spark, folder) -> Iterator[JobMetrics]:
    """Log Spark events from the ``with`` block under ``folder``. Metrics are available only after the block exits."""
    metrics = JobMetrics()
    folder = Path(tempfile.mkdtemp(dir=folder))
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    metrics.events += map(json.loads, (folder / "events").read_bytes().splitlines())
