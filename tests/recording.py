"""Capture executed plans and shuffle metrics for a code block using a dedicated Spark event log."""

import json
import re
import tempfile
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
EVENT_LOG_SETTINGS = {
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
}


@dataclass
class ExecutionLog:
    """Task metrics and the final plan of each SQL execution, including checks and writes."""

    plans: dict[int, dict] = field(default_factory=dict)
    shuffled_rows: int = 0
    most_rows_in_a_task: int = 0
    most_memory_in_a_task: int = 0
    rows_read: int = 0
    bytes_to_driver: int = 0
    counts_by_task: list[dict[int, int]] = field(default_factory=list)

    def nodes(self) -> Iterator[dict]:
        """Yield every operator node in the recorded plans."""
        stack = list(self.plans.values())
        while stack:
            yield (node := stack.pop())
            stack += node["children"]

    def scans_of(self, path: str) -> int:
        """Count the file scans of the given path."""
        return sum(
            path in node["metadata"].get("Location", "") for node in self.nodes()
        )

    def rows_by_task(self, pattern: str) -> list[int]:
        """Return per-task output row counts for operators whose description matches the regex."""
        matching_nodes = (
            node for node in self.nodes() if re.search(pattern, node["simpleString"])
        )
        accumulator_ids = {
            metric["accumulatorId"]
            for node in matching_nodes
            for metric in node["metrics"]
        }
        return [
            sum(task[acc_id] for acc_id in accumulator_ids & task.keys())
            for task in self.counts_by_task
        ]

    def shuffled_scans_of(self, path: str) -> int:
        """Count the file scans of the given path that are shuffled before any join."""

        def count_unjoined_scans(node: dict) -> int:
            scans_path = path in node["metadata"].get("Location", "")
            return (
                0
                if "Join" in node["nodeName"]
                else scans_path + sum(map(count_unjoined_scans, node["children"]))
            )

        return sum(
            count_unjoined_scans(node)
            for node in self.nodes()
            if node["nodeName"] == "Exchange"
        )

    def assert_scalable(self, *, may_broadcast: bool = True) -> None:
        """Assert that no all-pairs join, row-at-a-time Python UDF or disallowed broadcast ran."""
        operator_names = {node["nodeName"] for node in self.nodes()}
        assert operator_names and not operator_names & UNSCALABLE_OPERATORS
        assert may_broadcast or "BroadcastExchange" not in operator_names


@contextmanager
def recording(spark: SparkSession) -> Iterator[ExecutionLog]:
    """Record Spark events within the context. The yielded log is only populated on exit."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    execution_log = ExecutionLog()
    conf = sc.getConf()
    for name, value in EVENT_LOG_SETTINGS.items():
        conf.set(name, value)
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        hadoop_conf = sc.hadoopConfiguration()
        listener_class = jvm.org.apache.spark.scheduler.EventLoggingListener
        listener = listener_class(
            "events", jvm.scala.Option.empty(), log_uri, conf, hadoop_conf
        )
        sc.listenerBus().waitUntilEmpty()
        listener.start()
        sc.addSparkListener(listener)
        try:
            yield execution_log
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        with open(Path(log_dir) / "events", encoding="utf-8") as log_file:
            for event in map(json.loads, log_file):
                _record_event(execution_log, event)


def _record_event(execution_log: ExecutionLog, event: dict) -> None:
    if "sparkPlanInfo" in event:
        execution_log.plans[event["executionId"]] = event["sparkPlanInfo"]
    elif metrics := event.get("Task Metrics"):
        execution_log.shuffled_rows += metrics["Shuffle Write Metrics"][
            "Shuffle Records Written"
        ]
        shuffle_rows_read = metrics["Shuffle Read Metrics"]["Total Records Read"]
        execution_log.most_rows_in_a_task = max(
            execution_log.most_rows_in_a_task, shuffle_rows_read
        )
        peak_memory = metrics["Peak Execution Memory"]
        execution_log.most_memory_in_a_task = max(
            execution_log.most_memory_in_a_task, peak_memory
        )
        execution_log.rows_read += metrics["Input Metrics"]["Records Read"]
        execution_log.bytes_to_driver += metrics["Result Size"]
        accumulators = event["Task Info"]["Accumulables"]
        row_counts = (
            acc for acc in accumulators if acc.get("Name") == "number of output rows"
        )
        execution_log.counts_by_task.append(
            {acc["ID"]: int(acc["Update"]) for acc in row_counts}
        )
