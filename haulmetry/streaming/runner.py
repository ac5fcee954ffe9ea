"""Start, supervise and monitor a job's streaming queries."""

from __future__ import annotations

import copy
import threading
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from haulmetry.schemas import SchemaMismatchError
from haulmetry.session import default_settings
from haulmetry.sources.files import SharedPath
from haulmetry.streaming.outputs import StreamOutput
from haulmetry.streaming.progress import ProgressLog

DEFAULT_TRIGGER_INTERVAL = "15 seconds"
_POLL_SECONDS = 1

# Merge session windows before the shuffle, so a high-volume truck shuffles trips instead of individual readings.
# State outgrows the heap, so use RocksDB, with changelog checkpointing to upload only the changes.
STREAM_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A query copies the session config on startup, so jobs that share a session must start one at a time.
_query_start_lock = threading.Lock()


class StreamRunner:
    """Runs a job's outputs under one checkpoint directory, so that a later run resumes where this one stopped.

    If ``every`` sets a trigger interval (such as ``"15 seconds"``), the job runs until it is stopped. Otherwise it
    processes the available data and returns.
    """

    def __init__(self, spark: SparkSession, checkpoint: str, every: str | None = None):
        self.spark = spark
        self.checkpoint = SharedPath(spark, checkpoint)
        self.every = every
        self.progress = ProgressLog(self.checkpoint / "progress")
        self._stopping = threading.Event()

    def run(
        self, *outputs: StreamOutput, upstream: Sequence[StreamOutput] = ()
    ) -> None:
        """Run the outputs concurrently. If one fails, stop them all and raise its error.

        The other outputs depend on ``upstream``, so without a trigger interval it runs to completion first.
        """
        for stage in [[*upstream, *outputs]] if self.every else [upstream, outputs]:
            if stage and not self._stopping.is_set():
                self._supervise(stage)

    def pin(self, name: str, value: object) -> None:
        """Persist a parameter that the job's state depends on, and raise if the job resumes with a different value."""
        parameter_path = self.checkpoint / f"parameters/{name}"
        if not parameter_path.exists():
            parameter_path.write_text(str(value))
        elif parameter_path.read_text() != str(value):
            raise ValueError(
                f"{self.checkpoint} was started with {name}={parameter_path.read_text()}, not {value}"
            )

    def pin_values(self, name: str, columns: Iterable[str]) -> None:
        """``pin`` the order of an output's state value columns. Spark would not detect two sums being swapped."""
        self.pin(f"{name}-values", ", ".join(columns))

    def stop(self) -> None:
        """Signal the current or next ``run`` to return. Call this from another thread or a signal handler."""
        self._stopping.set()

    def is_stopping(self) -> bool:
        """Return whether ``stop`` has been called."""
        return self._stopping.is_set()

    def once(self) -> StreamRunner:
        """Return an ``availableNow`` runner that shares this runner's checkpoint and stop signal."""
        available_now_runner = copy.copy(self)
        available_now_runner.every = None
        return available_now_runner

    def open_groups(self, name: str, columns: Mapping[str, str]) -> DataFrame | None:
        """Read an aggregation's open groups from the state store, or return ``None`` before its first batch.

        Rows contain the ``key`` struct and the state values. Spark stores the values in the order the output uses its
        aggregates and names them only by function, such as ``sum``. ``columns`` maps each column name to its function
        name. To avoid mislabelling values, this raises if the function names differ from the state schema or the
        column names differ from those passed to ``pin_values``.
        """
        query_checkpoint = self.checkpoint / f"queries/{name}"
        if not (query_checkpoint / "commits").names():
            return None
        state = self.spark.read.format("statestore").load(str(query_checkpoint))
        value_schema = state.schema["value"].dataType
        if value_schema.names != list(columns.values()):
            raise SchemaMismatchError(
                f"{query_checkpoint} holds the values {value_schema.names}, not {list(columns.values())}"
            )
        self.pin_values(name, columns)
        renamed_schema = StructType(
            [
                StructField(column, field.dataType)
                for column, field in zip(columns, value_schema)
            ]
        )
        return state.withColumn("value", state["value"].cast(renamed_schema)).select(
            "key", "value.*"
        )

    def _supervise(self, outputs: Sequence[StreamOutput]) -> None:
        queries: dict[str, StreamingQuery] = {}
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        try:
            with _query_start_lock, default_settings(self.spark, self._settings()):
                for name, writer, sink_names in outputs:
                    query_checkpoint = self.checkpoint / f"queries/{name}"
                    self.progress.record_commit(
                        sink_names or [name], query_checkpoint / "commits"
                    )
                    query = (
                        writer.option("checkpointLocation", str(query_checkpoint))
                        .trigger(**trigger)
                        .start()
                    )
                    queries |= dict.fromkeys(sink_names or [name], query)
            self._wait(queries)
        finally:
            for query in queries.values():
                query.stop()
            self.progress.record(queries)

    def _settings(self) -> dict[str, str]:
        # AQE cannot coalesce state partitions, so local mode uses one per core instead of the default 200.
        context = self.spark.sparkContext
        local_settings = {
            "spark.sql.shuffle.partitions": str(context.defaultParallelism)
        }
        return (
            STREAM_SETTINGS | local_settings
            if context.master.startswith("local")
            else STREAM_SETTINGS
        )

    def _wait(self, queries: dict[str, StreamingQuery]) -> None:
        while not self._stopping.is_set():
            active_queries = [query for query in queries.values() if query.isActive]
            for query in queries.values():
                if error := query.exception():
                    raise error
            if not active_queries:
                return
            self.progress.record(queries)
            active_queries[0].awaitTermination(_POLL_SECONDS)
