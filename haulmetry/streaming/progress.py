"""Persistent progress metrics for each micro-batch of a job's streaming queries."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, max_by
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from haulmetry.sources.files import SharedPath

logger = logging.getLogger(__name__)

PROGRESS_SCHEMA = (
    "stream_name string, batch_no bigint, started_at timestamp, input_rows bigint, duration_ms bigint, "
    "rows_per_second double, state_rows bigint, state_bytes bigint, late_rows bigint"
)


class ProgressLog:
    """Persists one JSON line per stream and batch, since Spark retains only a stream's last 100 progress updates."""

    def __init__(self, folder: SharedPath):
        self.folder = folder
        self._last_batch: dict[tuple[str, str], int] = {}

    def record(self, queries: Mapping[str, StreamingQuery]) -> None:
        """Log and persist metrics for the batches completed since the last call."""
        entries = [
            _build_log_entry(name, progress)
            for name, query in queries.items()
            for progress in self._new_batches(name, query)
        ]
        for entry in entries:
            logger.info("%s", entry)
            if entry["late_rows"]:
                logger.warning(
                    "%(stream_name)s dropped %(late_rows)d rows that came out of arrival order",
                    entry,
                )
        self._store(entries)

    def record_commit(
        self, stream_names: Sequence[str], commits_dir: SharedPath
    ) -> None:
        """Record a query's last committed batch. Its metrics are null if the job was killed before logging them."""
        if batch_ids := [int(name) for name in commits_dir.names() if name.isdigit()]:
            self._store(
                [
                    {"stream_name": name, "batch_no": max(batch_ids)}
                    for name in stream_names
                ]
            )

    def batches(self) -> DataFrame:
        """Return the input row count, duration, throughput and state size of each batch across all runs."""
        self.folder.make_folder()
        entries = self.folder.spark.read.schema(PROGRESS_SCHEMA).json(str(self.folder))
        key_columns = entries.columns[:2]
        metric_columns = entries.columns[2:]
        return entries.groupBy(*key_columns).agg(
            *(F.max(name).alias(name) for name in metric_columns)
        )

    def totals(self) -> DataFrame:
        """Return each stream's input row count, last reported state size, batch count and overall throughput."""
        return (
            self.batches()
            .groupBy("stream_name")
            .agg(
                F.sum("input_rows").alias("input_rows"),
                max_by("state_rows", "batch_no").alias("state_rows"),
                count("*").alias("batches"),
                expr(
                    "sum(input_rows) / greatest(sum(duration_ms), 1) * 1000 AS rows_per_second"
                ),
            )
        )

    def _store(self, entries: list[dict[str, object]]) -> None:
        if entries:
            (self.folder / f"{uuid.uuid4().hex}.json").write_text(
                "\n".join(map(json.dumps, entries))
            )

    def _new_batches(
        self, stream_name: str, query: StreamingQuery
    ) -> list[StreamingQueryProgress]:
        latest = query.lastProgress
        last_recorded_id = self._last_batch.get((stream_name, query.runId), -1)
        if latest is None:
            return []
        # An idle stream also reports progress, using the ID of the next batch to run.
        last_completed_id = (
            latest.batchId if _has_executed_batch(latest) else latest.batchId - 1
        )
        if last_completed_id <= last_recorded_id:
            return []
        self._last_batch[stream_name, query.runId] = last_completed_id
        reports = (
            [latest] if latest.batchId == last_recorded_id + 1 else query.recentProgress
        )
        return [
            report
            for report in reports
            if _has_executed_batch(report)
            and last_recorded_id < report.batchId <= last_completed_id
        ]


def _has_executed_batch(progress: StreamingQueryProgress) -> bool:
    return "addBatch" in progress.durationMs


def _build_log_entry(
    stream_name: str, progress: StreamingQueryProgress
) -> dict[str, object]:
    duration_ms = progress.durationMs["triggerExecution"]
    return {
        "stream_name": stream_name,
        "batch_no": progress.batchId,
        "started_at": progress.timestamp,
        "input_rows": progress.numInputRows,
        "duration_ms": duration_ms,
        "rows_per_second": 1000 * progress.numInputRows / max(duration_ms, 1),
        "state_rows": sum(state.numRowsTotal for state in progress.stateOperators),
        "state_bytes": sum(state.memoryUsedBytes for state in progress.stateOperators),
        "late_rows": sum(
            state.numRowsDroppedByWatermark for state in progress.stateOperators
        ),
    }
