"""End-to-end pipeline from driving steps, through the topic, to the hourly dashboard table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from haulmetry.jobs.truck_ingest import ingest_steps
from haulmetry.sources.tables import FolderTable, Table
from haulmetry.sources.topics import Topic
from haulmetry.streaming.merges import track_hours
from haulmetry.streaming.runner import StreamRunner


def run_dashboard_chain(
    steps: DataFrame,
    topic: Topic,
    history: Table,
    outbox: FolderTable,
    hourly: Table,
    runner: StreamRunner,
) -> None:
    """Publish readings for new steps, then consume the topic into ``hourly``.

    The two stages share only the topic. The producer resumes from its outbox and the consumer from its
    checkpoint, so each can also be run, stopped and restarted independently.
    """
    ingest_steps(steps, topic, history, outbox)
    track_hours(topic.read(streaming=True), hourly, runner)
