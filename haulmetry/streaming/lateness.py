"""Watermark delays and quarantine handling for late truck messages."""

from __future__ import annotations

from pyspark.sql import DataFrame

from haulmetry.functions.times import MINUTE
from haulmetry.operators.truck_messages import (
    CLOCK_TOLERANCE_SECONDS,
    is_on_time,
    decode_with_event_time,
)
from haulmetry.streaming.outputs import StreamOutput, to_files

# How far a message may lag behind the latest arrival time, since partitions are not consumed in sync.
ARRIVAL_WATERMARK_DELAY = f"{MINUTE} seconds"

# Allow twice the clock skew tolerance: one clock may run ahead of the broker while another runs behind.
EVENT_WATERMARK_DELAY = f"{2 * CLOCK_TOLERANCE_SECONDS + MINUTE} seconds"


def split_on_time_messages(
    messages: DataFrame, quarantine_path: str
) -> tuple[DataFrame, StreamOutput]:
    """Return the on-time readings and an output that writes all other raw messages to ``quarantine_path``.

    Checking each message against its own arrival time, before any watermark, makes results independent of batch
    boundaries and prevents a far-future timestamp from closing every window.
    """
    readings = decode_with_event_time(messages)
    quarantined = readings.filter(~is_on_time()).select(*messages.columns, "event_ts")
    return readings.filter(is_on_time()), to_files(
        "aside", quarantined, quarantine_path
    )
