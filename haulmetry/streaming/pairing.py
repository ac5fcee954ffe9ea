"""A streaming version of the speeding self-join that avoids one state row per reading.

A stream-stream join reads and writes state several times per row, and stores each speeding reading in every salt
bucket. Here each reading is stored once, grouped with others in the same time window. Each batch retrieves its
candidate matches from state and finds the pairs with a regular batch join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    current_timestamp,
    explode,
    inline,
    lit,
    pmod,
    struct,
    when,
    window,
    xxhash64,
)

from haulmetry.functions.driving import is_speeding
from haulmetry.functions.times import MINUTE, floor_time
from haulmetry.operators.speeding_join import join_speeding
from haulmetry.sources.tables import BatchId
from haulmetry.streaming.outputs import BatchHandler, StreamOutput, to_handler

TIME_BUCKET_SECONDS = 10 * MINUTE
_SPEEDING_SALT = -1


def to_speeding_pairs(
    name: str, readings: DataFrame, handler: BatchHandler, lanes: int
) -> StreamOutput:
    """Pass each pair from the same truck and second to ``handler`` once, in the batch where its last reading arrives.

    ``readings`` must have a watermark on ``event_second``. State is grouped by truck into ten-minute windows, and
    Spark evicts each window once the watermark passes its end.
    """

    def join_batch(candidates: DataFrame, batch_id: BatchId) -> None:
        if not candidates.isEmpty():
            new, earlier = (
                candidates.filter(condition).drop("is_new")
                for condition in ("is_new", "NOT is_new")
            )
            handler(
                join_speeding(
                    new, ["truck_id", "event_second"], lanes=lanes, earlier=earlier
                ),
                batch_id,
            )

    return to_handler(
        name, _with_earlier_readings(readings, lanes), join_batch, "update"
    )


def _with_earlier_readings(readings: DataFrame, lanes: int) -> DataFrame:
    """Return each batch's readings, flagged ``is_new``, plus a superset of the earlier readings they can match.

    Each truck and window has one list of speeding readings; the rest are salted across ``lanes`` more lists. Spark
    emits only the lists a batch updates, so a reading sends a null, which is not stored, to each other list it needs.
    """
    salt = when(is_speeding(), _SPEEDING_SALT).otherwise(
        pmod(F.hash(*readings.columns), lit(lanes))
    )
    all_salts = lit([_SPEEDING_SALT, *range(lanes)])
    lookup_salts = when(is_speeding(), all_salts).otherwise(
        array(lit(_SPEEDING_SALT), "_own")
    )
    # In a streaming query this is the batch start time, so it identifies which batch a reading arrived in.
    batch_ts = current_timestamp()
    state_entry = when(
        col("lane") == col("_own"),
        struct(*readings.columns, batch_ts.alias("batch_ts")),
    )
    # Spark sorts fastest on a leading hash column. Collisions are harmless because each reading keeps its join key.
    list_id = xxhash64(
        "truck_id", floor_time("event_second", TIME_BUCKET_SECONDS), "lane"
    ).alias("list_id")
    grouped = (
        readings.withColumn("_own", salt)
        .withColumn("lane", explode(lookup_salts))
        .withColumn("_kept", state_entry)
        .groupBy(
            list_id, "lane", window("event_second", f"{TIME_BUCKET_SECONDS} seconds")
        )
        .agg(collect_list("_kept").alias("readings"))
    )
    return (
        grouped.select(inline("readings"))
        .withColumn("is_new", col("batch_ts") == batch_ts)
        .drop("batch_ts")
    )
