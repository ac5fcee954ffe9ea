"""An archive of readings that a stream must retain indefinitely, stored in Parquet instead of the state store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    current_timestamp,
    desc,
    lit,
    pmod,
    rank,
    substring,
    xxhash64,
)

from haulmetry.functions.columns import all_not_null
from haulmetry.schemas import LOG_POSITION
from haulmetry.sources.files import SharedPath
from haulmetry.sources.formats import PARQUET
from haulmetry.sources.scratch import materialize
from haulmetry.sources.tables import BatchId

# ts_text can be any string, so its hour prefix is hashed into a fixed number of buckets. A live batch reads only a few.
NUM_BUCKETS = 256
_HOUR_PREFIX_LENGTH = len("yyyy-MM-dd HH")


class ReadingArchive:
    """Readings from one stream's batches, stored for lookup by ``keys``, which must include ``ts_text``."""

    def __init__(self, folder: SharedPath, keys: Sequence[str]):
        self._folder, self._keys = folder, list(keys)

    def append(self, readings: DataFrame, batch_id: BatchId) -> None:
        """Archive a batch's readings. A retried batch must be appended again; only its latest attempt is used."""
        self._labelled(readings, batch_id).hint("rebalance", "slot").write.parquet(
            str(self._folder), "append", "slot"
        )

    def earlier(self, readings: DataFrame, batch_id: BatchId) -> DataFrame | None:
        """Return rows from earlier batches that share a key with ``readings``, or ``None`` if no bucket matches."""
        dir_names = self._folder.names()
        if not dir_names:
            return None
        lookup_df = self._labelled(readings, batch_id)
        bucket_dirs = {
            f"slot={bucket}"
            for (bucket,) in lookup_df.select("slot").distinct().collect()
        }
        paths = [f"{self._folder}/{name}" for name in dir_names if name in bucket_dirs]
        if not paths:
            return None
        attempt_window = Window.partitionBy("batch_no", *LOG_POSITION).orderBy(
            desc("stored_at")
        )
        return materialize(
            PARQUET.read(readings.sparkSession, paths, lookup_df.drop("slot").schema)
            .filter(col("batch_no") < batch_id.number)
            .join(lookup_df.select(*self._keys).distinct(), self._keys, "left_semi")
            .withColumn("_attempt", rank().over(attempt_window))
            .filter("_attempt = 1")
            .select(*readings.columns)
        )

    def _labelled(self, readings: DataFrame, batch_id: BatchId) -> DataFrame:
        metadata_cols = {
            "batch_no": lit(batch_id.number).cast("long"),
            "stored_at": current_timestamp(),
            "slot": pmod(
                xxhash64(substring("ts_text", 1, _HOUR_PREFIX_LENGTH)), lit(NUM_BUCKETS)
            ),
        }
        return readings.filter(all_not_null(*self._keys)).withColumns(metadata_cols)
