"""Retention job: archive old readings to limit the growth of the history table."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from haulmetry.sources.scratch import materialize, scratch_scope
from haulmetry.sources.tables import BatchId, Table

_WRITER = "retention run"


def archive_old_readings(live: Table, archive: Table, cutoff: datetime) -> None:
    """Move readings older than ``cutoff`` (UTC if it has no time zone) to ``archive``, tagged with ``run_no``.

    Readings with a null timestamp are retained, as is each truck's last stored reading, which is needed to resume its
    trip. Null truck ids are treated as one truck. Rows are deleted from ``live`` only after they are archived, so the
    next run completes an interrupted one. In a table partitioned by day, only days before the cutoff are rewritten.
    """
    cutoff = cutoff if cutoff.tzinfo else cutoff.replace(tzinfo=timezone.utc)
    batch_id = BatchId(_WRITER, (archive.last_batch(_WRITER) or 0) + 1)
    stored = live.read()
    is_before_cutoff = col("reading_ts") < lit(cutoff)
    latest_ids = stored.groupBy("truck_id").agg(F.max("reading_id").alias("reading_id"))
    with scratch_scope():
        expired = materialize(
            stored.filter(is_before_cutoff)
            .join(latest_ids, "reading_id", "left_anti")
            .select(*stored.columns)
        )
        to_archive = (
            expired.join(archive.read_near(expired), "reading_id", "left_anti")
            if archive.exists()
            else expired
        )
        archive.append(to_archive.withColumn("run_no", lit(batch_id.number)), batch_id)
        if not expired.isEmpty():
            live.remove(expired, ["reading_id"])


def read_live_and_archive(live: Table, archive: Table) -> DataFrame:
    """Union both tables, recording each row's source in ``stored_in``. ``run_no`` is null for live rows."""
    archived = archive.read().withColumn("stored_in", lit("archive"))
    return (
        live.read()
        .withColumn("stored_in", lit("live"))
        .unionByName(archived, allowMissingColumns=True)
    )
