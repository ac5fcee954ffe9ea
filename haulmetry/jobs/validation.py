"""Load jobs that split their input into a clean table and a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from haulmetry.analytics.orientation import SAMPLE_KEY, sample_status
from haulmetry.operators.truck_messages import message_status, decode_with_event_time
from haulmetry.schemas import (
    LOG_POSITION,
    MEASURE_FIELDS,
    ORIENTATION_LOG_SCHEMA,
    validate_schema,
)
from haulmetry.sources.scratch import materialize, scratch_scope
from haulmetry.sources.tables import Table


def split_messages(messages: DataFrame, clean: Table, quarantine: Table) -> None:
    """Append valid readings to ``clean``, and invalid messages with their raw payload and status to ``quarantine``."""
    metadata_cols = [*LOG_POSITION, "broker_ts", "truck_id", "event_ts"]
    status_df = decode_with_event_time(messages).withColumn("status", message_status())
    payload_if_invalid = "if(status = 'ok', NULL, payload) AS payload"
    with scratch_scope():
        # Materialize once to avoid decoding the topic separately for each table.
        df = materialize(
            status_df.selectExpr(
                *metadata_cols, *MEASURE_FIELDS, "status", payload_if_invalid
            )
        )
        clean.append_missing(
            df.filter("status = 'ok'").select(*metadata_cols, *MEASURE_FIELDS),
            LOG_POSITION,
        )
        quarantine.append_missing(
            df.filter("status <> 'ok'").select(*metadata_cols, "payload", "status"),
            LOG_POSITION,
        )


def load_orientation(upload: DataFrame, samples: Table, quarantine: Table) -> None:
    """Append an upload's valid samples to ``samples``, and invalid ones with their status to ``quarantine``."""
    validate_schema(upload.schema, ORIENTATION_LOG_SCHEMA, "the orientation table")
    status_df = upload.distinct().withColumn("status", sample_status())
    samples.append_missing(
        status_df.filter("status = 'loaded'").drop("status"), SAMPLE_KEY
    )
    quarantine.append_missing(status_df.filter("status <> 'loaded'"), SAMPLE_KEY)


def read_clean_and_quarantine(
    clean: Table, quarantine: Table, clean_status: str
) -> DataFrame:
    """Return the union of the clean and quarantine tables, with ``clean_status`` as the status of clean rows."""
    clean_df = clean.read().withColumn("status", lit(clean_status))
    return clean_df.unionByName(quarantine.read(), allowMissingColumns=True)
