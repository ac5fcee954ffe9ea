"""Tests for the batch jobs on synthetic data: business rules, failure recovery and idempotency."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import input_file_name, lit

from haulmetry.analytics.dashboards import hourly_speeds
from haulmetry.jobs import exports
from haulmetry.jobs.history_upkeep import (
    backfill_history,
    refresh_hours,
    upsert_history,
)
from haulmetry.jobs.retention import archive_old_readings, read_live_and_archive
from haulmetry.jobs.truck_ingest import ingest_steps
from haulmetry.jobs.validation import (
    load_orientation,
    read_clean_and_quarantine,
    split_messages,
)
from haulmetry.operators.history import merge_updates
from haulmetry.operators.truck_messages import decode_readings
from haulmetry.schemas import (
    ORIENTATION_LOG_SCHEMA,
    READING_UPDATES_SCHEMA,
    TRIP_STEPS_SCHEMA,
    TRUCK_HISTORY_SCHEMA,
    TRUCK_MESSAGES_SCHEMA,
    SchemaMismatchError,
)
from haulmetry.sources.formats import CSV
from haulmetry.sources.tables import FolderTable, Partitioning
from tests.builders import (
    NAN,
    InjectedFailure,
    timestamp_at,
    collect_multiset,
    fail_once,
    make_df,
    message,
    make_raw_message,
    collect_tuples,
)

HISTORY_ROWS = [
    (10, 1, timestamp_at(0), 1.0, 50.0, 0.1),
    (11, 1, timestamp_at(0), 2.0, 60.0, 0.2),
    (12, None, timestamp_at(0), 3.0, 70.0, 0.3),
    (40, 2, timestamp_at(90_000), 100.0, 80.0, None),
]
UPDATE_ROWS = [
    (5, 1, timestamp_at(0), 9.0, None, 9.0),
    (5, 1, timestamp_at(0), 9.0, None, 9.0),
    (3, 1, timestamp_at(0), 8.0, 8.0, 8.0),
    (2, 3, timestamp_at(7), 1.0, 1.0, 1.0),
    (9, 3, timestamp_at(7), 2.0, 2.0, 2.0),
    (4, 1, timestamp_at(5), 4.0, 40.0, 4.0),
    (6, None, timestamp_at(0), 6.0, 6.0, 6.0),
    (7, 1, None, 7.0, 7.0, 7.0),
]


@pytest.fixture
def stored(spark):
    return make_df(spark, TRUCK_HISTORY_SCHEMA, HISTORY_ROWS)


@pytest.fixture
def updates(spark):
    return make_df(spark, READING_UPDATES_SCHEMA, UPDATE_ROWS)


def test_ingest_recovers_from_failures_and_processes_new_steps(spark, work, stored):
    topic = work.topic("readings")
    history = work.copy("history", stored)
    outbox = work.table("outbox")
    out_of_fuel_steps = [
        (2, 9, timestamp_at(2), 200.0, 1e6),
        (3, 9, timestamp_at(3), 10.0, 1.0),
    ]
    steps = [
        (1, 2, timestamp_at(1.5), 80.0, 3600.0),
        *out_of_fuel_steps,
        (4, 5, timestamp_at(4), 0.125, 0.0),
    ]

    fail_once(topic, "publish")
    fail_once(history, "append")
    for _ in range(2):
        with pytest.raises(InjectedFailure):
            ingest_steps(
                make_df(spark, TRIP_STEPS_SCHEMA, steps), topic, history, outbox
            )
    ingest_steps(make_df(spark, TRIP_STEPS_SCHEMA, steps), topic, history, outbox)
    ingest_steps(
        make_df(
            spark, TRIP_STEPS_SCHEMA, [*steps, (5, 2, timestamp_at(6), 40.0, 900.0)]
        ),
        topic,
        history,
        outbox,
    )

    assert sorted(collect_tuples(history.read().filter("reading_id > 40"))) == [
        (41, 2, timestamp_at(1), 180.0, 80.0, 0.8),
        (42, 5, timestamp_at(4), 0.0, 0.12, 0.0),
        (43, 2, timestamp_at(6), 190.0, 40.0, 0.9),
    ]
    published_df = decode_readings(topic.read()).orderBy("log_offset")
    assert collect_tuples(published_df, "truck_id", "ts_text") == [
        (2, "2024-03-01 00:00:01.500000"),
        (5, "2024-03-01 00:00:04"),
        (2, "2024-03-01 00:00:06"),
    ]


def test_upsert_in_place_is_idempotent(work, stored, updates):
    merged = work.table("merged")
    rejected = work.table("rejected")
    upsert_history(stored, updates, merged, rejected)
    first_run_rows = sorted(collect_tuples(merged.read()))
    upsert_history(merged.read(), updates, merged, rejected)

    assert first_run_rows == [
        (10, 1, timestamp_at(0), 9.0, None, 9.0, "updated"),
        (11, 1, timestamp_at(0), 9.0, None, 9.0, "updated"),
        (*HISTORY_ROWS[2], "kept"),
        (*HISTORY_ROWS[3], "kept"),
        (41, 3, timestamp_at(7), 2.0, 2.0, 2.0, "inserted"),
        (42, 1, timestamp_at(5), 4.0, 40.0, 4.0, "inserted"),
    ]
    assert sorted(collect_tuples(merged.read().drop("change_type"))) == [
        row[:-1] for row in first_run_rows
    ]
    assert sorted(collect_tuples(rejected.read(), "update_id")) == [(6,), (7,)]


def test_backfill_creates_table_and_is_idempotent(spark, work):
    valid_messages = [
        message(1, 1, 9.5, arrival=20),
        message(2, 1, 9.7, arrival=30),
        message(3, 2, 15),
    ]
    messages_df = make_df(
        spark,
        TRUCK_MESSAGES_SCHEMA,
        [*valid_messages, message(4, 2, 16, speed=NAN), message(5, None, 1)],
    )
    history = work.table("history")
    inserted_df = backfill_history(messages_df, history)
    assert sorted(
        collect_tuples(inserted_df, "reading_id", "truck_id", "reading_ts")
    ) == [(1, 2, timestamp_at(15)), (2, 1, timestamp_at(9))]
    assert backfill_history(messages_df, history).isEmpty()
    assert history.read().count() == 2


def test_incremental_hourly_refresh_matches_full_rebuild(work, stored, updates):
    hourly = work.table("hourly", Partitioning.by_day("hour_start"))
    expected = collect_multiset(
        hourly_speeds(merge_updates(stored, updates, last_id=40))
    )
    history = work.copy("history", stored)
    changes_df = refresh_hours(history, updates, hourly)

    assert sorted(collect_tuples(changes_df)) == [
        (1, timestamp_at(0), 2, 55.0, 3, 40.0, 40.0),
        (3, timestamp_at(0), 0, None, 1, 2.0, 2.0),
    ]
    assert collect_multiset(hourly.read()) == expected
    refresh_hours(history, updates, hourly)
    assert collect_multiset(hourly.read()) == expected


def test_successive_refreshes_match_full_rebuild_after_failure(work, stored, updates):
    history = work.copy("history", stored)
    hourly = work.table("hourly", Partitioning.by_day("hour_start"))
    refresh_hours(history, updates.filter("update_id <= 4"), hourly)
    fail_once(hourly, "upsert")
    with pytest.raises(InjectedFailure):
        refresh_hours(history, updates.filter("update_id > 4"), hourly)
    refresh_hours(history, updates.filter("update_id > 4"), hourly)
    assert collect_multiset(hourly.read()) == collect_multiset(
        hourly_speeds(merge_updates(stored, updates, last_id=40))
    )
    assert collect_multiset(hourly.read()) == collect_multiset(
        hourly_speeds(history.read())
    )


def test_retention_keeps_latest_and_null_timestamp_rows_and_recovers_from_partial_failure(
    spark, work
):
    truck_times = [
        (1, -1),
        (1, 0),
        (1, None),
        (1, -5),
        (None, -9),
        (None, -8),
        (2, -3),
        (2, 100),
    ]
    rows = [
        (
            n,
            truck_id,
            seconds if seconds is None else timestamp_at(seconds),
            1.0,
            None,
            2.0,
        )
        for n, (truck_id, seconds) in enumerate(truck_times)
    ]
    daily_partitioning = Partitioning.by_day("reading_ts")
    live = work.copy(
        "live", make_df(spark, TRUCK_HISTORY_SCHEMA, rows), daily_partitioning
    )
    archive = work.table("archive", daily_partitioning)
    fail_once(live, "remove")
    with pytest.raises(InjectedFailure):
        archive_old_readings(live, archive, timestamp_at(-2))
    assert collect_multiset(live.read()) == Counter(rows)

    archive_old_readings(live, archive, timestamp_at(0))
    archived = {0: 2, 4: 1, 6: 1}
    expected = [
        (*row, "archive" if row[0] in archived else "live", archived.get(row[0]))
        for row in rows
    ]
    assert sorted(collect_tuples(read_live_and_archive(live, archive))) == expected


def test_validation_preserves_raw_payloads_and_writes_no_duplicates(spark, work):
    clean = work.table("clean")
    quarantine = work.table("quarantine")
    rows = [
        message(1, 1, 0),
        make_raw_message(2, 1, b"\xff made-up junk"),
        message(3, 1, 0),
    ]
    split_messages(make_df(spark, TRUCK_MESSAGES_SCHEMA, rows[:2]), clean, quarantine)
    split_messages(make_df(spark, TRUCK_MESSAGES_SCHEMA, rows), clean, quarantine)
    assert sorted(collect_tuples(clean.read(), "log_offset")) == [(1,), (3,)]
    assert collect_tuples(quarantine.read(), "payload", "status") == [
        (b"\xff made-up junk", "corrupt")
    ]


def test_orientation_uploads_are_validated_and_loaded_once(spark, work):
    samples = work.table("samples")
    quarantine = work.table("quarantine")
    qw_values = [-1.005, 1.02, NAN, None]
    rows = [
        (1, n, None, timestamp_at(0), 0.0, 0.0, 0.0, 0.0, qw, 0.0, 0.0, 0.0)
        for n, qw in enumerate(qw_values)
    ]
    upload_df = make_df(spark, ORIENTATION_LOG_SCHEMA, rows * 2)
    with pytest.raises(SchemaMismatchError, match="yaw"):
        load_orientation(upload_df.withColumn("yaw", lit("north")), samples, quarantine)
    for _ in range(2):
        load_orientation(upload_df, samples, quarantine)
    statuses = sorted(
        collect_tuples(
            read_clean_and_quarantine(samples, quarantine, "loaded"),
            "sample_no",
            "status",
        )
    )
    assert statuses == list(
        enumerate(["loaded", "not_unit", "incomplete", "incomplete"])
    )


def test_snapshot_appends_late_rows_to_day_partition_within_file_row_limit(
    spark, tmp_path, stored
):
    late_df = spark.range(100, 150_100).select(
        "id", *map(lit, (1, timestamp_at(0), 0.0, 99.0, 0.0))
    )
    exports.export_snapshot(stored, str(tmp_path))
    initial_files = set(tmp_path.rglob("*.parquet"))
    exports.export_snapshot(stored.union(late_df), str(tmp_path))
    snapshot = exports.export_snapshot(stored.union(late_df), str(tmp_path))

    assert initial_files < set(tmp_path.rglob("*.parquet"))
    assert (
        max(collect_multiset(snapshot.read().select(input_file_name())).values())
        <= 100_000
    )
    assert sorted(
        collect_tuples(exports.summarise_snapshot(snapshot).drop("files"))
    ) == [
        ("2024-03-01", 150_003, 1, 10, 150_099, 99.0),
        ("2024-03-02", 1, 1, 40, 40, 80.0),
    ]


def write_small_files(spark, folder: Path, num_rows: int) -> None:
    """Write small CSV files whose values are all null except for a timestamp in every thousandth row."""
    columns = "if(id % 1000 = 0, '2024-03-01 10:00:00', NULL) a", *(
        f"double(NULL) {name}" for name in "bcde"
    )
    spark.range(num_rows, numPartitions=24).selectExpr(*columns).write.options(
        **CSV.write_options
    ).csv(str(folder))


def test_compaction_limits_file_count_and_size_and_is_idempotent(spark, tmp_path):
    write_small_files(spark, tmp_path / "small", 250_000)
    for _ in range(2):
        compacted_df = exports.compact_csv(
            spark, str(tmp_path / "small"), str(tmp_path / "compact")
        ).read()
    file_row_counts = collect_tuples(
        compacted_df.select("event_day", input_file_name().alias("file"))
        .groupBy("event_day", "file")
        .count()
    )

    assert collect_multiset(compacted_df, "event_day") == {
        ("2024-03-01",): 250,
        ("unknown",): 249_750,
    }
    assert max(n for *_, n in file_row_counts) <= 100_000
    assert Counter(day for day, *_ in file_row_counts) <= Counter(
        {"2024-03-01": 1, "unknown": 5}
    )


def test_compaction_aborts_on_row_count_mismatch(spark, tmp_path, monkeypatch):
    write_small_files(spark, tmp_path / "small", 48)
    original_stage = FolderTable._stage
    monkeypatch.setattr(
        FolderTable,
        "_stage",
        lambda table, df, batch: original_stage(table, df.limit(47), batch),
    )
    with pytest.raises(RuntimeError, match="do not add up"):
        exports.compact_csv(spark, str(tmp_path / "small"), str(tmp_path / "compact"))
    assert not FolderTable(spark, str(tmp_path / "compact")).exists()


def test_compaction_aborts_when_rows_are_written_to_wrong_partition(
    spark, tmp_path, monkeypatch
):
    write_small_files(spark, tmp_path / "small", 48)
    original_stage = FolderTable._stage
    wrong_partition = {"event_day": lit("1999-12-31")}
    monkeypatch.setattr(
        FolderTable,
        "_stage",
        lambda table, df, _: original_stage(
            table, df.withColumns(wrong_partition), None
        ),
    )
    with pytest.raises(RuntimeError, match="do not add up"):
        exports.compact_csv(spark, str(tmp_path / "small"), str(tmp_path / "compact"))
    assert not FolderTable(spark, str(tmp_path / "compact")).exists()
