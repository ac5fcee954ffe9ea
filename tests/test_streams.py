"""Test streaming jobs across micro-batches, restarts and crashes. All messages, including malformed ones, are synthetic."""

from __future__ import annotations

import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException

from haulmetry.operators.speeding_join import STREAM_SALT_BUCKETS
from haulmetry.plans.streams import stream_backlog_catchup, stream_progress_report
from haulmetry.schemas import (
    PHONE_MESSAGES_SCHEMA,
    READING_UPDATES_SCHEMA,
    TRIP_STEPS_SCHEMA,
    TRUCK_HISTORY_SCHEMA,
    TRUCK_MESSAGES_SCHEMA,
    SchemaMismatchError,
)
from haulmetry.session import default_settings
from haulmetry.sources.files import SharedPath
from haulmetry.sources.jdbc import JdbcTable
from haulmetry.sources.replay import replay
from haulmetry.sources.scratch import get_checkpoint_root
from haulmetry.sources.tables import Partitioning
from haulmetry.streaming import backlog, joins, loads, merges, truck_etl, windows
from haulmetry.streaming.dashboard_chain import run_dashboard_chain
from haulmetry.streaming.outputs import to_files, to_handler
from haulmetry.streaming.runner import STREAM_SETTINGS, StreamRunner
from tests.builders import (
    DAY,
    NAN,
    FileStreamSource,
    timestamp_at,
    collect_multiset,
    fail_once,
    make_df,
    message,
    phone_message,
    make_raw_message,
    collect_tuples,
)


@pytest.fixture
def inbox(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(
        spark, tmp_path / "truck_messages.parquet", TRUCK_MESSAGES_SCHEMA
    )


def run_micro_batches(source: FileStreamSource, job, *batches: list[tuple]) -> None:
    """Add each batch of rows to the source, running the job from its checkpoint after each one."""
    for rows in batches:
        source.add(*rows)
        job(source.stream)


def run_micro_batches_expecting_crash(
    source: FileStreamSource, job, rows: list[tuple]
) -> None:
    with pytest.raises(StreamingQueryException, match="crash in"):
        run_micro_batches(source, job, rows)


def state_rows(runner: StreamRunner, stream_name: str) -> int:
    return dict(collect_tuples(runner.progress.totals(), "stream_name", "state_rows"))[
        stream_name
    ]


def test_truck_etl_stops_all_queries_on_failure_and_resumes_every_sink(work, inbox):
    table = work.table("table")
    job = partial(
        truck_etl.run_truck_etl, folder=work.folder, table=table, runner=work.runner()
    )
    fail_once(table, "append", after=True)
    run_micro_batches_expecting_crash(
        inbox,
        job,
        [message(1, 1, 0, speed=100.0, distance=50.0), make_raw_message(2, 1, b"junk")],
    )
    assert not work.spark.streams.active
    run_micro_batches(inbox, job, [message(3, 1, 0, arrival=30 * DAY, speed=0.0)])

    outputs_df = truck_etl.read_etl_outputs(work.folder, table)
    assert collect_multiset(
        outputs_df, "sink", "engine_speed", "speed_doubled", "distance_engine_ratio"
    ) == Counter(
        [
            ("full", 100.0, 120.0, None),
            ("full", None, None, None),
            ("full", 0.0, 0.0, None),
        ]
        + [("table", speed, None, None) for speed in (100.0, None, 0.0)]
        + [("speed", None, scaled, None) for scaled in (120.0, None, 0.0)]
        + [("ratio", None, None, ratio) for ratio in (0.5, None, None)]
        + [
            ("combined", None, 120.0, 0.5),
            ("combined", None, 0.5, 0.5),
            ("combined", None, 0.0, None),
        ]
        + [("combined", None, None, None)] * 3
        + [("joined", 100.0, None, None), ("joined", 0.0, None, None)]
    )
    assert collect_multiset(work.runner().progress.totals(), "stream_name") == Counter(
        zip([*truck_etl.CSV_OUTPUTS, "table"])
    )


def test_truck_etl_joins_across_batches_and_crashes_without_state_rows(work, inbox):
    table = work.table("table")
    job = partial(
        truck_etl.run_truck_etl, folder=work.folder, table=table, runner=work.runner()
    )
    first_batch = [
        (1, 1, 0, 90.0),
        (1, 1, 0, 90.0),
        (2, 1, DAY, 50.0),
        (3, None, 0, 90.0),
        (4, 2, 0, float("inf")),
    ]
    second_batch = [
        (5, 1, 0, None),
        (6, 1, DAY, 85.0),
        (7, 1, 0.5, 60.0),
        (8, None, 0, 70.0),
    ]
    third_batch = [(9, 1, 0, 95.0), (10, 2, 0, 10.0), (2, 1, DAY, 50.0)]

    def make_messages(rows):
        return [
            message(n, truck_id, event_time, n * DAY, speed=speed, distance=float(n))
            for n, truck_id, event_time, speed in rows
        ]

    for rows in (first_batch, second_batch):
        fail_once(table, "append", after=True)
        run_micro_batches_expecting_crash(inbox, job, make_messages(rows))
        job(inbox.stream)
    run_micro_batches(inbox, job, make_messages(third_batch))

    keyed_rows = [row for row in first_batch + second_batch + third_batch if row[1]]
    expected = Counter(
        (left[0], right[3])
        for left in keyed_rows
        for right in keyed_rows
        if (left[3] or 0) > 80 and left[1:3] == right[1:3]
    )
    joined_df = truck_etl.read_etl_outputs(work.folder, table).filter("sink = 'joined'")
    assert collect_multiset(joined_df, "distance_covered", "engine_speed") == expected
    assert state_rows(work.runner(), "joined") == 0


def test_truck_etl_rejects_checkpoint_with_join_state(work, inbox):
    (work.runner().checkpoint / "queries/joined").make_folder()
    with pytest.raises(SchemaMismatchError, match="as join state"):
        truck_etl.run_truck_etl(
            inbox.stream, work.folder, work.table("table"), work.runner()
        )


def test_skewed_join_key_is_spread_across_tasks_and_leaves_no_scratch_data(
    spark, work, inbox
):
    table = work.table("table")
    scratch_dir = SharedPath(spark, get_checkpoint_root(spark))
    initial_entries = set(scratch_dir.names())

    def run_jobs(stream_df):
        truck_etl.run_truck_etl(stream_df, work.folder, table, work.runner())
        joins.pair_speeding(stream_df, work.folder, work.runner())

    skewed_messages = [
        message(n, 1, 0, speed=90.0 if n % 10 == 0 else 50.0) for n in range(200)
    ]
    run_micro_batches(inbox, run_jobs, skewed_messages[:100], skewed_messages[100:])

    assert (
        truck_etl.read_etl_outputs(work.folder, table).filter("sink = 'joined'").count()
        == 20 * 200
    )
    assert (
        len(
            collect_multiset(
                joins.read_speeding_pairs(spark, work.folder),
                "log_offset",
                "other_offset",
            )
        )
        == 20 * 200
    )
    for pairs_df in (
        spark.read.csv(f"{work.folder}/joined"),
        spark.read.parquet(f"{work.folder}/pairs"),
    ):
        rows_per_task = collect_multiset(
            pairs_df.selectExpr("left(_metadata.file_name, 10)")
        )
        assert rows_per_task.total() == 20 * 200 and len(rows_per_task) >= 3
    assert set(scratch_dir.names()) == initial_entries


def test_retried_batch_is_written_to_jdbc_exactly_once(
    spark, work, inbox, database_url
):
    table = JdbcTable(spark, database_url, "streamed_readings")
    job = partial(loads.append_readings, table=table, runner=work.runner())
    fail_once(table, "append", after=True)
    run_micro_batches_expecting_crash(
        inbox, job, [message(1, 1, 0, speed=NAN), make_raw_message(2, None, None)]
    )
    run_micro_batches(inbox, job, [message(3, 1, 0)])
    assert sorted(collect_tuples(table.read(), "log_offset", "engine_speed")) == [
        (1, None),
        (2, None),
        (3, 70.0),
    ]


def test_csv_export_ignores_uncommitted_files_and_preserves_committed_files(
    spark, work, inbox, tmp_path
):
    output_dir = tmp_path / "csv"
    job = partial(
        loads.export_csv, folder=str(output_dir), runner=work.runner(), writers=1
    )
    run_micro_batches(inbox, job, [message(1, 1, 0), message(2, 1, 1)])
    (first_file,) = output_dir.glob("*.csv")
    file_snapshot = first_file.stat().st_mtime_ns, first_file.read_bytes()
    (output_dir / "part-of-a-crashed-batch.csv").write_bytes(first_file.read_bytes())
    run_micro_batches(inbox, job, [make_raw_message(3, 1, b"junk")])
    job(inbox.stream)

    assert sorted(
        collect_tuples(
            loads.read_csv_export(spark, str(output_dir)), "log_offset", "run_no"
        )
    ) == [(1, 1), (2, 1), (3, 2)]
    assert (first_file.stat().st_mtime_ns, first_file.read_bytes()) == file_snapshot


def test_phone_load_recovers_from_crash_between_table_writes(spark, work, tmp_path):
    phone_source = FileStreamSource(spark, tmp_path, PHONE_MESSAGES_SCHEMA)
    table = work.table("sensors")
    quarantine = work.table("quarantine")
    job = partial(
        loads.load_phone_messages,
        table=table,
        quarantine=quarantine,
        runner=work.runner(),
    )
    fail_once(quarantine, "append")
    run_micro_batches_expecting_crash(
        phone_source,
        job,
        [phone_message(1, None, 0, x=1.0), phone_message(2, 1, 0, x=NAN)],
    )
    job(phone_source.stream)
    assert collect_tuples(table.read(), "log_offset", "x") == [(1, 1.0)]
    assert collect_tuples(quarantine.read(), "log_offset", "payload") == [
        (2, b'{"x": NaN}')
    ]


def test_deduplicates_across_payload_formats_crashes_and_restarts(work, inbox):
    table = work.table("readings")
    job = partial(loads.drop_retries, table=table, runner=work.runner())
    reformatted_payload = b"{'fuel_consumed': 0.5, 'timestamp': '2024-03-01 00:00:00.0', 'distance_covered': np.float64(15e-1)}"
    fail_once(table, "append", after=True)
    run_micro_batches_expecting_crash(
        inbox,
        job,
        [
            message(n, 1, 0, speed=speed)
            for n, speed in enumerate([None, NAN, NAN, 0.0])
        ],
    )
    duplicates = [
        make_raw_message(5, 1, reformatted_payload, 400 * DAY),
        message(6, 1, 0, speed=NAN),
        message(7, 1, 0, speed=-0.0),
    ]
    run_micro_batches(
        inbox, job, [*duplicates, message(8, 1, 0, speed=5.0), message(9, None, 0)]
    )
    assert sorted(
        str(speed) for (speed,) in collect_tuples(table.read(), "engine_speed")
    ) == ["0.0", "5.0", "None", "nan"]


def test_late_messages_are_counted_but_do_not_overwrite_status(work, inbox):
    status = work.table("status")
    job = partial(merges.track_status, status=status, runner=work.runner())
    fail_once(status, "upsert", after=True)
    run_micro_batches_expecting_crash(
        inbox,
        job,
        [
            message(1, 1, 100, speed=1.0),
            message(2, 2, 100, speed=2.0),
            message(3, 3, 0),
        ],
    )
    future_message = message(6, 3, DAY, arrival=0)
    run_micro_batches(
        inbox,
        job,
        [
            message(4, 1, 50, arrival=DAY, speed=3.0),
            message(5, 2, 100, speed=4.0),
            future_message,
        ],
    )
    result = sorted(
        collect_tuples(
            merges.read_status(status), "truck_id", "engine_speed", "messages"
        )
    )
    assert result == [(1, 1.0, 2), (2, 4.0, 2), (3, 70.0, 1)]


def test_restart_preserves_fuel_level_and_out_of_fuel_state(spark, work, tmp_path):
    step_source = FileStreamSource(spark, tmp_path, TRIP_STEPS_SCHEMA)
    readings = work.table("readings")
    totals = work.table("totals")
    job = partial(
        merges.track_trips,
        readings=readings,
        totals=totals,
        runner=work.runner(),
        tank=2,
    )

    def make_step(step_id, truck_id, hours):
        return step_id, truck_id, timestamp_at(0), 50.0, hours * 3600.0

    fail_once(totals, "upsert")
    run_micro_batches_expecting_crash(
        step_source, job, [make_step(1, 1, 1), make_step(2, 2, 4)]
    )
    run_micro_batches(
        step_source,
        job,
        [
            make_step(1, 1, 1),
            make_step(3, 1, 2),
            make_step(3, 1, 2),
            make_step(4, 2, 0),
            make_step(5, 1, 1),
            make_step(6, 3, 1),
        ],
    )
    assert sorted(collect_tuples(readings.read())) == [
        (1, 1, 50, 0.5, 1.5),
        (3, 1, 150, 1.5, 0.5),
        (6, 3, 50, 0.5, 1.5),
    ]


def test_stale_corrections_are_ignored(spark, work, tmp_path):
    update_source = FileStreamSource(spark, tmp_path, READING_UPDATES_SCHEMA)
    rejected = work.table("rejected")
    history = work.table("history", Partitioning.by_day("reading_ts"))
    stored_df = make_df(
        spark,
        TRUCK_HISTORY_SCHEMA,
        [
            (n, 1, timestamp_at(t), 0.0, 0.0, 0.0)
            for n, t in [(1, 0), (2, 0), (50, 5 * DAY)]
        ],
    )
    job = partial(
        merges.apply_corrections,
        stored=stored_df,
        history=history,
        rejected=rejected,
        runner=work.runner(),
    )

    def make_update(update_id, truck_id, seconds):
        return update_id, truck_id, timestamp_at(seconds), None, float(update_id), None

    fail_once(history, "upsert", after=True)
    run_micro_batches_expecting_crash(
        update_source,
        job,
        [make_update(7, 1, 0), make_update(5, 2, 0), make_update(1, None, 0)],
    )
    run_micro_batches(
        update_source,
        job,
        [
            make_update(6, 1, 0),
            make_update(8, 2, 0),
            make_update(2, 3, DAY),
            make_update(1, None, 0),
        ],
    )
    result = sorted(
        collect_tuples(history.read(), "reading_id", "truck_id", "engine_speed")
    )
    assert result == [
        (1, 1, 7.0),
        (2, 1, 7.0),
        (50, 1, 0.0),
        (51, 2, 8.0),
        (52, 3, 2.0),
    ]
    assert collect_tuples(rejected.read(), "update_id") == [(1,)]


def test_dashboard_chain_counts_every_reading_once(spark, work):
    hourly_table = work.table("hourly", Partitioning.by_day("hour_start"))
    chain_args = (
        work.topic("readings"),
        work.table("history"),
        work.table("outbox"),
        hourly_table,
        work.runner(),
    )
    steps = [
        (1, 1, timestamp_at(10), 90.0, 40.0),
        (2, 1, timestamp_at(3 * DAY), 60.0, 60.0),
    ]
    fail_once(hourly_table, "upsert", after=True)
    with pytest.raises(StreamingQueryException, match="crash in"):
        run_dashboard_chain(make_df(spark, TRIP_STEPS_SCHEMA, steps), *chain_args)
    run_dashboard_chain(
        make_df(
            spark, TRIP_STEPS_SCHEMA, [*steps, (3, 1, timestamp_at(20), 30.0, 120.0)]
        ),
        *chain_args,
    )
    result = sorted(
        collect_tuples(merges.read_hourly_metrics(hourly_table).drop("fuel_consumed"))
    )
    assert result == [
        (1, timestamp_at(0), 2, 1, 60.0, 3.0),
        (1, timestamp_at(3 * DAY), 1, 0, 60.0, 2.0),
    ]


def test_window_accepts_messages_within_allowed_lateness_then_evicts_state(
    spark, work, inbox
):
    job = partial(windows.average_windows, folder=work.folder, runner=work.runner())
    first_batch = [
        message(1, 1, 0, speed=10.0),
        message(2, 2, 1499, arrival=899),
        message(3, 3, 900 * DAY, arrival=899),
    ]
    late_messages = [
        message(4, 1, 299, arrival=899, speed=20.0),
        message(5, 1, 298, arrival=899),
    ]
    run_micro_batches(
        inbox, job, first_batch, [*late_messages, message(6, 1, DAY, speed=NAN)]
    )

    assert sorted(
        collect_tuples(windows.read_window_averages(work.folder, work.runner()))
    ) == [
        (1, timestamp_at(0), 2, 1.5, 15.0, 0.5),
        (1, timestamp_at(DAY), 1, 1.5, None, 0.5),
        (2, timestamp_at(1200), 1, 1.5, 70.0, 0.5),
    ]
    assert state_rows(work.runner(), "averages") == 1
    assert sorted(
        collect_tuples(spark.read.parquet(f"{work.folder}/aside"), "log_offset")
    ) == [(3,), (5,)]


def test_message_is_counted_in_every_overlapping_sliding_window(work, inbox):
    job = partial(
        windows.average_windows,
        folder=work.folder,
        runner=work.runner(),
        length=600,
        slide=300,
    )
    run_micro_batches(
        inbox,
        job,
        [
            message(1, 1, 0, speed=10.0),
            message(2, 1, 300, speed=20.0),
            message(3, 1, DAY, speed=30.0),
        ],
    )
    averages = dict(
        collect_tuples(
            windows.read_window_averages(work.folder, work.runner()),
            "window_start",
            "avg_speed",
        )
    )
    assert averages == {
        timestamp_at(-300): 10,
        timestamp_at(0): 15,
        timestamp_at(300): 20,
        timestamp_at(DAY - 300): 30,
        timestamp_at(DAY): 30,
    }


def test_late_message_merges_two_trip_sessions_in_rocksdb_state(spark, work, inbox):
    job = partial(
        windows.summarise_live_trips, folder=work.folder, runner=work.runner()
    )
    first_batch = [
        message(1, 1, 0),
        message(2, 1, 2000),
        message(3, 2, 0),
        message(4, 2, 1800.000001),
    ]
    run_micro_batches(
        inbox,
        job,
        first_batch,
        [
            message(5, 1, 1800, arrival=2100, speed=100.0),
            message(6, 3, DAY, speed=None),
        ],
    )
    assert sorted(
        collect_tuples(windows.read_live_trips(work.folder, work.runner()))
    ) == [
        (1, timestamp_at(0), timestamp_at(2000), 3, 80.0, 100.0),
        (2, timestamp_at(0), timestamp_at(0), 1, 70.0, 70.0),
        (2, timestamp_at(1800.000001), timestamp_at(1800.000001), 1, 70.0, 70.0),
        (3, timestamp_at(DAY), timestamp_at(DAY), 1, None, None),
    ]
    assert state_rows(work.runner(), "trips") == 1
    assert (
        "RocksDB" in (work.runner().checkpoint / "queries/trips/offsets/0").read_text()
    )
    assert not STREAM_SETTINGS.keys() & spark.conf.getAll.keys()


def test_exports_open_trips_and_rejects_mismatched_state_schema(work, inbox):
    job = partial(
        windows.summarise_live_trips, folder=work.folder, runner=work.runner()
    )
    run_micro_batches(inbox, job, [message(1, 1, 0), message(2, 2, DAY)])
    windows.export_with_open_groups(
        "live-trips", work.folder, work.runner(), work.table("all")
    )
    assert sorted(collect_tuples(work.table("all").read(), "truck_id", "start_ts")) == [
        (1, timestamp_at(0)),
        (2, timestamp_at(DAY)),
    ]
    with pytest.raises(SchemaMismatchError, match="holds the values"):
        work.runner().open_groups("trips", dict.fromkeys("abcdefgh", "sum"))


def test_state_read_and_resume_fail_after_aggregates_are_reordered(
    work, inbox, monkeypatch
):
    job = partial(windows.average_windows, folder=work.folder, runner=work.runner())
    run_micro_batches(inbox, job, [message(1, 1, 0)])
    aggregates = list(windows.measure_totals().items())
    first, *_, last = (
        index
        for index, (_, agg_expr) in enumerate(aggregates)
        if "sum(" in str(agg_expr)
    )
    aggregates[first], aggregates[last] = aggregates[last], aggregates[first]
    monkeypatch.setattr(windows, "measure_totals", lambda: dict(aggregates))

    with pytest.raises(ValueError, match="started with averages-values"):
        windows.read_window_averages(work.folder, work.runner())
    with pytest.raises(ValueError, match="started with averages-values"):
        job(inbox.stream)


def test_silence_alerts_fire_after_more_than_one_day_of_inactivity(spark, work, inbox):
    job = partial(windows.alert_on_silence, folder=work.folder, runner=work.runner())
    heartbeats = [(1, 0), (2, 0), (3, 0.000001), (2, DAY), (None, DAY + 0.000001)]
    run_micro_batches(
        inbox,
        job,
        [
            make_raw_message(n, truck_id, None, seconds)
            for n, (truck_id, seconds) in enumerate(heartbeats)
        ],
    )
    assert collect_tuples(windows.read_silence_alerts(work.folder, work.runner())) == [
        (1, timestamp_at(0), timestamp_at(DAY))
    ]

    run_micro_batches(inbox, job, [make_raw_message(9, None, None, 9 * DAY)])
    alerts_df = spark.read.parquet(f"{work.folder}/silences")
    assert sorted(collect_tuples(alerts_df, "truck_id", "last_seen")) == [
        (1, timestamp_at(0)),
        (2, timestamp_at(DAY)),
        (3, timestamp_at(0.000001)),
    ]


@pytest.mark.parametrize("lanes", [1, 3])
def test_speeding_join_matches_across_restarts_then_evicts_state(
    spark, work, inbox, lanes
):
    job = partial(
        joins.pair_speeding, folder=work.folder, runner=work.runner(), lanes=lanes
    )
    first_batch = [
        message(1, 1, 0.1, speed=NAN),
        message(2, 2, 1200, arrival=600, speed=90.0),
    ]
    second_batch = [
        message(3, 1, 0.9, arrival=600),
        message(4, 1, 0, arrival=601),
        message(5, 3, DAY, speed=90.0),
    ]
    run_micro_batches(inbox, job, first_batch, second_batch)
    pairs_df = joins.read_speeding_pairs(spark, work.folder)
    assert sorted(collect_tuples(pairs_df, "log_offset", "other_offset")) == [
        (1, 1),
        (1, 3),
        (2, 2),
        (5, 5),
    ]
    assert state_rows(work.runner(), "pairs") == 1 + lanes
    with pytest.raises(ValueError, match="started with lanes"):
        job(inbox.stream, lanes=2)


def test_speeding_join_keeps_state_row_count_constant_and_recovers_from_crash(
    spark, work, inbox, monkeypatch
):
    job = partial(joins.pair_speeding, folder=work.folder, runner=work.runner())
    speeds = {n: (90.0, 50.0, None, NAN, 80.0, 81.0, 0.0)[n % 7] for n in range(300)}
    messages = [message(n, 1, n % 100, speed=speed) for n, speed in speeds.items()]
    run_micro_batches(inbox, job, messages[:150])
    assert state_rows(work.runner(), "pairs") == 1 + STREAM_SALT_BUCKETS

    table = work.table("pairs")
    monkeypatch.setattr(joins, "FolderTable", lambda spark, path: table)
    fail_once(table, "append", after=True)
    run_micro_batches_expecting_crash(inbox, job, messages[150:250])
    run_micro_batches(inbox, job, [*messages[250:], messages[0]])

    offsets = [*speeds, 0]
    expected = Counter(
        (left, right)
        for left in offsets
        for right in offsets
        if left % 7 in (0, 3, 5) and left % 100 == right % 100
    )
    assert (
        collect_multiset(
            joins.read_speeding_pairs(spark, work.folder), "log_offset", "other_offset"
        )
        == expected
    )
    assert state_rows(work.runner(), "pairs") == 1 + STREAM_SALT_BUCKETS


def test_jolt_join_matches_when_either_stream_lags(spark, work, inbox, tmp_path):
    phone_source = FileStreamSource(spark, tmp_path / "phones", PHONE_MESSAGES_SCHEMA)
    job = partial(
        joins.pair_jolts,
        phone_messages=phone_source.stream,
        folder=work.folder,
        runner=work.runner(),
    )

    def make_jolt(offset, seconds, z=16.0):
        return phone_message(offset, 1, seconds, x=0.0, y=0.0, z=z)

    def make_speeding(offset, seconds):
        return message(offset, 1, seconds, speed=90.0)

    phone_source.add(make_jolt(1, 100), make_jolt(2, 100, z=15.0), make_jolt(3, DAY))
    run_micro_batches(
        inbox,
        job,
        [make_speeding(1, 95)],
        [
            make_speeding(2, 105),
            make_speeding(3, 105.000001),
            make_speeding(4, 2 * DAY),
            make_speeding(5, 3 * DAY),
        ],
    )
    phone_source.add(make_jolt(4, 2 * DAY + 3), make_jolt(5, 3 * DAY + 60))
    job(inbox.stream)
    # After a restart, the watermark advances only once both streams have received new data.
    phone_source.add(make_jolt(6, 9 * DAY))
    run_micro_batches(inbox, job, [make_speeding(6, 9 * DAY + 60)])

    pairs_df = joins.read_jolt_pairs(spark, work.folder)
    assert sorted(collect_tuples(pairs_df, "phone_offset", "log_offset")) == [
        (1, 1),
        (1, 2),
        (4, 4),
    ]
    # State retains the last jolt (two time buckets per salt bucket) and the last truck message.
    assert state_rows(work.runner(), "jolts") == 2 * STREAM_SALT_BUCKETS + 1


def test_baselines_stay_fixed_when_the_stream_resumes(spark, work, inbox):
    speeds = [(1, float(n)) for n in range(1, 31)] + [(2, 90.0)] * 29
    history_df = make_df(
        spark,
        TRUCK_HISTORY_SCHEMA,
        [(0, truck_id, None, None, kmh, None) for truck_id, kmh in speeds],
    )
    alerts = work.table("alerts")
    job = partial(
        joins.alert_above_baseline,
        baselines=work.table("baselines"),
        alerts=alerts,
        runner=work.runner(),
    )
    run_micro_batches(
        inbox,
        partial(job, history=history_df),
        [message(1, 1, 0, speed=30.0), message(2, 2, 0, speed=91.0)],
    )
    run_micro_batches(
        inbox,
        partial(job, history=history_df.limit(0)),
        [message(3, 1, 0, speed=31.0), message(4, None, 0, speed=NAN)],
    )
    result = sorted(
        collect_tuples(alerts.read(), "log_offset", "usual_max", "baseline")
    )
    assert result == [(2, 90.0, "fleet"), (3, 30.0, "truck")]


def test_progress_report_counts_input_and_result_rows(spark, inbox, tmp_path):
    inbox.add(
        message(1, 1, 0, speed=NAN), message(2, 1, 0), message(3, 2, 0, speed=81.0)
    )
    inbox.add(make_raw_message(4, None, b"junk"))
    report_df = stream_progress_report(spark, str(tmp_path)).filter(
        "batches >= 1 AND rows_per_second > 0"
    )
    counts = sorted(
        collect_tuples(report_df, "stream_name", "input_rows", "result_rows")
    )
    assert counts == [("readings", 4, 4), ("speeding", 4, 2), ("truck_counts", 4, 2)]


def test_processing_time_job_runs_until_stopped_and_logs_beyond_recent_progress_limit(
    spark, work, inbox
):
    runner = StreamRunner(spark, f"{work.folder}/checkpoint", every="1 second")
    batch_numbers = []
    output = to_handler(
        "numbers",
        inbox.stream,
        lambda batch_df, batch_id: batch_numbers.append(batch_id.number),
    )
    with default_settings(
        spark, {"spark.sql.streaming.numRecentProgressUpdates": "4"}
    ), ThreadPoolExecutor(1) as pool:
        future = pool.submit(runner.run, output)
        deadline = time.monotonic() + 120
        for batch_no in range(6):
            inbox.add(message(batch_no, 1, 0))
            while (
                len(batch_numbers) <= batch_no
                and not future.done()
                and time.monotonic() < deadline
            ):
                time.sleep(0.05)
        runner.stop()
        future.result()
    assert batch_numbers == list(range(6))
    assert sorted(collect_tuples(runner.progress.batches(), "batch_no", "input_rows"))[
        :5
    ] == [(n, 1) for n in range(5)]


def test_progress_row_is_backfilled_for_batch_committed_just_before_kill(work, inbox):
    killed_runner = work.runner()
    killed_runner.progress.record = lambda queries: None
    for runner, offset in ((killed_runner, 1), (work.runner(), 2), (work.runner(), 3)):
        run_micro_batches(
            inbox,
            partial(loads.append_readings, table=work.table("t"), runner=runner),
            [message(offset, 1, 0)],
        )
    assert sorted(
        collect_tuples(work.runner().progress.batches(), "batch_no", "input_rows")
    ) == [(0, None), (1, 1), (2, 1)]


def test_backlog_respects_offset_order_and_batch_limit_after_crash_and_new_messages(
    spark, work
):
    table = work.table("table")
    offsets_table = work.table("positions")

    def run_catch_up(*partition_offsets):
        rows = [
            (
                offset,
                partition,
                "t",
                timestamp_at(0),
                1,
                b"junk" if offset == 7 else b"{}",
            )
            for partition, offset in partition_offsets
        ]
        backlog.catch_up(
            make_df(spark, TRUCK_MESSAGES_SCHEMA, rows),
            table,
            offsets_table,
            work.runner(),
            batch_limit=2,
        )

    initial_offsets = [(0, 9), (0, 1), (1, 7), (0, 2), (1, 30)]
    fail_once(offsets_table, "append")
    with pytest.raises(StreamingQueryException, match="crash in"):
        run_catch_up(*initial_offsets)
    assert sorted(collect_tuples(table.read(), "log_offset")) == [(1,), (2,)]
    run_catch_up(*initial_offsets, (0, 10))
    run_catch_up(*initial_offsets, (0, 10))
    assert sorted(collect_tuples(backlog.report_catch_up(table, offsets_table))) == [
        (0, 4, 0, 1, 10, [2, 1, 1, 0]),
        (1, 2, 1, 7, 30, [2, 1, 0, 0]),
    ]


def test_stored_topic_backlog_is_consumed_in_five_bounded_batches(spark, data_root):
    rows = stream_backlog_catchup(spark, f"{data_root}/sf0.01").collect()
    stored_df = spark.read.parquet(f"{data_root}/sf0.01/truck_messages.parquet")
    assert {(row.log_partition,): row.messages for row in rows} == collect_multiset(
        stored_df, "log_partition"
    )
    assert all(row.waiting == sorted(row.waiting, reverse=True) for row in rows)
    total_lag = [
        stored_df.count(),
        *map(sum, zip(*(row.waiting for row in rows), strict=True)),
    ]
    assert len(total_lag) == 6 and total_lag[-1] == 0
    assert all(
        1 <= before - after <= rows[0].batch_limit
        for before, after in pairwise(total_lag)
    )


def test_stop_requested_before_query_start_prevents_processing(spark, work, inbox):
    runner = StreamRunner(spark, f"{work.folder}/checkpoint")
    runner.stop()
    run_micro_batches(
        inbox,
        partial(loads.append_readings, table=work.table("readings"), runner=runner),
        [message(1, 1, 0)],
    )
    assert not work.table("readings").exists()


def test_replay_delivers_every_row_once_and_in_order(spark, work):
    runner = work.runner()
    output_dir = f"{work.folder}/out"
    snapshots = []

    def run_job(stream_df):
        runner.run(to_files("copy", stream_df, output_dir))
        snapshots.append(
            sorted(n for (n,) in collect_tuples(spark.read.parquet(output_dir)))
        )

    replay(run_job, spark.range(90).repartition(4), order="id", slices=3)
    assert [len(ids) for ids in snapshots] == pytest.approx([30, 60, 90], abs=5)
    assert snapshots == [list(range(len(ids))) for ids in snapshots[:2]] + [
        list(range(90))
    ]
