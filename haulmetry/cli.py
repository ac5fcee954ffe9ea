"""Run a telemetry job, or a named query over a dataset folder.

Tables are addressed by a folder or by jdbc:<url>#<table>; topics by kafka://<servers>/<topic> or
topic:<folder>. Inputs may also be plain Parquet files.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import signal
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import SparkSession

from haulmetry import schemas
from haulmetry.jobs import exports, history_upkeep, retention, truck_ingest, validation
from haulmetry.jobs.scoring import score_stored_readings, train_classifier
from haulmetry.ml.classifiers import TRAINERS
from haulmetry.ml.store import ModelStore
from haulmetry.plans.catalog import get_named_queries
from haulmetry.session import build_session
from haulmetry.sources.addresses import (
    AddressError,
    follow_files,
    open_backlog,
    open_existing_table,
    open_table,
    open_topic,
    read_messages,
    read_rows,
)
from haulmetry.sources.tables import FolderTable
from haulmetry.streaming import backlog, joins, loads, merges, phones, scoring, windows
from haulmetry.streaming.dashboard_chain import run_dashboard_chain
from haulmetry.streaming.monitoring import monitor_topic
from haulmetry.streaming.runner import DEFAULT_TRIGGER_INTERVAL, StreamRunner
from haulmetry.streaming.truck_etl import run_truck_etl


class ResourceOption(NamedTuple):
    """A CLI option for a source or sink, with the function that opens it."""

    help: str
    open: Callable[[SparkSession, str], object]
    required: bool = True


class Job(NamedTuple):
    """A CLI subcommand. Option names match the function's parameters; ``tuning`` defines the non-resource options."""

    function: Callable[..., object]
    addresses: Mapping[str, ResourceOption]
    tuning: Mapping[str, Mapping[str, object]] = {}

    @property
    def streams(self) -> bool:
        """Whether the job is run by a ``StreamRunner``."""
        return "runner" in inspect.signature(self.function).parameters


def _batch_source(label: str, schema: str) -> ResourceOption:
    return ResourceOption(
        f"table or Parquet files of {label}", partial(read_rows, schema=schema)
    )


def _stream_source(label: str, schema: str) -> ResourceOption:
    return ResourceOption(
        f"folder in which Parquet files of {label} arrive",
        partial(follow_files, schema=schema),
    )


def _messages(label: str, schema: str, key: str, streaming: bool) -> ResourceOption:
    return ResourceOption(
        f"{label} topic or its archive",
        partial(read_messages, schema=schema, key=key, streaming=streaming),
    )


def _table_sink(
    label: str, by_day: str | None = None, required: bool = True
) -> ResourceOption:
    return ResourceOption(
        f"table of {label}, created if absent",
        partial(open_table, by_day=by_day),
        required,
    )


def _folder(label: str) -> ResourceOption:
    return ResourceOption(f"folder {label}", lambda _spark, path: path)


TRUCK_STREAM = _messages(
    "truck", schemas.TRUCK_MESSAGES_SCHEMA, "truck_id", streaming=True
)
TRUCK_LOG = _messages(
    "truck", schemas.TRUCK_MESSAGES_SCHEMA, "truck_id", streaming=False
)
TRUCK_BACKLOG = ResourceOption(
    TRUCK_LOG.help,
    partial(open_backlog, schema=schemas.TRUCK_MESSAGES_SCHEMA, key="truck_id"),
)
PHONE_STREAM = _messages(
    "phone", schemas.PHONE_MESSAGES_SCHEMA, "device_id", streaming=True
)
HISTORY = _batch_source("stored readings", schemas.TRUCK_HISTORY_SCHEMA)
LIVE_HISTORY = ResourceOption(
    "table of stored readings, which is changed",
    partial(open_existing_table, day_of="reading_ts"),
)
STEPS = _batch_source("driving steps", schemas.TRIP_STEPS_SCHEMA)
UPDATES = _batch_source("corrections", schemas.READING_UPDATES_SCHEMA)
LABELLED = _batch_source("inspected readings", schemas.LABELLED_READINGS_SCHEMA)
TOPIC = ResourceOption("topic to publish to", open_topic)
MODELS = ResourceOption("folder of saved models", ModelStore)
OUTPUT_FOLDER = _folder("for the job's output files")
READINGS = _table_sink("decoded readings")
QUARANTINE = _table_sink("rows set aside")
REJECTED = _table_sink("corrections without truck or time")
SCORES = _table_sink("scores")
HOURLY = _table_sink("figures per truck and hour", by_day="hour_start")

_WRITERS_OPTION = {
    "writers": {
        "type": int,
        "help": "tasks, and so at least as many files, per CSV batch",
    }
}
_SALT_BUCKETS_OPTION = {
    "lanes": {
        "type": int,
        "help": "tasks that share one join key; fixed by the first run",
    }
}
_STREAM_TO_FOLDER_OPTIONS = {"messages": TRUCK_STREAM, "folder": OUTPUT_FOLDER}
_PRODUCER_OPTIONS = {
    "steps": STEPS,
    "topic": TOPIC,
    "history": _table_sink("stored readings"),
    "outbox": ResourceOption(
        "folder in which the job records what it has produced", FolderTable
    ),
}

JOBS = {
    "truck-etl": Job(
        run_truck_etl,
        {**_STREAM_TO_FOLDER_OPTIONS, "table": READINGS},
        _WRITERS_OPTION | _SALT_BUCKETS_OPTION,
    ),
    "truck-ingest": Job(truck_ingest.ingest_steps, _PRODUCER_OPTIONS),
    "phone-ingest": Job(
        phones.publish_dumps,
        {"dumps": _stream_source("dumps", schemas.SENSOR_DUMPS_SCHEMA), "topic": TOPIC},
    ),
    "classify": Job(
        scoring.classify_stream,
        {
            "labelled": LABELLED,
            "messages": TRUCK_STREAM,
            "scores": _table_sink("scores", required=False),
        },
    ),
    "dashboard-chain": Job(
        run_dashboard_chain, {**_PRODUCER_OPTIONS, "hourly": HOURLY}
    ),
    "track-hours": Job(
        merges.track_hours, {"messages": TRUCK_STREAM, "hourly": HOURLY}
    ),
    "track-status": Job(
        merges.track_status,
        {"messages": TRUCK_STREAM, "status": _table_sink("each truck's status")},
    ),
    "track-trips": Job(
        merges.track_trips,
        {
            "steps": _stream_source("steps", schemas.TRIP_STEPS_SCHEMA),
            "readings": _table_sink("totals after every step"),
            "totals": _table_sink("each truck's last totals"),
        },
    ),
    "apply-corrections": Job(
        merges.apply_corrections,
        {
            "updates": _stream_source("corrections", schemas.READING_UPDATES_SCHEMA),
            "stored": HISTORY,
            "history": _table_sink("corrected readings", by_day="reading_ts"),
            "rejected": REJECTED,
        },
    ),
    "append-readings": Job(
        loads.append_readings, {"messages": TRUCK_STREAM, "table": READINGS}
    ),
    "catch-up": Job(
        backlog.catch_up,
        {
            "topic": TRUCK_BACKLOG,
            "table": READINGS,
            "positions": _table_sink("read positions after each batch"),
        },
        {
            "batch_limit": {
                "type": int,
                "help": f"most messages per batch (default: {backlog.MESSAGES_PER_BATCH:,})",
            }
        },
    ),
    "drop-retries": Job(
        loads.drop_retries,
        {"messages": TRUCK_STREAM, "table": _table_sink("distinct readings")},
    ),
    "export-csv": Job(loads.export_csv, _STREAM_TO_FOLDER_OPTIONS, _WRITERS_OPTION),
    "load-phones": Job(
        loads.load_phone_messages,
        {
            "messages": PHONE_STREAM,
            "table": _table_sink("sensor values"),
            "quarantine": QUARANTINE,
        },
    ),
    "window-averages": Job(windows.average_windows, _STREAM_TO_FOLDER_OPTIONS),
    "live-trips": Job(windows.summarise_live_trips, _STREAM_TO_FOLDER_OPTIONS),
    "silence-alerts": Job(windows.alert_on_silence, _STREAM_TO_FOLDER_OPTIONS),
    "export-open": Job(
        windows.export_with_open_groups,
        {
            "folder": _folder("of the window job's output files"),
            "checkpoint": ResourceOption(
                "the window job's checkpoint folder", StreamRunner
            ),
            "table": _table_sink("finished and open groups"),
        },
        {"job": {"choices": list(windows.OUTPUT_READERS), "required": True}},
    ),
    "speeding-pairs": Job(
        joins.pair_speeding, _STREAM_TO_FOLDER_OPTIONS, _SALT_BUCKETS_OPTION
    ),
    "jolt-pairs": Job(
        joins.pair_jolts,
        {**_STREAM_TO_FOLDER_OPTIONS, "phone_messages": PHONE_STREAM},
        _SALT_BUCKETS_OPTION,
    ),
    "baseline-alerts": Job(
        joins.alert_above_baseline,
        {
            "messages": TRUCK_STREAM,
            "history": HISTORY,
            "baselines": _table_sink("baselines"),
            "alerts": _table_sink("alerts"),
        },
    ),
    "monitor": Job(monitor_topic, _STREAM_TO_FOLDER_OPTIONS),
    "refit-and-score": Job(
        scoring.refit_and_score,
        {
            "messages": TRUCK_STREAM,
            "labelled": _stream_source(
                "inspected readings", schemas.LABELLED_READINGS_SCHEMA
            ),
            "examples": _table_sink("all examples so far"),
            "models": MODELS,
            "scores": SCORES,
        },
    ),
    "train": Job(
        train_classifier,
        {"labelled": LABELLED, "models": MODELS},
        {"kind": {"choices": list(TRAINERS)}},
    ),
    "score": Job(
        score_stored_readings, {"history": HISTORY, "models": MODELS, "scores": SCORES}
    ),
    "validate": Job(
        validation.split_messages,
        {
            "messages": TRUCK_LOG,
            "clean": _table_sink("sound readings"),
            "quarantine": QUARANTINE,
        },
    ),
    "load-orientation": Job(
        validation.load_orientation,
        {
            "upload": _batch_source(
                "orientation samples", schemas.ORIENTATION_LOG_SCHEMA
            ),
            "samples": _table_sink("sound samples"),
            "quarantine": QUARANTINE,
        },
    ),
    "upsert-history": Job(
        history_upkeep.upsert_history,
        {
            "history": HISTORY,
            "updates": UPDATES,
            "merged": _table_sink("corrected readings"),
            "rejected": REJECTED,
        },
    ),
    "backfill-history": Job(
        history_upkeep.backfill_history,
        {"messages": TRUCK_LOG, "history": _table_sink("stored readings")},
    ),
    "republish-history": Job(
        history_upkeep.republish_history, {"history": HISTORY, "topic": TOPIC}
    ),
    "refresh-hours": Job(
        history_upkeep.refresh_hours,
        {"history": LIVE_HISTORY, "updates": UPDATES, "hourly": HOURLY},
    ),
    "archive-history": Job(
        retention.archive_old_readings,
        {
            "live": LIVE_HISTORY,
            "archive": _table_sink("archived readings", by_day="reading_ts"),
        },
        {
            "cutoff": {
                "type": datetime.fromisoformat,
                "required": True,
                "help": "ISO date or time, UTC by default",
            }
        },
    ),
    "export-snapshot": Job(
        exports.export_snapshot, {"history": HISTORY, "folder": OUTPUT_FOLDER}
    ),
    "compact-csv": Job(
        exports.compact_csv,
        {"source": _folder("of small CSV files"), "target": OUTPUT_FOLDER},
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, plus ``query``, ``queries`` and ``progress``."""
    parser = argparse.ArgumentParser(prog="haulmetry", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(
            name,
            help=_get_summary(job.function),
            description=_get_description(job.function),
        )
        for option, resource in job.addresses.items():
            job_parser.add_argument(
                f"--{option.replace('_', '-')}",
                required=resource.required,
                help=resource.help,
            )
        for option, settings in job.tuning.items():
            job_parser.add_argument(
                f"--{option.replace('_', '-')}", default=argparse.SUPPRESS, **settings
            )
        if job.streams:
            job_parser.add_argument(
                "--checkpoint",
                required=True,
                help="shared folder from which the job resumes",
            )
            trigger_group = job_parser.add_mutually_exclusive_group()
            trigger_group.add_argument(
                "--every",
                default=DEFAULT_TRIGGER_INTERVAL,
                help="time between batches (default: %(default)s)",
            )
            trigger_group.add_argument(
                "--once", action="store_true", help="work off the backlog and exit"
            )

    query_parser = subparsers.add_parser(
        "query", help="Run a named query over a dataset folder."
    )
    query_parser.add_argument(
        "name",
        choices=list(get_named_queries()),
        metavar="name",
        help="see the command 'queries'",
    )
    query_parser.add_argument(
        "--data-dir", required=True, help="folder with one <table>.parquet per table"
    )
    query_parser.add_argument(
        "--output",
        help="table whose content the result replaces; without it the first rows are shown",
    )
    subparsers.add_parser("queries", help="List the named queries.")
    progress_parser = subparsers.add_parser(
        "progress", help="Show what each stream of a job has processed."
    )
    progress_parser.add_argument(
        "--checkpoint", required=True, help="the job's checkpoint folder"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in ``argv``, which defaults to the command-line arguments."""
    parser = build_parser()
    options = parser.parse_args(argv)
    if options.command == "queries":
        for name, query in get_named_queries().items():
            print(f"{name:32}{_get_summary(query)}")
        return

    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("haulmetry").setLevel(logging.INFO)
    spark = build_session(f"haulmetry {options.command}")
    try:
        if options.command == "query":
            _run_query(spark, options)
        elif options.command == "progress":
            StreamRunner(spark, options.checkpoint).progress.totals().show(
                truncate=False
            )
        else:
            _run_job(spark, JOBS[options.command], options)
    except (AddressError, FileNotFoundError, schemas.SchemaMismatchError) as error:
        parser.error(str(error))


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    result = get_named_queries()[options.name](spark, options.data_dir)
    if options.output:
        open_table(spark, options.output).replace(result)
    else:
        result.show(truncate=False)


def _run_job(spark: SparkSession, job: Job, options: argparse.Namespace) -> None:
    cli_args = vars(options)
    kwargs = {
        name: resource.open(spark, cli_args[name])
        for name, resource in job.addresses.items()
        if cli_args[name]
    }
    kwargs |= {name: cli_args[name] for name in job.tuning if name in cli_args}
    if "spark" in inspect.signature(job.function).parameters:
        kwargs["spark"] = spark
    if not job.streams:
        job.function(**kwargs)
        return
    runner = StreamRunner(
        spark, options.checkpoint, None if options.once else options.every
    )
    previous_handler = signal.signal(signal.SIGTERM, lambda *_: runner.stop())
    try:
        job.function(**kwargs, runner=runner)
    finally:
        signal.signal(signal.SIGTERM, previous_handler)


def _get_description(function: Callable[..., object]) -> str:
    return inspect.getdoc(function).replace("``", "")


def _get_summary(function: Callable[..., object]) -> str:
    return _get_description(function).splitlines()[0]
