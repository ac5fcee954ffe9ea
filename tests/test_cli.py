"""Tests for the command-line interface."""

from __future__ import annotations

import inspect

import pytest

from haulmetry import cli
from haulmetry.sources.addresses import open_table


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda command: cli.main(command.split())


@pytest.mark.parametrize("name", cli.JOBS)
def test_job_options_match_function_signature(name):
    job = cli.JOBS[name]
    signature = inspect.signature(job.function)
    injected_params = {"spark", "runner"}.intersection(signature.parameters)
    signature.bind(**dict.fromkeys([*job.addresses, *job.tuning, *injected_params]))


def test_lists_queries_with_descriptions(run, capsys):
    run("queries")
    assert (
        "speeding_readings               The stored readings above the speed limit."
        in capsys.readouterr().out
    )


def test_consumer_reads_producer_output_from_topic(
    spark, run, data_root, database_url, tmp_path, capsys
):
    topic_address, history_address = (
        f"topic:{tmp_path}/topic",
        f"{database_url}#cli_history#reading_id",
    )
    steps_path = f"{data_root}/sf0.001/trip_steps.parquet"
    run(
        f"truck-ingest --steps {steps_path} --topic {topic_address} --history {history_address} --outbox {tmp_path}/outbox"
    )
    run(
        f"append-readings --messages {topic_address} --table {tmp_path}/table --checkpoint {tmp_path}/checkpoint --once"
    )
    run(f"progress --checkpoint {tmp_path}/checkpoint")

    history_count = open_table(spark, history_address).read().count()
    assert open_table(spark, f"{tmp_path}/table").read().count() == history_count > 0
    assert f"|readings   |{history_count} " in capsys.readouterr().out


def test_scoring_requires_trained_model(spark, run, data_root, tmp_path, capsys):
    data_dir = f"{data_root}/sf0.001"
    models_dir = tmp_path / "models"
    score_command = f"score --history {data_dir}/truck_history.parquet --models {models_dir} --scores {tmp_path}/scores"
    with pytest.raises(SystemExit):
        run(score_command)
    assert "no model in" in capsys.readouterr().err
    run(
        f"train --labelled {data_dir}/labelled_readings.parquet --models {models_dir} --kind forest"
    )
    run(score_command)
    assert (
        not open_table(spark, f"{tmp_path}/scores")
        .read()
        .filter("prediction = 1")
        .isEmpty()
    )


def test_query_overwrites_output_table(spark, run, data_root, tmp_path):
    for _ in range(2):
        run(
            f"query fleet_latest_reading --data-dir {data_root}/sf0.001 --output {tmp_path}"
        )
    assert open_table(spark, str(tmp_path)).read().count() == 1


@pytest.mark.parametrize(
    ("source", "complaint"),
    [("trip_steps", "dump string"), ("absent", "there is nothing at")],
)
def test_schema_mismatch_or_missing_input_is_a_usage_error(
    run, data_root, tmp_path, capsys, source, complaint
):
    output_args = f"--topic topic:{tmp_path}/topic --checkpoint {tmp_path}/checkpoint"
    with pytest.raises(SystemExit):
        run(
            f"phone-ingest --dumps {data_root}/sf0.001/{source}.parquet {output_args} --once"
        )
    assert complaint in capsys.readouterr().err


def test_processes_backlog_and_archives_old_readings(spark, run, data_root, tmp_path):
    messages_path = f"{data_root}/sf0.001/truck_messages.parquet"
    output_args = f"--table {tmp_path}/table --positions {tmp_path}/positions --checkpoint {tmp_path}/checkpoint"
    run(f"catch-up --topic {messages_path} {output_args} --batch-limit 100000")
    assert (
        open_table(spark, f"{tmp_path}/table").read().count()
        == spark.read.parquet(messages_path).count()
    )

    run(f"backfill-history --messages {messages_path} --history {tmp_path}/live")
    backfilled_count = open_table(spark, f"{tmp_path}/live").read().count()
    run(
        f"archive-history --live {tmp_path}/live --archive {tmp_path}/archive --cutoff 2024-02-26"
    )
    counts = [
        open_table(spark, f"{tmp_path}/{name}").read().count()
        for name in ("live", "archive")
    ]
    assert sum(counts) == backfilled_count and all(counts)
