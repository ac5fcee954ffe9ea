"""Tests that the corpus queries recover when executor loss removes part of every shuffle's output."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from haulmetry.llm.queries import QUERIES
from haulmetry.session import default_settings
from tests.llm.corpus import collect_multiset

# Force small tables to use the same plans as large ones: shuffle joins and multiple tasks per stage.
SHUFFLE_PLAN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


class ExecutorLossSimulator:
    """Force Spark to recompute part of a plan and combine it with the remaining shuffle output."""

    def __init__(self) -> None:
        self.lost_outputs = 0

    def strike(self, df: DataFrame) -> DataFrame:
        """Run all shuffles of ``df``, unregister every second map output, and return the unevaluated final stage."""
        spark = df.sparkSession
        context = spark.sparkContext._jsc.sc()
        tracker = context.env().mapOutputTracker()
        shuffle_server_id = context.env().blockManager().shuffleServerId()
        first_shuffle_id = context.newShuffleId()
        final_stage_rdd = df._jdf.queryExecution().toRdd()
        for shuffle_id in range(first_shuffle_id, context.newShuffleId()):
            num_outputs = tracker.getNumAvailableOutputs(shuffle_id)
            for map_index in range(0, num_outputs, 2):
                tracker.unregisterMapOutput(shuffle_id, map_index, shuffle_server_id)
            self.lost_outputs += num_outputs - tracker.getNumAvailableOutputs(
                shuffle_id
            )
        return DataFrame(
            spark._jsparkSession.internalCreateDataFrame(
                final_stage_rdd, df._jdf.schema(), False
            ),
            spark,
        )


def round_doubles(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.round(name, 5) for name, dtype in df.dtypes if dtype == "double"}
    )


def collect_all_rows(df: DataFrame) -> Counter:
    return collect_multiset(df, *df.columns)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_result_is_unchanged_when_every_shuffle_loses_half_its_map_outputs(
    spark, data_root, monkeypatch, query
):
    data_dir = f"{data_root}/sf0.001"
    simulator = ExecutorLossSimulator()
    expected = collect_all_rows(round_doubles(query(spark, data_dir)))

    monkeypatch.setattr(
        type(spark.range(0)),
        "write",
        property(lambda df: DataFrameWriter(simulator.strike(df))),
    )
    with default_settings(spark, SHUFFLE_PLAN_SETTINGS):
        assert (
            collect_all_rows(simulator.strike(round_doubles(query(spark, data_dir))))
            == expected
        )
    assert expected and simulator.lost_outputs > 0
