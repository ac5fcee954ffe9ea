"""Tests for the row packing, hot key salting and model broadcast helpers."""

from __future__ import annotations

import pickle
import subprocess
import sys
from types import SimpleNamespace

from pyspark import cloudpickle
from pyspark.sql.functions import bit_count, count, expr, lit

from haulmetry.llm.lanes import NUM_SALT_BUCKETS, salted_join, salt_bucket, salt_bitmask
from haulmetry.llm.rows import pack_documents, unpack, join_document_results
from haulmetry.llm.sharing import broadcast_model
from haulmetry.llm.vocabulary import Vocabulary
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENTS_SCHEMA,
    collect_multiset,
    make_documents,
    get_physical_plan,
    with_conflicting_columns,
)


def test_salted_join_spreads_hot_key_across_all_buckets_and_joins_each_row_once(spark):
    skewed_df = spark.range(9000).select(
        "id", expr("if(id % 3 = 0, -1, id)").alias("key"), salt_bucket("id")
    )
    counts_df = skewed_df.groupBy("key").agg(count("*").alias("rows"), salt_bitmask())
    joined_df = salted_join(skewed_df, counts_df, ["key"])
    assert collect_multiset(joined_df, "rows") == {(3000,): 3000, (1,): 6000}
    assert collect_multiset(
        counts_df.select(bit_count("lanes").alias("copies")), "copies"
    ) == {(NUM_SALT_BUCKETS,): 1, (1,): 6000}
    assert (
        max(collect_multiset(joined_df, "key", "lane").values())
        < 2 * 3000 / NUM_SALT_BUCKETS
    )


def test_packed_columns_round_trip_and_unused_columns_are_pruned(spark, tmp_path):
    with_conflicting_columns(make_documents(spark, [(1, "text")])).write.parquet(
        f"{tmp_path}/docs"
    )
    packed_df = pack_documents(spark.read.parquet(f"{tmp_path}/docs"))
    result_df = unpack(
        join_document_results(
            packed_df, packed_df.select("id", "version", lit(True).alias("kept"))
        ),
        "kept",
    )
    assert result_df.columns == [
        *DOCUMENTS_SCHEMA.names,
        *(name for name in CONFLICTING_COLUMN_NAMES if name != "KEPT"),
        "kept",
    ]
    assert collect_multiset(result_df, "doc_id", "id", "row", "`with.dot`", "kept") == {
        (1, "extra", "extra", "extra", True): 1
    }
    assert "source" not in get_physical_plan(result_df.select("lang", "kept"))


def test_broadcast_model_works_when_package_is_not_importable(spark, monkeypatch):
    def fake_broadcast(value):
        assert b"haulmetry" not in pickle.dumps(value)
        return SimpleNamespace(value=value)

    monkeypatch.setattr(spark.sparkContext, "broadcast", fake_broadcast)
    pickled_loader = cloudpickle.dumps(
        broadcast_model(spark, Vocabulary({b"a": 1}, frozenset()))
    )
    script = "import pickle, sys; sys.modules['haulmetry'] = None; print(pickle.load(sys.stdin.buffer)().tokens())"
    assert (
        subprocess.check_output(
            [sys.executable, "-c", script], input=pickled_loader
        ).strip()
        == b"[None, b'a']"
    )
