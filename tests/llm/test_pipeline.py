"""Per-stage and end-to-end tests for the corpus pipeline."""

from __future__ import annotations

import hashlib

import pytest

import corpus_pipeline
from haulmetry.sources.files import SharedPath
from haulmetry.sources.scratch import materialize, get_checkpoint_root
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    collect_multiset,
    make_documents,
    make_edge_case_rows,
    generate_lines,
    generate_text,
    table,
    with_conflicting_columns,
)

FOOTER = "Subscribe to our newsletter"
BENCHMARK_ITEM = generate_text(77, 20)


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    table(spark, BENCHMARK_SCHEMA, [(1, BENCHMARK_ITEM), (None, None)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_removes_only_expected_content(spark, data_dir):
    clean_texts = {n: "\n".join(generate_lines(100 + n, 30)) for n in range(8)}
    dirty_rows = [
        (20, "buy now " * 60),
        (21, clean_texts[0]),
        (22, f"{generate_text(22, 60)}\n" + "\n".join(generate_lines(101, 3))),
        (23, clean_texts[2].replace("\n", " ").upper()),
        (24, f"{generate_text(24, 60)} {BENCHMARK_ITEM}"),
    ]
    rows = (
        [(n, f"{text}\n{FOOTER}") for n, text in clean_texts.items()]
        + dirty_rows
        + make_edge_case_rows()
    )
    docs_df = with_conflicting_columns(make_documents(spark, rows))
    dropped_by_stage, input_ids = {}, collect_multiset(docs_df, "doc_id")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, data_dir))
        assert (
            output_df.toArrow().schema.types == DOCUMENTS_SCHEMA.types
            and output_df.columns == DOCUMENTS_SCHEMA.names
        )
        output_ids = collect_multiset(output_df, "doc_id")
        dropped_by_stage[name], input_ids, docs_df = (
            {doc_id for (doc_id,) in input_ids - output_ids},
            output_ids,
            with_conflicting_columns(output_df),
        )

    assert dropped_by_stage == {
        "quality_rules": {20, *range(900, 908), None},
        "line_dedup": {21, 912, None, (1 << 63) - 2},
        "near_dedup": {23, 911},
        "decontamination": {24},
    }
    actual = {
        row.doc_id: (row.text, row.n_chars)
        for row in output_df.filter("doc_id BETWEEN 0 AND 99").collect()
    }
    assert actual == {
        n: (text, len(text))
        for n, text in {**clean_texts, 22: generate_text(22, 60)}.items()
    }
    assert (
        collect_multiset(
            corpus_pipeline.tokenization(spark, docs_df, data_dir), "doc_id"
        )
        == input_ids
    )


@pytest.mark.parametrize(
    "texts",
    [[], [None], [generate_text(1, 60), generate_text(1, 60), generate_text(2, 60)]],
    ids=len,
)
def test_run_keeps_only_tokenized_output_that_decodes_to_retained_texts(
    spark, data_dir, texts
):
    checkpoint_root = SharedPath(spark, get_checkpoint_root(spark))
    existing_dirs = set(checkpoint_root.names())
    make_documents(spark, enumerate(texts)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    expected = {
        (hashlib.sha256(text.encode()).hexdigest(),): 1 for text in texts if text
    }
    assert (
        collect_multiset(corpus_pipeline.run(spark, data_dir), "decoded_sha256")
        == expected
    )

    (run_dir,) = set(checkpoint_root.names()) - existing_dirs
    assert [name.partition("-")[0] for name in (checkpoint_root / run_dir).names()] == [
        "tokenization"
    ]
    assert spark.read.parquet(f"{data_dir}/documents.parquet").count() == len(texts)
