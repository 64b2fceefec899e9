"""Test the queries on the sample tables, both against their reference SQL and as pipeline stages."""

from functools import cache
from itertools import pairwise

import duckdb
import pandas as pd
import pytest

import corpus_pipeline
from nightledger.llm import expected_sql, queries
from nightledger.llm.sharding import SHARD_COLUMNS
from nightledger.llm.tables import SCHEMAS
from nightledger.operators.frames import create_small_df
from tests.llm.support import (
    assert_clashing_columns_preserved,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows


def run_sql(data_dir, sql, **table_overrides):
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.register(
                table,
                table_overrides.get(
                    table, conn.read_parquet(f"{data_dir}/{table}.parquet")
                ),
            )
        result = conn.sql(sql)
        return result.columns, result.fetchall()


@pytest.mark.parametrize(
    "name", ["near_duplicate_documents", "near_duplicate_embeddings", "archived_pages"]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    result_df = getattr(queries, name)(spark, sample_dir)
    columns, rows = run_sql(sample_dir, getattr(expected_sql, name.upper()))
    assert result_df.columns == columns
    assert_same_rows(result_df.collect(), rows)


def find_contaminated_doc_ids(docs, data_dir):
    benchmark_items = [
        " ".join(text.split())
        for text in pd.read_parquet(f"{data_dir}/benchmark.parquet").text
    ]
    texts = docs.text.str.split().str.join(" ")
    return {
        id
        for id, text in zip(docs.doc_id, texts, strict=True)
        if any(item in text for item in benchmark_items)
    }


def test_flags_every_document_containing_benchmark_text(spark, sample_dir):
    docs = pd.read_parquet(f"{sample_dir}/documents.parquet")
    result = queries.benchmark_contamination(spark, sample_dir)
    result = result.toArrow().to_pandas()
    expected_ids = find_contaminated_doc_ids(docs, sample_dir)
    assert sorted(result.doc_id) == sorted(docs.doc_id)
    assert (
        expected_ids
        and expected_ids <= set(result.doc_id[result.contaminated])
        and result.contaminated.mean() < 0.04
    )


def test_each_pipeline_stage_transforms_previous_stage_output(
    spark, sample_dir, monkeypatch
):
    stage_dfs = []
    write = corpus_pipeline.written_step
    monkeypatch.setattr(
        corpus_pipeline,
        "written_step",
        lambda *args: stage_dfs.append(write(*args)) or stage_dfs[-1],
    )
    assert corpus_pipeline.run(spark, sample_dir) is stage_dfs[-1]
    docs = pd.read_parquet(f"{sample_dir}/documents.parquet")
    non_toxic, deduped, decontaminated, mixed, sharded = (
        df.toArrow().to_pandas() for df in stage_dfs
    )

    for before, after in pairwise([docs, non_toxic, deduped, decontaminated, mixed]):
        assert list(after.columns) == list(docs.columns) and len(
            after.merge(before)
        ) == len(after) < len(before)
    labels = pd.read_parquet(f"{sample_dir}/labels.parquet")
    retention_by_label = (
        labels.doc_id.isin(non_toxic.doc_id).groupby(labels.toxic).mean()
    )
    assert retention_by_label[0] > 0.97 and retention_by_label[1] < 0.2
    _, groups = run_sql(
        sample_dir, expected_sql.NEAR_DUPLICATE_DOCUMENTS, documents=non_toxic
    )
    assert set(deduped.doc_id) == {component for _, _, component, _ in groups}
    assert not find_contaminated_doc_ids(decontaminated, sample_dir) and len(
        decontaminated
    ) > 0.95 * len(deduped)
    assert mixed.n_chars.sum() / decontaminated.n_chars.sum() == pytest.approx(
        queries.MIX_KEEP_SHARE, abs=0.08
    )
    assert list(sharded.columns) == [*docs.columns, *SHARD_COLUMNS] and len(
        sharded.merge(mixed)
    ) == len(mixed)


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, data_root, monkeypatch, name, stage
):
    monkeypatch.setattr(
        corpus_pipeline, "toxicity_model", cache(corpus_pipeline.toxicity_model)
    )
    rows = [
        (1, None, None, None, None),
        (2, "", "en", None, 0),
        *[(3, "twice", None, "a", 5)] * 2,
    ]
    rows += [
        (4, random_text(4, 100_000), "en", "a", None),
        (None, "no id", "en", "a", 5),
    ]
    docs = with_clashing_columns(
        create_small_df(spark, rows, SCHEMAS["documents"]),
        "score",
        "kept",
        "topic",
        "sampled",
    )
    result_df, empty_df = (
        stage(spark, input_df, str(data_root / "sf0.001"))
        for input_df in (docs, docs.limit(0))
    )
    assert (
        result_df.columns
        == empty_df.columns
        == docs.columns + list(SHARD_COLUMNS) * (name == "sharding")
        and empty_df.isEmpty()
    )

    actual = result_df.collect()
    assert_clashing_columns_preserved(actual)
    sampled_ids = {row.doc_id for row in actual}
    assert_same_rows(
        [row[:5] for row in actual],
        [row for row in rows if name != "mixing" or row[0] in sampled_ids],
    )
