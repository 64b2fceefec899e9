"""Test sharding against a reference implementation that recursively splits one bucket at a time."""

import random

import pytest
from pyspark.sql.functions import expr, xxhash64

from nightledger.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    with_clashing_columns,
)
from tests.support import assert_same_rows

LIMIT = 1000


def split(rows, shard=1):
    """Assign (id, hash, bytes) rows to shards and return (id, shard, depth, shard bytes) tuples."""
    depth = shard.bit_length() - 1
    total_bytes = sum(size for _, _, size in rows)
    if total_bytes <= LIMIT or len({id_hash for _, id_hash, _ in rows}) == 1:
        return [(id, shard, depth, total_bytes) for id, _, _ in rows]
    buckets = (
        [row for row in rows if row[1] >> (63 - depth) & 1 == bit] for bit in (0, 1)
    )
    return [
        row
        for bit, bucket in enumerate(buckets)
        for row in split(bucket, 2 * shard + bit)
    ]


@pytest.mark.parametrize("large", [False, True])
def test_only_oversized_buckets_are_split(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(1)
    rows = [(id, "é" * rng.randrange(40)) for id in range(600)]
    rows += [(600, "x" * 3_000_000), (601, "x" * LIMIT), (602, None), (603, "")]
    rows += [(604, "x" * 400), (None, "x" * 300)] * 3
    docs = documents(spark, rows)
    hashed_rows = docs.select(
        "doc_id", xxhash64("doc_id"), expr("coalesce(octet_length(text), 0)")
    ).collect()
    actual = assign_shards(docs, LIMIT).drop("text").collect()
    assert_same_rows(actual, split(hashed_rows))
    assert {row.doc_id for row in actual if row.shard_bytes > LIMIT} == {600, 604}


def test_corpus_growth_only_splits_existing_shards(spark):
    corpora = (
        documents(spark, dict.fromkeys(range(size), "x" * 50)) for size in (200, 260)
    )
    before, after = (
        dict(assign_shards(docs, LIMIT).select("doc_id", "shard").collect())
        for docs in corpora
    )
    assert all(
        f"{after[id]:b}".startswith(f"{shard:b}") for id, shard in before.items()
    )
    assert 0 < sum(after[id] == shard for id, shard in before.items()) < 200


def test_writes_one_file_per_shard_with_all_columns(spark, tmp_path):
    docs = with_clashing_columns(
        documents(spark, {id: f"{id:50}" for id in range(100)}), "shard"
    )
    rows = write_shards(docs, str(tmp_path / "shards"), LIMIT).collect()
    file_partitions = [path.parent.name for path in tmp_path.glob("shards/*/*.parquet")]
    assert (
        sorted(file_partitions) == sorted({f"shard={row.shard}" for row in rows})
        and len(file_partitions) >= 5
    )
    assert sorted((row.doc_id, int(row.text)) for row in rows) == [
        (id, id) for id in range(100)
    ]
    assert_clashing_columns_preserved(rows)


def test_empty_input_writes_no_shards(spark, tmp_path):
    assert write_shards(documents(spark, []), str(tmp_path / "shards")).isEmpty()
