"""Test greedy string tiling against the naive cubic algorithm on all pairs. The benchmark items are synthetic."""

import random
import re
from itertools import product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from nightledger.llm.decontamination import (
    TilingMatcher,
    find_benchmark_overlaps,
    decontaminate,
)
from nightledger.llm.string_tiling import find_greedy_tiles
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows

SEQUENCES = st.lists(st.integers(0, 2), max_size=30)


def reference_greedy_tiles(pattern, text, min_length):
    pattern, text, tiles = list(pattern), list(text), []

    def match_length(p, t):
        length = 0
        while (
            p + length < len(pattern)
            and t + length < len(text)
            and pattern[p + length] == text[t + length]
        ):
            length += 1
        return length

    while True:
        matches = (
            (p, t, match_length(p, t))
            for p, t in product(range(len(pattern)), range(len(text)))
        )
        p, t, length = max(matches, key=lambda match: match[2], default=(0, 0, 0))
        if length < min_length:
            return tiles
        tiles.append((p, t, length))
        pattern[p : p + length], text[t : t + length] = [
            "marked in pattern"
        ] * length, ["marked in text"] * length


def benchmark(spark, texts):
    return documents(spark, texts).toDF("item_id", "text")


@given(SEQUENCES, SEQUENCES, st.integers(1, 4))
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
def test_tiles_match_reference_implementation(pattern, text, min_length):
    actual = find_greedy_tiles(
        np.array(pattern, np.uint64), np.array(text, np.uint64), min_length
    )
    assert actual == reference_greedy_tiles(pattern, text, min_length)


def test_finds_all_pairs_when_most_seeds_are_frequent(spark, as_if_large):
    rng = random.Random(1)
    items, docs = (
        [rng.choices("aaaaaaaaabbbbbccde", k=rng.randrange(n)) for _ in range(50)]
        for n in (16, 40)
    )
    covered = {
        (d, i): sum(t[2] for t in reference_greedy_tiles(items[i], docs[d], 3))
        for d, i in product(range(50), repeat=2)
    }
    expected = [
        (d, i, n / len(items[i]))
        for (d, i), n in covered.items()
        if 0 < 100 * n >= 70 * len(items[i])
    ]
    input_dfs = (
        make_df(spark, enumerate(map(" ".join, texts)))
        for make_df, texts in ((documents, docs), (benchmark, items))
    )
    assert_same_rows(
        find_benchmark_overlaps(*input_dfs, TilingMatcher(3, 70))
        .drop("tiles")
        .collect(),
        expected,
    )
    assert 50 < len(expected) < 1500


def test_finds_reordered_and_reformatted_passages_with_correct_offsets(spark):
    first, second, third = sentences = [random_text(seed, 10) for seed in range(3)]
    texts = {
        "whole": f"😀 {random_text(10, 50)} {first} {second} {third}",
        "reordered": f"{third}. {random_text(11, 9)} {first}; {random_text(12, 9)} {second}",
        "restyled": " | ".join(
            f"“{word.upper()}”!!" for word in " ".join(sentences).split()
        ),
        "at the end of a long text": f"{random_text(13, 400_000)} {first} {second} {third}",
        "half": f"{first} and {random_text(1, 5)}",
        "under half": f"{first} and {random_text(1, 4)}",
        "one part again and again": f"{first} and " * 5,
        "beginning": first,
        "continued in the next text": second,
    }
    overlaps = find_benchmark_overlaps(
        documents(spark, enumerate(texts.values())),
        benchmark(spark, {7: ". ".join(sentences)}),
    )
    overlaps = {list(texts)[row.doc_id]: row for row in overlaps.collect()}
    assert {name: row.coverage for name, row in overlaps.items()} == dict.fromkeys(
        list(texts)[:4], 1
    ) | {"half": 0.5}
    assert [
        texts["reordered"][tile.start : tile.end]
        for tile in overlaps["reordered"].tiles
    ] == [third, first, second]
    assert overlaps["whole"].tiles == [
        (*re.search(f"{first}.*", texts["whole"]).span(), 0, 30)
    ]


def test_handles_nulls_short_items_duplicates_and_extra_columns(spark):
    item = random_text(1, 20)
    docs_df = documents(
        spark,
        [
            (1, item),
            (1, item),
            (2, None),
            (3, ""),
            *[(4, "too short")] * 2,
            (None, item),
        ],
    )
    items_df = benchmark(
        spark, [(None, item), (None, item), (2, None), (3, ""), (4, "too short")]
    )
    retained_rows = decontaminate(
        *(with_clashing_columns(df, "coverage") for df in (docs_df, items_df))
    ).collect()
    assert_same_rows([row[:1] for row in retained_rows], zip([2, 3, 4, 4, None]))
    assert_clashing_columns_preserved(retained_rows)


def test_returns_no_pairs_when_either_input_is_empty(spark):
    texts = {1: random_text(1, 20)}
    assert find_benchmark_overlaps(
        documents(spark, []), benchmark(spark, texts)
    ).isEmpty()
    assert find_benchmark_overlaps(
        documents(spark, texts), benchmark(spark, [])
    ).isEmpty()
