"""Test MinHash near-duplicate detection against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from nightledger.llm import minhash
from nightledger.llm.minhash import (
    MinHash,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from nightledger.llm.tiles import matrix
from tests.llm.support import (
    assert_clashing_columns_preserved,
    documents,
    brute_force_components,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows


def shingle_set(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_duplicate_groups(texts):
    shingles = {id: shingle_set(text) for id, text in texts.items()}
    pairs = combinations(shingles, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 0
        < 100 * len(shingles[a] & shingles[b])
        >= 75 * len(shingles[a] | shingles[b])
    ]
    return [
        (id, len(shingles[id]), min_id, id == min_id)
        for id, min_id in brute_force_components(shingles, edges).items()
    ]


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def make_edge_case_texts():
    long_text = random_text(1, 200_000)
    passage = random_text(2, 60)
    words = random_text(3, 400).split()
    texts = [
        None,
        None,
        "",
        " \t\n",
        "one",
        "ONE\x0b",
        "É",
        "é",
        "a b",
        "a b",
        "a\0",
        "a",
        "a b c d",
        "a b c d e",
    ]
    texts += ["x " * 5, "x " * 500, long_text, apply_random_edits(long_text, 0, 300)]
    # Sharing 9 of 12 shingles is exactly at the 0.75 Jaccard threshold; sharing 8 is below it.
    texts += [
        random_text(4, 16),
        random_text(4, 13),
        random_text(5, 16),
        random_text(5, 12),
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 12)]
    texts += [
        apply_random_edits(random_text(6, 100), seed, 1 + seed % 4)
        for seed in range(60)
    ]
    texts += [f"{passage} {random_text(seed, seed % 30)}" for seed in range(100, 160)]
    return dict(
        zip(random.Random(7).sample(range(-500, 500), len(texts)), texts, strict=True)
    )


def test_duplicate_groups_match_brute_force(spark):
    texts = make_edge_case_texts()
    assert_same_rows(
        find_near_duplicate_groups(documents(spark, texts)).collect(),
        brute_force_duplicate_groups(texts),
    )


def test_small_tiles_and_large_data_paths_match_brute_force(spark, as_if_large):
    texts = {
        id: text
        for id, text in make_edge_case_texts().items()
        if len(text or "") < 10_000
    }
    groups_df = find_near_duplicate_groups(
        documents(spark, texts), MinHash(block_rows=7)
    )
    assert_same_rows(groups_df.collect(), brute_force_duplicate_groups(texts))


def test_candidate_pair_count_is_linear_in_group_size(spark, monkeypatch):
    pair_dfs = []
    confirm = minhash._confirmed
    compare = minhash.compare_in_tiles
    monkeypatch.setattr(
        minhash,
        "_confirmed",
        lambda *args: pair_dfs.append(args[0].distinct()) or confirm(*args),
    )
    monkeypatch.setattr(
        minhash,
        "compare_in_tiles",
        lambda *args: pair_dfs.append(compare(*args)) or pair_dfs[-1],
    )
    # Copies with two edits match the original. Those with four resemble all the others but rarely reach the threshold.
    original = random_text(8, 100)
    texts = dict(
        enumerate(
            [
                apply_random_edits(original, seed, 2 + 2 * (seed % 2))
                for seed in range(600)
            ]
            + [original] * 200
        )
    )
    assert_same_rows(
        find_near_duplicate_groups(documents(spark, texts)).collect(),
        brute_force_duplicate_groups(texts),
    )
    assert sum(df.count() for df in pair_dfs) < MinHash.bands * len(set(texts.values()))


def test_sketches_estimate_high_similarity_and_retain_pairs_at_threshold():
    hasher = MinHash()

    def hamming_distances(num_words):
        sketches = (
            hasher.signatures([random_text(seed, n) for seed in range(300)]).field(
                "sketch"
            )
            for n in (204, num_words)
        )
        return np.bitwise_count(
            np.bitwise_xor(*map(matrix, sketches)).view(np.uint64)
        ).sum(axis=1)

    estimates = 1 + 512 / (4 * 250) * np.log(1 - hamming_distances(194) / 256)
    assert estimates.mean() == pytest.approx(0.95, abs=0.005) and estimates.std() < 0.02
    assert (
        hamming_distances(154).max()
        <= hasher.most_differing_bits
        < hamming_distances(64).min()
    )


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    text = random_text(9, 30)
    docs = documents(
        spark, [(1, text), (1, text), (2, text), (2, text), (None, text), (3, None)]
    )
    deduped = drop_near_duplicates(
        with_clashing_columns(docs, "kept", "component_id")
    ).collect()
    assert_same_rows(
        [(row.doc_id, row.kept) for row in deduped],
        [(1, "kept"), (1, "kept"), (None, "kept"), (3, "kept")],
    )
    assert_clashing_columns_preserved(deduped)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
