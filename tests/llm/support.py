"""Helpers for building small corpora. All texts in these tests are synthetic."""

import random

from nightledger.operators.frames import create_small_df

# Column names that the operators use internally, plus two that require quoting.
CLASHING_NAMES = (
    *(
        "id",
        "a",
        "b",
        "row",
        "count",
        "hash",
        "bytes",
        "slot",
        "bucket",
        "cell",
        "values",
        "tokens",
        "draw",
        "seed",
    ),
    *(
        "group",
        "part",
        "digest",
        "payload",
        "features",
        "label",
        "vote",
        "prediction",
        "with.dot",
        "with blank",
    ),
)


def random_text(seed, num_words):
    """Generate random words, varied enough that independently generated texts share no word 5-gram."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("bcdfglmnprst", k=3)) + rng.choice("aeiou")
        for _ in range(num_words)
    )


def documents(spark, texts):
    """Create a DataFrame of `doc_id` and `text` from a dict or an iterable of pairs."""
    return create_small_df(
        spark,
        texts.items() if isinstance(texts, dict) else texts,
        "doc_id bigint, text string",
    )


def with_clashing_columns(df, *extra_names):
    return df.selectExpr(
        "*", *(f"'{name}' as `{name}`" for name in (*CLASHING_NAMES, *extra_names))
    )


def assert_clashing_columns_preserved(rows):
    assert rows and all(row[name] == name for row in rows for name in CLASHING_NAMES)


def brute_force_components(ids, edges):
    """Map each id to the smallest id in its connected component, by brute force."""
    component_ids = {id: id for id in ids}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
