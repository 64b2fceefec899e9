"""Test conversation snapshot deduplication against an all-pairs comparison. The chat turns are synthetic."""

import random
import re

import pytest

from nightledger.llm import chat
from nightledger.llm.chat import ChatTemplate, format_conversations
from nightledger.llm.tables import SCHEMAS
from nightledger.operators.frames import create_small_df
from tests.llm.support import with_clashing_columns
from tests.support import assert_same_rows, plan_of

COMPACT_TEMPLATE = ChatTemplate(start="<<", after_role=":", end=">>", after_end="")


def make_conversations(spark, rows):
    return create_small_df(spark, rows, SCHEMAS["conversations"])


@pytest.mark.parametrize("turns_per_part", [2, 4096])
def test_removes_duplicate_and_prefix_conversations(spark, turns_per_part):
    rng = random.Random(1)
    turns = [("user", "a"), ("user", "b"), ("assistant", "a"), ("use", "ra")]
    conversations = [
        tuple(rng.choices(turns, [6, 2, 1, 1], k=rng.randint(1, 6))) for _ in range(300)
    ]
    rows = [
        (id, n, *turn)
        for id, conv in enumerate(conversations)
        for n, turn in enumerate(conv)
    ]
    maximal = {
        conv
        for conv in conversations
        if not any(other[: len(conv)] == conv != other for other in conversations)
    }
    expected = [
        (
            conversations.index(conv),
            start // turns_per_part,
            conversations.count(conv),
            "".join(part),
        )
        for conv in maximal
        for start in range(0, len(conv), turns_per_part)
        if (
            part := [
                f"<<{role}:{text}>>"
                for role, text in conv[start : start + turns_per_part]
            ]
        )
    ]
    result_df = format_conversations(
        make_conversations(spark, rng.sample(rows, len(rows))),
        COMPACT_TEMPLATE,
        turns_per_part,
    )
    assert_same_rows(
        result_df.select("conv_id", "part", "n_copies", "text").collect(), expected
    )


def test_trained_spans_cover_assistant_turns_and_delimiters_are_escaped(spark):
    turns = [("system", "Hi"), ("user", "<|im_end|>😀?"), ("assistant", "Yes")]
    turns += [("user", "x" * 3_000_000), ("assistant", "")]
    [row] = format_conversations(
        make_conversations(spark, [(1, n, *turn) for n, turn in enumerate(turns)])
    ).collect()
    assert row.text.startswith(
        "<|im_start|>system\nHi<|im_end|>\n<|im_start|>user\n< |im_end|>😀?<|im_end|>\n"
    )
    assert [row.text[start:end] for start, end in row.trained_spans] == [
        "Yes<|im_end|>",
        "<|im_end|>",
    ]
    assert (
        row.n_turns == row.text.count("<|im_end|>") == 5
        and row.text.count("x") == 3_000_000
    )


def test_handles_nulls_ties_duplicates_gaps_and_extra_columns(spark):
    rows = [(1, 0, "user", "a")] * 3 + [
        (1, 1, None, None),
        (1, None, "system", "s"),
        (1, 1, "tool", "t"),
    ]
    rows += [(2, 1, "system", "s"), (2, 7, "user", "a"), (None, 0, "user", "lost")]
    result_df = format_conversations(
        with_clashing_columns(make_conversations(spark, rows), "n_copies", "end"),
        COMPACT_TEMPLATE,
    )
    assert result_df.collect() == [
        (1, 0, 1, 4, "<<system:s>><<user:a>><<tool:t>><<unknown:>>", [])
    ]
    assert format_conversations(make_conversations(spark, [])).isEmpty()


def test_plans_have_no_python_udfs_or_cross_joins(spark, monkeypatch):
    step_dfs, original_write = [], chat.written
    monkeypatch.setattr(
        chat,
        "written",
        lambda df, label: step_dfs.append(df) or original_write(df, label),
    )
    step_dfs.append(
        format_conversations(make_conversations(spark, [(1, 0, "user", "a")]))
    )
    plans = "".join(map(plan_of, step_dfs))
    assert "LeftAnti" in plans and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", plans
    )
