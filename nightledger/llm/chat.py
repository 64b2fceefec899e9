"""Convert chat logs into training texts, using only DataFrame functions.

A service that logs every request logs a conversation again with each new turn. Training on all these snapshots would
repeat the early turns many times. A rolling hash is computed over each conversation's turns, and a conversation whose
full hash matches the hash of a proper prefix of another is dropped by an anti-join before rendering.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    length,
    lit,
    replace,
    sort_array,
    struct,
    when,
)

from nightledger.llm.tables import written
from nightledger.operators.skew import lookup_join

TURNS_PER_PART = 4096
_PART = ("conv_id", "part")
_ORDER = ("turn", "role", "digest")
_DIGEST = "unhex(sha2(text, 256)) as digest"
# Each 128-bit hash consists of two independent 64-bit hashes.
_LANES = (0, 1)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `start`, role, `after_role`, text, `end` and `after_end`. Defaults to ChatML."""

    start: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    after_end: str = "\n"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"

    def defused(self, column: str) -> Column:
        """Escape turn markers in `column` by inserting a space after their first character, to prevent injection."""
        text = col(column)
        for marker in filter(None, (self.start, self.end)):
            text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text


def _normalize_turns(
    turns: DataFrame, template: ChatTemplate, turns_per_part: int
) -> DataFrame:
    return turns.where("conv_id is not null").select(
        "conv_id",
        expr(f"greatest(turn, 0) div {turns_per_part} as part"),
        "turn",
        coalesce("role", lit(template.unknown_role)).alias("role"),
        expr("coalesce(text, '') as text"),
    )


def _find_maximal_parts(turns: DataFrame) -> DataFrame:
    """Return `conv_id`, `part` and `n_copies` for conversations that are not a proper prefix of another.

    Identical conversations are deduplicated to the smallest `conv_id`.
    """
    part_window = f"partition by {', '.join(_PART)} order by {', '.join(_ORDER)}"
    frame = "rows between unbounded preceding and 1 preceding"
    hashed = (
        turns.selectExpr(*_PART, "turn", "role", _DIGEST)
        .distinct()
        .selectExpr("*", f"row_number() over ({part_window}) as place")
        .selectExpr(
            "*",
            *(f"xxhash64({n}, part, place, role, digest) as own_{n}" for n in _LANES),
        )
        .selectExpr(
            "*",
            *(
                f"coalesce(bit_xor(own_{n}) over ({part_window} {frame}), 0) as before_{n}"
                for n in _LANES
            ),
        )
    )
    hashed = written(hashed.drop(*_ORDER, "place"), "turn-hashes")
    prior_parts_hash_sql = "coalesce(bit_xor(own_{0}) over (partition by conv_id order by part {1}), 0) as carried_{0}"
    parts = hashed.groupBy(*_PART).agg(
        *(expr(f"bit_xor(own_{n}) as own_{n}") for n in _LANES)
    )
    parts = written(
        parts.selectExpr("*", *(prior_parts_hash_sql.format(n, frame) for n in _LANES)),
        "part-hashes",
    )

    hash_cols = [f"hash_{n}" for n in _LANES]
    prefixes = hashed.join(parts, list(_PART)).selectExpr(
        *(f"carried_{n} ^ before_{n} as hash_{n}" for n in _LANES)
    )
    conv_hashes = parts.groupBy("conv_id").agg(
        *(expr(f"bit_xor(own_{n}) as hash_{n}") for n in _LANES)
    )
    deduped = conv_hashes.groupBy(*hash_cols).agg(
        expr("min(conv_id) as conv_id"), expr("count(*) as n_copies")
    )
    maximal = deduped.join(prefixes.distinct(), hash_cols, "left_anti").drop(*hash_cols)
    return written(lookup_join(parts.select(*_PART), maximal, "conv_id"), "maximal")


def _render(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    header = concat(
        lit(template.start), template.defused("role"), lit(template.after_role)
    )
    segments = turns.withColumns(
        {"opening": header, "said": concat(template.defused("text"), lit(template.end))}
    )
    running_window = (
        Window.partitionBy(*_PART)
        .orderBy(*_ORDER)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    suffix_length = len(template.after_end)
    end_offset = (
        F.sum(length("opening") + length("said") + suffix_length).over(running_window)
        - suffix_length
    )
    span = when(
        col("role") == template.trained_role,
        expr("struct(end - length(said) as start, end)"),
    )
    rendered_turn = concat("opening", "said", lit(template.after_end)).alias("piece")
    return (
        segments.withColumn("end", end_offset)
        .groupBy(*_PART, "n_copies")
        .agg(
            expr("count(*) as n_turns"),
            array_join(
                sort_array(collect_list(struct("end", rendered_turn)))["piece"], ""
            ).alias("text"),
            sort_array(collect_list(span)).alias("trained_spans"),
        )
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Deduplicate and render the conversations in a log of `conv_id`, `turn` (0- or 1-based), `role` and `text`.

    A conversation is dropped if its ordered roles and texts are a prefix of a longer one. Among exact duplicates the
    smallest `conv_id` is kept, with their count in `n_copies`. Each yields a row of `conv_id`, `part` 0, `n_copies`,
    `n_turns`, `text` and `trained_spans`: the code point ranges of the trained role's texts and end markers.
    To bound row and task size, a new `part` starts every `turns_per_part` turn numbers.

    Duplicate rows count once. Null turn numbers sort first, and ties on turn number are broken by role and then by
    the SHA-256 of the text. A null role becomes the template's `unknown_role`, a null text becomes empty, and texts
    are never truncated. Extra columns and rows with a null `conv_id` are ignored. Empty input gives empty output.
    """
    turns = _normalize_turns(turns, template, turns_per_part)
    # This is the only shuffle of the texts. Duplicate rows are unbounded, so `collect_set` removes them map-side.
    parts = turns.groupBy(*_PART).agg(
        expr("collect_set(struct(turn, role, text)) as turns")
    )
    maximal_turns = parts.join(_find_maximal_parts(turns), list(_PART)).selectExpr(
        *_PART, "n_copies", "inline(turns)"
    )
    return _render(maximal_turns.selectExpr("*", _DIGEST), template)
