"""Pairwise comparison within groups, using bounded-size tiles to avoid materializing one row per pair.

Members are flagged `settled` when their relationships to each other are already known. Only pairs with at least one
unsettled member are compared, so a very large group of duplicates with a few outliers takes linear time.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, least

from nightledger.session import shuffle_task_count

BLOCK_ROWS = 1024
_MIN_BLOCK_ROWS = 64
_TILE_KEYS = ("group", "first_block", "second_block")

# Takes two blocks from one group, or the same block object twice, and returns two equal-length integer arrays.
Comparison = Callable[[pa.RecordBatch, pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


def matrix(lists: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a 2D NumPy array with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def choose_block_size(members: DataFrame, max_rows: int) -> int:
    """Return `max_rows`, or a smaller block size if that would leave most tasks idle."""
    return min(
        max_rows,
        max(
            members.count() // shuffle_task_count(members.sparkSession), _MIN_BLOCK_ROWS
        ),
    )


def _iter_complete_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        keys = np.stack([rows[name].to_numpy() for name in _TILE_KEYS])
        starts = [
            0,
            *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(),
        ]
        yield from (rows[start:end] for start, end in pairwise(starts))
        pending = [rows[starts[-1] :]]
    yield from pending


def _compare_tiles(
    batches: Iterable[pa.RecordBatch], compare: Comparison, names: tuple[str, str]
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_size = [], 0
    for tile in _iter_complete_tiles(batches):
        first_block = tile["first_block"][0].as_py()
        second_block = tile["second_block"][0].as_py()
        split_index = int(np.searchsorted(tile["block"].to_numpy(), second_block))
        left, right = (
            (tile, tile)
            if first_block == second_block
            else (tile[:split_index], tile[split_index:])
        )
        if len(tile) > 1 and len(left) and len(right):
            buffer.append(np.stack(compare(left, right), dtype=np.int64))
            buffer_size += buffer[-1].shape[1] + 1
        if buffer_size > 10 * BLOCK_ROWS:
            yield pa.record_batch(list(np.hstack(buffer)), list(names))
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.record_batch(list(np.hstack(buffer)), list(names))


def compare_in_tiles(
    members: DataFrame,
    compare: Comparison,
    names: tuple[str, str],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Apply `compare` to each tile and return the results as the two columns in `names`.

    Within a group, every pair with at least one unsettled member is covered by exactly one call.

    `members` must have a bigint `group`, `id`, `settled`, the per-group counts `settled_rows` and `unsettled_rows`, and
    any columns `compare` reads. Members are hash-partitioned by `id` into blocks of up to roughly `block_rows` rows.
    """
    unsettled_blocks, settled_blocks = (
        f"ceil({count_col} / {block_rows})"
        for count_col in ("unsettled_rows", "settled_rows")
    )
    block_expr = f"if(settled, {unsettled_blocks} + pmod(xxhash64(id), {settled_blocks}), pmod(xxhash64(id), {unsettled_blocks}))"
    partner_expr = f"explode(sequence(0, {unsettled_blocks} + if(settled, 0, {settled_blocks}) - 1))"
    return (
        members.where("unsettled_rows > 0")
        .selectExpr("*", f"{block_expr} as block", f"{partner_expr} as partner")
        .withColumns(
            {
                "first_block": least("block", "partner"),
                "second_block": greatest("block", "partner"),
            }
        )
        .drop("partner", "settled", "settled_rows", "unsettled_rows")
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "block")
        .mapInArrow(
            partial(_compare_tiles, compare=compare, names=names),
            f"{names[0]} bigint, {names[1]} bigint",
        )
    )
