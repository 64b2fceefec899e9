"""Detect benchmark contamination in documents, including reordered or partially edited passages.

A seed is an n-gram of `seed_words` words. Documents and benchmark items are joined on shared seeds, and each candidate
pair is aligned with greedy string tiling. A document is contaminated if the tiles reach an item's coverage threshold.

Two filters keep the join small without losing matches. A size-bounded Bloom filter reduces each document to the words
in seeds that may occur in the benchmark. Prefix filtering then drops each item's seeds with the highest corpus
frequency from the join, as long as their combined coverage stays below the threshold.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    expr,
    monotonically_increasing_id,
    row_number,
    when,
)

from nightledger.llm.string_tiling import find_greedy_tiles
from nightledger.llm.tables import exclude_documents, written
from nightledger.llm.words import (
    ALPHANUMERIC_CODES,
    TokenizedTexts,
    as_lists,
    distinct_in_groups,
    map_text_batches,
)
from nightledger.operators.skew import HotKeys, lookup_join

# The Bloom filter has one 64-bit cell per seed, clamped to 1-32 MiB. The 6-bit fields at these offsets in a seed's hash
# select the bits to set.
_FEWEST_CELLS, _MOST_CELLS = 1 << 17, 1 << 22
_BLOOM_BIT_OFFSETS = (40, 46, 52, 58)
_EXCERPT = "struct<seeds array<bigint>, words array<bigint>, starts array<bigint>, ends array<bigint>>"
_TILE_FIELDS = ("start", "end", "item_word", "n_words")
_TILES = f"array<struct<{', '.join(f'{name} bigint' for name in _TILE_FIELDS)}>>"


def _probe_bloom_filter(bloom_filter: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that pass the Bloom filter."""
    cells = bloom_filter[(seeds & np.uint64(len(bloom_filter) - 1)).view(np.int64)]
    hits = np.flatnonzero(cells)
    for offset in _BLOOM_BIT_OFFSETS:
        hits = hits[cells[hits] >> (seeds[hits] >> offset & 63) & 1 == 1]
    return hits


@dataclass(frozen=True)
class TilingMatcher:
    """Greedy string tiling matcher with a minimum match length and a minimum benchmark item coverage."""

    seed_words: int = 5
    coverage_percent: int = 50

    def read_items(self, texts: list[str]) -> pa.StructArray:
        """Tokenize each benchmark item into hashed `words` and the `seeds` starting at those words."""
        words = TokenizedTexts(texts, ALPHANUMERIC_CODES)
        seeds, seed_starts = words.shingles(self.seed_words)
        arrays = [
            as_lists(words.hashes, words.bounds),
            as_lists(seeds, np.searchsorted(seed_starts, words.bounds)),
        ]
        return pa.StructArray.from_arrays(arrays, ["words", "seeds"])

    def excerpt(self, texts: list[str], bloom_filter: np.ndarray) -> pa.StructArray:
        """Return each text's distinct `seeds` that pass the Bloom filter, with their `words`, `starts` and `ends`.

        A zero sentinel replaces the words dropped after a passage, so that no tile spans the gap.
        """
        words = TokenizedTexts(texts, ALPHANUMERIC_CODES)
        seeds, seed_starts = words.shingles(self.seed_words)
        hits = _probe_bloom_filter(bloom_filter, seeds)
        seeds = seeds[hits]
        seed_starts = seed_starts[hits]
        covered = np.unique(seed_starts[:, None] + np.arange(self.seed_words))
        indices = np.union1d(covered, np.minimum(covered + 1, len(words.hashes) - 1))
        starts = (
            words.starts[indices]
            - words.text_bounds[np.searchsorted(words.bounds, indices, "right") - 1]
        )
        columns = (
            words.hashes[indices] * np.isin(indices, covered),
            starts,
            starts + words.lengths[indices],
        )
        arrays = [
            as_lists(
                *distinct_in_groups(seeds, np.searchsorted(seed_starts, words.bounds))
            )
        ]
        arrays += [
            as_lists(column, np.searchsorted(indices, words.bounds))
            for column in columns
        ]
        return pa.StructArray.from_arrays(arrays, ["seeds", "words", "starts", "ends"])

    def _tiles(
        self, item: np.ndarray, words: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> list[tuple]:
        tiles = find_greedy_tiles(
            item.view(np.uint64), words.view(np.uint64), self.seed_words
        )
        return sorted(
            (starts[pos], ends[pos + length - 1], item_pos, length)
            for item_pos, pos, length in tiles
        )

    def tile(
        self, items: pa.Array, words: pa.Array, starts: pa.Array, ends: pa.Array
    ) -> pa.Array:
        """Compute the tiles for each pair of benchmark item words and document excerpt."""
        pairs = zip(items, words, starts, ends, strict=True)
        tiles = [
            self._tiles(*(field.values.to_numpy() for field in pair)) for pair in pairs
        ]
        return pa.array(
            tiles, pa.list_(pa.struct(dict.fromkeys(_TILE_FIELDS, pa.int64())))
        )


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    size = min(max(1 << seeds.count().bit_length(), _FEWEST_CELLS), _MOST_CELLS)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned(seed, {shift}) & 63))"
        for shift in _BLOOM_BIT_OFFSETS
    )
    masks = (
        seeds.groupBy(expr(f"seed & {size - 1} as cell"))
        .agg(expr(f"bit_or({mask_sql}) as bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(size, np.int64)
    bloom_filter[masks["cell"].to_numpy()] = masks["bits"].to_numpy()
    return bloom_filter.view(np.uint64)


def _select_candidate_seeds(
    item_words: DataFrame, doc_seeds: DataFrame, method: TilingMatcher
) -> DataFrame:
    """Select each `item`'s join seeds. A document must contain at least one to reach the coverage threshold."""
    frequencies = written(
        doc_seeds.groupBy("seed").agg(expr("count(*) as frequency")), "seed-frequencies"
    )
    item_window = Window.partitionBy("item")
    seed_window = item_window.orderBy("position").rowsBetween(1 - method.seed_words, 0)
    # With seeds in descending frequency order, `cut` is the frequency at which coverage first reaches the threshold.
    meets_coverage = row_number().over(item_window.orderBy(desc("covered_at"))) >= col(
        "needed"
    )
    return (
        lookup_join(item_words, frequencies, "seed", "left")
        .withColumn("covered_at", F.max("frequency").over(seed_window))
        .withColumn("cut", when(meets_coverage, col("covered_at")))
        .withColumn("cut", F.max("cut").over(item_window))
        .where("frequency <= cut")
        .select("item", "seed")
        .distinct()
    )


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, method: TilingMatcher = TilingMatcher()
) -> DataFrame:
    """Find pairs of a document (`doc_id`, `text`) and an item (`item_id`, `text`) that meet the coverage threshold.

    Each row has `doc_id`, `item_id`, `coverage` (the matched fraction of the item's words) and `tiles`. Each tile has
    `start` and exclusive `end` code point offsets in the document, its first `item_word`, and its length `n_words`.

    Words are case-insensitive alphanumeric runs, and texts are never truncated. Null texts, texts shorter than a seed
    and rows with a null `doc_id` never match. Duplicate rows count once, and different texts with the same id are
    tiled separately. Other columns are ignored. The result is empty if either input is empty.
    """
    tokenized = map_text_batches(
        method.read_items, "struct<words array<bigint>, seeds array<bigint>>"
    )
    items = (
        benchmark.select("item_id", "text")
        .distinct()
        .select("item_id", tokenized.alias("read"))
    )
    items = written(
        items.select(monotonically_increasing_id().alias("item"), "item_id", "read.*"),
        "items",
    )
    min_words = f"(size(words) * {method.coverage_percent}L + 99) div 100 as needed"
    item_words = items.selectExpr(
        "item",
        min_words,
        "posexplode(arrays_zip(words, seeds).seeds) as (position, seed)",
    )

    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_words.select("seed").dropna())
    )
    excerpts = docs.select(
        "doc_id",
        map_text_batches(
            lambda texts: method.excerpt(texts, bloom_filter.value), _EXCERPT
        ).alias("kept"),
    )
    excerpts = excerpts.select("doc_id", "kept.*").where(
        "doc_id is not null and size(seeds) > 0"
    )
    excerpts = written(excerpts.distinct(), "excerpts")
    bloom_filter.unpersist()

    doc_seeds = excerpts.selectExpr("doc_id", "explode(seeds) as seed")
    join_seeds = written(
        _select_candidate_seeds(item_words, doc_seeds, method), "telling-seeds"
    )
    candidates = written(
        lookup_join(doc_seeds, join_seeds, "seed").select("doc_id", "item").distinct(),
        "candidates",
    )
    pairs = lookup_join(
        candidates,
        items.selectExpr("item", "item_id", "words as item_words", min_words),
        "item",
    )
    pairs = lookup_join(
        pairs, excerpts.drop("seeds"), "doc_id", hot=HotKeys(candidates, "doc_id")
    )
    tiles = arrow_udf(method.tile, _TILES).asNondeterministic()(
        "item_words", "words", "starts", "ends"
    )
    return (
        pairs.withColumn("tiles", tiles)
        .withColumn(
            "covered",
            expr("aggregate(tiles, 0L, (total, tile) -> total + tile.n_words)"),
        )
        .where("covered >= needed")
        .selectExpr(
            "doc_id", "item_id", "covered / size(item_words) as coverage", "tiles"
        )
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, method: TilingMatcher = TilingMatcher()
) -> DataFrame:
    """Drop rows of `docs` whose `doc_id` is reported by `find_benchmark_overlaps`, preserving all columns."""
    return exclude_documents(docs, find_benchmark_overlaps(docs, benchmark, method))
