"""Vectorized tokenization within a task, representing words and shingles as 64-bit hashes.

A task processes about `SLICE_BYTES` of text at a time. Longer texts are not split, and need about 30 times their size
in memory.
"""

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 1 << 18
_HASH_BASE = 0x9E3779B97F4A7C15


def _encode_character(character: str) -> int:
    return (
        ord(character.lower()[0]) + 1
        if unicodedata.category(character)[0] in "LMN"
        else 0
    )


# An alphabet is a lookup table that maps word separators to 0 and other characters to their normalized code point + 1.
# Code points beyond the end of the table are not normalized.
ALPHANUMERIC_CODES = np.array(
    [_encode_character(chr(code)) for code in range(0x20000)], np.uint32
)
NON_WHITESPACE_CODES = np.array(
    [0 if c.isspace() else c.lower()[0] + 1 for c in (bytes([n]) for n in range(128))],
    np.uint32,
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to distribute 64-bit values uniformly."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _compute_base_powers(count: int) -> np.ndarray:
    low = np.arange(256, dtype=np.uint64)
    high = np.arange(0, count, 256, dtype=np.uint64)
    return np.multiply.outer(
        np.uint64(_HASH_BASE) ** high, np.uint64(_HASH_BASE) ** low
    ).ravel()[:count]


class RollingHash:
    """Constant-time Karp-Rabin hashing of any contiguous span in a sequence of unsigned integers."""

    def __init__(self, values: np.ndarray):
        powers = _compute_base_powers(len(values) + 1)
        self._sums = np.zeros_like(powers)
        np.multiply(values, powers[:-1], out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)
        self._to_end = powers[::-1]
        self._from_end = np.uint64(pow(_HASH_BASE, -len(values), 1 << 64))

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        span_hashes = (
            (self._sums[starts + lengths] - self._sums[starts])
            * self._to_end[starts]
            * self._from_end
        )
        return mix64(span_hashes + (np.asarray(lengths, np.uint64) << 32))


def counts_to_bounds(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def as_lists(values: np.ndarray, bounds: np.ndarray | None = None) -> pa.ListArray:
    """Convert consecutive groups or matrix rows to Arrow lists, reinterpreting uint64 hashes as int64 for Spark."""
    if bounds is None:
        values, bounds = values.ravel(), np.arange(len(values) + 1) * values.shape[1]
    signed = values.view(np.int64) if values.dtype == np.uint64 else values
    return pa.ListArray.from_arrays(bounds.astype(np.int32), signed)


def distinct_in_groups(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each group, returning the values and the new group bounds."""
    values = values.copy()
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[bounds] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return values[distinct_indices], np.searchsorted(distinct_indices, bounds)


class TokenizedTexts:
    """A batch of texts, concatenated with a space after each and tokenized into words.

    Text `i` has the characters `codes[text_bounds[i]:text_bounds[i + 1] - 1]` and the word indices from `bounds[i]` to
    `bounds[i + 1]` (exclusive). `starts` and `lengths` hold each word's character offset and length.
    """

    def __init__(self, texts: Sequence[str], alphabet: np.ndarray):
        self.codes = np.frombuffer(
            " ".join([*texts, ""]).encode("utf-32-le"), np.uint32
        )
        self.text_bounds = counts_to_bounds([len(text) + 1 for text in texts])
        self.folded = alphabet.take(self.codes, mode="clip")
        unmapped_indices = np.flatnonzero(self.codes >= len(alphabet))
        self.folded[unmapped_indices] = self.codes[unmapped_indices] + 1
        boundaries = np.flatnonzero(np.diff(self.folded != 0, prepend=False))
        self.starts = boundaries[::2].copy()
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.characters = RollingHash(self.folded)
        # Include the trailing separator in the hash to distinguish a whole word from a prefix of a longer one.
        self.hashes = self.characters.of(self.starts, self.lengths + 1)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def shingles(
        self, width: int, whole_if_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and starting word index of every `width`-word shingle within each text."""
        word_counts = np.diff(self.bounds)
        widths = (
            np.clip(word_counts, 1, width)
            if whole_if_short
            else np.full(len(word_counts), width)
        )
        n_shingles = np.maximum(word_counts - widths + 1, 0)
        starts = np.arange(n_shingles.sum()) + np.repeat(
            self.bounds[:-1] - counts_to_bounds(n_shingles)[:-1], n_shingles
        )
        return (
            RollingHash(self.hashes).of(starts, np.repeat(widths, n_shingles)),
            starts,
        )


def slices(texts: pa.Array) -> Iterator[list[str]]:
    """Yield batches of about `SLICE_BYTES` without splitting any text. Nulls become empty strings."""
    batch, batch_size = [], 0
    for raw_text in texts.cast(pa.large_binary()):
        if batch_size >= SLICE_BYTES:
            yield batch
            batch, batch_size = [], 0
        batch.append((raw_text.as_py() or b"").decode(errors="replace"))
        batch_size += len(batch[-1]) + 1
    yield batch


def map_text_batches(
    func: Callable[[list[str]], pa.Array], result_type: str, text_col: str = "text"
) -> Column:
    """Apply `func` to a text column in an Arrow UDF, using the batches produced by `slices`."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(batch) for batch in slices(texts)])

    # The UDF is deterministic, but marking it nondeterministic stops a filter on its result from evaluating it twice.
    return arrow_udf(process_batch, result_type).asNondeterministic()(text_col)
