"""Find near-duplicate documents with MinHash LSH, odd sketch filtering and exact Jaccard verification.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) hashes a document's MinHash samples into a parity bitmap. Shared
samples cancel in the XOR of two sketches, so the Hamming distance estimates how many samples differ. The estimate is
most precise for highly similar documents.

Buckets are neither capped nor expanded into all pairs. Documents with identical shingle sets are deduplicated first.
Each bucket's members are then compared with its most central member, which merges most duplicates. Remaining links
between components are found by tiled comparison, with each task emitting only a spanning forest: sketches cluster a
bucket's candidate components, and full shingle sets verify the links within each cluster.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, first

from nightledger.llm.tables import exclude_documents, written
from nightledger.llm.tiles import BLOCK_ROWS, Comparison, compare_in_tiles, matrix
from nightledger.llm.words import (
    NON_WHITESPACE_CODES,
    TokenizedTexts,
    as_lists,
    counts_to_bounds,
    distinct_in_groups,
    map_text_batches,
    mix64,
    slices,
)
from nightledger.operators.graph_pieces import label_components
from nightledger.operators.graphs import connected_components
from nightledger.operators.skew import HotKeys, lookup_join

_SIGNATURE = "struct<n_shingles bigint, fingerprint array<bigint>, buckets array<bigint>, sketch array<bigint>>"
# When sizing blocks of text, a document counts as one extra row per this many bytes.
_BYTES_PER_ROW = 8192


def _build_spanning_forest(
    left: pa.RecordBatch, right: pa.RecordBatch, adjacency: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal set of component edges with the same connectivity as the two blocks' `adjacency` matrix."""
    ids, inverse = np.unique(
        np.concatenate([left["component"], right["component"]]), return_inverse=True
    )
    rows, columns = np.nonzero(adjacency)
    roots = ids[label_components(inverse[rows], inverse[len(left) + columns], len(ids))]
    return ids[ids != roots], roots[ids != roots]


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and document comparison routines.

    With the defaults, a pair exactly at the threshold shares no band with probability 1.3e-6. The sketch filter, which
    allows a margin of `sketch_margin` standard deviations, has a similar false negative rate.
    """

    shingle_words: int = 5
    similarity_percent: int = 75
    bands: int = 50
    band_rows: int = 5
    sketch_words: int = 8
    sketch_margin: float = 5.0
    block_rows: int = BLOCK_ROWS

    @property
    def most_differing_bits(self) -> int:
        """The maximum Hamming distance between two sketches at which the pair may still reach the threshold."""
        n_perm = self.bands * self.band_rows
        bits = 64 * self.sketch_words
        distance = 1 - self.similarity_percent / 100
        sym_diff_size = 2 * n_perm * distance
        parity_bias = math.exp(-2 * sym_diff_size / bits)
        sampling_variance = 4 * n_perm * distance * (1 - distance) * parity_bias**2
        collision_variance = (
            bits / 4 * (1 - parity_bias**2) - sym_diff_size * parity_bias**2
        )
        stddev = math.sqrt(sampling_variance + collision_variance)
        return math.ceil(bits / 2 * (1 - parity_bias) + self.sketch_margin * stddev)

    def _shingles(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        words = TokenizedTexts(texts, NON_WHITESPACE_CODES)
        shingles, shingle_starts = words.shingles(
            self.shingle_words, whole_if_short=True
        )
        return distinct_in_groups(
            shingles, np.searchsorted(shingle_starts, words.bounds)
        )

    def _sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's full shingle set as sorted 64-bit hashes."""
        for shingles, bounds in map(self._shingles, slices(texts)):
            yield from np.split(shingles, bounds[1:])[:-1]

    def _reaches_threshold(self, intersection_size, left_size, right_size):
        return 100 * intersection_size >= self.similarity_percent * (
            left_size + right_size - intersection_size
        )

    def signatures(self, texts: list[str]) -> pa.StructArray:
        """Compute each text's shingle set size, 128-bit set fingerprint, LSH bucket per band, and odd sketch."""
        shingles, bounds = self._shingles(texts)
        sizes = np.diff(bounds)
        fingerprints = np.zeros((len(texts), 2), np.uint64)
        samples = np.zeros((len(texts), self.bands * self.band_rows), np.uint64)
        starts = bounds[:-1][sizes > 0]
        fingerprints[sizes > 0] = np.add.reduceat(
            np.stack([shingles, mix64(shingles)]), starts, axis=1
        ).T
        samples[sizes > 0] = self._samples(shingles, starts)
        buckets = samples.reshape(len(texts), self.bands, self.band_rows).sum(axis=2)
        arrays = [
            pa.array(sizes),
            *map(as_lists, (fingerprints, buckets, self._odd_sketches(samples))),
        ]
        return pa.StructArray.from_arrays(
            arrays, ["n_shingles", "fingerprint", "buckets", "sketch"]
        )

    def _samples(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return each set's minimum shingle hash under each permutation, rehashed with the permutation id."""
        perm_ids = np.arange(1, self.bands * self.band_rows + 1, dtype=np.uint64)
        hashes32 = shingles.astype(np.uint32)
        min_hashes = [
            np.minimum.reduceat(hashes32 * coeff, starts)
            for coeff in mix64(perm_ids).astype(np.uint32) | 1
        ]
        return mix64(np.stack(min_hashes, axis=1) + (perm_ids << 32))

    def _odd_sketches(self, samples: np.ndarray) -> np.ndarray:
        bits = 64 * self.sketch_words
        bit_indices = (samples % bits).astype(np.int64) + bits * np.arange(
            len(samples)
        )[:, None]
        parities = np.bincount(bit_indices.ravel(), minlength=bits * len(samples)) & 1
        return (
            np.packbits(parities.astype(bool))
            .view(np.uint64)
            .reshape(len(samples), self.sketch_words)
        )

    def _may_be_linked(self, left: pa.RecordBatch, right: pa.RecordBatch) -> np.ndarray:
        """Return a mask of the cross-component pairs between two blocks that pass the sketch and set size filters."""
        distances = np.zeros((len(left), len(right)), np.uint16)
        for lhs, rhs in zip(
            *(matrix(block["sketch"]).view(np.uint64).T for block in (left, right)),
            strict=True,
        ):
            distances += np.bitwise_count(lhs[:, None] ^ rhs)
        lhs = left["n_shingles"].to_numpy()[:, None]
        rhs = right["n_shingles"].to_numpy()
        is_candidate = distances <= self.most_differing_bits
        is_candidate &= self._reaches_threshold(np.minimum(lhs, rhs), lhs, rhs)
        is_candidate &= (
            left["component"].to_numpy()[:, None] != right["component"].to_numpy()
        )
        return np.triu(is_candidate, 1) if left is right else is_candidate

    def screen_tile(
        self, left: pa.RecordBatch, right: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a spanning forest of candidate component links between two blocks, based on their sketches."""
        return _build_spanning_forest(left, right, self._may_be_linked(left, right))

    def confirm_tile(
        self, left: pa.RecordBatch, right: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a spanning forest of component links between two blocks, verified by exact Jaccard similarity."""
        adjacency = self._may_be_linked(left, right)
        if adjacency.any():
            rows = np.flatnonzero(adjacency.any(axis=1))
            columns = np.flatnonzero(adjacency.any(axis=0))
            right_sets = list(self._sets(right["text"].take(columns)))
            sizes = np.array([len(right_set) for right_set in right_sets])
            vocab, inverse = np.unique(np.concatenate(right_sets), return_inverse=True)
            for row, left_set in zip(
                rows, self._sets(left["text"].take(rows)), strict=True
            ):
                indices = np.searchsorted(vocab, left_set) % len(vocab)
                in_left = np.zeros(len(vocab), np.int8)
                in_left[indices[vocab[indices] == left_set]] = 1
                intersection_sizes = np.add.reduceat(
                    in_left[inverse], counts_to_bounds(sizes)[:-1], dtype=np.int64
                )
                adjacency[row, columns] &= self._reaches_threshold(
                    intersection_sizes, len(left_set), sizes
                )
        return _build_spanning_forest(left, right, adjacency)

    def confirm_pairs(self, left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        """Return whether each pair's exact Jaccard similarity reaches the threshold."""
        pairs = zip(self._sets(left_texts), self._sets(right_texts), strict=True)
        sizes = (
            (len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b))
            for a, b in pairs
        )
        return pa.array(
            [self._reaches_threshold(*pair_sizes) for pair_sizes in sizes], pa.bool_()
        )


def _find_candidates(unique_docs: DataFrame, docs: DataFrame) -> DataFrame:
    """Return unique documents with LSH collisions, with text, shared `buckets` and their total size as `centrality`."""
    doc_buckets = unique_docs.selectExpr("id", "explode(buckets) as bucket")
    bucket_sizes = written(
        doc_buckets.groupBy("bucket").count().where("count > 1"), "bucket-sizes"
    )
    matched = (
        lookup_join(doc_buckets, bucket_sizes, "bucket")
        .groupBy("id")
        .agg(expr("collect_set(bucket) as buckets"), expr("sum(count) as centrality"))
    )
    matched = written(
        matched.join(unique_docs.select("id", "n_shingles", "sketch"), "id"),
        "shared-buckets",
    )
    with_texts = matched.join(
        docs.selectExpr("bigint(doc_id) as id", "text").where(col("text").rlike(r"\S")),
        "id",
    )
    return written(with_texts.dropDuplicates(["id", "sketch", "text"]), "suspects")


def _pair_with_bucket_centres(suspects: DataFrame, method: MinHash) -> DataFrame:
    members = suspects.selectExpr(
        "id", "centrality", "sketch", "explode(buckets) as bucket"
    )
    centres = members.groupBy("bucket").agg(
        expr("max(struct(centrality, id, sketch)) as centre")
    )
    hamming_distance = " + ".join(
        f"bit_count(sketch[{n}] ^ centre.sketch[{n}])"
        for n in range(method.sketch_words)
    )
    return (
        lookup_join(members.drop("centrality"), written(centres, "centres"), "bucket")
        .where(
            f"id != centre.id and {hamming_distance} <= {method.most_differing_bits}"
        )
        .selectExpr("least(id, centre.id) as a", "greatest(id, centre.id) as b")
    )


def _confirmed(
    candidates: DataFrame, suspects: DataFrame, method: MinHash
) -> DataFrame:
    pairs = candidates = written(candidates.distinct(), "candidates")
    for join_key in "ab":
        texts = suspects.selectExpr(f"id as {join_key}", f"text as {join_key}_text")
        pairs = lookup_join(pairs, texts, join_key, hot=HotKeys(candidates, join_key))
    is_match = arrow_udf(method.confirm_pairs, "boolean")("a_text", "b_text")
    return (
        written(pairs.select("a", "b", is_match.alias("alike")), "links")
        .where("alike")
        .drop("alike")
    )


def _compare_across_components(
    members: DataFrame, compare: Comparison, block_rows: int
) -> DataFrame:
    """Compare the members of each `group` with multiple components. `rows` is a member's weight for block sizing."""
    component_sizes = members.groupBy("group", "component").agg(
        expr("sum(rows) as rows")
    )
    group_stats = component_sizes.groupBy("group").agg(
        expr("max_by(component, rows) as largest"),
        expr("max(rows) as settled_rows"),
        expr("sum(rows) - max(rows) as unsettled_rows"),
    )
    members = lookup_join(
        members,
        written(group_stats.where("unsettled_rows > 0"), "divided-groups"),
        "group",
    )
    members = members.withColumn("settled", expr("component = largest")).drop(
        "largest", "rows"
    )
    return compare_in_tiles(members, compare, ("a", "b"), block_rows).distinct()


def _find_cross_component_links(
    components: DataFrame, suspects: DataFrame, method: MinHash
) -> DataFrame:
    members = suspects.join(components.withColumnRenamed("vertex", "id"), "id", "left")
    members = members.withColumn("component", coalesce("component", "id"))
    filter_cols = ("id", "component", "n_shingles", "sketch")
    bucket_members = members.selectExpr(
        *filter_cols, "1 as rows", "explode(buckets) as group"
    )
    clusters = connected_components(
        _compare_across_components(
            bucket_members, method.screen_tile, method.block_rows
        )
    )

    weight = f"least(1 + octet_length(text) div {_BYTES_PER_ROW}, {method.block_rows}) as rows"
    clusters = clusters.toDF("component", "group")
    hot_keys = HotKeys(components, "component")
    cluster_members = lookup_join(
        members.selectExpr(*filter_cols, weight, "text"),
        clusters,
        "component",
        hot=hot_keys,
    )
    return _compare_across_components(
        written(cluster_members, "clustered"), method.confirm_tile, method.block_rows
    )


def find_near_duplicate_groups(
    docs: DataFrame, method: MinHash = MinHash()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs` (integer `doc_id`, `text`).

    Text is split on ASCII whitespace, and A-Z are lowercased. Each document is represented by its set of shingles; a
    text shorter than one shingle is treated as a single shingle. Documents are linked if their Jaccard similarity
    reaches the threshold. `component_id` is the minimum `doc_id` in the connected component, and `kept` is true for
    that document.

    Null or blank texts have an empty set and are never linked. Rows sharing a `doc_id` are treated as one document with
    the union of their links. Rows with a null `doc_id` are kept and have no component. Texts are never truncated, other
    columns are ignored, and empty input returns an empty result.
    """
    signatures = docs.select(
        "doc_id", map_text_batches(method.signatures, _SIGNATURE).alias("signature")
    )
    signatures = written(signatures.select("doc_id", "signature.*"), "signatures")
    unique_docs = (
        signatures.where("n_shingles > 0 and doc_id is not null")
        .groupBy("fingerprint")
        .agg(
            expr("bigint(min(doc_id)) as id"),
            *(first(name).alias(name) for name in ("n_shingles", "buckets", "sketch")),
        )
    )
    unique_docs = written(unique_docs, "originals")
    candidates = _find_candidates(unique_docs, docs)

    components = connected_components(
        _confirmed(_pair_with_bucket_centres(candidates, method), candidates, method)
    )
    cross_component_links = _find_cross_component_links(components, candidates, method)
    components = connected_components(
        components.toDF("a", "b").unionByName(cross_component_links)
    )

    component_lookup = unique_docs.join(
        components.withColumnRenamed("vertex", "id"), "id", "left"
    )
    component_lookup = component_lookup.selectExpr(
        "fingerprint", "coalesce(component, id) as component"
    )
    return (
        lookup_join(
            signatures.select("doc_id", "n_shingles", "fingerprint"),
            component_lookup,
            "fingerprint",
            "left",
        )
        .selectExpr(
            "doc_id",
            "n_shingles",
            "if(doc_id is not null, coalesce(component, doc_id), null) as component_id",
        )
        .withColumn("kept", expr("doc_id <=> component_id"))
    )


def drop_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Return the rows that `find_near_duplicate_groups` marks as `kept`, preserving all columns."""
    return exclude_documents(
        docs, find_near_duplicate_groups(docs, method).where("not kept")
    )
