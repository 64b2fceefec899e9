"""Find near-duplicate vectors with sorted random projections (Charikar, 2002; Ravichandran, Pantel and Hovy, 2005).

Each pass sorts the vectors by the sign bits of 64 random projections and compares each with the next `window` vectors.
Verified pairs from all passes are merged into connected components. Buckets of vectors that share a key prefix and
exceed the window are then compared in tiles, so recall doesn't depend on the local density of vectors.

Links within each component are counted exactly. Vectors within half the threshold angle of the centroid are linked
to each other by the triangle inequality, so only the remaining vectors need a tiled comparison.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    monotonically_increasing_id,
    size,
)

from nightledger.llm.tables import written, written_step
from nightledger.llm.tiles import (
    BLOCK_ROWS,
    choose_block_size,
    compare_in_tiles,
    matrix,
)
from nightledger.llm.words import as_lists
from nightledger.operators.frames import union_all
from nightledger.operators.graph_pieces import label_components
from nightledger.operators.graphs import connected_components
from nightledger.operators.ranking import number_rows
from nightledger.operators.skew import lookup_join

_KEY_BITS = 64
_WINDOWS_PER_RANGE = 8
# Prevents floating-point error from making a vector appear closer to a centroid than it is.
_ROUNDING_MARGIN = 1e-9
_IS_VALID_VECTOR = """
    vec_id is not null and exists(embedding, x -> x != 0)
    and forall(embedding, x -> x is not null and abs(x) < double('inf'))
"""


def _normalize_rows(vectors: pa.Array) -> np.ndarray:
    rows = matrix(vectors).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


@dataclass(frozen=True)
class SortedProjections:
    """Random projection LSH for cosine similarity. `passes_at_once` limits concurrent shuffle copies of the vectors."""

    threshold: float = 0.95
    window: int = 256
    recall: float = 0.999
    passes_at_once: int = 3
    block_rows: int = BLOCK_ROWS
    seed: int = 0

    def prefix_bits(self, vectors: int) -> int:
        """Return the prefix length at which uniform buckets fit a window. Pairs sharing a prefix are never missed."""
        return math.ceil(math.log2(max(vectors / self.window, 2)))

    def passes(self, vectors: int) -> int:
        """Return the pass count needed for a pair at the threshold to share a prefix with probability `recall`."""
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** self.prefix_bits(
            vectors
        )
        return (
            math.ceil(math.log1p(-self.recall) / math.log1p(-collision_prob))
            if collision_prob < 1
            else 1
        )

    def sort_keys(self, vectors: pa.Array, passes: Sequence[int]) -> pa.Array:
        """Pack each vector's projection sign bits into one sort key per pass."""
        keys = np.zeros((len(vectors), len(passes)), np.uint64)
        dims = vectors.value_lengths().to_numpy()
        for dim in np.unique(dims):
            unit_vectors = _normalize_rows(vectors.filter(dims == dim))
            for column, pass_id in enumerate(passes):
                hyperplanes = np.random.default_rng(
                    [self.seed, pass_id]
                ).standard_normal((dim, _KEY_BITS))
                keys[dims == dim, column] = np.packbits(
                    unit_vectors @ hyperplanes > 0, axis=1
                ).view(">u8")[:, 0]
        return as_lists(keys)

    def link_neighbours(self, range_rows: pa.Table) -> pa.Table:
        """Return a spanning forest of the verified pairs at most one window apart in a sorted range of a pass."""
        [batch] = range_rows.sort_by("place").combine_chunks().to_batches()
        unit_vectors = _normalize_rows(batch["embedding"])
        ids = batch["id"].to_numpy()
        pairs = []
        for start in range(0, len(unit_vectors), self.window):
            cosines = (
                unit_vectors[start : start + self.window]
                @ unit_vectors[start : start + 2 * self.window].T
            )
            pairs.append(
                start
                + np.argwhere(
                    np.tril(np.triu(cosines >= self.threshold, 1), self.window)
                )
            )
        roots = ids[label_components(*np.concatenate(pairs).T, len(ids))]
        return pa.table({"a": ids[ids != roots], "b": roots[ids != roots]})

    def link_components(
        self, left: pa.RecordBatch, right: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a spanning forest of the components connected by verified pairs between two blocks."""
        a, b = np.nonzero(
            _normalize_rows(left["embedding"]) @ _normalize_rows(right["embedding"]).T
            >= self.threshold
        )
        components = np.concatenate(
            [left["component"].to_numpy(), right["component"].to_numpy()]
        )
        ids, inverse = np.unique(components, return_inverse=True)
        roots = ids[label_components(inverse[a], inverse[len(left) + b], len(ids))]
        return ids[ids != roots], roots[ids != roots]

    def count_links(
        self, left: pa.RecordBatch, right: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count the links from each vector in either block to vectors in the other block."""
        adjacency = (
            _normalize_rows(left["embedding"]) @ _normalize_rows(right["embedding"]).T
            >= self.threshold
        )
        if left is right:
            adjacency = np.triu(adjacency, 1)
        counts = [
            adjacency @ right["copies"].to_numpy(),
            left["copies"].to_numpy() @ adjacency,
        ]
        return np.concatenate(
            [left["id"].to_numpy(), right["id"].to_numpy()]
        ), np.concatenate(counts)


def _with_sort_keys(
    vectors: DataFrame, passes: Sequence[int], method: SortedProjections
) -> DataFrame:
    @arrow_udf("array<bigint>")
    def compute_sort_keys(embeddings: pa.Array) -> pa.Array:
        return method.sort_keys(embeddings, passes)

    return vectors.withColumns(
        {"length": size("embedding"), "keys": compute_sort_keys("embedding")}
    )


def _find_window_pairs(
    distinct: DataFrame, passes: Sequence[int], method: SortedProjections
) -> DataFrame:
    """Find pairs within a sliding window. Only the keys are sorted; embeddings are then joined and grouped by range."""
    keyed = _with_sort_keys(distinct, passes, method).select(
        "id", "name", "length", "keys"
    )
    keyed = written(keyed, "keys").selectExpr(
        "id", "name", "length", "posexplode(keys) as (pass, key)"
    )
    ranked = number_rows(keyed, "place", "pass", "length", "key", "name", "id").select(
        "id", "length", "place"
    )
    # Consecutive ranges overlap by one window, so the result doesn't depend on range boundaries.
    stride = _WINDOWS_PER_RANGE * method.window
    return (
        ranked.join(distinct.select("id", "embedding"), "id")
        .selectExpr(
            "*",
            f"explode(sequence(place div {stride}, (place + {method.window}) div {stride})) as stretch",
        )
        .groupBy("stretch", "length")
        .applyInArrow(
            lambda range_rows: method.link_neighbours(range_rows), "a bigint, b bigint"
        )
    )


def _find_oversized_buckets(
    labelled: DataFrame, vectors: int, method: SortedProjections
) -> DataFrame:
    """Return the members of each prefix bucket (`group`) that exceeds the window in a `pass`.

    Members of a bucket's largest `component` are already connected and are flagged `settled`. Buckets with a single
    component are skipped.
    """
    keyed = _with_sort_keys(labelled, range(method.passes(vectors)), method).select(
        "id", "component", "length", "keys"
    )
    prefixes = f"transform(keys, key -> shiftrightunsigned(key, {_KEY_BITS - method.prefix_bits(vectors)}))"
    keyed = written(keyed, "keys").selectExpr(
        "id", "component", "length", f"posexplode({prefixes}) as (pass, prefix)"
    )
    bucket_cols = ("pass", "length", "prefix")
    bucket_sizes = (
        keyed.groupBy(*bucket_cols, "component")
        .agg(expr("count(*) as size"))
        .groupBy(*bucket_cols)
        .agg(expr("sum(size) as size"), expr("max(struct(size, component)) as largest"))
        .where(f"size > {method.window + 1} and size > largest.size")
        .withColumn("group", monotonically_increasing_id())
    )
    return lookup_join(
        keyed, written(bucket_sizes, "crowd-sizes"), bucket_cols
    ).selectExpr(
        "id",
        "component",
        "pass",
        "group",
        "component = largest.component as settled",
        "largest.size as settled_rows",
        "size - largest.size as unsettled_rows",
    )


def _find_bucket_pairs(
    crowds: DataFrame,
    distinct: DataFrame,
    passes: Sequence[int],
    method: SortedProjections,
) -> DataFrame:
    members = (
        crowds.where(col("pass").isin(*passes))
        .drop("pass")
        .join(distinct.select("id", "embedding"), "id")
    )
    return compare_in_tiles(
        members, method.link_components, ("a", "b"), method.block_rows
    )


def _find_verified_pairs(
    find_pairs: Callable[..., DataFrame],
    distinct: DataFrame,
    passes: Sequence[int],
    method: SortedProjections,
) -> DataFrame:
    steps = (
        partial(find_pairs, distinct, pass_batch, method)
        for pass_batch in batched(passes, method.passes_at_once)
    )
    return union_all(
        written_step(distinct.sparkSession, step, "neighbours") for step in steps
    ).distinct()


def _find_components(distinct: DataFrame, method: SortedProjections) -> DataFrame:
    """Assign each linked vector to a component, using sliding-window pairs and then pairs from oversized buckets."""
    n_vectors = distinct.count()
    pairs = _find_verified_pairs(
        _find_window_pairs, distinct, range(method.passes(n_vectors)), method
    )
    components = connected_components(pairs).toDF("id", "component")
    labelled = distinct.join(components, "id", "left").withColumn(
        "component", coalesce("component", "id")
    )
    oversized_buckets = written_step(
        distinct.sparkSession,
        partial(_find_oversized_buckets, labelled, n_vectors, method),
        "crowds",
    )
    overflow_passes = sorted(
        pass_id for (pass_id,) in oversized_buckets.select("pass").distinct().collect()
    )
    if not overflow_passes:
        return components
    pairs = _find_verified_pairs(
        partial(_find_bucket_pairs, oversized_buckets),
        distinct,
        overflow_passes,
        method,
    )
    return connected_components(pairs.unionByName(components.toDF("a", "b")))


def _dot_product_sql(left: str, right: str) -> str:
    return f"aggregate(zip_with({left}, {right}, (x, y) -> x * y), 0d, (total, x) -> total + x)"


def _flag_near_centroid(members: DataFrame, threshold: float) -> DataFrame:
    """Add `settled`, which flags vectors within half the threshold angle of their group's centroid."""
    members = members.withColumn(
        "scale", expr("array_max(transform(embedding, x -> abs(double(x))))")
    ).withColumn(
        "scaled",
        expr(
            "zip_with(embedding, array_repeat(scale, size(embedding)), (x, y) -> x / y)"
        ),
    )
    centroids = (
        members.selectExpr("group", "posexplode(scaled) as (axis, value)")
        .groupBy("group", "axis")
        .agg(expr("sum(value) as value"))
        .groupBy("group")
        .agg(expr("sort_array(collect_list(struct(axis, value))).value as centre"))
    )
    min_cosine = math.cos(math.acos(threshold) / 2) + _ROUNDING_MARGIN
    norm_product = f"sqrt({_dot_product_sql('scaled', 'scaled')} * {_dot_product_sql('centre', 'centre')})"
    is_near_centroid = f"{_dot_product_sql('scaled', 'centre')} > {min_cosine}d * {norm_product} as settled"
    with_centroids = lookup_join(members, written(centroids, "centres"), "group")
    return with_centroids.selectExpr(
        "group", "id", "name", "copies", "embedding", is_near_centroid
    )


def _count_links_within_groups(
    members: DataFrame, method: SortedProjections
) -> DataFrame:
    """Return the `group_name` and number of `links` for each `id` in a `group`, excluding its exact duplicates."""
    members = written(
        _flag_near_centroid(written(members, "members"), method.threshold), "members"
    )
    group_stats = members.groupBy("group").agg(
        expr("count_if(settled) as settled_rows"),
        expr("count_if(not settled) as unsettled_rows"),
        expr("sum(if(settled, copies, 0)) as settled_copies"),
        expr("min(name) as group_name"),
    )
    block_rows = choose_block_size(members, method.block_rows)
    members = lookup_join(members, written(group_stats, "group-sizes"), "group")
    inferred_links = members.selectExpr(
        "id", "group_name", "if(settled, settled_copies - copies, 0) as links"
    )
    members = members.drop("settled_copies", "name", "group_name")
    verified_links = compare_in_tiles(
        members, method.count_links, ("id", "links"), block_rows
    )
    all_links = inferred_links.unionByName(verified_links, allowMissingColumns=True)
    return all_links.groupBy("id").agg(
        expr("max(group_name) as group_name"), expr("sum(links) as links")
    )


def find_near_duplicate_vectors(
    vectors: DataFrame, method: SortedProjections = SortedProjections()
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each row of `vectors` (integer `vec_id`, `embedding`).

    Vectors are linked if their double-precision cosine similarity reaches the threshold. There are no false positives,
    and a matching pair is found with probability at least `method.recall`, regardless of local density. `n_links`
    counts the other directly linked rows, `component_id` is the minimum `vec_id` in the connected component, and
    `kept` is true for that vector.

    Vectors that are null, empty or zero, contain a null or non-finite element, or have a null `vec_id` are never
    linked, nor are vectors of different dimensions. Duplicate rows each count. Different vectors that share a `vec_id`
    each have their own links and component. Other columns are ignored. Empty input returns an empty result.
    """
    vectors = vectors.selectExpr(
        "vec_id", f"if({_IS_VALID_VECTOR}, embedding, null) as embedding"
    )
    by_embedding = vectors.dropna().groupBy("embedding")
    distinct = by_embedding.agg(
        expr("bigint(min(vec_id)) as name"), expr("count(*) as copies")
    )
    distinct = written(
        distinct.withColumn("id", monotonically_increasing_id()), "distinct-vectors"
    )

    components = _find_components(distinct, method).toDF("id", "group")
    component_lookup = distinct.join(
        _count_links_within_groups(distinct.join(components, "id"), method),
        "id",
        "left",
    )
    return (
        lookup_join(vectors, component_lookup, "embedding", "left")
        .selectExpr(
            "vec_id",
            "coalesce(copies - 1, 0) + coalesce(links, 0) as n_links",
            "coalesce(group_name, name, vec_id) as component_id",
        )
        .withColumn("kept", expr("vec_id <=> component_id"))
    )
