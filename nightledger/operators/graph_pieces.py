"""Executor-side connected components for chunks of a graph. `graphs` sets the maximum chunk size."""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_rows: int
) -> Iterator[pa.Table]:
    buffer = None
    for batch in map(pa.table, batches):
        buffer = pa.concat_tables([buffer, batch]) if buffer else batch
        while len(buffer) >= chunk_rows:
            yield buffer.slice(0, chunk_rows)
            buffer = buffer.slice(chunk_rows)
    if buffer:
        yield buffer


def label_components(src: np.ndarray, dst: np.ndarray, vertex_count: int) -> np.ndarray:
    """Label vertices 0, 1, ... with the smallest vertex in their component, given edges between `src` and `dst`."""
    labels = np.arange(vertex_count)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(
            labels,
            np.maximum(labels[src], labels[dst]),
            np.minimum(labels[src], labels[dst]),
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def leaders_in_pieces(
    batches: Iterable[pa.RecordBatch], piece_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield each `vertex` with its component's representative (`leader`) within each chunk of edges.

    Edges have columns `a`, `b`, `a_draw` and `b_draw`. The representative is the vertex with the lowest priority
    value (`draw`), with ties broken by the smallest vertex.
    """
    for chunk in _chunk_batches(batches, piece_rows):
        endpoints = pa.concat_tables(
            pa.table({"vertex": chunk[side], "draw": chunk[f"{side}_draw"]})
            for side in "ab"
        )
        ranked = endpoints.group_by(["draw", "vertex"], use_threads=False).aggregate([])
        ranked = ranked.sort_by([("draw", "ascending"), ("vertex", "ascending")])
        vertices, priorities = (
            ranked[name].combine_chunks() for name in ("vertex", "draw")
        )
        labels = label_components(
            *(pc.index_in(chunk[side], vertices).to_numpy() for side in "ab"),
            len(vertices),
        )
        yield pa.record_batch(
            {
                "vertex": vertices,
                "leader": vertices.take(labels),
                "draw": priorities.take(labels),
            }
        )
