"""Connected components of an edge list, or of members connected by a shared link (`tie`) such as a phone number.

The members of a link are never expanded into pairs, so cost stays linear even if a third of all members share one.
A task holds at most one chunk of the graph at a time, and each iteration is materialized before the next begins.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from nightledger.operators.graph_pieces import leaders_in_pieces
from nightledger.operators.skew import HotKeys, lookup_join
from nightledger.storage.scratch import materialize, materialize_counted

CHUNK_ROWS_SETTING = "spark.nightledger.graphPieceRows"
DEFAULT_CHUNK_ROWS = 500_000


def find_shared_links(memberships: DataFrame) -> DataFrame:
    """Return distinct (`member`, `tie`) rows for links with multiple members, with the smallest member as `hub`."""
    member_ranges = memberships.groupBy("tie").agg(
        expr("min(member) as hub"), expr("max(member) as last")
    )
    hubs = member_ranges.where("hub != last").drop("last")
    return materialize(lookup_join(memberships, hubs, "tie").distinct(), "ties")


def _local_components(
    edges: DataFrame, priority_template: str, piece_rows: int
) -> DataFrame:
    vertex_type = edges.schema["a"].dataType.simpleString()
    with_priorities = edges.selectExpr(
        "a", "b", *(f"{priority_template.format(side)} as {side}_draw" for side in "ab")
    )
    label_chunks = partial(leaders_in_pieces, piece_rows=piece_rows)
    return with_priorities.mapInArrow(
        label_chunks, f"vertex {vertex_type}, leader {vertex_type}, draw bigint"
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    relabelled = edges
    for side in "ab":
        relabelled = lookup_join(
            relabelled,
            leaders.toDF(side, f"new_{side}"),
            side,
            hot=HotKeys(edges, side),
        )
    endpoints = ("least(new_a, new_b) as a", "greatest(new_a, new_b) as b")
    return relabelled.where("new_a != new_b").selectExpr(*endpoints).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `vertex` of the edges (`a`, `b`) with its `component`, the smallest vertex it is connected to.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each vertex is hashed and mapped to the
    lowest-hash vertex it is connected to within any chunk of edges. An iteration is expected to remove at least a
    quarter of the vertices, so even a chain shrinks to a single chunk in a logarithmic number of iterations.
    """
    piece_rows = int(
        edges.sparkSession.conf.get(CHUNK_ROWS_SETTING, str(DEFAULT_CHUNK_ROWS))
    )
    edges, edge_count = materialize_counted(edges.select("a", "b"), "edges")
    mappings = []
    while edge_count > piece_rows:
        candidates = _local_components(
            edges, f"xxhash64({{}}, {len(mappings)})", piece_rows
        )
        leaders = candidates.groupBy("vertex").agg(
            expr("min(struct(draw, leader)).leader as leader")
        )
        mappings.append(materialize(leaders, "leaders"))
        edges, edge_count = materialize_counted(
            _contract_edges(edges, mappings[-1]), "edges"
        )
    resolved = materialize(
        _local_components(edges.coalesce(1), "0L", piece_rows).drop("draw"), "leaders"
    )
    if not mappings:
        return resolved.toDF("vertex", "component")
    # Compose the mappings in reverse so that each is joined only once, smallest first.
    for leaders in reversed(mappings):
        joined = lookup_join(
            leaders, resolved.toDF("leader", "final"), "leader", "left"
        )
        resolved = materialize(
            joined.selectExpr("vertex", "coalesce(final, leader) as leader"), "leaders"
        )
    component_ids = resolved.groupBy("leader").agg(expr("min(vertex) as component"))
    return materialize(
        lookup_join(resolved, component_ids, "leader").select("vertex", "component"),
        "components",
    )


def components(links: DataFrame) -> DataFrame:
    """Label each `member` from `find_shared_links` with its `component`, identified by its smallest member."""
    edges = links.where("member != hub").selectExpr("member as a", "hub as b")
    return connected_components(edges).toDF("member", "component")
