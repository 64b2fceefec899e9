"""Multi-source shortest paths, in a number of iterations that is logarithmic in the length of a chain.

Members and links form a bipartite graph, so the members of a link are never expanded into pairs. Each iteration
contracts many low-degree vertices into weighted shortcuts, which eliminates chains, trees, cycles and ladders. Only
the remaining dense core is searched hop by hop. Distances for the contracted vertices are then computed in reverse order.

The graph is a table of directed edges: `vertex`, `other`, and a path struct `way` with `length` and `source`. An edge
whose `other` is null holds the shortest known path to a source, and only these edges have a non-null `source`.
Paths are compared by length and then by source.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from nightledger.operators.frames import union_all
from nightledger.operators.skew import HotKeys, lookup_join
from nightledger.storage.scratch import materialize, materialize_counted

# Three edges are replaced by at most three shortcuts, so contraction never grows the graph.
_MOST_NEIGHBOURS = 3
_NO_SOURCE = "string(null)"


def _path_struct_sql(length: str, source: str) -> str:
    return f"named_struct('length', bigint({length}), 'source', {source}) as way"


def _build_directed_edges(links: DataFrame, sources: DataFrame) -> DataFrame:
    member_sql = "'m' || member"
    link_sql = "'t' || tie"
    hop_sql = _path_struct_sql("1", _NO_SOURCE)
    return union_all(
        [
            links.selectExpr(
                f"stack(2, {member_sql}, {link_sql}, {link_sql}, {member_sql}) as (vertex, other)",
                hop_sql,
            ),
            sources.selectExpr(
                f"{member_sql} as vertex",
                "string(null) as other",
                _path_struct_sql("0", "member"),
            ),
        ]
    )


def _low_degree_vertices(edges: DataFrame, seed: int) -> DataFrame:
    """Return contraction candidates with their `arcs`. A vertex is `chosen` if it hashes lower than all neighbours."""
    chosen_sql = f"bool_and(other is null or xxhash64(vertex, {seed}) < xxhash64(other, {seed})) as chosen"
    eligible = (
        edges.groupBy("vertex")
        .agg(expr("count(other) as neighbours"))
        .where(f"neighbours <= {_MOST_NEIGHBOURS}")
    )
    outgoing = lookup_join(edges, eligible, "vertex", "left_semi", at_most=edges)
    return outgoing.groupBy("vertex").agg(
        expr("collect_list(struct(other, way)) as arcs"), expr(chosen_sql)
    )


def _contract_vertices(edges: DataFrame, chosen: DataFrame) -> DataFrame:
    """Replace the edges of the chosen vertices with shortcuts. No two chosen vertices may be adjacent."""
    outgoing = chosen.selectExpr("vertex", "arcs", "inline(arcs)")
    # A negative length is always the minimum, so it deletes an edge without a join.
    tombstones = outgoing.selectExpr(
        "stack(2, vertex, other, other, vertex) as (vertex, other)",
        _path_struct_sql("-1", _NO_SOURCE),
    )
    shortcuts = (
        outgoing.selectExpr("other as vertex", "way", "explode(arcs) as onward")
        .where("vertex is not null and vertex is distinct from onward.other")
        .selectExpr(
            "vertex",
            "onward.other",
            _path_struct_sql("way.length + onward.way.length", "onward.way.source"),
        )
    )
    shortest = (
        union_all([edges, tombstones, shortcuts])
        .groupBy("vertex", "other")
        .agg(expr("min(way) as way"))
    )
    return shortest.where("way.length >= 0")


def _relax_arcs(
    edges: DataFrame, reached: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Return candidate paths to a source by extending the paths of reached vertices by one edge."""
    joined = lookup_join(
        edges, reached.selectExpr("vertex as other", "way as onward"), "other", hot=hot
    )
    return joined.selectExpr(
        "vertex", _path_struct_sql("way.length + onward.length", "onward.source")
    )


def _direct_paths(edges: DataFrame) -> DataFrame:
    return edges.where("other is null").select("vertex", "way")


def _shortest_paths(edges: DataFrame) -> DataFrame:
    """Return each reachable vertex's shortest path. Each iteration relaxes the edges of newly improved vertices."""
    hot = HotKeys(edges, "other")
    reached, improved_count = materialize_counted(
        _direct_paths(edges).withColumn("improved", lit(True)), "reached"
    )
    while improved_count:
        candidates = _relax_arcs(edges, reached.where("improved"), hot).withColumn(
            "improved", lit(True)
        )
        paths = reached.withColumn("improved", lit(False)).unionByName(candidates)
        shortest = (
            paths.groupBy("vertex")
            .agg(expr("min(struct(way, improved)) as best"))
            .select("vertex", "best.*")
        )
        reached, improved_count = materialize_counted(shortest, "reached", "improved")
    return reached.drop("improved")


def find_nearest_sources(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable `member` with its nearest `source` and the `distance` to it.

    `links` must have distinct (`member`, `tie`) rows, and `sources` must be distinct. The distance is the number of
    links traversed. Among equally near sources, the smallest is returned.
    """
    edges = materialize(_build_directed_edges(links, sources), "arcs")
    contracted = []
    while True:
        candidates, candidate_count = materialize_counted(
            _low_degree_vertices(edges, seed=len(contracted)), "bypassed"
        )
        if not candidate_count:
            break
        contracted.append(candidates.where("chosen"))
        edges = materialize(_contract_vertices(edges, contracted[-1]), "arcs")
    reached = _shortest_paths(edges)
    for chosen in reversed(contracted):
        outgoing = chosen.selectExpr("vertex", "inline(arcs)")
        paths = _direct_paths(outgoing).unionByName(_relax_arcs(outgoing, reached))
        reached = materialize(
            reached.unionByName(paths).groupBy("vertex").agg(expr("min(way) as way")),
            "reached",
        )
    members = reached.where("startswith(vertex, 'm')")
    return members.selectExpr(
        "substr(vertex, 2) as member", "int(way.length div 2) as distance", "way.source"
    )
