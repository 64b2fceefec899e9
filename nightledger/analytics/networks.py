"""Graph analytics over clients linked by passports and phones, and cards linked by terminals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from nightledger.fraud.documents import successes
from nightledger.fraud.holders import Holders
from nightledger.operators.distances import find_nearest_sources
from nightledger.operators.graphs import components, find_shared_links
from nightledger.operators.skew import HotKeys, lookup_join
from nightledger.storage.scratch import materialize, materialize_counted

# The source system's placeholder for a missing phone number.
UNKNOWN_PHONE = "+0 000 000 00 00"

PAGERANK_ITERATIONS = 20
# Fraction of a node's score propagated to its neighbours; the rest teleports to the seed (suspect) cards.
DAMPING_FACTOR = 0.85
_ITERATIONS_PER_PLAN = 4


def _build_identifier_edges(clients: DataFrame) -> DataFrame:
    ids = f"array('passport:' || nullif(passport_num, ''), 'phone:' || nullif(nullif(phone, ''), '{UNKNOWN_PHONE}'))"
    return clients.selectExpr("client_id as member", f"explode({ids}) as tie").dropna()


def find_client_groups(clients: DataFrame) -> DataFrame:
    """Group clients into connected components by shared passports and phones, labelled by minimum client id."""
    edges = _build_identifier_edges(clients)
    # A passport belongs to exactly one component, so assigning it to one of its holders counts it once.
    passports = (
        edges.where("startswith(tie, 'passport:')")
        .groupBy("tie")
        .agg(expr("min(member) as member"))
    )
    member_attributes = (
        clients.selectExpr("client_id as member")
        .dropna()
        .unionByName(
            passports.selectExpr("member", "1 as passports"), allowMissingColumns=True
        )
        .unionByName(components(find_shared_links(edges)), allowMissingColumns=True)
    )
    members = member_attributes.groupBy("member").agg(
        expr("coalesce(max(component), member) as component"),
        expr("count(passports) as passports"),
    )
    members = materialize(members, "members")
    groups = members.groupBy("component").agg(
        expr("min(member) as group_id"),
        expr("count(*) as group_size"),
        expr("sum(passports) as group_passports"),
    )
    return lookup_join(members, groups, "component").selectExpr(
        "member as client_id", *groups.columns[1:]
    )


def compute_blacklist_distances(clients: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Find each client's nearest blacklisted client and its distance via shared passports and phones.

    Clients with no path to a blacklisted client are omitted.
    """
    blacklisted = (
        blacklist.where("passport_num != ''").select("passport_num").distinct()
    )
    client_passports = clients.selectExpr(
        "client_id as member", "passport_num"
    ).dropna()
    sources = (
        lookup_join(client_passports, blacklisted, "passport_num", "left_semi")
        .select("member")
        .distinct()
    )
    distances = find_nearest_sources(
        find_shared_links(_build_identifier_edges(clients)), sources
    )
    return distances.selectExpr(
        "member as client_id", "distance", "source as nearest_listed"
    )


def _build_card_terminal_edges(
    transactions: DataFrame, holders: Holders, blacklist: DataFrame
) -> DataFrame:
    """Return distinct card-terminal pairs from successful transactions; `suspect` is 1 for a blacklisted holder."""
    suspects = holders.cards_of(
        holders.screened(blacklist).clients.where("listed")
    ).withColumn("suspect", lit(1))
    edges = (
        successes(transactions)
        .where("terminal is not null")
        .select("card_num", "terminal")
    )
    flagged = lookup_join(edges, materialize(suspects, "suspects"), "card_num", "left")
    return materialize(flagged.fillna({"suspect": 0}).distinct(), "visits")


def propagate_risk(
    transactions: DataFrame, holders: Holders, blacklist: DataFrame
) -> DataFrame:
    """Run personalised PageRank over cards and terminals, seeded with the cards of blacklisted clients.

    The graph is bipartite, so the iterations form two independent sequences: one has cards at even iterations
    and terminals at odd ones, the other the reverse. Storing a node's `even` and `odd` scores in one row lets
    each join advance both, so an iteration reads each edge once instead of once per direction.
    """
    edges = _build_card_terminal_edges(transactions, holders, blacklist)
    hot_keys = {key: HotKeys(edges, key) for key in ("card_num", "terminal")}

    def propagate_scores(
        scores: DataFrame, src_col: str, dst_col: str, restart_term: str
    ) -> DataFrame:
        contributions = scores.selectExpr(
            src_col, "even / edges as even", "odd / edges as odd"
        )
        return (
            lookup_join(
                edges, contributions, src_col, hot=hot_keys[src_col], at_most=edges
            )
            .groupBy(dst_col)
            .agg(
                expr(f"{restart_term} + {DAMPING_FACTOR}d * sum(odd) as even"),
                expr(f"{restart_term} + {DAMPING_FACTOR}d * sum(even) as odd"),
                expr("count(*) as edges"),
            )
        )

    restart_expr = f"(1 - {DAMPING_FACTOR}d) * max(suspect)"
    initial_scores = edges.groupBy("card_num").agg(
        expr("double(max(suspect)) as even"),
        expr(f"{restart_expr} as odd"),
        expr("count(*) as edges"),
    )
    card_scores, seed_count = materialize_counted(initial_scores, "scores", "even > 0")
    for iteration in range(2, PAGERANK_ITERATIONS + 1, 2):
        terminal_scores = propagate_scores(card_scores, "card_num", "terminal", "0")
        if iteration % _ITERATIONS_PER_PLAN == 0:
            terminal_scores = materialize(terminal_scores, "scores")
        card_scores = propagate_scores(
            terminal_scores, "terminal", "card_num", restart_expr
        )
    # Each seed started at 1 and the scores scale linearly, so they can be normalised at the end.
    score_expr = f"even / {max(seed_count, 1)} as score"
    return card_scores.selectExpr(
        "'card' as node_type", "card_num as node_id", score_expr
    ).unionByName(
        terminal_scores.selectExpr(
            "'terminal' as node_type", "terminal as node_id", score_expr
        )
    )
