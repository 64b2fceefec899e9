"""Tests that the skew-resistant operators match plain Python reference results and keep partitions balanced."""

import random
from collections import Counter, defaultdict
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from nightledger.operators import distances
from nightledger.operators.distances import find_nearest_sources
from nightledger.operators.frames import create_small_df
from nightledger.operators.graphs import components, find_shared_links
from nightledger.operators.ranking import number_rows, rank_by_counts
from nightledger.operators.sequences import SliceBoundaries, KeyedSequences
from nightledger.operators.skew import MIN_SLICE_ROWS_SETTING, HotKeys, lookup_join
from nightledger.session import session_settings, run_concurrently
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

NUM_ROWS = 60_000


def lopsided(spark, hot_key="-1", hot_time="id"):
    """Return a skewed DataFrame in which a third of the rows share one hot key."""
    return spark.range(0, NUM_ROWS, numPartitions=16).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id % 5000) as key",
        f"if(id % 3 = 0, {hot_time}, id) as time",
    )


def max_partition_size(df):
    return max(
        Counter(
            row.task for row in df.withColumn("task", spark_partition_id()).collect()
        ).values()
    )


@pytest.fixture
def many_tasks(spark):
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


def test_only_frequent_keys_are_hot(spark):
    df = lopsided(spark)
    assert HotKeys(df, "key").mark(df).where("_slices is not null").select(
        "key"
    ).distinct().collect() == [(-1,)]
    assert not HotKeys(df, "time")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, how):
    rng = random.Random(1)
    keys = [rng.choice([None, 1, 2, rng.randrange(50)]) for _ in range(600)]
    df = create_small_df(
        spark, [(key, rng.randrange(3)) for key in keys], "key int, a int"
    )
    lookup_df = create_small_df(
        spark,
        [(None, 0), (1, 1), (1, 1), (1, 2), *((k, k) for k in range(3, 30))],
        "key int, b int",
    )
    assert_same_rows(
        lookup_join(df, lookup_df, "key", how).collect(),
        df.join(lookup_df, "key", how).collect(),
    )


@pytest.mark.parametrize("hot_key", ["-1", "null"])
def test_lookup_join_distributes_duplicate_rows_across_partitions(
    spark, many_tasks, hot_key
):
    lookup_df = spark.range(-1, 5000).toDF("key")
    joined_df = lookup_join(
        lopsided(spark, hot_key, hot_time="0"), lookup_df, "key", "left"
    )
    assert max_partition_size(joined_df) < NUM_ROWS / 8


@pytest.mark.parametrize("hot_time", ["id", "id div 9000", "0", "null"])
def test_sequences_split_hot_key_across_tasks_for_any_time_distribution(
    spark, many_tasks, hot_time
):
    lagged_df = KeyedSequences(
        lopsided(spark, hot_time=hot_time), ["key"], ["time"]
    ).with_previous(2, "time")
    # Each window task writes one file, so the file row counts are the task row counts.
    rows_per_task = [pq.read_metadata(file).num_rows for file in lagged_df.inputFiles()]
    assert sum(rows_per_task) == NUM_ROWS and max(rows_per_task) < NUM_ROWS / 8


def test_plain_window_puts_hot_key_in_one_partition(spark, many_tasks):
    lagged_df = lopsided(spark).selectExpr(
        "lag(time) over (partition by key order by time)"
    )
    assert max_partition_size(lagged_df) >= NUM_ROWS / 3


def make_random_events(seed, num_timestamps):
    rng = random.Random(seed)
    keys = ["hot"] * 6 + ["warm"] * 3 + [None, *"abcdef"]
    return [
        (
            rng.choice(keys),
            rng.choice([None, *range(num_timestamps)]),
            rng.choice([None, 1, 2]),
        )
        for _ in range(90)
    ]


def group_and_sort_events(events):
    events_by_key = defaultdict(list)
    for event in sorted(
        events, key=lambda event: [(value is None, value) for value in event]
    ):
        events_by_key[event[0]].append(event)
    return [rows for key, rows in events_by_key.items() if key is not None]


@pytest.mark.parametrize(("seed", "times"), [(1, 1000), (2, 5), (3, 0)])
def test_previous_rows_are_found_across_slices_shorter_than_lag_depth(
    spark, seed, times
):
    events = make_random_events(seed, times)
    sequences = KeyedSequences(
        create_small_df(spark, events, "key string, time int, value int"),
        ["key"],
        ["time", "value"],
    )
    expected = [
        (*row, *(rows[i - lag][2] if i >= lag else None for lag in (1, 2, 3)), i + 1)
        for rows in group_and_sort_events(events)
        for i, row in enumerate(rows)
    ]
    assert_same_rows(
        sequences.with_previous(3, "value", position="place").collect(), expected
    )
    increasing_rows = [
        row[:4] for row in expected if None not in row[2:4] and row[2] > row[3]
    ]
    assert_same_rows(
        sequences.with_previous(1, "value", where="value > value_1").collect(),
        increasing_rows,
    )


def test_running_counts_span_slices_with_boundaries_from_another_dataset(spark):
    events = make_random_events(4, 1000)
    schema = "key string, time int, value int"
    boundaries = SliceBoundaries(
        create_small_df(spark, make_random_events(5, 100_000), schema),
        "key",
        along=["time"],
    )
    sequences = KeyedSequences(
        create_small_df(spark, events, schema), ["key"], ["time", "value"], boundaries
    )
    expected = [
        (*row, sum(event[2] == 2 for event in rows[: i + 1]))
        for rows in group_and_sort_events(events)
        for i, row in enumerate(rows)
    ]
    assert_same_rows(
        sequences.with_running_count("twos", "value = 2").collect(), expected
    )


def test_slice_boundaries_can_fall_in_dst_gap(spark):
    time_expr = (
        "timestamp_ntz'2024-03-31 00:00:00' + make_dt_interval(0, 0, id) as time"
    )
    minutes_df = spark.range(240).selectExpr("1 as key", "id", time_expr)
    numbered_df = KeyedSequences(minutes_df, ["key"], ["time"]).with_previous(
        1, "id", position="place"
    )
    assert_same_rows(
        numbered_df.select("id", "place").collect(), [(n, n + 1) for n in range(240)]
    )


def test_ties_share_a_rank(spark):
    rng = random.Random(6)
    counts = [(rng.randrange(3), rng.randrange(4)) for _ in range(60)]
    ranked_df = rank_by_counts(
        create_small_df(spark, counts, "a int, b int"), "rank", "a", "b"
    )
    assert_same_rows(
        ranked_df.collect(),
        [(*row, 1 + sum(other > row for other in counts)) for row in counts],
    )


def test_rows_are_numbered_across_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = number_rows(
            spark.range(300).selectExpr("id", "id % 2 as odd"), "place", "odd", "id"
        )
        assert_same_rows(
            numbered_df.collect(),
            [(n, n % 2, n // 2 + 150 * (n % 2)) for n in range(300)],
        )


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            lambda: 1 / 0,
            lambda: results.append(spark.range(5).agg(F.sum("id")).first()[0]),
        )
    assert results == [10]


def make_test_graph(chain_length):
    """Return (member, link) pairs for a shuffled chain, a hub with short chains attached, and small random clusters."""
    rng = random.Random(7)
    chain = rng.sample([f"c{n}" for n in range(chain_length)], chain_length)
    rows = [
        (member, f"link {n + offset}")
        for n, member in enumerate(chain)
        for offset in (0, 1)
    ]
    rows += [(f"h{n}", "hub") for n in range(60)]
    for n, step, offset in product(range(5), range(4), (0, 1)):
        rows.append((f"h{n}" + "é" * (step + offset), f"tail {n} {step}"))
    rows += [(f"r{rng.randrange(120)}", f"t{rng.randrange(120)}") for _ in range(110)]
    return rows + rows[:10]


def shortest_distances_from(memberships, source):
    distance_by_member, frontier = {source: 0}, {source}
    while frontier:
        links = {link for member, link in memberships if member in frontier}
        frontier = {
            member for member, link in memberships if link in links
        } - distance_by_member.keys()
        distance_by_member |= dict.fromkeys(
            frontier, max(distance_by_member.values()) + 1
        )
    return distance_by_member


def test_connected_components_of_graph_spanning_many_partitions(spark):
    memberships = make_test_graph(chain_length=400)
    members_by_component = defaultdict(set)
    for member, component_id in components(
        find_shared_links(
            create_small_df(spark, memberships, "member string, tie string")
        )
    ).collect():
        members_by_component[component_id].add(member)
    assert all(
        members == shortest_distances_from(memberships, component_id).keys()
        for component_id, members in members_by_component.items()
    )
    assert all(
        component_id == min(members)
        for component_id, members in members_by_component.items()
    )
    unassigned_members = {member for member, _ in memberships}.difference(
        *members_by_component.values()
    )
    assert all(
        len(shortest_distances_from(memberships, member)) == 1
        for member in unassigned_members
    )


def test_nearest_sources_through_chains_hubs_and_dense_subgraph(spark):
    mesh = [
        (f"d{n}", f"mesh {n // 4 + offset}") for n in range(48) for offset in range(4)
    ]
    memberships = [*make_test_graph(chain_length=30), *mesh, ("d0", "link 0")]
    sources = [
        "c3",
        "c11",
        "c20",
        "h1éé",
        "h2éé",
        "alone",
        *(f"r{n}" for n in range(0, 120, 9)),
    ]
    expected = {}
    for source in sources:
        for member, distance in shortest_distances_from(memberships, source).items():
            expected[member] = min(
                expected.get(member, (distance, source)), (distance, source)
            )
    links_df = find_shared_links(
        create_small_df(spark, memberships, "member string, tie string")
    )
    nearest_df = find_nearest_sources(
        links_df, create_small_df(spark, zip(sources), "member string")
    )
    assert_same_rows(
        nearest_df.select("member", "distance", "source").collect(),
        [(m, *nearest) for m, nearest in expected.items()],
    )


def test_long_chain_converges_in_logarithmic_number_of_passes(spark, monkeypatch):
    passes = []
    original_materialize = distances.materialize_counted
    monkeypatch.setattr(
        distances,
        "materialize_counted",
        lambda *args: passes.append(1) or original_materialize(*args),
    )
    chain_df = spark.range(5000).selectExpr(
        "string(id) as member", "explode(array(string(id), string(id + 1))) as tie"
    )
    with session_settings(spark, {MIN_SLICE_ROWS_SETTING: "25000"}):
        nearest_df = find_nearest_sources(
            find_shared_links(chain_df),
            create_small_df(spark, [("0",)], "member string"),
        )
    assert_same_rows(nearest_df.collect(), [(str(n), n, "0") for n in range(5000)])
    assert len(passes) <= 35
