"""Tests comparing the generic operators with brute-force implementations on skewed, multi-partition input."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from functools import reduce
from itertools import accumulate
from operator import add

import pytest
from pyspark.sql.functions import col, spark_partition_id

from stationlake.operators.combine import run_concurrently
from stationlake.operators.components import connected_components
from stationlake.operators.dedupe import first_per_key
from stationlake.operators.nearest import nearest_neighbours
from stationlake.operators.ordered_sum import ordered_sums
from stationlake.operators.salting import hot_keys, salted_lookup
from stationlake.operators.segments import with_preceding_total
from stationlake.operators.spreading import propagate_means
from tests.builders import make_df, values

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_first_per_key_deduplicates_and_preserves_nulls(spark):
    df = make_df(
        spark,
        "key int, turn int, value int",
        [(1, 2, 20), (1, 1, None), (1, 1, None), (None, 3, 30)],
    )
    assert set(values(first_per_key(df, ["key"], ["turn"]))) == {
        (1, 1, None),
        (None, 3, 30),
    }


def test_salted_lookup_matches_left_join_and_splits_hot_key(spark, session_settings):
    session_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.enabled": "false",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    rows = [(7 if i % 2 else i, i) for i in range(6000)] + [
        (None, 1),
        (None, 1),
        (-1, None),
    ]
    df = make_df(spark, "key long, number int", rows)
    lookup_df = make_df(
        spark,
        "key int, name string",
        [(None, "nobody"), *((key, f"n{key}") for key in range(6000))],
    )
    joined_df = salted_lookup(df, lookup_df, "key", col("number"))
    actual = values(joined_df.withColumn("task", spark_partition_id()))

    assert Counter(row[:-1] for row in actual) == Counter(
        values(df.join(lookup_df, "key", "left"))
    )
    assert max(Counter(row[-1] for row in actual).values()) < len(rows) / 6
    assert hot_keys(df, "key").count() == 1
    assert salted_lookup(df.limit(0), lookup_df, "key", col("number")).isEmpty()


def test_preceding_totals_accumulate_across_segments(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["big"] * 8 + ["small", None]), i**3, rng.randrange(9))
        for i in range(-300, 300)
    ]
    totals_df = with_preceding_total(
        make_df(spark, "name string, turn bigint, amount int", rows),
        "before",
        col("amount"),
        ["turn"],
        ["name"],
    )
    expected = {}
    for name in ("big", "small", None):
        sort_keys, amounts = zip(
            *((sort_key, amount) for group, sort_key, amount in rows if group == name)
        )
        expected.update(zip(sort_keys, accumulate(amounts, initial=0)))
    assert dict(values(totals_df, "turn", "before")) == expected


@pytest.mark.parametrize("block_size", [100, 100_000])
def test_ordered_sums_match_sequential_sum_exactly(spark, block_size):
    rng = random.Random(2)
    groups = {
        "readings": [rng.randrange(-500, 4000) / 100 for _ in range(2000)],
        "cancelling": [rng.choice([1e16, -1e16, 1.0, 0.1]) for _ in range(350)],
        "single": [17.915],
    }
    terms = [
        (name, position, term)
        for name, group in groups.items()
        for position, term in enumerate(group)
    ]
    rng.shuffle(terms)
    sums_df = ordered_sums(
        make_df(spark, "group string, position bigint, term double", terms), block_size
    )
    assert dict(values(sums_df)) == {
        name: reduce(add, group) for name, group in groups.items()
    }


def haversine_metres(a, b):
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    h = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    )
    return round(2 * 6_371_000 * math.asin(math.sqrt(min(h, 1))))


def make_skewed_points():
    rng = random.Random(3)
    return [
        *[(-26.2, 28.04)] * 150,
        *(
            (-26.2 + rng.randrange(30) / 1e6, 28.04 + rng.randrange(30) / 1e6)
            for _ in range(100)
        ),
        *((rng.gauss(-34, 0.01), rng.gauss(18, 0.01)) for _ in range(100)),
        *((rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)),
        *((rng.uniform(-1, 1), rng.choice([-179.99, 179.99])) for _ in range(20)),
        *((rng.choice([90, 89.999]), rng.uniform(-180, 180)) for _ in range(20)),
    ]


@pytest.mark.parametrize(
    "coordinates", [make_skewed_points(), [(0, 0), (0, 180), (1, 1)], [(5, 5)]], ids=len
)
def test_nearest_neighbours_match_brute_force(spark, coordinates):
    ids = random.Random(4).sample(range(-1000, 1000), len(coordinates))
    points = dict(zip(ids, coordinates))
    expected = []
    for src_id, src in points.items():
        distances = sorted(
            (haversine_metres(src, dst), dst_id)
            for dst_id, dst in points.items()
            if dst_id != src_id
        )
        expected += [
            (src_id, rank, dst_id, metres)
            for rank, (metres, dst_id) in enumerate(distances[:5], start=1)
        ]

    df = make_df(
        spark,
        "id bigint, lat double, lon double",
        [(src_id, *src) for src_id, src in points.items()],
    )
    assert sorted(values(nearest_neighbours(df, 5))) == sorted(expected)


def test_connected_components_handles_chains_stars_and_separate_graphs(spark):
    chain = list(range(200))
    star = list(range(1000, 1100))
    ring = random.Random(5).sample(range(2**60, 2**60 + 500), 50)
    edges = [
        *(("one", a, b) for a, b in zip(chain, chain[1:])),
        *(("one", leaf, star[50]) for leaf in star),
        *(("one", a, b) for a, b in zip(ring, ring[1:] + ring[:1])),
        *[("two", 0, 1), ("two", 1, 0), ("two", 2, 1000)],
    ]
    members = defaultdict(list)
    for graph, node, component in values(
        connected_components(make_df(spark, "graph string, a bigint, b bigint", edges))
    ):
        members[graph, component].append(node)

    assert all(component in nodes for (_, component), nodes in members.items())
    actual = sorted((graph, sorted(nodes)) for (graph, _), nodes in members.items())
    assert actual == [
        ("one", chain),
        ("one", star),
        ("one", sorted(ring)),
        ("two", [0, 1]),
        ("two", [2, 1000]),
    ]


def test_means_propagate_one_hop_per_iteration(spark):
    rng = random.Random(6)
    known = {node: rng.randrange(-9, 9) for node in range(15)}
    sources = {node: rng.sample(range(80), 2) for node in range(15, 80)} | {
        100: [101],
        101: [100],
    }
    edges = [
        ("day", node, source, known.get(source))
        for node in sources
        for source in sources[node]
    ]

    expected = []
    for iteration in range(1, len(sources)):
        incoming = {
            node: [known[s] for s in sources[node] if s in known]
            for node in sources.keys() - known.keys()
        }
        for node, source_values in filter(lambda item: item[1], incoming.items()):
            mean = Fraction(sum(source_values), len(source_values))
            known[node] = int(mean + Fraction(1 if mean > 0 else -1, 2))
            expected.append(("day", node, known[node], iteration, len(source_values)))

    filled_df = propagate_means(
        make_df(spark, "graph string, node bigint, source bigint, value bigint", edges)
    )
    assert sorted(values(filled_df)) == sorted(expected)
    assert max(row[3] for row in expected) > 2


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]
