"""Compare the operators with brute-force implementations on skewed data with one hot key."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from claimsift.operators import co_occurrence
from claimsift.operators.as_of import as_of_join
from claimsift.operators.graph import connected_components, find_nearest_origins
from claimsift.operators.look_back import TrailingWindowSpec, with_trailing_measures
from claimsift.operators.lookup import Lookup, attach
from claimsift.operators.quantiles import (
    approximate_percentiles,
    column_statistics,
    exact_quantiles,
)
from claimsift.operators.running import rows_at_ranks, with_running_aggregates
from claimsift.operators.slices import Slices
from claimsift.session import create_small_dataframe
from claimsift.sources.scratch import materialize
from tests.support import assert_same_rows, collect_by_id, configured, get_physical_plan

SKEWED_KEYS = (
    ["hot"] * 12 + [None] * 5 + [""] * 2 + [f"k{index}" for index in range(11)]
)


@pytest.fixture(scope="module")
def records():
    rng = random.Random(1)
    start = datetime(2024, 3, 1)

    def sample_timestamp():
        timestamp = start + timedelta(
            days=rng.randrange(60), minutes=rng.choice([0, 0, rng.randrange(1440)])
        )
        return rng.choice([None, start + timedelta(days=9), *[timestamp] * 6])

    def sample_amount():
        return rng.choice([None, 5.0, rng.uniform(-50, 500), rng.uniform(0, 1)])

    return [
        (f"c{index:04d}", rng.choice(SKEWED_KEYS), sample_timestamp(), sample_amount())
        for index in range(900)
    ]


@pytest.fixture(scope="module")
def rows(spark, records):
    return create_small_dataframe(
        spark,
        records,
        "claim_id string, key string, claim_date timestamp_ntz, claim_amount double",
    )


def test_large_groups_are_split_into_balanced_ordered_slices(rows, as_if_huge):
    slices = Slices.find(rows, ["key"], ["claim_id"])
    assignments = sorted(
        slices.assign(rows, "slice").select("claim_id", "key", "slice").collect()
    )
    hot_key_slices = [row.slice for row in assignments if row.key == "hot"]
    assert hot_key_slices == sorted(hot_key_slices)
    assert (
        max(Counter((row.key, row.slice) for row in assignments).values())
        < len(assignments) / 10
    )


def test_small_tables_are_not_sliced(rows):
    assert not Slices.find(rows, ["key"], ["claim_id"]).any_cut


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_window_functions(rows, as_if_huge, keys):
    slices = Slices.find(rows, keys, ["claim_id"])
    assert slices.any_cut
    running_window = Window.partitionBy(*keys).orderBy("claim_id")
    expected_df = rows.withColumns(
        {
            "billed": F.coalesce(F.sum("claim_amount").over(running_window), F.lit(0)),
            "largest": F.max("claim_amount").over(running_window),
            "claims": F.count("*").over(Window.partitionBy(*keys)),
        }
    )
    measures = {
        "sums": {"billed": "claim_amount"},
        "maxima": {"largest": "claim_amount"},
    }
    assert_same_rows(
        with_running_aggregates(rows, slices, **measures, totals={"claims": F.lit(1)}),
        expected_df,
    )


def test_rows_at_ranks_finds_first_middle_and_last(rows, records, as_if_huge):
    slices = Slices.find(rows, ["key"], ["claim_id"])
    actual_df = rows_at_ranks(
        rows, slices, ["0", "group_size DIV 2", "group_size - 1", "group_size"]
    )
    groups = [
        sorted(record[0] for record in records if record[1] == key)
        for key in set(SKEWED_KEYS)
    ]
    expected = {
        ids[rank]: rank for ids in groups for rank in (0, len(ids) // 2, len(ids) - 1)
    }
    assert collect_by_id(actual_df, "first_rank") == expected


def test_exact_quantiles_match_numpy(rows, records, as_if_huge):
    levels = {"lowest": 0.0, "third": 1 / 3, "median": 0.5, "q99": 0.99, "highest": 1.0}
    actual = exact_quantiles(rows, ["key"], "claim_amount", levels).collect()
    assert {row.key for row in actual} == set(SKEWED_KEYS)
    for key, *quantiles in actual:
        values = [
            amount
            for _, record_key, _, amount in records
            if record_key == key and amount is not None
        ]
        assert quantiles == pytest.approx(
            np.quantile(values, list(levels.values())), abs=1e-9
        )


def test_column_statistics_return_row_for_empty_table(rows):
    (row,) = column_statistics(
        rows.limit(0), ["claim_amount"], {"median": 0.5}
    ).collect()
    assert tuple(row) == ("claim_amount", 0, None, None, None, None, None)


def test_approximate_percentiles_are_within_rank_error(spark):
    df = spark.range(50_000).selectExpr(
        "double(id * 7919 % 50000) AS amount", "double(NULL) AS blank"
    )
    for row in approximate_percentiles(df, ["amount", "blank"], [25, 50, 99]).collect():
        if row.column_name == "blank":
            assert (row.value_count, row.estimate) == (0, None)
        else:
            assert (row.value_count, row.estimate) == (
                50_000,
                pytest.approx(row.percentile * 500, abs=10),
            )


@pytest.mark.parametrize("nulls_match", [False, True])
def test_large_lookup_uses_salted_join_instead_of_broadcast(
    rows, records, as_if_huge, nulls_match
):
    joined_df = attach(rows, Lookup(["key"], rows.groupBy("key").count(), nulls_match))
    assert "Broadcast" not in get_physical_plan(
        joined_df
    ) and "_slice" in get_physical_plan(joined_df)
    assert joined_df.columns == [*rows.columns, "count"]
    key_counts = Counter(record[1] for record in records)
    expected = [
        (claim_id, key_counts[key] if key is not None or nulls_match else None)
        for claim_id, key, *_ in records
    ]
    assert sorted(joined_df.select("claim_id", "count").collect()) == expected


def test_small_lookup_is_broadcast(rows):
    assert "BroadcastHashJoin" in get_physical_plan(
        attach(rows, Lookup(["key"], rows.groupBy("key").count()))
    )


def test_large_lookup_is_not_shuffled_for_small_batch(spark):
    lookup_df = materialize(
        spark.range(100_000).selectExpr("string(id) AS key", "-id AS value")
    )
    batch_df = create_small_dataframe(
        spark,
        [("a", "7"), ("b", "7"), ("c", None), ("d", "x")],
        "claim_id string, key string",
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        joined_df = attach(batch_df, Lookup(["key"], lookup_df))
        assert "hashpartitioning" not in get_physical_plan(joined_df)
    assert collect_by_id(joined_df, "value") == {"a": -7, "b": -7, "c": None, "d": None}


def test_trailing_measures_match_brute_force_across_slices(rows, records, as_if_huge):
    spec = TrailingWindowSpec(
        "key", gap="gap", counts={"day": 1, "weeks": 21}, means={"few": 3, "many": 150}
    )
    actual = with_trailing_measures(rows, spec).collect()
    assert len(actual) == len(records)
    sorted_records = sorted(
        records, key=lambda record: (record[2] or datetime.max, record[0])
    )
    for row in actual:
        timeline = [record for record in sorted_records if record[1] == row.key]
        frame = timeline[: [record[0] for record in timeline].index(row.claim_id) + 1]
        has_key_and_date = row.key is not None and row.claim_date is not None
        gap = (
            (row.claim_date - frame[-2][2]) / timedelta(days=1)
            if has_key_and_date and len(frame) > 1
            else 0
        )
        assert row.gap == pytest.approx(gap)
        for name, days in spec.counts.items():
            assert row[name] == (
                sum(row.claim_date - r[2] < timedelta(days) for r in frame)
                if has_key_and_date
                else None
            )
        for name, size in spec.means.items():
            amounts = [record[3] for record in frame[-size:] if record[3] is not None]
            assert row[name] == (
                pytest.approx(fmean(amounts))
                if amounts and row.key is not None
                else None
            )


def test_trailing_measures_shuffle_once_without_large_groups(rows):
    measures_df = with_trailing_measures(
        rows, TrailingWindowSpec("key", gap="gap", counts={"week": 7}, means={"few": 3})
    )
    assert get_physical_plan(measures_df).count("Exchange") == 1


def test_as_of_join_finds_state_at_or_before_each_probe(spark, as_if_huge):
    timeline_df = create_small_dataframe(
        spark,
        [("a", time, -time) for time in range(10, 200, 10)],
        "key string, at long, state int",
    )
    probes = [(f"p{time}", "a", time) for time in range(220)] + [
        ("other", "b", 50),
        ("keyless", None, 50),
    ]
    probes_df = create_small_dataframe(
        spark, probes, "claim_id string, key string, at long"
    )
    joined_df = as_of_join(probes_df, timeline_df, "key", "at", "found")
    expected = {
        name: -min(190, time // 10 * 10) if key == "a" and time >= 10 else None
        for name, key, time in probes
    }
    assert collect_by_id(joined_df, "found.state") == expected


def test_co_occurrences_count_each_pair_once_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(co_occurrence, "TILE_SIZE", 4)
    groups = {"all": range(30), "some": range(0, 30, 3), "two": (1, 2), "one": (7,)}
    members = [
        (name, member, len(group)) for name, group in groups.items() for member in group
    ]
    pairs_df = co_occurrence.count_co_occurrences(
        create_small_dataframe(spark, members, "g string, m int, size int"),
        "g",
        "m",
        "size",
    )
    expected = Counter(
        pair for group in groups.values() for pair in combinations(group, 2)
    )
    assert sorted(pairs_df.collect()) == sorted(
        (*pair, count) for pair, count in expected.items()
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_connected_components_of_long_shuffled_chain_star_and_cycle(
    spark, broadcast_limit
):
    chain = random.Random(2).sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((50, leaf) for leaf in range(20, 40)),
        (1, 2),
        (2, 3),
        (3, 1),
        (2, 1),
        (3, 3),
    ]
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        actual = sorted(
            connected_components(
                create_small_dataframe(spark, edges, "one int, other int")
            ).collect()
        )
    components = [(1, 2, 3), (*range(20, 40), 50), sorted(chain)]
    assert actual == [(node, nodes[0]) for nodes in components for node in nodes]


def test_connected_components_use_joins_even_for_small_graphs(spark, monkeypatch):
    edges_df = create_small_dataframe(
        spark, [(4, 3), (3, 2), (2, 1), (9, 7), (9, 8)], "one int, other int"
    )
    for method_name in ("coalesce", "mapInArrow"):
        monkeypatch.setattr(
            type(edges_df),
            method_name,
            lambda *_: pytest.fail("The links went to one Python task"),
        )
    assert dict(connected_components(edges_df).collect()) == {
        1: 1,
        2: 1,
        3: 1,
        4: 1,
        7: 7,
        8: 7,
        9: 7,
    }
    assert connected_components(edges_df.limit(0)).collect() == []


def test_nearest_origins_follow_long_chains_break_ties_and_skip_cycles(spark):
    chain = [f"n{index}" for index in range(150)]
    edges = [
        ("b", "n0"),
        ("a", "n0"),
        *zip(chain, chain[1:]),
        ("n149", "n100"),
        ("x", "y"),
        ("y", "x"),
        ("y", "n3"),
    ]
    alternate_path = [f"m{index}" for index in range(40)]
    edges += [
        ("c", "m0"),
        *zip(alternate_path, alternate_path[1:]),
        ("m39", "n60"),
        ("n20", "n62"),
    ]
    origins_df = create_small_dataframe(
        spark, [("a",), ("b",), ("c",), ("alone",)], "node string"
    )
    expected = frontier = {name: (0, name) for name in ("a", "b", "c", "alone")}
    while frontier:
        candidates = [
            (frontier[source], target) for source, target in edges if source in frontier
        ]
        frontier = {
            node: (depth + 1, origin)
            for (depth, origin), node in sorted(candidates)[::-1]
            if node not in expected
        }
        expected = expected | frontier
    actual_df = find_nearest_origins(
        create_small_dataframe(spark, edges, "source string, target string"), origins_df
    )
    assert sorted(actual_df.collect()) == sorted(
        (node, *path) for node, path in expected.items()
    )


def test_nearest_origins_write_each_path_once(spark):
    edges = [
        (f"{level}{source}", f"{level + 1}{target}")
        for level in range(4)
        for source in "ab"
        for target in "ab"
    ]
    origins_df = create_small_dataframe(spark, [("0a",), ("0b",)], "node string")
    actual_df = find_nearest_origins(
        create_small_dataframe(spark, edges, "source string, target string"), origins_df
    )
    assert (
        spark.read.parquet(*actual_df.inputFiles()).count() == actual_df.count() == 10
    )


def test_nearest_origins_do_not_broadcast_large_frontier(spark, monkeypatch):
    edges_df = materialize(
        spark.range(6_000).selectExpr("id AS source", "id + 6000 AS target")
    )
    broadcast_row_counts = []
    monkeypatch.setattr(
        F, "broadcast", lambda df: broadcast_row_counts.append(df.count()) or df
    )
    actual_df = find_nearest_origins(edges_df, edges_df.selectExpr("source AS node"))
    assert sorted(actual_df.collect()) == [
        (node, node // 6_000, node % 6_000) for node in range(12_000)
    ]
    assert sum(broadcast_row_counts) == 0
