"""Test generic operators against brute-force results, with and without skewed-group splitting."""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from gaugeworks.operators.asof import join_nearest
from gaugeworks.operators.bloom import BloomFilter, get_block_count
from gaugeworks.operators.components import connected_components
from gaugeworks.operators.groups import SkewAwareGroups
from gaugeworks.operators.joins import with_first_matching_rule
from gaugeworks.operators.matching import match_by_priority
from gaugeworks.operators.numbering import assign_row_numbers
from gaugeworks.operators.quantiles import compute_exact_medians, with_median_and_mad
from gaugeworks.operators.runs import with_runs
from tests.support.frames import make_dataframe, tuples
from tests.support.service_model import group_by_key, median_and_mad


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return ``(key, seq, value)`` rows with two hot keys (one null) and varied run lengths."""
    rng, values = Random(1), []
    while len(values) < 150:
        values += [rng.choice([None, 1.0, 2.0, rng.random()])] * rng.choice(
            [1, 1, 2, 5, 17]
        )
    keys = [1, 1, 1, None] * 36 + [2, 2, 2, 3, 4, 4]
    return [(key, seq * 7, value) for seq, (key, value) in enumerate(zip(keys, values))]


@pytest.fixture
def groups(spark, rows, group_limit) -> SkewAwareGroups:
    df = make_dataframe(
        spark, "key long, seq long, value double", Random(2).sample(rows, len(rows))
    )
    return SkewAwareGroups.of(df, ["key"], ["seq"])


def iter_rows_with_group(rows: list[tuple]):
    """Yield ``(seq, index in group, group sequence numbers, group values)`` for each row."""
    for group_rows in group_by_key(rows, lambda row: row[0]).values():
        _, sequences, values = zip(*group_rows)
        yield from (
            (seq, index, sequences, list(values)) for index, seq in enumerate(sequences)
        )


def test_window_columns_match_brute_force(groups, rows):
    result = (
        groups.with_position("place")
        .with_aggregates(size=F.count("*"))
        .with_sum_before("total", "seq")
        .with_max_before("peak", "value")
        .with_next_filled("upcoming", "value")
        .with_repeats("repeats", "value", "seq")
    )
    expected = [
        (
            seq,
            index + 1,
            len(values),
            sum(sequences[:index]),
            max(filter(None, values[:index]), default=None),
            next(filter(None, values[index + 1 :]), None),
            values[index] in values[:index],
        )
        for seq, index, sequences, values in iter_rows_with_group(rows)
    ]
    assert tuples(result.rows.drop("key", "value")) == sorted(expected)


def test_runs_match_brute_force(groups, rows):
    expected = []
    for seq, index, sequences, values in iter_rows_with_group(rows):
        start = index
        while (
            start and values[index] is not None and values[start - 1] == values[index]
        ):
            start -= 1
        expected.append((seq, index - start + 1, sequences[start]))
    result_df = with_runs(groups, "value", "seq").rows
    assert tuples(result_df, "seq", "run_position", "run_start") == sorted(expected)


def test_medians_are_exact(spark, group_limit):
    rng = Random(3)
    series = {
        size: [None] * 5 + [rng.gauss(0, 1) for _ in range(size)]
        for size in (0, 1, 20, 21)
    }
    df = make_dataframe(
        spark, "key long, value double", [(k, v) for k in series for v in series[k]]
    )
    result_df = (
        with_median_and_mad(SkewAwareGroups.of(df, ["key"]), "value")
        .rows.drop("value")
        .distinct()
    )
    assert tuples(result_df) == [
        (key, len(values), *median_and_mad(values)) for key, values in series.items()
    ]


def test_large_group_median_is_exact_after_sketch_pruning(spark):
    df = spark.range(0, 300_001, 1, 16).selectExpr("id % 3 AS key", "tan(id) AS value")
    result_df = compute_exact_medians(df, ["key"], F.col("value"), "median")
    assert tuples(result_df) == tuples(df.groupBy("key").agg(F.median("value")))


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(400_000).withColumn(
        "padding", F.sha2(F.col("id").cast("string"), 256)
    )
    numbered_df, count = assign_row_numbers(df, [F.desc("id")], "place")
    assert numbered_df.rdd.getNumPartitions() > 1
    assert (
        count
        == numbered_df.filter(F.col("place") == 400_000 - F.col("id")).count()
        == 400_000
    )


@pytest.mark.parametrize(("before", "after"), [(2, 2), (0, 3)])
def test_asof_join_matches_nearest_row_within_tolerance(
    spark, group_limit, before, after
):
    rng, start = Random(4), datetime(2024, 1, 1)
    left_rows, right_rows = (
        [(rng.choice("aab"), rng.randrange(40), row_id) for row_id in range(count)]
        for count in (50, 16)
    )
    expected = []
    for left_key, left_ts, left_id in left_rows:
        candidates = [
            (abs(right_ts - left_ts), right_ts, right_id)
            for right_key, right_ts, right_id in right_rows
            if right_key == left_key and -before <= right_ts - left_ts <= after
        ]
        expected.append((left_id, min(candidates)[2] if candidates else None))
    left_df, right_df = (
        make_dataframe(
            spark,
            "key string, ts timestamp, id long",
            [
                (key, start + timedelta(seconds=offset), row_id)
                for key, offset, row_id in side
            ],
        )
        for side in (left_rows, right_rows)
    )
    joined_df = join_nearest(left_df, right_df, ["key"], "ts", "id", before, after)
    assert tuples(joined_df.selectExpr("id", "partner.id AS partner")) == expected


def test_prefix_matching_prefers_first_rule_over_longest_prefix(spark):
    rules = [
        ("t", "A.TR12", 5),
        ("t", "A.TR1", 3),
        ("t", "A.TR1", 4),
        ("t", "%", 1),
        ("u", "", 9),
    ]
    prefix_cases = [
        ("t", "A.TR12.FREQ"),
        ("t", "A.TR"),
        ("t", "a.tr1"),
        ("u", "x"),
        ("v", "A.TR1"),
    ]
    exact_cases = [("t", "A.TR12"), ("t", "A.TR12.FREQ"), ("u", "x"), ("u", None)]
    inputs = [(*case, True) for case in prefix_cases] + [
        (*case, False) for case in exact_cases
    ]
    result_df = with_first_matching_rule(
        make_dataframe(spark, "scope string, text string, by_prefix boolean", inputs),
        make_dataframe(
            spark, "scope string, pattern string, rule int", [*rules, ("u", None, 0)]
        ),
        *("scope", F.col("text"), F.col("by_prefix")),
    )
    assert result_df.count() == len(inputs)
    assert tuples(result_df.dropna(subset="rule")) == [
        ("t", "A.TR12", False, 5),
        ("t", "A.TR12.FREQ", True, 3),
        ("u", "x", True, 9),
    ]


@pytest.mark.parametrize(
    ("n_blocks", "most_mistaken"), [(get_block_count(10_000), 100), (20, 30_000)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, n_blocks, most_mistaken
):
    df = spark.range(40_000).selectExpr("nullif(id, 0) AS id", "string(id % 4) AS kind")
    bloom_filter = BloomFilter.of(df.filter("kind = '0'"), ["id", "kind"], n_blocks)
    filtered_df = bloom_filter.screen(df, ["id", "kind"])
    assert filtered_df.filter("kind = '0'").count() == 10_000
    assert filtered_df.filter("kind != '0'").count() <= most_mistaken
    assert bloom_filter.blocks.count() <= n_blocks


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = Random(5).sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *[(1099, leaf) for leaf in range(1000, 1100)]]
    result_df = connected_components(
        make_dataframe(spark, "a long, b long", edges), "a", "b"
    )
    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 1000) for node in range(1001, 1100)
    ]
    assert tuples(result_df) == expected


def test_priority_matching_equals_sequential_greedy_matching(spark, group_limit):
    rng = Random(6)
    chain_edges = [("a", f"n{step // 2}", f"c{(step + 1) // 2}") for step in range(18)]
    random_edges = [
        ("b", f"n{rng.randrange(8)}", f"n{rng.randrange(8)}") for _ in range(25)
    ]
    edges = [
        (*edge, rank)
        for rank, edge in enumerate(dict.fromkeys(chain_edges + random_edges))
    ]
    expected = []
    for edge in edges:
        site_matches = [match for match in expected if match[0] == edge[0]]
        if not any(
            match[1] == edge[1] or match[2] == edge[2] for match in site_matches
        ):
            expected.append(edge)
    df = make_dataframe(
        spark, "site string, name string, code string, priority long", edges
    )
    assert tuples(match_by_priority(df, "site")) == sorted(expected)
