"""Test approximate aggregates against error bounds, and models on held-out or synthetic data."""

from __future__ import annotations

import math
import statistics
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from gaugeworks import plain_sql
from gaugeworks.learning import queries as learning
from gaugeworks.learning.anomalies import score_readings
from gaugeworks.learning.signal_labels import suggest_labels
from gaugeworks.operators.groups import MAX_GROUP_ROWS_SETTING
from gaugeworks.quality.queries import approx_distinct_readings
from gaugeworks.series.queries import approx_robust_stats
from gaugeworks.snapshot import Snapshot
from tests.support import plant
from tests.support.awkward import generate_edge_case_tables
from tests.support.frames import (
    make_dataframe,
    records,
    run_sql,
    settings,
    tuples,
    write_snapshot,
)
from tests.support.service_model import group_by_key

STORE_SCHEMA = "reading_id long, tag_id long, ts timestamp, value double"
ALTERNATE_CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, spark, data_root, tmp_path_factory) -> Path:
    if request.param == "sample":
        return data_root / "sf0.01"
    return write_snapshot(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=5)
    )


def test_distinct_counts_are_within_five_percent(spark, folder):
    readings = run_sql(folder, plain_sql.build_statement("parsed_readings"))
    keys_by_tenant_month = group_by_key(
        (
            ((row["tenant"], month), row["tag_id"], row["ts"])
            for row in readings
            for month in (f"{row['received_at']:%Y-%m}", "all")
            if None not in (row["tag_id"], row["ts"])
        ),
        lambda entry: entry[0],
    )
    actual = tuples(approx_distinct_readings(spark, str(folder)))
    assert len(actual) == len(keys_by_tenant_month)
    for tenant, month, n_rows, n_tags, n_keys in actual:
        entries = keys_by_tenant_month[tenant, month]
        assert n_rows == len(entries)
        assert n_tags == pytest.approx(
            len({entry[1] for entry in entries}), rel=0.05, abs=2
        )
        assert n_keys == pytest.approx(len(set(entries)), rel=0.05, abs=2)


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    def assert_within_rank_error(
        estimate: float, values: list[float], quantile: float
    ) -> None:
        ordered, n = sorted(values), len(values)
        low = math.floor((quantile - 0.005) * n)
        high = math.ceil((quantile + 0.005) * n) + 1
        assert ordered[max(low, 1) - 1] <= estimate <= ordered[min(high, n) - 1]

    sql = "SELECT tag_id, list(value) AS seen FROM sensor_readings WHERE isfinite(value) GROUP BY 1"
    values_by_tag = {row["tag_id"]: row["seen"] for row in run_sql(folder, sql)}
    actual = tuples(approx_robust_stats(spark, str(folder)))
    assert {row[0] for row in actual} == set(values_by_tag) - {None}
    for tag_id, n_values, p01, median, p99, mad in actual:
        assert n_values == len(values_by_tag[tag_id])
        for estimate, quantile in ((p01, 0.01), (median, 0.5), (p99, 0.99)):
            assert_within_rank_error(estimate, values_by_tag[tag_id], quantile)
        assert_within_rank_error(
            mad, [abs(value - median) for value in values_by_tag[tag_id]], 0.5
        )


def test_clusters_are_compact_consistent_and_deterministic(spark, folder):
    actual = tuples(learning.cluster_tag_behaviour(spark, str(folder)))
    readings = run_sql(folder, plain_sql.build_statement("distinct_samples"))
    samples = group_by_key(readings, lambda row: row["tag_id"])
    assert [row[0] for row in actual] == sorted(
        tag for tag in samples if len(samples[tag]) >= 10
    )
    centroids = {row[4:] for row in actual}
    for tag_id, level, spread, _, *centroid in actual:
        values = [sample["value"] for sample in samples[tag_id]]
        mean = statistics.fmean(values)
        assert level == pytest.approx(math.copysign(math.log1p(abs(mean)), mean))
        assert spread == pytest.approx(math.log1p(statistics.pstdev(values)))
        assert tuple(centroid) == min(
            centroids, key=lambda c: math.dist(c, (level, spread))
        )

    def compute_centroid(rows: list[tuple]) -> list[float]:
        return [statistics.fmean(row[axis] for row in rows) for axis in (1, 2)]

    for cluster_no, members in group_by_key(actual, lambda row: row[3]).items():
        assert (
            0 <= cluster_no < 8
            and math.dist(compute_centroid(members), members[0][4:]) < 0.05
        )
    global_centroid = compute_centroid(actual)
    within_cluster_sse = sum(math.dist(row[1:3], row[4:]) ** 2 for row in actual)
    assert (
        within_cluster_sse
        <= sum(math.dist(row[1:3], global_centroid) ** 2 for row in actual) / 4
    )
    with settings(spark, ALTERNATE_CLUSTER_CONF):
        rerun = tuples(
            learning.cluster_tag_behaviour(spark, str(folder)), "tag_id", "cluster_no"
        )
    assert rerun == [(row[0], row[3]) for row in actual]


def test_label_accuracy_beats_majority_baseline_on_held_out_sensors(spark, data_root):
    snapshot = Snapshot(spark, str(data_root / "sf0.01"))
    suggestions = suggest_labels(
        snapshot.table("sensor_readings"), snapshot.table("sensor_tags")
    )
    rows = tuples(suggestions.tags)
    label_counts = Counter(row[2] for row in rows if row[2] is not None)
    assert label_counts.total() >= 100
    assert (
        suggestions.accuracy()
        >= max(label_counts.values()) / label_counts.total() + 0.5
    )
    assert {row[3] for row in rows} <= set(label_counts)
    with settings(spark, ALTERNATE_CLUSTER_CONF):
        assert tuples(learning.learn_signal_labels(spark, snapshot.folder)) == rows


def test_predictions_have_no_label_leakage(spark):
    readings_df = make_dataframe(
        spark, STORE_SCHEMA, [(n, n % 2, plant.AS_OF, n % 2 * 1e6) for n in range(20)]
    )

    def predict_labels(*labels: str) -> list[tuple]:
        tag_rows = [(tag_id, "name", label) for tag_id, label in enumerate(labels)]
        tags_df = make_dataframe(
            spark, "tag_id long, name string, signal_label string", tag_rows
        )
        return tuples(
            suggest_labels(readings_df, tags_df).tags, "known_label", "predicted_label"
        )

    assert predict_labels("flow", "heat") == [("flow", "heat"), ("heat", "flow")]
    assert predict_labels("flow", "name") == [(None, "flow"), ("flow", None)]


def test_predicts_hundreds_of_distinct_labels(spark):
    ids_df = spark.range(600 * 3 * 10).selectExpr(
        "id AS reading_id", "id div 10 AS tag_id"
    )
    value = F.expr(
        "pow(1.2D, tag_id div 3 + 20) * (1 + reading_id % 10 / 1e4 + tag_id % 3 / 1e3)"
    )
    readings_df = ids_df.withColumns(
        {"ts": F.timestamp_seconds("reading_id"), "value": value}
    )
    tags_df = spark.range(600 * 3).selectExpr(
        "id tag_id", "'' name", "hex(id div 3) signal_label"
    )
    assert suggest_labels(readings_df, tags_df).accuracy() == 1


@pytest.mark.parametrize(
    "first_second", [0, 8], ids=["within ten seconds", "across the ten"]
)
def test_detects_injected_anomalies(spark, first_second):
    """Four sensors track the same load; anomalies are injected by occasionally negating it for one."""
    rng, rows, injected_ids = Random(1), [], set()
    for step in range(400):
        load = math.sin(step / 9)
        for tag_id, gain in enumerate([5, -2, 40, 1]):
            is_injected = (
                abs(load) > 0.8 and step % 12 == tag_id * 3 and rng.random() < 0.25
            )
            value = 100 + gain * ((-load if is_injected else load) + rng.gauss(0, 0.08))
            ts = datetime(2024, 1, 1) + timedelta(
                minutes=step, seconds=first_second + tag_id
            )
            injected_ids |= {len(rows)} if is_injected else set()
            rows.append((len(rows), tag_id, ts, value))
    tags_df = make_dataframe(
        spark, "tag_id long, equipment_id long", [(tag_id, 7) for tag_id in range(4)]
    )
    readings_df = make_dataframe(spark, STORE_SCHEMA, rows)
    scored_df = score_readings(readings_df, tags_df, plant.RULES)
    assert scored_df.filter("n_peers > 0").count() == len(
        rows
    ), "every reading is healthy and scored"
    flagged_ids = {
        reading_id
        for (reading_id,) in tuples(scored_df.filter("is_anomaly"), "reading_id")
    }
    assert len(injected_ids) >= 8 and injected_ids <= flagged_ids
    assert len(flagged_ids - injected_ids) <= len(injected_ids) / 4


def test_scores_for_large_equipment_are_independent_of_group_row_limit(spark):
    readings_df = spark.range(6000 * 30).selectExpr(
        "id AS reading_id",
        "id % 6000 AS tag_id",
        "timestamp_seconds(1704067209 + id div 6000 * 60 + id % 3) AS ts",
        "100 + sin(id div 6000) + hash(id) / 5e10 AS value",
    )
    tags_df = spark.range(6000).selectExpr("id AS tag_id", "7L AS equipment_id")
    totals = []
    for limit in ("1000000", "20000"):
        with settings(spark, {MAX_GROUP_ROWS_SETTING: limit}):
            scored_df = score_readings(readings_df, tags_df, plant.RULES)
            totals += tuples(scored_df.agg(F.count("score"), F.sum("score")))
    assert totals[0][0] == 6000 * 30 and totals[0] == pytest.approx(totals[1])


def test_scores_are_finite_or_null(spark, folder):
    scored_df = learning.learn_equipment_anomalies(spark, str(folder))
    rows = records(scored_df)
    assert len({row["reading_id"] for row in rows}) == len(rows) > 0
    for row in rows:
        assert (row["score"] is None) == (row["expected_value"] is None)
        assert row["score"] is None or (
            math.isfinite(row["score"]) and row["n_peers"] > 0
        )
    assert scored_df.agg(F.avg(F.col("is_anomaly").cast("double"))).first()[0] < 0.05
