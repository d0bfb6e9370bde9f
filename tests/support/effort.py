"""Helpers for measuring Spark job counts and physical plan metrics."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def count_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the Spark jobs triggered by ``action``. Each shuffle or broadcast counts as one."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


def sum_plan_metric(df: DataFrame, metric: str, column: str) -> int:
    """Sum a metric over the plan nodes that output ``column``. ``df`` must be collected first."""
    return sum(
        node.metrics().apply(metric).value()
        for node in _iter_plan_nodes(df._jdf.queryExecution().executedPlan())
        if node.metrics().contains(metric)
        and column in list(node.schema().fieldNames())
    )


def _iter_plan_nodes(node: JavaObject) -> Iterator[JavaObject]:
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _iter_plan_nodes(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _iter_plan_nodes(node.plan())
    for i in range(node.children().size()):
        yield from _iter_plan_nodes(node.children().apply(i))
