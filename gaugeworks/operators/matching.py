"""Greedy one-to-one matching of identifier pairs in priority order."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.lineage import materialize
from gaugeworks.metrics import materialize_with_count
from gaugeworks.operators.components import connected_components
from gaugeworks.operators.frames import union_all
from gaugeworks.operators.groups import SkewAwareGroups, get_max_group_rows
from gaugeworks.operators.joins import attach


def match_by_priority(claims: DataFrame, scope: str) -> DataFrame:
    """Greedily match distinct (``name``, ``code``) claims in ``priority`` order.

    A claim is accepted if no earlier accepted claim in its scope has the same name or code.

    Two exact steps alternate until no claims are pending. The first accepts, in parallel, every
    claim that ranks first for both of its identifiers, which usually resolves all claims. It
    converges slowly on long chains of conflicting claims, so the second processes each connected
    component sequentially, with different components in parallel. Only a very large component
    needs more than one iteration.
    """
    return match_by_priority_with_count(claims, scope)[0]


def match_by_priority_with_count(
    claims: DataFrame, scope: str
) -> tuple[DataFrame, int]:
    """Return the claims accepted by :func:`match_by_priority` and their count."""
    pending_df, n_pending = materialize_with_count(claims)
    accepted_dfs = [pending_df.limit(0)]
    n_accepted = 0
    while n_pending:
        if len(accepted_dfs) == 2:
            pending_df = materialize(assign_claim_partitions(pending_df, scope))
        match_step = (
            _find_uncontested_claims if len(accepted_dfs) % 2 else _match_sequentially
        )
        matched_df, n_matched = materialize_with_count(match_step(pending_df, scope))
        accepted_dfs.append(matched_df)
        n_accepted += n_matched
        if n_matched == n_pending:
            break
        for join_keys in ([scope, "name"], [scope, "code"]):
            pending_df = pending_df.join(
                matched_df.select(*join_keys), join_keys, "left_anti"
            )
        pending_df, n_pending = materialize_with_count(pending_df)
    return union_all(accepted_dfs).drop("_lane"), n_accepted


def assign_claim_partitions(claims: DataFrame, scope: str) -> DataFrame:
    """Hash each connected component of claims to a ``_lane`` bucket, one per shuffle partition."""
    vertex_ids = {
        f"_{column}": F.xxhash64(scope, F.lit(column), column)
        for column in ("name", "code")
    }
    edges_df = claims.withColumns(vertex_ids)
    components_df = connected_components(edges_df, *vertex_ids).toDF("_name", "_root")
    n_partitions = int(claims.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_id = F.pmod(F.coalesce("_root", "_name"), n_partitions)
    return attach(edges_df, components_df, ["_name"]).select(
        *claims.columns, bucket_id.alias("_lane")
    )


def _find_uncontested_claims(claims: DataFrame, scope: str) -> DataFrame:
    sort_cols = ["priority", "name", "code"]
    claim = F.struct(
        *sort_cols, *[c for c in claims.columns if c not in sort_cols]
    ).alias("claim")
    exploded_df = claims.select(scope, claim, F.posexplode(F.array("name", "code")))
    top_claims_df = exploded_df.groupBy(scope, "pos", "col").agg(
        F.min("claim").alias("claim")
    )
    return (
        top_claims_df.groupBy("claim")
        .count()
        .where(F.col("count") == 2)
        .select("claim.*")
    )


def _match_sequentially(claims: DataFrame, scope: str) -> DataFrame:
    claim_keys = [scope, "name", "code"]

    def match_greedily(pdf: pd.DataFrame) -> pd.DataFrame:
        matched_names = set()
        matched_codes = set()
        accepted_indices = []
        for index, scope_value, name, code in pdf.sort_values("place")[
            claim_keys
        ].itertuples():
            if (scope_value, name) not in matched_names and (
                scope_value,
                code,
            ) not in matched_codes:
                matched_names.add((scope_value, name))
                matched_codes.add((scope_value, code))
                accepted_indices.append(index)
        return pdf.loc[accepted_indices, claim_keys]

    ranked_df = (
        SkewAwareGroups.of(claims, ["_lane"], ["priority", "name", "code"])
        .with_position("place")
        .rows
    )
    batch_df = ranked_df.where(
        F.col("place") <= get_max_group_rows(claims.sparkSession)
    )
    buckets = batch_df.select(*claim_keys, "place", "_lane").groupBy("_lane")
    return claims.join(
        buckets.applyInPandas(match_greedily, claims[claim_keys].schema),
        claim_keys,
        "left_semi",
    )
