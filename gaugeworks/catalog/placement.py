"""Resolve the sensors in uploaded files to catalog tags, equipment and assets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.catalog.lookups import Catalog
from gaugeworks.functions.text import position_of
from gaugeworks.operators.joins import attach, with_first_matching_rule
from gaugeworks.sources import layouts
from gaugeworks.sources.layouts import has_layout
from gaugeworks.tenants import Tenants

# Layouts whose readings are assigned to the file's equipment rather than the sensor's.
FILE_CONTEXT_LAYOUTS = (*layouts.ONE_SENSOR, layouts.WIDE)

_TARGET_COLUMNS = ("rule_id", "asset_name", "equipment_name", "equipment_code")


def resolve_channels(
    channels: DataFrame, tenants: Tenants, catalog: Catalog
) -> DataFrame:
    """Add each channel's ``stored_tag_id`` and its target asset and equipment.

    A file's equipment alias is looked up in the tenant's rules, with the tenant's default as the
    fallback. In prefixed files, each uncatalogued sensor uses the first rule matching a prefix of
    its name, with no fallback. ``signal_label`` and ``tag_type`` hold the values for a new tag.

    An auto-registered tag still needs a matching rule from the uploading tenant. Otherwise a
    file's outcome would depend on whether it shared a run with the file that introduced the tag.
    """
    with_tags = with_stored_tag(channels, catalog)
    match_by_prefix = _needs_prefix_rule()
    match_by_alias = has_layout(*FILE_CONTEXT_LAYOUTS)
    lookup_key = F.when(match_by_prefix, F.col("tag_name")).when(
        match_by_alias, F.col("alias")
    )
    rules = tenants.context_rules.select(
        "tenant", "pattern", F.struct(*_TARGET_COLUMNS).alias("rule")
    )
    with_rules = with_first_matching_rule(
        with_tags, rules, "tenant", lookup_key, match_by_prefix
    )
    profiles = tenants.profiles.select(
        "tenant",
        "signal_labels",
        F.col("new_tag_type").alias("tag_type"),
        F.struct(
            F.lit(None).cast("long").alias("rule_id"),
            F.col("default_asset").alias("asset_name"),
            F.col("default_equipment").alias("equipment_name"),
            F.col("default_code").alias("equipment_code"),
        ).alias("default_rule"),
    )
    target = F.coalesce("rule", F.when(match_by_alias, F.col("default_rule")))
    return (
        with_rules.join(profiles, "tenant", "left")
        .withColumn("target", target)
        .select(
            *with_tags.columns,
            "target.*",
            _signal_label().alias("signal_label"),
            "tag_type",
        )
        .withColumn("equipment_code", F.coalesce("equipment_code", "equipment_name"))
    )


def with_stored_tag(channels: DataFrame, catalog: Catalog) -> DataFrame:
    """Add the stored tag and equipment ids by exact ``(segment, tag_name)`` match; null if new."""
    tags_by_name = catalog.tags.groupBy("segment", F.col("name").alias("tag_name"))
    is_curated = (F.count_if("auto_registered") < F.count("*")).alias("is_curated")
    equipment_id = F.max_by("equipment_id", "tag_id").alias("stored_home_id")
    tag_lookup = tags_by_name.agg(
        F.max("tag_id").alias("stored_tag_id"), equipment_id, is_curated
    )
    return attach(channels, tag_lookup, ["segment", "tag_name"])


def is_unresolved() -> Column:
    """Return whether the channel needs a prefix rule but :func:`resolve_channels` found none."""
    return _needs_prefix_rule() & F.isnull("rule_id")


def find_uncatalogued_names(channels: DataFrame, catalog: Catalog) -> DataFrame:
    """Find claimed tag names not in their segment's catalog, with upload and tenant counts."""
    claims = with_stored_tag(channels.filter("claims"), catalog)
    return (
        claims.filter(F.isnull("stored_tag_id"))
        .groupBy("segment", "tag_name")
        .agg(
            F.min("upload_id").alias("first_upload_id"),
            F.count("*").alias("n_uploads"),
            F.count_distinct("tenant").alias("n_tenants"),
        )
    )


def with_matching_equipment(requests: DataFrame, equipment: DataFrame) -> DataFrame:
    """Add a ``match`` struct holding the segment's equipment with the requested name or code.

    Ties go to the lowest id. The struct holds the stored name, code and asset, even if they
    differ from the request.
    """

    def build_lookup_key(kind: str, column: str) -> Column:
        return F.concat(F.lit(f"{kind}:"), column)

    # Names and codes share one index, which Spark computes once for both joins.
    identifiers = F.explode(
        F.array(build_lookup_key("name", "name"), build_lookup_key("code", "code"))
    )
    index = (
        equipment.withColumn("_identifier", identifiers)
        .dropna(subset="_identifier")
        .groupBy("segment", "_identifier")
        .agg(F.min(F.struct("equipment_id", "name", "code", "asset_id")).alias("entry"))
    )
    for kind in ("name", "code"):
        keyed_requests = requests.withColumn(
            "_identifier", build_lookup_key(kind, f"equipment_{kind}")
        )
        entries = index.withColumnRenamed("entry", f"_by_{kind}")
        requests = attach(keyed_requests, entries, ["segment", "_identifier"]).drop(
            "_identifier"
        )
    candidate_columns = ("_by_name", "_by_code")
    return requests.withColumn("match", F.least(*candidate_columns)).drop(
        *candidate_columns
    )


def _needs_prefix_rule() -> Column:
    return has_layout(*layouts.PREFIXED) & ~F.col("is_curated").eqNullSafe(True)


def _signal_label() -> Column:
    """Look up the tenant's label by tag name (suffix in prefixed files), defaulting to the name."""
    suffix = F.upper(F.substring_index("tag_name", ".", -1))
    lookup_key = F.when(has_layout(*layouts.PREFIXED), suffix).otherwise(
        F.col("tag_name")
    )
    label = F.try_element_at(
        "signal_labels.label", position_of("signal_labels.tag", lookup_key)
    )
    return F.coalesce(label, "tag_name")
