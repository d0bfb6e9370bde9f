"""Tenant configuration. Tenants are defined declaratively; only custom steps require code."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.times import date_pattern
from gaugeworks.operators.frames import conform_to_schema, create_local_df, union_all
from gaugeworks.schemas import TENANT_PROFILES

# Equipment is identified by the file ('context') or by each sensor name's prefix ('prefix').
CONTEXT_MODE, PREFIX_MODE = "context", "prefix"

TenantStep = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class TenantProfile:
    """File format and routing settings for one tenant's readings.

    ``date_formats`` are tried in order on each date in a CSV file; if empty, dates are ISO or
    month-first. ``step`` transforms the converted readings before validation; see ``plans.steps``.
    """

    tenant: str
    segment: str
    extensions: Sequence[str] = (".csv",)
    decimal_mark: str = "."
    tag_mode: str = CONTEXT_MODE
    time_columns: Sequence[str] = ("timestamp", "ts")
    first_column_time: bool = False
    default_asset: str | None = None
    default_equipment: str | None = None
    default_code: str | None = None
    new_tag_type: str = ""
    signal_labels: Mapping[str, str] = field(default_factory=dict)
    spike_alert_pct: int | None = None
    frozen_alert_pct: int | None = None
    date_formats: Sequence[str] = ()
    step: TenantStep | None = None

    def __post_init__(self) -> None:
        if self.decimal_mark not in (".", ","):
            raise ValueError(
                f"decimal_mark must be '.' or ',', not {self.decimal_mark!r}"
            )
        if self.tag_mode not in (CONTEXT_MODE, PREFIX_MODE):
            raise ValueError(
                f"tag_mode must be 'context' or 'prefix', not {self.tag_mode!r}"
            )
        for date_format in self.date_formats:
            date_pattern(date_format)

    def as_record(self) -> dict:
        """Convert the profile to a profile table row, omitting ``step``, which cannot be stored."""
        labels = [
            {"tag": tag, "label": label} for tag, label in self.signal_labels.items()
        ]
        data = {name: value for name, value in vars(self).items() if name != "step"}
        return {**data, "signal_labels": labels}


@dataclass(frozen=True)
class Tenants:
    """All tenants' profiles, rules mapping aliases or prefixes to equipment, and custom steps."""

    profiles: DataFrame
    context_rules: DataFrame
    steps: Mapping[str, TenantStep] = field(default_factory=dict)

    @cached_property
    def date_formats(self) -> dict[str, tuple[str, ...]]:
        """Custom date formats by tenant, for tenants that define them."""
        custom = conform_to_schema(self.profiles, TENANT_PROFILES).filter(
            F.size("date_formats") > 0
        )
        return {
            tenant: tuple(formats)
            for tenant, formats in custom["tenant", "date_formats"].collect()
        }

    def with_profile(self, profile: TenantProfile) -> Tenants:
        """Return a copy with the tenant's profile added or replaced."""
        new_profile = create_local_df(
            self.profiles.sparkSession, [profile.as_record()], TENANT_PROFILES
        )
        other_profiles = self.profiles.filter(F.col("tenant") != profile.tenant)
        steps = {**self.steps, profile.tenant: profile.step}
        steps = {tenant: step for tenant, step in steps.items() if step}
        return replace(
            self, profiles=union_all([other_profiles, new_profile]), steps=steps
        )

    def extended(
        self,
        tenant: str,
        date_formats: Sequence[str] = (),
        step: TenantStep | None = None,
    ) -> Tenants:
        """Return a copy that overrides a tenant's date formats or step, keeping other settings."""
        profiles = conform_to_schema(self.profiles, TENANT_PROFILES)
        if date_formats:
            override = F.when(F.col("tenant") == tenant, F.lit(list(date_formats)))
            profiles = profiles.withColumn(
                "date_formats", F.coalesce(override, "date_formats")
            )
        steps = {**self.steps, tenant: step} if step else self.steps
        return replace(self, profiles=profiles, steps=steps)


def with_segment(df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add the storage ``segment`` for each row's tenant (case-insensitive); null if unknown."""
    segments = profiles.select(F.col("tenant").alias("_tenant"), "segment")
    return df.join(segments, F.upper("tenant") == F.col("_tenant"), "left").drop(
        "_tenant"
    )
