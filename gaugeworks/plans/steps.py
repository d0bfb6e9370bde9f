"""Apply a tenant's custom transform step to its converted readings before validation.

A step is any function accepted by ``DataFrame.transform``. It receives one tenant's readings
across all layouts, with these columns:

``upload_id``, ``channel``, ``line_no``, ``col_no``
    The reading's source file, and its sensor and position in that file. A step must preserve these
    columns and assign a unique position to any reading it adds.
``ts``, ``value``
    Columns a step may modify. The value is null if its raw text, ``junk_text``, was not numeric.
``tag_name``, ``tag_id``, ``file_name``, ``layout``, ``signal_label``
    Context for the step's logic. For rows with ids, the name comes from the catalog by ``tag_id``.

A step may also drop readings. Its output is validated, batched by the updated timestamps and stored
as if it came directly from the file. Non-finite values are treated as missing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.catalog.lookups import Catalog
from gaugeworks.functions.numbers import finite_or_null
from gaugeworks.lineage import materialize
from gaugeworks.operators.frames import conform_to_schema, union_all
from gaugeworks.operators.joins import attach
from gaugeworks.tenants import TenantStep

CHANNEL_KEY = ("upload_id", "channel")

_REQUIRED_COLUMNS = (*CHANNEL_KEY, "line_no", "col_no", "ts", "value")
_READING_SCHEMA = """
    upload_id long, channel string, line_no long, col_no int, ts timestamp, value double,
    junk_text string, signal_label string
"""


def run_steps(
    steps: Mapping[str, TenantStep],
    readings: DataFrame,
    sensors: DataFrame,
    catalog: Catalog,
) -> DataFrame:
    """Return the transformed readings of the tenants that have a step.

    ``sensors`` lists the channels that produce readings. Each step runs exactly once, and any rows
    it returns for another tenant's channels are dropped.
    """
    catalog_names = catalog.tags.selectExpr("tag_id", "name AS catalog_name")
    tag_name = F.coalesce("tag_name", "catalog_name").alias("tag_name")
    named_sensors = attach(sensors, catalog_names, ["tag_id"])

    def apply_step(tenant: str) -> DataFrame:
        tenant_sensors = named_sensors.filter(F.col("tenant") == tenant)
        tenant_sensors = tenant_sensors.select(
            *CHANNEL_KEY, tag_name, "tag_id", "file_name", "layout"
        )
        transformed = (
            conform_to_schema(readings, _READING_SCHEMA)
            .join(tenant_sensors, list(CHANNEL_KEY))
            .transform(steps[tenant])
        )
        if missing := [
            name for name in _REQUIRED_COLUMNS if name not in transformed.columns
        ]:
            raise ValueError(
                f"The step of tenant {tenant} must keep the columns {missing}."
            )
        cleaned = conform_to_schema(transformed, _READING_SCHEMA).withColumn(
            "value", finite_or_null(F.col("value"))
        )
        return cleaned.join(
            tenant_sensors.select(*CHANNEL_KEY, "tag_id", "layout"), list(CHANNEL_KEY)
        )

    return materialize(union_all(map(apply_step, steps)))
