"""Schema drift detection and column profiling for delivered files."""

from __future__ import annotations

import json
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.clock import month_label
from tripstrata.functions.names import quoted
from tripstrata.operators.conform import FLOATING_TYPES, INTEGER_TYPES, nan_as_null
from tripstrata.operators.unify import union_all

# Columns that describe a delivery rather than a trip.
_METADATA_COLUMNS = ("file_month", "delivered_at")

_FIELD_LIST_SCHEMA = """
    array<struct<field_name string, declared_type string, delivered_type string,
                 declared_position int, delivered_position int>>
"""


def detect_schema_drift(declared: DataFrame, delivered: DataFrame) -> DataFrame:
    """Classify each field in either schema as 'missing', 'added', 'retyped', 'moved' or 'same'.

    Only the schema of `declared` is used. `delivered_values` counts the non-null, non-NaN values
    to show how much data a difference affects. All fields are counted in a single pass.
    """
    normalized = nan_as_null(delivered.drop(*_METADATA_COLUMNS))
    counts_sql = ", ".join(f"count({quoted(name)})" for name in normalized.columns)
    expected = _types_and_positions(declared, "declared")
    actual = _types_and_positions(delivered, "delivered")
    fields = [
        {"field_name": name, **expected.get(name, {}), **actual.get(name, {})}
        for name in expected | actual
    ]
    status_sql = """
        CASE WHEN delivered_type IS NULL THEN 'missing'
             WHEN declared_type IS NULL THEN 'added'
             WHEN declared_type != delivered_type THEN 'retyped'
             WHEN declared_position != delivered_position THEN 'moved'
             ELSE 'same' END
    """
    return (
        normalized.selectExpr(f"array({counts_sql}) AS counts")
        .select(
            "counts",
            F.inline(F.from_json(F.lit(json.dumps(fields)), _FIELD_LIST_SCHEMA)),
        )
        .selectExpr(
            "* EXCEPT (counts)",
            f"{status_sql} AS status",
            "get(counts, delivered_position - 1) AS delivered_values",
        )
    )


def profile_fields(delivered: DataFrame) -> DataFrame:
    """Compute row, null, NaN and exact distinct counts and numeric range per file month and field.

    Counts are pre-aggregated by distinct value, which distributes a large file across the cluster.
    Fields of the same type are unpivoted together, so values are compared without casting and
    each union branch reads only its own columns.
    """
    fields_by_type = defaultdict(list)
    for name, dtype in delivered.drop(*_METADATA_COLUMNS).dtypes:
        fields_by_type[dtype].append(name)
    value_counts = union_all(
        _value_counts(delivered, names, dtype)
        for dtype, names in fields_by_type.items()
    )
    return (
        value_counts.groupBy("file_month", "field_name")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(IF(is_null, count, 0)) AS null_count"),
            F.expr("sum(IF(isnan(number), count, 0)) AS nan_count"),
            F.expr("count_if(NOT is_null AND NOT isnan(number)) AS distinct_count"),
            F.expr("min(nanvl(number, NULL)) AS min_value"),
            F.expr("max(nanvl(number, NULL)) AS max_value"),
        )
        .withColumn("file_month", month_label("file_month"))
    )


def _value_counts(delivered: DataFrame, fields: list[str], dtype: str) -> DataFrame:
    """Count the occurrences of each value per file month and field.

    Groups by date and field position, which hash much faster than strings.
    """
    is_numeric = dtype in FLOATING_TYPES + INTEGER_TYPES or dtype.startswith("decimal")
    unpivot_sql = (
        f"posexplode(array({', '.join(map(quoted, fields))})) AS (position, value)"
    )
    return (
        delivered.withColumn("file_month", F.to_date("file_month"))
        .selectExpr("file_month", unpivot_sql)
        .groupBy("file_month", "position", "value")
        .count()
        .select(
            "file_month",
            F.get(F.lit([name.lower() for name in fields]), "position").alias(
                "field_name"
            ),
            "count",
            F.expr("value IS NULL AS is_null"),
            F.expr(f"CAST({'value' if is_numeric else 'NULL'} AS double) AS number"),
        )
    )


def _types_and_positions(df: DataFrame, prefix: str) -> dict[str, dict]:
    return {
        name.lower(): {f"{prefix}_type": dtype, f"{prefix}_position": position}
        for position, (name, dtype) in enumerate(
            df.drop(*_METADATA_COLUMNS).dtypes, start=1
        )
    }
