"""Enforce a service's declared schema on incoming data.

Fields are matched by name, ignoring case. Matching by position would silently mislabel a file
whose columns were reordered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.clock import from_micros
from tripstrata.functions.names import quoted
from tripstrata.functions.parsing import parse_number, parse_timestamp
from tripstrata.services import Service

FLOATING_TYPES = ("float", "double")
INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def conform(
    delivered: DataFrame, service: Service, keep: Sequence[str] = ()
) -> DataFrame:
    """Cast to the declared schema and append `service`, `month_start` and the columns in `keep`.

    `delivered` must have a `file_month` column. All rows are preserved. Undeclared columns are
    dropped; missing fields, NaN and values that can't be cast become null.
    """
    return conform_with_bad_fields(delivered, service, keep).drop("bad_fields")


def conform_with_bad_fields(
    delivered: DataFrame, service: Service, keep: Sequence[str] = ()
) -> DataFrame:
    """Like `conform`, but add `bad_fields`, a comma-separated list of fields that failed to cast."""
    require_timestamp_columns(delivered, service)
    source_fields = {
        name.lower(): (quoted(name), dtype) for name, dtype in delivered.dtypes
    }
    conformed_cols, cast_failures = [], []
    for name, target_type in service.fields.items():
        col_sql, source_type = source_fields.get(
            name, (f"CAST(NULL AS {target_type})", target_type)
        )
        source_col = _missing_as_null(col_sql, source_type, target_type)
        value = (
            source_col
            if source_type == target_type
            else _cast_or_null(source_col, source_type, target_type)
        )
        conformed_cols.append(value.alias(name))
        if source_type != target_type:
            cast_failures.append(F.when(value.isNull() & source_col.isNotNull(), name))
    return delivered.select(
        *conformed_cols,
        *map(F.expr, source_file_exprs(service)),
        *keep,
        F.concat_ws(",", *cast_failures).alias("bad_fields"),
    )


def source_file_exprs(service: Service) -> list[str]:
    """Return SQL expressions for the two columns that identify a row's source file."""
    return [f"'{service.name}' AS service", "CAST(file_month AS date) AS month_start"]


def require_timestamp_columns(df: DataFrame, service: Service) -> None:
    """Raise if a timestamp column is missing, as null-filling it would silently drop every trip."""
    existing_cols = {name.lower() for name in df.columns}
    missing_cols = [
        name for name in (service.pickup, service.dropoff) if name not in existing_cols
    ]
    if missing_cols:
        raise ValueError(
            f"{service.name} data has no column {' and no '.join(missing_cols)}"
        )


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns, since NaN propagates through sums."""
    return df.selectExpr(
        *(
            (
                f"nanvl({quoted(name)}, NULL) AS {quoted(name)}"
                if dtype in FLOATING_TYPES
                else quoted(name)
            )
            for name, dtype in df.dtypes
        )
    )


def _missing_as_null(col_sql: str, source_type: str, target_type: str) -> Column:
    """Convert missing values (NaN, or blank strings in non-string fields) to null."""
    if source_type in FLOATING_TYPES:
        return F.expr(f"nanvl({col_sql}, NULL)")
    if source_type == "string" and target_type != "string":
        return F.expr(f"nullif(trim({col_sql}), '')")
    return F.expr(col_sql)


def _cast_or_null(source_col: Column, source_type: str, target_type: str) -> Column:
    """Cast to `target_type`, returning null if that type can't represent the value."""
    if target_type == "timestamp_ntz" and source_type == "string":
        return parse_timestamp(source_col)
    if target_type == "timestamp_ntz" and source_type == "timestamp":
        # Writers without a timezone-naive type store local time as if it were UTC.
        return from_micros(F.unix_micros(source_col))
    value = parse_number(source_col) if source_type == "string" else source_col
    converted = value.try_cast(target_type)
    return (
        F.when(converted == value, converted)
        if target_type in INTEGER_TYPES
        else converted
    )
