"""Enforce a table's declared schema on an incoming batch.

Upserts also overwrite existing values with nulls. A missing column, or a cast that silently nulls or
truncates a value, would therefore corrupt valid data, so the batch is rejected in both cases.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_if,
    expr,
    lit,
    regexp_extract,
    try_validate_utf8,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tallyhouse.errors import BatchRejected, RejectionReason
from tallyhouse.schemas import TableSpec

_INTEGER_PATTERN = r"\A\s*([+-]?[0-9]+)(?:\.0*)?\s*\z"
_TIMESTAMP_NTZ_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9:]+(?:\.[0-9]{1,6}0*)?Z?)?\z"
)

# At or above these magnitudes, floating-point types cannot distinguish consecutive integers.
_EXACT_INTEGER_LIMITS = {FloatType(): 2**24, DoubleType(): 2**53}


def validate_required_columns(
    columns: Iterable[str], spec: TableSpec, source: str
) -> None:
    """Raise ``BatchRejected`` if a declared column is missing. Names are matched case-insensitively."""
    actual_columns = {name.lower() for name in columns}
    for column in spec.columns:
        if column not in actual_columns:
            raise BatchRejected(
                RejectionReason.MISSING_COLUMN,
                f"{source} has no column {column}",
                column,
            )


def select_declared_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the declared columns in schema order. Other columns are pruned and never read from disk."""
    validate_required_columns(df.columns, spec, f"the batch for {spec.name}")
    source_names = {name.lower(): name for name in df.columns}
    return df.select(
        *(F.col(source_names[column]).alias(column) for column in spec.columns)
    )


def conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select and cast the declared columns, rejecting the batch if any cast would lose data.

    Only columns with a type mismatch are scanned, so no scan runs when all types match.
    """
    df = select_declared_columns(df, spec)
    casts = {
        source_field.name: _cast_lossless(
            F.col(source_field.name), source_field.dataType, target_field.dataType
        )
        for source_field, target_field in zip(df.schema, spec.schema)
        if source_field.dataType != target_field.dataType
    }
    if not casts:
        return df
    failure_counts = (
        count_if(F.col(name).isNotNull() & value.isNull())
        for name, value in casts.items()
    )
    for name, count in zip(casts, df.agg(*failure_counts).first()):
        if count:
            target_type = spec.schema[name].dataType.simpleString()
            raise BatchRejected(
                RejectionReason.BAD_VALUE,
                f"{count} values of {name} are no {target_type}",
                name,
            )
    return df.withColumns(casts)


def _cast_lossless(col: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast to the target type, returning null for values it cannot represent exactly or for unsupported casts."""
    match source_type, target_type:
        case IntegralType(), LongType() | StringType():
            return col.cast(target_type)
        case StringType(), LongType():
            return regexp_extract(col, _INTEGER_PATTERN, 1).try_cast(target_type)
        case DecimalType(), LongType():
            return when(col % 1 == 0, col.try_cast(target_type))
        case FloatType() | DoubleType(), LongType():
            return when(
                (col % 1 == 0) & (F.abs(col) < _EXACT_INTEGER_LIMITS[source_type]),
                col.try_cast(target_type),
            )
        case BinaryType(), StringType():
            return try_validate_utf8(col.cast(target_type))
        case StringType(), BooleanType():
            return col.try_cast(target_type)
        case IntegralType(), BooleanType():
            return when(col.isin(0, 1), col == 1)
        case StringType(), TimestampNTZType():
            return when(col.rlike(_TIMESTAMP_NTZ_PATTERN), col.try_cast(target_type))
        case DateType(), TimestampNTZType():
            return col.cast(target_type)
        case TimestampType(), TimestampNTZType():
            since_epoch = unix_micros(col) * expr("INTERVAL '0.000001' SECOND")
            return lit("1970-01-01").cast(target_type) + since_epoch
    return lit(None).cast(target_type)
