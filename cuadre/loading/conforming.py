"""Conform a DataFrame to a target schema by position, like an INSERT without a column list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    substring,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from cuadre.functions.parsing import parse_day_first
from cuadre.functions.text import empty_as_null
from cuadre.sources.inputs import SchemaError


def conform_by_position(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename and cast columns to match ``schema`` by position, ignoring their source names.

    Fractions are rounded half away from zero, whereas Spark's cast would truncate them. Strings
    parsed as numbers or day-first dates become null if empty. A value that cannot be parsed or is
    out of range fails the job with an error naming its column.
    """
    if len(df.columns) != len(schema):
        raise SchemaError(
            f"{len(df.columns)} values do not fit the columns {schema.names}"
        )
    renamed = df.toDF(*schema.names)
    return renamed.select(
        *[_cast_to_field(f, renamed.schema[f.name].dataType) for f in schema]
    )


def _cast_to_field(field: StructField, source_type: DataType) -> Column:
    value = col(field.name)
    target_type = field.dataType
    if source_type == target_type:
        return value
    if isinstance(source_type, StringType):
        value = empty_as_null(value)
    if isinstance(source_type, StringType) and isinstance(target_type, DateType):
        converted = parse_day_first(value)
    elif isinstance(target_type, IntegralType):
        converted = value.try_cast("decimal(38,0)").try_cast(target_type)
    else:
        converted = value.try_cast(target_type)
    error_prefix = lit(f"{field.name} takes {target_type.simpleString()}, not ")
    cast_error = raise_error(
        concat(error_prefix, substring(value.cast("string"), 1, 80))
    )
    return coalesce(converted, when(value.isNotNull(), cast_error)).alias(field.name)
