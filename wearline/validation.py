"""Validate DataFrames against declared schemas. These checks inspect only the schema and trigger no Spark job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from wearline.functions.clock import to_utc_ntz

# Maps each declared type to the types that can be cast to it without loss.
_NARROWER_TYPES = {
    "bigint": ("tinyint", "smallint", "int"),
    "double": ("tinyint", "smallint", "int", "float"),
    "timestamp_ntz": ("timestamp",),
}


class SchemaMismatchError(ValueError):
    """Raised when an input does not match its declared schema."""


def require_columns(
    df: DataFrame, schema: StructType, name: str, *, exact: bool = False
) -> None:
    """Raise ``SchemaMismatchError`` unless ``df`` has every declared column, with the declared type or a narrower one.

    Column names are matched case-insensitively. With ``exact``, undeclared columns are also rejected.
    """
    actual_types = {column.lower(): dtype for column, dtype in df.dtypes}
    errors = []
    for field in schema:
        declared_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] not in (
            declared_type,
            *_NARROWER_TYPES.get(declared_type, ()),
        ):
            errors.append(
                f"{field.name} is {actual_types[field.name]}, not {declared_type}"
            )
    if exact:
        errors += [
            f"{column} is not declared"
            for column in actual_types
            if column not in schema.names
        ]
    if errors:
        raise SchemaMismatchError(
            f"{name} does not match its declared schema: {'; '.join(errors)}"
        )


def conform_to_schema(
    df: DataFrame,
    schema: StructType,
    name: str,
    *,
    exact: bool = False,
    keep_extra: bool = False,
) -> DataFrame:
    """Validate ``df`` and return the declared columns with the schema's order, casing and types.

    With ``keep_extra``, undeclared columns are appended unchanged. Names containing dots or backticks are rejected
    because Spark parses those characters as syntax.
    """
    require_columns(df, schema, name, exact=exact)
    extra_cols = [
        column
        for column in df.columns
        if keep_extra and column.lower() not in schema.names
    ]
    if invalid_cols := [
        column for column in extra_cols if "." in column or "`" in column
    ]:
        raise SchemaMismatchError(
            f"{name} has columns with a dot or backtick in their names: {invalid_cols}"
        )
    if df.schema == schema:
        return df
    source_cols = {
        column.lower(): (F.col(column), dtype)
        for column, dtype in df.dtypes
        if column.lower() in schema.names
    }

    def cast_to_declared_type(field: StructField) -> Column:
        column, dtype = source_cols[field.name]
        return (
            to_utc_ntz(column) if dtype == "timestamp" else column.cast(field.dataType)
        ).alias(field.name)

    return df.select(*map(cast_to_declared_type, schema), *extra_cols)
