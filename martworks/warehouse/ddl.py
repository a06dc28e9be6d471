"""Quote identifiers and string literals for DDL statements."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql.types import StructType


def identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def text(value: str | None) -> str:
    return (
        "NULL"
        if value is None
        else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


def format_table_properties(properties: Mapping[str, str]) -> str:
    return (
        "TBLPROPERTIES ("
        + ", ".join(f"{text(key)} = {text(value)}" for key, value in properties.items())
        + ")"
    )


def columns(schema: StructType) -> str:
    return ", ".join(
        f"{identifier(field.name)} {field.dataType.simpleString()}" for field in schema
    )
