"""String expressions for names, email addresses and change detection hashes."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    expr,
    length,
    lit,
    lower,
    md5,
    octet_length,
    translate,
    trim,
    when,
)

from martworks.functions.columns import ColumnOrName, as_column

# Delimiter and null placeholder for change hashes. Changing either invalidates stored hashes.
HASH_SEPARATOR = "||"
NULL_TOKEN = "__dbt_null__"

PLACEHOLDER_EMAIL_PREFIX = "unknown@"


def full_name_sql(first_name: str, last_name: str) -> str:
    """Return SQL that concatenates both names with a space, without trimming. Yields null if either is null."""
    return f"concat({first_name}, ' ', {last_name})"


def full_name(first_name: str, last_name: str) -> Column:
    """Return ``full_name_sql`` as a Column."""
    return expr(full_name_sql(first_name, last_name))


def change_hash(
    columns: Sequence[ColumnOrName], null_token: str = NULL_TOKEN
) -> Column:
    """Return the MD5 hash of the columns, cast to strings and concatenated in the given order.

    Values are not escaped, so a value that contains the separator or equals the null token can cause
    a collision. This is accepted to stay compatible with hashes that are already stored.
    """
    if not columns:
        raise ValueError("A change hash needs at least one column.")
    string_columns = [
        coalesce(as_column(column).cast("string"), lit(null_token))
        for column in columns
    ]
    return md5(concat_ws(HASH_SEPARATOR, *string_columns))


def is_ascii(text: Column) -> Column:
    """Return true for ASCII-only strings. This cheap check avoids the per-character lookups of ``translate``."""
    return octet_length(text) == length(text)


def normalize_email(email: ColumnOrName) -> Column:
    """Trim an email and lowercase its ASCII letters. Return null for placeholders and values without an ``@``."""
    trimmed = trim(email)
    normalized = when(is_ascii(trimmed), lower(trimmed)).otherwise(
        translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
    )
    return when(
        normalized.contains("@") & ~normalized.startswith(PLACEHOLDER_EMAIL_PREFIX),
        normalized,
    )
