"""Column tags and read-time masking.

A tag is a key and value stored in a column's ``StructField.metadata``; Parquet
keeps it with the table. ``PII_INFO`` takes ``NUMERIC_INFO`` or ``STRING_INFO``;
``SENSITIVITY`` is free text. Masks are chosen per column from its tag and type
when a table is read: tagged numbers become -1 and tagged text ``**MASKED**``
(NULLs included) unless the reader's current role is exempt. Masking is a
projection built once per read, so it costs nothing per row beyond a literal.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

PII_TAG = "PII_INFO"
SENSITIVITY_TAG = "SENSITIVITY"
NUMERIC_INFO = "NUMERIC_INFO"
STRING_INFO = "STRING_INFO"
ALLOWED_TAG_VALUES = {PII_TAG: (NUMERIC_INFO, STRING_INFO)}
KNOWN_TAGS = (PII_TAG, SENSITIVITY_TAG)

# Roles whose readers see tagged columns unmasked.
EXEMPT_ROLES = ("MASKING_ADMIN", "ACCOUNTADMIN")
STRING_MASK = "**MASKED**"
NUMERIC_MASK = -1


def validate_tag(name: str, value: str) -> None:
    if name not in KNOWN_TAGS:
        raise ValueError(f"unknown tag {name!r}")
    allowed = ALLOWED_TAG_VALUES.get(name)
    if allowed is not None and value not in allowed:
        raise ValueError(f"tag {name} does not allow value {value!r}; allowed: {allowed}")


def tag_columns(df: DataFrame, tags: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """Adds tags to columns, keeping any metadata they already carry.

    Tags are lost by casts and aggregates, so tag a DataFrame last.
    """
    fields = {f.name: f for f in df.schema.fields}
    for column, kv in tags.items():
        if column not in fields:
            raise ValueError(f"cannot tag unknown column {column!r}")
        for name, value in kv.items():
            validate_tag(name, value)
        meta = dict(fields[column].metadata or {})
        meta.update(kv)
        df = df.withMetadata(column, meta)
    return df


def column_tags(df: DataFrame) -> list[tuple[str, str, str]]:
    """(column, tag name, tag value) for every tag in the schema."""
    out = []
    for f in df.schema.fields:
        for name in KNOWN_TAGS:
            value = (f.metadata or {}).get(name)
            if value is not None:
                out.append((f.name, name, value))
    return out


def is_exempt(role: str | None) -> bool:
    """Exemption tests the current role's own name, ignoring case; inherited
    roles do not count, and a missing role is not exempt."""
    return role is not None and role.upper() in EXEMPT_ROLES


def masked_view(df: DataFrame, role: str | None) -> DataFrame:
    """Reads ``df`` as ``role``: every tagged column gets the mask that fits
    both its tag value and its type; other columns pass through."""
    if is_exempt(role):
        return df
    cols = []
    for f in df.schema.fields:
        tag = (f.metadata or {}).get(PII_TAG)
        if tag == NUMERIC_INFO and isinstance(f.dataType, NumericType):
            cols.append(F.lit(NUMERIC_MASK).cast(f.dataType).alias(f.name, metadata=f.metadata))
        elif tag == STRING_INFO and isinstance(f.dataType, StringType):
            cols.append(F.lit(STRING_MASK).alias(f.name, metadata=f.metadata))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)


def numeric_tags(columns) -> dict[str, dict[str, str]]:
    return {c: {PII_TAG: NUMERIC_INFO} for c in columns}


def clear_tags(df: DataFrame) -> DataFrame:
    """Drops tags from every column, so a derived table tags its own set."""
    for f in df.schema.fields:
        meta = dict(f.metadata or {})
        if any(t in meta for t in KNOWN_TAGS):
            for t in KNOWN_TAGS:
                meta.pop(t, None)
            df = df.withMetadata(f.name, meta)
    return df
