"""The two CSV formats of the landing stage, parsed with Spark expressions.

``CSV_FORMAT``: line 1 is skipped; every later line splits at each comma (no
quoting, nothing trimmed) and field *i* fills column *i*. A line is bad when
its field count differs from the table's or it holds invalid UTF-8.

``CSV_FORMAT_WITH_HEADER``: line 1 names the columns (trimmed, matched ignoring
case, in any order). Later lines split at commas outside double quotes; a
quoted field loses its quotes and ``""`` inside becomes ``"``; values are
trimmed; invalid UTF-8 bytes become U+FFFD and the line is kept. A line is bad
when its field count differs from the header's.

In both, an empty field is NULL. Typed columns read dates (``yyyy-MM-dd``) and
integers (optionally signed digits within 64 bits) after trimming spaces; a
value that does not convert makes its line bad. Each line gets the first of
its errors as ``(message, column)``, or NULL when it is good.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField

from fareline.functions import valid_bigint_text, valid_date_text

POSITIONAL = "CSV_FORMAT"
WITH_HEADER = "CSV_FORMAT_WITH_HEADER"
FORMATS = (POSITIONAL, WITH_HEADER)

# Marks the commas that separate fields; a landed line never holds its own line end.
FIELD_END = "\n"


def _empty_as_null(c: Column) -> Column:
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def unquote_and_trim(c: Column) -> Column:
    t = F.trim(c)
    quoted = t.rlike('^"(?s:.*)"$') & (F.length(t) >= 2)
    inner = F.regexp_replace(F.regexp_extract(t, '^"((?s:.*))"$', 1), '""', '"')
    return _empty_as_null(F.trim(F.when(quoted, inner).otherwise(t)))


def split_positional(line: Column) -> Column:
    return F.split(line, ",", -1)


def split_quoted(line: Column) -> Column:
    """Fields of a line cut at each comma that an even number of double quotes follows.

    The line is cut at its quotes, and every other piece, counted from the end,
    lies outside of them. Each piece is read once, however many quotes there are.
    """
    marked = F.transform(
        F.reverse(F.split(line, '"', -1)),
        lambda piece, i: F.when(i % 2 == 0, F.replace(piece, F.lit(","), F.lit(FIELD_END))).otherwise(piece),
    )
    return F.transform(F.split(F.array_join(F.reverse(marked), '"'), FIELD_END, -1), unquote_and_trim)


def _typed(raw: Column, field: StructField) -> tuple[Column, Column]:
    """(value, ok) for one raw field under its declared type."""
    if isinstance(field.dataType, StringType):
        return raw, F.lit(True)
    trimmed = F.trim(raw)
    if isinstance(field.dataType, DateType):
        ok = raw.isNull() | valid_date_text(trimmed)
        return F.when(ok, F.try_to_date(trimmed, "yyyy-MM-dd")), ok
    if isinstance(field.dataType, LongType):
        ok = raw.isNull() | valid_bigint_text(trimmed)
        return F.when(ok, trimmed.try_cast("bigint")), ok
    raise TypeError(f"no CSV conversion for {field.dataType.simpleString()}")


def _kind(field: StructField) -> str:
    return {DateType: "date (yyyy-MM-dd)", LongType: "whole number"}.get(
        type(field.dataType), field.dataType.simpleString()
    )


def parse_lines(
    lines: DataFrame, file_format: str, columns: list[StructField], required: tuple[str, ...] = ()
) -> DataFrame:
    """Parses ``(file_path, line_no, line)`` rows of one format.

    Returns ``file_path, line_no, is_header, error`` (a struct of ``message``
    and ``column``, NULL for a good line), ``rejected`` (a struct of a bad
    line's bytes, its ``reason`` and, for a value, the leftmost column that
    can't be read), the line's bytes as ``landed`` and one typed column per
    field. A line without a value for a ``required`` column is bad.
    """
    if file_format not in FORMATS:
        raise ValueError(f"unknown file format {file_format!r}")
    names = [f.name for f in columns]
    n = len(names)
    line = F.col("line")
    if file_format == POSITIONAL:
        df = lines.withColumn("landed", line).withColumn("fields", split_positional(line)).withColumn(
            "expected", F.lit(n)
        )
        raw = [_empty_as_null(F.try_element_at("fields", F.lit(i + 1))) for i in range(n)]
        places = [F.lit(i + 1) for i in range(n)]
        bad_pos = F.array_position(F.transform("fields", lambda x: ~F.is_valid_utf8(x)), True).cast("int")
        utf8_error = F.when(
            ~F.is_valid_utf8(line),
            F.struct(
                F.lit("invalid UTF-8 byte sequence").alias("message"),
                F.coalesce(
                    F.when(
                        bad_pos > 0, F.try_element_at(F.array(*[F.lit(x) for x in names]), bad_pos)
                    ),
                    F.lit("(line)"),
                ).alias("column"),
            ),
        )
        field_names = F.array(*[F.lit(x) for x in names])
    else:
        valid = lines.withColumn("landed", line).withColumn("line", F.make_valid_utf8(line))
        header = valid.where(F.col("line_no") == 1).select(
            "file_path",
            F.transform(split_quoted(F.col("line")), lambda x: F.lower(x)).alias("header"),
        )
        df = (
            valid.join(header, "file_path", "left")
            .withColumn("fields", split_quoted(F.col("line")))
            .withColumn("expected", F.size("header"))
        )
        raw, places = [], []
        for x in names:
            pos = F.array_position("header", F.lit(x.lower())).cast("int")
            raw.append(F.when(pos > 0, F.try_element_at("fields", pos)))
            places.append(pos)
        utf8_error = F.lit(None).cast("struct<message:string,column:string>")
        field_names = F.col("header")

    typed = [_typed(r, f) for r, f in zip(raw, columns)]
    found = F.size("fields")
    count_error = F.when(
        found != F.col("expected"),
        F.struct(
            F.format_string("expected %d fields, found %d", F.col("expected"), found).alias("message"),
            F.when(
                found < F.col("expected"), F.try_element_at(field_names, (found + 1).cast("int"))
            )
            .otherwise(F.format_string("field %d", F.col("expected") + 1))
            .alias("column"),
        ),
    )
    type_errors = [
        F.when(
            ~ok,
            F.struct(
                F.format_string("'%s' is not a valid %s", r, F.lit(_kind(f))).alias("message"),
                F.lit(f.name).alias("column"),
            ),
        )
        for (_, ok), r, f in zip(typed, raw, columns)
    ]
    empty = [F.lit(x in required) & r.isNull() for x, r in zip(names, raw)]
    empty_errors = [
        F.when(e, F.struct(F.lit("a value is missing").alias("message"), F.lit(x).alias("column")))
        for e, x in zip(empty, names)
        if x in required
    ]
    error = F.coalesce(count_error, utf8_error, *type_errors, *empty_errors)
    misread = [F.when(~ok | e, F.struct(p.alias("place"), F.lit(x).alias("name"))) for (_, ok), e, p, x in zip(typed, empty, places, names)]
    reason = (
        F.when(utf8_error.isNotNull(), "encoding")
        .when(count_error.isNotNull(), "field_count")
        .when(error.isNotNull(), "value")
    )
    rejected = F.struct(
        F.col("landed").cast("binary").alias("line"), reason.alias("reason"),
        F.when(reason == "value", F.array_min(F.array(*misread))["name"]).alias("column_name"),
    )
    is_header = F.col("line_no") == 1
    return df.select(
        "file_path",
        "line_no",
        is_header.alias("is_header"),
        F.when(~is_header, error).alias("error"),
        F.when(~is_header & error.isNotNull(), rejected).alias("rejected"),
        F.col("landed").cast("binary").alias("landed"),
        *[v.alias(f.name) for (v, _), f in zip(typed, columns)],
    )
