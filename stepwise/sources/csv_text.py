"""CSV text held in a string column, split into lines, records and fields.

Uploaded CSV files are stored whole, one row per file.  Each file is split in
the JVM with Java regular expressions: records are runs of fields separated
by commas and ended by LF or CRLF, where a double-quoted field may hold
commas, line breaks and doubled quotes.  Quantifiers are possessive, so long
fields never make the matcher backtrack or recurse deeply.  One file is one
row, so files spread over tasks like any other table.

A quoted field counts as quoted only when the closing quote ends the field;
otherwise its text is kept as it is.  Wholly empty lines are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_QUOTED = r'"(?:[^"]++|"")*+"'
# One field inside a whole file: quoted (ending at a comma or line end) or raw.
_FILE_FIELD = rf"(?:{_QUOTED}(?=,|\r?\n|\z)|(?:[^,\r\n]|\r(?!\n))*+)"
# One record and its line end; group 1 is the record text.
RECORD_PATTERN = rf"({_FILE_FIELD}(?:,{_FILE_FIELD})*+)(?:\r?\n|\z)"
# One field inside a record prefixed with a comma (quoted fields may span
# lines); group 1 is the field.  Every match consumes its comma, so an empty
# field never produces an empty match.
FIELD_PATTERN = rf",({_QUOTED}(?=,|\z)|[^,]*+)"
# Physical line ends.
LINE_END_PATTERN = r"\r\n|\n|\r"

BYTE_ORDER_MARK = "﻿"


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes of a quoted field and undouble inner quotes."""
    inner = F.regexp_extract(field, r'(?s)^"(.*)"$', 1)
    return F.when(field.rlike(r'(?s)^".*"$') & (F.length(field) >= 2), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def text_lines(files: DataFrame, content: str = "content") -> DataFrame:
    """One row per physical line of each file: ``upload_id, line_no, line``.

    Lines end at LF, CRLF or a lone CR; a final line end does not start an
    extra line, and an empty file has no lines.  Text is otherwise unchanged.
    """
    parts = F.split(F.col(content), LINE_END_PATTERN, -1)
    ends_with_break = F.col(content).rlike(r"[\r\n]\z")
    lines = F.when(F.length(content) == 0, F.array().cast("array<string>")).when(
        ends_with_break, F.slice(parts, 1, F.size(parts) - 1)
    ).otherwise(parts)
    return files.select("upload_id", F.posexplode(lines).alias("pos", "line")).select(
        "upload_id", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line"
    )


def split_records(files: DataFrame, content: str = "content") -> DataFrame:
    """Each file as ``upload_id, header, records`` with fields unquoted.

    ``header`` is the first record's fields; ``records`` is an array of
    (record_no, fields) for the later records, numbered from 1.
    """
    records = F.filter(
        F.regexp_extract_all(F.col(content), F.lit(RECORD_PATTERN), 1), lambda r: r != ""
    )
    fields = F.transform(
        records,
        lambda r: F.transform(F.regexp_extract_all(F.concat(F.lit(","), r), F.lit(FIELD_PATTERN), 1), unquote),
    )
    return files.select("upload_id", fields.alias("rows")).select(
        "upload_id",
        F.get("rows", F.lit(0)).alias("header"),
        F.expr("transform(slice(rows, 2, greatest(size(rows) - 1, 0)), (f, i) -> named_struct('record_no', cast(i + 1 AS bigint), 'fields', f))").alias("records"),
    )


def record_rows(files: DataFrame) -> DataFrame:
    """``upload_id, header, record_no, fields``: one row per data record."""
    return exploded_records(split_records(files))


def exploded_records(parsed: DataFrame) -> DataFrame:
    """The rows of ``record_rows`` from files that ``split_records`` has split."""
    return parsed.where(F.col("header").isNotNull()).select(
        "upload_id", "header", F.explode("records").alias("r")
    ).select("upload_id", "header", "r.record_no", "r.fields")


def records_as_maps(files: DataFrame) -> DataFrame:
    """Each record as a map from header name to field, all values text.

    A field missing at the end of a record is NULL; fields beyond the header
    go to ``surplus`` (NULL when there are none).  When a header name repeats,
    its later position wins.
    """
    rows = record_rows(files)
    last_pos = "cast(size(header) - array_position(reverse(header), n) + 1 AS int)"
    record = F.expr(
        f"map_from_arrays(array_distinct(header), transform(array_distinct(header), n -> try_element_at(fields, {last_pos})))"
    )
    surplus = F.when(
        F.size("fields") > F.size("header"), F.slice("fields", F.size("header") + 1, F.size("fields"))
    )
    return rows.select("upload_id", "record_no", record.alias("record"), surplus.alias("surplus"))


def to_json_lines(files: DataFrame) -> DataFrame:
    """Records as JSON object text keyed by header, the service's JSON download form."""
    return records_as_maps(files).select(
        "upload_id", "record_no", F.to_json("record", {"ignoreNullFields": "false"}).alias("json")
    )


def _int64(text: Column) -> Column:
    """A trimmed field read as a 64-bit integer when it is all digits (optional '-')."""
    t = F.trim(text)
    return F.when(t.rlike(r"^-?[0-9]+$"), t.try_cast("bigint"))


PERSON_FIELDS = ["id", "first_name", "last_name", "age", "email"]


def person_records(files: DataFrame, parsed: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Typed person records by header name, and the quarantined records.

    Header names are trimmed, lower-cased and stripped of a byte-order mark.
    A record is good when it has exactly as many fields as the header.  A
    ``name`` column splits at its first space into first and last name.  Ids
    and ages are integers when the trimmed text is digits that fit in 64
    bits, else NULL; empty fields are NULL; other text is kept verbatim.
    Returns (good, quarantine); quarantine rows keep the raw fields.
    ``parsed`` may pass in ``record_rows(files)`` already computed.
    """
    rows = (parsed if parsed is not None else record_rows(files)).withColumn(
        "header",
        F.transform("header", lambda h: F.lower(F.trim(F.regexp_replace(h, f"^{BYTE_ORDER_MARK}", "")))),
    )
    good = rows.where(F.size("fields") == F.size("header"))
    bad = rows.where(F.size("fields") != F.size("header")).select("upload_id", "record_no", "fields")

    def field(name: str) -> Column:
        # When a header name repeats, its last position wins.
        back = F.array_position(F.reverse("header"), name)
        idx = F.when(back > 0, F.size("header") - back + 1).otherwise(0)
        v = F.when(idx > 0, F.try_element_at("fields", idx.cast("int")))
        return F.when(v != "", v)

    name = field("name")
    has_first = F.array_contains("header", "first_name")
    space = F.instr(name, " ")
    first = F.when(has_first, field("first_name")).otherwise(
        F.when(space > 0, F.substring_index(name, " ", 1)).otherwise(name)
    )
    last = F.when(F.array_contains("header", "last_name"), field("last_name")).otherwise(
        F.when(space > 0, F.substr(name, space + 1))
    )
    typed = good.select(
        "upload_id",
        "record_no",
        _int64(field("id")).alias("id"),
        F.when(first != "", first).alias("first_name"),
        F.when(last != "", last).alias("last_name"),
        _int64(field("age")).alias("age"),
        field("email").alias("email"),
    )
    return typed, bad


def column_types(files: DataFrame, parsed: DataFrame | None = None, column: str | None = None) -> DataFrame:
    """Inferred type of every column of every file, from all its values.

    One row per (upload_id, position): the header name and the narrowest of
    int, bigint, decimal, double, boolean, date, timestamp and string that holds
    every non-empty value of the column, as Spark's CSV schema inference
    would choose; ``n_values`` and ``n_empty`` count the column's cells.  The
    per-column decision is an aggregate over exploded cells, so it spreads
    over tasks instead of reading each file again.  ``parsed`` may pass in
    ``split_records(files)`` already computed; ``column`` names, in lower case,
    the only column to report.
    """
    parsed = split_records(files) if parsed is None else parsed
    cells = exploded_records(parsed).select(
        "upload_id",
        "header",
        F.posexplode("fields").alias("pos", "value"),
    ).where(F.col("pos") < F.size("header"))
    if column is not None:
        cells = cells.where(F.lower(F.get("header", F.col("pos"))) == column)
    v = F.col("value")
    nonempty = v != ""
    kind = (
        F.when(~nonempty, F.lit(None))
        .when(v.try_cast("int").isNotNull() & v.rlike(r"^[+-]?[0-9]+$"), 0)
        .when(v.try_cast("bigint").isNotNull() & v.rlike(r"^[+-]?[0-9]+$"), 1)
        .when(v.rlike(r"^[+-]?[0-9]+$"), 2)
        .when(v.try_cast("double").isNotNull(), 3)
        .when(F.lower(v).isin("true", "false"), 4)
        .when(v.rlike(r"^\d{4}-\d{2}-\d{2}$") & v.try_cast("date").isNotNull(), 5)
        .when(v.try_cast("timestamp").isNotNull(), 6)
        .otherwise(7)
    )
    names = F.array(*[F.lit(n) for n in ["int", "bigint", "decimal", "double", "boolean", "date", "timestamp", "string"]])
    digits = F.length(F.regexp_replace(v, r"^[+-]?0*", ""))
    per_col = cells.groupBy("upload_id", "pos").agg(
        F.max(kind).alias("k"),
        F.min(kind).alias("k_min"),
        F.max(F.when(kind <= 2, digits)).alias("digits"),
        F.count(F.lit(1)).alias("n_values"),
        F.count_if(~nonempty).alias("n_empty"),
    )
    # Dates among timestamps are timestamps; other mixtures with numbers or booleans are strings.
    mixed = (F.col("k") >= 4) & (F.col("k_min") < F.when(F.col("k") == 6, 5).otherwise(F.col("k")))
    k = F.when(mixed | ((F.col("k") == 2) & (F.col("digits") > 38)), 7).otherwise(F.col("k"))
    name = F.element_at(names, (k + 1).cast("int"))
    typed = per_col.select(
        "upload_id",
        "pos",
        F.coalesce(F.when(k == 2, F.format_string("decimal(%d,0)", "digits")).otherwise(name), F.lit("string")).alias("data_type"),
        "n_values",
        "n_empty",
    )
    # Every header column is reported; a file with no records gives strings.
    headers = parsed.where(F.col("header").isNotNull()).select(
        "upload_id", F.posexplode("header").alias("pos", "column_name")
    )
    if column is not None:
        headers = headers.where(F.lower("column_name") == column)
    zero = F.lit(0).cast("bigint")
    return headers.join(typed, ["upload_id", "pos"], "left").select(
        "upload_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        "column_name",
        F.coalesce("data_type", F.lit("string")).alias("data_type"),
        F.coalesce("n_values", zero).alias("n_values"),
        F.coalesce("n_empty", zero).alias("n_empty"),
    )
