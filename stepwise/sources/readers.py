"""Reading named sources: any Spark file format, by name or by path extension."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# The text Spark reads back as SQL NULL from a CSV file written with
# CSV_WRITE_OPTIONS.  A null is written as an unquoted empty field, which the
# CSV parser replaces with this marker; a quoted empty field stays ''.  The
# marker contains NUL characters, which do not occur in text data.
CSV_NULL_MARKER = "\u0000\u0000null\u0000\u0000"

# Microsecond timestamps; Spark's default CSV and JSON formats cut them to
# milliseconds.
TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Options that read back what CSV_WRITE_OPTIONS wrote, losslessly: quoted
# fields may hold line breaks, quotes are doubled, white space is kept, and
# empty strings stay distinct from nulls.  ``multiLine`` makes Spark read each
# file in one task, so it belongs to exchange files, not to bulk inputs.
CSV_READ_OPTIONS: dict[str, str] = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": CSV_NULL_MARKER,
    "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT,
    "mode": "FAILFAST",
}

# Path extensions that are not Spark format names, with the format to use.
EXTENSION_FORMATS = {"txt": "text", "tsv": "csv", "jsonl": "json", "ndjson": "json"}

# Compression suffixes Spark decompresses by itself.
COMPRESSION_SUFFIXES = ("gz", "bz2", "deflate", "lz4", "snappy", "zst", "xz")


def path_extension(path: str) -> str:
    """Text after the last dot of the final path segment, case kept.

    Empty when the segment has no dot or its only dot is its first character
    (a hidden file such as ``.env``).  ``a.csv.gz`` gives ``gz``.
    """
    name = path.rsplit("/", 1)[-1]
    dot = name.rfind(".")
    if dot <= 0:
        return ""
    return name[dot + 1 :]


def format_from_path(path: str) -> str:
    """Spark format name for a file path.

    The extension is lower-cased, a trailing compression suffix is skipped
    (``a.csv.gz`` reads as CSV) and ``txt``, ``tsv`` and ``jsonl`` map to the
    formats Spark knows them as.
    """
    name = path.rstrip("/").rsplit("/", 1)[-1].lower()
    if name.rsplit(".", 1)[-1] in COMPRESSION_SUFFIXES and name.count(".") > 1:
        name = name.rsplit(".", 1)[0]
    ext = path_extension(name)
    if not ext:
        raise ValueError(f"no file format can be derived from path {path!r}")
    return EXTENSION_FORMATS.get(ext, ext)


def path_options(path: str) -> dict[str, str]:
    """Options for a delimited text file by its extension: a header line, and tabs in ``.tsv``."""
    if format_from_path(path) != "csv":
        return {}
    name = path.rstrip("/").rsplit("/", 1)[-1].lower()
    return {"header": "true"} | ({"sep": "\t"} if ".tsv" in name else {})


def read_source(
    spark: SparkSession,
    fmt: str,
    path: str,
    options: Mapping[str, str] | None = None,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read a file, folder or glob in any Spark format with reader options.

    ``tsv`` reads as CSV with a tab separator.  Passing ``schema`` skips
    inference, which otherwise costs a full extra pass over CSV and JSON.
    """
    opts = dict(options or {})
    fmt = fmt.lower()
    if fmt == "tsv":
        fmt = "csv"
        opts.setdefault("sep", "\t")
    fmt = EXTENSION_FORMATS.get(fmt, fmt)
    reader = spark.read.format(fmt).options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
