"""Writing sinks: parallel by default, one file on request, staged when needed."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from stepwise.sources.readers import EXTENSION_FORMATS, TIMESTAMP_NTZ_FORMAT

# CSV options that survive a round trip with CSV_READ_OPTIONS: a header line,
# a null written as an unquoted empty field and an empty string as "",
# doubled quotes, white space kept and microsecond timestamps.  Files end after
# a number of rows, since one with line breaks in its fields is read by one task.
CSV_WRITE_OPTIONS: dict[str, str] = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT,
    "maxRecordsPerFile": "100000",
}

JSON_WRITE_OPTIONS: dict[str, str] = {
    "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT,
    "ignoreNullFields": "false",
}


def _writer_format(fmt: str, opts: dict[str, str]) -> str:
    fmt = fmt.lower()
    if fmt == "tsv":
        opts.setdefault("sep", "\t")
        return "csv"
    return EXTENSION_FORMATS.get(fmt, fmt)


def write_table(
    df: DataFrame,
    fmt: str,
    path: str,
    options: Mapping[str, str] | None = None,
    mode: str = "overwrite",
    single_file: bool = False,
    partition_by: Sequence[str] | None = None,
) -> None:
    """Write ``df`` as a folder of part files, replacing earlier output.

    CSV gets a header unless the options say otherwise.  ``partition_by``
    splits the folder by column values so later reads skip partitions.
    ``single_file`` delivers exactly one file at ``path`` instead.
    """
    opts = dict(options or {})
    fmt = _writer_format(fmt, opts)
    if fmt == "csv":
        opts.setdefault("header", "true")
    if single_file:
        export_single_file(df.sparkSession, df, fmt, path, opts)
        return
    writer = df.write.format(fmt).mode(mode).options(**opts)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, conf, p, p.getFileSystem(conf)


def export_single_file(
    spark: SparkSession,
    df: DataFrame,
    fmt: str,
    path: str,
    options: Mapping[str, str] | None = None,
) -> None:
    """Deliver ``df`` as exactly one file at ``path``, replacing a file there.

    The rows are shuffled into one partition (``repartition(1)``, so the plan
    above stays parallel, unlike ``coalesce(1)``), written to a unique staging
    folder beside the target, and the one part file is renamed onto the target.
    The staging folder is removed afterwards.  Meant for small results such as
    reports; large tables should stay folders of part files.
    """
    opts = dict(options or {}) | {"maxRecordsPerFile": "0"}
    fmt = _writer_format(fmt, opts)
    if fmt == "csv":
        opts.setdefault("header", "true")
    target = path.rstrip("/")
    staging = f"{target}.staging-{uuid.uuid4().hex[:12]}"
    df.repartition(1).write.format(fmt).mode("errorifexists").options(**opts).save(staging)
    jvm, conf, stage_path, fs = _hadoop(spark, staging)
    try:
        parts = [
            s.getPath()
            for s in fs.listStatus(stage_path)
            if s.isFile() and s.getPath().getName().startswith("part-")
        ]
        if len(parts) != 1:
            raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
        dst = jvm.org.apache.hadoop.fs.Path(target)
        fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(dst.toUri(), conf)
        rename_opts = spark.sparkContext._gateway.new_array(
            jvm.org.apache.hadoop.fs.Options.Rename, 1
        )
        rename_opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
        fc.rename(parts[0], dst, rename_opts)
    finally:
        fs.delete(stage_path, True)


def stage_table(df: DataFrame, staging: str) -> None:
    """Materialize ``df`` as Parquet in a staging folder (lossless, typed)."""
    df.write.mode("errorifexists").parquet(staging)


def check_format(df: DataFrame, fmt: str, path: str, options: Mapping[str, str] | None = None) -> None:
    """Raise if the format cannot hold the columns: an empty table is written to a new path and removed."""
    spark = df.sparkSession
    try:
        write_table(spark.createDataFrame([], df.schema), fmt, path, options, mode="errorifexists")
    finally:
        delete_folder(spark, path)


def path_exists(spark: SparkSession, path: str) -> bool:
    _, _, p, fs = _hadoop(spark, path)
    return fs.exists(p)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Remove a staging folder that this run made."""
    _, _, p, fs = _hadoop(spark, path)
    fs.delete(p, True)
