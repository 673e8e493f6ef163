"""Apply ordered steps over named tables, bind templates and write sinks.

A pipeline is a plain dict in the service's JSON shape::

    {"sources": [{"name", "format", "path", "options"}],
     "transformations": [{"operation": "Map", "input": ..., "output": ...}, ...],
     "sinks": [{"input", "format", "path", "options"}]}

Steps run in list order over one namespace of names to DataFrames.  Each step
adds (or replaces) its output name, so later steps and all sinks see the
newest table of that name.  A disabled one-input step passes its input through
under its output name and never parses its expression.  Because every step is
a lazy DataFrame call, a whole pipeline is one logical plan per sink and Spark
optimizes across step boundaries (pushdown through Maps into the scan, column
pruning across Selects, partial aggregation before a Reduce's shuffle).

Names are checked before anything is read or written, so a typo in the last
step or a sink never leaves partial output behind.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from stepwise.operators.steps import (
    STEP_FIELDS,
    filter_rows,
    join_tables,
    map_column,
    merge_tables,
    reduce_groups,
    select_columns,
)
from stepwise.sources.readers import format_from_path, path_options, read_source
from stepwise.sources.writers import check_format, delete_folder, path_exists, stage_table, write_table


class PipelineError(ValueError):
    """A pipeline or template that cannot run; the message names the step."""


def _step_inputs(step: Mapping[str, Any]) -> list[str]:
    op = step.get("operation")
    if op in ("Join", "Merge"):
        return [step["left"], step["right"]]
    return [step["input"]]


def check_steps(steps: Sequence[Mapping[str, Any]], defined: Sequence[str]) -> list[str]:
    """Check step shapes and that every step reads an already defined name.

    Returns every name defined after the last step.  Disabled steps are checked
    too: they still read and define names.
    """
    names = set(defined)
    for pos, step in enumerate(steps, start=1):
        op = step.get("operation")
        if op not in STEP_FIELDS:
            raise PipelineError(f"step {pos}: unknown operation {op!r}")
        required, optional = STEP_FIELDS[op]
        keys = set(step)
        missing = sorted(required - keys)
        extra = sorted(keys - required - optional)
        if missing:
            raise PipelineError(f"step {pos} ({op}): missing field(s) {missing}")
        if extra:
            raise PipelineError(f"step {pos} ({op}): unknown field(s) {extra}")
        for name in _step_inputs(step):
            if name not in names:
                raise PipelineError(f"step {pos} ({op}): reads undefined dataset {name!r}")
        names.add(step["output"])
    return sorted(names)


def _apply_one(step: Mapping[str, Any], tables: Mapping[str, DataFrame]) -> DataFrame:
    op = step["operation"]
    if op == "Join":
        return join_tables(tables[step["left"]], tables[step["right"]], step["on"], step["how"])
    if op == "Merge":
        return merge_tables(tables[step["left"]], tables[step["right"]])
    df = tables[step["input"]]
    if not step.get("enabled", True):
        return df
    if op == "Select":
        return select_columns(df, step["columns"])
    if op == "Filter":
        return filter_rows(df, step["condition"])
    if op == "Map":
        return map_column(df, step["new_column"], step["expression"])
    return reduce_groups(df, step["group_by"], step["aggregation"])


def apply_steps(
    steps: Sequence[Mapping[str, Any]], tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Apply ``steps`` in order; return a new namespace with every output added.

    The caller's mapping is not changed.  Nothing executes: the results are
    lazy DataFrames.
    """
    check_steps(steps, list(tables))
    namespace = dict(tables)
    for pos, step in enumerate(steps, start=1):
        try:
            namespace[step["output"]] = _apply_one(step, namespace)
        except Exception as exc:
            if isinstance(exc, PipelineError):
                raise
            raise PipelineError(f"step {pos} ({step['operation']}): {exc}") from exc
    return namespace


def _defaults(path: str, fmt: str | None, more: Mapping[str, str] | None = None) -> dict[str, str]:
    """Options of a bound file that its format or extension implies."""
    found = path_options(f"file.{fmt}" if fmt else path)
    return {**found, **(more or {})} if found else {}


def bind_template(
    template: Mapping[str, Any],
    source_files: Sequence[Mapping[str, str]],
    sink_files: Sequence[Mapping[str, str]],
    source_format: str | None = None,
    sink_format: str | None = None,
    options: Mapping[str, str] | None = None,
) -> dict[str, Any]:
    """Turn a template (names only) plus file bindings into a runnable pipeline.

    Each template source and sink must be bound; bindings for names the
    template does not use are ignored.  When a dataset is bound twice the last
    binding wins for sources; a sink dataset may be written to several paths.
    Formats default to the one named by each path's extension.  Delimited text
    has a header line and its column types are inferred, unless ``options``
    say otherwise.
    """

    src_names = [s["name"] for s in template.get("sources", [])]
    sink_names = [s["name"] for s in template.get("sinks", [])]
    src_paths: dict[str, str] = {}
    for b in source_files:
        src_paths[b["dataset"]] = b["path"]
    sink_paths: dict[str, list[str]] = {}
    for b in sink_files:
        sink_paths.setdefault(b["dataset"], []).append(b["path"])
    missing = [n for n in src_names if n not in src_paths]
    if missing:
        raise PipelineError(f"template sources not bound: {sorted(set(missing))}")
    missing = [n for n in sink_names if n not in sink_paths]
    if missing:
        raise PipelineError(f"template sinks not bound: {sorted(set(missing))}")
    opts = dict(options or {})
    sources = [
        {
            "name": n,
            "format": source_format or format_from_path(src_paths[n]),
            "path": src_paths[n],
            "options": {**_defaults(src_paths[n], source_format, {"inferSchema": "true"}), **opts},
        }
        for n in dict.fromkeys(src_names)
    ]
    sinks = [
        {
            "input": n,
            "format": sink_format or format_from_path(p),
            "path": p,
            "options": {**_defaults(p, sink_format), **opts},
        }
        for n in dict.fromkeys(sink_names)
        for p in sink_paths[n]
    ]
    return {"sources": sources, "transformations": list(template["transformations"]), "sinks": sinks}


def shared_inputs(steps: Sequence[Mapping[str, Any]], sink_inputs: Sequence[str]) -> list[str]:
    """Tables that two or more sinks derive from, nearest to the sinks only.

    Walking the steps backwards from each sink gives the names it depends on.
    A name reached from two sinks is shared; of a chain of shared names only
    the last one (the one the others feed) is returned, since persisting it
    covers the rest.
    """
    producer: dict[str, Mapping[str, Any]] = {}
    for step in steps:
        producer[step["output"]] = step
    deps: dict[str, set[str]] = {}

    def closure(name: str, seen: set[str]) -> set[str]:
        if name in seen:
            return set()
        seen.add(name)
        out = {name}
        step = producer.get(name)
        if step is not None:
            for parent in _step_inputs(step):
                if parent != name:
                    out |= closure(parent, seen)
        return out

    for name in dict.fromkeys(sink_inputs):
        deps[name] = closure(name, set())
    counts = Counter(n for d in deps.values() for n in d)
    shared = {n for n, c in counts.items() if c > 1}
    upstream = set()
    for n in shared:
        upstream |= closure(n, set()) - {n}
    return sorted(shared - upstream)


def check_sinks(tables: Mapping[str, DataFrame], sinks: Sequence[Mapping[str, Any]], steps: Sequence[Mapping[str, Any]] = ()) -> None:
    """Raise if a sink names no dataset, or one with two columns of the same name."""
    maker = {step["output"]: f"step {pos} ({step['operation']})" for pos, step in enumerate(steps, start=1)}
    for pos, sink in enumerate(sinks, start=1):
        name = sink["input"]
        if name not in tables:
            raise PipelineError(f"sink {pos}: unknown dataset {name!r}")
        counts = Counter(c.lower() for c in tables[name].columns)
        if dup := sorted(c for c, n in counts.items() if n > 1):
            raise PipelineError(f"sink {pos}: dataset {name!r} of {maker.get(name, 'the sources')} has duplicate column(s) {dup}")


def write_sinks(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    sinks: Sequence[Mapping[str, Any]],
    single_file: bool = False,
    steps: Sequence[Mapping[str, Any]] = (),
) -> None:
    """Write all sinks, or none if one of them cannot be computed.

    Every result is first written aside, beside its target; only when all are
    there are they published in declared order.  So a sink may replace a table
    that the run reads, however either path is spelled.  A single sink whose
    target does not exist yet has nothing to replace and is written at once.

    A table that two or more sinks derive from is persisted once and released
    after the writes, so fan-out does not recompute the shared plan.
    """
    check_sinks(tables, sinks, steps)
    if len(sinks) == 1 and not path_exists(spark, sinks[0]["path"]):
        _write(tables[sinks[0]["input"]], sinks[0], single_file)
        return
    persisted = [tables[name].persist(StorageLevel.MEMORY_AND_DISK) for name in shared_inputs(steps, [s["input"] for s in sinks])]
    staged: list[str] = []
    try:
        for sink in sinks:
            check_format(tables[sink["input"]], sink["format"], _beside(sink), sink.get("options"))
        for sink in sinks:
            staged.append(_beside(sink))
            stage_table(tables[sink["input"]], staged[-1])
        for folder, sink in zip(staged, sinks, strict=True):
            _write(spark.read.schema(tables[sink["input"]].schema).parquet(folder), sink, single_file)
    finally:
        for df in persisted:
            df.unpersist()
        for folder in staged:
            delete_folder(spark, folder)


def _beside(sink: Mapping[str, Any]) -> str:
    """A new folder name next to a sink's target."""
    return f"{sink['path'].rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"


def _write(df: DataFrame, sink: Mapping[str, Any], single_file: bool) -> None:
    write_table(
        df, sink["format"], sink["path"].rstrip("/"), dict(sink.get("options") or {}), single_file=single_file, partition_by=sink.get("partition_by")
    )


def run_pipeline(
    spark: SparkSession,
    pipeline: Mapping[str, Any],
    tables: Mapping[str, DataFrame] | None = None,
    single_file: bool = False,
) -> dict[str, DataFrame]:
    """Read the sources, apply the steps and write the sinks.

    ``tables`` may supply DataFrames by name instead of (or besides) files.
    Everything is checked before the first write.  Returns the namespace.
    """
    namespace = dict(tables or {})
    src = pipeline.get("sources", [])
    names = Counter(s["name"] for s in src)
    dup = sorted(n for n, c in names.items() if c > 1)
    if dup:
        raise PipelineError(f"sources defined twice: {dup}")
    steps = pipeline.get("transformations", [])
    defined = check_steps(steps, list(namespace) + list(names))
    for pos, sink in enumerate(pipeline.get("sinks", []), start=1):
        if sink["input"] not in defined:
            raise PipelineError(f"sink {pos}: unknown dataset {sink['input']!r}")
    for s in src:
        namespace[s["name"]] = read_source(
            spark, s["format"], s["path"], s.get("options") or {}, schema=s.get("schema")
        )
    namespace = apply_steps(steps, namespace)
    write_sinks(
        spark,
        namespace,
        pipeline.get("sinks", []),
        single_file=single_file,
        steps=steps,
    )
    return namespace
