"""Run a pipeline or a template from JSON files: ``python -m stepwise``.

    python -m stepwise pipeline.json
    python -m stepwise template.json --bindings run.json

A pipeline file holds ``sources`` (name, format, path, options),
``transformations`` and ``sinks`` (input, format, path, options).  A
template file holds source and sink names only; the bindings file gives
``source_files`` and ``sink_files`` as lists of ``{"path", "dataset"}``,
and formats come from the path extensions.  Use ``spark-submit -m`` style
launching or plain ``python`` with a local master.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from stepwise.plans.pipeline import PipelineError, bind_template, run_pipeline


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="stepwise", description=__doc__.splitlines()[0])
    parser.add_argument("definition", help="pipeline or template JSON file")
    parser.add_argument("--bindings", help="JSON file with source_files and sink_files for a template")
    parser.add_argument("--single-file", action="store_true", help="write each sink as exactly one file")
    parser.add_argument("--option", action="append", default=[], metavar="KEY=VALUE",
                        help="reader and writer option for bound templates (repeatable)")
    args = parser.parse_args(argv)
    with open(args.definition, encoding="utf-8") as f:
        definition = json.load(f)
    try:
        if args.bindings:
            with open(args.bindings, encoding="utf-8") as f:
                bindings = json.load(f)
            options = dict(o.split("=", 1) for o in args.option)
            definition = bind_template(
                definition, bindings["source_files"], bindings["sink_files"], options=options
            )
        session = spark or SparkSession.builder.appName("stepwise").getOrCreate()
        run_pipeline(session, definition, single_file=args.single_file)
    except PipelineError as exc:
        print(f"stepwise: {exc}", file=sys.stderr)
        return 2
    return 0


if __name__ == "__main__":
    sys.exit(main())
