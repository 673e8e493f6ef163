"""A plain-Python model of template checking, the expected behaviour in tests."""

from __future__ import annotations

import json
import re

REQUIRED = {
    "Select": {"input", "columns", "output"},
    "Filter": {"input", "condition", "output"},
    "Map": {"input", "new_column", "expression", "output"},
    "Reduce": {"input", "group_by", "aggregation", "output"},
    "Join": {"left", "right", "on", "how", "output"},
    "Merge": {"left", "right", "output"},
}


def inputs(step):
    if step.get("operation") in ("Join", "Merge"):
        return [step.get("left"), step.get("right")]
    return [step.get("input")]


def check(text):
    """(error, n_steps, definition) for one stored definition."""
    try:
        d = json.loads(text)
    except ValueError:
        return "bad_json", None, None
    if not isinstance(d, dict):
        return "bad_json", None, None
    for k in ("sources", "sinks", "transformations"):
        if not isinstance(d.get(k), list):
            return "bad_json", None, None
    for k in ("sources", "sinks"):
        for e in d[k]:
            if not isinstance(e, dict) or not isinstance(e.get("name"), str):
                return "bad_json", None, None
    steps = d["transformations"]
    for s in steps:
        if not isinstance(s, dict) or s.get("operation") not in REQUIRED:
            return "bad_step", len(steps), d
        req = REQUIRED[s["operation"]]
        allowed = req | {"operation"} | ({"enabled"} if s["operation"] not in ("Join", "Merge") else set())
        if not req <= set(s) or not set(s) <= allowed:
            return "bad_step", len(steps), d
    defined = {e["name"] for e in d["sources"]}
    for s in steps:
        if any(n not in defined for n in inputs(s)):
            return "undefined_input", len(steps), d
        defined.add(s["output"])
    for e in d["sinks"]:
        if e["name"] not in defined:
            return "missing_sink", len(steps), d
    return None, len(steps), d


def dag(d):
    defs = {e["name"]: (-1, 0) for e in d["sources"]}
    read = set()
    for pos, s in enumerate(d["transformations"], start=1):
        ins = inputs(s)
        for n in ins:
            read.add(defs[n][0])
        defs[s["output"]] = (pos, 1 + max(defs[n][1] for n in ins))
    sinks = [e["name"] for e in d["sinks"]]
    max_depth = max(defs[n][1] for n in sinks) if sinks else None
    sink_ids = {defs[n][0] for n in sinks}
    dead = sum(1 for pos in range(1, len(d["transformations"]) + 1) if pos not in read and pos not in sink_ids)
    return max_depth, dead


CALL = re.compile(r"(?<![A-Za-z0-9_])([A-Za-z_][A-Za-z0-9_]*)\(")


def calls(d):
    out = []
    for s in d["transformations"]:
        texts = []
        if s["operation"] == "Filter":
            texts = [s["condition"]]
        elif s["operation"] == "Map":
            texts = [s["expression"]]
        elif s["operation"] == "Reduce":
            texts = list(s["aggregation"].values())
        for t in texts:
            if isinstance(t, str):
                out += [m.lower() for m in CALL.findall(re.sub(r"'[^']*'", " ", t))]
    return out
