"""Running pipelines and templates, and the catalog of stored templates."""

from stepwise.plans.pipeline import (
    PipelineError,
    apply_steps,
    bind_template,
    check_steps,
    run_pipeline,
    write_sinks,
)

__all__ = [
    "PipelineError",
    "apply_steps",
    "bind_template",
    "check_steps",
    "run_pipeline",
    "write_sinks",
]
