"""Sequential execution of job steps, with progress tracking so that a failed run can resume."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from shelfcast.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

Steps = Mapping[str, Callable[[], object]]


def run_steps(
    warehouse: Warehouse,
    job_name: str,
    steps: Steps,
    start_at: str | None = None,
    inputs: str | None = None,
) -> dict[str, int]:
    """Run the steps in order, stopping on failure, and return the run number in which each step completed.

    Each step's tables and its completion record are committed atomically. Without ``start_at``, a completed run
    restarts from the first step and an incomplete run resumes, unless the ``inputs`` fingerprint is given and differs
    from the one that run started with.
    """
    names = list(steps)
    progress = warehouse.note(
        job_name, {"run": 0, "next": None, "inputs": None, "completed_in": {}}
    )
    resume_step = progress["next"] if inputs in (None, progress["inputs"]) else None
    first_step = start_at or resume_step or names[0]
    if first_step not in steps:
        raise ValueError(
            f"{job_name} has the steps {', '.join(names)}, but no {first_step}"
        )
    remaining_steps = names[names.index(first_step) :]
    progress.update(
        run=progress["run"] + 1,
        next=first_step,
        inputs=inputs if first_step == names[0] else progress["inputs"],
    )
    warehouse.set_note(job_name, progress)
    for name, next_step in zip(remaining_steps, [*remaining_steps[1:], None]):
        logger.info("%s, run %d: %s", job_name, progress["run"], name)
        with warehouse.transaction():
            steps[name]()
            progress["next"], progress["completed_in"][name] = (
                next_step,
                progress["run"],
            )
            warehouse.set_note(job_name, progress)
    return progress["completed_in"]


def ensure_table(
    warehouse: Warehouse, table: str, inputs: str, build_table: Callable[[], object]
) -> None:
    """Call ``build_table`` unless ``table`` was built from the same ``inputs`` and has not been modified since."""
    if get_lineage(warehouse, table) != inputs:
        with warehouse.transaction():
            build_table()
            record_lineage(warehouse, table, inputs)


def record_lineage(warehouse: Warehouse, table: str, inputs: str) -> None:
    """Record the ``inputs`` fingerprint for the current version of ``table``."""
    warehouse.set_note(f"origin of {table}", [inputs, warehouse.version(table)])


def get_lineage(warehouse: Warehouse, table: str) -> str | None:
    """Return the input fingerprint recorded for ``table``, or None if there is none or the table has since changed."""
    inputs, version = warehouse.note(f"origin of {table}", [None, None])
    return inputs if version == warehouse.version(table) else None
