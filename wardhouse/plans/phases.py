"""Run the explore, clean and load phases in order, stopping at the first failure."""

from collections.abc import Collection
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from wardhouse.domain import VolumeExpectations
from wardhouse.plans.clean import CLEAN_TABLE, clean
from wardhouse.plans.explore import explore
from wardhouse.plans.load import load
from wardhouse.schema import INT, LONG, TEXT, columns
from wardhouse.session import create_small_dataframe
from wardhouse.sources.outputs import OutputFolder
from wardhouse.warehouse.star import Warehouse

PHASES = ("explore", "clean", "load")
SUCCESS = "success"
ERROR = "error"
SKIPPED = "skipped"

_STATUS_SCHEMA = columns(
    position=INT, phase=TEXT, status=TEXT, row_count=LONG, failed_checks=INT
)


class _Outcome(NamedTuple):
    status: str
    row_count: int | None = None
    failed_checks: int | None = None

    @classmethod
    def of(cls, row_count: int, failed_checks: Collection[str] = ()) -> "_Outcome":
        return cls(ERROR if failed_checks else SUCCESS, row_count, len(failed_checks))


@dataclass(frozen=True)
class PhaseReport:
    succeeded: bool
    statuses: DataFrame


def _run_phase(
    phase: str,
    source: str,
    warehouse: Warehouse,
    outputs: OutputFolder,
    expected: VolumeExpectations,
) -> _Outcome:
    phase_outputs = outputs.subfolder(phase)
    if phase == "explore":
        return _Outcome.of(explore(outputs.spark, source, phase_outputs).row_count)
    if phase == "clean":
        clean_result = clean(outputs.spark, source, phase_outputs, expected)
        return _Outcome.of(clean_result.row_count, clean_result.checks.failed)
    load_result = load(
        outputs.subfolder("clean").path_of(CLEAN_TABLE),
        warehouse,
        phase_outputs,
        expected,
    )
    return _Outcome.of(load_result.fact_rows, load_result.checks.failed)


def run_phases(
    source: str,
    warehouse: Warehouse,
    outputs: OutputFolder,
    phases: Collection[str] = PHASES,
    expected: VolumeExpectations = VolumeExpectations(),
) -> PhaseReport:
    """Run the selected phases on the raw extract at ``source``, each writing to its own subfolder of ``outputs``.

    Phases exchange data through storage, so a downstream phase can run alone on a previous run's outputs. If a
    phase fails a check or raises an error, the remaining phases are skipped. ``phase_status`` is always written.
    """
    if unknown_phases := set(phases) - set(PHASES):
        raise ValueError(f"unknown phases: {', '.join(sorted(unknown_phases))}")
    outcomes = {phase: _Outcome(SKIPPED) for phase in PHASES if phase in phases}
    try:
        for phase in outcomes:
            outcomes[phase] = _Outcome(ERROR)
            outcomes[phase] = _run_phase(phase, source, warehouse, outputs, expected)
            if outcomes[phase].status == ERROR:
                break
    finally:
        status_rows = [
            (PHASES.index(phase) + 1, phase, *outcome)
            for phase, outcome in outcomes.items()
        ]
        status_df = outputs.csv(
            "phase_status",
            create_small_dataframe(outputs.spark, status_rows, _STATUS_SCHEMA),
        )
    return PhaseReport(
        all(outcome.status == SUCCESS for outcome in outcomes.values()), status_df
    )
