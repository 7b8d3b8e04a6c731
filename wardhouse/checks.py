"""Data quality check results that jobs publish and return to their callers."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType

from wardhouse.schema import INT, TEXT, columns
from wardhouse.session import create_small_dataframe
from wardhouse.sources.outputs import OutputFolder

logger = logging.getLogger(__name__)

PASS, FAIL = "PASS", "FAIL"


class ChecksFailedError(Exception):
    """Raised when data quality checks fail. The job's outputs, including check results, are already written."""


class CheckResult(NamedTuple):
    name: str
    observed: float | None
    passed: bool


@dataclass(frozen=True)
class CheckReport:
    """Outcome of a check suite. ``results`` reads the published ``check_name``, ``observed`` and ``status`` columns."""

    checks: Sequence[CheckResult]
    results: DataFrame

    @property
    def failed(self) -> list[str]:
        return [check.name for check in self.checks if not check.passed]

    @property
    def tally(self) -> str:
        return (
            f"{len(self.checks) - len(self.failed)} of {len(self.checks)} checks passed"
        )

    def require_pass(self) -> None:
        if self.failed:
            raise ChecksFailedError(f"{self.tally}; failed: {', '.join(self.failed)}")


def publish_checks(
    outputs: OutputFolder,
    name: str,
    checks: Sequence[CheckResult],
    observed_type: DataType,
) -> CheckReport:
    """Write check results to CSV, with the suite's passed and total counts on each row, and log any failures."""
    passed_count = sum(check.passed for check in checks)
    rows = [
        (
            check.name,
            check.observed,
            PASS if check.passed else FAIL,
            passed_count,
            len(checks),
        )
        for check in checks
    ]
    schema = columns(
        check_name=TEXT,
        observed=observed_type,
        status=TEXT,
        checks_passed=INT,
        checks_total=INT,
    )
    results_df = outputs.csv(name, create_small_dataframe(outputs.spark, rows, schema))
    report = CheckReport(checks, results_df.select("check_name", "observed", "status"))
    if report.failed:
        logger.warning(
            "%s: %s; failed: %s", name, report.tally, ", ".join(report.failed)
        )
    return report
