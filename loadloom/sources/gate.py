"""Data quality expectations that new rows must meet before they replace a stored table.

Metrics are collected by the write tasks, so validation needs no extra scan, shuffle or job. Spark counts each
result-stage task's metrics exactly once, even if that task or upstream tasks are retried.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, when

_FINDINGS_SCHEMA = pa.schema(
    {
        "expectation": pa.string(),
        "n_rows": pa.int64(),
        "n_failed": pa.int64(),
        "example": pa.string(),
        "passed": pa.bool_(),
    }
)


class ExpectationError(Exception):
    """Raised when new rows fail an expectation. The stored table is left unchanged."""


@dataclass(frozen=True)
class Expectation:
    """A SQL predicate `holds` that at most `max_failed_pct` percent of the rows matching `among` may fail.

    A null predicate counts as a failure. At least `min_rows` rows must match, so an empty result cannot pass silently.
    """

    name: str
    holds: str = "true"
    among: str = "true"
    max_failed_pct: float = 0
    min_rows: int = 1

    def is_met(self, n_rows: int, n_failed: int) -> bool:
        return (
            n_rows >= self.min_rows and 100 * n_failed <= self.max_failed_pct * n_rows
        )


class ExpectationValidator:
    """Validates a single write. Each expectation reports the minimum of the `example` column over its failing rows."""

    def __init__(self, expectations: Sequence[Expectation], example: str):
        names = [expectation.name for expectation in expectations]
        if not names or len(set(names)) < len(names):
            raise ValueError(f"need expectations with different names: {names}")
        self.expectations = list(expectations)
        self.example = example
        self._observation = Observation()

    def watch(self, rows: DataFrame) -> DataFrame:
        """Attach observed metrics to `rows`. No shuffle may follow, or a stage retry would double-count rows."""
        metrics = []
        for i, expectation in enumerate(self.expectations):
            is_in_scope = expr(expectation.among)
            is_failure = is_in_scope & ~expr(expectation.holds).eqNullSafe(True)
            metrics += [
                count_if(is_in_scope).alias(f"n_rows_{i}"),
                count_if(is_failure).alias(f"n_failed_{i}"),
                F.min(when(is_failure, col(self.example)))
                .cast("string")
                .alias(f"example_{i}"),
            ]
        return rows.observe(self._observation, *metrics)

    def findings(self) -> list[dict]:
        """Return the result of each expectation. Call after the observed rows have been written."""
        metrics, results = self._observation.get, []
        for i, expectation in enumerate(self.expectations):
            # Spark reports no metrics when it knows in advance that the result is empty.
            counts = {
                name: metrics.get(f"{name}_{i}", 0) for name in ("n_rows", "n_failed")
            }
            outcome = {
                "example": metrics.get(f"example_{i}"),
                "passed": expectation.is_met(**counts),
            }
            results.append({"expectation": expectation.name, **counts, **outcome})
        return results

    def report(self, spark: SparkSession) -> DataFrame:
        """Return `findings` as a DataFrame with one row per expectation."""
        return spark.createDataFrame(
            pa.Table.from_pylist(self.findings(), _FINDINGS_SCHEMA)
        )

    def check(self) -> None:
        if failed := [finding for finding in self.findings() if not finding["passed"]]:
            raise ExpectationError(
                "; ".join(
                    map(
                        "{expectation}: {n_failed} of {n_rows} rows fail".format_map,
                        failed,
                    )
                )
            )
