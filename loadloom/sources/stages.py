"""Pipeline stage tracking, so a rerun can skip stages that have already completed."""

import hashlib
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from loadloom.sources.files import Location
from loadloom.sources.scratch import scratch_scope

log = logging.getLogger(__name__)


class StageTracker:
    """Records completed stages and their inputs as marker files under `_finished` in the run directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._notes = Location(spark, f"{folder}/_finished")

    def run(
        self,
        name: str,
        step: Callable,
        reads: Sequence[str],
        writes: Sequence[str],
        parameters=None,
    ) -> None:
        """Run a stage unless it already completed with these parameters and its inputs and outputs are unchanged."""
        input_state = (parameters, self._signatures(reads))
        if self._note(name, input_state, writes).exists():
            log.info("stage %s is up to date", name)
            return
        log.info("stage %s starts", name)
        with scratch_scope(self.spark):
            step()
        self._note(name, input_state, writes).create_text(repr(input_state))

    def _signatures(self, paths: Sequence[str]) -> list:
        return [Location(self.spark, path).signature() for path in paths]

    def _note(self, name: str, input_state: tuple, writes: Sequence[str]) -> Location:
        state = repr((input_state, self._signatures(writes)))
        return self._notes / f"{name}-{hashlib.sha256(state.encode()).hexdigest()}"
