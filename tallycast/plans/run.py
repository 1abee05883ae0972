"""Full pipeline runs that stop at the first failed stage and can be resumed.

Scheduling is left to the caller. A run always rebuilds from all available data, so missed days do not need a
backfill.
"""

import logging
import time
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tallycast.operators.cleaning import KeepStrategy
from tallycast.plans import stages
from tallycast.sources.folders import Folder
from tallycast.sources.lake import Lake
from tallycast.sources.synthetic import create_seed_inputs

log = logging.getLogger(__name__)

MAX_RETRIES = 2


class StageFailedError(RuntimeError):
    """Raised when a stage fails after exhausting its retries. No downstream stage was started."""

    def __init__(self, stage: str, run_id: str):
        super().__init__(f"stage {stage!r} failed; resume with run id {run_id!r}")
        self.stage = stage
        self.run_id = run_id


@dataclass(frozen=True)
class PipelineRun:
    """Tracks a run's progress with marker files in the lake, so another process can resume it."""

    lake: Lake
    run_id: str

    def _markers(self, stage: str) -> Folder:
        return self.lake.root / "runs" / self.run_id / stage

    def attempts(self, stage: str) -> int:
        """Return the number of times the stage was started, across all restarts."""
        return (self._markers(stage) / "attempts").count()

    def is_finished(self, stage: str) -> bool:
        """Return whether the stage has completed successfully."""
        return self._markers(stage).has("finished")

    def execute(
        self,
        steps: Mapping[str, Callable[[], object]],
        retries: int = MAX_RETRIES,
        pause: float = 0.0,
    ) -> None:
        """Run the unfinished stages in order. Each is retried up to ``retries`` times, ``pause`` seconds apart."""
        if retries < 0:
            raise ValueError(f"retries must not be negative, got {retries}")
        for stage, step in steps.items():
            if self.is_finished(stage):
                log.info("%s: already finished in run %s", stage, self.run_id)
            else:
                self._finish(stage, step, retries, pause)

    def _finish(
        self, stage: str, step: Callable[[], object], retries: int, pause: float
    ) -> None:
        for retries_left in range(retries, -1, -1):
            self._markers(stage).write_note(f"attempts/{self.attempts(stage) + 1}")
            try:
                step()
            except Exception as error:
                if not retries_left:
                    raise StageFailedError(stage, self.run_id) from error
                log.warning(
                    "%s: failed, %d retries left: %s", stage, retries_left, error
                )
                time.sleep(pause)
            else:
                self._markers(stage).write_note("finished")
                return


def rebuild(
    lake: Lake,
    run_date: date | None = None,
    *,
    generate: int | None = None,
    raw: str | None = None,
    multiline: bool = False,
    landed: DataFrame | None = None,
    keep: KeepStrategy = "first",
    closed_months_only: bool = False,
    destination: str | None = None,
    run_id: str | None = None,
    retries: int = MAX_RETRIES,
    pause: float = 0.0,
) -> PipelineRun:
    """Rebuild every layer in place as of the run date (default: today), and publish if ``destination`` is set.

    The input is either the CSV files in ``raw`` (default: the lake's raw directory) or the already ingested rows in
    ``landed``. For test runs, ``generate`` first writes that many synthetic sales to the lake's raw directory. Pass
    the ``run_id`` of an interrupted run to skip its finished stages. With ``closed_months_only``, sales in a month
    that is still incomplete on the run date are excluded from the forecast's training data.
    """
    if sum(source is not None for source in (generate, raw, landed)) > 1:
        raise ValueError("give at most one of generate, raw and landed")
    run_date = run_date or date.today()
    steps = {}
    if generate is not None:
        steps["raw"] = partial(
            stages.generate_raw, lake, generate, *create_seed_inputs(lake.spark)
        )
    if landed is None:
        steps["bronze"] = partial(stages.ingest_bronze, lake, raw, multiline=multiline)
    steps["silver"] = partial(
        stages.build_silver, lake, run_date, landed=landed, keep=keep
    )
    steps["gold"] = partial(stages.build_gold, lake)
    steps["forecast"] = partial(
        stages.export_forecast, lake, closed_by=run_date if closed_months_only else None
    )
    if destination is not None:
        steps["publish"] = partial(stages.publish, lake, destination)

    run = PipelineRun(lake, run_id or f"{run_date}-{uuid.uuid4().hex[:8]}")
    log.info("run %s: rebuilding %s as of %s", run.run_id, lake.root.uri, run_date)
    run.execute(steps, retries, pause)
    return run
