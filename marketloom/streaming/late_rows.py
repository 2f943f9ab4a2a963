"""Late data handling for windowed streaming jobs.

A watermark bounds a job's state, but Spark drops rows that arrive behind it. These jobs therefore store the input
columns their results depend on, and record late rows separately. Results affected by a late row are recomputed
from the stored input at read time; all other results are read as emitted.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation

from marketloom.functions import alias_expressions
from marketloom.operators.joins import lookup
from marketloom.sources.storage import Location
from marketloom.streaming.run import StreamRun
from marketloom.streaming.sinks import cached, read_batch_folders, write_batch_folder

logger = logging.getLogger(__name__)

_QUERY_NAME = "results"


def execute_keeping_input(
    run: StreamRun,
    results: DataFrame,
    input_rows: DataFrame,
    time_column: str,
    write_results: Callable[[DataFrame, DataFrame, int], None],
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> None:
    """Run a job that computes ``results`` from ``input_rows`` with a watermark on ``time_column``, storing its input.

    ``write_results`` is called with each micro-batch's results, input rows and batch ID. Results and input share one
    query, so lateness is checked against the same watermark that the stateful operator applied.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            batch_results, batch_input = (
                batch.filter(f"{column} IS NOT NULL").select(f"{column}.*")
                for column in ("result", "input")
            )
            is_late = f"unix_millis({time_column}) <= {run.watermark_millis(_QUERY_NAME, batch_id)}"
            observation = Observation()
            observed_input = batch_input.observe(
                observation, *alias_expressions(late_rows=f"count_if({is_late})")
            )
            write_batch_folder(observed_input, f"{run.checkpoint}/input", batch_id)
            write_results(batch_results, batch_input, batch_id)
            if observation.get["late_rows"]:
                logger.warning(
                    "Batch %d has rows behind the watermark, which only the corrected table shows",
                    batch_id,
                )
                write_batch_folder(
                    batch_input.filter(is_late), f"{run.checkpoint}/late", batch_id
                )

    combined = results.selectExpr("struct(*) AS result").unionByName(
        input_rows.selectExpr("struct(*) AS input"), True
    )
    run.execute(
        {
            _QUERY_NAME: combined.writeStream.outputMode(output_mode).foreachBatch(
                process_batch
            )
        },
        settings,
    )


@dataclass(frozen=True)
class CorrectedTable:
    """The ``emitted`` results of an ``execute_keeping_input`` job, corrected for late rows.

    ``compute`` calculates the job's results from a batch of input. A row only affects results with the same ``key``;
    ``keyed`` adds the key columns if the stored rows lack them. Recomputed keys also include windows still open.
    """

    run: StreamRun
    emitted: Callable[[], DataFrame]
    compute: Callable[[DataFrame], DataFrame]
    key: Sequence[str]
    keyed: Callable[[DataFrame], DataFrame] = lambda df: df

    def read(self) -> DataFrame:
        if not Location(self.run.spark, f"{self.run.checkpoint}/late").exists():
            return self.emitted()
        affected_keys = self._stored("late").select(*self.key).distinct()
        emitted = self.emitted()
        recomputed = self.compute(
            lookup(self._stored("input"), affected_keys, self.key, "left_semi")
        )
        return (
            lookup(emitted, affected_keys, self.key, "left_anti")
            .unionByName(recomputed)
            .select(*emitted.columns)
        )

    def _stored(self, name: str) -> DataFrame:
        return self.keyed(
            read_batch_folders(self.run.spark, f"{self.run.checkpoint}/{name}")
        )
