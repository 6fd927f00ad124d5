"""Helpers for capturing Spark stage metrics and query plans."""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass


@dataclass
class WorkMetrics:
    """Row counts for shuffle writes and file output."""

    shuffled: int = 0
    written: int = 0


def _iter_stages(spark):
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = context.statusStore().stageList(None, False, False, no_quantiles, None)
    newest_first = stages.iterator()
    while newest_first.hasNext():
        yield newest_first.next()


@contextmanager
def measured(spark):
    """Yield a ``WorkMetrics`` that is populated when the block exits."""
    metrics = WorkMetrics()
    baseline_stage_id = next((stage.stageId() for stage in _iter_stages(spark)), -1)
    yield metrics
    for stage in _iter_stages(spark):
        if stage.stageId() <= baseline_stage_id:
            break
        metrics.shuffled += stage.shuffleWriteRecords()
        metrics.written += stage.outputRecords()


def executed_plan(df, capsys):
    """Execute the DataFrame and return its initial and final physical plans."""
    df.collect()
    df.explain()
    return capsys.readouterr().out
