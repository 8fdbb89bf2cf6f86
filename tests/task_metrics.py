"""Collect Spark task metrics for a block of test code."""

from contextlib import contextmanager
from dataclasses import dataclass


@dataclass
class TaskMetrics:
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    written_rows: int = 0
    written_bytes: int = 0
    most_rows_to_a_task: int = 0


@contextmanager
def measured(spark):
    """Yield a `TaskMetrics` that is populated when the `with` block exits."""
    jvm_sc = spark.sparkContext._jsc.sc()
    metrics = TaskMetrics()

    def run_marker_stage():
        spark.range(1, numPartitions=1).collect()
        jvm_sc.listenerBus().waitUntilEmpty()
        return jvm_sc.statusStore().jobsList(None).head().stageIds().head()

    first_stage_id = run_marker_stage()
    yield metrics
    for stage_id in range(first_stage_id, run_marker_stage()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            metrics.shuffled_rows += stage.shuffleWriteRecords()
            metrics.shuffled_bytes += stage.shuffleWriteBytes()
            metrics.written_rows += stage.outputRecords()
            metrics.written_bytes += stage.outputBytes()
            if stage.shuffleReadRecords() > metrics.most_rows_to_a_task:
                records_per_task = _iter_shuffle_records_read(
                    jvm_sc.statusStore(), stage
                )
                metrics.most_rows_to_a_task = max(
                    metrics.most_rows_to_a_task, *records_per_task
                )


def _iter_shuffle_records_read(status_store, stage):
    tasks = status_store.taskList(
        stage.stageId(), stage.attemptId(), stage.numTasks()
    ).iterator()
    while tasks.hasNext():
        yield tasks.next().taskMetrics().get().shuffleReadMetrics().recordsRead()
