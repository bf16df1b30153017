"""Helpers to measure a job's shuffle size and peak memory, and to generate input for it."""

import re
from contextlib import contextmanager
from types import SimpleNamespace

from tests.support import settings

# Low enough that a few thousand rows get the same join strategies as a large table.
LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "32k"}
ROWS = 6000
TEXT_BYTES = 1024
ALL_TEXT_BYTES = ROWS * TEXT_BYTES


@contextmanager
def measured(spark):
    """Yield metrics for the jobs run in the block, populated on exit.

    ``rows_read`` is the input record count, ``shuffled`` the shuffle write bytes, and ``held``
    the highest peak execution memory of any stage.
    """
    metrics = SimpleNamespace()
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    first_job_id = context.dagScheduler().numTotalJobs()
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        yield metrics
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, context.dagScheduler().numTotalJobs())
    )
    stage_ids = filter(
        tracker.getStageInfo, {stage for job in jobs if job for stage in job.stageIds}
    )
    stages = [context.statusStore().lastStageAttempt(stage) for stage in stage_ids]
    metrics.rows_read = sum(stage.inputRecords() for stage in stages)
    metrics.shuffled = sum(stage.shuffleWriteBytes() for stage in stages)
    metrics.held = max(stage.peakExecutionMemory() for stage in stages)


def max_shuffle_bytes(df):
    """Return the uncompressed bytes of the largest shuffle in an already collected DataFrame."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    plan = sql_utils.explainString(df._jdf.queryExecution(), "formatted")
    sizes = re.findall(r"ShuffleQueryStage .*sizeInBytes=([\d.]+) (\w)", plan)
    return max(float(size) * 1024 ** "BKMG".index(unit) for size, unit in sizes)


def long_text(seed):
    """Return a SQL expression that generates incompressible text."""
    chunks = (f"sha2(concat({seed}, '-{i}'), 512)" for i in range(TEXT_BYTES // 128))
    return f"concat({', '.join(chunks)})"


def make_long_text_batch(spark, data_dir, texts=ROWS, date_expr="'2023-03-04'"):
    """Write and read back a batch of ``ROWS`` distinct records plus duplicates of the first 60."""
    spark.range(ROWS + 60, numPartitions=2).selectExpr(
        "id", f"id % {ROWS} AS n"
    ).selectExpr(
        "id AS row_id",
        "1L AS batch_id",
        "timestamp_ntz'2025-01-06 12:00:00' AS landed_at",
        "string(n % 100) AS restaurant_id",
        "'Inn' AS name",
        "'North' AS borough",
        "string(n % 10) AS zipcode",
        "if(n % 100 = 7, 'Tea', 'Grill') AS category",
        f"{date_expr} AS inspection_date",
        "string(n) AS score",
        f"if(id < {ROWS}, NULL, 'N/A') AS grade",
        f"{long_text(f'n % {texts}')} AS violation_description",
        "'Critical' AS critical_flag",
    ).write.parquet(
        f"{data_dir}/raw_inspections.parquet"
    )
    return spark.read.parquet(f"{data_dir}/raw_inspections.parquet")
