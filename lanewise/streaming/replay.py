"""Replay an archived feed through a streaming job for backfills or testing."""

import math
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

from lanewise.sources.archive import write_report_deliveries
from lanewise.storage import make_folder, move, temporary_folder, work_folder
from lanewise.streaming.job import Feed, LiveJob

Job = TypeVar("Job", bound=LiveJob)

_ROWS_PER_DELIVERY = 10**10


def replay(
    archive: DataFrame,
    job_factory: Callable[[Feed], Job],
    write_deliveries: Callable[
        [DataFrame, str, int], list[str]
    ] = write_report_deliveries,
    *,
    n_deliveries: int | None = None,
    finish: bool = True,
) -> Job:
    """Split the archive into deliveries, run them through a job, and return the job.

    The job stops after each delivery and resumes from its checkpoint for the next. By default, the
    number of deliveries scales with the archive size, with a minimum of two. If ``finish`` is true,
    the input is closed and the job is flushed after the last delivery.
    """
    spark = archive.sparkSession
    if n_deliveries is None:
        n_deliveries = max(2, math.ceil(archive.count() / _ROWS_PER_DELIVERY))
    with temporary_folder(spark) as temp_dir:
        delivery_paths = write_deliveries(
            archive, f"{temp_dir}/deliveries", n_deliveries
        )
        input_dir = f"{temp_dir}/inbox"
        make_folder(spark, input_dir)
        job = job_factory(
            Feed(spark, input_dir, checkpoint=work_folder(spark, "replay"))
        )
        for index, delivery_path in enumerate(delivery_paths):
            if index > 0:
                job.catch_up()
            move(spark, delivery_path, f"{input_dir}/delivery-{index:06d}")
        if finish:
            job.finish()
        else:
            job.catch_up()
    return job
