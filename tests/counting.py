"""Helper for counting how many times a job scans its input."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def count_scans(job: Callable[[DataFrame], object], df: DataFrame) -> float:
    """Return the average number of times ``job`` reads each row of ``df``."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    job(df.mapInArrow(count_rows, df.schema))
    return rows_read.value / df.count()
