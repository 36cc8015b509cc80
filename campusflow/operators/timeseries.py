"""Date spines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F


def date_spine(spark: SparkSession, start: dt.date | None = None, end: dt.date | None = None,
               anchor: dt.date | None = None, days: int | None = None,
               name: str = "day_date") -> DataFrame:
    """Inclusive list of dates from start to end, or the ``days`` days up to ``anchor``.

    Exactly one of the two forms must be given. One date is allowed and there
    is no upper limit on the length.
    """
    by_range = start is not None or end is not None
    by_anchor = anchor is not None or days is not None
    if by_range == by_anchor:
        raise ValueError("give either start and end, or anchor and days")
    if by_anchor:
        if anchor is None or days is None or days < 1:
            raise ValueError("anchor and a positive number of days are both needed")
        start, end = anchor - dt.timedelta(days=days - 1), anchor
    if start is None or end is None:
        raise ValueError("start and end are both needed")
    n = (end - start).days + 1
    if n < 1:
        return spark.createDataFrame([], f"{name} date")
    # spark.range spreads the dates over tasks instead of exploding one row.
    return spark.range(n).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias(name))
