"""Reading the physical plan of a query that hasn't run yet."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame


def plan_lines(df: DataFrame) -> list[tuple[int, str]]:
    """The steps of the plan from the last to the first, each with its depth."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    return [(m.start(), line[m.start():]) for line in lines if (m := re.search("[A-Za-z]", line))]


def copied_to_all(df: DataFrame) -> str:
    """The steps whose rows are copied whole to every machine, back to the last shuffle before."""
    found, top = [], None
    for depth, step in plan_lines(df):
        if step.startswith("BroadcastExchange"):
            top = depth
        elif top is not None and (depth <= top or step.startswith("Exchange")):
            top = None
        if top is not None:
            found.append(step)
    return "\n".join(found)
