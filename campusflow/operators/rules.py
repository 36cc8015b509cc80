"""First-match classification from rule data.

A rule is ``(condition, value)``; conditions are small dictionaries so that
rule sets are data: ``{"like": [...]}`` (case-insensitive SQL patterns),
``{"in": [...]}`` (exact values), ``{"level": [...]}`` (integer level
column), ``{"all": [c1, c2]}`` and ``{"any": [c1, c2]}``. Values are
templates over named columns, e.g. ``"{class_code}_{yy}"``. The rules become
one ``CASE WHEN`` chain, evaluated inside generated code.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, functions as F


def condition(spec: dict, subject: Column, level: Column | None = None) -> Column:
    if "like" in spec:
        out = None
        for p in spec["like"]:
            c = subject.ilike(p)
            out = c if out is None else out | c
        return out if out is not None else F.lit(False)
    if "in" in spec:
        return subject.isin(list(spec["in"])) if spec["in"] else F.lit(False)
    if "level" in spec:
        if level is None:
            raise ValueError("level rule without a level column")
        return level.isin(list(spec["level"]))
    if "all" in spec:
        out = F.lit(True)
        for s in spec["all"]:
            out = out & condition(s, subject, level)
        return out
    if "any" in spec:
        out = F.lit(False)
        for s in spec["any"]:
            out = out | condition(s, subject, level)
        return out
    raise ValueError(spec)


def template(value: str) -> Column:
    """``"{a}_{b}x"`` as concat(col(a), '_', col(b), 'x')."""
    parts = []
    for i, piece in enumerate(re.split(r"\{(\w+)\}", value)):
        if piece == "":
            continue
        parts.append(F.col(piece).cast("string") if i % 2 else F.lit(piece))
    return F.concat(*parts) if parts else F.lit("")


def first_match(rules: list[tuple[dict, str]], default: str | None, subject: Column,
                level: Column | None = None) -> Column:
    """Value of the first rule whose condition holds, else ``default``."""
    expr = None
    for spec, value in rules:
        cond = F.coalesce(condition(spec, subject, level), F.lit(False))
        expr = F.when(cond, template(value)) if expr is None else expr.when(cond, template(value))
    dflt = template(default) if default is not None else F.lit(None).cast("string")
    return dflt if expr is None else expr.otherwise(dflt)
