"""Map severity classes of a confirmed-case count."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagtrends.config import SEVERITY_COLOURS, SEVERITY_LABELS, SEVERITY_THRESHOLDS


def severity_level(cases: Column | str, thresholds=SEVERITY_THRESHOLDS) -> Column:
    """Level 0..len(thresholds) by strict greater-than; null cases give 0."""
    c = F.col(cases) if isinstance(cases, str) else cases
    expr = F.lit(0)
    for level, bound in enumerate(thresholds, start=1):
        expr = F.when(c > F.lit(bound), F.lit(level)).otherwise(expr)
    return F.when(c.isNull(), F.lit(0)).otherwise(expr).cast("int")


def severity_colour(level: Column, colours=SEVERITY_COLOURS) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in colours]), level + 1)


def severity_label(level: Column, labels=SEVERITY_LABELS) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in labels]), level + 1)
