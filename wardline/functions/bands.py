"""Banding numbers into labelled ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardline.domain import AGE_BAND_EDGES, AGE_BAND_LABELS, LIFE_STAGE_EDGES, LIFE_STAGE_LABELS


def band(col: Column, edges: Sequence[int], labels: Sequence[str], null_label: str | None = None) -> Column:
    """Label of the first band whose upper edge exceeds the value.

    ``labels`` has one more entry than ``edges``; the last label takes every value
    at or above the last edge and, as a CASE chain does, NULL values too, unless
    ``null_label`` names a label of their own.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("labels must have exactly one more entry than edges")
    expr = F.when(col.isNull(), F.lit(null_label)) if null_label is not None else None
    for edge, label in zip(edges, labels):
        expr = F.when(col < edge, label) if expr is None else expr.when(col < edge, label)
    return F.lit(labels[-1]) if expr is None else expr.otherwise(labels[-1])


def life_stage(age: Column, null_label: str | None = None) -> Column:
    """'Child' under 18, 'Adult' under 60, else 'Senior Citizen' (NULL age included unless labelled)."""
    return band(age, LIFE_STAGE_EDGES, LIFE_STAGE_LABELS, null_label)


def age_band(age: Column, null_label: str | None = None) -> Column:
    """'0-17', '18-29', '30-44', '45-59', else '60+' (NULL age included unless labelled)."""
    return band(age, AGE_BAND_EDGES, AGE_BAND_LABELS, null_label)
