"""Rules that classify measurements and log entries."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from wearline.functions.numeric import round_for_comparison

HEALTHY = "Healthy"
DEGRADED = "Degraded"
CRITICAL = "Critical"

# Flank wear thresholds, in millimetres, at or above which a tool is degraded or critical.
DEGRADED_WEAR_MM = 0.15
CRITICAL_WEAR_MM = 0.30


def wear_state(
    wear: Column, degraded: float = DEGRADED_WEAR_MM, critical: float = CRITICAL_WEAR_MM
) -> Column:
    """Classify a tool by its flank wear. Returns null if the wear is null."""
    return (
        F.when(wear < degraded, HEALTHY)
        .when(wear < critical, DEGRADED)
        .when(wear >= critical, CRITICAL)
    )


def health_band(
    index: Column, critical_below: float = 40, healthy_above: float = 70
) -> Column:
    """Map a health index to its band. The degraded band includes both thresholds; a null index returns null."""
    index = round_for_comparison(index)
    return (
        F.when(index > healthy_above, HEALTHY)
        .when(index >= critical_below, DEGRADED)
        .when(index < critical_below, CRITICAL)
    )


def is_failure(reason: Column) -> Column:
    """Check whether a free-text tool change reason is 'failure', ignoring case and surrounding spaces."""
    return reason.rlike(r"(?i)\A *failure *\z")


def argmax_label(scores: Mapping[str, Column]) -> Column:
    """Return the label with the highest score. Ties resolve to the first label."""
    score_array = F.array(*scores.values())
    return F.element_at(
        F.lit(list(scores)),
        F.array_position(score_array, F.array_max(score_array)).cast("int"),
    )
