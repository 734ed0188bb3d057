"""Machining physics: cutting mechanics, tool life, the wear curve and how sensors respond to wear."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from wearline import schemas as S
from wearline.functions.numeric import clip

MINUTES_PER_CYCLE = 3.2

# Added to denominators that are legitimately zero while a machine is idle.
IDLE_POWER_EPSILON = 1e-6

# Standard deviation of a healthy sensor's readings around their expected value.
SENSOR_NOISE = {
    S.VIBRATION: 0.05,
    S.KURTOSIS: 0.2,
    S.TEMPERATURE: 1.2,
    S.ACOUSTIC: 0.03,
    S.COOLANT: 0.3,
    S.FORCE: 8.0,
    S.POWER: 0.05,
}


@dataclass(frozen=True)
class TaylorConstants:
    """Constants of the extended Taylor equation ``speed * life^n * feed^a * depth^b = c``."""

    c: float = 380.0
    n: float = 0.28
    feed_exponent: float = 0.15
    depth_exponent: float = 0.10


@dataclass(frozen=True)
class WearCurve:
    """Parameters of the three-stage flank wear curve. ``break_in``, ``steady`` and ``runaway`` are in millimetres."""

    break_in: float = 0.05
    break_in_rate: float = 6.0
    steady: float = 0.10
    runaway: float = 0.18
    runaway_power: float = 8.0


NOMINAL_TAYLOR = TaylorConstants()
NOMINAL_WEAR = WearCurve()


def cutting_speed(diameter_mm: Column, rpm: Column) -> Column:
    """Compute the cutting speed in metres per minute."""
    return F.pi() * diameter_mm * rpm / 1000


def cutting_power(force_n: Column, speed: Column) -> Column:
    """Compute the cutting power in kilowatts."""
    return force_n * speed / 60000


def specific_cutting_energy(force_n: Column, feed: Column, depth: Column) -> Column:
    """Compute the force per unit of chip cross-section, which rises as the cutting edge wears."""
    return F.try_divide(force_n, feed * depth + IDLE_POWER_EPSILON)


def material_removal_rate(feed: Column, depth: Column, rpm: Column) -> Column:
    """Compute the material removed per minute for a cut of unit width."""
    return feed * depth * rpm


def mechanical_efficiency(force_n: Column, speed: Column, motor_kw: Column) -> Column:
    """Compute the ratio of cutting power to motor power, clipped to a plausible range."""
    return clip(
        F.try_divide(cutting_power(force_n, speed), motor_kw + IDLE_POWER_EPSILON),
        0.0,
        1.2,
    )


def tool_life(
    speed: Column, feed: Column, depth: Column, taylor: TaylorConstants = NOMINAL_TAYLOR
) -> Column:
    """Compute tool life in minutes with the extended Taylor equation; null unless all inputs are positive."""
    load = (
        speed * F.pow(feed, taylor.feed_exponent) * F.pow(depth, taylor.depth_exponent)
    )
    minutes = F.pow(F.try_divide(F.lit(taylor.c), load), 1 / taylor.n)
    return F.when((speed > 0) & (feed > 0) & (depth > 0), minutes)


def planned_cycles(
    life_minutes: Column,
    minutes_per_cycle: float = MINUTES_PER_CYCLE,
    min_cycles: int = 90,
    max_cycles: int = 260,
) -> Column:
    """Convert a tool life to a whole number of planned cycles, clipped to ``[min_cycles, max_cycles]``."""
    return F.floor(clip(life_minutes / minutes_per_cycle, min_cycles, max_cycles))


def life_fraction(cycle: Column, life_cycles: Column) -> Column:
    """Compute the fraction of tool life consumed at ``cycle``; null before the first cycle."""
    return F.when(cycle >= 1, F.try_divide(cycle, life_cycles))


def labelled_life_fraction() -> Column:
    """Compute :func:`life_fraction` for a telemetry row, deriving the total life from its ``rul`` label."""
    return life_fraction(F.col(S.CYCLE), F.col(S.CYCLE).cast("double") + F.col(S.RUL))


def wear_stages(fraction: Column, curve: WearCurve = NOMINAL_WEAR) -> dict[str, Column]:
    """Return the progress of each wear stage at a life fraction, from 0 to about 1."""
    return {
        "break_in": 1 - F.exp(-curve.break_in_rate * fraction),
        "steady": fraction,
        "runaway": F.pow(fraction, curve.runaway_power),
    }


def expected_wear(fraction: Column, curve: WearCurve = NOMINAL_WEAR) -> Column:
    """Compute the expected flank wear in millimetres at a life fraction."""
    break_in, steady, runaway = wear_stages(fraction, curve).values()
    return curve.break_in * break_in + curve.steady * steady + curve.runaway * runaway


def expected_sensors(fraction: Column) -> dict[str, Column]:
    """Return each indirect sensor's expected reading. Telemetry rows must include the job's nominal coolant."""
    wear = F.col(S.WEAR)
    # The coefficients define each sensor's noise-free response.
    return {
        S.VIBRATION: 0.8 + 4.2 * wear + 0.9 * F.pow(fraction, 10),
        S.KURTOSIS: 3 + 9 * F.pow(wear, 1.6),
        S.TEMPERATURE: 8 + 55 * wear + 6 * F.pow(fraction, 6),
        S.ACOUSTIC: 0.15 + 1.8 * F.pow(wear, 1.3),
        S.COOLANT: F.col(S.NOMINAL_COOLANT) * (1 - 0.05 * fraction),
        S.FORCE: 2200 * F.col(S.DEPTH) * F.col(S.FEED) * (1 + 1.4 * wear),
        S.POWER: cutting_power(F.col(S.FORCE), F.col(S.SPEED)) * (1 + 0.35 * wear),
    }
