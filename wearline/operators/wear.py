"""Tool wear analysis: planned and actual life, wear curve residuals, wear state episodes and failure onset."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wearline import schemas as S
from wearline.functions import physics
from wearline.functions.grading import DEGRADED_WEAR_MM, HEALTHY
from wearline.functions.numeric import TOLERANCE, bin_start, finite_or_null, is_finite
from wearline.operators.assembly import (
    get_failed_units,
    has_reading_key,
    derive_job_conditions,
)
from wearline.operators.features import cutting_mechanics
from wearline.operators.joins import (
    LAST_CYCLE,
    join_unit_aggregates,
    aggregate_by_unit,
    with_unit_min_max,
)
from wearline.operators.quantiles import quantile, rank_values
from wearline.operators.segments import plan_unit_segments


def compute_tool_life_plan(
    jobs: DataFrame, taylor: physics.TaylorConstants = physics.NOMINAL_TAYLOR
) -> DataFrame:
    """Add cutting speed, ``tool_life_min`` (from the Taylor equation) and ``planned_cycles`` to each job."""
    tool_life = physics.tool_life(F.col(S.SPEED), F.col(S.FEED), F.col(S.DEPTH), taylor)
    return (
        derive_job_conditions(jobs)
        # Require a positive rpm: a negative diameter times a negative rpm would give a valid-looking positive speed.
        .withColumn("tool_life_min", F.when(F.col(S.RPM) > 0, tool_life)).withColumn(
            "planned_cycles", physics.planned_cycles(F.col("tool_life_min"))
        )
    )


def compare_planned_and_actual_life(
    feed: DataFrame, jobs: DataFrame, tool_changes: DataFrame, lines: DataFrame
) -> DataFrame:
    """Compare the actual life of failed tools with their planned cycles, per plant and product."""
    planned = F.col("planned_cycles")
    actual = F.col(LAST_CYCLE)
    lifetimes = (
        aggregate_by_unit(feed.filter(has_reading_key()))
        .join(get_failed_units(tool_changes), S.UNIT, "left_semi")
        .join(compute_tool_life_plan(jobs).filter(planned.isNotNull()), S.UNIT)
        .join(lines, "line_id", "left")
        .select("plant", "product", planned, actual, (actual / planned).alias("ratio"))
    )
    return (
        rank_values(lifetimes, ["plant", "product"], "ratio")
        .groupBy("plant", "product")
        .agg(
            F.count("*").alias("n_units"),
            F.avg(planned).alias("mean_planned"),
            F.avg(actual).alias("mean_actual"),
            quantile("ratio", 0.5).alias("median_ratio"),
            F.count_if(actual < planned).alias("early_failures"),
        )
    )


def compute_unit_lifetimes(telemetry: DataFrame, **aggregations: Column) -> DataFrame:
    """Return ``life`` in cycles, a ``failed`` flag and any extra aggregations for each unit with a positive life.

    A unit with RUL labels failed at ``max(cycle + rul)``. Any other unit is right-censored at its last cycle.
    """
    labelled_life = F.max(F.try_add(S.CYCLE, S.RUL))
    life = F.coalesce(labelled_life, F.max(S.CYCLE))
    lifetimes = aggregate_by_unit(
        telemetry, life=life, failed=labelled_life.isNotNull(), **aggregations
    )
    return lifetimes.filter(F.col("life") > 0).select(
        S.UNIT, "life", "failed", *aggregations
    )


def compute_survival_curve(
    telemetry: DataFrame, step: int = 20, band_width: int = 20
) -> DataFrame:
    """Build an actuarial life table per speed band: survival after each ``step`` cycles, with no upper limit on life.

    A unit without an RUL label (withdrawn or still running) is censored at its last cycle. It counts as at risk for
    half of that interval, so long-lived tools are not excluded just because they have not failed yet. Intervals with
    no failed or censored units do not affect survival and are omitted.
    """
    life = F.col("life")
    interval_end = F.col("through_cycle")
    at_risk_window = Window.partitionBy("speed_band").orderBy(interval_end.desc())
    life_table = (
        compute_unit_lifetimes(
            telemetry, speed_band=bin_start(F.max(finite_or_null(S.SPEED)), band_width)
        )
        .withColumn("through_cycle", life + F.pmod(-life, step))
        .groupBy("speed_band", interval_end)
        .agg(
            F.sum(F.count("*")).over(at_risk_window).alias("at_risk"),
            F.count_if("failed").alias("failures"),
            F.count_if(~F.col("failed")).alias("withdrawn"),
        )
    )
    hazard = F.col("failures") / (F.col("at_risk") - F.col("withdrawn") / 2)
    return life_table.withColumn(
        "survival",
        F.product(1 - hazard).over(
            Window.partitionBy("speed_band").orderBy(interval_end)
        ),
    )


def compute_wear_curve_residuals(
    telemetry: DataFrame, curve: physics.WearCurve = physics.NOMINAL_WEAR
) -> DataFrame:
    """Compute each reading's life fraction, expected wear and residual (measured minus expected wear)."""
    return (
        with_unit_min_max(telemetry.select(*S.READING_KEY, S.WEAR))
        .withColumn(
            "life_fraction", physics.life_fraction(F.col(S.CYCLE), F.col(LAST_CYCLE))
        )
        .withColumn(
            "expected_wear_mm", physics.expected_wear(F.col("life_fraction"), curve)
        )
        .withColumn("residual_mm", finite_or_null(S.WEAR) - F.col("expected_wear_mm"))
        .select(*S.READING_KEY, "life_fraction", "expected_wear_mm", "residual_mm")
    )


def build_wear_state_episodes(telemetry: DataFrame) -> DataFrame:
    """Return one row per run of consecutive readings in the same wear state, skipping readings with a null state."""

    def flag_episode_starts(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn(
            "starts", ~F.col(S.STATE).eqNullSafe(F.lag(S.STATE).over(window))
        )

    labelled_readings = telemetry.select(*S.READING_KEY, S.STATE).filter(
        F.isnotnull(S.STATE)
    )
    segments = plan_unit_segments(labelled_readings)
    flagged_readings = segments.look_back(labelled_readings, 1, flag_episode_starts)
    numbered_readings = segments.running_total(
        flagged_readings, F.col("starts").cast("int"), "episode_no"
    )
    episodes = numbered_readings.groupBy(S.UNIT, "episode_no", S.STATE).agg(
        F.min(S.CYCLE).alias("first_cycle"),
        F.max(S.CYCLE).alias("last_cycle"),
        F.count("*").alias("n_rows"),
    )
    # Copy each episode into the previous episode's group to derive next_state without another window.
    episode_no = F.col("episode_no")
    target_episode_no = F.col("owner")
    return (
        episodes.withColumn("owner", F.explode(F.array(episode_no, episode_no - 1)))
        .filter(target_episode_no > 0)
        .groupBy(S.UNIT, target_episode_no)
        .agg(
            F.max(
                F.when(
                    target_episode_no == episode_no,
                    F.struct(S.STATE, "first_cycle", "last_cycle", "n_rows"),
                )
            ).alias("own"),
            F.max(F.when(target_episode_no < episode_no, F.col(S.STATE))).alias(
                "next_state"
            ),
        )
        .select(S.UNIT, target_episode_no.alias("episode_no"), "own.*", "next_state")
    )


def detect_failure_stage_onset(
    telemetry: DataFrame, span: int = 15, factor: float = 2.0
) -> DataFrame:
    """Find each unit's steady wear slope and the first degraded reading whose slope exceeds ``factor`` times it.

    Slopes are computed over ``span`` readings with finite wear. The steady slope is the unit's exact median slope.
    """

    def add_slope(df: DataFrame, window: WindowSpec) -> DataFrame:
        wear_delta, cycle_delta = (
            F.col(name) - F.lag(name, span).over(window) for name in (S.WEAR, S.CYCLE)
        )
        return df.withColumn("slope", wear_delta / cycle_delta)

    wear_readings = telemetry.select(*S.READING_KEY, S.WEAR).filter(is_finite(S.WEAR))
    segments = plan_unit_segments(wear_readings)
    slopes = segments.finish(segments.look_back(wear_readings, span, add_slope)).filter(
        F.isnotnull("slope")
    )
    ranked_slopes = rank_values(slopes, [S.UNIT], "slope")
    steady_slopes = aggregate_by_unit(
        ranked_slopes, steady_slope=quantile("slope", 0.5)
    )
    onsets = (
        join_unit_aggregates(
            ranked_slopes.select(*slopes.columns).filter(
                F.col(S.WEAR) >= DEGRADED_WEAR_MM
            ),
            steady_slopes,
        )
        .filter(F.col("slope") - factor * F.col("steady_slope") > TOLERANCE)
        .groupBy(S.UNIT)
        .agg(
            F.min(S.CYCLE).alias("onset_cycle"),
            F.min_by(S.WEAR, S.CYCLE).alias("onset_wear_mm"),
        )
    )
    return (
        aggregate_by_unit(telemetry)
        .join(steady_slopes.select(S.UNIT, "steady_slope"), S.UNIT, "left")
        .join(onsets, S.UNIT, "left")
        .withColumn("cycles_left", F.try_subtract(LAST_CYCLE, "onset_cycle"))
        .select(S.UNIT, "steady_slope", "onset_cycle", "onset_wear_mm", "cycles_left")
    )


def compute_cutting_efficiency_by_state(
    telemetry: DataFrame, band_width: int = 20
) -> DataFrame:
    """Compute mean cutting mechanics per speed band and wear state, including energy relative to healthy tools."""
    band_window = Window.partitionBy("speed_band")
    healthy_energy = F.max(
        F.when(F.col(S.STATE) == HEALTHY, F.col("mean_energy"))
    ).over(band_window)
    return (
        cutting_mechanics(telemetry)
        .groupBy(bin_start(S.SPEED, band_width).alias("speed_band"), S.STATE)
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(S.ENERGY).alias("mean_energy"),
            F.avg(S.REMOVAL_RATE).alias("mean_removal_rate"),
            F.avg(S.EFFICIENCY).alias("mean_efficiency"),
        )
        .withColumn("energy_vs_healthy", F.try_divide("mean_energy", healthy_energy))
    )
