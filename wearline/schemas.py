"""Column names and the declared schema of every table that the library reads or publishes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()

UNIT = "unit_id"
CYCLE = "cycle"
READING_KEY = (UNIT, CYCLE)

RPM = "rpm"
FEED = "feed_rate_mm_rev"
DEPTH = "depth_of_cut_mm"
SPEED = "cutting_speed_m_min"
CONDITIONS = (RPM, FEED, DEPTH, SPEED)

VIBRATION = "vibration_rms_ms2"
KURTOSIS = "spectral_kurtosis"
TEMPERATURE = "spindle_temp_rise_c"
ACOUSTIC = "acoustic_emission_v"
COOLANT = "coolant_flow_lmin"
FORCE = "cutting_force_n"
POWER = "motor_power_kw"
WEAR = "flank_wear_vb_mm"
MEASUREMENTS = (VIBRATION, KURTOSIS, TEMPERATURE, ACOUSTIC, COOLANT, FORCE, POWER, WEAR)

SIGNALS = (*CONDITIONS, *MEASUREMENTS)

RUL = "rul"
STATE = "tool_state"

DIAMETER = "tool_diameter_mm"
NOMINAL_COOLANT = "coolant_nominal_lmin"

ENERGY = "specific_cutting_energy_jmm3"
REMOVAL_RATE = "material_removal_rate_mm3min"
EFFICIENCY = "mechanical_efficiency_ratio"
SNR = "vibration_snr_db"
THERMAL_GROWTH = "thermal_growth_rate"
WEAR_RATE = "wear_rate_vb_per_cycle"
WEAR_ACCELERATION = "wear_acceleration"

TREND_FEATURES = (
    THERMAL_GROWTH,
    WEAR_RATE,
    WEAR_ACCELERATION,
    "vib_rms_roll_mean_5",
    "vib_rms_roll_std_5",
    "kurtosis_roll_mean_5",
    "temp_roll_mean_5",
    "vib_rms_roll_mean_15",
    "vib_rms_roll_std_15",
    "kurtosis_roll_mean_15",
    "temp_roll_mean_15",
)
ENGINEERED_FEATURES = (ENERGY, REMOVAL_RATE, EFFICIENCY, SNR, *TREND_FEATURES)
MODEL_FEATURES = (*SIGNALS, *ENGINEERED_FEATURES)

# Features available on machines without a wear probe.
INDIRECT_FEATURES = tuple(
    name for name in MODEL_FEATURES if name not in (WEAR, WEAR_RATE, WEAR_ACCELERATION)
)

SHIFT_HOURS = "shift_hours_per_day"
SHIFTS = "shifts_per_day"
DAYS = "days_per_month"
PART_SECONDS = "planned_cycle_time_sec"
DOWNTIME_COST = "unplanned_downtime_cost_per_hour_inr"
STOPPAGE_TBM = "avg_unplanned_stoppage_hours_tbm"
STOPPAGE_CBM = "avg_unplanned_stoppage_hours_cbm"
FAILURES = "current_unplanned_failures_per_month_tbm"
RESIDUAL_FAILURES = "residual_failures_per_month_cbm"
SCRAP_COST = "scrap_cost_per_part_inr"
SCRAP_REDUCTION = "scrap_rate_reduction_pct"
SCRAP = "baseline_scrap_parts_per_month"
SWAP_HOURS = "planned_swap_hours"
PERFORMANCE_TBM = "performance_tbm"
PERFORMANCE_CBM = "performance_cbm"
ASSUMPTIONS = (
    SHIFT_HOURS,
    SHIFTS,
    DAYS,
    PART_SECONDS,
    DOWNTIME_COST,
    STOPPAGE_TBM,
    STOPPAGE_CBM,
    FAILURES,
    RESIDUAL_FAILURES,
    SCRAP_COST,
    SCRAP_REDUCTION,
    SCRAP,
    SWAP_HOURS,
    PERFORMANCE_TBM,
    PERFORMANCE_CBM,
)

VERSION = "model_version"
PREDICTION_KEY = (*READING_KEY, VERSION)
ATTRIBUTION_KEY = (*READING_KEY, "model_name", "class_id", "feature_pos")


def make_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def make_double_fields(names: Iterable[str]) -> dict[str, DataType]:
    """Map each name to ``DoubleType``, for unpacking into :func:`make_schema`."""
    return dict.fromkeys(names, DOUBLE)


def get_field_types(schema: StructType) -> dict[str, DataType]:
    """Map a schema's field names to their data types, for unpacking into :func:`make_schema`."""
    return {field.name: field.dataType for field in schema}


TELEMETRY_SCHEMA = make_schema(
    unit_id=LONG, cycle=LONG, **make_double_fields(SIGNALS), rul=LONG, tool_state=STRING
)

FEATURES_SCHEMA = make_schema(
    **get_field_types(TELEMETRY_SCHEMA), **make_double_fields(ENGINEERED_FEATURES)
)

TELEMETRY_FILES_SCHEMA = make_schema(
    file_id=LONG, file_name=STRING, received_at=TIMESTAMP, csv_text=STRING
)

SENSOR_FEED_SCHEMA = make_schema(
    message_id=LONG,
    unit_id=LONG,
    cycle=LONG,
    measured_at=TIMESTAMP,
    received_at=TIMESTAMP,
    **make_double_fields(MEASUREMENTS),
)

CUTTING_JOBS_SCHEMA = make_schema(
    unit_id=LONG,
    machine_id=LONG,
    line_id=LONG,
    started_at=TIMESTAMP,
    **make_double_fields([RPM, FEED, DEPTH, DIAMETER, NOMINAL_COOLANT]),
)

TOOL_CHANGES_SCHEMA = make_schema(
    change_id=LONG,
    unit_id=LONG,
    changed_at=TIMESTAMP,
    reason=STRING,
    stoppage_hours=DOUBLE,
    scrap_count=LONG,
    remark=STRING,
)

SHOP_LINES_SCHEMA = make_schema(line_id=LONG, plant=STRING, product=STRING)

SCENARIOS_SCHEMA = make_schema(
    scenario_id=LONG,
    line_id=LONG,
    plan_month=DATE,
    plan_kind=STRING,
    **make_double_fields(ASSUMPTIONS),
)

RUL_PREDICTIONS_SCHEMA = make_schema(
    unit_id=LONG,
    cycle=LONG,
    model_version=STRING,
    scored_at=TIMESTAMP,
    actual=DOUBLE,
    predicted=DOUBLE,
)

STATE_PREDICTIONS_SCHEMA = make_schema(
    unit_id=LONG,
    cycle=LONG,
    model_version=STRING,
    scored_at=TIMESTAMP,
    actual=STRING,
    predicted=STRING,
)

ATTRIBUTIONS_SCHEMA = make_schema(
    unit_id=LONG,
    cycle=LONG,
    model_name=STRING,
    class_id=INT,
    feature_pos=INT,
    feature=STRING,
    feature_value=DOUBLE,
    phi=DOUBLE,
)

MODEL_LEAVES_SCHEMA = make_schema(
    leaf_id=LONG,
    model_name=STRING,
    class_id=INT,
    tree_no=INT,
    leaf_value=DOUBLE,
    splits=ArrayType(
        make_schema(
            feature=STRING,
            threshold=DOUBLE,
            is_left=BOOLEAN,
            takes_missing=BOOLEAN,
            row_share=DOUBLE,
        )
    ),
)

TABLE_SCHEMAS = {
    "telemetry": TELEMETRY_SCHEMA,
    "telemetry_files": TELEMETRY_FILES_SCHEMA,
    "sensor_feed": SENSOR_FEED_SCHEMA,
    "cutting_jobs": CUTTING_JOBS_SCHEMA,
    "tool_changes": TOOL_CHANGES_SCHEMA,
    "shop_lines": SHOP_LINES_SCHEMA,
    "scenarios": SCENARIOS_SCHEMA,
    "rul_predictions": RUL_PREDICTIONS_SCHEMA,
    "state_predictions": STATE_PREDICTIONS_SCHEMA,
    "attributions": ATTRIBUTIONS_SCHEMA,
    "model_leaves": MODEL_LEAVES_SCHEMA,
}
