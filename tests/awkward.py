"""Boundary-value and malformed rows for edge-case tests. All data, including the corrupted files, is synthetic."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import INF, NAN, write_tables
from wearline import schemas as S

HEADER = ",".join(S.TELEMETRY_SCHEMA.names)

# Just before the DST transition in New York, which skips the next hour.
BASE_TIME = datetime(2025, 3, 9, 1, 30)
ONE_MICROSECOND = timedelta(microseconds=1)


def minutes(count: float) -> timedelta:
    return timedelta(minutes=count)


def make_csv_line(**overrides: object) -> str:
    """Build a valid CSV line of a controller export, with optional field overrides."""
    defaults = {
        "unit_id": 1,
        "cycle": 1,
        **dict.fromkeys(S.SIGNALS, 1.5),
        "rul": 3,
        "tool_state": "Healthy",
    }
    return ",".join(str(value) for value in {**defaults, **overrides}.values())


def make_upload(
    file_id: int, text: str | None, received_at: datetime = BASE_TIME
) -> dict:
    return {
        "file_id": file_id,
        "file_name": "export.csv",
        "received_at": received_at,
        "csv_text": text,
    }


def make_message(
    message_id: int,
    unit_id: int | None,
    cycle: int | None,
    at: datetime | None = BASE_TIME,
    **overrides,
) -> dict:
    """Build a valid gateway message, with optional field overrides."""
    defaults = {
        **dict.fromkeys(S.MEASUREMENTS, 3.0 + (cycle or 0) / 7),
        S.WEAR: 0.1,
        "received_at": at or BASE_TIME,
    }
    return {
        "message_id": message_id,
        "unit_id": unit_id,
        "cycle": cycle,
        "measured_at": at,
        **defaults,
        **overrides,
    }


def write_edge_case_tables(source_dir: Path, folder: Path) -> str:
    """Copy the tables in ``source_dir`` to ``folder`` with the edge-case rows shuffled in."""
    edge_case_rows = {
        "telemetry": _telemetry(),
        "telemetry_files": _uploads(),
        "sensor_feed": _messages(),
        "cutting_jobs": _jobs(),
        "tool_changes": _tool_changes(),
        "shop_lines": [
            {"line_id": 901, "plant": "Öst/Werk 100%"},
            {"line_id": 902, "plant": ""},
            {"line_id": 903},
        ],
        "scenarios": _scenarios(),
        "rul_predictions": _rul_predictions(),
        "state_predictions": _state_predictions(),
        "attributions": _attributions(),
        "model_leaves": _leaves(),
    }
    tables = {
        name: pq.read_table(source_dir / f"{name}.parquet").to_pylist() + rows
        for name, rows in edge_case_rows.items()
    }
    for rows in tables.values():
        random.Random(0).shuffle(rows)
    return write_tables(folder, **tables)


def _telemetry() -> list[dict]:
    rng = random.Random(1)

    def make_reading(unit_id: int, cycle: int, **overrides) -> dict:
        signals = {name: round(rng.uniform(0.1, 3), 3) for name in S.SIGNALS}
        return {
            "unit_id": unit_id,
            "cycle": cycle,
            **signals,
            "tool_state": "Healthy",
            **overrides,
        }

    sparse_readings = [
        make_reading(
            9001,
            step**3 + step,
            vibration_rms_ms2=(
                1.25 if 200 < step < 700 or step > 1100 else round(rng.uniform(1, 2), 3)
            ),
            coolant_flow_lmin=(
                None if 100 < step < 900 or step > 1000 else 20.0 + step % 3
            ),
            flank_wear_vb_mm=round(0.4 * (step / 1200) ** 6 + rng.uniform(0, 0.01), 5),
            tool_state=(
                "Healthy" if step < 800 else rng.choice(["Healthy", "Degraded", None])
            ),
        )
        for step in range(1, 1201)
    ]
    states = [
        "",
        " Healthy ",
        "healthy",
        'Kritisch, "sehr"',
        "two\nlines",
        "Überholt",
        "back\\slash",
        None,
    ]
    return [
        *sparse_readings,
        *sparse_readings[::7],
        *[make_reading(9002, 5, rul=0)] * 600,
        *[make_reading(9003, cycle, rul=3 - cycle) for cycle in (-2, -1, 0, 1, 3)],
        *[
            make_reading(9004, cycle, **dict.fromkeys(S.SIGNALS, invalid))
            for cycle, invalid in enumerate([None, NAN, INF, -INF])
        ],
        *[
            make_reading(9005, cycle, tool_state=state, rul=-1)
            for cycle, state in enumerate(states, start=1)
        ],
        *[
            make_reading(
                9006, cycle, rul=0, motor_power_kw=-1e-6, acoustic_emission_v=0.2
            )
            for cycle in range(1, 25)
        ],
        make_reading(
            9007,
            0,
            feed_rate_mm_rev=-1e-6,
            depth_of_cut_mm=1.0,
            cutting_speed_m_min=-5.0,
        ),
        make_reading(2**62, 2**40, rul=2**40),
    ]


def _uploads() -> list[dict]:
    lines = [
        make_csv_line(
            cycle=" +007 ", rpm=" 1.E3", feed_rate_mm_rev=".5", tool_state="  any text "
        ),
        make_csv_line(
            cycle=8,
            rpm="NaN",
            feed_rate_mm_rev="-INF",
            depth_of_cut_mm="1e999",
            rul="",
            tool_state="",
        ),
        make_csv_line(unit_id=-(2**63), cycle=2**63 - 1),
        *[
            make_csv_line(rpm=text)
            for text in ("1d", "0x10", "+inf", "Infinity", "1_0", ".", "1e", "\t1", "١")
        ],
        *[make_csv_line(rul=text) for text in ("1.0", "1e2", str(2**63), "nan", "-")],
        *[make_csv_line(**{key: " "}) for key in S.READING_KEY],
        make_csv_line(unit_id="", rpm="text"),
        make_csv_line() + ",",
        "",
        "   ",
        HEADER,
        make_csv_line(cycle=9, rpm=1),
        make_csv_line(cycle=9, rpm=2),
    ]
    csv_texts = [
        "\n".join([HEADER, *lines]),
        "\N{ZERO WIDTH NO-BREAK SPACE}"
        + "\r\n".join([HEADER.upper(), make_csv_line(cycle=9, rpm=3), "", ""]),
        HEADER + "\n" + make_csv_line(unit_id=9001, cycle=3) + "\r",
        *[
            None,
            "",
            "\N{ZERO WIDTH NO-BREAK SPACE}",
            "\n",
            HEADER,
            HEADER + "\r",
            HEADER + " \n" + make_csv_line(),
        ],
    ]
    uploads = [
        make_upload(file_id, text)
        for file_id, text in enumerate(csv_texts, start=10**9)
    ]
    return [
        *uploads,
        *uploads[:4],
        make_upload(
            2 * 10**9,
            HEADER + "\n" + make_csv_line(cycle=9, rpm=4),
            BASE_TIME - ONE_MICROSECOND,
        ),
    ]


def _messages() -> list[dict]:
    specs = [
        *[
            (9101, cycle, BASE_TIME + minutes(5 * cycle), {S.WEAR: cycle / 100})
            for cycle in range(1, 41)
        ],
        # Corrections: one nulls out the maximum, one ties on timestamp, and one is superseded by the original message.
        (
            9101,
            40,
            BASE_TIME + minutes(200),
            {S.WEAR: None, "received_at": BASE_TIME + timedelta(days=3)},
        ),
        (9101, 3, BASE_TIME + minutes(15), {S.VIBRATION: -999.0, S.KURTOSIS: 1.0}),
        (9101, 20, BASE_TIME + minutes(100), {S.WEAR: INF, "received_at": BASE_TIME}),
        # Gaps of exactly 15 minutes, and of 15 minutes plus one microsecond.
        (
            9101,
            41,
            BASE_TIME + minutes(215),
            {S.TEMPERATURE: NAN, "received_at": BASE_TIME + minutes(225)},
        ),
        (
            9101,
            5000,
            BASE_TIME + minutes(230) + ONE_MICROSECOND,
            {"received_at": BASE_TIME + minutes(240) + 2 * ONE_MICROSECOND},
        ),
        (9102, -1, None, dict.fromkeys(S.MEASUREMENTS, NAN)),
        (9103, 1, BASE_TIME, {S.WEAR: -0.5}),
        *[
            (unit_id, 1, BASE_TIME, dict.fromkeys(S.MEASUREMENTS))
            for unit_id in range(9104, 9120)
        ],
        (None, 1, BASE_TIME, {}),
        (9101, None, BASE_TIME + minutes(150), {S.WEAR: 0.9}),
        (None, None, None, {}),
    ]
    messages = [
        make_message(-1000 + i, *args, **overrides)
        for i, (*args, overrides) in enumerate(specs)
    ]
    return [*messages, *messages[::3], *[messages[0]] * 300]


def _jobs() -> list[dict]:
    defaults = {
        S.RPM: 3000.0,
        S.FEED: 0.15,
        S.DEPTH: 1.0,
        S.DIAMETER: 10.0,
        S.NOMINAL_COOLANT: 20.0,
    }
    return [
        {"unit_id": 9101, "machine_id": 901, "line_id": 901, **defaults},
        {
            "unit_id": 9102,
            "machine_id": 901,
            "line_id": 999,
            **defaults,
            S.RPM: -3000.0,
            S.DIAMETER: -10.0,
        },
        {"unit_id": 9104, "line_id": 901, **defaults, S.FEED: 0.0},
        {"unit_id": 9105, "line_id": 902, **defaults, S.DIAMETER: NAN},
        {"unit_id": 9106, "line_id": 903, **defaults, S.DEPTH: INF},
    ]


def _tool_changes() -> list[dict]:
    entries = [
        {
            "unit_id": 9101,
            "changed_at": BASE_TIME + minutes(160),
            "reason": "  FAILURE ",
            "stoppage_hours": NAN,
        },
        {
            "unit_id": 9101,
            "changed_at": BASE_TIME + minutes(90),
            "reason": "failure",
            "stoppage_hours": 9.0,
        },
        {"unit_id": 9102, "changed_at": BASE_TIME, "reason": "failure"},
        {
            "unit_id": 9103,
            "changed_at": BASE_TIME + minutes(60),
            "reason": "Failure",
            "scrap_count": 4,
        },
        {"unit_id": 9107, "reason": "failure"},
        {"unit_id": 9108, "changed_at": BASE_TIME, "reason": "failure\n"},
        {"changed_at": BASE_TIME, "reason": "failure"},
    ]
    return [
        {"change_id": change_id, **entry}
        for change_id, entry in enumerate(entries, start=10**9)
    ] * 2


def _scenarios() -> list[dict]:
    base_plan = {
        "line_id": 901,
        "plan_month": date(2025, 3, 1),
        "plan_kind": "baseline",
    }
    plans = [
        {**base_plan, S.DAYS: 20.0},
        {**base_plan, S.RESIDUAL_FAILURES: 9.0},
        {**base_plan, "plan_kind": "Baseline", **dict.fromkeys(S.ASSUMPTIONS, NAN)},
        {**base_plan, "plan_kind": None},
        {**base_plan, "line_id": 902, S.DAYS: 0.0},
        {**base_plan, "line_id": 902, "plan_kind": "faster", S.SCRAP_REDUCTION: 30.0},
        {**base_plan, "line_id": 999, S.PART_SECONDS: 0.0, S.SWAP_HOURS: -INF},
        {**base_plan, "line_id": None},
        {**base_plan, "plan_month": None},
    ]
    return [
        {"scenario_id": scenario_id, **plan}
        for scenario_id, plan in enumerate(plans, start=10**9)
    ]


def _rul_predictions() -> list[dict]:
    pairs_by_version = {
        "flat": [(7.0, 5.0), (7.0, -11.0), (7.0, INF), (NAN, 1.0)],
        "Ünseen": [(9.0, 7.0), (0.0, 2.0), (-3.0, 1.0)],
        "silent": [(None, 1.0), (1.0, None)],
    }
    rows = [
        {
            "unit_id": 9201,
            "cycle": cycle,
            "model_version": version,
            "actual": actual,
            "predicted": predicted,
        }
        for version, pairs in pairs_by_version.items()
        for cycle, (actual, predicted) in enumerate(pairs)
    ]
    rows[0]["scored_at"], rows[1]["scored_at"] = (
        datetime(2025, 3, 10),
        datetime(2025, 3, 10) - ONE_MICROSECOND,
    )
    return rows * 2


def _state_predictions() -> list[dict]:
    pairs = [
        ("Healthy", "healthy"),
        ("Healthy", "Healthy"),
        ("", "Healthy "),
        (None, "Critical"),
        ("Worn", None),
    ]
    return [
        {
            "unit_id": 9201,
            "cycle": cycle,
            "model_version": "sloppy",
            "actual": actual,
            "predicted": predicted,
        }
        for cycle, (actual, predicted) in enumerate(pairs)
    ] * 3


def _attributions() -> list[dict]:
    contributions = [-2.0, -2.0, -2.0 - 1e-12, -1.0, -1e-10, 0.0, NAN, None, INF]
    return [
        {
            "unit_id": 9201,
            "cycle": cycle,
            "model_name": model_name,
            "class_id": 0,
            "feature_pos": position,
            "feature": f"{prefix}{position}",
            "feature_value": NAN if position % 2 else math.e,
            "phi": phi,
        }
        for model_name in ("rul", "RUL")
        for cycle, prefix in enumerate("bAA")
        for position, phi in enumerate(contributions)
    ] * 2


def _leaves() -> list[dict]:
    """Build leaves that form incomplete trees, including some with an unknown model or class."""
    high_wear = {
        "feature": S.WEAR,
        "threshold": 0.1,
        "is_left": False,
        "takes_missing": True,
        "row_share": 0.0,
    }
    low_wear = {**high_wear, "is_left": True, "row_share": 0.7}
    leaves = [
        ("rul", 0, [high_wear]),
        ("rul", 0, [low_wear, {**low_wear, "feature": S.RPM, "threshold": -1e-7}]),
        ("rul", 5, [low_wear, high_wear]),
        ("RUL", 0, []),
        ("state", 3, []),
        ("state", 1, [low_wear]),
    ]
    return [
        {
            "leaf_id": -i,
            "model_name": name,
            "class_id": class_id,
            "tree_no": 1,
            "leaf_value": 0.5,
            "splits": splits,
        }
        for i, (name, class_id, splits) in enumerate(leaves, start=1)
    ]
