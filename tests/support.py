"""Helpers for building small tables and for comparing results with DuckDB."""

from __future__ import annotations

import contextlib
import io
from collections.abc import Mapping, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from wearline import schemas as S

NAN = float("nan")
INF = float("inf")

# A stored life model of one split: 100 cycles up to 0.2 mm of wear or if wear is missing, and 10 beyond.
WEAR_STUMP = [
    {
        **{
            "leaf_id": int(left),
            "model_name": "rul",
            "class_id": 0,
            "tree_no": 1,
            "leaf_value": life,
        },
        "splits": [
            {
                "feature": S.WEAR,
                "threshold": 0.2,
                "is_left": left,
                "takes_missing": left,
                "row_share": 0.5,
            }
        ],
    }
    for left, life in ((True, 100.0), (False, 10.0))
]


def make_arrow_table(name: str, records: Sequence[Mapping]) -> pa.Table:
    """Records as one of the declared tables; absent fields are null."""
    return pa.Table.from_pylist(list(records), to_arrow_schema(S.TABLE_SCHEMAS[name]))


def write_tables(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write records as declared tables, and return the folder in the form that jobs take."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, records in tables.items():
        pq.write_table(make_arrow_table(name, records), folder / f"{name}.parquet")
    return str(folder)


def make_unit_rows(unit_id: int = 1, **series: Sequence) -> list[dict]:
    """Telemetry records of one unit, from a list of values per column. Cycles count from 1 unless given."""
    steps = enumerate(zip(*series.values(), strict=True), start=1)
    return [
        {"unit_id": unit_id, "cycle": cycle, **dict(zip(series, values))}
        for cycle, values in steps
    ]


def make_run_to_failure_rows(units: int, life: int = 30) -> list[dict]:
    """Telemetry records of units that wear evenly until they fail, each a cycle later than the one before."""
    rows = []
    for unit_id in range(1, units + 1):
        wear = np.linspace(0, 0.36, life + unit_id)
        states = np.select(
            [wear < 0.15, wear < 0.3], ["Healthy", "Degraded"], "Critical"
        ).tolist()
        rows += make_unit_rows(
            unit_id,
            flank_wear_vb_mm=wear.tolist(),
            rul=range(len(wear))[::-1],
            tool_state=states,
        )
    return rows


def make_prediction_rows(version: str, unit_id: int, **series: Sequence) -> list[dict]:
    """What one model version logged for the readings of a unit."""
    return [{**row, S.VERSION: version} for row in make_unit_rows(unit_id, **series)]


def assert_rows(result: DataFrame, *expected: tuple) -> None:
    """A result has just these rows, in any order, with numbers equal to six digits."""
    unmatched = list(map(tuple, result.collect()))
    for row in expected:
        wanted = tuple(
            pytest.approx(value, 1e-6, 1e-9) if type(value) in (int, float) else value
            for value in row
        )
        assert wanted in unmatched
        unmatched.remove(wanted)
    assert not unmatched


def collect_column(
    df: DataFrame, name: str, order: Sequence[str] = S.READING_KEY
) -> list:
    """The values of one column, in the given order."""
    return [
        row[name]
        for row in sorted(df.collect(), key=lambda row: [row[key] for key in order])
    ]


def to_pandas_df(df: DataFrame):
    """A result as a pandas table."""
    return df.toArrow().to_pandas()


def read_visible_files(folder: Path) -> dict[str, bytes]:
    """The contents of all files below a folder that are not hidden."""
    paths = [path.relative_to(folder) for path in folder.rglob("*") if path.is_file()]
    return {
        str(path): (folder / path).read_bytes()
        for path in paths
        if "/." not in f"/{path}"
    }


def physical_plan(df: DataFrame) -> str:
    """What ``explain`` prints."""
    with contextlib.redirect_stdout(io.StringIO()) as printed:
        df.explain()
    return printed.getvalue()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement over the tables in a folder."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(statement))


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    """A result has the columns, types and rows of a DuckDB statement."""
    assert_same_rows(result.toArrow(), run_sql(statement, data_dir))


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Two tables are equal but for row order and floating-point noise. Null and NaN are told apart."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_for_comparison(actual), _sort_for_comparison(expected)
    for name in actual.column_names:
        got, wanted = actual[name].combine_chunks(), expected[name].combine_chunks()
        if pa.types.is_list(got.type):
            got, wanted = got.flatten(), wanted.flatten()
        assert got.type == wanted.type, f"{name} is {got.type}, not {wanted.type}"
        if pa.types.is_floating(got.type):
            numbers = [
                values.to_numpy(zero_copy_only=False) for values in (got, wanted)
            ]
            np.testing.assert_allclose(*numbers, rtol=1e-9, atol=1e-9, err_msg=name)
            got, wanted = pc.is_null(got), pc.is_null(wanted)
        assert got.equals(wanted), f"{name} differs: {got.diff(wanted)[:500]}"


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Sort by the exact columns first, so that noise in the others cannot change the order."""
    flat = [field for field in table.schema if not pa.types.is_nested(field.type)]
    keys = sorted(flat, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in keys])
