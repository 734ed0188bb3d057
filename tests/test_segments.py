"""Tests that segmented windows match unsegmented windows and split skewed groups."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, physical_plan
from wearline import schemas as S
from wearline.operators.quantiles import quantile, rank_values
from wearline.operators.segments import SEGMENT_COL, SegmentPlan, add_row_numbers
from wearline.sources.readers import from_records

ROWS = S.make_schema(group=S.STRING, position=S.LONG, value=S.DOUBLE)

POSITIONS = {
    "dense": lambda step: step,
    "sparse": lambda step: (step - 100) * 10**12,
    "clustered": lambda step: step if step % 50 else step**6,
}


def unsegmented_window():
    return Window.partitionBy("group").orderBy("position")


def make_series_df(
    spark,
    position_fn=POSITIONS["dense"],
    group_sizes=(("big", 300), (None, 90), ("small", 3), ("single", 1)),
):
    rng = random.Random(0)
    records = [
        {
            "group": group,
            "position": position_fn(step),
            "value": None if 20 < step < 170 else rng.randint(0, 9),
        }
        for group, size in group_sizes
        for step in range(size)
    ]
    rng.shuffle(records)
    return from_records(spark, records, ROWS)


@pytest.mark.parametrize("layout", POSITIONS)
def test_look_back_spans_multiple_segments(spark, tiny_segments, layout):
    def add_window_columns(df, window):
        return df.withColumns(
            {
                "earlier": F.lag("position", 40).over(window),
                "sum": F.sum("value").over(window.rowsBetween(-40, 0)),
            }
        )

    df = make_series_df(spark, POSITIONS[layout])
    duplicated_df = df.unionByName(df.filter("value < 2"))
    segments = SegmentPlan.plan(duplicated_df, ["group"], ["position"])
    assert len(segments.cuts) > 8
    assert_same_rows(
        segments.finish(segments.look_back(duplicated_df, 40, add_window_columns)),
        add_window_columns(df, unsegmented_window()),
    )


def test_look_ahead_skips_all_null_segments(spark, tiny_segments):
    df = make_series_df(spark)
    segments = SegmentPlan.plan(df, ["group"], ["position"])
    following_window = unsegmented_window().rowsBetween(1, Window.unboundedFollowing)
    assert_same_rows(
        segments.finish(segments.look_ahead(df, {"next": F.col("value")})),
        df.withColumn(
            "next", F.first("value", ignorenulls=True).over(following_window)
        ),
    )


@pytest.mark.parametrize("group", [[], ["group"], ["group", "value"]])
def test_add_row_numbers_matches_unsegmented_window(spark, tiny_segments, group):
    df = make_series_df(spark)
    order_cols = [name for name in ("value", "group", "position") if name not in group]
    expected = {
        "place": F.row_number()
        .over(Window.partitionBy(*group).orderBy(*order_cols))
        .cast("long"),
        "size": F.count("*").over(Window.partitionBy(*group)),
    }
    assert_same_rows(
        add_row_numbers(df, group, order_cols, "place", "size"),
        df.withColumns(expected),
    )


@pytest.mark.parametrize(
    "position", ["id", "id * 1000000007", "if(id < 299000, id, id * id * id)"]
)
def test_only_skewed_group_is_split_into_balanced_segments(
    spark, tiny_segments, position
):
    df = spark.range(900_000).selectExpr(
        "if(id < 300000, -1, id div 200) AS unit", f"{position} AS position"
    )
    segmented_df = SegmentPlan.plan(df, ["unit"], ["position"]).distinct(df)
    segment_sizes = segmented_df.groupBy("unit", SEGMENT_COL).count().collect()
    assert max(row["count"] for row in segment_sizes) < 100_000
    assert sum(row["count"] for row in segment_sizes) == 900_000
    assert {row["count"] for row in segment_sizes if row.unit >= 0} == {200}


def test_heavily_duplicated_rows_are_deduplicated_before_shuffle(spark, tiny_segments):
    df = spark.range(3000).selectExpr("1 AS unit", "greatest(id, 1000) AS position")
    deduped_df = SegmentPlan.plan(df, ["unit"], ["position"]).distinct(df)
    assert "HashAggregate" in physical_plan(deduped_df).rsplit("Exchange", 1)[1]
    assert deduped_df.count() == 2000


def test_small_groups_are_not_split(spark):
    assert not SegmentPlan.plan(make_series_df(spark), ["group"], ["position"]).cuts


@pytest.mark.parametrize("counted_first", [False, True])
def test_quantiles_are_exact(spark, tiny_segments, counted_first):
    df = make_series_df(spark)
    probabilities = [0.0, 0.1, 0.5, 0.77, 1.0]
    if counted_first:
        ranked_df = rank_values(
            df.groupBy("group", "value").count(), ["group"], "value", weight="count"
        )
    else:
        ranked_df = rank_values(df, ["group"], "value")
    quantiles_by_group = dict(
        ranked_df.groupBy("group")
        .agg(F.array(*[quantile("value", p) for p in probabilities]))
        .collect()
    )
    records = df.dropna(subset="value").collect()
    assert len(quantiles_by_group) == 4
    for group, values in quantiles_by_group.items():
        assert values == pytest.approx(
            np.quantile(
                [row.value for row in records if row.group == group], probabilities
            )
        )
