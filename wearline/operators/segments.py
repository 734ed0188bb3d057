"""Ordered window functions that scale to skewed groups of any size.

A window partitioned by a group runs each group in one task, and an endurance rig can account for a third of all
readings. :class:`SegmentPlan` splits such groups into segments of consecutive rows, runs the window per segment,
and carries over the small amount of state that a segment needs from the others: a few preceding rows, the next
non-null value, or a running total. The results match those of the plain window.

Segment boundaries come from a sample of the data, so segments are balanced however sparse or clustered the sort
key is. Normal-sized groups are never split, and a table without an oversized group uses the plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from wearline import schemas as S
from wearline.operators.partitions import repartition_by_key
from wearline.settings import MIN_SEGMENT_ROWS
from wearline.sources.folders import materialize

# These two constants bound the sample size, the number of boundaries and every broadcast table below in terms of
# the number of shuffle partitions, regardless of data volume.
SEGMENTS_PER_PARTITION = 4
SAMPLES_PER_SEGMENT = 32

# Number of leading rows to search for a segment's first non-null value before falling back to a full scan.
HEAD_ROWS = 32

SEGMENT_COL = "_segment"
_OVERLAP_COL = "_borrowed"

WindowTransform = Callable[[DataFrame, WindowSpec], DataFrame]


@dataclass(frozen=True)
class SegmentPlan:
    """Describes how the groups of one table are split into segments. Create one with :meth:`plan`.

    Methods chained on the same table share one shuffle. They leave a helper column in their result,
    which :meth:`finish` drops.
    """

    group: tuple[str, ...]
    order: tuple[str, ...]
    key_type: StructType
    cuts: tuple[Row, ...]
    n_rows: int

    @classmethod
    def plan(
        cls, rows: DataFrame, group: Sequence[str], order: Sequence[str]
    ) -> SegmentPlan:
        """Find the oversized groups in ``rows`` and their segment boundaries. Scans the key columns twice."""
        keys_df = rows.select(*group, *order)
        conf = rows.sparkSession.conf
        n_rows = keys_df.count()
        max_segments = SEGMENTS_PER_PARTITION * int(
            conf.get("spark.sql.shuffle.partitions")
        )
        rows_per_segment = max(
            MIN_SEGMENT_ROWS.of(rows.sparkSession), n_rows / max_segments
        )
        boundaries = (
            _sample_segment_boundaries(keys_df, group, order, rows_per_segment)
            if n_rows > rows_per_segment
            else []
        )
        return cls(
            tuple(group), tuple(order), keys_df.schema, tuple(boundaries), n_rows
        )

    @property
    def window(self) -> WindowSpec:
        """The ordered window over the rows of one segment."""
        return Window.partitionBy(*self._partition).orderBy(*self.order)

    def look_back(
        self,
        rows: DataFrame,
        n_preceding: int,
        transform: WindowTransform,
        *,
        ordered: bool = False,
    ) -> DataFrame:
        """Apply ``transform(rows, window)``, whose window frames may include up to ``n_preceding`` preceding rows.

        Rows are deduplicated on the group and order columns. If ``ordered`` is set, the result is sorted by
        group and order across partitions without an extra shuffle.
        """
        segmented_df = self._prepare(rows)
        return self._compute(
            segmented_df, self._lent_rows(segmented_df, n_preceding), transform, ordered
        )

    def look_around(
        self,
        rows: DataFrame,
        n_preceding: int,
        transform: WindowTransform,
        fill_col: str,
        *,
        ordered: bool = False,
    ) -> DataFrame:
        """Apply :meth:`look_back`, then backfill nulls in the computed column ``fill_col`` within each group.

        Only the first non-null value of each later segment is needed. It is derived from the segment's leading rows, so
        a split group is computed once; only a segment that starts with a long run of nulls is computed twice.
        """
        segmented_df = self._prepare(rows)
        overlap_df = self._lent_rows(segmented_df, n_preceding)
        transformed_df = self._compute(segmented_df, overlap_df, transform, ordered)
        windowed_df = transformed_df.withColumn(
            fill_col, F.coalesce(fill_col, _next_non_null(fill_col).over(self.window))
        )
        if not self.cuts:
            return windowed_df

        def compute_first_values(subset_df: DataFrame) -> DataFrame:
            return self._per_segment(
                self._compute(subset_df, overlap_df, transform),
                [self._first_value(fill_col)],
            )

        first_values = materialize(
            compute_first_values(self._ends(segmented_df, HEAD_ROWS, F.asc))
        )
        if not (unresolved_df := first_values.filter(F.isnull(fill_col))).isEmpty():
            rescan_df = (
                self._attach(
                    segmented_df.filter(self._is_cut), unresolved_df, F.lit(True)
                )
                .filter("_handed")
                .drop("_handed")
            )
            first_values = materialize(
                first_values.filter(F.isnotnull(fill_col)).unionByName(
                    compute_first_values(rescan_df)
                )
            )
        joined_df = self._attach(
            windowed_df,
            first_values,
            _next_non_null(fill_col).over(self._across_segments),
        )
        return joined_df.withColumn(fill_col, F.coalesce(fill_col, "_handed")).drop(
            "_handed"
        )

    def distinct(self, rows: DataFrame, *, ordered: bool = False) -> DataFrame:
        """Deduplicate on group and order, reusing the shuffle that the other methods or a sorted result need."""
        return self.look_back(rows, 0, lambda df, _: df, ordered=ordered)

    def look_ahead(self, rows: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
        """Add a column per entry of ``exprs`` with its next non-null value on any later row of the group."""
        rows = self._assign(rows).withColumns(dict(exprs))
        windowed_df = rows.withColumns(
            {name: _next_non_null(name).over(self.window) for name in exprs}
        )
        if not self.cuts:
            return windowed_df
        first_value_aggs = [self._first_value(name) for name in exprs]
        carryover = F.struct(
            *[
                _next_non_null(name).over(self._across_segments).alias(name)
                for name in exprs
            ]
        )
        return (
            self._attach(
                windowed_df, self._per_segment(rows, first_value_aggs), carryover
            )
            .withColumns({name: F.coalesce(name, f"_handed.{name}") for name in exprs})
            .drop("_handed")
        )

    def running_total(
        self,
        rows: DataFrame,
        weight: Column,
        output_col: str,
        total_col: str | None = None,
    ) -> DataFrame:
        """Add the inclusive cumulative sum of ``weight`` and, if ``total_col`` is given, its sum over the group."""
        rows = self._assign(rows)
        sums = {
            output_col: F.sum(weight).over(
                self.window.rowsBetween(Window.unboundedPreceding, 0)
            )
        }
        if total_col:
            sums[total_col] = F.sum(weight).over(_unbounded_window(self.window))
        windowed_df = rows.withColumns(sums)
        if not self.cuts:
            return windowed_df
        preceding_segments = self._across_segments.rowsBetween(
            Window.unboundedPreceding, -1
        )
        carryover = F.struct(
            F.sum("_weight").over(preceding_segments).alias("before"),
            F.sum("_weight")
            .over(_unbounded_window(self._across_segments))
            .alias("overall"),
        )
        sums = {output_col: F.col(output_col) + F.zeroifnull("_handed.before")}
        if total_col:
            sums[total_col] = F.coalesce("_handed.overall", total_col)
        segment_totals = self._per_segment(rows, [F.sum(weight).alias("_weight")])
        return (
            self._attach(windowed_df, segment_totals, carryover)
            .withColumns(sums)
            .drop("_handed")
        )

    def running_extremes(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Deduplicate rows and add the inclusive running ``min_<column>`` and ``max_<column>`` within each group."""
        stat_fns = {"min": (F.min, F.least), "max": (F.max, F.greatest)}
        specs = [
            (f"{stat}_{column}", column, *stat_fns[stat])
            for stat in stat_fns
            for column in columns
        ]
        running_window = self.window.rowsBetween(Window.unboundedPreceding, 0)
        windowed_df = self.distinct(rows).withColumns(
            {
                name: agg_fn(column).over(running_window)
                for name, column, agg_fn, _ in specs
            }
        )
        if not self.cuts:
            return windowed_df
        # Duplicates do not affect a min or max, so the per-segment values are aggregated directly from the input.
        segment_extremes = self._per_segment(
            self._assign(rows),
            [agg_fn(column).alias(name) for name, column, agg_fn, _ in specs],
        )
        preceding_segments = self._across_segments.rowsBetween(
            Window.unboundedPreceding, -1
        )
        carryover = F.struct(
            *[
                agg_fn(name).over(preceding_segments).alias(name)
                for name, _, agg_fn, _ in specs
            ]
        )
        merged_cols = {
            name: merge_fn(name, f"_handed.{name}") for name, _, _, merge_fn in specs
        }
        return (
            self._attach(windowed_df, segment_extremes, carryover)
            .withColumns(merged_cols)
            .drop("_handed")
        )

    @staticmethod
    def finish(rows: DataFrame) -> DataFrame:
        """Drop the segment helper column."""
        return rows.drop(SEGMENT_COL)

    @property
    def _partition(self) -> list[str]:
        return [*self.group, SEGMENT_COL] if self.cuts else list(self.group)

    @property
    def _across_segments(self) -> WindowSpec:
        return Window.partitionBy(*self.group).orderBy(SEGMENT_COL)

    @property
    def has_hot_key(self) -> bool:
        """Whether the duplicates of one key exceed the segment size and must be dropped before the shuffle."""
        return len({boundary.key for boundary in self.cuts}) < len(self.cuts)

    @property
    def _is_cut(self) -> Column:
        """Whether a row belongs to a split group. The non-hashed predicate can be pushed down to a file scan."""
        split_groups = {boundary.group for boundary in self.cuts}
        if len(self.group) == 1 and all(
            isinstance(value, (int, str)) for (value,) in split_groups
        ):
            return F.col(self.group[0]).isin([value for (value,) in split_groups])
        return _group_hash(self.group).isin(
            list({boundary.group_hash for boundary in self.cuts})
        )

    def _assign(self, rows: DataFrame) -> DataFrame:
        """Add each row's segment ID, using a binary search to count the boundaries at or before its key."""
        if not self.cuts or SEGMENT_COL in rows.columns:
            return rows
        boundaries = F.from_json(
            F.lit(f"[{','.join(boundary.key for boundary in self.cuts)}]"),
            ArrayType(self.key_type),
        )
        key = F.struct(*self.key_type.names)
        strides = F.lit(
            [1 << bit for bit in reversed(range(len(self.cuts).bit_length()))]
        )

        def advance_search(offset: Column, stride: Column) -> Column:
            return F.when(
                F.get(boundaries, offset + stride - 1) <= key, offset + stride
            ).otherwise(offset)

        segment_id = F.aggregate(strides, F.lit(0), advance_search)
        return rows.withColumn(
            SEGMENT_COL, F.when(self._is_cut, segment_id).otherwise(0)
        )

    def _prepare(self, rows: DataFrame) -> DataFrame:
        return self._assign(
            rows.dropDuplicates([*self.group, *self.order])
            if self.has_hot_key
            else rows
        )

    def _compute(
        self,
        segmented_df: DataFrame,
        overlap_df: DataFrame | None,
        transform: WindowTransform,
        ordered: bool = False,
    ):
        """Shuffle segments with their overlap rows, deduplicate, apply ``transform``, and drop the overlap rows."""
        padded_df = segmented_df.withColumn(_OVERLAP_COL, F.lit(False))
        if overlap_df is not None:
            padded_df = padded_df.unionByName(
                overlap_df.withColumn(_OVERLAP_COL, F.lit(True))
            )
        sort_key = F.struct(*self.order)
        deduplicated_df = (
            repartition_by_key(padded_df, self.n_rows, self._partition, ordered=ordered)
            .withColumn("_copy", sort_key.eqNullSafe(F.lag(sort_key).over(self.window)))
            .filter(~F.col("_copy"))
            .drop("_copy")
        )
        return (
            transform(deduplicated_df, self.window)
            .filter(~F.col(_OVERLAP_COL))
            .drop(_OVERLAP_COL)
        )

    def _ends(
        self, rows: DataFrame, limit: int, direction: Callable[[str], Column]
    ) -> DataFrame:
        """Return the first or last rows of each split group's segments. Spark applies the limit before the shuffle."""
        rank_window = Window.partitionBy(*self._partition).orderBy(
            *map(direction, self.order)
        )
        return (
            rows.filter(self._is_cut)
            .withColumn("_place", F.dense_rank().over(rank_window))
            .filter(F.col("_place") <= limit)
            .dropDuplicates([*self._partition, "_place"])
            .drop("_place")
        )

    def _lent_rows(self, rows: DataFrame, n_preceding: int) -> DataFrame | None:
        """Materialize each segment's overlap: the ``n_preceding`` rows before it, which may span several segments."""
        if not (self.cuts and n_preceding):
            return None
        following_window = (
            Window.partitionBy(*self.group)
            .orderBy(*self.order)
            .rowsBetween(1, n_preceding)
        )
        return materialize(
            self._ends(rows, n_preceding, F.desc)
            .withColumn("_reached", F.collect_set(SEGMENT_COL).over(following_window))
            .withColumn(
                SEGMENT_COL, F.explode(F.array_remove("_reached", F.col(SEGMENT_COL)))
            )
            .select(*rows.columns)
        )

    def _first_value(self, col_name: str) -> Column:
        return F.min_by(
            col_name, F.when(F.isnotnull(col_name), F.struct(*self.order))
        ).alias(col_name)

    def _per_segment(self, rows: DataFrame, aggs: Sequence[Column]) -> DataFrame:
        """Aggregate split groups to one row per segment, giving at most twice as many rows as there are boundaries."""
        return rows.filter(self._is_cut).groupBy(*self._partition).agg(*aggs)

    def _attach(
        self, rows: DataFrame, per_segment_df: DataFrame, carryover: Column
    ) -> DataFrame:
        """Broadcast join each segment's ``carryover`` value onto the rows of split groups as ``_handed``."""
        segment_key = F.struct(*self._partition)
        lookup_df = per_segment_df.select(
            segment_key.alias("_for"), carryover.alias("_handed")
        )
        return rows.join(
            F.broadcast(lookup_df), segment_key == F.col("_for"), "left"
        ).drop("_for")


def plan_unit_segments(readings: DataFrame) -> SegmentPlan:
    """Plan segments for windows partitioned by unit and ordered by cycle."""
    return SegmentPlan.plan(readings, [S.UNIT], [S.CYCLE])


def add_row_numbers(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    output_col: str,
    total_col: str | None = None,
) -> DataFrame:
    """Add a ``row_number`` within groups of any size, or over the whole table if ``group`` is empty.

    ``order`` is ascending and must be unique within a group. ``total_col`` optionally names a column for the
    group size. The input is materialized because it is read several times.
    """
    materialized_df = materialize(rows)
    segment_plan = SegmentPlan.plan(materialized_df, group, order)
    return segment_plan.finish(
        segment_plan.running_total(materialized_df, F.lit(1), output_col, total_col)
    )


def _sample_segment_boundaries(
    keys_df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    rows_per_segment: float,
) -> list[Row]:
    """Return the sorted keys at which new segments start. A group's last segment is at least half the target size."""
    spacing = int(min(SAMPLES_PER_SEGMENT, rows_per_segment))
    group_window = Window.partitionBy(*group).orderBy(*order)
    is_candidate = F.row_number().over(group_window) % spacing == 0
    has_enough_following = F.lead(F.lit(True), spacing // 2, False).over(group_window)
    boundaries_df = (
        keys_df.sample(spacing / rows_per_segment, seed=0)
        .repartition(1)
        .withColumn("_is_cut", is_candidate & has_enough_following)
        .filter("_is_cut")
        .sortWithinPartitions(*keys_df.columns)
    )
    return boundaries_df.select(
        F.to_json(F.struct(*keys_df.columns)).alias("key"),
        F.struct(*group).alias("group"),
        _group_hash(group).alias("group_hash"),
    ).collect()


def _group_hash(group: Sequence[str]) -> Column:
    return F.xxhash64(F.struct(*group))


def _next_non_null(col_name: str) -> Column:
    # Linear in the segment size, whereas first() over a frame of all following rows is quadratic.
    return F.expr(f"lead(`{col_name}`) IGNORE NULLS")


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
