"""Skew-tolerant window functions for groups of any size.

Spark processes each window partition in a single task, which stalls a job when one series or area
holds much of the table, or when the ordering is global. Such groups are range-partitioned into
*blocks*: contiguous ranges of the sort order, of roughly equal size. The window function runs
within each block. State that must cross a block boundary, such as the last value or the sum, is
aggregated to one row per block, propagated between blocks and joined back.

Boundaries are sampled from the full sort key, so even rows that differ only in their load number
are spread out. Sampling affects only load balancing: any boundaries give the same result.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from flowcast.operators.lookup import join_lookup
from flowcast.operators.tasks import repartition_if_large, shuffle_partitions_for_rows
from flowcast.sources.workspace import materialize

MIN_BLOCK_SETTING = "spark.flowcast.minBlockRows"
MIN_BLOCK_ROWS = 5_000
MAX_BLOCKS = 16_384
BLOCKS_PER_TASK = 4
SAMPLES_PER_BLOCK = 20

_BLOCK, _IS_CUT = "_block", "_is_cut"


class GroupSizes(NamedTuple):
    """Row counts for a table, its largest group and a block, plus the shuffle partition count."""

    total: int
    largest: int
    block_rows: int
    tasks: int

    @property
    def skewed(self) -> bool:
        """Whether any group is too large for a single task."""
        return self.largest > 2 * self.block_rows


class Lag(NamedTuple):
    """A lag specification: add the previous row's ``column`` as ``name``.

    If set, ``within`` is an additional column to partition the window by.
    """

    column: str
    name: str
    within: str | None = None


def compute_group_sizes(df: DataFrame, keys: Sequence[str]) -> GroupSizes:
    """Compute group size statistics. Reads only the keys and shuffles one count per group."""
    conf = df.sparkSession.conf
    sizes_df = df.groupBy(*keys).agg(F.expr("count(*) AS _size"))
    [(total, largest)] = sizes_df.selectExpr(
        "nvl(sum(_size), 0)", "nvl(max(_size), 0)"
    ).collect()
    num_partitions = shuffle_partitions_for_rows(df.sparkSession, total)
    num_blocks = min(BLOCKS_PER_TASK * num_partitions, MAX_BLOCKS)
    min_block_rows = int(conf.get(MIN_BLOCK_SETTING, str(MIN_BLOCK_ROWS)))
    return GroupSizes(
        total, largest, max(min_block_rows, -(-total // num_blocks)), num_partitions
    )


def _assign_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], block_rows: int
) -> tuple[DataFrame, int]:
    """Add each row's block ID and a flag for whether its group is split.

    Returns the DataFrame and the number of blocks in split groups. An unsplit group uses a hash
    of its keys as its block ID. The sample is limited to about ``SAMPLES_PER_BLOCK * MAX_BLOCKS``
    sort keys regardless of table size.
    """
    sort_columns = [*keys, *order]
    sort_key = F.struct(*sort_columns)
    group_hash = F.hash(F.lit(0), *keys)
    stride = min(SAMPLES_PER_BLOCK, block_rows)
    json_options = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

    sample_df = df.select(*sort_columns).sample(stride / block_rows, seed=0)
    sorted_sample = F.sort_array(
        F.collect_list(F.struct(sort_key.alias("key"), group_hash.alias("group")))
    )
    boundaries = F.filter(
        sorted_sample, lambda _, index: (index > 0) & (index % stride == 0)
    )
    boundaries_df = sample_df.agg(boundaries.alias("cuts"))
    [(boundaries_json, boundary_groups)] = boundaries_df.select(
        F.to_json("cuts.key", json_options), "cuts.group"
    ).collect()
    split_groups = set(boundary_groups)

    boundaries_type = ArrayType(df.select(*sort_columns).schema)
    df = df.withColumns(
        {
            "_cuts": F.from_json(F.lit(boundaries_json), boundaries_type, json_options),
            "_key": sort_key,
            "_past": F.lit(0),
            _IS_CUT: group_hash.isin(split_groups),
        }
    )
    # A row's block ID is the number of boundaries at or below its sort key. Each binary search
    # step is a separate projection, which supports codegen, unlike a loop inside one expression.
    for step in (
        1 << bit for bit in reversed(range(len(boundary_groups).bit_length()))
    ):
        is_past_boundary = f"{_IS_CUT} AND get(_cuts, _past + {step - 1}) <= _key"
        df = df.withColumn(
            "_past", F.expr(f"_past + IF({is_past_boundary}, {step}, 0)")
        )
    df = df.withColumn(
        _BLOCK, F.when(F.col(_IS_CUT), F.col("_past")).otherwise(group_hash)
    )
    return df.drop("_cuts", "_key", "_past"), len(boundary_groups) + len(split_groups)


@dataclass(frozen=True)
class OrderedRows:
    """Grouped rows, ordered ascending with nulls first within each group.

    Operations can be chained, and all operations in a chain share one shuffle::

        OrderedRows.of(df, ["area_id"], ["time", "id"]).lag(Lag("volume", "previous")).rows()
    """

    _df: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    sizes: GroupSizes
    blocks: int
    _is_dealt: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        is_costly: bool = False,
    ) -> Self:
        """Compute group sizes and split skewed groups. With no keys, the table is one group.

        ``order`` must be unique within each group. The keys of ``df`` are scanned twice. If groups
        need splitting, its rows are scanned several times, so set ``is_costly`` to materialize an
        expensive input in that case.
        """
        sizes = compute_group_sizes(df, keys)
        num_blocks = 0
        if sizes.skewed:
            df = materialize(df) if is_costly else df
            df, num_blocks = _assign_blocks(df, keys, order, sizes.block_rows)
        return cls(df, tuple(keys), tuple(order), sizes, num_blocks)

    def rows(self) -> DataFrame:
        """Return the resulting DataFrame without the internal block columns."""
        return self._df.drop(_BLOCK, _IS_CUT)

    def where(self, condition: Column) -> Self:
        """Filter the rows. Subsequent operations see only the matching rows."""
        return replace(self, _df=self._df.where(condition))

    def lag(self, *lags: Lag, max_subgroups: int | None = None) -> Self:
        """Add a column with the previous row's value for each lag.

        ``max_subgroups`` is an upper bound on the distinct combinations of the ``within`` columns.
        If given, the block boundary table does not need to be counted before it is broadcast.
        """
        df = self._df
        if self.blocks:
            subgroup_keys = list(
                dict.fromkeys(lag.within for lag in lags if lag.within)
            )
            values = [F.col(lag.column).alias(lag.name) for lag in lags]
            last_row = F.max(F.struct(*self.order, F.struct(*values).alias("_values")))

            def lag_across_blocks(lag: Lag) -> Column:
                cross_block_window = self._across_blocks(lag.within)
                preceding_blocks = cross_block_window.rangeBetween(
                    Window.unboundedPreceding, -1
                )
                return (
                    F.max("_own")
                    .over(preceding_blocks)["_values"][lag.name]
                    .alias(lag.name)
                )

            carryover = F.struct(*map(lag_across_blocks, lags))
            df = self._pass_on(
                last_row,
                carryover,
                subgroup_keys,
                max_subgroups if subgroup_keys else 1,
            )

        def lag_within_block(lag: Lag) -> Column:
            default = f"_passed.`{lag.name}`" if self.blocks else "NULL"
            return F.expr(f"lag(`{lag.column}`, 1, {default})").over(
                self._in_block(lag.within)
            )

        return self._add(df, {lag.name: lag_within_block(lag) for lag in lags})

    def nearest(self, column: str, prev_column: str, next_column: str) -> Self:
        """Add the nearest non-null values before and after each row, at any distance."""

        def nearest_non_null(function: str, value: str, window: WindowSpec) -> Column:
            return F.expr(f"{function}({value}) IGNORE NULLS").over(window)

        df = self._df
        prev_value = nearest_non_null("lag", f"`{column}`", self._in_block())
        next_value = nearest_non_null("lead", f"`{column}`", self._in_block())
        if self.blocks:
            sort_key = F.when(F.col(column).isNotNull(), F.struct(*self.order))
            first_and_last = F.array(
                F.min_by(column, sort_key), F.max_by(column, sort_key)
            )
            cross_block_window = self._across_blocks()
            carryover = F.array(
                nearest_non_null("lag", "_own[1]", cross_block_window),
                nearest_non_null("lead", "_own[0]", cross_block_window),
            )
            df = self._pass_on(first_and_last, carryover)
            prev_value = F.coalesce(prev_value, F.get("_passed", 0))
            next_value = F.coalesce(next_value, F.get("_passed", 1))
        return self._add(df, {prev_column: prev_value, next_column: next_value})

    def running_total(
        self, amount: Column, running_column: str, total_column: str
    ) -> Self:
        """Add the running sum of ``amount``, excluding the current row, and the group total."""

        def window_sums(value: Column, window: WindowSpec) -> tuple[Column, Column]:
            preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
            all_rows = window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            return F.coalesce(F.sum(value).over(preceding_rows), F.lit(0)), F.sum(
                value
            ).over(all_rows)

        df = self._df
        running_sum, group_total = window_sums(amount, self._in_block())
        if self.blocks:
            df = self._pass_on(
                F.sum(amount),
                F.array(*window_sums(F.col("_own"), self._across_blocks())),
            )
            running_sum = running_sum + F.coalesce(F.get("_passed", 0), F.lit(0))
            group_total = F.coalesce(F.get("_passed", 1), group_total)
        return self._add(df, {running_column: running_sum, total_column: group_total})

    def number(self, index_column: str, size_column: str) -> Self:
        """Add each row's zero-based index within its group, and the group size."""
        return self.running_total(F.lit(1), index_column, size_column)

    def _in_block(self, within: str | None = None) -> WindowSpec:
        block_keys = [_BLOCK] if self.blocks else []
        subgroup_keys = [within] if within else []
        return Window.partitionBy(*self.keys, *block_keys, *subgroup_keys).orderBy(
            *self.order
        )

    def _across_blocks(self, within: str | None = None) -> WindowSpec:
        """Return a window over a group's block summaries, which are bounded in number."""
        subgroup_keys = [within] if within else []
        return Window.partitionBy(*self.keys, *subgroup_keys).orderBy(_BLOCK)

    def _pass_on(
        self,
        summary: Column,
        carryover: Column,
        subgroup_keys: Sequence[str] = (),
        max_subgroups: int | None = 1,
    ) -> DataFrame:
        """Add ``_passed``, the state carried over from the other blocks in each row's group.

        The ``summary`` aggregate is computed per block and ``subgroup_keys`` and aliased as
        ``_own``. ``carryover`` is a window expression over that column.
        """
        join_keys = [*self.keys, *subgroup_keys, _BLOCK]
        summaries_df = (
            self._df.where(_IS_CUT).groupBy(*join_keys).agg(summary.alias("_own"))
        )
        carryover_df = summaries_df.select(*join_keys, carryover.alias("_passed"))
        return join_lookup(
            self._df,
            carryover_df,
            join_keys,
            "left",
            max_subgroups and max_subgroups * self.blocks,
        )

    def _add(self, df: DataFrame, columns: Mapping[str, Column]) -> Self:
        """Add window columns. Blocks are partitioned round-robin, as hashing would be uneven."""
        if self.blocks and not self._is_dealt:
            num_partitions = min(
                self.sizes.tasks, self.sizes.total // self.sizes.block_rows
            )
            df = df.repartitionById(num_partitions, _BLOCK)
        elif not self._is_dealt:
            df = repartition_if_large(df, self.keys, self.sizes.total)
        return replace(
            self, _df=df.withColumns(dict(columns)).drop("_passed"), _is_dealt=True
        )
