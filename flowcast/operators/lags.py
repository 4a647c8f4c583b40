"""Lag features for forecasting traffic counts.

Lags are row-based, not time-based: after a gap they return an older window's value, and a
duplicate window gets the value of its own earlier record.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcast.functions.clock import minute_of_day
from flowcast.operators.ordered import Lag, OrderedRows
from flowcast.schemas import MINUTES_PER_DAY, SERIES

Scope = Literal["series", "global"]

COUNT_ORDER = ("window_start", "count_id")
SLOT_COLUMN = "_slot"

PREVIOUS_WINDOW_LAG = Lag("volume", "volume_prev_window")
SAME_SLOT_LAG = Lag("volume", "volume_prev_slot", within=SLOT_COLUMN)


def order_by_time(
    counts: DataFrame,
    order: Sequence[str] = COUNT_ORDER,
    scope: Scope = "series",
    is_costly: bool = False,
) -> OrderedRows:
    """Drop counts with no timestamp, add ``SLOT_COLUMN`` and order the rows for computing lags.

    Scope ``series`` orders each series independently. Scope ``global`` uses a single ordering
    across all series, so the first rows of a series take their lags from the preceding series.
    """
    if scope not in ("series", "global"):
        raise ValueError(f"scope must be 'series' or 'global', not {scope!r}")
    slotted_df = counts.where("window_start IS NOT NULL").withColumn(
        SLOT_COLUMN, minute_of_day("window_start")
    )
    if scope == "series":
        return OrderedRows.of(slotted_df, SERIES, order, is_costly)
    return OrderedRows.of(slotted_df, [], [*SERIES, *order], is_costly)


def with_lags(
    counts: DataFrame,
    lags: Sequence[Lag] = (PREVIOUS_WINDOW_LAG, SAME_SLOT_LAG),
    order: Sequence[str] = COUNT_ORDER,
    scope: Scope = "series",
) -> DataFrame:
    """Add several lag columns in one shuffle. Defaults to the two lags used by the models."""
    ordered = order_by_time(counts, order, scope)
    return ordered.lag(*lags, max_subgroups=MINUTES_PER_DAY).rows().drop(SLOT_COLUMN)


def lag_previous_window(counts: DataFrame, scope: Scope = "series") -> DataFrame:
    """Add ``volume_prev_window``: the volume of the previous row."""
    return with_lags(counts, [PREVIOUS_WINDOW_LAG], scope=scope)


def lag_same_slot(counts: DataFrame, scope: Scope = "series") -> DataFrame:
    """Add ``volume_prev_slot``: the previous volume at this time of day, normally yesterday's."""
    return with_lags(counts, [SAME_SLOT_LAG], scope=scope)


def last_per_slot(counts: DataFrame, order: Sequence[str] = COUNT_ORDER) -> DataFrame:
    """Return the latest row per series and slot, with its ``order`` columns and volume.

    The result includes the latest row of each series, so it is enough to compute the lags of
    later windows regardless of the length of the history.
    """
    by_slot = counts.groupBy(*SERIES, minute_of_day("window_start"))
    return by_slot.agg(F.max(F.struct(*order, "volume")).alias("last")).select(
        *SERIES, "last.*"
    )
