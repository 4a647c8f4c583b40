"""Per-series autocorrelation, used to select lag features for a model.

A self-join would multiply the row count by the number of lags. Instead, each series is split into
time chunks. A task builds a dense array of one chunk, prefixed with the tail of the previous one,
and correlates it with itself. Only the per-lag moments are then shuffled and merged.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowcast.functions.clock import minute_of_day
from flowcast.functions.numeric import all_present
from flowcast.schemas import (
    MINUTES_PER_DAY,
    SERIES,
    SERIES_SCHEMA,
    WINDOW_KEYS,
    WINDOW_MINUTES,
    double_columns_ddl,
)

WINDOWS_PER_WEEK = 7 * MINUTES_PER_DAY // WINDOW_MINUTES

# Chunk length as a multiple of the maximum lag, large enough that few rows fall in two chunks.
_CHUNK_LAG_MULTIPLE = 8
_ZERO_TOLERANCE = 1e-9
_MOMENTS = ("mean_x", "mean_y", "xx", "yy", "xy")


def _compute_lag_moments(
    positions: np.ndarray, volumes: np.ndarray, max_lag: int
) -> dict[str, np.ndarray]:
    """Compute per-lag moments over pairs whose later row, ``y``, has a non-negative position.

    The sums are exact integers, so a constant side has exactly zero variance.
    """
    start = max(positions.min(), 0)
    baseline = int(volumes.min())
    fits_float64 = len(volumes) * (int(volumes.max()) - baseline) ** 2 < 2**53
    powers = np.zeros((3, max_lag + max(positions.max(), 0) - start + 1), object)
    powers[:, max_lag + positions - start] = (
        volumes.astype(object) - baseline
    ) ** np.c_[:3]
    powers = powers.astype(float if fits_float64 else object)

    def sum_products(x_power: int, y_power: int) -> np.ndarray:
        sums = np.correlate(powers[x_power], powers[y_power, max_lag:])[-2::-1]
        return sums.astype(np.int64).astype(object) if fits_float64 else sums

    n = sum_products(0, 0)
    lags = np.flatnonzero(n)
    n = n[lags]
    x, y, xx, yy, xy = (
        sum_products(*exponents)[lags]
        for exponents in [(1, 0), (0, 1), (2, 0), (0, 2), (1, 1)]
    )
    scaled = [
        x + n * baseline,
        y + n * baseline,
        n * xx - x * x,
        n * yy - y * y,
        n * xy - x * y,
    ]
    moments = {
        name: (sums / n).astype(float)
        for name, sums in zip(_MOMENTS, scaled, strict=True)
    }
    return {
        "lag_windows": (lags + 1).astype(np.int32),
        "n": n.astype(np.int64),
        **moments,
    }


def _split_into_overlapping_chunks(counts: DataFrame, max_lag: int) -> DataFrame:
    """Keep the latest record per window and assign it to every chunk that needs it.

    ``stretch`` identifies the chunk and ``place`` is the position within it. ``phase`` is the
    timestamp's offset within its 20-minute window; only rows with the same phase can be paired.
    """
    chunk_size = _CHUNK_LAG_MULTIPLE * max_lag
    windows = counts.where(all_present([*WINDOW_KEYS, "volume"])).groupBy(*WINDOW_KEYS)
    epoch_days = F.unix_date(F.to_date("window_start")).cast("long")
    return (
        windows.agg(F.max_by("volume", "count_id").alias("volume"))
        .withColumn(
            "minute", epoch_days * MINUTES_PER_DAY + minute_of_day("window_start")
        )
        .withColumn("number", F.floor(F.col("minute") / WINDOW_MINUTES))
        .selectExpr(
            "*",
            f"60 * pmod(minute, {WINDOW_MINUTES}) + extract(SECOND FROM window_start) AS phase",
            f"explode(sequence(floor(number / {chunk_size}), floor((number + {max_lag}) / {chunk_size})))",
        )
        .selectExpr(
            *SERIES,
            "phase",
            "volume",
            "col stretch",
            f"number - col * {chunk_size} place",
        )
    )


def autocorrelation(counts: DataFrame, max_lag: int = WINDOWS_PER_WEEK) -> DataFrame:
    """Return the pair count ``n`` and ``correlation`` per series and ``lag_windows``.

    Lags are measured in time, not rows, and missing windows produce no pairs. Duplicate windows
    use the latest record. The correlation is null when either side is constant.
    """

    def compute_chunk_moments(chunk: pa.Table) -> pa.Table:
        moments = _compute_lag_moments(
            chunk["place"].to_numpy(), chunk["volume"].to_numpy(), max_lag
        )
        return pa.table(
            {key: pa.repeat(chunk[key][0], len(moments["n"])) for key in SERIES}
            | moments
        )

    chunks = _split_into_overlapping_chunks(counts, max_lag).groupBy(
        *SERIES, "phase", "stretch"
    )
    schema = (
        f"{SERIES_SCHEMA}, lag_windows INT, n BIGINT, {double_columns_ddl(_MOMENTS)}"
    )
    keys = [*SERIES, "lag_windows"]
    mean_offsets = {
        side: F.col(f"mean_{side}")
        - F.min(f"mean_{side}").over(Window.partitionBy(*keys))
        for side in "xy"
    }
    merged_moments = [
        F.expr(
            f"sum({a}{b} + n * {a} * {b}) - sum(n * {a}) * sum(n * {b}) / sum(n) AS {a}{b}"
        )
        for a, b in ("xx", "yy", "xy")
    ]
    clamped_corr = (
        f"if(abs(r) <= {_ZERO_TOLERANCE}, 0, sign(r) * least(abs(r), 1)) AS correlation"
    )
    return (
        chunks.applyInArrow(compute_chunk_moments, schema)
        .withColumns(mean_offsets)
        .groupBy(*keys)
        .agg(F.sum("n").alias("n"), *merged_moments)
        .withColumn("r", F.expr("try_divide(xy, sqrt(xx) * sqrt(yy))"))
        .selectExpr(*keys, "n", clamped_corr)
    )
