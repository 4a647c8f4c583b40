"""Split a table into batches to simulate incremental loads."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_into_range_batches(
    df: DataFrame, column: str, n_batches: int
) -> dict[str, DataFrame]:
    """Split rows into up to ``n_batches`` ascending, equal-width load ID ranges, keyed by range."""
    [(min_id, max_id)] = df.agg(F.min(column), F.max(column)).collect()
    if min_id is None:
        return {}
    bounds = [
        min_id + (max_id - min_id + 1) * i // n_batches for i in range(n_batches + 1)
    ]
    ranges = [(start, end - 1) for start, end in pairwise(bounds) if start < end]
    load_id = F.col(column)
    return {
        f"{first}..{last}": df.where(load_id.between(first, last))
        for first, last in ranges
    }
