"""DuckDB SQL equivalents of the ``incremental`` queries, computed as a full refresh."""

from flowcast.queries import features_sql
from flowcast.queries.counts_sql import COMPLETE_COUNT, PASSAGE_WINDOW, SERIES

MERGED_COUNTS = f"""
SELECT {SERIES}, {PASSAGE_WINDOW} AS window_start, count(*) AS volume,
       count(DISTINCT received_at::DATE) AS n_deliveries, max(received_at) AS last_received_at
FROM passages WHERE pass_time IS NOT NULL GROUP BY ALL
"""

LATEST_COUNTS = f"""
SELECT {SERIES}, window_start, count_id, volume
FROM volumes WHERE {COMPLETE_COUNT} AND volume >= 0
QUALIFY count_id = max(count_id) OVER (PARTITION BY {SERIES}, window_start)
"""

_BOTH_PERIODS = f"""
SELECT *, false AS is_new FROM ({features_sql.SCALED_TRAINING_PAIRS})
UNION ALL SELECT *, true FROM ({features_sql.SCALED_TEST_PAIRS})
"""

APPENDED_EXAMPLES = f"""
SELECT {features_sql.EXAMPLE_SELECT_LIST}
FROM ({features_sql.lag_features_query(_BOTH_PERIODS, f"is_new, {features_sql.PAIR_ORDER}")}) WHERE is_new
"""
