"""Data quality checks to run on input deliveries before relying on a model trained on them."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcast.functions.numeric import all_present, finite
from flowcast.operators.joins import aggregate_hourly_volumes, join_weather
from flowcast.operators.lags import SLOT_COLUMN, with_lags
from flowcast.operators.ordered import Lag
from flowcast.operators.ranking import add_average_rank
from flowcast.operators.repair import filter_dated_observations, repair_wind_direction
from flowcast.operators.scaling import Bounds, ColumnRange
from flowcast.plans.features import join_counts_with_weather
from flowcast.schemas import SERIES, WINDOW_MINUTES
from flowcast.sources import filesystem, readers
from flowcast.sources.lines import read_lines
from flowcast.sources.outputs import publish
from flowcast.sources.workspace import materialize, read_parquet_with_schema

LAYOUTS = {
    "passage_lines": readers.PASSAGE_LAYOUT,
    "volume_lines": readers.VOLUME_LAYOUT,
    "weather_lines": readers.WEATHER_LAYOUT,
    "feature_lines": readers.FEATURE_LAYOUT,
}
DELIVERY_FOLDERS = {
    "passages": "passage_lines",
    "counts": "volume_lines",
    "weather": "weather_lines",
    "matrix": "feature_lines",
}


def audit_lines(
    lines_by_source: Mapping[str, DataFrame], output_folder: str
) -> DataFrame:
    """Count header, accepted and rejected lines per file, and find the first rejected line.

    ``lines_by_source`` maps ``LAYOUTS`` keys to DataFrames of raw lines. Writes the ``report``
    and a ``quarantine`` table of rejected lines. Each line is parsed only once for both outputs.
    """
    parsed_dfs = [
        LAYOUTS[source]
        .parse(lines)
        .select(
            F.lit(source).alias("source"),
            *lines.columns,
            "status",
            readers.rejected_line_column(),
        )
        for source, lines in lines_by_source.items()
    ]
    lines = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parsed_dfs)
    if "area_id" not in lines.columns:
        lines = lines.withColumn("area_id", F.lit(None).cast("bigint"))

    file_keys = ["source", "area_id", "file_name"]
    status_counts = materialize(
        lines.groupBy(*file_keys, "status", "fault").agg(F.expr("count(*) AS n"))
    )
    report = status_counts.groupBy(*file_keys).agg(
        F.expr("sum(n) AS n_lines"),
        *[
            F.expr(f"sum(IF(status = '{status}', n, 0)) AS n_{status}")
            for status in (readers.HEADER, readers.ACCEPTED, readers.REJECTED)
        ],
        F.expr("min(fault.line_no) AS first_rejected"),
    )
    with publish(lines.sparkSession, output_folder) as run:
        readers.extract_rejected_lines(
            status_counts, "source", "area_id"
        ).write.parquet(f"{run}/quarantine")
        report.write.parquet(f"{run}/report")
    return read_parquet_with_schema(report, f"{output_folder}/report")


def audit_files(
    spark: SparkSession, delivery_folder: str, output_folder: str
) -> DataFrame:
    """Audit the raw files in a delivery's passages, counts, weather and matrix subfolders."""
    existing_names = filesystem.list_names(spark, delivery_folder)
    lines_by_source = {
        source: read_lines(spark, f"{delivery_folder}/{name}")
        for name, source in DELIVERY_FOLDERS.items()
        if name in existing_names
    }
    if not lines_by_source:
        raise FileNotFoundError(
            f"{delivery_folder} holds none of {list(DELIVERY_FOLDERS)}"
        )
    return audit_lines(lines_by_source, output_folder)


def wind_repair_report(weather: DataFrame) -> DataFrame:
    """Return each area's wind direction before and after repair, along with the date rank."""
    ranked = add_average_rank(
        filter_dated_observations(weather), "obs_date", "date_rank", ["area_id"]
    )
    repaired = repair_wind_direction(
        ranked.withColumn("wind_before", finite("wind_direction"))
    )
    return repaired.selectExpr(
        "obs_id",
        "area_id",
        "date_rank",
        "wind_before",
        "wind_direction AS wind_after",
        "was_sentinel AND wind_direction IS NOT NULL AS repaired",
    )


def weather_join_coverage(counts: DataFrame, weather: DataFrame) -> DataFrame:
    """Report how many count rows the weather join would drop or duplicate, per area and date.

    Both sides are pre-aggregated to one row per hour to avoid materializing the full join.
    """
    hourly_obs_counts = weather.groupBy("area_id", "obs_date", "obs_hour").agg(
        F.expr("count(*) AS n_obs")
    )
    hourly_matches = (
        join_weather(aggregate_hourly_volumes(counts), hourly_obs_counts, how="left")
        .groupBy("area_id", "window_start", "n_counts")
        .agg(F.expr("nvl(sum(n_obs), 0) AS matches"))
    )
    return hourly_matches.groupBy(
        "area_id", F.to_date("window_start").alias("window_date")
    ).agg(
        F.expr("sum(n_counts) AS n_counts"),
        F.expr("sum(IF(matches = 0, n_counts, 0)) AS n_unmatched"),
        F.expr("sum(IF(matches > 1, n_counts, 0)) AS n_multiple"),
        F.expr("sum(matches * n_counts) AS n_pairs"),
    )


def stale_lag_report(counts: DataFrame) -> DataFrame:
    """Count the lags per series that reference the wrong window due to gaps or duplicates."""
    time_lags = [
        Lag("window_start", "previous"),
        Lag("window_start", "previous_in_slot", within=SLOT_COLUMN),
    ]
    intervals = with_lags(counts.where(all_present(SERIES)), time_lags).selectExpr(
        *SERIES,
        "window_start - previous AS step",
        "window_start - previous_in_slot AS slot_step",
    )
    return intervals.groupBy(*SERIES).agg(
        F.expr("count(*) AS n"),
        F.expr("count_if(step = INTERVAL 0 MINUTES) AS n_repeated"),
        F.expr(f"count_if(step > INTERVAL {WINDOW_MINUTES} MINUTES) AS n_stale_window"),
        F.expr("count_if(slot_step > INTERVAL 24 HOURS) AS n_stale_slot"),
        F.expr("max(step) DIV INTERVAL 1 MINUTE AS longest_step_minutes"),
    )


def range_drift(counts: DataFrame, weather: DataFrame, bounds: Bounds) -> DataFrame:
    """Report how far and how often each scaled column falls outside the training bounds."""

    def build_drift_stats(name: str, train_range: ColumnRange) -> Column:
        value = F.col(name).cast("double")
        train_min = F.lit(train_range.min_value).cast("double")
        train_max = F.lit(train_range.max_value).cast("double")
        range_stats = [train_min, train_max, F.min(value), F.max(value)]
        count_stats = [
            F.count(value),
            F.count_if(value < train_min),
            F.count_if(value > train_max),
        ]
        return F.struct(F.lit(name), *range_stats, *count_stats)

    stats = F.array(
        *[
            build_drift_stats(name, train_range)
            for name, train_range in bounds.ranges.items()
        ]
    )
    report = (
        join_counts_with_weather(counts, weather)
        .agg(stats.alias("drifts"))
        .select(F.inline("drifts"))
    )
    return report.toDF(
        "column_name",
        "train_min",
        "train_max",
        "test_min",
        "test_max",
        "n",
        "n_below",
        "n_above",
    )
