"""Streams give the batch result when cut into micro-batches and stopped before every commit."""

import os
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from flowcast.models.training import TrainingConfig
from flowcast.queries import (
    counts_sql,
    files_sql,
    inputs,
    scoring_sql,
    streams,
    streams_sql,
)
from flowcast.schemas import TABLE_SCHEMAS
from flowcast.sources.tables import load_table, stream_table
from flowcast.streaming.counts import LatePassages, RollingHourCounts, WindowCounts
from flowcast.streaming.forecasts import NextWindowForecast
from flowcast.streaming.ingest import PassageFileLoader, PassageLoader
from flowcast.streaming.lags import LagFeatures
from flowcast.streaming.models import LiveScoring, OnlineTraining
from flowcast.streaming.weather import WeatherJoin, WindDirectionImputer
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_rows,
    export_files,
    retry_after_crashes,
    collect_sorted_rows,
    run_sql,
    crash_before_each_commit,
)


@pytest.fixture
def feed(spark, awkward_dir, tmp_path):
    """Return a factory that streams a table in the given order over several micro-batches."""

    def make_stream(table, order_by, num_batches=3):
        rows = run_sql(awkward_dir, f"FROM {table} ORDER BY {order_by}")
        source_dir = tmp_path / f"{table}.parquet"
        source_dir.mkdir()
        for batch_id, indices in enumerate(
            np.array_split(np.arange(len(rows)), num_batches)
        ):
            pq.write_table(rows.take(indices), source_dir / f"{batch_id}.parquet")
            os.utime(
                source_dir / f"{batch_id}.parquet", (1e9 + batch_id, 1e9 + batch_id)
            )
        reader = spark.readStream.schema(TABLE_SCHEMAS[table]).option(
            "maxFilesPerTrigger", 1
        )
        return reader.parquet(str(source_dir))

    return make_stream


@pytest.fixture
def drain(spark, tmp_path, monkeypatch):
    """Return a helper that runs a job to completion, recreating it after each injected crash."""

    def run_job(job_class, stream_df, *args):
        def run_attempt():
            job = job_class(spark, f"{tmp_path}/job", *args)
            job.drain(stream_df)
            return job

        monkeypatch.setattr("flowcast.sources.stored_table.GATHERED_AT_ONCE", 2)
        crashes = crash_before_each_commit(monkeypatch)
        completed_job = retry_after_crashes(run_attempt)
        assert len(crashes) >= 2
        return completed_job

    return run_job


@pytest.mark.parametrize(
    ("job_class", "sql"),
    [
        (WindowCounts, counts_sql.WINDOW_COUNTS),
        (RollingHourCounts, streams_sql.ROLLING_HOURS),
    ],
    ids=["windows", "rolling hour"],
)
def test_counts_match_batch_sql(awkward_dir, feed, drain, job_class, sql):
    assert_matches_sql(
        drain(job_class, feed("passages", "received_at")).result(), awkward_dir, sql
    )


def test_late_passages_are_counted_and_stored_separately(awkward_dir, feed, drain):
    job = drain(LatePassages, feed("passages", "received_at"))
    assert_matches_sql(job.result(), awkward_dir, streams_sql.LATE_PASSAGES)
    late_sql = f"FROM passages WHERE received_at >= {counts_sql.PASSAGE_WINDOW} + INTERVAL 40 MINUTE"
    assert_matches_sql(job.late.read(), awkward_dir, late_sql)


def test_each_line_is_loaded_or_quarantined_exactly_once(awkward_dir, feed, drain):
    job = drain(PassageLoader, feed("passage_lines", "line_id"))
    assert_matches_sql(job.result(), awkward_dir, streams_sql.LOADED_PASSAGES)
    rejected_sql = (
        f"FROM passage_lines ANTI JOIN ({files_sql.PASSAGES}) USING (line_id)"
    )
    assert_matches_sql(
        job.quarantine.read(), awkward_dir, f"{rejected_sql} WHERE line_no > 1"
    )


def test_stream_join_emits_each_match_once_in_any_arrival_order(
    awkward_dir, feed, drain
):
    combined_df = WeatherJoin.feed(
        feed("volumes", "window_start"), feed("weather", "obs_date DESC", 2)
    )
    assert_matches_sql(
        drain(WeatherJoin, combined_df).result(), awkward_dir, streams_sql.JOINED_FEEDS
    )


def test_wind_imputation_keeps_state_across_batches(awkward_dir, feed, drain):
    job = drain(WindDirectionImputer, feed("weather", "obs_id", 5))
    assert_matches_sql(job.result(), awkward_dir, streams_sql.WIND_REPAIRS)


def test_late_counts_update_lag_features(awkward_dir, feed, drain):
    every_fifth_late = "window_start + to_hours(if(count_id % 5 = 0, 30, 0))"
    job = drain(LagFeatures, feed("volumes", every_fifth_late, 5))
    assert_matches_sql(job.result(), awkward_dir, streams_sql.CURRENT_LAGS)
    assert len(job.lags.parts(written_by=4)) < len(job.lags.parts())


@pytest.mark.parametrize(
    ("job_class", "table", "time", "most"),
    [
        (WindowCounts, "passages", "pass_time", 1),
        (LatePassages, "passages", "pass_time", 2),
        (RollingHourCounts, "passages", "pass_time", 3),
        (NextWindowForecast, "passages", "pass_time", 5),
        (LagFeatures, "volumes", "window_start", 4),
    ],
)
def test_late_row_has_bounded_write_amplification(
    spark, small_dir, tmp_path, job_class, table, time, most
):
    static_inputs = []
    if job_class is NextWindowForecast:
        static_inputs = [
            load_table(spark, small_dir, "weather"),
            inputs.fit_training_bounds(spark, small_dir),
        ]
        static_inputs.append(inputs.load_saved_networks(spark, small_dir))
    job = job_class(spark, str(tmp_path), *static_inputs)
    df = load_table(spark, small_dir, table)
    job.process(job.prepare(df), 0)
    existing_files = set(tmp_path.rglob("*.parquet"))

    earliest_df = (
        df.dropna(subset=[time, "tollgate_id", "direction"]).orderBy(time).limit(1)
    )
    job.process(job.prepare(earliest_df.withColumn("count_id", F.lit(10**12))), 1)
    new_metadata = [
        pq.read_metadata(path)
        for path in set(tmp_path.rglob("*.parquet")) - existing_files
    ]
    assert 1 <= sum(metadata.num_rows for metadata in new_metadata) <= most


def test_predictions_are_stored_exactly_once(spark, awkward_dir, feed, drain):
    networks = inputs.load_saved_networks(spark, awkward_dir)
    job = drain(LiveScoring, feed("feature_rows", "volume"), networks)
    assert_matches_sql(job.result(), awkward_dir, streams_sql.RUNNING_ERRORS)
    assert_matches_sql(
        job.predictions.read().drop("label"), awkward_dir, scoring_sql.PREDICTIONS
    )


def test_late_passages_update_forecast(spark, awkward_dir, feed, drain):
    job = drain(
        NextWindowForecast,
        feed("passages", "hash(pass_time)", 2),
        load_table(spark, awkward_dir, "weather"),
        inputs.fit_training_bounds(spark, awkward_dir),
        inputs.load_saved_networks(spark, awkward_dir),
    )
    assert_matches_sql(job.result(), awkward_dir, streams_sql.NEXT_WINDOW)


def test_online_training_resumes_from_checkpoint(
    spark, awkward_dir, tmp_path, feed, drain
):
    networks = inputs.load_saved_networks(spark, awkward_dir)
    examples_df = feed("feature_rows", "1")
    baseline_job = OnlineTraining(spark, f"{tmp_path}/undisturbed", networks)
    baseline_job.drain(examples_df)
    resumed_job = drain(OnlineTraining, examples_df, networks)
    assert_rows(
        resumed_job.history.read(), collect_sorted_rows(baseline_job.history.read())
    )

    last_batch = brute_force.extract_examples(
        pq.read_table(tmp_path / "feature_rows.parquet/2.parquet")
    )
    logged_df = (
        resumed_job.result()
        .where("batch_no = 2")
        .select("model_name", "half_mse_after")
    )
    expected = [
        (
            network.name,
            brute_force.half_mse(network.to_lists(), network.activation, *last_batch),
        )
        for network in resumed_job.networks()
    ]
    assert_rows(logged_df, expected)


def test_online_training_reduces_error_on_unseen_examples(spark, small_dir):
    log_pdf = streams.stream_online_training(spark, small_dir).toPandas()
    untrained_pdf = log_pdf[log_pdf.model_name == "logistic_2x3"].sort_values(
        "batch_no"
    )
    assert untrained_pdf.n.sum() == len(brute_force.feature_rows(small_dir)[1])
    assert (
        untrained_pdf.half_mse_before.iloc[-1]
        < untrained_pdf.half_mse_before.iloc[0] / 2
    )


def test_online_training_reports_increased_error(spark, small_dir, tmp_path):
    networks = inputs.load_saved_networks(spark, small_dir)[-1:]
    job = OnlineTraining(
        spark, str(tmp_path), networks, TrainingConfig(learning_rate=50, max_epochs=1)
    )
    [log_row] = job.drain(stream_table(spark, small_dir, "feature_rows")).collect()
    [saved_network], examples = job.networks(), brute_force.feature_rows(small_dir)
    assert log_row.half_mse_after > log_row.half_mse_before
    assert log_row.half_mse_after == pytest.approx(
        brute_force.half_mse(
            saved_network.to_lists(), saved_network.activation, *examples
        )
    )


def test_running_job_processes_new_files(spark, awkward_dir, tmp_path):
    rows = run_sql(awkward_dir, "FROM passages")
    (tmp_path / "passages.parquet").mkdir()
    job = WindowCounts(spark, f"{tmp_path}/job")
    query = job.start(
        stream_table(spark, str(tmp_path), "passages"), interval="1 second"
    )
    try:
        for name, batch in [("early", rows.slice(0, 700)), ("late", rows.slice(700))]:
            pq.write_table(batch, tmp_path / name)
            (tmp_path / name).rename(tmp_path / "passages.parquet" / f"{name}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(job.result(), awkward_dir, counts_sql.WINDOW_COUNTS)


def test_replay_skips_already_processed_rows(spark, awkward_dir, tmp_path, monkeypatch):
    crash_before_each_commit(monkeypatch)
    weather_df = load_table(spark, awkward_dir, "weather")
    job = WindDirectionImputer(spark, str(tmp_path))
    for history_df in (weather_df.where("obs_id < 500"), weather_df, weather_df):
        imputed_df = retry_after_crashes(partial(job.replay, history_df, "obs_id"))
    assert_matches_sql(imputed_df, awkward_dir, streams_sql.WIND_REPAIRS)


def test_raw_files_are_loaded_incrementally(spark, awkward_dir, tmp_path, monkeypatch):
    crash_before_each_commit(monkeypatch)
    job = PassageFileLoader(spark, f"{tmp_path}/job")
    for file_filter in ("file_name = 'a.csv'", "file_name = 'A.csv'"):
        input_dir = export_files(
            awkward_dir, "passage_lines", tmp_path / "in", file_filter
        )
        loaded_df = retry_after_crashes(partial(job.drain, job.feed(input_dir)))
    assert_matches_sql(loaded_df, awkward_dir, streams_sql.LOADED_PASSAGES)
    assert job.passages.read().groupBy("line_id").count().where("count > 1").isEmpty()


def test_rejects_existing_tables_without_checkpoint(spark, awkward_dir, tmp_path):
    job = WindowCounts(spark, str(tmp_path))
    job.process(load_table(spark, awkward_dir, "passages"), 0)
    with pytest.raises(FileExistsError, match="no stream checkpoint"):
        job.drain(stream_table(spark, awkward_dir, "passages"))
