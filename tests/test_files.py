"""Tests for reading and writing CSV files on disk. The malformed lines are synthetic."""

import gzip
from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from flowcast.plans import preparation, quality
from flowcast.plans.count_files import count_passage_files
from flowcast.queries import files_sql
from flowcast.queries.inputs import load_training_period
from flowcast.schemas import EXAMPLE_COLUMNS
from flowcast.sources import readers, writers
from flowcast.sources.lines import read_lines
from flowcast.sources.tables import load_table
from tests.support import (
    assert_matches_sql,
    assert_rows,
    export_files,
    collect_sorted_rows,
    settings,
)

PASSAGES_CSV = """\ufeff"time","tollgate_id","direction","remark"
"2025-03-30 02:00:00","1","0","a"\r
"2025-03-30 02:19:59","1","0","b, c"
"2025-03-30 02:19:59","1","0","b, c"

2025-03-30 23:59:59,NA,1
"2025-03-30 02:2
"""


@pytest.fixture
def passage_folder(tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "passages.csv").write_bytes(PASSAGES_CSV.encode())
    return f"{tmp_path}/in"


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    lines = [f"line {line_no}\rof ворота" for line_no in range(1, 301)]
    (tmp_path / "is_test=true" / "area_id=-7").mkdir(parents=True)
    (tmp_path / "is_test=true" / "area_id=-7" / "b c.csv").write_bytes(
        "\n".join(lines).encode()
    )
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b"first\n\nthird\n"))
    (tmp_path / "empty.csv").touch()

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        actual = read_lines(spark, str(tmp_path)).drop("file_name")
    gzip_rows = [
        (line_no, 0, False, line_no, line)
        for line_no, line in enumerate(["first", "", "third"], 1)
    ]
    assert_rows(
        actual,
        gzip_rows
        + [
            (line_no + 3, -7, True, line_no, line)
            for line_no, line in enumerate(lines, 1)
        ],
    )


def test_reader_scans_source_files_and_materializes_only_line_counts(
    spark, passage_folder
):
    input_files = readers.read_passages(spark, passage_folder).inputFiles()
    parquet_files = [path for path in input_files if path.endswith(".parquet")]
    assert len(parquet_files) == len(input_files) - 1
    assert spark.read.parquet(*parquet_files).select("lines").collect() == [(7,)]


def test_partition_values_ignore_directories_above_input_path(spark, tmp_path):
    input_dir = tmp_path / "area_id=9" / "is_test=true" / "my files"
    for name in ("plain", "area_id=3", "area_id=north"):
        (input_dir / name).mkdir(parents=True)
        (input_dir / name / "a.csv").write_text("line\n")
    for name, area_id in [("plain", 0), ("area_id=3", 3)]:
        lines = read_lines(spark, str(input_dir / name))
        assert_rows(lines.select("area_id", "is_test"), [(area_id, False)])
    with pytest.raises(PySparkException, match="malformed area_id"):
        read_lines(spark, str(input_dir))


@pytest.mark.parametrize(
    ("table", "from_folder", "from_lines"),
    [
        ("passage_lines", readers.read_passages, readers.passages_from_lines),
        ("volume_lines", readers.read_volumes, readers.volumes_from_lines),
        ("weather_lines", readers.read_weather, readers.weather_from_lines),
        ("feature_lines", readers.read_features, readers.examples_from_lines),
    ],
)
def test_reading_files_matches_parsing_lines_table(
    spark, awkward_dir, tmp_path, table, from_folder, from_lines
):
    actual = from_folder(spark, export_files(awkward_dir, table, tmp_path))
    expected = from_lines(load_table(spark, awkward_dir, table))
    assert sorted(map(repr, actual.drop("line_id").collect())) == sorted(
        map(repr, expected.drop("line_id").collect())
    )


def test_passages_are_aggregated_into_sorted_count_file(
    spark, passage_folder, tmp_path
):
    for _ in range(2):
        count_passage_files(spark, passage_folder, f"{tmp_path}/out")

    [output_file] = (tmp_path / "out/counts/is_test=false/area_id=0").rglob("part*.csv")
    assert output_file.read_text().splitlines() == [
        "tollgate_id,time_window,direction,volume",
        "1,2025-03-30 02:00:00||2025-03-30 02:20:00,0,3",
        ",2025-03-30 23:40:00||2025-03-31 00:00:00,1,1",
    ]
    rejected = spark.read.parquet(f"{tmp_path}/out/rejected")
    assert_rows(rejected.select("line_no", "line"), [(5, ""), (7, '"2025-03-30 02:2')])


def test_counts_across_file_splits_match_reference_sql(spark, awkward_dir, tmp_path):
    input_dir = export_files(awkward_dir, "passage_lines", tmp_path / "in")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        counts = count_passage_files(spark, input_dir, f"{tmp_path}/out")
    assert_matches_sql(counts, awkward_dir, files_sql.COUNT_FILES)

    rejected = spark.read.parquet(f"{tmp_path}/out/rejected").drop("file_name")
    rejected_sql = (
        f"FROM passage_lines ANTI JOIN ({files_sql.PASSAGES}) USING (line_id)"
    )
    expected_sql = f"SELECT area_id, line_no, line {rejected_sql} WHERE line_no > 1"
    assert_matches_sql(rejected, awkward_dir, expected_sql)


def test_strict_mode_fails_before_writing(spark, passage_folder, tmp_path):
    with pytest.raises(readers.RejectedLineError, match="Line 5 of .*passages.csv"):
        count_passage_files(spark, passage_folder, f"{tmp_path}/out", strict=True)
    assert not (tmp_path / "out").exists()
    with pytest.raises(readers.RejectedLineError):
        readers.read_passages(spark, passage_folder, strict=True)


def test_first_line_is_skipped_even_if_not_a_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "2025-03-01 00:00:00,1,0\n2025-03-02 00:00:00,2,1\n"
    )
    passages = readers.read_passages(spark, str(tmp_path), strict=True)
    assert_rows(passages, [(2, 0, datetime(2025, 3, 2), 2, 1)])


def test_large_area_is_written_as_part_files_with_one_header(
    spark, awkward_dir, tmp_path, tiny_blocks
):
    counts = load_table(spark, awkward_dir, "volumes")
    counts = counts.where("second(window_start) = 0 AND volume >= 0")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        preparation.export_volumes(counts, str(tmp_path))
    part_files = sorted((tmp_path / "area_id=1").rglob("part*.csv"))
    written_lines = "".join(
        part_file.read_text() for part_file in part_files
    ).splitlines()
    assert (
        len(part_files) > 1
        and written_lines.count(",".join(writers.COUNT_FILE_FIELDS)) == 1
    )
    reloaded_lines = writers.read_written_lines(spark, str(tmp_path)).where(
        "area_id = 1"
    )
    assert_rows(reloaded_lines, [(1, *line) for line in enumerate(written_lines, 1)])

    actual = readers.read_volumes(spark, str(tmp_path)).drop("line_id", "is_test")
    assert_rows(actual, collect_sorted_rows(counts.drop("count_id")))


@pytest.mark.parametrize("file_format", ["text", "csv", "json", "orc"])
def test_joined_table_round_trips_in_each_format(
    spark, awkward_dir, tmp_path, file_format
):
    tables = load_training_period(spark, awkward_dir)
    preparation.export_joined_table(*tables, str(tmp_path), file_format, view="joined")
    assert_matches_sql(
        spark.sql("SELECT * FROM joined"), awkward_dir, files_sql.JOINED_TABLE
    )


def test_joined_table_is_visible_to_other_sessions(spark, awkward_dir, tmp_path):
    counts, weather = load_training_period(spark, awkward_dir)
    for df in (counts.limit(5), counts):
        preparation.export_joined_table(
            df, weather, f"{tmp_path}/a", "parquet", table="lasting"
        )
    assert_matches_sql(
        spark.newSession().table("lasting"), awkward_dir, files_sql.JOINED_TABLE
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/a"), awkward_dir, files_sql.JOINED_TABLE
    )
    with pytest.raises(ValueError, match="exists"):
        preparation.export_joined_table(
            counts, weather, f"{tmp_path}/b", table="lasting"
        )


def test_feature_files_match_returned_examples(spark, small_dir, tmp_path):
    counts_dir = export_files(small_dir, "volume_lines", tmp_path / "counts")
    weather_dir = export_files(small_dir, "weather_lines", tmp_path / "weather")
    examples = preparation.build_feature_files(
        spark, counts_dir, weather_dir, f"{tmp_path}/out"
    )

    row_counts_sql = (
        f"SELECT is_test, count(*) AS count FROM ({files_sql.MATRICES}) GROUP BY ALL"
    )
    assert_matches_sql(examples.groupBy("is_test").count(), small_dir, row_counts_sql)
    for period, condition in [("train", "NOT is_test"), ("test", "is_test")]:
        written = readers.read_features(spark, f"{tmp_path}/out/{period}").drop(
            "line_id"
        )
        expected = examples.where(condition).select(*EXAMPLE_COLUMNS)
        assert sorted(map(tuple, written.collect())) == sorted(
            map(tuple, expected.collect())
        )


def test_weather_profiling_reports_statistics_and_repaired_rows(
    spark, small_dir, tmp_path
):
    input_dir = export_files(small_dir, "weather_lines", tmp_path / "in")
    profile = preparation.profile_weather_files(spark, input_dir, f"{tmp_path}/out")
    assert_matches_sql(profile, small_dir, files_sql.WEATHER_PROFILE)

    repairs = spark.read.parquet(f"{tmp_path}/out/repaired_wind")
    missing_wind_sql = f"SELECT area_id, obs_date FROM ({files_sql.WEATHER}) WHERE wind_direction = 999017"
    assert_matches_sql(
        repairs.select("area_id", "obs_date"), small_dir, missing_wind_sql
    )


def test_audit_quarantines_rejected_lines_unchanged(spark, awkward_dir, tmp_path):
    export_files(awkward_dir, "feature_lines", tmp_path / "in" / "matrix")
    report = quality.audit_files(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    quarantine = spark.read.parquet(f"{tmp_path}/out/quarantine")

    rejected_sql = (
        f"FROM feature_lines ANTI JOIN ({files_sql.EXAMPLES}) USING (line_id)"
    )
    expected_sql = f"SELECT line_no, line FROM ({rejected_sql})"
    assert_matches_sql(quarantine.select("line_no", "line"), awkward_dir, expected_sql)
    assert sum(row.n_rejected for row in report.collect()) == quarantine.count()
