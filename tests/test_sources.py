from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from starfit.sources import exports, files
from starfit.sources.scratch import (
    materialize,
    releases_scratch,
    create_scratch_folder,
    scratch_scope,
)
from starfit.sources.snapshots import (
    find_latest_snapshot,
    open_latest_snapshot,
    publish_snapshot,
)
from starfit.sources.tables import read_valid_ratings
from tests.support import assert_rows, physical_plan

# Synthetic export lines; the invalid ones are intentionally malformed.
VALID_RATING_LINES = [
    "7::42::3.5::1045071094",
    "7::42::3.5::1045071094",
    " +08 :: 9 :: 5 :: -1 ",
]
INVALID_RATING_LINES = [
    "",
    "   ",
    "7::42",
    "7::42::3::1::web",
    '"7"::42::3::1',
    "7::42::NaN::1",
    "7::42::10::1",
    "7,42,3,1",
]
VALID_MOVIE_LINES = [
    '1::"Quiet, Harbour: é::Drama',
    "01::Zebra::Comedy",
    "2::::",
    "3:: back\\slash\t::b|a ",
    "3:: back\\slash\t::a",
]
INVALID_MOVIE_LINES = ["", "4::Short", "x::Title::Drama", "5::Two::Part::Drama"]


def write_text_files(folder: Path, **lines_by_file: list[str]) -> str:
    folder.mkdir(exist_ok=True)
    for name, lines in lines_by_file.items():
        (folder / f"{name}.dat").write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(folder)


def test_load_ratings_quarantines_invalid_lines_and_is_idempotent(spark, tmp_path):
    input_dir = write_text_files(
        tmp_path / "in", a=VALID_RATING_LINES, b=INVALID_RATING_LINES
    )
    output_dir = str(tmp_path / "out")
    snapshot = exports.load_ratings(spark, input_dir, output_dir)
    expected = [("a.dat", 7, 42, 3.5, 1045071094)] * 2 + [("a.dat", 8, 9, 5.0, -1)]
    assert_rows(exports.select_valid_ratings(snapshot.table("lines")), expected)
    assert_rows(
        exports.select_quarantined_lines(snapshot.table("lines")),
        [("b.dat", line) for line in INVALID_RATING_LINES],
    )
    assert exports.load_ratings(spark, input_dir, output_dir).path == snapshot.path

    write_text_files(tmp_path / "in", c=["1::1::1::1"])
    new_snapshot = exports.load_ratings(spark, input_dir, output_dir)
    assert_rows(
        exports.select_valid_ratings(new_snapshot.table("lines")),
        [*expected, ("c.dat", 1, 1, 1.0, 1)],
    )


def test_load_movies_preserves_text_and_deduplicates_by_item(spark, tmp_path):
    input_dir = write_text_files(
        tmp_path / "in", a=VALID_MOVIE_LINES + INVALID_MOVIE_LINES
    )
    output_dir = str(tmp_path / "out")
    snapshot = exports.load_movies(spark, input_dir, output_dir)
    expected = [
        (1, '"Quiet, Harbour: é', "Drama", 2),
        (2, "", "", 1),
        (3, " back\\slash\t", "a", 2),
    ]
    assert_rows(snapshot.table("movies"), expected)
    assert_rows(
        snapshot.table("quarantine"), [("a.dat", line) for line in INVALID_MOVIE_LINES]
    )
    assert exports.load_movies(spark, input_dir, output_dir).path == snapshot.path


def test_valid_ratings_filter_is_pushed_down_to_parquet_scan(
    spark, standard, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    pushed_filters = physical_plan(read_valid_ratings(spark, standard)).partition(
        "PushedFilters"
    )[2]
    assert (
        "GreaterThanOrEqual(rating,0.5)" in pushed_filters
        and "IsNotNull(ts)" in pushed_filters
    )


def test_failed_publish_leaves_previous_snapshot_readable(spark, tmp_path):
    folder = str(tmp_path)
    assert find_latest_snapshot(spark, folder) is None
    publish_snapshot(spark, folder, {"numbers": spark.range(2)})
    failing_df = spark.range(1).where("isnull(raise_error('lost'))")
    with pytest.raises(SparkRuntimeException):
        publish_snapshot(
            spark, folder, {"numbers": spark.range(5), "broken": failing_df}
        )
    assert open_latest_snapshot(spark, folder).table("numbers").count() == 2

    publish_snapshot(spark, folder, {"numbers": spark.range(3)})
    assert open_latest_snapshot(spark, folder).table("numbers").count() == 3


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_files = materialize(outer_df).inputFiles()
    assert all(
        checkpoint_dir.removeprefix("file:") in path and not files.exists(spark, path)
        for path in scoped_files
    )
    assert outer_df.count() == 3


def test_releases_scratch_deletes_intermediate_tables_and_keeps_result(spark):
    intermediate_dfs = []

    @releases_scratch
    def sum_ids(spark, n: int):
        intermediate_dfs.append(materialize(spark.range(n)))
        return intermediate_dfs[0].selectExpr("sum(id) AS total")

    assert_rows(sum_ids(spark, 4), [(6,)])
    assert not any(
        files.exists(spark, path) for path in intermediate_dfs[0].inputFiles()
    )


def test_create_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_remove_created_folder_rejects_folders_not_created_by_this_run(spark, tmp_path):
    with pytest.raises(PermissionError):
        files.remove_created_folder(spark, str(tmp_path))
    assert tmp_path.exists()


def test_parse_rating_lines_fast_path_skips_per_field_validation(table, monkeypatch):
    # Synthetic lines: valid, an ID that overflows bigint, an out-of-range rating, and one that misses the fast path.
    lines_df = table(
        zip(["07::42::3.5::9", f"{2**63}::1::3::9", "1::1::10::9", "+1::1::3::9"]),
        "raw_line string",
    )
    fast_path_rows = [
        (7, 42, 3.5, 9, True),
        (None, 1, 3.0, 9, False),
        (1, 1, 10.0, 9, False),
    ]
    assert_rows(
        exports.parse_rating_lines(lines_df).drop("raw_line"),
        [*fast_path_rows, (1, 1, 3.0, 9, True)],
    )
    for pattern_name in ("_INTEGER", "_DECIMAL"):
        monkeypatch.setattr(
            f"starfit.functions.text.{pattern_name}", "matches no field"
        )
    assert_rows(
        exports.parse_rating_lines(lines_df).drop("raw_line"),
        [*fast_path_rows, (None, None, None, None, False)],
    )
