"""Tests for listing, reading and unpacking text files."""

import gzip

import pytest

from isotherm import read_archive, read_observations, summarize
from isotherm.sources.archive import list_files, read_lines, read_numbered_lines
from isotherm.sources.unpacking import unpack_archive
from tests.support import (
    GOLDEN_ARCHIVE,
    GOLDEN_SUMMARIES,
    make_df,
    collect_rows,
    write_files,
)


def test_reads_plain_and_compressed_files(spark, golden_archive):
    assert (
        collect_rows(summarize(read_observations(spark, golden_archive)))
        == GOLDEN_SUMMARIES
    )


def test_file_is_read_once_per_matching_path(spark, tmp_path):
    root = write_files(
        tmp_path, {"a/1": ["a1"], "a/2": ["a2"], "a/b/3": ["b3"], "ab/4": ["ab4"]}
    )
    paths = [f"{root}/{path}" for path in ("a/1", "a", "a/b/", "a/b", "ab", "*/2")]
    counts = collect_rows(read_lines(spark, paths).groupBy("line").count())
    assert counts == [("a1", 2), ("a2", 2), ("ab4", 1), ("b3", 3)]


def test_preserves_special_characters_in_paths(spark, tmp_path):
    root = write_files(
        tmp_path, {"year=1 a/1880 [x]+5%.csv": ["line"], "_skipped": ["hidden"]}
    )
    assert collect_rows(read_lines(spark, root), "folder", "file_name", "line") == [
        (f"file:{root}/year=1 a", "1880 [x]+5%.csv", "line")
    ]


def test_hidden_folder_is_read_only_when_passed_explicitly(spark, tmp_path):
    root = write_files(tmp_path, {"1880.csv": ["shown"], "_set_aside/1": ["hidden"]})
    assert (
        collect_rows(read_lines(spark, [root, f"{root}/*"]), "line") == [("shown",)] * 2
    )
    assert collect_rows(read_lines(spark, f"{root}/_set_aside"), "line") == [
        ("hidden",)
    ]


@pytest.mark.parametrize("missing", ["nothing", "19*.csv"])
def test_raises_if_any_path_is_missing(spark, golden_archive, missing):
    with pytest.raises(FileNotFoundError):
        read_lines(spark, [golden_archive, f"{golden_archive}/{missing}"])


def test_files_outside_year_range_are_not_opened(spark, tmp_path):
    archive = write_files(tmp_path, GOLDEN_ARCHIVE)
    for name in ("1879.csv.gz", "1882.csv.gz", "notes.gz"):
        (tmp_path / name).write_text("Made up for the test: this is not gzip.")
    year_counts_df = read_archive(spark, archive, (1880, 1881)).groupBy("year").count()
    assert collect_rows(year_counts_df) == [(1880, 9), (1881, 3)]


def test_line_numbers_are_contiguous_across_file_splits(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", "700")
    configure("spark.sql.files.openCostInBytes", "1")
    files = {
        "1880.csv": range(1, 901),
        "1881.csv.gz": range(1, 301),
        "1882.csv": range(1, 4),
    }
    root = write_files(tmp_path / "main", files)
    numbered_lines = collect_rows(
        read_numbered_lines(spark, [root, root, f"{root}/1880.csv"])
    )
    assert numbered_lines == [
        (f"file:{root}", name, n, str(n)) for name in files for n in files[name]
    ]


def test_unpacking_restores_files_byte_for_byte(spark, tmp_path):
    lines = [("main", "1880.csv", *line) for line in ((2, ""), (3, " é "), (1, "a"))]
    lines.append(("resent", "1880.csv.gz", 1, "b"))
    folders = unpack_archive(make_df(spark, "archive_lines", lines), f"{tmp_path}/out")
    assert folders == {name: f"{tmp_path}/out/{name}" for name in ("main", "resent")}
    assert (tmp_path / "out/main/1880.csv").read_bytes() == "a\n\n é \n".encode()
    assert gzip.decompress((tmp_path / "out/resent/1880.csv.gz").read_bytes()) == b"b\n"


def test_large_file_is_unpacked_in_pieces_and_read_as_one_file(spark, tmp_path):
    names = ("1880.csv", "1881.csv.gz")
    lines = [("main", name, n, f"line {n}") for name in names for n in range(1, 25)]
    target = f"{tmp_path}/out"
    unpack_archive(make_df(spark, "archive_lines", lines), target, lines_per_piece=2)
    assert [len(pieces) for pieces in list_files(spark, target).values()] == [12, 12]
    folder = f"file:{target}/main"
    assert collect_rows(read_numbered_lines(spark, target)) == [
        (folder, *line[1:]) for line in lines
    ]


def test_unpacking_prevents_path_traversal(spark, tmp_path):
    # Synthetic folder and file names that attempt path traversal.
    lines = [("..", "../escaped", 1, "a"), ("", "", 1, "b")]
    unpack_archive(make_df(spark, "archive_lines", lines), f"{tmp_path}/inner/out")
    assert [path.name for path in (tmp_path / "inner").iterdir()] == ["out"]
    assert collect_rows(read_lines(spark, f"{tmp_path}/inner/out"), "line") == [
        ("a",),
        ("b",),
    ]
