"""Tests that saved response folders are read in full, in few tasks, with any listing method."""

from pyarrow import fs

from skillmill.sources import folders
from skillmill.sources.captures import read_saved_responses
from tests.support.tables import assert_rows_equal, collect_rows


def write_files(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)


def test_small_files_use_few_partitions_and_bypass_spark_file_listing(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    file_ids = range(100 * cores)
    write_files(
        tmp_path, {f"{file_id}.json": str(file_id).encode() for file_id in file_ids}
    )
    responses_df = read_saved_responses(spark, str(tmp_path), "body").select(
        "file_name", "body"
    )
    assert responses_df.rdd.getNumPartitions() <= cores
    assert [file for file in responses_df.inputFiles() if file.endswith(".json")] == []
    assert_rows_equal(
        responses_df, [(f"{file_id}.json", str(file_id)) for file_id in file_ids]
    )


def test_folder_path_and_glob_return_same_rows(spark, tmp_path):
    # File names and contents are synthetic, including the invalid UTF-8.
    visible = {
        "1.json": b"a\r\nb",
        "x/1.json": b"\xff{",
        "x/y=1/я %41.html": b"",
        "z.gz": b"z",
    }
    hidden = dict.fromkeys(
        ["_SUCCESS", ".draft", "_temporary/2.json", "3.json._COPYING_"], b"x"
    )
    write_files(tmp_path / "saved 100%", visible | hidden)
    responses_df = read_saved_responses(spark, f"{tmp_path}/saved 100%/", "body")
    assert_rows_equal(
        responses_df.select("file_name", "body"),
        [("1.json", "a\r\nb"), ("1.json", "�{"), ("я %41.html", ""), ("z.gz", "z")],
    )
    assert_rows_equal(
        responses_df,
        collect_rows(read_saved_responses(spark, f"{tmp_path}/saved*", "body")),
    )


def test_local_and_non_local_filesystems_list_same_entries(tmp_path):
    write_files(tmp_path / "saved", {"1.json": b"", "x/2.json": b"{}"})
    local_fs = fs.LocalFileSystem()
    subtree_fs = fs.SubTreeFileSystem(str(tmp_path), local_fs)
    for filesystem, path in [(local_fs, f"{tmp_path}/saved"), (subtree_fs, "saved")]:
        assert sorted(folders._iter_folder_entries(filesystem, path)) == [
            ("1.json", False),
            ("x", True),
        ]
