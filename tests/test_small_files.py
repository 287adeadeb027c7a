"""Tests that the cost of ingesting many small files depends on their total size, not the file count."""

from functools import partial

from factloom.session import session_settings
from factloom.sources.folders import read_folder_files
from factloom.sources.landing import land_files
from tests.building import make_files_df, write_files
from tests.comparing import assert_same_rows, n_shuffled


def test_partition_count_scales_with_cores_not_file_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("factloom.sources.folders._BYTES_PER_TASK", 1 << 20)
    num_cores = spark.sparkContext.defaultParallelism
    expected = [(f"{n}/data.csv", b"x" * (n % 5)) for n in range(20 * num_cores)]
    write_files(
        ({"file_path": path, "content": content} for path, content in expected),
        tmp_path,
    )
    files_df = read_folder_files(spark, tmp_path)
    assert files_df.rdd.getNumPartitions() <= 2 * num_cores
    assert_same_rows(files_df.select("file_path", "content"), expected)


def test_land_files_shuffles_cells_once(spark, tmp_path, measure_writes):
    files_df = make_files_df(
        spark,
        {"full.csv": b"a,b\n1,x\n2.5,y\n", "bare.csv": b"a,b\n", "notes.txt": b"text"},
    )
    shuffle_counts = measure_writes(partial(n_shuffled, column="row_label"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        cells_df = land_files(files_df, str(tmp_path)).read("cells")
    assert sum(shuffle_counts) == 4
    expected = [("full.csv", "loaded", "float"), ("full.csv", "loaded", "str")] * 2
    expected += [("bare.csv", "loaded", None), ("notes.txt", "unsupported", None)]
    assert_same_rows(
        cells_df.select("file_path", "outcome", "record_value.kind"), expected
    )
