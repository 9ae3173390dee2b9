import shutil

import pytest

from rivulet.operators.records import parse_table
from rivulet.sources.tables import SOURCE_TABLES, TABLE_TAGS
from rivulet.sources.text import read_lines, read_tbl
from rivulet.streaming.sources import stream_source


def test_read_tbl_drops_trailing_column(spark, tmp_path):
    # Made-up nation rows in TPC-H text form, each ending with a pipe.
    path = tmp_path / "nation.tbl"
    path.write_text('0|ALGERIA|0| haggle, "quoted" |\n3|CANADA|1||\n')
    rows = read_tbl(spark, str(path), "nation").orderBy("n_nationkey").collect()
    assert [tuple(r) for r in rows] == [(0, "ALGERIA", 0, ' haggle, "quoted" '),
                                        (3, "CANADA", 1, None)]


def test_read_lines_keeps_order(spark, tmp_path):
    path = tmp_path / "replay.txt"
    path.write_text("b|25|nation\na|50|orders\n")
    rows = read_lines(spark, str(path)).orderBy("line_no").collect()
    assert [r.line for r in rows] == ["b|25|nation", "a|50|orders"]


def test_streams_read_files_folders_and_a_mix(spark, sf, tmp_path):
    counts = {}
    for layout in ("files", "folders", "mixed"):
        for i, tag in enumerate(TABLE_TAGS):
            name = f"{SOURCE_TABLES[tag]}.parquet"
            (tmp_path / layout).mkdir(exist_ok=True)
            if layout == "files" or layout == "mixed" and i % 2:
                shutil.copy(f"{sf}/{name}", tmp_path / layout / name)
            else:
                spark.read.parquet(f"{sf}/{name}").repartition(3).write.parquet(str(tmp_path / layout / name))
            q = (stream_source(spark, str(tmp_path / layout), tag).writeStream.format("memory")
                 .queryName(f"{layout}_{tag}").trigger(availableNow=True).start())
            q.awaitTermination()
            counts[layout, tag] = spark.table(f"{layout}_{tag}").count()
    assert all(counts[layout, tag] == counts["files", tag] > 0 for layout, tag in counts)


def test_a_missing_table_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="src_orders"):
        stream_source(spark, str(tmp_path), "orders")


def test_slices_outside_the_four_count_only_where_asked(spark):
    lines = spark.createDataFrame([(0, "3|CANADA|1||30|nation")], "line_no bigint, line string")
    assert parse_table(lines, "nation").count() == 0
    assert parse_table(lines, "nation", any_slice=True).first().slice == 30
