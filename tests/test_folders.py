"""Real files in folders give the same rows as files held in a table."""

import os
from collections import Counter

import pytest

from spanscope.plans import text
from spanscope.sources.text import read_folder


@pytest.fixture(scope="module")
def laid_out(spark, data_root, tmp_path_factory):
    """The files of the text table, by format, as files with the same times."""
    base, data_dir = tmp_path_factory.mktemp("files"), f"{data_root}/sf0.01"
    for r in spark.read.parquet(f"{data_dir}/text_files.parquet").collect():
        path = base / ("logs" if r.file_format == "log" else "people") / r.path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(r.content.encode())
        os.utime(path, (r.modified_at.timestamp(),) * 2)
    return data_dir, base


def test_lines_of_a_folder_cut_into_splits(spark, laid_out):
    data_dir, base = laid_out
    want = Counter(tuple(r) for r in text.text_scan(spark, data_dir).collect())
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for split in (size, "3000"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        try:
            found = text.text_scan(spark, data_dir, str(base / "logs")).collect()
            lengths = text.text_line_lengths(spark, data_dir, str(base / "logs")).count()
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        assert Counter((r.path.split("/logs/")[1], r.line_no, r.line) for r in found) == want and lengths == len(found)


def test_people_from_a_folder(spark, laid_out):
    data_dir, base = laid_out
    assert Counter(text.people_file_merge(spark, data_dir, str(base / "people")).collect()) == Counter(text.people_file_merge(spark, data_dir).collect())


def test_formats_and_names(spark, tmp_path):
    names = {"a b.JSON": "json", "c.txt": "log", "d": "log", "e%20+.csv": "csv"}
    for name in names:
        (tmp_path / name).write_text("x\n")
    assert {r.path.rsplit("/", 1)[1]: r.file_format for r in read_folder(spark, str(tmp_path)).collect()} == names
