"""Loading CSV files from a folder; all file contents are made up for the tests."""

import pytest

from daycast.sources import csv_folder, landed_csv

HEAD = "ACPT_DATE,key,DCLR_USD_PRC"


def write(folder, name, text):
    (folder / name).parent.mkdir(parents=True, exist_ok=True)
    (folder / name).write_bytes(text.encode())


@pytest.fixture
def landing(tmp_path):
    folder = tmp_path / "land ing+[1]"
    write(folder, "a/one.csv", f"{HEAD}\n2018-01-02 10:00:00,k1,5\n\n2018-01-03,k1,x\n1,2\n")
    write(folder, "a/two words+é.csv", "﻿key,ACPT_DATE,DCLR_USD_PRC\r\nk2,2018-02-01,7\r\nk2,01/02/2018,8\r\n")
    write(folder, "b/only header.csv", HEAD)
    write(folder, "b/empty.csv", "")
    write(folder, "b/notes.txt", "no data")
    return folder


def report(spark, table):
    return {r.file_name: tuple(r)[1:6] for r in csv_folder.loaded_files(spark, table).collect()}


WANTED = {
    "a/one.csv": (3, 2, 1, 0, 1),
    "a/two words+é.csv": (2, 2, 0, 1, 2),
    "b/only header.csv": (0, 0, 0, 0, 0),
    "b/empty.csv": (0, 0, 0, 0, 0),
}


def test_each_file_is_loaded_once(spark, landing, tmp_path):
    table, before = str(tmp_path / "table"), set(landing.rglob("*"))
    assert csv_folder.load_folder(spark, str(landing), table) == 4
    assert report(spark, table) == WANTED
    write(landing, "c/late.csv", f"{HEAD}\n2018-03-01 00:00:01,k3,9")
    assert csv_folder.load_folder(spark, str(landing), table) == 1
    assert csv_folder.load_folder(spark, str(landing), table) == 0
    assert report(spark, table) == WANTED | {"c/late.csv": (1, 1, 0, 0, 1)}
    rows = {(r.file_name, r.line_no, r.key, r.price) for r in csv_folder.observations(spark, table).collect()}
    assert rows == {("a/one.csv", 2, "k1", 5.0), ("a/one.csv", 4, "k1", None), ("a/two words+é.csv", 2, "k2", 7.0), ("a/two words+é.csv", 3, "k2", 8.0), ("c/late.csv", 2, "k3", 9.0)}
    assert {(r.line_no, r.reason) for r in csv_folder.quarantined(spark, table).collect()} == {(5, "field_count"), (3, "bad_time")}
    assert before <= set(landing.rglob("*"))


def test_a_stop_before_the_record_loses_and_repeats_nothing(spark, landing, tmp_path, monkeypatch):
    table, folder = str(tmp_path / "table"), str(landing)

    def stop(*_, **__):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(csv_folder, "write_version", stop)
        with pytest.raises(KeyboardInterrupt):
            csv_folder.load_folder(spark, folder, table)
    assert report(spark, table) == {}
    assert csv_folder.load_folder(spark, folder, table) == 4
    assert report(spark, table) == WANTED and csv_folder.observations(spark, table).count() == 4


def test_lines_of_a_file_in_many_blocks_keep_their_numbers(spark, tmp_path):
    lines = [f"line {i}" + "x" * (i % 50) for i in range(3000)]
    write(tmp_path / "in", "large.csv", "\n".join(lines))
    old = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for name in old:
        spark.conf.set(name, "9000")
    got = csv_folder.read_lines(spark, str(tmp_path / "in"), [str(tmp_path / "in/large.csv")], str(tmp_path / "staged"))
    assert sorted((r.line_no, r.line) for r in got.collect()) == list(enumerate(lines, 1))
    assert spark.read.parquet(str(tmp_path / "staged")).select("block").distinct().count() > 5
    for name, value in old.items():
        spark.conf.set(name, value)
