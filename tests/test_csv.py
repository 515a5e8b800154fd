import datetime as dt

from daycast.sources import landed_csv

# Made-up landed files: a reordered header, a byte-order mark, carriage
# returns, quoted fields and broken lines.
LINES = [
    ("a.csv", 1, "ACPT_DATE,key,DCLR_USD_PRC"),
    ("a.csv", 2, "2018-01-02 10:00:00,847130-CN,12.50"),
    ("a.csv", 3, "2018-01-03,\"847130-CN\",\"1,980.00\""),
    ("a.csv", 4, ",850496-TR,"),
    ("a.csv", 5, ""),
    ("a.csv", 6, "2018-01-04 10:00:00,847130-CN"),
    ("a.csv", 7, "03/01/2018,847130-CN,5"),
    ("a.csv", 8, "2018-02-30,847130-CN,5"),
    ("a.csv", 9, "2018-01-05 00:00:00,\"say \"\"hi\"\"\",7,extra"),
    ("b.csv", 1, "﻿key,DCLR_USD_PRC,ACPT_DATE\r"),
    ("b.csv", 2, "760612-TR,  3.5 ,2018-01-06 08:30:00\r"),
    ("b.csv", 3, "\"say \"\"hi\"\"\",Infinity,2018-01-07\r"),
]


def test_scan_and_quarantine(spark):
    lines = spark.createDataFrame(LINES, "file_name string, line_no bigint, line string")
    got = {(r.file_name, r.line_no): r for r in landed_csv.scan(lines).collect()}
    assert set(got) == {("a.csv", n) for n in (2, 3, 4, 7, 8)} | {("b.csv", 2), ("b.csv", 3)}
    assert got[("a.csv", 2)].acpt_date == dt.datetime(2018, 1, 2, 10) and got[("a.csv", 2)].price == 12.5
    assert got[("a.csv", 3)].key == "847130-CN" and got[("a.csv", 3)].price is None
    assert got[("a.csv", 4)].acpt_date is None and got[("a.csv", 4)].key == "850496-TR"
    assert got[("a.csv", 7)].acpt_date is None and got[("a.csv", 8)].acpt_date is None
    assert got[("b.csv", 2)].key == "760612-TR" and got[("b.csv", 2)].price == 3.5
    assert got[("b.csv", 2)].acpt_date == dt.datetime(2018, 1, 6, 8, 30)
    assert got[("b.csv", 3)].key == 'say "hi"' and got[("b.csv", 3)].price == float("inf")
    bad = {(r.file_name, r.line_no): r.reason for r in landed_csv.quarantine(lines).collect()}
    assert bad == {("a.csv", 6): "field_count", ("a.csv", 9): "field_count", ("a.csv", 7): "bad_time", ("a.csv", 8): "bad_time"}


def test_unusual_lines(spark):
    # Made-up lines: a very long quoted field, a leap second, a line break inside a key, two carriage returns.
    long_key = "".join('""x' for _ in range(25_000))
    rows = [
        ("c.csv", 1, "ACPT_DATE,key,DCLR_USD_PRC"),
        ("c.csv", 2, f'2018-01-02,"{long_key}",1'),
        ("c.csv", 3, "2018-01-02 10:59:60,a,1"),
        ("c.csv", 4, '2018-01-02,"a\rb\u2028c",1'),
        ("c.csv", 5, "2018-01-02,a,1\r\r"),
        ("c.csv", 6, "1,2018-01-02,k\r\r"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = {r.line_no: r for r in landed_csv.scan(lines).collect()}
    assert got[2].key == '"x' * 25_000 and got[2].price == 1
    assert got[3].acpt_date is None
    assert got[4].key == "a\rb\u2028c"
    fields = {r.line_no: r.f for r in lines.select("line_no", landed_csv.split_fields(landed_csv._strip_cr(lines.line)).alias("f")).collect()}
    assert fields[6] == ["1", "2018-01-02", "k\r"]
    assert {r.line_no: r.reason for r in landed_csv.quarantine(lines).collect()}[3] == "bad_time"
