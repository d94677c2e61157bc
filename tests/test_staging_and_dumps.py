import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ridgeline.plans import dumps, staging
from ridgeline.sources.dumps import literal_record, parse_dump_lines

PRODUCT_FEED = ("dump_date date, asin string, title string, price double, imurl string, "
                "related map<string,array<string>>, salesrank map<string,bigint>, categories array<array<string>>, "
                "brand string, description string")
D = dt.date(2024, 1, 1)


def product(**kw):
    row = dict(dump_date=D, asin="P1", title="café", price=5.0, imurl=None, related=None, salesrank=None,
               categories=[["A", "B"], ["C"]], brand=None, description=None)
    row.update(kw)
    return row


def stage(spark, rows):
    return staging.stage_products(spark.createDataFrame(rows, PRODUCT_FEED)).collect()


def test_product_staging_rules(spark):
    rows = stage(spark, [
        product(),
        product(asin="P2", price=None), product(asin="P3", price=float("nan")),
        product(asin="P4", title=""), product(asin="P5", categories=[[]]), product(asin="P6", categories=[]),
        product(asin="P7", title="a\x00b"), product(asin="P8", categories=None),
    ])
    got = {r["asin"]: r for r in rows}
    assert set(got) == {"P1", "P4", "P5", "P6", "P7"}
    assert got["P1"]["title"] == "café" and got["P1"]["category"] == "A" and got["P1"]["brand"] is None
    assert got["P4"]["title"] == ""
    assert got["P5"]["category"] is None and got["P6"]["category"] is None
    assert got["P7"]["title"] == "a�b"
    assert json.loads(got["P1"]["raw_categories"]) == [["A", "B"], ["C"]]


def test_reordered_map_keys_give_the_same_text(spark):
    a = product(related={"also_bought": ["X"], "also_viewed": ["Y"]})
    b = product(related={"also_viewed": ["Y"], "also_bought": ["X"]})
    r1, r2 = stage(spark, [a]), stage(spark, [b])
    assert r1[0]["related"] == r2[0]["related"]


def test_review_time_is_utc_and_date_key(spark):
    from ridgeline.functions.dates import date_key, epoch_seconds_to_ntz
    df = spark.createDataFrame([(1388534399,), (1388534400,)], "s bigint")
    out = df.select(epoch_seconds_to_ntz("s").alias("t")).select("t", date_key("t").alias("k")).collect()
    assert [r["k"] for r in out] == [20131231, 20140101]
    assert out[1]["t"] == dt.datetime(2014, 1, 1)


def test_validate_counts_first_failing_check(spark):
    rows = [product(asin=None, title=None), product(title=None, categories=None), product(price=float("nan"))]
    feed = spark.createDataFrame(rows, PRODUCT_FEED)
    got = {(r["reason"], r["rows"]) for r in staging.validate_feed(feed, staging.product_reject_reason()).collect()}
    assert got == {("asin", 1), ("title", 1), ("price", 1)}


@pytest.mark.parametrize("line,want", [
    ("{'asin': 'P1', 'title': 'caf\\xe9', 'categories': [['A', 'B'], ['C']], 'price': 5}",
     {"asin": "P1", "title": "café", "categories": [["A", "B"], ["C"]], "price": 5}),
    ("{u'asin': u'P2', 'brand': None, 'n': null, 'ok': true}", {"asin": "P2", "brand": None, "n": None, "ok": True}),
    ('{"asin": "P3", "title": "a\\u0000b"}', {"asin": "P3", "title": "a\x00b"}),
    ("  {'asin': 'P4'}\r", {"asin": "P4"}),
])
def test_literal_lines_parse(line, want):
    assert json.loads(literal_record(line)) == want


# Made-up junk lines for the test, deliberately not records.
@pytest.mark.parametrize("line", [
    "{'asin': 'P1', 'title': 'trunc",           # truncated
    "{'asin': str(1)}",                          # a call: never evaluated
    "{'asin': __import__('os').getcwd()}",
    "null", "}", "", "<html>", "﻿", "[1, 2]", "{'a': {1, 2}}",
])
def test_non_records_are_rejected(line):
    assert literal_record(line) is None


def test_parse_dump_lines_jvm_and_python_paths_agree(spark):
    lines = spark.createDataFrame([
        ("products-x.gz", 1, '{"asin": "P1", "price": 1.5, "related": {"b": ["x"], "a": []}}'),
        ("products-x.gz", 2, "{'asin': 'P1', 'price': 1.5, 'related': {'b': ['x'], 'a': []}}"),
        ("products-x.gz", 3, "{'asin': 'P1'"),
    ], "file_name string, line_no bigint, line string")
    got = {r["line_no"]: r for r in parse_dump_lines(lines).collect()}
    assert json.loads(got[1]["record"]) == json.loads(got[2]["record"])
    assert got[1]["parsed"] and got[2]["parsed"] and not got[3]["parsed"] and got[3]["record"] is None


def test_ingest_product_lines(spark, tmp_path):
    lines = spark.createDataFrame([
        ("products-a.gz", 1, "{'asin': 'P1', 'title': 'caf\\xe9', 'categories': [['A', 'B'], ['C']], 'price': 5, "
                             "'imUrl': 'u', 'salesRank': {'A': 3}}"),
        ("products-a.gz", 2, "{'asin': 'P2', 'title': 'x', 'categories': [['A']]}"),   # no price: dropped
        ("products-a.gz", 3, "{'asin': 'P3', 'title': '', 'categories': [[]], 'price': 1.0}"),
        ("products-a.gz", 4, "not a record"),
        ("reviews-a.gz", 1, "{'asin': 'P9'}"),
    ], "file_name string, line_no bigint, line string")
    out = dumps.ingest_dump(lines, "products", str(tmp_path / "stage"), str(tmp_path / "rejects"))
    first = sorted(map(tuple, out.collect()))
    got = {r["line_no"]: r for r in out.collect()}
    assert set(got) == {1, 3}
    assert got[1]["title"] == "café" and got[1]["price"] == 5.0 and got[1]["category"] == "A"
    assert got[1]["imurl"] == "u" and json.loads(got[1]["salesrank"]) == {"A": 3}
    assert got[3]["category"] is None and got[3]["title"] == ""
    rejects = spark.read.parquet(str(tmp_path / "rejects")).collect()
    assert [(r["line_no"], r["reason"]) for r in rejects] == [(4, "not_a_record")]
    again = dumps.ingest_dump(lines, "products", str(tmp_path / "stage"), str(tmp_path / "rejects"))
    assert sorted(map(tuple, again.collect())) == first


def test_slice_counts_lines_before_dropping(spark):
    rows = [("products-a.gz", i, "{'asin': 'P%d', 'title': 't', 'categories': [['A']], 'price': 1}" % i)
            for i in range(1, 6)]
    rows[2] = ("products-a.gz", 3, "{'asin': 'P3'}")   # line 3 has no title
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = sorted((r["line_no"], r["kept"]) for r in dumps.slice_dump_lines(lines, 1, 3).collect())
    assert got == [(2, True), (3, False), (4, True)]
    assert [r["line_no"] for r in dumps.slice_dump_lines(lines, 1, 0).collect()] != []
    assert sorted(r["line_no"] for r in dumps.slice_dump_lines(lines, 1, 0).collect()) == [2, 3, 4, 5]
    assert dumps.slice_dump_lines(lines, 10, 3).count() == 0


def test_gzip_files_are_numbered_from_one(spark, tmp_path):
    import gzip
    from ridgeline.sources.dumps import read_dump_files
    for name, n in [("products-2024-01-01-00000.gz", 3), ("products-2024-01-02-00000.gz", 2)]:
        with gzip.open(tmp_path / name, "wt") as f:
            for i in range(n):
                f.write("{'asin': 'P%d'}\n" % i)
    got = sorted((r["file_name"], r["line_no"], r["line"]) for r in read_dump_files(spark, str(tmp_path)).collect())
    assert [g[:2] for g in got] == [("products-2024-01-01-00000.gz", 1), ("products-2024-01-01-00000.gz", 2),
                                    ("products-2024-01-01-00000.gz", 3), ("products-2024-01-02-00000.gz", 1),
                                    ("products-2024-01-02-00000.gz", 2)]
    assert got[0][2] == "{'asin': 'P0'}"


def test_a_file_read_in_several_splits_is_numbered_through(spark, tmp_path):
    from ridgeline.session import session_conf
    from ridgeline.sources.dumps import number_lines
    for name, lines in (("a +b.txt", 400), ("b.txt", 90)):
        (tmp_path / name).write_text("".join(f"{name} {n} {'x' * (n % 37)}\n" for n in range(1, lines + 1)))
    with session_conf(spark, {"spark.sql.files.maxPartitionBytes": "1000", "spark.sql.files.openCostInBytes": "1"}):
        text = spark.read.text(str(tmp_path))
        assert text.rdd.getNumPartitions() > 10
        rows = number_lines(text).collect()
    assert len(rows) == 490
    assert all(r.line.startswith(f"{r.file_name} {r.line_no} ") for r in rows)


def test_infer_schema_kinds(spark):
    lines = spark.createDataFrame([
        ("products-a.gz", 1, "{'asin': 'P1', 'price': 5, 'Brand': None}"),
        ("products-a.gz", 2, '{"asin": "P2", "price": "cheap", "categories": [["A"]]}'),
        ("reviews-a.gz", 1, "{'reviewerID': 'R', 'helpful': [1, 2]}"),
    ], "file_name string, line_no bigint, line string")
    got = {(r["kind"], r["column_name"]): (r["lines"], r["kinds"]) for r in dumps.infer_dump_schema(lines).collect()}
    assert got[("products", "price")] == (2, ["number", "string"])
    assert got[("products", "brand")] == (1, ["null"])
    assert got[("products", "categories")] == (1, ["array"])
    assert got[("reviews", "reviewerid")] == (1, ["string"])


def test_literal_parser_ships_without_the_package(tmp_path):
    # Python workers may not have this package installed: the UDF must carry its code.
    import os
    import subprocess
    import sys
    from pyspark import cloudpickle
    from ridgeline.sources.dumps import literal_record_udf
    payload = cloudpickle.dumps(literal_record_udf.func)
    code = ("import pickle, sys, pandas as pd; f = pickle.loads(sys.stdin.buffer.read()); "
            "print(f(pd.Series([\"{'a': u'caf\\\\xe9'}\", 'junk']))[0])")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", code], input=payload, capture_output=True, cwd=tmp_path, env=env,
                         timeout=120)
    assert out.returncode == 0, out.stderr.decode()
    assert json.loads(out.stdout.decode().strip()) == {"a": "café"}


def test_gzip_dumps_stage_like_the_line_table(spark, sf001, tmp_path):
    import gzip
    from ridgeline.sources.dumps import read_dump_files
    table = spark.read.parquet(f"{sf001}/dump_lines.parquet")
    by_file = {}
    for r in table.select("file_name", "line_no", "line").collect():
        by_file.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    for name, rows in by_file.items():
        with gzip.open(tmp_path / name, "wb") as f:
            for _, line in sorted(rows):
                f.write(line.encode("utf-8") + b"\n")
    from_files = read_dump_files(spark, str(tmp_path))
    assert from_files.count() == table.count()
    for kind in ["products", "reviews"]:
        a = dumps.ingest_dump(from_files, kind)
        b = dumps.ingest_dump(table, kind)
        cols = [c for c in a.columns]
        assert a.count() == b.count() > 0
        assert a.select(*cols).exceptAll(b.select(*cols)).count() == 0
