"""Single bad records must not stop a load, and tables may be folders of part files. All bad records are made up."""

import json

import pytest

from ridgeline.functions.dates import epoch_seconds_to_ntz
from ridgeline.functions.trades import decode_messages, stored_trades
from ridgeline.sources.dumps import parse_dump_lines

GOOD = {"trade_seq": 1, "timestamp": 1_768_000_000_000, "price": 2.5, "amount": 0.0, "instrument_name": "A"}


def test_text_after_a_message_is_rejected(spark):
    good = json.dumps(GOOD)
    values = {good: None, f" {good}\n": None, f"{good} junk": "not_json", good * 2: "not_json", f"{good},{good}": "not_json",
              f"{good}]": "not_json", "{}": "bad_fields", "null": "not_json", json.dumps(GOOD | {"timestamp": 10**17}): "bad_fields"}
    messages = spark.createDataFrame([(v.encode(),) for v in values], "value binary")
    decoded = decode_messages(messages)
    assert {r.text: r.reason for r in decoded.collect()} == values
    assert stored_trades(decoded, []).count() == 2


def test_dump_lines_with_text_after_the_record_or_halved_characters(spark):
    lines = {"{'asin': 'a'} junk": None, '{"asin": "a"} {"asin": "b"}': None, '{"asin": "a"}junk': None,
             r"{u'asin': u'😀'}": "😀", r"{u'asin': u'\ud83d'}": "�", '{"asin": "a"}\r': "a"}
    found = parse_dump_lines(spark.createDataFrame([(x,) for x in lines], "line string")).collect()
    assert {r.line: json.loads(r.record)["asin"] if r.parsed else None for r in found} == lines


def test_times_outside_the_calendar_are_null(spark):
    found = spark.createDataFrame([(0,), (10**15,), (-(10**15),), (None,)], "t bigint").select(epoch_seconds_to_ntz("t")).collect()
    assert [r[0] is None for r in found] == [False, True, True, True]


def test_sketched_counts_stay_within_five_per_cent(spark, data_root):
    from pyspark.sql import functions as F

    from ridgeline.plans.staging import approx_reviewers_per_product, stage_reviews

    staged = stage_reviews(spark.read.parquet(f"{data_root}/sf0.1/review_feed.parquet")).select("asin", "reviewer_id").persist()
    exact = staged.groupBy("asin").agg(F.count_distinct("reviewer_id").alias("n"))
    off = approx_reviewers_per_product(staged).join(exact, "asin").where(F.abs(F.col("approx_reviewers") - F.col("n")) > 0.05 * F.col("n"))
    assert off.count() == 0
    staged.unpersist()
