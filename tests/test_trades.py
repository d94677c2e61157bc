import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

TOPIC = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
T0 = dt.datetime(2026, 1, 15, 12, 0, 0)


def trade(seq, price=100.0, amount=1.0, ts_ms=1768478400000, inst="BTC-PERPETUAL", **extra):
    d = {"trade_seq": seq, "trade_id": str(seq), "timestamp": ts_ms, "price": price, "mark_price": None,
         "index_price": price, "instrument_name": inst, "amount": amount, "direction": "buy"}
    d.update(extra)
    return json.dumps(d).encode()


def msg(offset, value, partition=0, ts=T0):
    return (None, value, "exchange.trades", partition, offset, ts, 0)


def test_gaps_match_brute_force(spark):
    import random
    rnd = random.Random(3)
    seqs = {"A": sorted(rnd.sample(range(0, 5000), 700)), "B": [5, 6, 7, 10]}
    rows = [(k, s) for k, v in seqs.items() for s in v]
    df = spark.createDataFrame(rows, "instrument_name string, trade_seq bigint")
    from ridgeline.operators.sequences import ordered_gaps
    got = sorted(tuple(r) for r in ordered_gaps(df, "instrument_name", "trade_seq", bucket=64).collect())
    want = sorted((k, a + 1, b - 1, b - a - 1) for k, v in seqs.items() for a, b in zip(v, v[1:]) if b - a > 1)
    assert got == want
