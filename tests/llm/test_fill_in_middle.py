"""Fill-in-the-middle examples on small made-up texts."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridgeline.llm.fill_in_middle import RankIndex, fill_in_middle, restored_text

ODD_TEXTS = [None, "", " ", "a", "has a <S> marker", "日本語 テスト 😀 and English", "\x00<\x01 é\x85ß", "<P", "S>"]


def expected(doc_id, text, seed=1, plain_percent=10, suffix_first_percent=20):
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 100 - plain_percent:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < suffix_first_percent:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_plain_slicing_and_restore(spark):
    rng = random.Random(5)
    letters = "ab c\nдяж日本😀é<PSM>"
    texts = ODD_TEXTS + ["".join(rng.choice(letters) for _ in range(rng.randrange(1, 400))) for _ in range(150)]
    texts += ["абв" * 120_000 + "xyz" * 90_000 + "😀 " * 50_000]
    rows = [(i, t, "extra") for i, t in enumerate(texts)]
    rows += [rows[-2], (None, "no id at all", "extra")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    examples = fill_in_middle(docs)
    found = examples.select("*", restored_text(F.col("output"), F.col("form")).alias("restored")).collect()
    assert len(found) == len(rows)
    by_id = {r[0]: r[1] for r in rows}
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, by_id[r.doc_id])
        assert r.restored == (by_id[r.doc_id] or "")
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_other_markers_and_shares(spark):
    docs = spark.createDataFrame([(i, f"text number {i}") for i in range(50)], "doc_id long, text string")
    markers = ("[pre]", "[suf]", "[mid]")
    found = fill_in_middle(docs, plain_percent=0, suffix_first_percent=100, markers=markers)
    for r in found.select("*", restored_text(F.col("output"), F.col("form"), markers).alias("restored")).collect():
        assert r.form == "spm" and r.output.startswith("[suf]") and r.restored == f"text number {r.doc_id}"
    for wrong in (("<a>", "<a>", "<b>"), ("", "x", "y"), ("ab", "bc", "d"), ("ab", "abc", "d")):
        with pytest.raises(ValueError):
            fill_in_middle(docs, markers=wrong)


def test_rank_index_is_exact_and_small():
    rng = np.random.default_rng(1)
    widths = np.concatenate([np.ones(100_000, int), rng.integers(1, 5, 100_000), np.full(70_000, 3), [4] * 300 + [1] * 300])
    offsets = np.append(0, np.cumsum(widths))
    index = RankIndex(offsets, np.array([0, 100_000, 100_000]))
    assert (index.lookup(np.arange(len(offsets))) == offsets).all()
    assert len(index.knots) < len(offsets) / 100
    assert RankIndex(np.array([0]), np.array([0])).lookup(np.array([0, 0])).tolist() == [0, 0]
