"""Corpus operators on small made-up rows, compared with brute force, round trips or held-out accuracy."""

import hashlib
import math
import os
import random
import re
from collections import Counter
from itertools import count

import pytest

from ridgeline.llm import (backoff_lm, byte_bpe, decontaminate, exact_dedup, jaccard_join, language_mixture, page_template, quality,
                           token_counts, toxicity)

ODD_TEXTS = [None, "", " ", "a", "A b\tc", "日本語 テスト 😀", "x" * 40_000, "it's  we'll 12 34\n\n\nend ", "<|endoftext|> a", "\x00\x01 é\x85ß"]


def rows_of(df):
    return [r.asDict() for r in df.collect()]


@pytest.fixture(scope="module")
def docs(spark):
    # An extra column whose name is also one of the results' names; the last row repeats the one before.
    rows = [(i, t, "extra") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[-1]], "doc_id long, text string, score string")


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.limit(0)


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_rank_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def prose(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n))


def test_byte_bpe_equals_rank_encoder_and_round_trips(docs, no_docs, ranks):
    import tiktoken

    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(ranks), special_tokens={})
    encoded = byte_bpe.encode_texts(docs, ranks)
    for row in encoded.collect():
        assert row.ids == plain.encode_ordinary(ODD_TEXTS[row.doc_id] or "")
    for row in byte_bpe.decode_ids(encoded, ranks).collect():
        assert row.text == (ODD_TEXTS[row.doc_id] or "")
    for row in byte_bpe.round_trip_digests(docs, ranks).collect():
        text = ODD_TEXTS[row.doc_id] or ""
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert row.n_tokens == len(plain.encode_ordinary(text))
    assert byte_bpe.encode_texts(no_docs, ranks).count() == 0


def test_token_counts_equal_whole_text_encoding(docs, no_docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    found = rows_of(token_counts.count_tokens(docs, path, limit=3))
    assert len(found) == len(ODD_TEXTS) + 1
    for row in found:
        text = ODD_TEXTS[row["doc_id"]] or ""
        n = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert (row["n_tokens"], row["n_bytes"], row["over_limit"]) == (n, len(text.encode()), n > 3)
    assert token_counts.count_tokens(no_docs, path).count() == 0


def test_exact_duplicates(spark, no_docs):
    rows = [(5, "a  b"), (3, "a\tb"), (4, "a b "), (7, None), (6, ""), (6, ""), (None, "a b"), (9, "c")]
    docs = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "doc_id long, text string, kept int")
    found = rows_of(exact_dedup.exact_duplicates(docs))
    by_id = {r["doc_id"]: r for r in found}
    assert {i: r["keep_id"] for i, r in by_id.items()} == {5: 3, 3: 3, 4: 4, 7: 6, 6: 6, None: 3, 9: 9}
    assert by_id[3]["group_size"] == 3 and by_id[7]["group_size"] == 3
    assert by_id[3]["text_sha256"] == hashlib.sha256(b"a b").hexdigest()
    assert sum(r["kept"] for r in found) == 4
    assert sorted(r.doc_id for r in exact_dedup.drop_exact_duplicates(docs).collect()) == [3, 4, 6, 9]
    assert exact_dedup.exact_duplicates(no_docs).count() == 0


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_jaccard_join_equals_all_pairs(spark, no_docs, words, percent):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = {0: None, 1: "", 2: "one two", 3: "One two"}
    for _ in range(40):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([2, 6, 12, 25, 60, 200]))]
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts[len(texts)] = " ".join(copy)
    sets = {}
    for i, text in texts.items():
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + words]) for k in range(len(w) - words + 1)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            union = len(sets[a] | sets[b])
            if a < b and union and 100 * len(sets[a] & sets[b]) >= percent * union and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, component int")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(docs, words, percent).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}
    assert jaccard_join.near_duplicates(no_docs, words, percent).count() == 0


def test_jaccard_join_stores_less_than_the_texts(spark, tmp_path, monkeypatch):
    folders = count()
    monkeypatch.setattr(jaccard_join, "scratch_path", lambda _, name: f"{tmp_path}/{name}-{next(folders)}")
    rng = random.Random(8)
    texts = [" ".join(str(rng.randrange(10**5)) for _ in range(400)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert jaccard_join.near_duplicates(docs, 5, 80).where("component_id = doc_id").count() == len(texts)
    stored = sum(f.stat().st_size for f in tmp_path.rglob("*.parquet") if f.is_file())
    assert 0 < stored < sum(map(len, texts)) / 2


def test_benchmark_passages_are_found_despite_replaced_words(spark, no_docs):
    rng = random.Random(5)
    vocabulary = [f"word{i}" for i in range(500)]
    items = {i: prose(rng, vocabulary, 30) for i in range(8)}
    items[8], items[9] = None, "too short"
    texts = {i: prose(rng, vocabulary, 80) for i in range(20)}
    for i in range(8):
        passage = items[i].split()
        for at in ((3, 17, 26) if i % 2 else ()):
            passage[at] = "Replaced"
        texts[i] = f"{texts[i]}. {' '.join(passage).upper()}! {texts[i]}"
    texts[30], texts[31] = None, ""
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([*items.items(), (0, items[0])], "item_id long, text string")
    found = decontaminate.find_leaks(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(8)]
    assert sorted(r.doc_id for r in decontaminate.drop_leaks(docs, benchmark).collect()) == [*range(8, 20), 30, 31]
    assert decontaminate.find_leaks(no_docs, benchmark).count() == 0
    assert decontaminate.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_short_benchmark_items_are_found_with_any_word_replaced(spark):
    items = {n: [f"item{n}word{k}" for k in range(n)] for n in (5, 6, 7, 8)}
    texts = {10 * n + at: " ".join(["before", *own[:at], "replaced", *own[at + 1:], "after"]) for n, own in items.items() for at in range(n)}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    benchmark = spark.createDataFrame([(n, " ".join(own)) for n, own in items.items()], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, benchmark).collect()} == {(i, i // 10) for i in texts}


def test_benchmark_passages_are_found_in_documents_without_id(spark):
    passage = " ".join(f"word{i}" for i in range(25))
    docs = spark.createDataFrame([(None, f"so {passage}"), (None, "something else"), (1, "a third text")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, passage)], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, benchmark).collect()] == [(None, 7)]
    assert {r.text for r in decontaminate.drop_leaks(docs, benchmark).collect()} == {"something else", "a third text"}


def test_language_mixture_names_main_language(spark, docs, no_docs):
    rng = random.Random(6)
    words = {"aa": ["kalo", "mikara", "talo", "suora"], "bb": ["schwer", "macht", "nichts", "durch"]}
    train = spark.createDataFrame([(lang, prose(rng, w, 40)) for lang, w in words.items() for _ in range(20)] + [(None, "x"), ("aa", None)],
                                  "lang string, text string")
    model = language_mixture.train_languages(train)
    texts = {0: prose(rng, words["aa"], 30), 1: prose(rng, words["bb"], 30), 2: f"{prose(rng, words['aa'], 60)} {prose(rng, words['bb'], 40)}", 3: "12 !"}
    found = {r.doc_id: r for r in language_mixture.identify_languages(spark.createDataFrame([*texts.items()], "doc_id long, text string"), model).collect()}
    assert [found[i].lang_pred for i in range(4)] == ["aa", "bb", "aa", "und"]
    assert found[2].languages["bb"] == pytest.approx(0.4, abs=0.1)
    odd = {r.doc_id: r for r in language_mixture.identify_languages(docs, model).collect()}
    assert odd[0].lang_pred == odd[1].lang_pred == "und" and all(0 <= r.score <= 1 for r in odd.values())
    nothing = language_mixture.train_languages(train.limit(0))
    assert {r.lang_pred for r in language_mixture.identify_languages(docs, nothing).collect()} == {"und"}
    assert language_mixture.identify_languages(no_docs, model).count() == 0


def test_exact_copies_go_whatever_the_columns_are_called(spark):
    rows = [(1, "a b", 7, "x"), (2, "a  b", 8, "y"), (3, "c", 9, "z"), (3, "d", 9, "z"), (3, "c", 9, "z")]
    kept = exact_dedup.drop_exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string, _id long, __sha256 string"))
    assert sorted(map(tuple, kept.collect())) == [(1, "a b", 7, "x"), (3, "c", 9, "z"), (3, "d", 9, "z")]


def test_a_lexicon_lists_entries_that_few_toxic_texts_hold(spark):
    rows = [(f"dummkopf number{i}", 1) for i in range(3)] + [(f"harmless other{i}", int(i < 900)) for i in range(1000)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, label int"))
    found, _ = lexicon.hits(toxicity.pa.array(["a dummkopf", "harmless"], toxicity.pa.large_string()))
    assert 0 in found[0]


def test_toxicity_learns_insults(spark, docs, no_docs):
    # The insults are made up for the test.
    rng = random.Random(7)
    plain, insults = [f"plain{chr(97 + i)}{chr(98 + i)}" for i in range(20)], ["grobian", "dummkopf", "tor"]
    texts = [(prose(rng, plain, 30) + (" " + prose(rng, insults, 3) if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(400)]
    model = toxicity.train_toxicity(spark.createDataFrame([*texts, (None, 1), ("x", None)], "text string, toxic int"))
    held_out = [(i, prose(rng, plain, 30) + (" " + prose(rng, insults, 2) if i % 2 else "")) for i in range(40)]
    for row in toxicity.score_toxicity(spark.createDataFrame(held_out, "doc_id long, text string"), model).collect():
        assert (row.score >= 0.7) == bool(row.doc_id % 2)
    assert all(0 <= r.score < 0.7 for r in toxicity.score_toxicity(docs, model).collect())
    assert toxicity.score_toxicity(no_docs, model).count() == 0
    untrained = toxicity.train_toxicity(spark.createDataFrame([], "text string, toxic int"))
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(docs, untrained).collect())


def test_every_clean_text_counts_against_a_lexicon_entry(spark):
    # The texts are made up for the test. Each clean text comes in a partition, and so a slice, of its own.
    texts = [("grobian tadel", 1)] * 6 + [(f"tadel clean{i}", 0) for i in range(6)]
    rows = spark.createDataFrame(spark.sparkContext.parallelize(texts, len(texts)), "text string, label int")
    lexicon = toxicity.learn_lexicon(rows)
    # "grobian" whole and by its four beginnings; "tadel" stands in as many clean texts as toxic ones.
    assert sorted(lexicon.kinds.tolist()) == [0, 1, 2, 3, 4]


def test_quality_tells_prose_from_junk(spark, docs, no_docs):
    rng = random.Random(8)
    words = ["".join(rng.choice("aeioubdglmnrst") for _ in range(rng.randrange(2, 9))) for _ in range(400)]
    text = lambda good: prose(rng, words, 60) + "." if good else (rng.choice(words) + " ") * 60
    model = quality.train_quality(spark.createDataFrame([(text(i % 3 > 0), int(i % 3 > 0)) for i in range(300)] + [("x", None)], "text string, quality int"))
    held_out = spark.createDataFrame([(i, text(i % 2)) for i in range(40)], "doc_id long, text string")
    for row in held_out.select("doc_id", quality.quality_score(held_out.text, model).alias("p")).collect():
        assert (row.p >= 0.3) == bool(row.doc_id % 2)
    untrained = quality.train_quality(spark.createDataFrame([], "text string, quality int"))
    for m in (model, untrained):
        assert all(0 <= r[0] <= 1 for r in docs.select(quality.quality_score(docs.text, m)).collect())
    assert no_docs.select(quality.quality_score(no_docs.text, model)).count() == 0


def test_language_model_scores(spark, docs, no_docs):
    rng = random.Random(9)
    words = ["".join(rng.choice("aeioubdglmnrst") for _ in range(rng.randrange(2, 7))) for _ in range(300)]
    texts = [(i, prose(rng, words, 20)) for i in range(200)] + [(200, None), (201, "Totally unseen words")]
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    found = {r.doc_id: r for r in backoff_lm.score_texts(frame, frame.doc_id % 10 != 0).collect()}
    tokens = {i: (t or "").lower().split() + [None] for i, t in texts}
    counts = Counter(w for i, own in tokens.items() if i % 10 for w in own)
    total, distinct = sum(counts.values()), len(counts)
    for i, own in tokens.items():
        row = found[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in own))
        assert row.score < 0
    scored = backoff_lm.score_texts(docs, docs.doc_id >= 0).collect()
    assert len(scored) == len(ODD_TEXTS) + 1 and all(math.isfinite(r.score) for r in scored)
    assert all(r.n_known == 0 and math.isfinite(r.score) for r in backoff_lm.score_texts(docs, docs.doc_id < 0).collect())
    assert backoff_lm.score_texts(no_docs, no_docs.doc_id >= 0).count() == 0


def test_spelling_automaton_is_a_distribution(spark):
    seen = {b"\xfe\xfe\xfe\xfea": 3, b"\xfe\xfe\xfeab": 4, b"\xfe\xfeab\xff": 4, b"\xfeab\xffa": 2}
    contexts = {g[:4] for g in seen} | {b"zzab", b"zzzz"}
    rows = [(int.from_bytes(c + bytes([last])), seen.get(c + bytes([last]), 0)) for c in contexts for last in range(256)]
    totals = Counter()
    for row in backoff_lm.gram_scores(spark.createDataFrame(rows, "key long, n long")).collect():
        totals[row.key >> 8] += 10 ** row.value
    assert len(totals) == len(contexts) and all(t == pytest.approx(1) for t in totals.values())


def test_language_model_carries_its_state_from_word_to_word(spark):
    texts = ["red apple green pear"] * 20 + ["green apple red pear", "applegreen", "ngpreelape"]
    frame = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    score = {r.doc_id: r.score for r in backoff_lm.score_texts(frame, frame.doc_id < 20).collect()}
    # The same words in another order, and the same letters in another order in an unknown word.
    assert score[0] > score[20] + 0.1 and score[21] > score[22] + 1


def test_language_model_follows_word_pairs(spark, monkeypatch):
    """Scores equal a plain count of pairs, however texts are dealt into blocks; known words tell which word comes next."""
    rng = random.Random(4)
    follows = {f"w{i}": [f"w{rng.randrange(40)}" for _ in range(2)] for i in range(40)}
    texts = []
    for _ in range(300):
        words = [f"w{rng.randrange(40)}"]
        while len(words) < 30:
            words.append(rng.choice(follows[words[-1]]))
        texts.append(" ".join(words))
    frame = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r for r in backoff_lm.score_texts(frame, frame.doc_id % 10 != 0).collect()}
    held = [r for i, r in found.items() if i % 10 == 0]
    assert sum(r.score for r in held) > 0.5 * sum(r.base_score for r in held)
    tokens = [[None, *t.split(), None] for t in texts]
    learnt = [t for i, t in enumerate(tokens) if i % 10]
    words, pairs = Counter(w for t in learnt for w in t[1:]), Counter(p for t in learnt for p in zip(t, t[1:]))
    total, weight = sum(words.values()), backoff_lm.FAILURE_WEIGHT
    for i, own in enumerate(tokens):
        # No word was seen once or twice, so a third of a percent at most goes to spellings.
        expected = sum(math.log10((pairs[a, b] + weight * words[b] / total) / (words[a] + weight)) for a, b in zip(own, own[1:]))
        assert found[i].score == pytest.approx(expected, rel=0.01)
    monkeypatch.setattr(backoff_lm, "BLOCK_BYTES", 4000)
    for row in backoff_lm.score_texts(frame, frame.doc_id % 10 != 0).collect():
        assert row.score == pytest.approx(found[row.doc_id].score, rel=1e-6)


def test_rare_spellings_count_in_a_large_corpus(spark):
    texts = ["lorem " * 800_000, "zqxjk", "zqxjkzqxjk", "kjxqzkjxqz"]
    frame = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    score = {r.doc_id: r.score for r in backoff_lm.score_texts(frame, frame.doc_id < 2).collect()}
    assert score[2] > score[3] + 1


def test_main_text_of_pages(spark):
    page = ("<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href='/x'>Menu {i}</a></li></ul></nav>"
            "<div class='{body}'><h1>Title {i}</h1><p><b>First &amp; <i>second</i>  line<br>of {i}<p>Last &lt;{i}&gt;</p>"
            "<p>Read more on our site</p></div><div id=comments><p>Nice {i}</p></div><form><p>Mail</p></form>"
            "<script>var a = '</p>' + {i};</script><footer>&copy; {i}")
    pages = [(i, f"https://one.example/{i}", page.replace("{i}", str(i)).replace("{body}", "c7")) for i in range(12)]
    pages += [(20, None, None), (21, "no url", ""), (22, "http://two.example/", "plain & simple <b>text"), (23, "http://three.example/a", "<article>In</article>out")]
    found = {r.page_id: r for r in page_template.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    for i in range(12):
        assert found[i].text == f"Title {i}\n\nFirst & second line of {i}\n\nLast <{i}>"
        assert found[i].n_chars == len(found[i].text)
    assert [found[i].text for i in (20, 21, 22, 23)] == ["", "", "plain & simple text", "In"]
    assert page_template.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


@pytest.mark.parametrize("html, text", [
    ("<body class='has-sidebar'><div>Text</div><div class='sidebar'>Links</div></body>", "Text"),
    ("<body><img alt='it's'><p>Text</p><p title='a > b'>More</p></body>", "Text\n\nMore"),
    ("<main><p>Text</p><div class='comments'><article class='comment'>Agreed</article></div></main>", "Text"),
    ("<article><p>Text</p></article><article class='comment'>Agreed</article><aside><article>Teaser</article></aside>", "Text"),
    ("<article><p class='market-share'>Text</p><p class='advert'>Buy</p><div class='share-buttons'>Send</div></article>", "Text"),
    ("<form><div><article><p>Text</p><form>Name</form></article></div></form>", "Text"),
])
def test_side_elements_are_told_from_text(html, text):
    assert page_template.main_text(page_template.read_page(html)) == text


def test_copies_of_a_page_keep_their_text(spark):
    page = "<html><body><h1>Title</h1><div><p>Text of the article</p></div></body></html>"
    pages = [(i, f"https://one.example/{i}", page) for i in range(11)] + [(11, "https://one.example/11", page.replace("Text", "Other text"))]
    found = page_template.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert len(found) == 12 and all("ext of the article" in r.text for r in found)


def test_text_beside_the_longest_container_is_kept(spark):
    page = ("<body><div id=top>Our site</div><div id=content><h1>Title {i}</h1><div class=text><p>Long text of article {i}</p></div>"
            "<section><p>More {i}</p></section></div></body>")
    pages = [(i, f"https://one.example/{i}", page.replace("{i}", str(i))) for i in range(12)]
    for row in page_template.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect():
        assert row.text == "Title {i}\n\nLong text of article {i}\n\nMore {i}".replace("{i}", str(row.page_id))


def _texts_of_host(spark, pages):
    frame = spark.createDataFrame([(i, "https://one.example/", html) for i, html in enumerate(pages)], "page_id long, url string, html string")
    return [r.text for r in page_template.extract_text(frame).orderBy("page_id").collect()]


def test_template_text_keeps_its_order(spark):
    """Two lines that every page holds, but not in one order, are no template; lines in one order are."""
    page = "<body><div><h1>Title {i}</h1><p>{a}</p><p>{b}</p><p>Own {i}</p></div></body>"
    lines = ["Rain is likely", "Wind is weak"]
    same = [page.format(i=i, a=lines[0], b=lines[1]) for i in range(12)]
    assert _texts_of_host(spark, same) == [f"Title {i}\n\nOwn {i}" for i in range(12)]
    mixed = [page.format(i=i, a=lines[i % 2], b=lines[1 - i % 2]) for i in range(12)]
    assert _texts_of_host(spark, mixed) == [f"Title {i}\n\n{lines[i % 2]}\n\n{lines[1 - i % 2]}\n\nOwn {i}" for i in range(12)]


def test_roles_of_equal_text_are_told_apart_by_slot(spark):
    """A line that the template repeats at its end is left out there, and kept where some pages have it as text of their own."""
    page = "<body><div><p>Start</p><h2>Story</h2>{own}<h3>More</h3><p>Thank you</p></div></body>"
    pages = [page.format(own=f"<p>Own {i}</p>" + "<p>Thank you</p>" * (i % 3)) for i in range(12)]
    assert _texts_of_host(spark, pages) == ["\n\n".join([f"Own {i}"] + ["Thank you"] * (i % 3)) for i in range(12)]


def test_template_classes_are_split_where_they_cross():
    from pyspark.sql import Row
    # The class 1 2 3 begins first; 4 5 begins inside it and would end outside.
    assert dict(page_template.role_slots([1, 2, 4, 3, 5], {1: 0, 2: 1, 3: 2, 4: 0, 5: 4})) == {1: 0, 2: 1, 4: 2, 3: 2, 5: 0}
    assert list(page_template.role_order([1, 2, 9, 1, 2], {1: 7, 2: 7})) == [(1, 0), (2, 1), (1, 0), (2, 1)]
    # 3 4 lies in different slots, and 5 6 inside it.
    roles = [(1, 0, 0, 0), (2, 1, 1, 1), (3, 0, 0, 1), (4, 3, 3, 3), (5, 0, 3, 3), (6, 5, 5, 5), (7, 0, 1, 1), (8, 7, 7, 7), (9, 0, 1, 1)]
    assert page_template.nested_roles([Row(role=r, value=v, low=a, high=b) for r, v, a, b in roles]) == {1: 0, 2: 1, 7: 0, 8: 7}


def test_words_are_split_at_ascii_spaces_only():
    import pyarrow as pa

    from ridgeline.llm.batches import span_hashes, text_bytes, word_spans

    texts = ["A b\x85c d  e", "", "\t", "a"]
    data, offsets = text_bytes(pa.array(texts, pa.large_string()))
    starts, ends, first = word_spans(data, offsets)
    assert [bytes(data[a:b]).decode() for a, b in zip(starts, ends)] == re.findall("[^\\x20\\x09-\\x0D]+", " ".join(texts))
    hashes = span_hashes(data, starts, ends)
    assert hashes[0] == hashes[-1] and len(set(hashes.tolist())) == len(hashes) - 1 and first.tolist() == [0, 3, 3, 3, 4]


def test_labelled_texts_are_joined_without_moving_texts(spark):
    from ridgeline.llm.batches import labelled_texts
    docs = spark.createDataFrame([(i, f"text {i}", 9) for i in range(400)] + [(None, "x", 9)], "doc_id bigint, text string, quality int")
    labels = spark.createDataFrame([(i, i % 2 if i else None) for i in range(400)] + [(None, 1)], "doc_id bigint, quality int")
    everything = labelled_texts(docs, labels, "quality", 1000)
    assert {tuple(r) for r in everything.collect()} == {(f"text {i}", i % 2) for i in range(1, 400)}
    assert 50 < labelled_texts(docs, labels, "quality", 100).count() < 150


def test_near_copies_are_dropped_by_text_where_ids_repeat(spark):
    words = [f"w{i}" for i in range(60)]
    text = " ".join(words)
    rows = [(2, text, "a"), (3, text + " more", "b"), (3, "another text altogether", "c"), (None, text, "d"), (4, None, "e"), (5, "", "f"), (6, text, "g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, mark string")
    kept = jaccard_join.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.mark for r in kept.collect()) == ["a", "c", "d", "e", "f"]
