"""SimHash groups of made-up texts, compared with brute force over all pairs."""

import random
import re

import numpy as np
import xxhash

from ridgeline.llm import simhash


def fingerprint(text, words=3):
    found = re.findall("[^\\x20\\x09-\\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    grams = [" ".join(found[i:i + words]) for i in range(len(found) - words + 1)] or ([" ".join(found)] if found else [])
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints, budget):
    """Smallest id linked to each row of (id, print)."""
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i][1] ^ prints[j][1]).bit_count() <= budget and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = {g: min((i for (i, _), h in zip(prints, group) if h == g and i is not None), default=None) for g in set(group)}
    return [ids[g] for g in group]


def test_groups_equal_brute_force(spark):
    rng = random.Random(2)
    vocabulary = ["".join(rng.choice("abcdeé") for _ in range(4)) for _ in range(300)]
    texts = [" ".join(rng.choice(vocabulary) for _ in range(rng.choice((1, 2, 3, 600)))) for _ in range(60)]
    large = [t for t in texts if t.count(" ") > 9]
    for i in range(150):
        words = large[i % len(large)].split(" ")
        words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts.append("  ".join(words).replace("a", "A") if i % 2 else "\n".join(words))
    rows = [*enumerate(texts, 10), (5, None), (4, ""), (3, " \t "), (None, texts[40]), (None, "alone without an id"), (12, texts[2]), (12, texts[3])]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, print int")
    prints = [(i, fingerprint(t)) for i, t in rows]
    want = sorted(((i, f"{p:016x}", c) for (i, p), c in zip(prints, smallest_reachable(prints, 3))), key=str)
    assert len({c for _, _, c in want}) < 150
    for cell in (simhash.CELL, 16):
        found = simhash.near_duplicates(docs, cell=cell)
        assert sorted((tuple(r) for r in found.collect()), key=str) == want
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_trie_join_finds_every_component():
    rng = random.Random(9)
    centres = [rng.getrandbits(64) for _ in range(40)]
    values = {c for c in centres}
    for c in centres:
        for _ in range(30):
            values.add(c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 5))))
    values = np.array(sorted(values), np.uint64)
    half = rng.getrandbits(64)
    for left, right in ((values, None), (values[(values ^ np.uint64(half)) % 2 == 0], values[(values ^ np.uint64(half)) % 2 == 1])):
        a, b = simhash.linked_prints(left, right, 3)
        edges = {(int(x), int(y)) for x, y in zip(a, b)}
        pairs = [(int(x), int(y)) for x in left for y in (left if right is None else right) if x != y and int(x ^ y).bit_count() <= 3]
        assert components(edges) == components(pairs)


def components(edges):
    group = {}
    for a, b in edges:
        both = group.setdefault(a, {a}) | group.setdefault(b, {b})
        for x in both:
            group[x] = both
    return {frozenset(g) for g in group.values()}


def test_long_text(spark):
    text = " ".join(f"word{i % 997} x{i}" for i in range(150_000))
    docs = spark.createDataFrame([(1, text), (2, text + " end")], "doc_id long, text string")
    found = simhash.near_duplicates(docs).collect()
    assert {r.component_id for r in found} == {1} and found[0].fingerprint in (f"{fingerprint(text):016x}", f"{fingerprint(text + ' end'):016x}")
