"""Operators on words against brute force: repeated runs, spelling variants and resampling."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from subscope.llm import repeated_runs, resampling, spelling

# Made-up texts: runs that are shared, runs repeated within one text, copies, and null, empty and blank ones.
_random = random.Random(5)
_words = lambda n, kinds=400: [f"w{_random.randrange(kinds)}" for _ in range(n)]
SHARED, LINE = _words(50), ["buy", "now!"] * 30
TEXTS = [" ".join(_words(60) + SHARED + _words(40)), "\t".join(_words(10) + SHARED[3:45]), " ".join(SHARED[:34]),
         " ".join(_words(20) + LINE + _words(5)), " ".join(LINE[:35]), None, "", " \n\x0b ", "été", " ".join(_words(90)),
         " ".join(_words(45, 2)), *[" ".join(SHARED + [f"tail{i}"] * 40) for i in range(5)], *[" ".join(_words(36))] * 2, " ".join(_words(30000))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i else None, t, "a", "b", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, docs string, kept string, n_words long").repartition(3)


@pytest.mark.parametrize("few", [False, True])
def test_repeated_runs(docs, monkeypatch, few):
    if few:  # many small groups and trees, and prefixes that grow to the whole run
        for name, value in (("_GROUP_BYTES", 2000), ("_TREE_BYTES", 3000), ("_FREQUENT", 3)):
            monkeypatch.setattr(repeated_runs, name, value)
    size = repeated_runs.RUN_WORDS
    texts = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in TEXTS]
    places = Counter(tuple(t[i:i + size]) for t in texts for i in range(len(t) - size + 1))
    expected = {}
    for number, words in enumerate(texts):
        hit = [False] * len(words)
        for i in range(len(words) - size + 1):
            if places[tuple(words[i:i + size])] > 1:
                hit[i:i + size] = [True] * size
        expected[number or None] = (len(words), sum(hit), " ".join(w for w, h in zip(words, hit) if not h))
    found = repeated_runs.remove_repeated_runs(docs).collect()
    assert len(found) == len(TEXTS)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == expected
    assert sum(x[1] for x in expected.values()) > 300


def test_spelling(spark):
    base = ["aabbccdd", "tomorrow", "Straßen", "élevage", "abcdefg", "zzzzzzzz"]
    letters, counts = "abcdeéz", Counter()
    for word in base:
        counts[word.lower()] += 500
        for _ in range(60):
            at, kind = _random.randrange(len(word)), _random.randrange(3)
            other = word[:at] + (_random.choice(letters) if kind else "") + word[at + (kind < 2):]
            counts[other.lower()] += _random.choice([1, 2, 3, 40, 60])
    counts |= {"chaining": 500, "chainning": 40, "chainnning": 3}
    texts = [" ".join([w] * n) for w, n in counts.items()] + [None, "", "short 123"]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    found = {r.word: r for r in spelling.spelling_variants(spelling.count_words(docs)).collect()}
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}

    def near(a: str, b: str) -> bool:
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    forms = {}
    for w, n in words.items():
        others = sorted((-words[v], v) for v in words if near(w, v))
        forms[w] = others[0][1] if others and -others[0][0] >= 10 * n else None
        assert (found[w].n, found[w].n_near, found[w].form, found[w].form_n) == (n, len(others), forms[w], words.get(forms[w]))
    assert found.keys() == words.keys()
    for w in words:
        root = w
        while forms[root]:
            root = forms[root]
        assert found[w].root == root
    assert any(found[w].root != forms[w] for w in words if forms[w])


def _features(text: str | None, most: int) -> list[str]:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return [" ".join(words[i:i + n]) for n in range(1, most + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("most", [1, 3])
def test_resampling(docs, spark, monkeypatch, most):
    monkeypatch.setattr(resampling, "_CHUNK", 50)
    target, buckets = ["W1 w2-W3 w4", None, "w5 " * 20], 1000
    code = lambda x: zlib.crc32(x.encode()) % buckets
    corpus = Counter(code(x) for t in TEXTS for x in _features(t, most))
    wanted = Counter(code(x) for t in target for x in _features(t, most))
    s_all, t_all = corpus.total(), wanted.total()
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s_all + buckets) / ((corpus[b] + 1) * (t_all + buckets))))
    expected = {}
    for i, text in enumerate(TEXTS):
        own = _features(text, most)
        drawn = int(hashlib.sha256(f"7:{i or ''}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(code(x)) for x in own)
        expected[i or None] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32))), None]
    able = [i for i in expected if len(_features(TEXTS[i or 0], 1)) >= 20]
    order = sorted(able, key=lambda i: (-expected[i][2], i or 10**9))
    for rank, i in enumerate(order[:len(able) * 40 // 100], 1):
        expected[i][3] = rank
    target = spark.createDataFrame([(x,) for x in target], "text string")
    found = resampling.draw_for_target(docs, target, 7, 40, 20, most, buckets).collect()
    assert {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in found} == expected


def test_empty_tables(docs, spark):
    none = docs.where("false")
    assert repeated_runs.remove_repeated_runs(none).isEmpty()
    assert spelling.spelling_variants(spelling.count_words(none)).isEmpty()
    assert resampling.draw_for_target(none, none, 1).isEmpty()
