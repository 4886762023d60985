"""The text operators on small made-up tables with odd rows, against brute force."""

from __future__ import annotations

import base64
import hashlib
import random
import zlib
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from subscope.llm import (decontamination, fingerprints, language, near_duplicates, packing, quality, repeated_passages,
                          token_files, url_filter, warc)
from subscope.plans.workspace import run_folder

WORDS = ["alder", "birch", "cedar", "Elm", "fir", "hazel", "ivy", "juniper", "larch", "maple", "oak", "Ñandú", "été"]


def prose(seed: int, count: int) -> str:
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) + str(chosen.randrange(50)) for _ in range(count))


def changed(text: str, places: list[int]) -> str:
    words = text.split()
    for i in places:
        words[i] = f"new{i}"
    return " ".join(words)


BASE, PASSAGE = prose(1, 200), prose(2, 30)
# Made-up texts: copies, near copies, shared passages, junk, and null, empty, blank and very long ones.
TEXTS = [BASE, changed(BASE, [50]), BASE, changed(BASE, [10, 100]), None, "", " \n ", "one", "one", prose(3, 80) + " " + PASSAGE,
         PASSAGE + " " + prose(4, 90), changed(BASE, list(range(5, 200, 12))), prose(5, 60000), "é" * 60, "x" + "é" * 60, "se " * 90]
SCHEMA = "doc_id long, text string, n_chars string, score string, docs string, kept string, key string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(3 * i + 1, t, "a", "b", "c", "d", "e") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    return {3 * i + 1: t or "" for i, t in enumerate(TEXTS)}


def test_near_duplicates(docs, texts):
    sets = {}
    for i, text in texts.items():
        words = text.lower().split()
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    found = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == \
        {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_repeated_passages(docs, texts):
    first: dict[bytes, int] = {}
    found = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(docs).collect()}
    assert found.keys() == texts.keys()
    for i, text in sorted(texts.items()):
        data = text.encode()
        hit = np.zeros(len(data) + 1, bool)
        for j in range(len(data) - 49):
            if first.setdefault(data[j:j + 50], i) < i:
                hit[j:j + 50] = True
        kept = bytes(b for b, h in zip(data, hit) if not h)
        runs = int(np.count_nonzero(hit[:-1] & ~np.r_[False, hit[:-2]])) if data else 0
        row = found[i]
        assert (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) == (len(data), int(hit.sum()), runs, kept), i
        assert (row.text or "") == kept.decode(errors="ignore")


def test_contamination(spark, docs, monkeypatch):
    items = spark.createDataFrame([(7, PASSAGE), (8, "One!"), (9, None), (10, "...")], "item_id long, text string")
    for block in (1 << 24, 100):
        monkeypatch.setattr(decontamination, "_BLOCK_BYTES", block)
        found = {r.doc_id: r for r in decontamination.find_contamination(docs, items).collect()}
        assert {i: (r.n_hit, r["items"]) for i, r in found.items() if r.n_hit} == {
            22: (1, ["8"]), 25: (1, ["8"]), 28: (30, ["7"]), 31: (30, ["7"])}
    clean = decontamination.remove_contamination(docs, items)
    assert clean.columns == docs.columns and clean.count() == docs.count()
    assert decontamination.find_contamination(clean, items).where("n_hit > 0").isEmpty()


def test_overlapping_items_of_different_blocks(spark, monkeypatch):
    long, other = prose(21, 30).split(), prose(22, 20).split()
    texts = ["before " + " ".join(long) + " after", "before " + " ".join(other) + " after", None]
    docs = spark.createDataFrame([(1, t) for t in texts], "doc_id long, text string").coalesce(1)
    # One item lies inside another, and two items touch.
    parts = [long, long[9:21], other[:10], other[10:]]
    items = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(parts)], "item_id long, text string")
    found = []
    for block in (1 << 24, 160):
        monkeypatch.setattr(decontamination, "_BLOCK_BYTES", block)
        assert [r.text for r in decontamination.remove_contamination(docs, items).collect()] == ["before  after"] * 2 + [None]
        found.append(decontamination.find_contamination(docs, items).collect())
    assert found[0] == found[1]
    assert [(r.n_words, r.n_hit, r["items"]) for r in found[0]] == [(32, 30, ["0", "1"]), (22, 20, ["2", "3"]), (0, 0, [])]


def encoded(name: str, text: str, end: int) -> np.ndarray:
    return np.array(Tokenizer.from_file(packing.tokenizer_file(name)).encode(text, add_special_tokens=False).ids + [end], "<u4")


def test_token_files(spark, docs, texts):
    folder = run_folder(spark, "test_tokens")
    token_files.write_token_files(docs, folder, packing.tokenizer_file("byte_bpe_50k.json"), 0)
    at = 0
    for row in token_files.read_token_files(spark, folder).orderBy("doc_id").collect():
        ids = encoded("byte_bpe_50k.json", texts[row.doc_id], 0)
        assert (row.start, row.n_tokens, row.ids_crc32, row.tokens) == (at, len(ids), zlib.crc32(ids), ids.tolist())
        at += len(ids)


def test_rank_coding_of_all_sizes():
    ids = np.random.default_rng(1).permutation(np.r_[np.arange(70000), np.zeros(99, int)]).astype(np.uint32)
    by_rank, control, data = token_files.encode_ids(ids)
    assert by_rank[0] == 0 and len(data) < 2.1 * len(ids)
    assert (token_files.decode_ids(by_rank, control, data, len(ids)) == ids).all()


def test_packing(docs, texts):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, packing.tokenizer_file("word_bpe_49k.json"), 2).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in texts.items():
        ids = [x for r in sorted(pieces[i], key=lambda r: r.start) for x in r.tokens]
        assert ids == encoded("word_bpe_49k.json", text, 2).tolist() and {r.doc_tokens for r in pieces[i]} == {len(ids)}
    sizes = []
    for rows in sequences.values():
        at = 0
        for r in sorted(rows, key=lambda r: r.offset):
            assert r.offset == at and r.length == len(r.tokens)
            at += r.length
        sizes.append(at)
    assert max(sizes) <= 4096
    assert sum(4096 - n for n in sizes if n & (n - 1)) < 0.02 * sum(sizes)


def test_cuts_are_optimal():
    chosen = np.random.default_rng(4)
    for _ in range(30):
        places = np.cumsum(chosen.integers(1, 9, 14))
        penalties = chosen.choice([0, 3, 20], 14)
        penalties[-1] = 0
        best = {0: 0.0}
        for at, penalty in zip(places.tolist(), penalties.tolist()):
            best[at] = penalty + min(c + 16 - (at - p) for p, c in best.items() if at - p <= 16)
        cuts = packing.choose_cuts(places, penalties, 16)
        price = dict(zip(places.tolist(), penalties.tolist()))
        sizes = np.diff([0, *cuts])
        full = sum(16 - n for n in sizes[:-1]) + sum(price.get(c, packing.WORD_CUT) for c in cuts[:-1])
        last = 0 if sizes[-1] & (sizes[-1] - 1) == 0 else 16 - sizes[-1]
        assert max(sizes) <= 16 and full + last <= best[int(places[-1])]


def test_archives(spark):
    html = [None, "", "<p>a</p>", "<p>a</p>", "<p>\r\n\r\n" + "é" * 50000, "WARC/1.1\r\n\r\n0", "<p>a</p>"]
    rows = [(i + 1, f"http://x.org/\n{i}", h) for i, h in enumerate(html)]
    folder = run_folder(spark, "test_warc")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder, segment_bytes=700)
    found = {r.page_id: r for r in warc.read_archives(spark, folder).collect()}
    for i, _, text in rows:
        data, row = (text or "").encode(), found[i]
        shown = max(j for j, _, other in rows if (other or "") == (text or ""))
        assert (row.payload_bytes, row.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (row.record_type, row.refers_to) == (("response", None) if shown == i else ("revisit", shown))
        assert row.payload == (data if shown == i else None)


def test_urls(spark):
    good, bad = (f"http://Good{i}.net/news/{i}" for i in range(40)), (f"http://spam{i}.biz/win$$${i}" for i in range(40))
    known = [*good, *bad, "HTTP://A.Good1.net?x=/news/", None, "no host", "http://goodly.info/news/7", "http://spammy.info/win$$$"]
    pages = spark.createDataFrame(list(enumerate(known)), "page_id long, url string")
    rules = [url_filter.Rule("allow", f"good{i}.net", "/") for i in range(40)] + [url_filter.Rule("block", "biz", "/")]
    rows = {r.page_id: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert (rows[3].host, rows[3].path, rows[3].rule, rows[3].verdict) == ("good3.net", "/news/3", "good3.net/", "allow")
    assert (rows[80].host, rows[80].path, rows[80].rule) == ("a.good1.net", "", None)
    assert [(rows[i].host, rows[i].path, rows[i].rule) for i in (81, 82)] == [("", "", None)] * 2
    assert rows[50].verdict == "block" and rows[83].verdict == "allow" and rows[84].verdict == "block"


def test_fingerprints(docs, texts):
    found = {r.doc_id: r for r in fingerprints.compare_with_edits(docs).collect()}
    order = sorted(texts, reverse=True)
    for i, next_ in zip(order, [*order[1:], order[0]]):
        text, half = texts[i], len(texts[i]) // 2
        assert found[i].n_chars == len(text) and found[i].edited_text == text[:len(text) - half] + texts[next_][:half]
    assert found[1].fingerprint == found[7].fingerprint != found[4].fingerprint
    assert found[37].near_edited > 0.4 and found[37].near_next < 0.1


def test_fingerprints_of_uneven_ids_and_texts_without_spaces(spark):
    ids = [-2**63, *random.Random(1).sample(range(2**62), 40), 2**63 - 1, 7, 8]
    kana = {i: "".join(chr(0x3042 + random.Random(i).randrange(80)) for _ in range(300)) for i in ids}  # made-up texts
    rows = spark.createDataFrame([*kana.items(), (None, "no id")], "doc_id long, text string")
    found = {r.doc_id: r for r in fingerprints.compare_with_edits(rows).collect()}
    order = sorted(ids, reverse=True)
    for i, next_ in zip(order, [*order[1:], order[0]]):
        assert found[i].edited_text == kana[i][:150] + kana[next_][:150]
        assert found[i].near_edited > 0.3 > 0.1 > found[i].near_next
    assert found[None].edited_text == "no " and found[None].near_next == 0


def test_language_sums_over_all_segmentations():
    pieces = {bytes([b]) for b in range(256)} | {b" a", b"ab", b"bab", b" abab", b"abababababab", "é".encode()}
    trie = language.piece_trie(pieces)
    chance = np.random.default_rng(1).dirichlet(np.ones(len(pieces)), 3).T
    chance[:, 2] = 1e-12  # so small that a long word would vanish without rescaling
    number = {x: i for i, x in enumerate(sorted(pieces))}

    def plain(word: bytes) -> np.ndarray:
        sums = [np.array([Decimal(1)] * 3)]
        for end in range(1, len(word) + 1):
            sums.append(sum(sums[i] * [Decimal(x) for x in chance[number[word[i:end]]]] for i in range(end) if word[i:end] in number))
        return np.array([float(x.ln()) for x in sums[-1]])

    texts = ["ABAB b", None, "é" * 20 + " " + "ab" * 400, "", "abababababababab zé"]
    words = language._words(pa.array(texts))
    scores = language.word_scores(words, language.LanguageModel(trie, ["x", "y", "z"], chance))
    asked = [(i, w) for i, text in enumerate(texts) for w in (text or "").lower().split()]
    assert words.text.tolist() == [i for i, _ in asked]
    for (_, word), at in zip(asked, words.number):
        np.testing.assert_allclose(scores[at], plain(b" " + word.encode()), rtol=1e-9)


def test_language(spark):
    spoken = {"x": ["lorem", "ipsum", "dolor"], "y": ["zwo", "drei", "über"]}  # made-up training texts
    rows = [(i, " ".join(random.Random(i).choices(spoken[lang], k=20)), lang) for i, lang in enumerate("xy" * 20)]
    pieces = language.vocabulary(packing.tokenizer_file("piece_bpe_32k.model"))
    model = language.train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"), pieces)
    asked = spark.createDataFrame([(1, "dolor LOREM"), (2, "Über drei"), (3, None), (4, "12 !"), (5, "zwo" * 5000), (6, "…")],
                                  "doc_id long, text string")
    found = {r.doc_id: r for r in language.identify_language(asked, model).collect()}
    assert [found[i].lang_pred for i in range(1, 7)] == ["x", "y", "und", "und", "y", "und"]
    assert all(0 <= r.score <= 1 for r in found.values())


def test_quality(spark):
    rows = [(i, prose(i, 60) if i % 2 else "WIN!! " * 30 + prose(i, 5).upper()) for i in range(80)]
    docs = spark.createDataFrame(rows + [(98, None), (99, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int")
    model = quality.train_quality_model(docs, labels)
    score = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    assert all((score[i] >= quality.ACCEPTED) == bool(i % 2) for i in range(60, 80)) and score[98] == score[99]
    everything = quality.train_quality_model(docs, labels.where("quality > 5"))
    assert quality.score_quality(docs, everything).where("score < 0.99").isEmpty()


def test_quality_sample_is_read_in_parallel(spark):
    docs = spark.range(0, 40, 1, 4).selectExpr("id as doc_id", "concat('text ', id) as text")
    labels = spark.range(0, 40, 1, 1).selectExpr("id as doc_id", "cast(id % 2 as int) as quality")
    spark.sparkContext.setJobGroup("quality sample", "")
    quality.train_quality_model(docs, labels)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [s for j in tracker.getJobIdsForGroup("quality sample") for s in tracker.getJobInfo(j).stageIds]
    assert max(info.numTasks for s in stages if (info := tracker.getStageInfo(s))) == 4


def test_empty_tables(spark, docs):
    none, folder = docs.where("doc_id < 0"), run_folder(spark, "test_empty")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.near_duplicate_groups(none).isEmpty()
    assert repeated_passages.remove_repeated_passages(none).isEmpty()
    assert decontamination.find_contamination(none, items).isEmpty()
    assert decontamination.find_contamination(docs, items).where("n_hit > 0").isEmpty()
    assert packing.pack_documents(none, packing.tokenizer_file("word_bpe_49k.json"), 2).isEmpty()
    assert fingerprints.compare_with_edits(none).isEmpty() and url_filter.judge_urls(pages, []).isEmpty()
    token_files.write_token_files(none, folder + "/t", packing.tokenizer_file("byte_bpe_50k.json"), 0)
    assert token_files.read_token_files(spark, folder + "/t").isEmpty()
    warc.write_archives(pages, folder + "/w")
    assert warc.read_archives(spark, folder + "/w").isEmpty()


def test_missing_ids(spark):
    rows = spark.createDataFrame([(None, BASE), (5, BASE), (5, BASE), (None, PASSAGE)], "doc_id long, text string")
    cut = repeated_passages.remove_repeated_passages(rows).groupBy("doc_id").agg(F.sum("n_removed").alias("n")).collect()
    assert {r.doc_id: r.n for r in cut} == {None: len(BASE.encode()), 5: 0}
    more = rows.union(spark.createDataFrame([(7, BASE), (9, changed(BASE, [50]))], rows.schema))
    groups = near_duplicates.near_duplicate_groups(more).select("doc_id", "component_id", "kept").collect()
    assert sorted(map(tuple, groups), key=str) == \
        [(5, 5, True), (5, 5, True), (7, 5, False), (9, 5, False), (None, None, True), (None, None, True)]
    assert packing.pack_documents(rows, packing.tokenizer_file("word_bpe_49k.json"), 2).select("doc_id").distinct().count() == 2
    assert fingerprints.compare_with_edits(rows).count() == 4
