"""The corpus jobs over whole tables, against plain loops over the same rows."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import pytest

from duecast.llm import queries

ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
VISIBLE = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({c: chr(c + 32) for c in range(65, 91)})


def words(text, pattern=ALNUM):
    return pattern.findall((text or "").translate(LOWER))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def documents(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet").collect()


def test_benchmark_overlap(spark, folder, documents):
    windows = defaultdict(set)
    for item in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        w = words(item.text)
        for i in range(max(len(w) - 9, 1) if w else 0):
            windows[tuple(w[i : i + 10])].add(str(item.item_id))
    lengths = {len(w) for w in windows}
    expected = {}
    for d in documents:
        w, hit, items = words(d.text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if found := windows.get(tuple(w[i : i + n])):
                    hit.update(range(i, i + n))
                    items |= found
        expected[d.doc_id] = (len(w), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit))
    rows = queries.benchmark_overlap(spark, folder).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in rows} == expected and len(rows) == len(documents)
    assert any(e[4] for e in expected.values())


def test_license_notices(spark, folder, documents):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    found = {r.doc_id: r for r in queries.license_notices(spark, folder).collect()}
    assert len(found) == len(documents)
    for d in documents:
        w = words(d.text)
        places = sorted((i, label) for p, label in phrases.items() for i in range(len(w)) if w[i : i + len(p.split())] == p.split())
        r, named = found[d.doc_id], {label for _, label in places}
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(w), len(places), places[0][0] if places else None, places[-1][0] if places else None)
        assert r.base_labels == ",".join(sorted(named)) and named <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_document_quality(spark, folder, documents):
    found = {r.doc_id: r for r in queries.document_quality(spark, folder).collect()}
    assert len(found) == len(documents)
    for d in documents:
        text = d.text or ""
        w = VISIBLE.findall(text)
        places = defaultdict(list)
        for i in range(len(w) - 2):
            places[tuple(w[i : i + 3])].append(i)
        repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(3)}
        lines = [line for line in text.split("\n") if VISIBLE.search(line)]
        r = found[d.doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated),
        )
        assert r.base_failed == (len(w) < 50 or 100 * len(repeated) > 50 * len(w)) and not (r.base_failed and r.kept)


def test_page_verdicts(spark, folder):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
    pages = {r.page_id: r.url for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    rows = queries.page_verdicts(spark, folder).collect()
    assert len(rows) == len(pages)
    for r in rows:
        rest = (pages[r.page_id] or "").partition("://")[2]
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host) :])[0]
        host = host.translate(LOWER)
        fits = [rule for rule in rules if f".{host}".endswith("." + rule.partition("/")[0]) and path.startswith("/" + rule.partition("/")[2])]
        rule = max(fits, key=len, default=None)
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == rules[rule] if rule else r.verdict in ("allow", "block")


def test_mixed_sources(spark, folder, documents):
    sizes, source_of = {d.doc_id: len(VISIBLE.findall(d.text or "")) for d in documents}, {d.doc_id: d.source for d in documents}
    total = defaultdict(int)
    for doc, size in sizes.items():
        total[source_of[doc]] += size
    order = sorted(total, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, left, open_ = {}, sum(total.values()), set(order)
    while open_:
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] > 3 * total[s]}
        target |= {s: 3 * total[s] for s in full} if full else share
        left -= sum(3 * total[s] for s in full)
        open_ = open_ - full if full else set()
    rows = queries.mixed_sources(spark, folder).collect()
    taken = defaultdict(int)
    for r in rows:
        taken[source_of[r.doc_id]] += r.taken
        assert (r.size, r.source_size) == (sizes[r.doc_id], total[source_of[r.doc_id]]) and 0 <= r.taken <= 3 * r.size
        assert r.target == pytest.approx(target[source_of[r.doc_id]])
    largest = max(sizes.values())
    assert len(rows) == len(documents) and all(abs(taken[s] - target[s]) <= largest for s in order)
    assert {(r.doc_id, r.taken) for r in rows} == {(r.doc_id, r.taken) for r in queries.mixed_sources(spark, folder).collect()}


def test_folds_and_scores(spark, folder, documents):
    languages = {r.doc_id: r for r in queries.document_languages(spark, folder).collect()}
    toxic = {r.doc_id: r for r in queries.document_toxicity(spark, folder).collect()}
    assert len(languages) == len(toxic) == len(documents)
    for d in documents:
        code = zlib.crc32(str(d.doc_id).encode())
        assert languages[d.doc_id].held_out == (code % 3 == 1) and toxic[d.doc_id].held_out == (code % 5 == 0)
        assert 0 <= languages[d.doc_id].score <= 1 and toxic[d.doc_id].predicted == (toxic[d.doc_id].score >= 0.5)
