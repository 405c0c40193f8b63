"""Each corpus operator against a plain computation, on small rows with nulls, repeats, ties and clashing names."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from duecast.llm import (
    decontamination,
    language_id,
    license_scan,
    line_dedup,
    near_duplicates,
    quality_rules,
    queries,
    source_mix,
    token_counts,
    toxicity,
    url_filter,
)
from duecast.llm.words import ALNUM, find_words

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORDS = ["river", "stone", "lamp", "paper", "cloud", "green", "seven", "door", "table", "winter", "salt", "moon"]


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "en", "a", len(t or "")) for i, t in texts], DOCS)


def test_decontamination_finds_phrases_in_any_row(spark):
    item = prose(1, 14)
    docs = frame(spark, [(1, f"{prose(2, 30)} {item.upper()}, {prose(3, 5)}"), (2, None), (3, ""), (4, prose(4, 50)), (4, prose(4, 50)), (None, item), (5, "one two")])
    docs = docs.withColumn("item_id", F.lit("clash"))
    items = spark.createDataFrame([("x", item), ("y", None), ("z", ""), ("w", "one two"), ("w", "one two")], "item_id string, text string")
    index = decontamination.build_index(docs)
    rows = decontamination.document_report(index, decontamination.search(index, items)).collect()
    assert len(rows) == 7
    found = {(r.doc_id, r.n_words): (r.n_hit, r["items"]) for r in rows}
    assert found[(1, 49)] == (14, ["x"]) and found[(None, 14)] == (14, ["x"]) and found[(5, 2)] == (2, ["w"])
    assert found[(4, 50)] == (0, []) and found[(2, 0)] == (0, [])
    swapped = item.split()
    swapped[4:4] = ["extra"]
    near = decontamination.build_index(frame(spark, [(1, " ".join(swapped))]))
    assert decontamination.search(near, items.where("item_id = 'x'"), window=14).count() == 0
    assert decontamination.search(near, items.where("item_id = 'x'"), window=14, slop=1).count() == 1


def test_segments_equal_all_maximal_runs():
    rng = np.random.default_rng(3)
    for _ in range(200):
        scores = rng.integers(-4, 5, rng.integers(1, 12)).astype(float)
        best = max([scores[a:b].sum() for a, b in itertools.combinations(range(len(scores) + 1), 2)] + [0])
        found = toxicity.segments(scores)
        assert max([t for *_, t in found], default=0) == best
        assert all(abs(scores[a:b].sum() - t) < 1e-9 and t > 0 for a, b, t in found)
        assert all(x[1] <= y[0] for x, y in zip(found, found[1:]))


def test_toxicity_learns_marked_words(spark):
    # The insults are made up for the test.
    texts = [(i, prose(i, 60) + (" zorgface blarghead zorgface" if i % 4 == 0 else "")) for i in range(400)]
    docs = frame(spark, [*texts, (900, None), (901, "")]).withColumn("toxicity", F.lit("clash"))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id bigint, toxic int")
    rows = toxicity.score(docs, toxicity.fit(docs, labels)).collect()
    assert len(rows) == 402 and all(0 <= r.toxicity <= 1 for r in rows)
    assert all((r.toxicity >= 0.5) == (r.doc_id % 4 == 0) for r in rows if 300 <= r.doc_id < 400)
    assert all(r.toxicity < 0.5 for r in rows if r.doc_id >= 900)
    assert toxicity.score(docs, toxicity.fit(docs, labels.limit(0))).where("toxicity >= 0.5").count() == 0


def test_license_notices(spark):
    changed = "This work is gladly licensed under the GNU General Public License"
    docs = frame(spark, [(1, "Released under the MIT License. under the mit license"), (2, changed), (3, None), (4, prose(1, 40)), (5, "cc by"), (None, "CC BY-NC 4.0")])
    rows = {r.doc_id: r for r in license_scan.license_report(docs).collect()}
    assert (rows[1].n_base, rows[1].first_word, rows[1].last_word, rows[1].labels) == (2, 1, 5, "mit")
    assert rows[2].labels == "gpl" and rows[2].n_base == 0 and 0.6 <= rows[2].score < 1
    assert rows[None].base_labels == "cc-by-nc" and rows[3].n_words == 0 and rows[4].labels == rows[5].labels == ""


def test_near_equal_licenses_are_told_apart(spark):
    creative = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    gnu = "You can redistribute it and/or modify it under the terms of the GNU{} General Public License as published by the Free Software Foundation"
    notices = {
        "cc-by": creative.format(""), "cc-by-sa": creative.format("-ShareAlike"), "cc-by-nc": creative.format("-NonCommercial"),
        "cc-by-nc-sa": creative.format("-NonCommercial-ShareAlike"), "cc-by-nd": creative.format("-NoDerivatives"),
        "gpl": gnu.format(""), "lgpl": gnu.format(" Lesser"), "agpl": gnu.format(" Affero"),
    }
    texts, expected = [], []
    for label, notice in notices.items():
        words = notice.split()
        # The notice as it is, and with one word added at any place.
        for k in range(len(words)):
            texts.append(f"{prose(k, 9)} {' '.join(words[:k] + ['gladly'] * (k > 0) + words[k:])} {prose(k, 9)}")
            expected.append(label)
    texts += [f"{notices['gpl']} {prose(1, 30)} {notices['cc-by-nc']}", creative.format(" No-Derivatives")]
    expected += ["cc-by-nc,gpl", "cc-by-nd"]
    rows = {r.doc_id: r.labels for r in license_scan.license_report(frame(spark, list(enumerate(texts)))).collect()}
    assert [rows[k] for k in range(len(texts))] == expected


def test_token_counts_across_blocks(spark):
    lengths = {"a": [3, 0, 40, 5], "b": [100], "c": []}
    rows = []
    for name, sizes in lengths.items():
        ids = np.concatenate([[*[7] * n, 9] for n in sizes] or [[]]).astype(">u2")
        ids = ids[:-1] if name == "b" else ids  # the last document has no separator
        rows += [(name, k, ids[k * 8 : (k + 1) * 8].tobytes()) for k in range(max(1, -(-len(ids) // 8)))]
    blocks = spark.createDataFrame(rows, "file string, block int, content binary")
    found = token_counts.count_tokens(blocks, 9).orderBy("file", "nth").collect()
    assert [(r.file, r.n_tokens) for r in found] == [(f, n) for f, sizes in lengths.items() for n in sizes]
    assert [r.start for r in found] == [0, 4, 5, 46, 0]


def test_token_files_of_any_length(spark, tmp_path):
    (tmp_path / "short").write_bytes(np.array([7, 7, 9], ">u2").tobytes())
    with open(tmp_path / "over 2 GB", "wb") as file:  # zeros take no room on the disk
        for at in (1000, 1 << 30):
            file.seek(2 * at)
            file.write(np.array([9], ">u2").tobytes())
    found = token_counts.count_tokens(token_counts.read_token_files(spark, str(tmp_path)), 9).orderBy("file", "nth").collect()
    assert [(r.file.split("/")[-1], r.n_tokens) for r in found] == [("over 2 GB", 1000), ("over 2 GB", (1 << 30) - 1001), ("short", 2)]


def test_token_files_of_equal_names(spark, tmp_path):
    for folder, size in (("a", 3), ("b", 5)):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "part-0").write_bytes(np.array([7] * size + [9], ">u2").tobytes())
    found = token_counts.count_tokens(token_counts.read_token_files(spark, f"{tmp_path}/*"), 9).collect()
    assert sorted((r.nth, r.n_tokens) for r in found) == [(0, 3), (0, 5)] and len({r.file for r in found}) == 2


def test_repeated_words_and_learnt_rules(spark):
    docs = frame(spark, [(i, prose(i, 60) + (" ***" * 20 if i % 3 == 0 else "")) for i in range(300)] + [(900, None), (901, ""), (902, "a b c a b c d"), (903, "x x x x")])
    stats = docs.select("doc_id", *[c.alias(n) for n, c in quality_rules.text_statistics(docs["text"]).items()]).cache()
    rows = {r.doc_id: r for r in stats.collect()}
    assert [rows[i].n_repeat_words for i in (900, 901, 902, 903)] == [0, 0, 6, 4]
    labelled = stats.where("doc_id < 200").withColumn("quality", (F.col("doc_id") % 3 != 0).cast("int"))
    rules = quality_rules.learn(labelled)
    kept = {r.doc_id for r in stats.where(rules.keep()).collect()}
    assert all((i in kept) == (i % 3 != 0) for i in range(200, 300))
    assert quality_rules.learn(labelled.limit(0)).rules == []


def test_lines_with_one_word_different_are_removed(spark):
    line = prose(5, 20).split()
    variants = [line, line[:7] + ["other"] + line[8:], line[:3] + line[4:], line + ["more"], line[:2] + ["two", "words"] + line[4:]]
    docs = frame(spark, [(i, f"Head\n{' '.join(v)}") for i, v in enumerate(variants)] + [(8, None), (9, ""), (10, "Head")]).withColumn("n_removed", F.lit("clash"))
    rows = {r.doc_id: r for r in line_dedup.dedup_lines(docs).collect()}
    assert [rows[i].n_removed for i in range(5)] == [0, 2, 2, 2, 1]
    assert rows[0].text.startswith("Head\n") and rows[1].text == "" and rows[8].text is None and rows[9].text == "" and rows[10].text == ""
    assert line_dedup.dedup_lines(docs.limit(0)).count() == 0


def test_short_lines_are_removed_when_they_repeat_word_for_word(spark):
    texts = ["Read more\n\nSome news", "read  MORE\n\nRead less", "One\nSome news\nOne", " \n\n"]
    rows = {r.doc_id: r for r in line_dedup.dedup_lines(frame(spark, list(enumerate(texts)))).collect()}
    assert [rows[i].text for i in range(4)] == [texts[0], "\nRead less", "One", " \n\n"]
    assert [rows[i].n_removed for i in range(4)] == [0, 1, 2, 0]


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(4)
    texts = []
    for i in range(60):
        words = prose(i % 12, 80).split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(80)] = f"w{rng.randrange(999)}"
        texts.append((i, " ".join(words)))
    texts += [(60, None), (61, ""), (62, "a b"), (63, "A  b"), (64, "b a")]
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := (t or "").lower().split()) else set() for i, t in texts}
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    rows = near_duplicates.near_duplicates(frame(spark, [*texts, (None, "a b")])).collect()
    assert {r.doc_id: r.component_id for r in rows if r.doc_id is not None} == group
    assert all(r.kept == (r.doc_id is None or r.doc_id == r.component_id) for r in rows)


def test_copies_among_pages_of_one_template_are_linked(spark):
    rng = random.Random(6)
    template = [f"t{k}" for k in range(180)]
    texts = []
    for i in range(400):
        own = [f"p{i}x{k}" for k in range(18)]
        changed = list(own)
        for k in (5, 12):
            changed[k] = f"new{i}x{k}"
        at = rng.randrange(180)
        texts += [" ".join(template[:at] + part + template[at:]) for part in (own, changed)]
    rows = near_duplicates.near_duplicates(frame(spark, list(enumerate(texts)))).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: i - i % 2 for i in range(800)}


def test_url_verdicts(spark):
    urls = [f"http://good{i}.com/page" for i in range(40)] + [f"http://bad{i}.net/es/page" for i in range(40)]
    urls += ["http://good7.org/page", "http://bad7.org/es/page", "http://WWW.Example.com/en/1?x", "https://example.com/en/1#top", None, "nothing", "http://a.com"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string").withColumn("host", F.lit("clash"))
    rows = {r.url: r for r in url_filter.filter_urls(pages).collect()}
    assert len(rows) == len(urls)
    assert rows["http://good7.org/page"].verdict == "allow" and rows["http://bad7.org/es/page"].verdict == "block"
    assert (rows["http://WWW.Example.com/en/1?x"].rule, rows["http://WWW.Example.com/en/1?x"].host) == ("www.example.com/en/", "www.example.com")
    assert rows["https://example.com/en/1#top"].verdict == "block" and rows[None].host == "" and rows["http://a.com"].rule is None


def test_urls_are_judged_by_their_query_and_without_a_scheme(spark):
    urls = [f"http://site{i}.com/search?q=physics" for i in range(40)] + [f"http://site{i}.net/es/search?q=casino" for i in range(40)]
    new = {f"{start}place.org/search?q={word}": verdict for start in ("http://", "") for word, verdict in (("physics", "allow"), ("casino", "block"))}
    pages = spark.createDataFrame([(u,) for u in [*urls, *new]], "url string")
    assert {r.url: r.verdict for r in url_filter.filter_urls(pages).collect() if r.url in new} == new


def test_mix_meets_targets(spark):
    rows = [(i, prose(i, 5 + i % 20), None, None if i % 50 == 0 else "abc"[min(i % 7, 2)], 0) for i in range(2000)]
    docs = spark.createDataFrame([*rows, (9000, None, None, "a", 0), (9001, "", None, "d", 0)], DOCS)
    mixed = source_mix.mix_sources(docs).toPandas()
    assert len(mixed) == 2002 and (mixed["taken"] <= 3 * mixed["size"]).all()
    by = mixed.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"), size=("source_size", "first"))
    assert (abs(by["taken"] - by["target"]) <= 25).all() and (by["target"] <= 3 * by["size"] + 1e-6).all()
    assert abs(by["target"].sum() - mixed["size"].sum()) < 1
    again = source_mix.mix_sources(docs.repartition(7)).toPandas()
    assert mixed.sort_values("doc_id")["taken"].tolist() == again.sort_values("doc_id")["taken"].tolist()


def test_mix_of_repeated_rows(spark):
    rows = [(i // 3, prose(i // 3, 9), None, "a", 0) for i in range(600)]
    docs = spark.createDataFrame(rows, DOCS).withColumns({"epochs": F.lit("clash"), "key": F.lit("clash")})
    taken = source_mix.take_mix(docs, weights=(1,), max_epochs=0.5)
    # Half of the words are taken, so about half of the equal rows are.
    assert 295 <= taken.count() <= 305 and taken.columns == docs.columns and {r.epochs for r in taken.collect()} == {1}
    mixed = source_mix.mix_sources(docs, weights=(1,), max_epochs=0.5)
    assert mixed.where("epochs > 0").count() == taken.count()


def test_languages_word_by_word(spark):
    letters = {"aa": "bdfgkaeiou", "bb": "lmnrszxyäö"}
    word = lambda rng, lang: "".join(rng.choices(letters[lang], k=rng.randrange(3, 8)))
    rng = random.Random(2)
    text = lambda lang, n: " ".join(word(rng, lang) for _ in range(n))
    rows = [(i, text("ab"[i % 2] * 2, 40), "ab"[i % 2] * 2, "s", 0) for i in range(200)]
    model = language_id.fit(spark.createDataFrame(rows, DOCS))
    new = [(1, text("aa", 30), None, None, 0), (2, f"{text('aa', 10)} {text('bb', 30)}", None, None, 0), (3, None, None, None, 0), (4, "12 !", None, None, 0)]
    found = {r.doc_id: r for r in language_id.label_languages(spark.createDataFrame(new, DOCS), model).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4)] == ["aa", "bb", "und", "und"]
    assert [(r.lang, r.first_word, r.end_word) for r in found[2].lang_runs] == [("aa", 0, 10), ("bb", 10, 40)]


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(5)
    first, scores, step = np.array([0, 3, 3, 7]), rng.normal(size=(7, 2)), rng.normal(size=(2, 2))
    got, forward = language_id.forward_backward(scores, first, step)
    follows = np.zeros((2, 2))
    for a, b in ((0, 3), (3, 7)):
        total, share, pairs = 0.0, np.zeros((b - a, 2)), np.zeros((2, 2))
        for path in itertools.product(range(2), repeat=b - a):
            p = np.exp(sum(scores[a + k, y] for k, y in enumerate(path)) + sum(step[x, y] for x, y in zip(path, path[1:])))
            total += p
            for k, y in enumerate(path):
                share[k, y] += p
            for x, y in zip(path, path[1:]):
                pairs[x, y] += p
        assert np.allclose(got[a:b], share / total)
        follows += pairs / total
    assert np.allclose(language_id.expected_transitions(got, forward, np.array([0, 3, 7]), step), follows)


def test_one_row_of_each_group_of_copies_stays(spark):
    a, b, c, d = (prose(seed, 60) for seed in (21, 22, 23, 24))
    docs = frame(spark, [(1, a), (1, a), (2, b), (5, f"{b} more"), (5, c), (None, d), (None, d), (None, a), (7, ""), (8, None)])
    rows = corpus_pipeline.keep_one_of_each(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in rows) == sorted([(1, a), (2, b), (5, c), (0, d), (7, ""), (8, "")])


def test_stages_keep_columns_of_any_name(spark, tmp_path):
    item = prose(31, 15)
    spark.createDataFrame([("q", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = [(i, f"{prose(100 + i, 40)} {i}") for i in range(20)]
    docs = frame(spark, [*clean, (30, f"{prose(7, 20)} {item} {prose(8, 9)}"), (31, None), (32, "")])
    docs = docs.withColumns({"text_key": F.lit("mine"), "row": F.lit(5), "_possible": F.lit("x")})
    stages = dict(corpus_pipeline.STAGES)
    for name, gone in (("line_dedup", set()), ("near_duplicates", set()), ("decontamination", {30})):
        out = stages[name](spark, docs, str(tmp_path))
        rows = out.collect()
        assert out.columns == docs.columns and {r.doc_id for r in rows} == {*range(20), 30, 31, 32} - gone
        assert {(r.text_key, r.row, r._possible) for r in rows} == {("mine", 5, "x")}


@pytest.mark.parametrize("folder", ["odd"])
def test_pipeline_keeps_the_columns_of_documents(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    docs = spark.read.parquet(f"{path}/documents.parquet")
    out = corpus_pipeline.run(spark, path)
    assert out.columns == [*docs.columns, "epochs"] and 0 < out.count() < docs.count()
    assert re.match(r"^[1-3]+$", "".join(str(r.epochs) for r in out.select("epochs").distinct().collect()))


def test_pieces_of_a_long_text_are_labelled_like_the_whole():
    rng = np.random.default_rng(4)
    model = language_id.LanguageModel(["a", "b", "c"], rng.normal(size=(1 << language_id.BUCKETS, 3)).astype(np.float32) / 4, 3 * np.eye(3))
    found = find_words(pa.array([prose(1, 5000), "", prose(2, 7), prose(3, 1024)]), ALNUM)
    whole, _ = language_id.forward_backward(model.word_scores(found), found.first, model.transitions)
    assert np.allclose(model.word_shares(found), whole, atol=1e-6)


def test_rare_toxic_labels_are_all_drawn(spark):
    labels = spark.range(20000).selectExpr("id as doc_id", "int(id % 1000 = 0) as toxic")
    chosen, shares = toxicity.sample_labels(labels, 1000)
    assert chosen.where("toxic = 1").count() == 20 and 400 < chosen.where("toxic = 0").count() < 600
    assert shares[1] == 1 and abs(shares[0] - 500 / 19980) < 1e-9


def test_a_text_of_50_million_characters(spark, tmp_path):
    item = prose(41, 15)
    spark.createDataFrame([("q", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    small = frame(spark, [(i, prose(i, 60) + " zorgface blarghead" * (i % 4 == 0)) for i in range(200)])  # made-up insults
    part = "".join(f"{w}{k}\n" if k % 9 == 0 else f"{w} " for k, w in enumerate(prose(42, 800_000).split()))
    notice = "Released under the MIT License"
    long = spark.createDataFrame([(1000, "en")], "doc_id bigint, lang string").select(
        "doc_id", F.concat(F.repeat(F.lit(part), 50_000_000 // len(part)), F.lit(f"\n{notice} {item}")).alias("text"), "lang", F.lit("a").alias("source"), F.lit(0).cast("bigint").alias("n_chars")
    )
    small.unionByName(long).write.parquet(f"{tmp_path}/documents.parquet")
    spark.range(200).selectExpr("id as doc_id", "int(id % 4 = 0) as toxic", "1 as quality").write.parquet(f"{tmp_path}/labels.parquet")
    result = lambda query: query(spark, str(tmp_path)).where("doc_id = 1000").first()
    assert result(queries.document_languages).lang_pred == "en"
    assert result(queries.benchmark_overlap).n_hit == 15
    assert result(queries.document_toxicity).predicted == 0
    assert result(queries.license_notices).base_labels == "mit"
    assert result(queries.near_duplicate_documents).kept
    assert result(queries.documents_without_repeated_lines).n_removed > 0
