"""Repeated lines against a plain pass over all lines in order."""

import random

from pyspark.sql import functions as F

from duecast.llm import line_dedup, queries


def one_edit(x, y):
    if len(x) > len(y):
        x, y = y, x
    if len(x) == len(y):
        return sum(a != b for a, b in zip(x, y)) <= 1
    return len(y) == len(x) + 1 and any(y[:k] + y[k + 1 :] == x for k in range(len(y)))


def expected_texts(texts):
    """Lines in order of place; one goes if a line that stays is equal or, from ten words on, one edit away."""
    stays, out = [], {}
    for doc in sorted(texts):
        left = []
        for line in (texts[doc] or "").split("\n"):
            words = line.lower().split()
            if words and any(words == w or (min(len(words), len(w)) >= 10 and one_edit(words, w)) for w in stays):
                continue
            left.append(line)
            if words:
                stays.append(words)
        out[doc] = None if texts[doc] is None else "\n".join(left)
    return out


def test_every_removed_line_has_one_that_stays(spark, tmp_path):
    rng = random.Random(8)
    base = [f"w{k}" for k in range(14)]
    lines, chain = [], list(base)
    for k in range(14):  # each line is one word from the line before it
        chain[k] = "new"
        lines.append(" ".join(chain))
    for _ in range(250):
        words = base[: rng.choice([9, 10, 11, 14])]
        for _ in range(rng.randrange(4)):
            k = rng.randrange(len(words))
            words[k : k + 1] = rng.choice([[], [words[k], "more"], [f"x{rng.randrange(3)}"]])
        lines.append(" ".join(words))
    lines += ["Short line", "", "  ", "short  LINE"] * 5
    texts = {k: "\n".join(rng.choices(lines, k=rng.randrange(1, 5))) for k in range(120)} | {200: None, 201: "", 202: "\n".join(lines[:14])}
    rows = [(k, t, "clash") for k, t in texts.items()]
    spark.createDataFrame(rows, "doc_id bigint, text string, text_key string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in queries.documents_without_repeated_lines(spark, str(tmp_path)).collect()}
    expected = expected_texts(texts)
    assert {k: r.text for k, r in found.items()} == expected
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet").withColumn("row", F.lit(1))
    again = line_dedup.dedup_lines(docs)
    assert again.columns == [*docs.columns, "n_lines", "n_removed"]
    assert {(r.doc_id, r.text, r.text_key) for r in again.collect()} == {(k, t, "clash") for k, t in expected.items()}
