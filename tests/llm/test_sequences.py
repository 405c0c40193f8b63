"""Packing, repeating passages and token alignment against plain computations over whole small tables."""

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from duecast.llm import byte_pairs, periodic_runs, queries, sequence_packing, token_alignment

SPACE = re.compile(r"[^\x20\x09-\x0D]+")
# Odd texts made up for the tests: nulls, marks of special tokens, mixed scripts, long runs of one sign.
ODD = [None, "", " ", "a", "a", "<|endoftext|> </s> <unk>", "你好 \U0001f600 naïve ▁ x", "tab\tnew\nline  two", "-" * 700, "x" + " " * 3000 + "y", "مرحبا 123456789 <0x41>", "a\x00b", "ﬁ ①  end "]


def write_corpus(spark, folder, texts):
    rows = [(k, t, "clash") for k, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string, length string").write.parquet(f"{folder}/documents.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory, data_root):
    given = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").limit(150).select("text").toPandas()["text"].tolist()
    rng = random.Random(1)
    long = " ".join(rng.choices(["river", "stone", "lamp", "door"], k=4000))
    texts = [*ODD, long, *given, long]
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), texts), texts


def test_packed_sequences(spark, corpus):
    from tokenizers import Tokenizer

    folder, texts = corpus
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    rows = defaultdict(list)
    bins = defaultdict(list)
    for r in queries.packed_sequences(spark, folder).collect():
        rows[r.doc_id].append(r)
        bins[r.sequence_id].append((r.offset, r.length))
    assert len(rows) == len(texts)
    for doc, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for k, r in enumerate(sorted(rows[doc], key=lambda r: r.piece)):
            assert (r.piece, r.start) == (k, at) and r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            assert r.length == 1024 or k == 0
            at += r.length
        assert at == len(ids) and (at > 1024 or len(rows[doc]) == 1)
    total = 0
    for placed in bins.values():
        ends = np.cumsum([n for _, n in sorted(placed)])
        assert [a for a, _ in sorted(placed)] == [0, *ends[:-1]] and ends[-1] <= 1024
        total += ends[-1]
    assert len(bins) <= 1.02 * total / 1024 + 1


def test_best_fit_keeps_every_capacity_and_equals_one_by_one():
    rng = np.random.default_rng(2)
    for _ in range(100):
        lengths, capacity, weights = rng.integers(1, 60, 80), (100, int(rng.integers(1, 6)), int(rng.integers(3600, 6000))), (1.0, 0.5, 2.0)
        sequence, place = sequence_packing.best_fit(lengths, capacity, weights)
        left = []
        for k in np.argsort(-lengths, kind="stable"):
            need = np.array([lengths[k], 1, lengths[k] ** 2])
            norm = [(((r - need) * np.sqrt(weights) / capacity) ** 2).sum() if (r >= need).all() else np.inf for r in left]
            if not norm or min(norm) == np.inf:
                left.append(np.array(capacity))
                norm.append(0)
            left[int(np.argmin(norm))] -= need
        used = [[int(lengths[sequence == s].sum()), int((sequence == s).sum()), int((lengths[sequence == s] ** 2).sum())] for s in range(sequence.max() + 1)]
        assert sorted(used) == sorted((np.array(capacity) - r).tolist() for r in left)
        assert (np.array(used) <= capacity).all()


def test_packing_of_no_or_too_long_pieces(spark):
    pieces = spark.createDataFrame([(5,), (3,)], "length int").withColumn("offset", F.lit("clash"))
    assert sorted((r.length, r.offset) for r in sequence_packing.pack(pieces, 8).collect()) == [(3, 5), (5, 0)]
    assert len({r.sequence_id for r in sequence_packing.pack(pieces, 8, max_documents=1).collect()}) == 2
    assert sequence_packing.pack(pieces.limit(0), 8).count() == 0
    with pytest.raises(ValueError):
        sequence_packing.pack(pieces, 4)


def all_runs(words, at_least):
    found = []
    for q in range(1, len(words) // 2 + 1):
        k = 0
        while k < len(words) - q:
            start = k
            while k < len(words) - q and words[k] == words[k + q]:
                k += 1
            n = k - start + q
            smaller = any(all(words[j] == words[j + p] for j in range(start, start + n - p)) for p in range(1, q))
            if k > start and n >= max(at_least, 2 * q) and not smaller:
                found.append((start, n, q))
            k += k == start
    return sorted(found)


def test_repeating_passages(spark, tmp_path):
    rng = random.Random(3)
    texts = [*ODD, "Go go Go go " * 4, "x\n" * 12, "x " * 11]
    for _ in range(150):
        words = [rng.choice("abcd"[: rng.randrange(1, 5)]) for _ in range(rng.randrange(60))]
        part = [f"w{rng.randrange(30)}" for _ in range(rng.randrange(1, 30))]
        texts.append("  ".join(words + (part * 4)[: rng.randrange(1, 120)] + words))
    docs = spark.read.parquet(write_corpus(spark, tmp_path / "t", texts) + "/documents.parquet")
    rows = {r.doc_id: r for r in queries.repeating_passages(docs).collect()}
    assert len(rows) == len(texts)
    for doc, text in enumerate(texts):
        words = SPACE.findall(text or "")
        runs = all_runs(words, 12)
        dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
        r = rows[doc]
        best = max(runs, key=lambda x: (x[1], -x[0], -x[2]), default=None)
        assert r.n_runs == len(runs)
        assert (r.start, r.length, r.period, r.exponent_milli) == ((*best, 1000 * best[1] // best[2]) if best else (None,) * 4)
        assert r.runs_sha256 == hashlib.sha256("".join("%d,%d,%d\n" % x for x in runs).encode()).hexdigest()
        assert r.collapsed_sha256 == hashlib.sha256(" ".join(w for i, w in enumerate(words) if i not in dropped).encode()).hexdigest()
    assert periodic_runs.find_runs(docs.limit(0)).count() == 0


def test_tokenizer_agreement(spark, corpus):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder, texts = corpus
    home = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{home}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    size = {i: len(token) for token, i in byte_pairs.read_ranks(f"{home}/byte_bpe_50k.tiktoken").items()}
    second = SentencePieceProcessor(model_file=f"{home}/piece_bpe_32k.model")

    def piece(i):
        name = second.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if re.fullmatch("<0x..>", name) else name.replace("▁", " ").encode()

    expected, held = [], Counter()
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        if not text or b"".join(map(piece, b)) != b" " + text.encode():
            expected.append(([], [], []))
            continue
        ends = [list(itertools.accumulate(sizes)) for sizes in ([size[i] for i in a], [len(piece(i)) for i in b])]
        groups, i, j = [], 0, 0
        for cut in sorted(set(ends[0]) & set(ends[1])):
            x, y = ends[0].index(cut, i) + 1, ends[1].index(cut, j) + 1
            groups.append((a[i:x], b[j:y]))
            i, j = x, y
        expected.append((a, b, groups))
        held.update({pair for g in groups for pair in itertools.product(*g)})
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    rows = {r.doc_id: r for r in queries.tokenizer_agreement(spark, folder).collect()}
    assert len(rows) == len(texts)
    for doc, (a, b, groups) in enumerate(expected):
        links = [pair for g in groups for pair in itertools.product(*g)]
        listed = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        assert tuple(rows[doc])[1:] == (
            len(a), len(b), len(groups), len(links), sum(held[p] == most[p[0]] for p in links), sum(held[p] for p in links),
            hashlib.sha256(listed.encode()).hexdigest() if groups else "",
        )
    aligned = token_alignment.align(spark.read.parquet(f"{folder}/documents.parquet").limit(0), byte_pairs.default_file(), byte_pairs.default_file("piece_bpe_32k.model"))
    assert token_alignment.agreement(aligned).count() == 0
