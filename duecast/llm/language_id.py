"""Language of every word of a text by a linear-chain conditional random field.

A word's features are its first and last bytes, the byte trigrams inside it and the
word itself (the lexicon). Learned transitions say how likely the language changes
from one word to the next. The forward-backward recursions give each word a
probability for every language, so texts that switch between languages are labelled
word by word; the language of a text is the one with the largest expected share.

Training texts have one language each. Sequences that switch are made by joining
stretches of texts in different languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from duecast.llm.words import ALNUM, SLICE_BYTES, Words, find_words, mix, slices

AFFIXES = (2, 3, 4, -2, -3, -4)  # bytes from the beginning, or from the end if negative
BUCKETS = 18  # bits of the hashed feature table
LENGTH = 24  # words in a training sequence
UNKNOWN = "und"
#: Characters of a text that the model learns from; of a longer text, a stretch from anywhere.
STRETCH = 10_000
#: Words that the chain runs over at once, and the words around them that it also reads.
PIECE, CONTEXT = 1024, 64


def _word_buckets(words: Words) -> np.ndarray:
    """Feature buckets of each word: its affixes, then the word itself."""
    codes = [words.codes(n) for n in AFFIXES] + [words.codes()]
    return np.stack([(mix(c + np.uint64(k)) >> np.uint64(64 - BUCKETS)).astype(np.int64) for k, c in enumerate(codes)])


def _trigram_buckets(data: np.ndarray) -> np.ndarray:
    """The bucket of the byte trigram that starts at each place."""
    if len(data) < 3:
        return np.empty(0, np.int64)
    low = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint64)
    code = (low[:-2] << np.uint64(16)) | (low[1:-1] << np.uint64(8)) | low[2:]
    return (mix(code + np.uint64(1 << 32)) >> np.uint64(64 - BUCKETS)).astype(np.int64)


@dataclass
class LanguageModel:
    """Languages, feature weights (bucket, language) and transition scores (from, to)."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def word_scores(self, words: Words) -> np.ndarray:
        """The score of each word in each language."""
        out = np.zeros((len(words.start), len(self.languages)))
        for buckets in _word_buckets(words):
            out += self.weights[buckets]
        # A block of words and one language at a time, for memory.
        cuts = np.unique(np.searchsorted(words.start, np.arange(0, len(words.data) + SLICE_BYTES, SLICE_BYTES)))
        for a, b in zip(cuts, cuts[1:]):
            low = words.start[a]
            places = _trigram_buckets(words.data[low : words.end[b - 1]])
            start, end = words.start[a:b] - low, np.maximum(words.start[a:b], words.end[a:b] - 2) - low
            for k in range(len(self.languages)):
                total = np.append(0.0, np.cumsum(self.weights[places, k], dtype=np.float64))
                # Words of one or two bytes hold no trigram, also at the end of the text.
                out[a:b, k] += total[np.minimum(end, len(total) - 1)] - total[np.minimum(start, len(total) - 1)]
        return out

    def word_shares(self, words: Words) -> np.ndarray:
        """The probability of each language for each word.

        Long texts are cut into pieces. What stands more than CONTEXT words away from a piece
        doesn't change its labels.
        """
        n = np.diff(words.first)
        count = -(-n // PIECE)
        own = np.repeat(np.arange(len(n)), count)
        start = words.first[own] + (np.arange(len(own)) - np.repeat(np.cumsum(count) - count, count)) * PIECE
        end = np.minimum(start + PIECE, words.first[own + 1])
        low, high = np.maximum(start - CONTEXT, words.first[own]), np.minimum(end + CONTEXT, words.first[own + 1])
        first = np.append(0, np.cumsum(high - low))
        word = np.arange(first[-1]) - np.repeat(first[:-1] - low, high - low)
        share, _ = forward_backward(self.word_scores(words)[word], first, self.transitions)
        return share[(word >= np.repeat(start, high - low)) & (word < np.repeat(end, high - low))]


def forward_backward(scores: np.ndarray, first: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The probability of every label for every word, given its whole sequence and given only the words up to it.

    Sequence i has rows first[i] to first[i + 1] - 1.

    All sequences take each step together, the longest first, so that those still
    running are always the leading ones.
    """
    step = np.exp(transitions)
    local = np.exp(scores - scores.max(axis=1, keepdims=True)) if len(scores) else scores
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    start, length = first[:-1][order], length[order]
    running = np.searchsorted(-length, -np.arange(1, length[0] + 1), side="right") if len(length) else []
    out = np.empty_like(local)
    state = np.ones((len(order), scores.shape[1]))
    for t, n in enumerate(running):
        state = (state[:n] @ step if t else state[:n]) * local[start[:n] + t]
        state /= state.sum(axis=1, keepdims=True)
        out[start[:n] + t] = state
    forward = out.copy()
    state = np.ones((len(order), scores.shape[1]))
    for t in range(len(running) - 2, -1, -1):
        n = running[t + 1]
        back = (state[:n] * local[start[:n] + t + 1]) @ step.T
        state[:n] = back / back.sum(axis=1, keepdims=True)
        out[start[:n] + t] *= state[:n]
    return (out / out.sum(axis=1, keepdims=True) if len(out) else out), forward


def expected_transitions(share: np.ndarray, forward: np.ndarray, first: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """How often each label is expected to follow each other one (from, to), over all sequences."""
    inside = np.ones(len(share), bool)
    inside[first[1:] - 1] = False
    before = np.flatnonzero(inside)
    step = np.exp(transitions)
    return step * (forward[before].T @ (share[before + 1] / (forward[before] @ step)))


def sample_texts(docs: DataFrame, per_language: int = 300) -> DataFrame:
    """About per_language texts of every language (all of a rarer one), chosen by a hash of the id, and at most STRETCH characters of each."""
    known = docs.where("text is not null and lang is not null")
    counts = known.groupBy("lang").agg(F.count("*").alias("_n")).withColumnRenamed("lang", "_lang")
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    return known.join(F.broadcast(counts), F.col("lang") == F.col("_lang")).where(share * F.col("_n") < per_language).select(
        F.substring("text", (1 + F.pmod(F.xxhash64("text"), F.greatest(F.lit(1), F.length("text") - STRETCH + 1))).cast("int"), F.lit(STRETCH)).alias("text"), "lang"
    )


def fit(docs: DataFrame, per_language: int = 300, sequences: int = 3000, steps: int = 40, seed: int = 7) -> LanguageModel:
    """Learn from documents (doc_id, text, lang): about `per_language` texts of every language there is.

    Of a long text, a stretch of STRETCH characters is used. Rows without a text or a language
    are left out. Without any, the model knows no language.
    """
    table = sample_texts(docs, per_language).toPandas().sort_values(["lang", "text"]).reset_index(drop=True)
    words = find_words(pa.array(table["text"], pa.string()), ALNUM)
    languages = sorted(table["lang"].unique())
    n_words = np.diff(words.first)
    label = np.searchsorted(languages, table["lang"]) if languages else np.empty(0, np.int64)
    model = LanguageModel(languages, np.zeros((1 << BUCKETS, len(languages)), np.float32), np.zeros((len(languages),) * 2))
    if len(languages) < 2 or not n_words.any():
        return model

    # Each sequence has one to three stretches of words from texts of any language.
    rng = np.random.default_rng(seed)
    texts = [np.flatnonzero((label == k) & (n_words > 0)) for k in range(len(languages))]
    usable = [k for k in range(len(languages)) if len(texts[k])]
    token = np.empty((sequences, LENGTH), np.int64)
    target = np.empty((sequences, LENGTH), np.int64)
    for s in range(sequences):
        cuts = [0, *sorted(rng.integers(1, LENGTH, rng.integers(0, 3))), LENGTH]
        for a, b in zip(cuts, cuts[1:]):
            k = rng.choice(usable)
            text = rng.choice(texts[k])
            token[s, a:b] = words.first[text] + (rng.integers(n_words[text]) + np.arange(b - a)) % n_words[text]
            target[s, a:b] = k
    token, target = token.ravel(), target.ravel()

    used, of = np.unique(token, return_inverse=True)
    chosen = Words(np.array([0, len(used)]), words.start[used], words.end[used], words.data)
    buckets = _word_buckets(chosen)
    size = np.maximum(chosen.end - chosen.start - 2, 0)
    owner = np.repeat(np.arange(len(used)), size)
    inner = _trigram_buckets(words.data)[np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size) + chosen.start[owner]]
    place = np.concatenate([*buckets, inner])
    word = np.concatenate([np.tile(np.arange(len(used)), len(buckets)), owner])

    first = np.arange(0, len(token) + 1, LENGTH)
    truth = np.eye(len(languages))[target]
    inside = np.arange(len(token)) % LENGTH < LENGTH - 1
    pairs = np.zeros_like(model.transitions)
    np.add.at(pairs, (target[:-1][inside[:-1]], target[1:][inside[:-1]]), 1)
    squares, weights = np.full(model.weights.shape, 1e-6), np.zeros(model.weights.shape)
    for _ in range(steps):
        score = np.stack([np.bincount(word, weights[place, k], len(used)) for k in range(len(languages))], axis=1)[of]
        share, forward = forward_backward(score, first, model.transitions)
        error = np.stack([np.bincount(of, (share - truth)[:, k], len(used)) for k in range(len(languages))], axis=1) / len(token)
        slope = np.stack([np.bincount(place, error[word, k], len(weights)) for k in range(len(languages))], axis=1) + 1e-7 * weights
        squares += slope**2
        weights -= 0.2 * slope / np.sqrt(squares)
        joint = expected_transitions(share, forward, first, model.transitions)
        model.transitions += 0.5 * np.clip(np.log((pairs + 1) / (joint + 1)), -1, 1)
    model.weights = weights.astype(np.float32)
    return model


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred, lang_score and lang_runs to documents with a text.

    lang_pred is the language with the largest expected share of words, lang_score that
    share; a text that is null or has no letter gets "und" and 0. lang_runs lists the
    stretches of words of one language (lang, first_word, end_word). Other columns and all
    rows are kept; existing columns of the three names are replaced.
    """
    docs = docs.drop("lang_pred", "lang_score", "lang_runs")
    added = "lang_pred string, lang_score double, lang_runs array<struct<lang: string, first_word: bigint, end_word: bigint>>"
    schema = StructType([*docs.schema.fields, *StructType.fromDDL(added).fields])
    names = pa.array([*model.languages, UNKNOWN], pa.string())

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            text = pc.fill_null(part.column("text"), "")
            words = find_words(text, ALNUM)
            n = np.diff(words.first)
            known = pc.match_substring_regex(text, r"\p{L}").to_numpy(zero_copy_only=False) & (n > 0) & bool(model.languages)
            best, score = np.full(len(n), len(model.languages)), np.zeros(len(n))
            runs = (np.zeros(len(n) + 1, np.int64), *[np.empty(0, np.int64)] * 3)
            if known.any():
                share = model.word_shares(words)
                total = np.concatenate([np.zeros((1, share.shape[1])), np.cumsum(share, axis=0)])
                mean = (total[words.first[1:]] - total[words.first[:-1]])[known] / n[known, None]
                best[known], score[known] = mean.argmax(axis=1), np.clip(mean.max(axis=1), 0, 1)
                runs = _runs(share.argmax(axis=1), words, known)
            ends, lang, a, b = runs
            items = pa.StructArray.from_arrays([names.take(pa.array(lang)), pa.array(a), pa.array(b)], names=["lang", "first_word", "end_word"])
            columns = [*part.columns, names.take(pa.array(best)), pa.array(score), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), items)]
            yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names, "lang_pred", "lang_score", "lang_runs"])

    return docs.mapInArrow(labelled, schema)


def _runs(label: np.ndarray, words: Words, known: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretches of equal labels within each known text: where each text's end, the label, the first word and the end."""
    row = words.row
    new = np.ones(len(label), bool)
    new[1:] = (label[1:] != label[:-1]) | (row[1:] != row[:-1])
    start = np.flatnonzero(new)
    end = np.append(start[1:], len(label))
    keep = known[row[start]]
    start, end = start[keep], end[keep]
    own = row[start]
    return np.searchsorted(own, np.arange(len(known) + 1)), label[start], start - words.first[own], end - words.first[own]
