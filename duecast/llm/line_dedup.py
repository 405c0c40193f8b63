"""Repeated lines across documents, also with one word changed, added or left out.

Lines within one word of each other meet in their deletion neighbourhoods: the line
itself and every line made by leaving out one word. Equal lines are collapsed first.
A line can only have a near copy when another line shares its first or its last half,
so the others never make a neighbourhood.

A line goes when the same line, or one within the edit bound, stands earlier and stays: in a
document with a smaller doc_id, or further up in the same one. So text is never lost along
a chain of small changes. Lines are decided in rounds: one that meets no earlier undecided line
stays, and the lines around it go. Each neighbourhood key only tells its earliest
line, so a line with very many variants costs no pairs. The same words count at
any length; short lines (headings, list items, salutations) are often one word from
another by chance, so only longer ones are compared with a word changed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecast.llm.decontamination import _left, with_text_key
from duecast.llm.lookup import keyed_rows, mark_possible, spread_join
from duecast.llm.quality_rules import _let
from duecast.llm.words import SPACED, Runs, Words, find_words, mix, slices
from duecast.session import materialize

#: Shorter lines only go when they repeat word for word.
MIN_WORDS = 10
#: Lines that make up more than one in so many are joined without a shuffle; there are fewer of them than this.
COMMON = 1000
_ROW = ["doc_id", "text_key"]


def _lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, Words]:
    """The text and the number of every line, and the lines' words."""
    split = pc.split_pattern(pc.fill_null(texts.cast(pa.large_string()), ""), "\n")
    count = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(len(count)), count)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count), find_words(split.flatten(), SPACED)


def _line_codes(min_words: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            row, number, words = _lines(part.column("text"))
            runs, n = Runs(words.codes()), np.diff(words.first)
            at = np.flatnonzero(n)
            start, end, n = words.first[at], words.first[at + 1], n[at]
            long = n >= min_words
            halves = []
            # A line meets lines of its own length, and those a word shorter or longer.
            for size in (n, n - 1):
                for k, (a, b) in enumerate(((start, start + size // 2), (end - size // 2, end))):
                    halves.append(mix(runs.code(a, b) + (2 * size + k).astype(np.uint64)))
            flat = np.stack(halves, axis=1)[long].ravel().view(np.int64)
            ends = np.append(0, np.cumsum(4 * long))
            take = pa.array(row[at])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(take), part.column("text_key").take(take), pa.array(number[at], pa.int32()), pa.array(runs.code(start, end).view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))],
                names=["doc_id", "text_key", "line", "code", "halves"],
            )

    return emit


def _neighbourhoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys of the chosen lines of each text, with the lines' words for the final check.

    role 0: a word left out at a known place, shared by lines that differ in that word;
    role 1: a word left out; role 2: the line itself, which equals a longer line's role 1.
    """
    for part in slices(batches):
        row, number, words = _lines(part.column("text"))
        lists = part.column("lines")
        chosen = lists.flatten().to_numpy(zero_copy_only=False)
        owner = np.repeat(np.arange(part.num_rows), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
        at = np.searchsorted(row, owner) + chosen
        codes = words.codes()
        runs, start, end = Runs(codes), words.first[at], words.first[at + 1]
        n = end - start
        of = np.repeat(np.arange(len(at)), n)
        place = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
        left = runs.without(start[of], end[of], start[of] + place)
        whole = runs.code(start, end)
        line = np.concatenate([of, of, np.arange(len(at))])
        key = np.concatenate([mix(left + place.astype(np.uint64) + np.uint64(1)), left, whole])
        role = np.repeat(np.array([0, 1, 2], np.int32), [len(of), len(of), len(at)])
        own = pa.array(owner[line])
        yield pa.RecordBatch.from_arrays(
            [pa.array(key.view(np.int64)), pa.array(role), pa.array(whole[line].view(np.int64)), part.column("doc_id").take(own),
             part.column("text_key").take(own), pa.array(chosen[line], pa.int32()),
             pa.array([codes[a:b].tobytes() if r == 2 else None for r, a, b in zip(role.tolist(), start[line].tolist(), end[line].tolist())], pa.binary())],
            names=["key", "role", "code", "doc_id", "text_key", "line", "words"],
        )


def within_one_edit(x: np.ndarray, y: np.ndarray) -> bool:
    """Whether two sequences differ by at most one item changed, added or left out."""
    if len(x) > len(y):
        x, y = y, x
    if len(y) - len(x) > 1:
        return False
    differ = np.flatnonzero(x != y[: len(x)])
    if not len(differ):
        return True
    k = int(differ[0])
    return np.array_equal(x[k + (len(x) == len(y)) :], y[k + 1 :])


def _checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = [within_one_edit(*(np.frombuffer(v.as_buffer(), np.uint64) for v in pair)) for pair in zip(batch.column("x"), batch.column("y"))]
        yield batch.select(["code"]).filter(pa.array(keep, pa.bool_()))


def _near_copies(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Codes of distinct lines (code, place, halves) that have an earlier line within one edit."""
    halves = lines.select("code", F.explode("halves").alias("half")).distinct()
    shared = materialize(halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half"), "shared-halves")
    alive = halves.join(shared, "half").select("code").distinct()
    chosen = lines.join(alive, "code").groupBy(*[F.col(f"place.{c}").alias(c) for c in _ROW]).agg(F.collect_list("place.line").alias("lines"))
    chosen = chosen.withColumnsRenamed({c: f"_{c}" for c in _ROW})
    chosen = materialize(chosen, "chosen-lines")
    docs = mark_possible(docs, F.struct(*_ROW), chosen, F.struct(*[F.col(f"_{c}").alias(c) for c in _ROW])).where("_possible")
    texts = docs.join(chosen, [docs[c].eqNullSafe(chosen[f"_{c}"]) for c in _ROW]).select(*_ROW, "text", "lines")
    kinds = "key bigint, role int, code bigint, doc_id bigint, text_key bigint, line int, words binary"
    hood = materialize(texts.mapInArrow(_neighbourhoods, kinds), "neighbourhoods")
    pairs = materialize(_decide(hood.select("key", "role", "code", F.struct("doc_id", "text_key", "line", "code").alias("place"))), "removed-by")
    sequences = hood.where("role = 2").select("code", "words").dropDuplicates(["code"])
    left = materialize(pairs.join(sequences.select("code", F.col("words").alias("x")), "code"), "removed-words")
    right = sequences.select(F.col("code").alias("earlier"), F.col("words").alias("y")).join(pairs.select("earlier").distinct(), "earlier", "left_semi")
    return spread_join(left, right, "earlier").select("code", "x", "y").mapInArrow(_checked, "code bigint")


def _met(rows: DataFrame, others: DataFrame, name: str) -> DataFrame:
    """Add the earliest of the other lines that each row's key says is one edit away, or null."""
    # A line meets its equals in role, but a line left whole meets those with a word left out.
    first = others.groupBy("key").agg(*[F.min(F.when(F.col("role") == r, F.col("place"))).alias(f"first_{r}") for r in range(3)])
    met = F.when(F.col("role") == 0, F.col("first_0")).when(F.col("role") == 1, F.col("first_2")).otherwise(F.col("first_1"))
    return rows.join(first, "key").select(*rows.columns, met.alias(name))


def _decide(hood: DataFrame) -> DataFrame:
    """Lines that go, each with one that stays: code and earlier, from neighbourhoods (key, role, code, place)."""
    meets = hood.groupBy("key").agg(*[F.count_if(F.col("role") == r).alias(f"n{r}") for r in range(3)])
    # Written first, so that few keys are joined without a shuffle of all neighbourhoods.
    meets = materialize(meets.where("n0 > 1 or (n1 > 0 and n2 > 0)").select("key"), "shared-keys")
    rows = materialize(hood.join(meets, "key"), "undecided")
    removed = None
    while True:
        stay = _met(rows, rows, "before").groupBy("code").agg(F.max(F.coalesce(F.col("before") < F.col("place"), F.lit(False))).alias("waits")).where("not waits")
        stay = materialize(rows.join(stay.select("code"), "code"), "staying")
        near = _met(rows, stay, "by").where(F.col("by.code") != F.col("code")).groupBy("code").agg(F.min("by").alias("by"))
        gone = materialize(near.select("code", F.col("by.code").alias("earlier")), "going")
        removed = gone if removed is None else removed.unionByName(gone)
        decided = stay.select("code").unionByName(gone.select("code")).distinct()
        rows = materialize(rows.join(decided, "code", "left_anti"), "undecided")
        if rows.isEmpty():
            return removed


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Lines of documents (doc_id, text) to remove: doc_id, text_key and an array of line numbers from 0."""
    keyed = with_text_key(docs.select(F.col("doc_id").cast("bigint"), "text"))
    lines = materialize(keyed.mapInArrow(_line_codes(min_words), "doc_id bigint, text_key bigint, line int, code bigint, halves array<bigint>"), "lines")
    place = F.struct("doc_id", "text_key", "line")
    distinct = materialize(lines.groupBy("code").agg(F.min(place).alias("place"), F.first("halves").alias("halves"), F.count("*").alias("n")), "distinct-lines")
    near = _near_copies(keyed, distinct).withColumn("near", F.lit(True))
    known = materialize(distinct.join(near, "code", "left").where("n > 1 or near").select("code", F.col("place").alias("first"), "near", "n"), "repeated-lines")
    is_common = F.col("n") > lines.count() / COMMON
    common, others = F.broadcast(known.where(is_common)), known.where(~is_common)
    all_lines = lines.select(*_ROW, "line", "code")
    repeated = all_lines.join(common, "code").unionByName(all_lines.join(common, "code", "left_anti").join(others, "code"))
    return (
        repeated.where(F.col("near") | (place != F.col("first")))
        .groupBy(*_ROW).agg(F.collect_set("line").alias("repeated"))
    )


def dedup_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Documents without the lines that also stand, and stay, earlier in the corpus, word for word or with one word different.

    All rows and columns stay; `text` loses its repeated lines, and n_lines and n_removed
    (existing columns of these names are replaced) count the lines before and those removed.
    Lines of fewer than `min_words` words only go when they repeat word for word, and lines
    without words stay. A null text stays null with 0 lines. Rows
    with the same doc_id and text lose the same lines.
    """
    docs = docs.drop("n_lines", "n_removed")
    text = F.col("row.text")
    left = lambda lines: F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("repeated")), lambda k: F.get(lines, k))
    kept = _let(F.split(text, "\n", -1), left)
    removed = materialize(repeated_lines(docs, min_words), "removed-lines")
    marked = mark_possible(keyed_rows(docs), F.struct(*_ROW), removed, F.struct(*_ROW))
    untouched = marked.where("not _possible").withColumn("repeated", F.lit(None).cast("array<int>"))
    out = untouched.unionByName(_left(marked.where("_possible"), removed, _ROW))
    new_text = F.when(F.col("repeated").isNull(), text).otherwise(F.array_join(kept, "\n")).alias("text")
    return out.select(
        *[new_text if c == "text" else F.col("row")[c].alias(c) for c in docs.columns],
        F.coalesce(F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"), F.lit(""))) + 1, F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("repeated") * F.col("repeated").isNotNull().cast("int"), F.lit(0)).alias("n_removed"),
    )
