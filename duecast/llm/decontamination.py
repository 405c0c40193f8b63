"""Benchmark decontamination through a positional inverted index of the training texts.

`build_index` turns documents into index segments: for some megabytes of text,
every distinct word with the sorted list of places where it stands. A segment is
built and searched inside one task, so neither step moves texts or postings
between machines, and the stored index serves any number of later test sets.

`search` looks test items up. Each window of consecutive item words starts from
the postings of its rarest word and is intersected with the postings of the
others, moved by their offsets. `slop` 0 gives exact phrases; with a larger slop,
every word may stand up to that many words from its place (a proximity match).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecast.llm.words import ALNUM, find_words, slices
from duecast.session import materialize

#: Text that one index segment covers.
SEGMENT_BYTES = 2 << 20
#: Text of test items that is looked up at once.
BLOCK_BYTES = 16 << 20

_SEGMENT = "doc_ids array<bigint>, text_keys array<bigint>, first array<bigint>, terms binary, ends binary, places binary"
_MATCH = "doc_id bigint, text_key bigint, item_id string, first_word bigint, end_word bigint"


def with_text_key(docs: DataFrame) -> DataFrame:
    """Add `text_key`, a hash of the text: with doc_id it names a row even where ids are missing or repeated."""
    return docs.withColumn("text_key", F.xxhash64("text"))


def _one_list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def build_index(docs: DataFrame) -> DataFrame:
    """Index segments of the words of documents (doc_id, text), one row for each few megabytes of text.

    Null and empty texts are in the index without words. Other columns are ignored.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, size=SEGMENT_BYTES):
            words = find_words(part.column("text"), ALNUM)
            codes = words.codes()
            order = np.argsort(codes, kind="stable")
            terms, starts = np.unique(codes[order], return_index=True)
            ends = np.append(starts[1:], len(codes)) if len(codes) else starts
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_ids": _one_list(part.column("doc_id")),
                    "text_keys": _one_list(part.column("text_key")),
                    "first": _one_list(pa.array(words.first)),
                    "terms": [terms.tobytes()],
                    "ends": [ends.astype(np.uint32).tobytes()],
                    "places": [order.astype(np.uint32).tobytes()],
                }
            )

    rows = with_text_key(docs.select(F.col("doc_id").cast("bigint"), "text"))
    return rows.mapInArrow(segments, _SEGMENT)


class _Phrases:
    """Windows of test items: a matrix of word codes, with the length and the item of each window."""

    def __init__(self, items: pa.Table, size: int):
        items = items.combine_chunks()
        texts = pa.concat_arrays(items.column("text").chunks) if items.num_rows else pa.array([], pa.string())
        words = find_words(texts, ALNUM)
        codes, n = words.codes(), np.diff(words.first)
        self.names = items.column("item_id").to_pylist()
        count = np.where(n >= size, n - size + 1, np.minimum(n, 1))
        self.item = np.repeat(np.arange(len(n)), count)
        nth = np.arange(len(self.item)) - np.repeat(np.cumsum(count) - count, count)
        self.length = np.minimum(n, size)[self.item]
        at = (words.first[:-1][self.item] + nth)[:, None] + np.arange(size)
        self.codes = codes[np.minimum(at, len(codes) - 1)] if len(codes) else np.empty((0, size), np.uint64)

    def find(self, terms, ends, places, n_words: int, slop: int) -> tuple[np.ndarray, np.ndarray]:
        """Windows that occur among the words of a segment, and the place of the first word of each."""
        if not len(terms) or not len(self.length):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        size = self.codes.shape[1]
        starts = np.append(0, ends[:-1])
        # Postings of all terms as one sorted list: the term's rank, then the place.
        width = n_words + 2 * (size + slop) + 1
        postings = np.repeat(np.arange(len(terms)), ends - starts) * width + places + size + slop
        rank = np.minimum(np.searchsorted(terms, self.codes), len(terms) - 1)
        used = np.arange(size) < self.length[:, None]
        known = ((terms[rank] == self.codes) | ~used).all(axis=1)
        window = np.flatnonzero(known)
        counts = np.where(used[window], (ends - starts)[rank[window]], np.iinfo(np.int64).max)
        by_rarity = np.argsort(counts, axis=1, kind="stable")
        rarest = by_rarity[:, 0]
        low, n = starts[rank[window, rarest]], counts[np.arange(len(window)), rarest]
        own = np.repeat(np.arange(len(window)), n)
        at = places[np.arange(len(own)) - np.repeat(np.cumsum(n) - n, n) + low[own]].astype(np.int64) - rarest[own]
        for k in range(1, size):
            word = by_rarity[own, k]
            sought = rank[window[own], word] * width + at + word + size
            found = np.searchsorted(postings, sought)
            hit = (found < len(postings)) & (postings[np.minimum(found, len(postings) - 1)] <= sought + 2 * slop)
            keep = hit | (word >= self.length[window[own]])
            own, at = own[keep], at[keep]
        return window[own], at


def search(
    index: DataFrame, items: DataFrame, window: int = 10, slop: int = 0, items_per_block: int = 5000
) -> DataFrame:
    """Passages of the indexed documents that hold windows of test items (item_id, text).

    Returns doc_id, text_key, item_id, first_word and end_word (words counted from
    0, end exclusive) for every run of overlapping matches of an item. An item with
    fewer words than the window is looked for whole; one without words matches
    nothing. The items go to the tasks in blocks of `items_per_block`, or fewer long ones.
    The matches of a block are written before the next is read, so memory doesn't grow
    with the number of items.
    """
    rows = items.select(F.col("item_id").cast("string"), "text").where("text is not null")
    n, size = rows.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(1, math.ceil(n / items_per_block), math.ceil(size / BLOCK_BYTES))
    found = None
    for k in range(blocks):
        phrases = _Phrases(rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).toArrow(), window)
        part = materialize(index.mapInArrow(_matcher(phrases, slop), _MATCH), "matches")
        found = part if found is None else found.unionByName(part)
    return found


def _matcher(phrases: _Phrases, slop: int):
    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                get = {name: batch.column(name)[k] for name in batch.schema.names}
                first = get["first"].values.to_numpy(zero_copy_only=False)
                terms = np.frombuffer(get["terms"].as_py(), np.uint64)
                ends = np.frombuffer(get["ends"].as_py(), np.uint32).astype(np.int64)
                places = np.frombuffer(get["places"].as_py(), np.uint32)
                window, at = phrases.find(terms, ends, places, int(first[-1]), slop)
                start = np.maximum(at, 0)
                end = np.minimum(at + phrases.length[window], first[-1])
                row = np.searchsorted(first, start, side="right") - 1
                inside = end <= first[row + 1]
                item, row, start, end = phrases.item[window][inside], row[inside], start[inside], end[inside]
                order = np.lexsort((start, item, row))
                item, row, start, end = item[order], row[order], start[order], end[order]
                # Windows of one item follow each other by one word and have one length, so their ends ascend too.
                new = np.ones(len(item), bool)
                new[1:] = (item[1:] != item[:-1]) | (row[1:] != row[:-1]) | (start[1:] > end[:-1])
                head = np.flatnonzero(new)
                tail = np.append(head[1:], len(item))[: len(head)] - 1
                row = row[head]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": get["doc_ids"].values.take(pa.array(row)),
                        "text_key": get["text_keys"].values.take(pa.array(row)),
                        "item_id": pa.array([phrases.names[i] for i in item[head]], pa.string()),
                        "first_word": start[head] - first[row],
                        "end_word": end[tail] - first[row],
                    }
                )

    return matches


def document_report(index: DataFrame, matches: DataFrame, near: DataFrame | None = None) -> DataFrame:
    """One row per indexed document: its words, the words inside matches, and the items found.

    `near` adds n_near, the number of items found by a proximity search. Rows with
    the same doc_id and text have the same result.
    """
    key = ["doc_id", "text_key"]
    docs = index.select(
        F.explode(F.arrays_zip("doc_ids", "text_keys", F.slice("first", 1, F.size("doc_ids")).alias("low"),
                               F.slice("first", 2, F.size("doc_ids")).alias("high"))).alias("d")
    ).select(F.col("d.doc_ids").alias("doc_id"), F.col("d.text_keys").alias("text_key"),
             (F.col("d.high") - F.col("d.low")).alias("n_words"))
    # Matches of several items may overlap: a match adds the words past the furthest end before it.
    before = F.max("end_word").over(_ordered(key))
    added = F.greatest(F.lit(0), F.col("end_word") - F.greatest("first_word", F.coalesce(before, F.lit(0))))
    hits = (
        matches.distinct().withColumn("added", added).groupBy(*key)
        .agg(F.sum("added").alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("items"))
    )
    out = _left(docs, hits, key)
    if near is not None:
        out = _left(out, near.groupBy(*key).agg(F.count_distinct("item_id").alias("n_near")), key)
        out = out.withColumn("n_near", F.coalesce("n_near", F.lit(0)))
    return out.withColumns({"n_hit": F.coalesce("n_hit", F.lit(0)), "items": F.coalesce("items", F.array())})


def _ordered(key: list[str]):
    from pyspark.sql import Window

    return Window.partitionBy(*key).orderBy("first_word", "end_word", "item_id").rowsBetween(Window.unboundedPreceding, -1)


def _left(left: DataFrame, right: DataFrame, key: list[str]) -> DataFrame:
    """Left join on columns that may be null."""
    renamed = right.withColumnsRenamed({k: f"_{k}" for k in key})
    same = [left[k].eqNullSafe(renamed[f"_{k}"]) for k in key]
    return left.join(renamed, same, "left").drop(*[f"_{k}" for k in key])
