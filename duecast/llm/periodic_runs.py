"""Passages that repeat the same words over and over, found with a suffix automaton.

A run is a longest stretch of words that repeats with some period, at least twice. The
states of the automaton form a tree by suffix links; the path from a prefix's state to the
root holds all suffixes of the prefix. Each word in turn accesses its path as in a link-cut
tree: the path is recoloured with the place where its suffixes now end, which cuts it into
segments by the place where they ended last. When the distance between the two places is
no longer than the segment's longest suffix, the suffix touches its former occurrence: a
square, which ends one word further for as long as the run goes on. Paths are kept as
stacks of segments on the heavy paths of the tree, so an access changes few of them.

In a run of m words or more, each word lies in a window of m / 2 words that stands at
least twice in the run. So only stretches covered by such windows are given to the
automaton, which spares it nearly all of ordinary text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecast.llm.words import SPACED, find_words, mix, slices

MIN_WORDS = 12


def _suffix_tree(word: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton's links, the longest word of each state, and the state of each prefix."""
    after, link, length, prefixes = [{}], [-1], [0], []
    last = 0
    for c in word:
        new = len(after)
        after.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in after[p]:
            after[p][c] = new
            p = link[p]
        if p >= 0:
            q = after[p][c]
            if length[q] > length[p] + 1:
                # The shorter words of q now end in more places than its longer ones.
                part = len(after)
                after.append(after[q].copy())
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = part
                while p >= 0 and after[p].get(c) == q:
                    after[p][c] = part
                    p = link[p]
                q = part
            link[new] = q
        last = new
        prefixes.append(new)
    return link, length, prefixes


def _heavy_paths(link: list[int], length: list[int]) -> list[int]:
    """The top of the heavy path that each state is on."""
    order = np.argsort(length, kind="stable").tolist()
    size, heavy = [1] * len(link), [-1] * len(link)
    for v in reversed(order[1:]):
        up = link[v]
        size[up] += size[v]
        if heavy[up] < 0 or size[v] > size[heavy[up]]:
            heavy[up] = v
    top = list(range(len(link)))
    for v in order[1:]:
        if link[v] and heavy[link[v]] == v:
            top[v] = top[link[v]]
    return top


def runs_of(word: list[int]) -> dict[tuple[int, int], int]:
    """The last place of every run in a sequence, by the run's first place and its smallest period."""
    link, length, prefixes = _suffix_tree(word)
    top = _heavy_paths(link, length)
    # Segments of each heavy path as (longest suffix, last end), the one nearest to the root at the end of the list.
    segments: dict[int, list[tuple[int, int]]] = {}
    runs: dict[tuple[int, int], int] = {}
    for i, v in enumerate(prefixes):
        below = -1
        while v > 0:
            path, longest = segments.setdefault(top[v], []), length[v]
            passed, done = [], 0
            while path and path[-1][0] <= longest:
                passed.append(path.pop())
                done = passed[-1][0]
            if path and done < longest:
                passed.append((longest, path[-1][1]))
            path.append((longest, i))
            for suffix, end in passed:
                # A segment that goes on from the path below was met there with its longest suffix.
                if suffix >= i - end and end != below:
                    runs[end - suffix + 1, i - end] = i
            if passed:
                below = passed[0][1]
            v = link[top[v]]
    return runs


def _repetitive_stretches(codes: np.ndarray, owner: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First and end of the stretches of words that only windows found twice in the stretch cover."""
    word = np.arange(len(codes))
    while len(word) >= 2 * window:
        stretch = np.cumsum(np.append(True, (np.diff(word) > 1) | (np.diff(owner[word]) > 0)))
        at = np.flatnonzero(stretch[: len(word) - window + 1] == stretch[window - 1 :])
        key = mix(stretch[at].astype(np.uint64))
        for k in range(window):
            key = mix(key + codes[word[at + k]])
        order = np.argsort(key)
        same = np.flatnonzero(key[order[1:]] == key[order[:-1]])
        twice = at[np.unique(np.concatenate([order[same], order[same + 1]]))]
        change = np.zeros(len(word) + 1, np.int64)
        change[twice] += 1
        change[twice + window] -= 1
        covered = np.cumsum(change[:-1]) > 0
        if covered.all():
            first = np.flatnonzero(np.append(True, np.diff(stretch) > 0))
            return word[first], word[np.append(first[1:], len(word)) - 1] + 1
        word = word[covered]
    return word[:0], word[:0]


def find_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Runs of at least `min_words` words in documents (doc_id, text), and the texts without the repeats.

    Words stand between white space, and case counts. Returns for every row doc_id, runs
    (start, length, period: words, counted from 0, in order) and collapsed: the words
    outside every repeat, joined by spaces, where each run keeps its first period. A null
    or empty text has no runs and an empty `collapsed`. Memory grows with the longest
    repetitive stretch, by about half a kilobyte for each of its words.
    """
    window = -(-min_words // 2)
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = find_words(part.column("text"), SPACED, fold_case=False)
            codes, row = words.codes(), words.row
            runs: dict[int, list[tuple[int, int, int]]] = {}
            for a, b in zip(*(x.tolist() for x in _repetitive_stretches(codes, row, window))):
                own = int(row[a])
                start = a - int(words.first[own])
                for (first, period), last in runs_of(codes[a:b].tolist()).items():
                    if last - first + 1 >= min_words:
                        runs.setdefault(own, []).append((start + first, last - first + 1, period))
            collapsed = []
            for k, text in enumerate(part.column("text")):
                left = (text.as_buffer().to_pybytes() if text.is_valid else b"").split()
                if k in runs:
                    runs[k].sort()
                    change = np.zeros(len(left) + 1, np.int64)
                    for start, length, period in runs[k]:
                        change[start + period] += 1
                        change[start + length] -= 1
                    left = [left[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
                collapsed.append(b" ".join(left))
            items = [[dict(zip(("start", "length", "period"), run)) for run in runs.get(k, [])] for k in range(part.num_rows)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(items, kind), pa.array(collapsed, pa.binary()).cast(pa.string())], names=["doc_id", "runs", "collapsed"]
            )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        found, "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    )
