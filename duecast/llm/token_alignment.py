"""Alignment of two tokenizers over the same texts, and how well their tokens agree.

Each token covers a range of a text's bytes. All ranges of both tokenizers are sorted by
their start, with a running maximum of their ends; where a start reaches that maximum,
both have a boundary and a new group begins. Within a group, every token of one tokenizer
is linked with every token of the other.

How often two tokens are linked, over all documents, tells which token of the second
vocabulary stands for a token of the first. Most links are between a few common pairs,
whose counts go to every task; only links of the others are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecast.llm.byte_pairs import encode, read_ranks
from duecast.llm.words import slices
from duecast.session import materialize

#: Pairs that make up more than one in so many are joined without a shuffle; there are fewer of them than this.
COMMON = 1 << 17
_ID_BITS = 20
_ALIGNED = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, pairs array<bigint>, times array<bigint>"


@lru_cache(maxsize=2)
def _byte_lengths(rank_file: str) -> np.ndarray:
    ranks = read_ranks(rank_file)
    out = np.zeros(max(ranks.values()) + 1, np.int64)
    out[list(ranks.values())] = [len(token) for token in ranks]
    return out


@lru_cache(maxsize=2)
def _pieces(model_file: str):
    """A sentence-piece model, the bytes of its pieces, and their lengths."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    table = [bytes([int(n[3:5], 16)]) if model.is_byte(i) else n.replace("\u2581", " ").encode() for i, n in enumerate(names)]
    return model, table, np.array([len(b) for b in table])


@lru_cache(maxsize=4)
def _decimals(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The digits of all numbers of so many bits, in rows of 8 bytes, and how many each has."""
    number = np.arange(1 << bits)
    digits = np.searchsorted(10 ** np.arange(1, 7), number, side="right") + 1
    place = np.maximum(digits[:, None] - 1 - np.arange(8), 0)
    return (number[:, None] // 10**place % 10 + ord("0")).astype(np.uint8), digits


def coalesce(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token of A and of B, whose ranges each cover all bytes from 0 in order."""
    start = np.concatenate([[0], ends_a[:-1], [0], ends_b[:-1]]) if len(ends_a) else np.empty(0, np.int64)
    end = np.concatenate([ends_a, ends_b])
    order = np.lexsort((end, start))
    reach = np.maximum.accumulate(end[order])
    new = np.append(False, start[order][1:] >= reach[:-1])[: len(order)]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(new)
    return group[: len(ends_a)], group[len(ends_a) :]


def _grouped(a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, last: np.ndarray) -> tuple[bytes, np.ndarray]:
    """All groups as text, `a1,a2|b1;a3|b2,b3`, and where each document's text ends; last: its last group."""
    n_groups = int(last[-1]) + 1
    first_a, first_b = (np.searchsorted(g, np.arange(n_groups + 1)) for g in (group_a, group_b))
    token, mark = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
    token[np.arange(len(a)) + first_b[group_a]] = a
    token[np.arange(len(b)) + first_a[group_b + 1]] = b
    mark[first_a[1:] + first_b[:-1] - 1] = ord("|")
    ends = first_a[1:] + first_b[1:] - 1
    mark[ends] = ord(";")
    text, digits = (table[token] for table in _decimals(int(token.max()).bit_length()))
    text[np.arange(len(token)), digits] = mark
    size = digits + 1
    size[ends[last]] -= 1
    return text[np.arange(8) < size[:, None]].tobytes(), np.cumsum(size)[ends[last]]


def _linked_pairs(a, b, group_a, group_b, row_of_group) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct linked pairs of each row: the row, the pair and how many links it has there."""
    # Tokens that repeat in a group are counted first, so a long group of few tokens makes few pairs.
    (key_a, n_a), (key_b, n_b) = (np.unique(g << _ID_BITS | ids, return_counts=True) for ids, g in ((a, group_a), (b, group_b)))
    of = key_a >> _ID_BITS
    low, high = (np.searchsorted(key_b, (of + k) << _ID_BITS) for k in (0, 1))
    left = np.repeat(np.arange(len(key_a)), high - low)
    right = np.arange(len(left)) - np.repeat(np.cumsum(high - low) - high, high - low)
    mask = (1 << _ID_BITS) - 1
    pair = (key_a[left] & mask) << _ID_BITS | key_b[right] & mask
    row, links = row_of_group[of[left]], n_a[left] * n_b[right]
    order = np.lexsort((pair, row))
    row, pair = row[order], pair[order]
    new = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (pair[1:] != pair[:-1])))
    return row[new], pair[new], np.add.reduceat(links[order], new)


def align(docs: DataFrame, rank_file: str, piece_file: str) -> DataFrame:
    """Tokens of documents (doc_id, text) by a byte-pair rank file (A) and a sentence-piece model (B), in groups.

    Both read the text after a space. Returns for every row doc_id, n_a, n_b, n_groups,
    n_links, groups (`a1,a2|b1;a3|b2,b3`), pairs (distinct linked pairs, A's identifier
    times 2**20 plus B's) and times (the links of each pair). Null and empty texts, and those
    that B changes before it reads them, have no tokens.
    """

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, table, sizes = _pieces(piece_file)
        for part in slices(batches):
            texts = [text or "" for text in part.column("text").to_pylist()]
            coded = [ids if text and b"".join([table[i] for i in ids]) == b" " + text.encode() else None for text, ids in zip(texts, model.encode(texts, num_threads=1))]
            full = np.array([k for k, ids in enumerate(coded) if ids], np.int64)
            counts = np.zeros((4, len(texts)), np.int64)
            groups, pairs, times = [""] * len(texts), np.empty(0, np.int64), np.empty(0, np.int64)
            ends = np.zeros(len(texts) + 1, np.int64)
            if len(full):
                each_a = [encode(" " + texts[k], rank_file) for k in full]
                counts[0, full], counts[1, full] = [len(x) for x in each_a], [len(coded[k]) for k in full]
                a, b = np.concatenate(each_a), np.concatenate([np.array(coded[k], np.int64) for k in full])
                group_a, group_b = coalesce(np.cumsum(_byte_lengths(rank_file)[a]), np.cumsum(sizes[b]))
                last = group_a[np.cumsum(counts[0, full]) - 1]
                counts[2, full] = np.diff(last, prepend=-1)
                text, at = _grouped(a, b, group_a, group_b, last)
                for k, low, high in zip(full.tolist(), [0, *at[:-1].tolist()], at.tolist()):
                    groups[k] = text[low:high].decode()
                row, pairs, times = _linked_pairs(a, b, group_a, group_b, np.repeat(full, counts[2, full]))
                ends[1:] = np.cumsum(np.bincount(row, minlength=len(texts)))
                counts[3] = np.bincount(row, times, len(texts)).astype(np.int64)
            ends = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *map(pa.array, counts), pa.array(groups, pa.string()), *(pa.ListArray.from_arrays(ends, pa.array(x)) for x in (pairs, times))],
                names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"],
            )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(aligned, _ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many documents hold each pair linked: pair, a, b, documents and best (no pair of the same A token has more)."""
    counts = materialize(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents")), "pair-counts")
    a = F.shiftright("pair", _ID_BITS)
    # One row for each token of A's vocabulary.
    most = counts.groupBy(a.alias("a")).agg(F.max("documents").alias("most"))
    return counts.withColumn("a", a).join(F.broadcast(most), "a").select(
        "pair", "a", F.col("pair").bitwiseAND((1 << _ID_BITS) - 1).alias("b"), "documents", (F.col("documents") == F.col("most")).alias("best")
    )


def agreement(aligned: DataFrame) -> DataFrame:
    """Add n_best and count_sum to aligned documents, a written table.

    n_best is the number of links whose pair is held by as many documents as any pair of the
    same A token; count_sum adds up, over all links, the documents that hold the link's pair.
    """
    aligned = aligned.withColumn("_row", F.monotonically_increasing_id())
    counts = materialize(pair_counts(aligned).select("pair", "documents", "best"), "pair-agreement")
    is_common = F.col("documents") > F.lit(counts.agg(F.coalesce(F.sum("documents"), F.lit(0))).first()[0] / COMMON)
    common, others = F.broadcast(counts.where(is_common)), counts.where(~is_common)
    links = aligned.select("_row", "times", F.posexplode("pairs").alias("nth", "pair")).select("_row", "pair", F.get("times", "nth").alias("times"))
    known = links.join(common, "pair").unionByName(links.join(common.select("pair"), "pair", "left_anti").join(others, "pair"))
    sums = known.groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("documents")).alias("count_sum")
    )
    zero = F.lit(0).cast("bigint")
    return aligned.join(sums, "_row", "left").drop("_row").withColumns({c: F.coalesce(c, zero) for c in ("n_best", "count_sum")})
