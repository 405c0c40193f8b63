"""Packing documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum of
squared lengths, as every token attends to its own document). Pieces are placed from the
longest to the shortest. Each goes to the open sequence that has room for it in every
capacity and is left with the smallest weighted norm of what remains; where none has
room, a new one is opened.

Pieces are dealt at random to groups of a bounded size, and each group is packed in a task
of its own. A group wastes at most the end of its last sequences, so groups cost next to
nothing, and any number of pieces can be packed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from duecast.llm.byte_pairs import encode
from duecast.llm.words import slices
from duecast.session import materialize

#: Pieces that are packed together.
GROUP = 1 << 16
#: What a capacity left over counts in the norm: tokens, documents, attention cost.
WEIGHTS = (1.0, 1.0, 1.0)


def token_pieces(docs: DataFrame, rank_file: str, end_of_document: int, max_tokens: int) -> DataFrame:
    """Documents (doc_id, text) as pieces of at most `max_tokens` tokens, the separator included.

    Returns doc_id, piece (from 0), start (the document's tokens before it), length and ids
    (4 bytes each, the lowest first). Only a longer document is cut; all its pieces but the
    first are full. A null or empty text is a piece with the separator alone. Every row
    gives its own pieces, also if its doc_id is null or repeated.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            coded = [np.append(encode(text or "", rank_file), end_of_document) for text in part.column("text").to_pylist()]
            n = np.array([len(ids) for ids in coded])
            count = -(-n // max_tokens)
            own = np.repeat(np.arange(len(n)), count)
            piece = np.arange(len(own)) - np.repeat(np.cumsum(count) - count, count)
            end = n[own] - (count[own] - 1 - piece) * max_tokens
            start = np.maximum(end - max_tokens, 0)
            ends = np.append(0, np.cumsum(end - start)) * 4
            ids = pa.py_buffer(np.concatenate(coded).astype("<u4"))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(own)), pa.array(piece, pa.int32()), pa.array(start), pa.array(end - start),
                 pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(own), [None, pa.py_buffer(ends.astype(np.int64)), ids]).cast(pa.binary())],
                names=["doc_id", "piece", "start", "length", "ids"],
            )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(cut, "doc_id bigint, piece int, start bigint, length bigint, ids binary")


def best_fit(lengths: np.ndarray, capacity: tuple[int, int, int], weights: tuple[float, ...] = WEIGHTS) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece and its place there.

    Pieces of one length are placed together: once a sequence has taken one, it stays the
    best for the next, as what remains has only shrunk.
    """
    size, scale = np.array(capacity, np.int64), np.sqrt(weights) / capacity
    left = np.empty((len(lengths), 3), np.int64)
    n_open = 0
    by_length = np.argsort(-lengths, kind="stable")
    sequence, place = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    ends = np.append(np.flatnonzero(np.diff(lengths[by_length])) + 1, len(lengths))
    at = 0
    for end in ends[ends > 0].tolist():
        length = int(lengths[by_length[at]])
        need = np.array([length, 1, length * length])
        room = (left[:n_open] // need).min(axis=1)
        fits = np.flatnonzero(room)
        norm = (((left[fits] - need) * scale) ** 2).sum(axis=1)
        fits = fits[np.argsort(norm, kind="stable")]
        each = int((size // need).min())
        rest = max(0, end - at - int(room[fits].sum()))
        new = np.arange(n_open, n_open + -(-rest // each))
        left[new] = size
        n_open += len(new)
        chosen = np.concatenate([fits, new])
        many = np.concatenate([room[fits], np.full(len(new), each)])
        before = np.cumsum(many) - many
        many = np.clip(end - at - before, 0, many)
        own = np.repeat(chosen, many)
        nth = np.arange(len(own)) - np.repeat(np.cumsum(many) - many, many)
        sequence[by_length[at:end]] = own
        place[by_length[at:end]] = size[0] - left[own, 0] + nth * length
        left[chosen] -= many[:, None] * need
        at = end
    return sequence, place


def pack(pieces: DataFrame, max_tokens: int, max_documents: int | None = None, max_attention: int | None = None) -> DataFrame:
    """Add sequence_id and offset (the tokens before the piece in its sequence) to pieces with a `length` above 0.

    Without a limit on documents or attention cost, only tokens bound a sequence. All rows
    and columns stay; existing columns of the two names are replaced. A piece that exceeds a
    capacity by itself, or has no length, raises an error.
    """
    capacity = (max_tokens, max_documents or max_tokens, max_attention or max_tokens**2)
    pieces = materialize(pieces.drop("sequence_id", "offset").withColumn("_row", F.monotonically_increasing_id()), "pieces")
    longest = int(min(max_tokens, capacity[2] ** 0.5))
    n, wrong = pieces.agg(F.count("*"), F.count_if(~F.coalesce(F.col("length").between(1, longest), F.lit(False)))).first()
    if wrong:
        raise ValueError(f"{wrong} pieces do not have a length from 1 to {longest}")
    groups = -(-n // GROUP) or 1
    schema = StructType([*pieces.drop("_row").schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def packed(table: pa.Table) -> pa.Table:
        table = table.sort_by("_row")
        sequence, place = best_fit(table.column("length").to_numpy().astype(np.int64), capacity)
        first = table.column("_group")[0].as_py() << 32
        return table.drop_columns(["_row", "_group"]).append_column("sequence_id", pa.array(sequence + first)).append_column("offset", pa.array(place))

    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(groups)))
    return dealt.groupBy("_group").applyInArrow(packed, schema)
