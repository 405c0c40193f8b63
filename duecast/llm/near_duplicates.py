"""Near-duplicate documents by MinHash with tensored banding.

A document is its set of distinct word shingles. Two small collections of short
bands are hashed from 2 * BANDS * ROWS minhashes; the key of a table is a pair of one
band from each, so BANDS**2 tables of 2 * ROWS minhashes each cost about the square
root of the hashing that separate tables would. Bands that no other document has
can't be part of a shared key and make none.

Equal sets are collapsed first. Inside a bucket every member is paired with the
most central one (whose bands the most documents share) and with its neighbours in
orders given by other bands, never with all others. Pairs are then checked on the
full sets, and groups are the connected components of the confirmed links.

That leaves pairs of bucket members in different groups, such as two copies of one page
among thousands of pages from one template. Two sets that overlap enough share one of
their rarest shingles, as each has too few others to differ in all of these. So every
set that shared a bucket is looked up by its rarest shingles, and sets of different
groups that meet there are checked too. No link between members of a bucket is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecast.llm.components import connected_components
from duecast.llm.lookup import mark_possible
from duecast.llm.words import SPACED, find_words, mix, slices
from duecast.session import materialize

SHINGLE = 5  # words
ROWS = 3  # minhashes in a band
BANDS = 12  # bands in each of the two collections

#: Counters for how common shingles are. Shingles may share one, which only costs time.
TALLY_BITS = 20

_SEEDS = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle codes of every text in ascending order, and where each text's begin.

    A text of fewer words has one code for the whole; a text without words has none.
    """
    words = find_words(texts, SPACED)
    codes, at = words.grams(SHINGLE)
    row = words.row[at]
    n = np.diff(words.first)
    for k in range(1, SHINGLE):
        short = np.flatnonzero(n == k)
        if len(short):
            whole, start = words.grams(k)
            own = np.isin(start, words.first[short])
            codes, row = np.append(codes, mix(whole[own] + np.uint64(k))), np.append(row, words.row[start[own]])
    order = np.lexsort((codes, row))
    codes, row = codes[order], row[order]
    new = np.ones(len(codes), bool)
    new[1:] = (codes[1:] != codes[:-1]) | (row[1:] != row[:-1])
    return codes[new], np.searchsorted(row[new], np.arange(len(texts) + 1))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        codes, first = shingles(part.column("text"))
        size = np.diff(first)
        full = np.flatnonzero(size)
        starts = first[:-1][full]
        bands = np.zeros((len(size), 2 * BANDS), np.uint64)
        sums = np.zeros((2, len(size)), np.uint64)
        if len(full):
            for b in range(2 * BANDS):
                for seed in _SEEDS[b * ROWS : (b + 1) * ROWS]:
                    bands[full, b] = mix(bands[full, b] + np.minimum.reduceat(codes * seed, starts))
                bands[full, b] += np.uint64(b)
            for k in range(2):
                sums[k, full] = np.add.reduceat(mix(codes + np.uint64(k)), starts)
        ends = pa.array(np.append(0, np.cumsum(np.where(size > 0, 2 * BANDS, 0))), pa.int32())
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(size), *(pa.array(s.view(np.int64)) for s in sums),
             pa.ListArray.from_arrays(ends, pa.array(bands[full].ravel().view(np.int64)))],
            names=["doc_id", "n_shingles", "set_a", "set_b", "bands"],
        )


def _candidates(sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of sets (id, bands) that share a table key and are worth checking."""
    spawned = sets.select("id", F.posexplode("bands").alias("nth", "band"))
    shared = materialize(spawned.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "shared-bands")
    alive = spawned.join(shared, "band").groupBy("id").agg(
        F.sum("n").alias("central"),
        F.collect_list(F.when(F.col("nth") < BANDS, F.struct("nth", "band"))).alias("left"),
        F.collect_list(F.when(F.col("nth") >= BANDS, F.struct("nth", "band"))).alias("right"),
    )
    keys = (
        alive.join(sets, "id")
        .select("id", "central", "bands", F.explode("left").alias("x"), "right").select("*", F.explode("right").alias("y"))
        .select(
            "id", "central", F.xxhash64("x.band", "y.band").alias("key"),
            (F.col("x.nth") + BANDS == F.col("y.nth")).alias("chained"),
            # The order of neighbours in a bucket: the next bands, in turn.
            F.slice(F.concat("bands", "bands"), F.col("x.nth") + 2, F.lit(4)).alias("rest"),
        )
    )
    keys = materialize(keys, "table-keys")
    # The centre of a bucket; ties go to the smallest id.
    centres = materialize(
        keys.groupBy("key").agg(F.max(F.struct("central", -F.col("id"))).alias("top"), F.count("*").alias("n"))
        .where("n > 1").select("key", (-F.col("top.col2")).alias("b")), "centres",
    )
    stars = keys.select("key", F.col("id").alias("a")).join(centres, "key").select("a", "b")
    order = ["key", "rest", "id"]
    chains = keys.where("chained").select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_neighbours, "a bigint, b bigint")
    pairs = stars.unionByName(chains).where("a <> b")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows that follow each other and have one key."""
    last_key, last_id = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        key = np.append(last_key, batch.column("key").to_numpy())
        ids = np.append(last_id, batch.column("id").to_numpy())
        same = np.flatnonzero(key[1:] == key[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(ids[same]), pa.array(ids[same + 1])], names=["a", "b"])
        last_key, last_id = key[-1:], ids[-1:]


def _full_sets(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The shingle codes (id, codes) of all documents in pairs."""
    ids = materialize(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "paired-ids")
    paired = mark_possible(docs.select("doc_id", "text"), F.col("doc_id"), ids, F.col("doc_id")).where("_possible").drop("_possible")

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            codes, first = shingles(part.column("text"))
            own = [codes[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(own, pa.binary())], names=["id", "codes"])

    return materialize(
        paired.join(ids, "doc_id", "left_semi").mapInArrow(full, "id bigint, codes binary").dropDuplicates(["id"]), "full-sets"
    )


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full shingle sets overlap enough: 100 * intersection >= percent * union."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.concatenate([x, y])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("id").alias("a"), F.col("codes").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("codes").alias("y"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(linked, "a bigint, b bigint")


def _tally(sets: DataFrame) -> np.ndarray:
    """How often shingles occur in the sets, by the first TALLY_BITS bits of their codes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << TALLY_BITS, np.int64)
        for batch in batches:
            for codes in batch.column("codes"):
                np.add.at(total, np.frombuffer(codes.as_buffer(), np.uint64) >> np.uint64(64 - TALLY_BITS), 1)
        slot = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slot, pa.int32()), pa.array(total[slot])], names=["slot", "n"])

    counts = sets.select("codes").mapInArrow(count, "slot int, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    tally = np.zeros(1 << TALLY_BITS, np.int64)
    tally[counts.column("slot").to_numpy()] = counts.column("n").to_numpy()
    return tally


def _between_groups(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) of sets in different groups that may overlap enough, found by their rarest shingles."""
    tally = _tally(sets)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, size = [np.empty(0, np.uint64)], []
            for value in batch.column("codes"):
                codes = np.frombuffer(value.as_buffer(), np.uint64)
                # One more than a set can lack of another that is no larger.
                size.append(len(codes) - -(-percent * len(codes) // 100) + 1)
                found.append(codes[np.lexsort((codes, tally[codes >> np.uint64(64 - TALLY_BITS)]))[: size[-1]]])
            size = np.array(size, np.int64)
            own = pa.array(np.repeat(np.arange(batch.num_rows), size))
            place = np.arange(len(own)) - np.repeat(np.cumsum(size) - size, size)
            n = pc.cast(pc.divide(pc.binary_length(batch.column("codes")), 8), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(found).view(np.int64)), batch.column("id").take(own), batch.column("component").take(own), n.take(own), pa.array(place)],
                names=["code", "id", "component", "n", "place"],
            )

    grouped = sets.join(groups, "id", "left").select("id", F.coalesce("component", "id").alias("component"), "codes")
    rare = materialize(grouped.mapInArrow(rarest, "code bigint, id bigint, component bigint, n bigint, place bigint"), "rarest-shingles")
    mixed = rare.groupBy("code").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("code")
    rare = materialize(rare.join(mixed, "code"), "shared-shingles")
    # From its place on, each set must still hold the shingles that both need in common: percent / (100 + percent) of their sizes.
    x, y = rare.where(f"{100 + percent} * (n - place) >= {2 * percent} * n").alias("x"), rare.alias("y")
    enough = " and ".join(f"{100 + percent} * ({s}.n - {s}.place) >= {percent} * (x.n + y.n)" for s in "xy")
    pairs = x.join(y, F.expr(f"x.code = y.code and x.component <> y.component and x.n <= y.n and {enough}"))
    return pairs.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Groups of documents (doc_id, text) whose shingle sets overlap by `percent` or more.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reached over links,
    its own included) and kept (the document stands for its group) for every row.
    Texts without words are linked with nothing. Rows without a doc_id stand alone and
    are kept. Rows with the same doc_id count as one document.
    """
    rows = materialize(
        docs.select(F.col("doc_id").cast("bigint"), "text")
        .mapInArrow(_signatures, "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>"),
        "signatures",
    )
    sets = materialize(
        rows.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b")
        .agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands")), "distinct-sets",
    )
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    pairs = materialize(_candidates(sets.select("id", "bands")), "pairs")
    full = _full_sets(pairs, docs)
    links = materialize(_confirm(pairs, full, percent), "confirmed")
    groups = connected_components(links)
    more = materialize(_confirm(materialize(_between_groups(full, groups, percent), "pairs-between-groups"), full, percent), "confirmed")
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more))
    named = materialize(
        sets.select("set_a", "set_b", "id").join(groups, "id", "left")
        .select("set_a", "set_b", F.coalesce("component", "id").alias("component")), "set-groups",
    )
    return rows.select("doc_id", "n_shingles", "set_a", "set_b").join(named, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.when(F.col("doc_id").isNotNull(), F.col("component"))).otherwise(F.col("doc_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
