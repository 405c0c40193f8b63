"""Joins of long texts with few rows, without sending every text over the network."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecast.session import materialize

#: Bits of the filter: 1 MB, whatever the number of keys. With ten million keys or more it lets nearly all rows pass.
FILTER_BITS = 1 << 23


#: Keys that more than one in so many rows have are spread over several tasks; there are fewer of them than this.
SPREAD = 1000


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Documents as `row`, a struct of all their columns, with doc_id and text_key, a hash of the text.

    The two name a row even where ids are missing or repeated. Columns of any name are safe inside the struct.
    """
    return docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_key"))


def spread_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner join of a written table with one that has each key once, where any key may hold most of the rows.

    Rows of a frequent key are dealt to several tasks, each of which gets its row of `lookup`.
    """
    counts = materialize(rows.groupBy(key).agg(F.count("*").alias("_n")), "key-counts")
    most = F.greatest(F.lit(1), F.lit(counts.agg(F.coalesce(F.sum("_n"), F.lit(0))).first()[0] / SPREAD))
    hot = F.broadcast(counts.where(F.col("_n") > most).select(key, F.ceil(F.col("_n") / most).cast("int").alias("_parts")))
    parts = F.coalesce("_parts", F.lit(1))
    dealt = rows.join(hot, key, "left").withColumn("_part", F.pmod(F.xxhash64(*rows.columns), parts).cast("int")).drop("_parts")
    copies = lookup.join(hot, key, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_parts")
    return dealt.join(copies, [key, "_part"]).drop("_part")


def mark_possible(docs: DataFrame, key: Column, keys: DataFrame, keys_key: Column, name: str = "_possible") -> DataFrame:
    """Add a column that is true for every row whose key is among `keys`, and for few others.

    The keys are reduced to a bitmap of fixed size, which goes to all tasks. A null key
    is a key like any other.
    """
    bit = lambda column: F.pmod(F.xxhash64(column), F.lit(FILTER_BITS)) + 1
    maps = keys.select(bit(keys_key).alias("_bit")).groupBy(F.bitmap_bucket_number("_bit").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_bit")).alias("_map")
    )
    at = F.bitmap_bit_position(bit(key))
    byte = F.conv(F.hex(F.substring("_map", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.pmod(F.floor(byte / F.pow(F.lit(2), F.pmod(at, F.lit(8)))), F.lit(2)) == 1
    joined = docs.join(F.broadcast(maps), F.bitmap_bucket_number(bit(key)) == F.col("_bucket"), "left")
    return joined.withColumn(name, F.coalesce(is_set, F.lit(False))).drop("_bucket", "_map")


def without(docs: DataFrame, found: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of docs that no row of `found` equals in the given columns, null being equal to null.

    Only rows that may be among the found ones are shuffled.
    """
    marked = mark_possible(docs, F.struct(*columns), found, F.struct(*columns))
    named = found.select(*[F.col(c).alias(f"_{c}") for c in columns])
    possible = marked.where("_possible")
    same = [possible[c].eqNullSafe(named[f"_{c}"]) for c in columns]
    return marked.where("not _possible").unionByName(possible.join(named, same, "left_anti")).drop("_possible")
