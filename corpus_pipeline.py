"""From raw documents to a training mix: filter, deduplicate, decontaminate and mix.

`run(spark, folder)` applies the stages in order to the documents of a folder that also
holds `labels` (toxic examples) and `benchmark` (test items). Each stage takes what the
one before it kept, written as a table, and returns the columns of documents; the last
adds how often the mix takes each document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duecast.llm import decontamination, line_dedup, near_duplicates, source_mix, toxicity
from duecast.llm.lookup import keyed_rows, mark_possible, without
from duecast.session import materialize

MIN_LEFT = 0.1


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are less likely toxic than not, by a model of the labelled ones."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = toxicity.fit(docs, labels)
    return toxicity.score(docs, model).where("toxicity < 0.5").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that stand earlier in the corpus.

    A copy that is left with under MIN_LEFT of its characters goes, as headings and other
    short lines are no document. n_chars follows the new text.
    """
    out = line_dedup.dedup_lines(docs.withColumn("_before", F.length("text")))
    scraps = (F.col("n_removed") > 0) & (F.length("text") < MIN_LEFT * F.col("_before"))
    out = out.where(~F.coalesce(scraps, F.lit(False)))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("bigint")).otherwise(F.col("n_chars")))
    return out.select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group that shares 80% of its five-word shingles: the smallest doc_id.

    Doc_id and text name a row, as ids may be missing (these come last) or repeated. Of
    rows with the same name, the one with the smallest other columns stays. Documents
    without words are copies of nothing and all stay.
    """
    name = ["doc_id", "text_key"]
    keyed = keyed_rows(docs)
    near = near_duplicates.near_duplicates(keyed.select(F.col("text_key").alias("doc_id"), "row.text"), percent=80)
    groups = materialize(near.where("n_shingles > 0").select(F.col("doc_id").alias("text_key"), "component_id").distinct(), "text-groups")
    rows = materialize(keyed.where(F.col("row.text").rlike(r"[^ \t-\r]")).groupBy(*name).agg(F.count("*").alias("n")), "row-names")
    first = rows.groupBy("text_key").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), *name, "n")).alias("first"))
    kept = materialize(first.join(groups, "text_key").groupBy("component_id").agg(F.min("first").alias("first")).select("first.*"), "kept-rows")
    repeated = kept.where("n > 1").select(*name)
    changed = materialize(without(rows.select(*name), kept.select(*name), name).unionByName(repeated), "near-copies")
    possible = mark_possible(keyed, F.struct(*name), repeated, F.struct(*name)).where("_possible")
    once = possible.groupBy(*name).agg(F.min("row").alias("row"))
    named = repeated.select(*[F.col(c).alias(f"_{c}") for c in name])
    once = once.join(named, [once[c].eqNullSafe(named[f"_{c}"]) for c in name], "left_semi").select("row")
    return without(keyed, changed, name).select("row").unionByName(once).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no ten consecutive words of a benchmark item."""
    index = materialize(decontamination.build_index(docs), "postings")
    found = decontamination.search(index, spark.read.parquet(f"{folder}/benchmark.parquet"))
    found = materialize(found.select("doc_id", "text_key").distinct(), "contaminated")
    return without(keyed_rows(docs), found, ["doc_id", "text_key"]).select("row.*")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the mix takes, with `epochs`, the number of times it does."""
    return source_mix.take_mix(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("source_mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"corpus-{name}")
    return docs
