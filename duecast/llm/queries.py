"""Corpus jobs over the tables of a folder: each takes (spark, folder) and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duecast.llm import (
    byte_pairs,
    decontamination,
    language_id,
    license_scan,
    line_dedup,
    near_duplicates,
    periodic_runs,
    quality_rules,
    sequence_packing,
    source_mix,
    token_alignment,
    token_counts,
    toxicity,
    url_filter,
)
from duecast.session import materialize


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _remainder(n: int):
    """crc32 of the id as text, modulo n: the folds that models are tested on."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(n))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of ten words of the benchmark items, and how much of each."""
    index = materialize(decontamination.build_index(_table(spark, folder, "documents")), "postings")
    items = _table(spark, folder, "benchmark")
    exact = decontamination.search(index, items)
    near = decontamination.search(index, items, slop=2)
    names = F.array_join("items", ",")
    return decontamination.document_report(index, exact, near).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(names.cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "n_near",
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is toxic, learnt from four of five folds of the labels."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").where(_remainder(5) != 0)
    scored = toxicity.score(docs, toxicity.fit(docs, labels))
    return scored.select(
        "doc_id",
        (_remainder(5) == 0).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
        "toxic_passages",
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Which licenses each document names, and where it does so word for word."""
    return license_scan.license_report(_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their five-word shingles, and the one kept of each."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), percent=85)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that already stand in an earlier one, exactly or but for one word."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.dedup_lines(docs).select("doc_id", "n_lines", "n_removed", "text")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of each document and whether fixed limits and the learnt rules keep it."""
    docs = _table(spark, folder, "documents")
    stats = materialize(docs.select("doc_id", *[c.cast("bigint").alias(n) for n, c in quality_rules.text_statistics(docs["text"]).items()]), "text-statistics")
    rules = quality_rules.learn(stats.join(_table(spark, folder, "labels").select("doc_id", "quality"), "doc_id"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return stats.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & rules.keep()).alias("kept"),
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with source weights 5, 2, 1 takes."""
    mixed = source_mix.mix_sources(_table(spark, folder, "documents"), weights=(5, 2, 1), max_epochs=3)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "epochs")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learnt from two of three folds of the documents with a known one."""
    docs = _table(spark, folder, "documents")
    model = language_id.fit(docs.where(_remainder(3) != 1))
    return language_id.label_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", (_remainder(3) == 1).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_runs"
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to crawl each page, by rules for hosts and paths and else by what its URL looks like."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages).select("page_id", "host", "path", "rule", "verdict", "url_score")


def token_counts_of_files(tokens: DataFrame, names: DataFrame, end_of_document: int) -> DataFrame:
    """Tokens of each document in flat token files, with the id that `names` (file, nth, doc_id) gives it."""
    return token_counts.count_tokens(tokens, end_of_document).join(names, ["file", "nth"]).select("doc_id", "n_tokens", "file", "nth", "start")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document, or each piece of a long one, stands in training sequences of 1024 tokens."""
    pieces = sequence_packing.token_pieces(_table(spark, folder, "documents"), byte_pairs.default_file(), end_of_document=2, max_tokens=1024)
    return sequence_packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), max_tokens=1024)


def repeating_passages(docs: DataFrame) -> DataFrame:
    """Passages of documents that repeat the same words over and over: the longest, and digests of all and of the text without repeats."""
    found = periodic_runs.find_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"])), "")
    return found.select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), longest.alias("longest"), F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
                        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", (-F.col("longest.start")).alias("start"), "longest.length", (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )


def tokenizer_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in each document, and how often they agree with the rest of the corpus."""
    docs = _table(spark, folder, "documents")
    aligned = token_alignment.align(docs, byte_pairs.default_file(), byte_pairs.default_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    aligned = materialize(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned-tokens")
    return token_alignment.agreement(aligned).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
