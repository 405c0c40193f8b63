"""Continuous ingestion of the ledger and of per-loan monthly collections.

The ledger arrives in posting order, and a transaction posted long after its
value time belongs to an old value month; nothing is dropped for lateness.
Each micro-batch collapses copies within the batch and removes transaction ids
already stored (an anti-join against the stored partitions of the batch's
value months only), then appends. Replaying a batch after a restart finds its
rows already stored and adds nothing, so every transaction lands exactly once
however far apart its copies arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duecast.config import PAYMENT_TYPE
from duecast.operators.ledger import monthly_payments
from duecast.session import read_table, write_partitions
from duecast.sources import schemas
from duecast.sources.ingest import LEDGER_COLUMNS, clean_transactions, judged_transactions


def _months_of(df: DataFrame) -> list:
    """The value months a batch touches: at most one per calendar month, so few rows."""
    return [r[0] for r in df.select("value_month").distinct().collect()]


def _new_rows(spark: SparkSession, rows: DataFrame, table: str, months: list) -> DataFrame:
    stored = read_table(spark, table)
    if stored is None or not months:
        return rows
    seen = stored.where(F.col("value_month").isin(months)).select("txn_id")
    return rows.join(seen, "txn_id", "left_anti")


def ledger_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None) -> DataFrame:
    """Ledger files as they arrive."""
    reader = spark.readStream.schema(schemas.TRANSACTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def run_stream(stream: DataFrame, handler, checkpoint: str) -> None:
    """Hand all that has arrived since the checkpoint to `handler`, batch by batch."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ingest_transaction_stream(
    spark: SparkSession,
    landing: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append each transaction of the arriving ledger files exactly once to the clean table."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = judged_transactions(batch).persist()
        try:
            for part, path in ((rows.where("reason is null").drop("reason"), table), (rows.where("reason is not null"), quarantine)):
                write_partitions(_new_rows(spark, part, path, _months_of(part)), path, "value_month", mode="append")
        finally:
            rows.unpersist()

    run_stream(ledger_stream(spark, landing, max_files_per_trigger), upsert, checkpoint)
    return spark.read.parquet(table).select(*LEDGER_COLUMNS)


COLLECTION_COLUMNS = ["loan_id", "value_month", "paid_amount", "payment_count", "installments_paid"]


def monthly_collections_stream(
    spark: SparkSession,
    landing: str,
    payments_store: str,
    result: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep per-loan monthly collections up to date as ledger files arrive.

    New payments (deduplicated against the payment store) are appended to the
    store, and every value month the batch touches is recomputed from the store
    and replaces its partition of the result, so late postings update their
    value month and a replayed batch rewrites the same rows.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        good, _ = clean_transactions(batch)
        pays = good.where(F.col("txn_type") == PAYMENT_TYPE).select(
            "txn_id", "loan_id", "installment_id", "amount", "value_month"
        )
        pays = pays.persist()
        try:
            months = _months_of(pays)
            if not months:
                return
            new = _new_rows(spark, pays, payments_store, months)
            write_partitions(new, payments_store, "value_month", mode="append")
        finally:
            pays.unpersist()
        stored = spark.read.parquet(payments_store).where(F.col("value_month").isin(months))
        write_partitions(monthly_payments(stored).select(*COLLECTION_COLUMNS), result, "value_month")

    run_stream(ledger_stream(spark, landing, max_files_per_trigger), upsert, checkpoint)
    return spark.read.parquet(result).select(*COLLECTION_COLUMNS)
