"""Readers for the loan-book tables.

`Book` points at one folder (or a mapping of table paths) and hands out the
cleaned frames every job starts from: declared schemas, NaN read as null,
exact copies collapsed to one row, and ledger types normalised. Each reader is
lazy; nothing is read until a job runs an action.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from duecast.config import DEFAULT, PAYMENT_TYPE, BookConfig
from duecast.functions.calendar import local_date, local_midnight_ms, to_date
from duecast.functions.keyed import brought_together
from duecast.sources import schemas


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn NaN into null in every double column, keeping column order."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, DoubleType):
            cols.append(F.when(~F.isnan(F.col(f.name)), F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def normalised_type(c: Column) -> Column:
    """Transaction type with surrounding white space removed and lower-cased."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def with_value_dates(txns: DataFrame, cfg: BookConfig = DEFAULT) -> DataFrame:
    """Add the local value date and value month of each transaction's txn_ts."""
    vd = local_date(F.col("txn_ts"), cfg.offset_ms)
    return txns.withColumn("value_date", vd).withColumn(
        "value_month", F.trunc(F.col("value_date"), "month")
    )


def good_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of an ingested table that passed validation, with the table's partition column."""
    stored = StructType([*schema.fields, StructField("reason", StringType())])
    return spark.read.schema(stored).parquet(path).where("reason is null").drop("reason")


@dataclass
class Book:
    """The six loan-book tables, read from Parquet with their declared schemas."""

    spark: SparkSession
    paths: dict[str, str]
    cfg: BookConfig = field(default_factory=lambda: DEFAULT)
    # Tables already holding one row per key (written by the ingestion jobs): read
    # as they are, without the shuffle that collapses copies in raw files.
    collapsed: frozenset = frozenset()

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str, cfg: BookConfig = DEFAULT) -> "Book":
        root = root.rstrip("/")
        return cls(spark, {t: f"{root}/{t}.parquet" for t in schemas.TABLE_SCHEMAS}, cfg)

    def raw(self, table: str) -> DataFrame:
        """A table exactly as stored, read with its declared schema."""
        return self._stored(table).select(*schemas.TABLE_SCHEMAS[table].fieldNames())

    def _stored(self, table: str) -> DataFrame:
        schema = schemas.TABLE_SCHEMAS[table]
        if table in self.collapsed:
            return good_rows(self.spark, self.paths[table], schema)
        return self.spark.read.schema(schema).parquet(self.paths[table])

    def _ledger(self, since=None, until=None) -> DataFrame:
        """The ledger with value instants from local midnight of `since` to that of `until`.

        The bounds are literals, so they reach the Parquet scan; in an ingested ledger
        they also name the partitions to read.
        """
        rows = self._stored("loan_transactions")
        for day, after in ((since, True), (until, False)):
            if day is None:
                continue
            instant = F.timestamp_millis(F.lit(local_midnight_ms(to_date(day), self.cfg.offset_ms)))
            rows = rows.where(F.col("txn_ts") >= instant if after else F.col("txn_ts") < instant)
            if "value_month" in rows.columns:
                month = F.lit(to_date(day).replace(day=1))
                rows = rows.where(F.col("value_month") >= month if after else F.col("value_month") <= month)
        return rows.select(*schemas.TABLE_SCHEMAS["loan_transactions"].fieldNames())

    # ------------------------------------------------------------ cleaned inputs

    def products(self) -> DataFrame:
        return self.raw("products")

    def loans(self) -> DataFrame:
        return self.raw("loans")

    # Rows sharing a key are exact copies in these tables, so copies are collapsed
    # with a full-row distinct: a hash aggregate without buffers that combines
    # copies map-side, instead of a sort-based first() per column.

    def snapshots(self, columns: tuple[str, ...] | None = None, copies: bool = False) -> DataFrame:
        """One row per (loan_id, month), NaN as null; with `copies`, repeated rows stay.

        With `columns`, only those columns (plus the key) are read; copies are
        exact, so collapsing the projection still leaves one row per key.
        """
        rows = self.raw("loan_snapshots")
        if columns is not None:
            rows = rows.select("loan_id", "month", *[c for c in columns if c not in ("loan_id", "month")])
        rows = nan_to_null(rows)
        return rows if copies or "loan_snapshots" in self.collapsed else rows.distinct()

    def installments(self) -> DataFrame:
        """One row per installment_id.

        A loan's installments are brought together while copies are collapsed, so what is then
        counted per loan and month needs no second, larger shuffle.
        """
        rows = self.raw("installments")
        return rows if "installments" in self.collapsed else brought_together(rows, "loan_id").distinct()

    def events(self) -> DataFrame:
        return self.raw("reschedule_events")

    def transactions(
        self, kinds: tuple[str, ...] | None = None, columns: tuple[str, ...] | None = None, since=None, until=None
    ) -> DataFrame:
        """One row per txn_id with normalised type `txn_kind`, value date and value month.

        With `kinds`, only transactions of those normalised types are kept; the
        filter runs before copies are collapsed, so the shuffle carries fewer rows.
        With `columns`, only those columns (plus txn_id and txn_type) are read:
        copies of a txn_id are exact, so collapsing the projection still leaves one
        row per transaction, and wide free-text columns are never scanned. `since` and
        `until` (exclusive) bound the value date.
        """
        txns = self._ledger(since, until)
        if columns is not None:
            keep = ["txn_id", "txn_type"] + [c for c in columns if c not in ("txn_id", "txn_type")]
            txns = txns.select(*keep)
        txns = txns.withColumn("txn_kind", normalised_type(F.col("txn_type")))
        if kinds is not None:
            txns = txns.where(F.col("txn_kind").isin(list(kinds)))
        if "loan_transactions" not in self.collapsed:
            txns = txns.distinct()
        return with_value_dates(txns, self.cfg)

    def payments(self, since=None, until=None) -> DataFrame:
        """Installment payments of the ledger, one row per txn_id, null amounts kept."""
        return self.transactions((PAYMENT_TYPE,), ("loan_id", "installment_id", "amount", "txn_ts"), since, until)
