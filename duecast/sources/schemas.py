"""Declared schemas of the loan-book inputs.

Inputs are read with these schemas instead of inferring them, so a drifted file
fails on read rather than silently changing a feature's type.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PRODUCTS = _schema(
    ("product_id", StringType()),
    ("product_name", StringType()),
    ("is_seasonal", BooleanType()),
    ("category", StringType()),
    ("min_term_months", IntegerType()),
    ("max_term_months", IntegerType()),
    ("launched_on", DateType()),
)

LOANS = _schema(
    ("loan_id", StringType()),
    ("product_id", StringType()),
    ("loan_status", StringType()),
    ("issued_at", TimestampType()),
    ("term_months", IntegerType()),
    ("principal", DoubleType()),
    ("annual_rate", DoubleType()),
    ("birth_date", DateType()),
    ("gender", StringType()),
    ("beneficiary_type", StringType()),
    ("business_sector", StringType()),
    ("governorate", StringType()),
    ("branch_code", StringType()),
)

SNAPSHOTS = _schema(
    ("loan_id", StringType()),
    ("month", DateType()),
    ("principal", DoubleType()),
    ("issue_ms", LongType()),
    ("birth_ms", LongType()),
    ("principal_overdue", DoubleType()),
    ("interest_overdue", DoubleType()),
    ("installments_overdue", LongType()),
    ("days_overdue", LongType()),
    ("principal_paid", DoubleType()),
    ("wallet", DoubleType()),
    ("provision", DoubleType()),
    ("beneficiary_type", StringType()),
    ("business_sector", StringType()),
    ("gender", StringType()),
    ("governorate", StringType()),
    ("overdue_tier", StringType()),
)

INSTALLMENTS = _schema(
    ("installment_id", LongType()),
    ("loan_id", StringType()),
    ("n", IntegerType()),
    ("due_date", DateType()),
    ("paid_date", DateType()),
    ("principal_due", DoubleType()),
    ("interest_due", DoubleType()),
    ("part_paid", BooleanType()),
)

TRANSACTIONS = _schema(
    ("txn_id", LongType()),
    ("loan_id", StringType()),
    ("installment_id", LongType()),
    ("txn_type", StringType()),
    ("amount", DoubleType()),
    ("txn_ts", TimestampType()),
    ("posted_ts", TimestampType()),
    ("channel", StringType()),
    ("memo", StringType()),
)

RESCHEDULE_EVENTS = _schema(
    ("event_id", LongType()),
    ("loan_id", StringType()),
    ("installment_id", LongType()),
    ("n", IntegerType()),
    ("kind", StringType()),
    ("event_date", DateType()),
    ("new_due_date", DateType()),
    ("reason", StringType()),
    ("created_ts", TimestampType()),
)

TABLE_SCHEMAS = {
    "products": PRODUCTS,
    "loans": LOANS,
    "loan_snapshots": SNAPSHOTS,
    "installments": INSTALLMENTS,
    "loan_transactions": TRANSACTIONS,
    "reschedule_events": RESCHEDULE_EVENTS,
}

SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOTS.fields]
TRANSACTION_COLUMNS = [f.name for f in TRANSACTIONS.fields]
