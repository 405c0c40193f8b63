"""The collection list after ledger files arrive in turn, with a stop between them and copies far apart."""

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck
from duecast.sources.tables import Book
from duecast.streaming.collections import COLLECTION_STATUS_SQL, collection_status_stream


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_status_counts_each_payment_once(spark, data_root, tmp_path, scale):
    folder = f"{data_root}/{scale}"
    book = Book.from_folder(spark, folder)
    rows = spark.read.parquet(f"{folder}/loan_transactions.parquet")
    april = rows.where("txn_ts >= '2021-03-31'")
    for k, part in enumerate([rows.where("txn_id % 2 = 0"), april, rows]):
        part.write.parquet(f"{tmp_path}/landing/{k}")
        status = collection_status_stream(spark, f"{tmp_path}/landing/*", book, "2021-04-01", f"{tmp_path}/status", f"{tmp_path}/progress", 2)
    assert status.groupBy("loan_id").count().where(F.col("count") > 1).isEmpty()
    assert_same(status, duck(folder), COLLECTION_STATUS_SQL)
