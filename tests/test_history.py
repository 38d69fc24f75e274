"""Load histories: a stopped load resumes to exactly the tables of an
uninterrupted one, and keys stay dense."""

import pytest
from helpers import bronze_df, rows_of, ts
from starline.plans.batches import split_batches
from starline.plans.star import STAR_TABLES


class Stop(Exception):
    pass


def _tables(spark, versions):
    return {t: rows_of(spark.read.parquet(versions[t])) for t in STAR_TABLES}


def test_each_batch_lies_in_a_folder_of_its_own(spark, tmp_root):
    sale = ("B1", "D1", "Kia-M1", 5, 1, None, 1, 4, 2021, "One", "Dealer", "Kia")
    first, second = bronze_df(spark, [sale, sale], 1, ts(1)), bronze_df(spark, [sale], 2, ts(2))
    rows = split_batches(first.union(second), f"{tmp_root}/batches")
    assert rows_of(rows(1)) == rows_of(first) and rows_of(rows(2)) == rows_of(second)
    assert all("=2/" in f for f in rows(2).inputFiles()) and rows(None).count() == 0
