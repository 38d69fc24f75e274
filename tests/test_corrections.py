"""Batches taken out of a star again, and facts of misspelt models."""

import pytest
from helpers import bronze_df, duck, rows_of, sql_rows, ts

from starline.plans import corrections
from starline.plans.corrections import model_aliases


def sale(branch, name, revenue, day=1, model="Kia-M1", date=None):
    return (branch, "D1", model, revenue, 1, date or f"DT{day:03}", day, 4, 2021, name, "Dealer", "Kia")


def history(spark, *batches):
    frames = [bronze_df(spark, rows, number, ts(number)) for number, rows in enumerate(batches, 1)]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def test_only_clear_aliases_count(spark):
    ids = ["Kas-M1", "KASM1", "kasm1", "Vel-M2", "VE-LM2", "velm2", "", "-", "Kas M1", "solo"]
    models = spark.createDataFrame(list(enumerate(ids)), "dim_model_key long, Model_ID string")
    assert sorted(map(tuple, model_aliases(models).collect())) == [(1, 0), (2, 0)]


@pytest.mark.parametrize("query,sql", [(corrections.withdraw_sales_batch_query, corrections.WITHDRAW_SALES_BATCH_SQL),
                                       (corrections.merge_model_aliases_query, corrections.MERGE_MODEL_ALIASES_SQL)])
def test_matches_reference_sql(spark, small_dir, query, sql):
    assert rows_of(query(spark, small_dir)) == sql_rows(duck(small_dir), sql)
