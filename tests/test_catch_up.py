"""Waiting batches folded into a stored star against loading them one by one."""

import pytest
from helpers import duck, rows_of, sql_rows
from starline.plans.catch_up import CATCH_UP_STAR_LOAD_SQL, catch_up_star_load_query


def test_matches_reference_sql(spark, small_dir):
    assert rows_of(catch_up_star_load_query(spark, small_dir)) == sql_rows(duck(small_dir), CATCH_UP_STAR_LOAD_SQL)
