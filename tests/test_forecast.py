"""Monthly trend with months that had no sales."""

import datetime as dt

from helpers import rows_of

from starline.plans.forecast import forecast_monthly_units


def test_months_without_sales_count_as_zero(spark):
    month = {m: dt.date(2021, m, 1) for m in range(1, 8)}
    monthly = spark.createDataFrame(
        [("rare", month[1], 6), ("rare", month[4], 6), ("steady", month[2], 10), ("steady", month[3], 20), ("steady", month[4], 30), ("new", month[4], 5)],
        "Branch_ID string, month date, units long")
    got = {(b, m): (units, n) for b, m, units, n in rows_of(forecast_monthly_units(monthly, 2))}
    # 6, 0, 0, 6 has no slope and the mean 3.
    assert got == {("rare", month[5]): (3.0, 4), ("rare", month[6]): (3.0, 4), ("steady", month[5]): (40.0, 3),
                   ("steady", month[6]): (50.0, 3), ("new", month[5]): (5.0, 1), ("new", month[6]): (5.0, 1)}
    assert forecast_monthly_units(monthly.limit(0)).count() == 0
