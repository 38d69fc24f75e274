"""Derived columns: model category, revenue per unit and calendar values.

Each function returns a Column made of built-in expressions, so it stays inside
whole-stage code generation and never enters a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def model_category(model_id: Column | str = "Model_ID", sep: str = "-") -> Column:
    """Text before the first ``sep``: the whole value without one, '' when it starts
    with one, NULL for NULL.  Case and spaces are kept."""
    return F.substring_index(_col(model_id), sep, 1)


def rev_per_unit(revenue: Column | str = "Revenue", units: Column | str = "Units_Sold") -> Column:
    """Revenue divided by units as a DOUBLE; NULL when either is NULL or units is 0."""
    return F.try_divide(_col(revenue).cast("double"), _col(units).cast("double"))


def sale_date(year: Column | str = "Year", month: Column | str = "Month",
              day: Column | str = "Day") -> Column:
    """The calendar date of year, month and day; NULL when a part is NULL or the
    parts form no real date (for example 30 February)."""
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(_col(year), _col(month), _col(day), zero, zero, zero).cast("date")


def day_of_week(date: Column | str) -> Column:
    """ISO day of the week: 1 for Monday through 7 for Sunday; NULL for NULL."""
    return (F.weekday(_col(date)) + 1).cast("int")
