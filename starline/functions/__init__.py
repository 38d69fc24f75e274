"""Scalar column functions of the sales model, all built from Spark's own expressions."""

from starline.functions.columns import (
    day_of_week,
    model_category,
    rev_per_unit,
    sale_date,
)

__all__ = ["day_of_week", "model_category", "rev_per_unit", "sale_date"]
