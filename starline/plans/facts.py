"""The fact table: one row per sales row, measures plus four surrogate keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from starline.operators.lookup import DEFAULT_BROADCAST_ROWS, lookup_key
from starline.plans.dimensions import DIMENSIONS
from starline.schema import FACT_COLUMNS, MEASURES


def fact_rows(silver_rows: DataFrame, dims: Mapping[str, DataFrame],
              max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
              dim_rows: Mapping[str, int] | None = None, also: Sequence[str] = ()) -> DataFrame:
    """Swap each business key for its surrogate key (NULL when the business key is
    NULL) and keep the three measures and the columns ``also``.  Each lookup is a left join against a
    dimension with unique business keys, so no row is lost or repeated.
    Dimensions of a checked size are broadcast; larger ones are joined by
    shuffle, where adaptive execution splits skewed key partitions."""
    df = silver_rows.select(*[d.business_key for d in DIMENSIONS], *MEASURES, *also)
    for spec in DIMENSIONS:
        known = dim_rows.get(spec.name) if dim_rows else None
        df = lookup_key(df, dims[spec.name], spec.business_key, spec.key, max_broadcast_rows,
                        known)
    return df.select(*FACT_COLUMNS, *also)
