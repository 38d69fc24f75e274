"""What each batch of a load history added to the star and what it restated, without loading it again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starline.plans.backfill import GRAIN, batch_order, count_sales, latest_first, number_batches, raise_conflict, whole_history
from starline.plans.star_sql import LANDING_SEQ
from starline.sources.tables import read_source


def restatements_by_batch(bronze: DataFrame) -> DataFrame:
    """One row per batch with the facts and revenue it added, matched and changed.

    The first batch that carries a sale adds its rows, and each later one gives all of them
    its own figures.  What a batch changes therefore follows from the batch that carried the
    sale before it, and one pass over the batches of each sale replaces the history of
    merges.  Raises where such a merge would fail.
    """
    order = batch_order(bronze)
    # The batch that next carries the grain of a sale takes its facts over.
    later = latest_first(GRAIN).rangeBetween(Window.unboundedPreceding, -1)
    first = F.col("seq") == F.col("_first")
    sales = (count_sales(number_batches(bronze, order), GRAIN)
             .withColumn("next", F.last(F.struct("seq", "Revenue", "Units_Sold")).over(later))
             .withColumn("facts", F.when(first, F.col("_rows")).otherwise(F.sum(F.when(first, F.col("_rows"))).over(whole_history(GRAIN)))))

    before, after = F.col("Revenue") * F.col("facts"), F.col("next.Revenue") * F.col("facts")
    differs = ~F.struct("Revenue", "Units_Sold").eqNullSafe(F.struct("next.Revenue", "next.Units_Sold"))
    added = {"new_rows": F.col("facts"), "new_revenue": before}
    matched = {"matched_rows": F.col("facts"), "changed_rows": F.when(differs, F.col("facts")), "revenue_before": before, "revenue_after": after}
    figures = ["new_rows", "matched_rows", "changed_rows", "new_revenue", "revenue_before", "revenue_after"]

    def change(seq: str, values: dict[str, Column]) -> Column:
        return F.struct(F.col(seq).alias("seq"), *[values.get(c, F.lit(None)).cast("long").alias(c) for c in figures])

    changes = F.array_compact(F.array(F.when(first, change("seq", added)), F.when(F.col("next").isNotNull(), change("next.seq", matched))))
    totals = (sales.select(F.when(F.col("_conflict"), F.struct(*GRAIN)).alias("conflict"), F.explode_outer(changes).alias("change"))
              .groupBy("change.seq").agg(F.max("conflict").alias("conflict"), *[F.sum(f"change.{c}").alias(c) for c in figures]).checkpoint())
    conflict = totals.filter("conflict IS NOT NULL").first()
    raise_conflict(conflict and conflict["conflict"])
    return order.join(totals, "seq", "left").select("batch_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in figures])


def restatements_by_batch_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue that each batch added to the star and restated."""
    return restatements_by_batch(read_source(spark, data_dir, "bronze_car_sales"))


RESTATEMENTS_BY_BATCH_SQL = f"""WITH r AS ({LANDING_SEQ}),
g AS (SELECT Branch_ID, Dealer_ID, Model_ID, Date_ID, seq, count(*) AS n, sum(Revenue) AS revenue,
             list({{'r': Revenue, 'u': Units_Sold}}) AS figures FROM r GROUP BY ALL),
s AS (SELECT *, row_number() OVER w AS step, first(n) OVER w AS facts, first(revenue) OVER w AS first_revenue,
             first(figures) OVER w AS first_figures, lag(figures[1]) OVER w AS earlier, figures[1] AS now
      FROM g WINDOW w AS (PARTITION BY Branch_ID, Dealer_ID, Model_ID, Date_ID ORDER BY seq)),
m AS (SELECT seq, CASE WHEN step = 1 THEN n ELSE 0 END AS new_rows, CASE WHEN step > 1 THEN facts ELSE 0 END AS matched_rows,
             CASE WHEN step = 1 THEN 0
                  WHEN step = 2 THEN len(list_filter(first_figures, lambda x: x.r IS DISTINCT FROM now.r OR x.u IS DISTINCT FROM now.u))
                  WHEN earlier.r IS DISTINCT FROM now.r OR earlier.u IS DISTINCT FROM now.u THEN facts ELSE 0 END AS changed_rows,
             CASE WHEN step = 1 THEN revenue END AS new_revenue,
             CASE WHEN step = 2 THEN first_revenue WHEN step > 2 THEN earlier.r * facts END AS revenue_before,
             CASE WHEN step > 1 THEN now.r * facts END AS revenue_after FROM s)
SELECT (SELECT any_value(batch_id) FROM r WHERE r.seq = m.seq) AS batch_id, CAST(sum(new_rows) AS BIGINT) AS new_rows,
       CAST(sum(matched_rows) AS BIGINT) AS matched_rows, CAST(sum(changed_rows) AS BIGINT) AS changed_rows,
       CAST(coalesce(sum(new_revenue), 0) AS BIGINT) AS new_revenue, CAST(coalesce(sum(revenue_before), 0) AS BIGINT) AS revenue_before,
       CAST(coalesce(sum(revenue_after), 0) AS BIGINT) AS revenue_after
FROM m GROUP BY seq
"""
