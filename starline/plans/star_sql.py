"""Reference SQL (DuckDB dialect) for the star jobs, used by the tests.

A star built by a history of loads has a closed form.  Number the batches in
load order (``seq``).  Then a member's key ranks it by (first seq it appears
in, business key); a branch or dealer takes the name its last batch chose; a
date takes the earliest calendar date of its last batch; and a sale grain keeps
as many fact rows as its first batch delivered, carrying the measures of its
last batch.  ``star_ctes`` renders that closed form for any batch numbering, so
the same text checks an initial load (one batch), an upsert of the newest batch
(earlier rows as batch 1, the newest as 2) and a full replay.
"""

from __future__ import annotations

SALE_DATE = ("try_strptime(printf('%04d-%02d-%02d', \"Year\", \"Month\", \"Day\"), '%Y-%m-%d')"
             "::DATE")
CATEGORY = ("CASE WHEN Model_ID IS NULL THEN NULL WHEN strpos(Model_ID, '-') = 0 THEN Model_ID "
            "ELSE substr(Model_ID, 1, strpos(Model_ID, '-') - 1) END")
RPU = "CASE WHEN Units_Sold = 0 THEN NULL ELSE CAST(Revenue AS DOUBLE) / CAST(Units_Sold AS DOUBLE) END"

LANDING_SEQ = """
  SELECT b.*, o.seq FROM bronze_car_sales b JOIN (
    SELECT batch_id, row_number() OVER (ORDER BY min(ingested_at), batch_id) AS seq
    FROM bronze_car_sales GROUP BY batch_id) o USING (batch_id)"""

NEWEST = """(SELECT batch_id FROM bronze_car_sales GROUP BY batch_id
             ORDER BY min(ingested_at) DESC, batch_id DESC LIMIT 1)"""

UPSERT_SEQ = f"""
  SELECT *, CASE WHEN batch_id = {NEWEST} THEN 2 ELSE 1 END AS seq FROM bronze_car_sales"""

INITIAL_SEQ = "\n  SELECT *, 1 AS seq FROM bronze_car_sales"

NEWEST_ONLY_SEQ = f"\n  SELECT *, 1 AS seq FROM bronze_car_sales WHERE batch_id = {NEWEST}"


def _name_dim(dim: str, bk: str, name: str) -> str:
    return f"""
{dim} AS (
  SELECT CAST(row_number() OVER (ORDER BY first_seq, {bk}) AS BIGINT) AS {dim}_key, {bk}, {name}
  FROM (SELECT {bk}, min(seq) AS first_seq,
               arg_max_null({name}, (seq, ingested_at, {name} IS NOT NULL, coalesce({name}, ''))) AS {name}
        FROM r WHERE {bk} IS NOT NULL GROUP BY {bk}))"""


def star_ctes(seq_rows: str) -> str:
    """CTEs ``r`` (rows with seq), ``dim_branch``, ``dim_dealer``, ``dim_model``,
    ``dim_date`` and ``factsales`` for the batch numbering ``seq_rows``."""
    return f"""WITH r AS ({seq_rows}),
{_name_dim("dim_branch", "Branch_ID", "BranchName").strip()},
{_name_dim("dim_dealer", "Dealer_ID", "DealerName").strip()},
dim_model AS (
  SELECT CAST(row_number() OVER (ORDER BY first_seq, Model_ID) AS BIGINT) AS dim_model_key, Model_ID,
         {CATEGORY} AS model_category
  FROM (SELECT Model_ID, min(seq) AS first_seq FROM r WHERE Model_ID IS NOT NULL GROUP BY Model_ID)),
date_per_seq AS (
  SELECT Date_ID, seq, min({SALE_DATE}) AS d FROM r WHERE Date_ID IS NOT NULL GROUP BY Date_ID, seq),
dim_date AS (
  SELECT CAST(row_number() OVER (ORDER BY first_seq, Date_ID) AS BIGINT) AS dim_date_key, Date_ID,
         full_date, CAST(isodow(full_date) AS INTEGER) AS day_of_week
  FROM (SELECT Date_ID, min(seq) AS first_seq, arg_max_null(d, seq) AS full_date
        FROM date_per_seq GROUP BY Date_ID)),
grain AS (
  SELECT Branch_ID, Dealer_ID, Model_ID, Date_ID, min(seq) AS first_seq, max(seq) AS last_seq
  FROM r GROUP BY ALL),
last_measures AS (
  SELECT r.Branch_ID, r.Dealer_ID, r.Model_ID, r.Date_ID, any_value(r.Revenue) AS Revenue,
         any_value(r.Units_Sold) AS Units_Sold
  FROM r JOIN grain g ON r.Branch_ID IS NOT DISTINCT FROM g.Branch_ID
   AND r.Dealer_ID IS NOT DISTINCT FROM g.Dealer_ID AND r.Model_ID IS NOT DISTINCT FROM g.Model_ID
   AND r.Date_ID IS NOT DISTINCT FROM g.Date_ID AND r.seq = g.last_seq AND g.last_seq > g.first_seq
  GROUP BY ALL),
fact_rows AS (
  SELECT r.Branch_ID, r.Dealer_ID, r.Model_ID, r.Date_ID,
         CASE WHEN g.last_seq > g.first_seq THEN m.Revenue ELSE r.Revenue END AS Revenue,
         CASE WHEN g.last_seq > g.first_seq THEN m.Units_Sold ELSE r.Units_Sold END AS Units_Sold
  FROM r JOIN grain g ON r.Branch_ID IS NOT DISTINCT FROM g.Branch_ID
   AND r.Dealer_ID IS NOT DISTINCT FROM g.Dealer_ID AND r.Model_ID IS NOT DISTINCT FROM g.Model_ID
   AND r.Date_ID IS NOT DISTINCT FROM g.Date_ID AND r.seq = g.first_seq
  LEFT JOIN last_measures m ON r.Branch_ID IS NOT DISTINCT FROM m.Branch_ID
   AND r.Dealer_ID IS NOT DISTINCT FROM m.Dealer_ID AND r.Model_ID IS NOT DISTINCT FROM m.Model_ID
   AND r.Date_ID IS NOT DISTINCT FROM m.Date_ID),
factsales AS (
  SELECT f.Revenue, f.Units_Sold, {RPU.replace("Units_Sold", "f.Units_Sold").replace("Revenue", "f.Revenue")} AS RevPerUnit,
         b.dim_branch_key, d.dim_dealer_key, m.dim_model_key, t.dim_date_key
  FROM fact_rows f
  LEFT JOIN dim_branch b ON f.Branch_ID = b.Branch_ID
  LEFT JOIN dim_dealer d ON f.Dealer_ID = d.Dealer_ID
  LEFT JOIN dim_model m ON f.Model_ID = m.Model_ID
  LEFT JOIN dim_date t ON f.Date_ID = t.Date_ID)
"""


def select_table(seq_rows: str, table: str) -> str:
    return star_ctes(seq_rows) + f"SELECT * FROM {table}\n"


SUMMARY = """
SELECT 'dim_branch' AS table_name, count(*) AS row_count, max(dim_branch_key) AS key_max,
       CAST(NULL AS BIGINT) AS revenue_total FROM dim_branch
UNION ALL SELECT 'dim_dealer', count(*), max(dim_dealer_key), NULL FROM dim_dealer
UNION ALL SELECT 'dim_model', count(*), max(dim_model_key), NULL FROM dim_model
UNION ALL SELECT 'dim_date', count(*), max(dim_date_key), NULL FROM dim_date
UNION ALL SELECT 'factsales', count(*), NULL, CAST(sum(Revenue) AS BIGINT) FROM factsales
"""

LOAD_DIM_BRANCH_SQL = select_table(INITIAL_SEQ, "dim_branch")
LOAD_DIM_DEALER_SQL = select_table(INITIAL_SEQ, "dim_dealer")
LOAD_DIM_MODEL_SQL = select_table(INITIAL_SEQ, "dim_model")
LOAD_DIM_DATE_SQL = select_table(INITIAL_SEQ, "dim_date")
LOAD_FACT_SALES_SQL = select_table(INITIAL_SEQ, "factsales")
LOAD_STAR_INITIAL_SQL = star_ctes(INITIAL_SEQ) + SUMMARY
REBUILD_STAR_FROM_BATCH_SQL = star_ctes(NEWEST_ONLY_SEQ) + SUMMARY

UPSERT_DIM_BRANCH_SQL = select_table(UPSERT_SEQ, "dim_branch")
UPSERT_DIM_DEALER_SQL = select_table(UPSERT_SEQ, "dim_dealer")
UPSERT_DIM_MODEL_SQL = select_table(UPSERT_SEQ, "dim_model")
UPSERT_DIM_DATE_SQL = select_table(UPSERT_SEQ, "dim_date")
UPSERT_FACT_SALES_SQL = select_table(UPSERT_SEQ, "factsales")

REPLAY_SALES_BATCHES_SQL = select_table(LANDING_SEQ, "factsales")
RESUME_STAR_LOAD_SQL = REPLAY_SALES_BATCHES_SQL
STREAM_APPLY_BATCHES_SQL = REPLAY_SALES_BATCHES_SQL

STAR_KEY_AUDIT_SQL = star_ctes(LANDING_SEQ) + """
SELECT 'branch' AS dimension, count(*) AS members, count(DISTINCT dim_branch_key) AS distinct_keys,
       min(dim_branch_key) AS min_key, max(dim_branch_key) AS max_key,
       (SELECT count(DISTINCT Branch_ID) FROM bronze_car_sales) AS business_keys FROM dim_branch
UNION ALL SELECT 'dealer', count(*), count(DISTINCT dim_dealer_key), min(dim_dealer_key), max(dim_dealer_key),
       (SELECT count(DISTINCT Dealer_ID) FROM bronze_car_sales) FROM dim_dealer
UNION ALL SELECT 'model', count(*), count(DISTINCT dim_model_key), min(dim_model_key), max(dim_model_key),
       (SELECT count(DISTINCT Model_ID) FROM bronze_car_sales) FROM dim_model
UNION ALL SELECT 'date', count(*), count(DISTINCT dim_date_key), min(dim_date_key), max(dim_date_key),
       (SELECT count(DISTINCT Date_ID) FROM bronze_car_sales) FROM dim_date
"""

_MEMBER_CHANGES = """
SELECT '{table}' AS table_name,
       count(*) FILTER (WHERE t AND NOT s) AS kept, count(*) FILTER (WHERE t AND s) AS updated,
       count(*) FILTER (WHERE s AND NOT t) AS inserted
FROM (SELECT {bk}, bool_or(seq = 1) AS t, bool_or(seq = 2) AS s FROM r WHERE {bk} IS NOT NULL GROUP BY {bk})"""

APPLY_SALES_BATCH_SQL = f"WITH r AS ({UPSERT_SEQ}),\n" + """
g AS (SELECT Branch_ID, Dealer_ID, Model_ID, Date_ID, count(*) FILTER (WHERE seq = 1) AS t,
             count(*) FILTER (WHERE seq = 2) AS s FROM r GROUP BY ALL)
""" + "\nUNION ALL".join(
    _MEMBER_CHANGES.format(table=t, bk=bk) for t, bk in
    [("dim_branch", "Branch_ID"), ("dim_dealer", "Dealer_ID"), ("dim_model", "Model_ID"),
     ("dim_date", "Date_ID")]) + """
UNION ALL
SELECT 'factsales', sum(t) FILTER (WHERE s = 0), sum(t) FILTER (WHERE s > 0), sum(s) FILTER (WHERE t = 0)
FROM g
"""

NEW_MEMBERS_PREVIEW_SQL = f"WITH r AS ({UPSERT_SEQ})\n" + "\nUNION ALL\n".join(f"""
SELECT '{name}' AS dimension, {bk} AS business_key,
       CAST((SELECT count(DISTINCT {bk}) FROM r WHERE seq = 1)
            + row_number() OVER (ORDER BY {bk}) AS BIGINT) AS new_key
FROM (SELECT DISTINCT {bk} FROM r WHERE seq = 2 AND {bk} IS NOT NULL
      EXCEPT SELECT DISTINCT {bk} FROM r WHERE seq = 1)""" for name, bk in
    [("branch", "Branch_ID"), ("dealer", "Dealer_ID"), ("model", "Model_ID"), ("date", "Date_ID")])

GOLD_UNITS_BY_YEAR_BRANCH_SQL = star_ctes(INITIAL_SEQ) + """
SELECT CAST(year(t.full_date) AS INTEGER) AS "Year", b.BranchName, CAST(sum(f.Units_Sold) AS BIGINT) AS Total_Units
FROM factsales f LEFT JOIN dim_branch b USING (dim_branch_key) LEFT JOIN dim_date t USING (dim_date_key)
GROUP BY ALL ORDER BY "Year" NULLS FIRST, Total_Units DESC NULLS LAST
"""

REVENUE_BY_MONTH_BRANCH_SQL = star_ctes(INITIAL_SEQ) + """
SELECT CAST(year(t.full_date) AS INTEGER) AS "Year", CAST(month(t.full_date) AS INTEGER) AS "Month",
       b.Branch_ID, max(b.BranchName) AS BranchName, CAST(sum(f.Revenue) AS BIGINT) AS revenue,
       CAST(sum(f.Units_Sold) AS BIGINT) AS units, count(*) AS sales_rows
FROM factsales f LEFT JOIN dim_branch b USING (dim_branch_key) LEFT JOIN dim_date t USING (dim_date_key)
GROUP BY 1, 2, 3
"""

TOP_DEALERS_BY_YEAR_SQL = star_ctes(INITIAL_SEQ) + """
, y AS (
  SELECT CAST(year(t.full_date) AS INTEGER) AS "Year", d.Dealer_ID, d.DealerName,
         CAST(sum(f.Revenue) AS BIGINT) AS revenue
  FROM factsales f JOIN dim_dealer d USING (dim_dealer_key) JOIN dim_date t USING (dim_date_key)
  WHERE t.full_date IS NOT NULL GROUP BY ALL HAVING sum(f.Revenue) IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY "Year" ORDER BY revenue DESC, Dealer_ID) AS rank FROM y)
SELECT "Year", CAST(rank AS INTEGER) AS rank, Dealer_ID, DealerName, revenue FROM k WHERE rank <= 10
"""

UNITS_BY_WEEKDAY_SQL = star_ctes(INITIAL_SEQ) + """
SELECT t.day_of_week, count(*) AS sales_rows, CAST(sum(f.Units_Sold) AS BIGINT) AS units,
       CAST(sum(f.Revenue) AS BIGINT) AS revenue
FROM factsales f LEFT JOIN dim_date t USING (dim_date_key) GROUP BY 1
"""

UNRESOLVED_FACT_KEYS_SQL = star_ctes(INITIAL_SEQ) + "\nUNION ALL\n".join(f"""
SELECT '{name}' AS dimension, count(*) FILTER (WHERE {key} IS NULL) AS null_key_rows,
       CAST(coalesce(sum(Revenue) FILTER (WHERE {key} IS NULL), 0) AS BIGINT) AS revenue FROM factsales"""
    for name, key in [("branch", "dim_branch_key"), ("dealer", "dim_dealer_key"),
                      ("model", "dim_model_key"), ("date", "dim_date_key")])
