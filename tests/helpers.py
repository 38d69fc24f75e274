"""Shared helpers: building bronze rows and comparing results."""

from __future__ import annotations

import datetime as dt

import duckdb

from starline.schema import BRONZE_SCHEMA


def bronze_df(spark, rows, batch_id, ingested_at):
    """Bronze rows from tuples of the 12 sender values, all in one batch."""
    full = [tuple(r) + (batch_id, ingested_at) for r in rows]
    return spark.createDataFrame(full, BRONZE_SCHEMA)


def ts(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2021, 4, day, hour, 0, 0)


def norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 6)
    return v


def rows_of(df):
    return sorted((norm(tuple(r)) for r in df.collect()), key=repr)


def duck(data_dir):
    con = duckdb.connect()
    for t in ["bronze_car_sales", "landing_sales_csv", "sales_batches"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def sql_rows(con, sql):
    return sorted((norm(tuple(r)) for r in con.execute(sql).fetchall()), key=repr)
