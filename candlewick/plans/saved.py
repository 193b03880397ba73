"""Saves what a SQL text returns as a dated Parquet file."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

# The money traded per exchange and month.
TRADED_MONEY = """
    SELECT c.company_exchange_name, t.year, t.month, count(*) AS candles, sum(f.vwap * f.volume) AS traded_value
    FROM fact_candles f
    JOIN dim_companies c ON c.company_id = f.company_id
    JOIN dim_time t ON t.time_id = f.time_id
    WHERE f.is_otc = :otc
    GROUP BY c.company_exchange_name, t.year, t.month
"""


def select(spark: SparkSession, tables: dict[str, DataFrame], text: str, parameters: dict) -> DataFrame:
    """The rows of one SELECT over tables under the given names. A parameter is written :name in the
    text and only ever stands for its value. Temporary views of the same names in the session
    are replaced, and gone afterwards."""
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    try:
        # In brackets nothing but a query can be run.
        return spark.sql(f"SELECT * FROM (\n{text}\n)", args=parameters)
    finally:
        for name in tables:
            spark.catalog.dropTempView(name)


def save_dated(rows: DataFrame, path: str, run_date: dt.date) -> DataFrame:
    """Writes rows to the folder of run_date under path, replacing what an earlier run for that date left
    there, and returns them read back with their own columns."""
    folder = f"{path}/run_date={run_date}"
    rows.write.mode("overwrite").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
