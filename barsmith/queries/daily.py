"""Run the daily job for one day, or backfill a range of missed days."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from barsmith.plans import daily
from barsmith.plans.results import Results
from barsmith.queries.bars import AS_OF
from barsmith.sources.folders import create_scratch_folder

FIRST_MISSED_DAY = datetime.date(2024, 12, 27)


def daily_run(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime.date = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Forecast the watchlist tickers whose close changed, and write signals, metrics, performance and alerts.

    Returns one row per processed ticker. If ``output`` is not set, the tables are written to a scratch folder.
    """
    return catch_up_daily_runs(spark, data_dir, as_of, as_of, output).drop("as_of")


def catch_up_daily_runs(
    spark: SparkSession,
    data_dir: str,
    first_day: datetime.date = FIRST_MISSED_DAY,
    last_day: datetime.date = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Backfill the daily job over a date range, returning one row per day and processed ticker."""
    results = Results(spark, output or create_scratch_folder(spark, "daily"))
    return daily.catch_up(
        first_day, last_day, daily.DailyInputs.read(spark, data_dir), results
    ).drop("run_id")
