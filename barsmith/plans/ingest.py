"""Load exported CSV lines into a typed bar table, quarantining invalid lines."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.plans.stores import BarStore
from barsmith.sources.lines import UNDATED, download_time, parse_bars, rejected_lines
from barsmith.sources.schemas import BAR_KEY, BAR_LINES, BAR_VALUES, BARS
from barsmith.sources.tables import AppendOnlyTable


class LineIngest:
    """Ingest exports into ``bars``, with lineage to the source lines, and write rejected lines to ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.bars = AppendOnlyTable(
            spark,
            f"{folder}/ingested_bars",
            {"line_id": "bigint", "file_name": "string", **BARS},
        )
        self.quarantine = AppendOnlyTable(
            spark, f"{folder}/quarantine", {**BAR_LINES, "status": "string"}
        )

    def load(self, lines: DataFrame, batch_id: int) -> None:
        """Write one batch of lines, without a shuffle. Headers and blank lines are skipped."""
        self.quarantine.append(rejected_lines(lines), batch_id)
        self.bars.append(parse_bars(lines), batch_id)

    def load_into(
        self,
        store: BarStore,
        lines: DataFrame,
        batch_id: int,
        fetched_at: datetime.datetime | None = None,
    ) -> None:
        """``load`` lines and merge their bars into ``store``, as of ``fetched_at`` (UTC) or the file's download time.

        Bars without a timestamp are quarantined as undated. Lines for the same bar and timestamp are
        deduplicated, keeping the last.
        """
        fetch_time = (
            F.lit(fetched_at.isoformat()).cast("timestamp_ntz")
            if fetched_at
            else download_time()
        )
        undated = parse_bars(lines.filter(fetch_time.isNull())).select(
            *lines.columns, F.lit(UNDATED).alias("status")
        )
        self.quarantine.append(rejected_lines(lines).unionByName(undated), batch_id)
        self.bars.append(parse_bars(lines.filter(fetch_time.isNotNull())), batch_id)
        timestamped = (
            self.bars.read([batch_id])
            .withColumn("fetched_at", fetch_time)
            .dropna(subset="fetched_at")
        )
        latest_values = (F.max_by(name, "line_id").alias(name) for name in BAR_VALUES)
        store.merge(timestamped.groupBy(*BAR_KEY, "fetched_at").agg(*latest_values))
