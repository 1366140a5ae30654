"""Queue alerts from a stream of model forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.functions.rules import SIDES
from barsmith.operators.verdicts import RUN_AND_TICKER
from barsmith.plans.publishing import not_yet_alerted, queue_alerts
from barsmith.plans.results import Results
from barsmith.sources.folders import materialize
from barsmith.sources.schemas import FORECASTS
from barsmith.sources.tables import AppendOnlyTable
from barsmith.streaming.jobs import StreamingJob


class AlertOutboxStream(StreamingJob):
    """Evaluate each run and ticker once the forecasts for both sides arrive, regardless of the delay between them.

    The only state is ``waiting``, the forecasts whose other side has not arrived. Each batch rewrites it without
    the completed pairs. Input is deduplicated against stored alerts from any job and against the pairs
    ``dismissed`` without an alert, so a duplicate never re-enters the state.
    """

    name = "alert_outbox"
    schema = FORECASTS

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.results = Results(spark, folder)
        self.alerts = self.results.alerts
        self.waiting = AppendOnlyTable(spark, f"{folder}/waiting_verdicts", FORECASTS)
        self.dismissed = AppendOnlyTable(
            spark,
            f"{folder}/dismissed_pairs",
            {key: FORECASTS[key] for key in RUN_AND_TICKER},
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(F.col("side").isin(*SIDES)).select(*FORECASTS)

    def process(self, df: DataFrame, batch: int) -> None:
        new_df = df.join(
            self.dismissed.read().filter(F.col("batch") < batch),
            list(RUN_AND_TICKER),
            "left_anti",
        )
        pending_df = (
            self.waiting.read([batch - 1])
            .drop("batch")
            .unionByName(new_df)
            .dropDuplicates([*RUN_AND_TICKER, "side"])
        )
        has_both_sides = F.count("*").over(Window.partitionBy(*RUN_AND_TICKER)) == len(
            SIDES
        )
        forecasts_df = materialize(
            not_yet_alerted(self.results, pending_df).withColumn(
                "decided", has_both_sides
            ),
            "verdicts",
        )
        queue_alerts(self.results, forecasts_df.filter("decided"))
        completed_df = forecasts_df.filter("decided").select(*RUN_AND_TICKER).distinct()
        self.dismissed.append(
            not_yet_alerted(self.results, completed_df), batch, even_if_empty=False
        )
        self.waiting.append(forecasts_df.filter("NOT decided"), batch)
