"""Incrementally update closed trades from a stream of trade log rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.rules import BUY, SELL
from barsmith.operators.trades import (
    LOG_ORDER,
    LOG_ROW,
    closed_trades,
    walk_log,
    with_prices,
)
from barsmith.plans.trade_log import PRICED_LOG
from barsmith.sources.folders import materialize
from barsmith.sources.schemas import TRADE_LOG, to_ddl
from barsmith.sources.tables import GroupedTable, AppendOnlyTable, UpsertTable
from barsmith.streaming.jobs import StreamingJob

SIGNAL_ROWS = {name: PRICED_LOG[name] for name in ("ticker", *LOG_ROW)}
TRADES = {
    "ticker": "string",
    "entry_row_id": "bigint",
    "entry_date": "string",
    "entry_price": "double",
    "exit_row_id": "bigint",
    "exit_date": "string",
    "exit_price": "double",
    "pnl": "double",
}
SORT_KEY_TYPE = (
    "struct<"
    + ", ".join(
        f"no_{name} boolean, {name} {PRICED_LOG[name]}" for name in LOG_ORDER.order
    )
    + ">"
)
POSITIONS = {
    "ticker": "string",
    **{name: PRICED_LOG[name] for name in LOG_ORDER.order},
    "holding": f"struct<{to_ddl({name: PRICED_LOG[name] for name in LOG_ROW})}>",
}


class PairTradesStream(StreamingJob):
    """Pair streaming signals into trades, handling out-of-order arrivals.

    In-order rows only need the ticker's open position. A late row can invalidate subsequent trades, but not
    those up to the last preceding SELL, which left the position flat. Stored signals are therefore replayed
    from that point. ``positions`` stores each ticker's latest sort key and open position.
    """

    name = "pair_trades"
    schema = TRADE_LOG

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.signals = AppendOnlyTable(spark, f"{folder}/signals", SIGNAL_ROWS)
        self.trades = GroupedTable(
            spark,
            f"{folder}/trades",
            {**TRADES, "exit": SORT_KEY_TYPE},
            ["ticker"],
            order="exit",
        )
        self.positions = UpsertTable(
            spark, f"{folder}/positions", POSITIONS, key=["ticker"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        signals_df = stream_df.filter(
            F.col("ticker").isNotNull() & F.col("signal").isin(BUY, SELL)
        )
        return with_prices(signals_df).select(*SIGNAL_ROWS)

    def process(self, df: DataFrame, batch: int) -> None:
        if self.positions.last_batch() >= batch:
            return
        self.signals.append(df, batch)
        new_df = self.signals.read([batch])
        sort_key = LOG_ORDER.place()
        earliest_df = new_df.groupBy("ticker").agg(F.min(sort_key).alias("first_place"))
        affected_df = earliest_df.join(
            self.positions.read().withColumn("last_place", sort_key), "ticker"
        )
        late_df = affected_df.filter("first_place < last_place").select(
            "ticker", "first_place"
        )
        history_df = self.signals.read().filter(F.col("batch") < batch)
        sells_df = (
            history_df.filter(F.col("signal") == SELL)
            .join(late_df, "ticker")
            .filter(sort_key < F.col("first_place"))
        )
        last_sell_df = sells_df.groupBy("ticker").agg(
            F.max(sort_key).alias("spared_through")
        )
        cutoffs_df = self.trades.discard(
            late_df.join(last_sell_df, "ticker", "left"), batch
        )
        replay_df = history_df.join(cutoffs_df, "ticker").filter(
            F.isnull("spared_through") | (sort_key > F.col("spared_through"))
        )
        open_df = affected_df.filter(
            "first_place >= last_place AND holding IS NOT NULL"
        ).select("ticker", "holding.*")
        signals_df = (
            new_df.unionByName(replay_df.drop("spared_through"))
            .drop("batch")
            .unionByName(open_df)
        )
        states_df = materialize(walk_log(signals_df), "walked")
        self.trades.add(
            closed_trades(states_df.withColumn("exit", sort_key), "exit"), batch
        )
        positions_df = states_df.groupBy("ticker").agg(
            F.max(sort_key).alias("last_place"),
            F.expr("max(holding) FILTER (WHERE final) AS holding"),
        )
        self.positions.merge(
            positions_df.select("ticker", "last_place.*", "holding"), batch
        )
