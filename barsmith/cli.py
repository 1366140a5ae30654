"""Run the jobs from a shell or a scheduler: ``python -m barsmith <command> --help``."""

from __future__ import annotations

import argparse
import datetime
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barsmith.distribution import repartition_across_cores
from barsmith.operators.bars import clean_bars
from barsmith.operators.features import feature_table
from barsmith.operators.trades import with_prices
from barsmith.operators.tuning import parameter_grid
from barsmith.plans import publishing
from barsmith.plans.daily import DailyInputs, catch_up
from barsmith.plans.ingest import LineIngest
from barsmith.plans.results import Results
from barsmith.plans.stores import BarStore, FeatureStore
from barsmith.plans.training import ModelStore
from barsmith.queries.catalog import all_queries, get_query_description
from barsmith.session import get_session
from barsmith.sources.inputs import has_table, read_table
from barsmith.sources.tables import BUCKETS, AppendOnlyTable
from barsmith.streaming.alerts import AlertOutboxStream
from barsmith.streaming.bars import (
    BarStoreStream,
    ChangedClosesStream,
    DailyRunStream,
    RuleSignalsStream,
)
from barsmith.streaming.trades import PairTradesStream

STREAMS = {
    "bar_store": BarStoreStream,
    "daily_run": DailyRunStream,
    "changed_closes": ChangedClosesStream,
    "rule_signals": RuleSignalsStream,
    "pair_trades": PairTradesStream,
    "alert_outbox": AlertOutboxStream,
}


def _read_input_table(
    spark: SparkSession, options: argparse.Namespace, name: str
) -> DataFrame:
    return read_table(spark, options.inputs, name, options.format)


def _read_bar_deliveries(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return (
        BarStore(spark, options.output).read()
        if options.stored_bars
        else _read_input_table(spark, options, "bars")
    )


def _open_bar_store(spark: SparkSession, options: argparse.Namespace) -> BarStore:
    """Open the bar store, importing history from the ``bars`` input table if it exists."""
    store = BarStore(spark, options.output, options.buckets)
    if has_table(spark, options.inputs, "bars", options.format):
        store.import_history(_read_input_table(spark, options, "bars"))
    return store


def daily(spark: SparkSession, options: argparse.Namespace) -> None:
    """Forecast the watched tickers that changed; store signals, metrics, performance and alerts."""
    inputs = DailyInputs.read(
        spark, options.inputs, options.format, bars=_read_bar_deliveries(spark, options)
    )
    results = Results(spark, options.output)
    catch_up(
        options.since or options.as_of,
        options.as_of,
        inputs,
        results,
        force=options.force,
    ).show()


def ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load bar_lines into a typed table, and quarantine the bad lines."""
    loader = LineIngest(spark, options.output)
    lines_df = _read_input_table(spark, options, "bar_lines")
    if options.merge or options.fetched_at:
        loader.load_into(
            _open_bar_store(spark, options), lines_df, options.batch, options.fetched_at
        )
    else:
        loader.load(lines_df, options.batch)


def merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge bar_updates into the stored bars, which take in bars once, and refresh the stored features."""
    store = _open_bar_store(spark, options)
    store.merge(_read_input_table(spark, options, "bar_updates"))
    FeatureStore(spark, options.output).refresh(store)


def compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fold the merged batches of the stored bars into one snapshot."""
    BarStore(spark, options.output).table.compact()


def sync(spark: SparkSession, options: argparse.Namespace) -> None:
    """Carry additions, corrections and deletions in trade_log into the stored log, and refresh its reports."""
    results = Results(spark, options.output)
    publishing.sync_trade_log(results, _read_input_table(spark, options, "trade_log"))
    publishing.edit_report(results).show()


def publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Log and alert the waiting forecasts, and refresh the performance tables."""
    results = Results(spark, options.output)
    results.import_trade_log(_read_input_table(spark, options, "trade_log"))
    publishing.publish_forecasts(
        results, _read_input_table(spark, options, "forecasts")
    )


def report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append the profit and win ratios of trade_log to the performance tables."""
    results = Results(spark, options.output)
    publishing.report_performance(
        results,
        with_prices(_read_input_table(spark, options, "trade_log")),
        results.next_batch(),
    )


def train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fit and store a buy and a sell model per ticker."""
    ModelStore(spark, options.output).train(
        clean_bars(_read_bar_deliveries(spark, options))
    )


def forecast(spark: SparkSession, options: argparse.Namespace) -> None:
    """Forecast every ticker, and log which series got no model and why."""
    features_df = feature_table(
        repartition_across_cores(
            clean_bars(_read_bar_deliveries(spark, options)), "ticker"
        )
    )
    ModelStore(spark, options.output).forecast(features_df, options.batch).show()


def score(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score the bars that came after training with the stored models."""
    store = ModelStore(spark, options.output)
    bars_df = clean_bars(_read_bar_deliveries(spark, options))
    scores_df = (
        store.score_with_tuned(bars_df)
        if options.tuned
        else store.score_new_bars(bars_df)
    )
    scores_df.show()


def tune(spark: SparkSession, options: argparse.Namespace) -> None:
    """Answer tuning_requests, and store each refitted winner with its settings."""
    grid_df = (
        parameter_grid(spark)
        if options.built_in_grid
        else _read_input_table(spark, options, "param_grid")
    )
    requests_df = _read_input_table(spark, options, "tuning_requests")
    bars_df = clean_bars(_read_bar_deliveries(spark, options))
    store = ModelStore(spark, options.output)
    (store.tune_by_auc if options.roc_auc else store.tune)(
        requests_df, grid_df, bars_df
    ).show()


def stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in a folder."""
    if STREAMS[options.job] is DailyRunStream:
        inputs = DailyInputs.read(spark, options.inputs, options.format)
        job = DailyRunStream(spark, options.output, inputs, options.as_of)
    else:
        job = STREAMS[options.job](spark, options.output)
    job.watch(options.inbox, options.every, options.max_files).awaitTermination()


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query on Parquet inputs, and append its rows to queries/<name> in the output folder."""
    result_df = all_queries()[options.name](spark, options.inputs)
    AppendOnlyTable(
        spark, f"{options.output}/queries/{options.name}", dict(result_df.dtypes)
    ).append_next(result_df).show()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="barsmith", description="Market-signal analytics on Spark."
    )
    subparsers = parser.add_subparsers(title="commands", required=True)
    commands = {}
    for handler in (
        daily,
        ingest,
        merge,
        compact,
        sync,
        publish,
        report,
        train,
        forecast,
        score,
        tune,
        stream,
        query,
    ):
        command = commands[handler] = subparsers.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        formats = ("parquet",) if handler is query else ("parquet", "csv")
        command.add_argument(
            "--inputs",
            default=".",
            help="folder that holds the input tables as <name>.<format>",
        )
        command.add_argument(
            "--format", default="parquet", choices=formats, help="format of the inputs"
        )
        command.add_argument(
            "--output", required=True, help="folder for the stored tables"
        )
        command.set_defaults(run=handler)

    catalog = all_queries()
    commands[query].formatter_class = argparse.RawDescriptionHelpFormatter
    commands[query].epilog = "queries:\n" + "\n".join(
        f"  {name:<25}{get_query_description(job)}" for name, job in catalog.items()
    )

    add_argument = {
        handler: command.add_argument for handler, command in commands.items()
    }
    date_kwargs = {"type": datetime.date.fromisoformat, "metavar": "YYYY-MM-DD"}
    timestamp_kwargs = {
        "type": datetime.datetime.fromisoformat,
        "metavar": "YYYY-MM-DDTHH:MM",
    }
    for handler in (daily, train, forecast, score, tune):
        add_argument[handler](
            "--stored-bars",
            action="store_true",
            help="use the bars merged into the output folder",
        )
    for handler in (ingest, forecast):
        add_argument[handler](
            "--batch",
            required=True,
            type=int,
            help="number of this run; a retry uses the same",
        )
    for handler in (ingest, merge):
        add_argument[handler](
            "--buckets",
            type=int,
            default=BUCKETS,
            help="ticker buckets of the stored bars, if they are new",
        )
    add_argument[daily](
        "--as-of", required=True, help="the last day whose bars count", **date_kwargs
    )
    add_argument[daily](
        "--since", help="also make up for every day from this one on", **date_kwargs
    )
    add_argument[daily](
        "--force",
        action="store_true",
        help="also process tickers whose last close is unchanged",
    )
    add_argument[ingest](
        "--merge",
        action="store_true",
        help="also merge into the stored bars, timed by file name",
    )
    add_argument[ingest](
        "--fetched-at",
        help="like --merge, with all files downloaded at this UTC time",
        **timestamp_kwargs,
    )
    add_argument[score](
        "--tuned",
        action="store_true",
        help="use the winners that tune stored, not the trained models",
    )
    add_argument[tune](
        "--built-in-grid",
        action="store_true",
        help="use the 729 full settings, not param_grid",
    )
    add_argument[tune](
        "--roc-auc",
        action="store_true",
        help="maximise the area under the ROC curve, whatever is requested",
    )
    add_argument[stream]("job", choices=STREAMS)
    add_argument[stream](
        "--inbox", required=True, help="folder in which the files arrive"
    )
    add_argument[stream](
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    add_argument[stream](
        "--max-files", type=int, help="the most files to take per batch"
    )
    add_argument[stream](
        "--as-of", help="for daily_run; the current day by default", **date_kwargs
    )
    add_argument[query](
        "name", choices=catalog, metavar="NAME", help="one of the queries below"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("barsmith").setLevel(logging.INFO)
    options.run(get_session(), options)
