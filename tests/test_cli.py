"""Tests that each CLI command writes its tables to the output folder."""

from __future__ import annotations

import shutil

import pytest

from barsmith.cli import main
from tests.compare import assert_rows
from tests.made_up import make_bar_rows, day, random_walk


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("daily --since 2024-12-30 --as-of 2024-12-31", "model_metrics"),
        ("ingest --batch 1", "ingested_bars"),
        ("merge", "features/changes"),
        ("publish", "alerts"),
        ("report", "summary_pnl"),
        ("sync", "win_ratio"),
        ("forecast --batch 1", "fit_failures"),
        ("tune --roc-auc", "tuned_models"),
        ("query open_positions", "queries/open_positions"),
    ],
)
def test_batch_command_writes_output_table(
    spark, awkward_dir, tmp_path, command, table
):
    main([*command.split(), "--inputs", awkward_dir, "--output", str(tmp_path)])
    assert spark.read.parquet(str(tmp_path / table)).count() > 0


def test_trained_models_score_newly_merged_bars(spark, awkward_dir, tmp_path):
    for command in ("train", "merge", "score --stored-bars"):
        main([*command.split(), "--inputs", awkward_dir, "--output", str(tmp_path)])
    scores_df = spark.read.parquet(str(tmp_path / "new_bar_scores")).filter(
        "ticker = 'WALK'"
    )
    assert_rows(
        scores_df.select("side", "date"),
        [(side, day(n)) for side in ("Buy", "Sell") for n in range(370, 378)],
    )


def test_only_latest_best_model_per_search_scores_newly_merged_bars(
    spark, awkward_dir, tmp_path
):
    for command in ("tune", "tune", "merge", "score --tuned --stored-bars"):
        main([*command.split(), "--inputs", awkward_dir, "--output", str(tmp_path)])
    scores_df = spark.read.parquet(str(tmp_path / "tuned_scores")).select(
        "ticker", "side", "date"
    )
    assert_rows(
        scores_df,
        [("WALK", side, day(n)) for side in ("Buy", "Sell") for n in range(370, 378)],
    )


def test_query_help_describes_queries_and_excludes_helpers(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    descriptions = dict(
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.split("queries:\n")[1].splitlines()
    )
    assert descriptions["latest_bar"] == "Each ticker's last trading day and close."
    assert not {"updated_bar_store", "read_table", "_signals"} & descriptions.keys()


def test_csv_ingest_and_first_daily_run_end_to_end(spark, tmp_path):
    lines = [
        ",".join(map(str, bar)) for bar in make_bar_rows("A", random_walk(300, seed=1))
    ]
    corrected_line = f"A,{day(299)},1,3,1,2.5,10"
    rows = (
        f'{line_id},export.csv,"{line}"\n'
        for line_id, line in enumerate([*lines, corrected_line])
    )
    (tmp_path / "bar_lines.csv").write_text("line_id,file_name,line\n" + "".join(rows))
    (tmp_path / "watchlist.csv").write_text("ticker\nA\n")
    for command in (
        "ingest --batch 1 --fetched-at 2024-12-31T03:30",
        "daily --stored-bars --as-of 2024-12-31",
    ):
        main(
            [
                *command.split(),
                "--format",
                "csv",
                "--inputs",
                str(tmp_path),
                "--output",
                str(tmp_path / "out"),
            ]
        )
    forecasts_df = spark.read.parquet(str(tmp_path / "out/forecasts")).select(
        "side", "status", "last_close"
    )
    assert_rows(forecasts_df, [("Buy", "ok", 2.5), ("Sell", "ok", 2.5)])


def test_stream_command_processes_one_file_per_batch(spark, awkward_dir, tmp_path):
    (inbox := tmp_path / "inbox").mkdir()
    for name in ("bars", "bar_updates"):
        shutil.copy(f"{awkward_dir}/{name}.parquet", inbox)
    main(
        [
            "stream",
            "bar_store",
            "--inbox",
            str(inbox),
            "--max-files",
            "1",
            "--output",
            str(tmp_path),
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "bars/changes"))
        .select("batch")
        .distinct()
        .count()
        == 2
    )
