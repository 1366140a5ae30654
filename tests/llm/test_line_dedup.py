"""Test the suffix array and line deduplication against brute-force reference implementations."""

from __future__ import annotations

import random
from os.path import commonprefix

from barsmith.llm.line_dedup import dedup_lines, drop_repeated_lines
from barsmith.llm.suffix_array import common_prefixes, sort_suffixes
from tests.compare import assert_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    get_physical_plan,
    random_text,
    table,
    words_of,
)


def reference_line_dedup(texts, min_chars):
    seen, cleaned = set(), []
    for text in texts:
        lines, removed = text.split("\n"), set()
        non_blank = [i for i, line in enumerate(lines) if words_of(line)]
        for start in range(len(non_blank)):
            for end in range(start + 1, len(non_blank) + 1):
                run = tuple(lines[i] for i in non_blank[start:end])
                if run in seen and len("".join(run)) >= min_chars:
                    removed.update(range(start, end))
                seen.add(run)
        run_starts, run_ends = (
            sorted(pos for pos in removed if pos + step not in removed)
            for step in (-1, 1)
        )
        runs = [
            (non_blank[first], non_blank[last] - non_blank[first] + 1)
            for first, last in zip(run_starts, run_ends)
        ]
        for first, count in reversed(runs):
            del lines[first : first + count]
        cleaned.append(("\n".join(lines), runs))
    return cleaned


def test_suffix_ranks_and_common_prefixes_match_naive_sort(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices("aab", k=rng.randint(1, 14))) for _ in range(30)] + [
        "a" * 13,
        "ab" * 6,
    ] * 2
    letters = sorted("".join(words))
    starts = [(n, pos) for n, word in enumerate(words) for pos in range(len(word))]
    rows = [
        (
            n,
            pos,
            letters.index(words[n][pos]),
            letters.count(words[n][pos]),
            len(words[n]) - pos,
        )
        for n, pos in starts
    ]
    suffixes_df = sort_suffixes(
        table(
            spark,
            "sequence int, position int, symbol bigint, copies bigint, length int",
            rows,
        )
    )

    suffix_array = sorted(words[n][pos:] for n, pos in starts)
    expected = [(n, pos, suffix_array.index(words[n][pos:])) for n, pos in starts]
    assert_rows(suffixes_df.select("sequence", "position", "rank"), expected)
    ranks = set(map(suffix_array.index, suffix_array))
    assert_rows(
        common_prefixes(suffixes_df),
        [
            (rank, len(commonprefix(suffix_array[rank - 1 : rank + 1])))
            for rank in ranks
        ],
    )


def test_removes_only_duplicate_runs_meeting_min_chars(spark):
    rng = random.Random(2)
    lines = [
        "}",
        "}",
        "ok",
        "Home",
        "About us",
        "a line that is long enough",
        "",
        " ",
        "naïve",
    ]
    texts = [
        "\n".join(
            rng.choice([*lines, random_text(rng, 3)]) for _ in range(rng.randint(1, 12))
        )
        for _ in range(120)
    ]
    texts += [*texts[:10], "\n".join(["ok"] * 12), texts[3] + "\n" + texts[4]]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    result_df = dedup_lines(documents(spark, rows), min_chars=12)
    assert [
        (row.text, row.removed_runs) for row in sorted(result_df.collect())
    ] == reference_line_dedup(texts, 12)
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Arrow" not in get_physical_plan(result_df)


def test_keeps_short_footer_only_in_first_document(spark):
    # The pages and footer are synthetic test data.
    footer = "All rights reserved."
    bodies = [f"page {number}" for number in range(60)]
    result_df = dedup_lines(
        documents(spark, enumerate(f"{body}\n{footer}" for body in bodies))
    )
    expected = [
        (f"{bodies[0]}\n{footer}", []),
        *((body, [(1, 1)]) for body in bodies[1:]),
    ]
    assert [
        (row.text, row.removed_runs) for row in sorted(result_df.collect())
    ] == expected


def test_removes_duplicates_except_short_punctuation_only_runs(spark):
    separator = "-" * 20
    first_text = f"{{\nx\n}}\nはい\n7\n{separator}\n{separator}"
    cases = [
        (first_text, first_text),
        ("{\nnew\n}", "{\nnew\n}"),
        ("one\n{\nx\n}", "one"),
        ("はい\ntwo\n7\ntwo", "two"),
        (f"three\n{separator}", f"three\n{separator}"),
        (f"four\n{separator}\n{separator}", "four"),
    ]
    result_df = drop_repeated_lines(
        documents(spark, enumerate(text for text, _ in cases))
    )
    assert_rows(
        result_df.select("doc_id", "text"),
        list(enumerate(expected for _, expected in cases)),
    )


def test_preserves_columns_of_edge_case_rows_and_drops_emptied_documents(spark):
    rng = random.Random(3)
    shared = random_text(rng, 60)
    long_line = random_text(rng, 30_000)
    many_lines = "\n".join(f"line {number}" for number in range(20_000))
    cases = [
        ((None, shared), shared),
        ((1, None), None),
        ((2, ""), ""),
        ((3, " \n"), " \n"),
        ((4, f"{long_line}\n{shared}"), long_line),
        ((4, f"{long_line}\n{shared}"), long_line),
        ((4, f"{shared}\nsame id"), "same id"),
        ((6, f"{many_lines}\n{long_line}"), many_lines),
    ]
    result_df = drop_repeated_lines(
        documents(spark, [(5, f"{shared}\n"), *(row for row, _ in cases)])
    )
    assert_rows(
        result_df,
        [
            (row[0], text, None, *["own"] * len(CONFLICTING_COLUMNS))
            for row, text in cases
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
