"""Test CSV ingestion and submission output. The malformed lines are synthetic."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from clickspark.jobs.loading import load_labelled_files
from clickspark.sources.csv_records import (
    LABELLED_FIELDS,
    LoadedClicks,
    lines_of_files,
    parse_lines,
)
from clickspark.sources.literals import literal_table
from clickspark.sources.logs import read_input
from clickspark.sources.scratch import materialize
from clickspark.sources.tables import Workspace
from tests.helpers import plan_operators, collect_rows, run_reference_sql

HEADER = "ip,app,device,os,channel,click_time,note,is_attributed"
TIME = "2017-11-07 23:59:59"
LONG_NOTE = 'a,""b"" ' * 10_000

EXPECTED_OUTCOMES = {
    f"4294967295,65535,65535,65535,65535,{TIME},7,1": "accepted",
    f" {'0' * 30}1 ,1,1,1,1, {TIME} ,,00": "accepted",
    f'"1"," 1 ", "1" ,1,1,"{TIME}","x,""y""",0': "accepted",
    f'1,1,1,1,1,{TIME},"{LONG_NOTE}",0': "accepted",
    "1,1,1,1,1,2017-03-12 02:30:00,ü\\,0": "accepted",
    f"4294967296,1,1,1,1,{TIME},,0": "bad_value",
    f"{'9' * 30},1,1,1,1,{TIME},,0": "bad_value",
    f"1,65536,1,1,1,{TIME},,0": "bad_value",
    f"1,1,1,1,1,{TIME},,2": "bad_value",
    f"1,1,1,1,1,{TIME},,": "bad_value",
    f"+1,1,1,1,1,{TIME},,0": "bad_value",
    f"1,1.0,1,1,1,{TIME},,0": "bad_value",
    f"1,1,１,1,1,{TIME},,0": "bad_value",
    f"1,1,1,1,1,{TIME},,0\r": "bad_value",
    "1,1,1,1,1,2017-02-29 00:00:00,,0": "bad_value",
    "1,1,1,1,1,2017-11-07 24:00:00,,0": "bad_value",
    "1,1,1,1,1,2017-11-07 23:59:60,,0": "bad_value",
    "1,1,1,1,1,2017-11-7 10:00:00,,0": "bad_value",
    f"1,1,1,1,1,{TIME}.5,,0": "bad_value",
    HEADER: "bad_value",
    f"1,1,1,1,1,{TIME},0": "malformed",
    f"1,1,1,1,1,{TIME},,0,": "malformed",
    f'1,1,1,1,1,{TIME},"{LONG_NOTE},0': "malformed",
    f'1,1,1,1,1,{TIME},"a"b,0': "malformed",
    "   ": "blank",
    None: "blank",
}


def make_lines_df(spark, *files):
    texts = [(file_id, text) for file_id, file in enumerate(files) for text in file]
    rows = [(line_id, *line) for line_id, line in enumerate(texts)]
    return literal_table(
        spark, rows[::-1], "line_id bigint, file_id bigint, line_text string"
    )


def test_assigns_expected_outcome_to_each_line(spark):
    parsed = parse_lines(
        make_lines_df(spark, ["", HEADER, *EXPECTED_OUTCOMES]), LABELLED_FIELDS
    )
    outcomes = [
        outcome for (outcome,) in collect_rows(parsed, "outcome", order=["line_id"])
    ]
    assert outcomes == ["blank", "header", *EXPECTED_OUTCOMES.values()]


def test_load_uses_per_file_headers_and_overwrites_previous_load(spark, tmp_path):
    loaded = LoadedClicks.labelled(Workspace(spark, tmp_path))
    loaded.load(make_lines_df(spark, [HEADER, f"9,9,9,9,9,{TIME},,0", "9"]))

    loaded.load(
        make_lines_df(
            spark,
            [HEADER, f"1,2,3,4,5,{TIME},7,1"],
            [
                'is_attributed,"click_time",channel,os,device,app,ip,ip',
                f"1,{TIME},5,4,3,2,1,x",
            ],
            [HEADER.replace("os", "OS"), "cut short"],
        )
    )

    click = (1, 2, 3, 4, 5, dt.datetime.fromisoformat(TIME), 1)
    assert collect_rows(loaded.clicks()) == [(1, *click), (3, *click)]
    assert collect_rows(loaded.quarantine()) == [(5, 2, "missing_column", "cut short")]


def test_preserves_line_order_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 3000)
    configure("spark.sql.files.openCostInBytes", 1)
    files = {
        name: [f"{name}{n}" for n in range(size)]
        for name, size in [("a", 2000), ("b", 30)]
    }
    for name, texts in files.items():
        (tmp_path / f"{name}.csv").write_text("\r\n".join(texts))

    with lines_of_files(spark, str(tmp_path)) as lines_df:
        lines = collect_rows(lines_df)

    assert [text for _, _, text in lines] == files["a"] + files["b"]
    assert len({line_id for line_id, _, _ in lines}) == 2030
    assert len({(file_id, text[0]) for _, file_id, text in lines}) == 2
    assert lines[0][1] != lines[-1][1]


def test_loading_files_matches_loading_lines_table(spark, odd_dir, tmp_path):
    lines = read_input(spark, odd_dir, "labelled_csv").orderBy("line_id").collect()
    for line in lines:
        with open(tmp_path / f"{9 - line.file_id}.csv", "a", encoding="utf-8") as file:
            print(line.line_text or "", file=file)

    clicks = (
        run_reference_sql(odd_dir, "load_labelled_csv")
        .sort_by("line_id")
        .drop_columns("line_id")
    )
    expected = [
        (row_id, *click.values()) for row_id, click in enumerate(clicks.to_pylist())
    ]
    assert (
        len(expected) > 1000
        and collect_rows(load_labelled_files(spark, str(tmp_path))) == expected
    )


def test_parses_iso_timestamps_only_when_enabled(spark):
    valid = [
        "2017-11-07T10:00:00",
        "2017-11-07 10:00:00.5",
        "2017-11-07T10:00:00.123456",
    ]
    invalid = [
        "2017-11-07T10:00:00Z",
        "2017-11-07 10:00:00.",
        "2017-11-07 10:00:00.1234567",
    ]
    lines = make_lines_df(
        spark, [HEADER, *(f"1,1,1,1,1,{time},,0" for time in valid + invalid)]
    )
    for iso_times, expected in [(True, valid), (False, [])]:
        accepted = parse_lines(lines, LABELLED_FIELDS, iso_times).filter(
            "outcome = 'accepted'"
        )
        actual = collect_rows(accepted, "click_time", order=["line_id"])
        assert actual == [(dt.datetime.fromisoformat(time),) for time in expected]


def test_header_detection_sorts_only_first_lines(spark):
    record, stored_dfs = f"1,2,3,4,5,{TIME},,0", []
    rows = [
        (1, 1, " "),
        (2, 1, HEADER),
        (3, 1, record),
        (5, None, record),
        (4, None, HEADER),
    ]
    lines = literal_table(
        spark, rows, "line_id bigint, file_id bigint, line_text string"
    )

    def capture_and_materialize(df):
        stored_dfs.append(df)
        return materialize(df)

    parsed = parse_lines(
        materialize(lines), LABELLED_FIELDS, store=capture_and_materialize
    )

    operators = [line.partition(" ")[0] for line in plan_operators(stored_dfs[-1])]
    assert "Sort" not in operators[operators.index("BroadcastHashJoin") :]
    outcomes = ["blank", "header", "accepted", "header", "accepted"]
    assert collect_rows(parsed, "line_id", "outcome") == list(enumerate(outcomes, 1))
