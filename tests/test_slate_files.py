"""Tests comparing the parser for user-supplied slates with Python's CSV reader. The malformed files are synthetic."""

import csv
import io
import re
from datetime import datetime

import pytest

from panelcast.functions.names import SLATE_COLUMNS
from panelcast.functions.reshape import create_small_dataframe
from panelcast.plans import ingest
from panelcast.sources.slate_files import (
    parse_valid_records,
    read_slate_files,
    find_rejected_files,
)
from tests.support import run_sql

HEADER = ",".join(SLATE_COLUMNS)
DAY = datetime(2023, 12, 24)

ACCEPTED = {
    "plain": (f"{HEADER}\np,n,g,2023-12-24,t,o\n", [("p", "n", "g", DAY, "t", "o")]),
    "no final line end": (f"{HEADER}\np,n,g,,t,", [("p", "n", "g", None, "t", None)]),
    "header only": (HEADER, []),
    "crlf and blank lines": (
        f"\r\n{HEADER}\r\n\r\n\np,n,g,,t,o\r\n\r\n",
        [("p", "n", "g", None, "t", "o")],
    ),
    "other order": (
        'x,opp,team,game_date,game_id,player_name,"player_id",x\n1,o,t,,g,n,p,2',
        [("p", "n", "g", None, "t", "o")],
    ),
    "quoting": (
        f'{HEADER}\n"a,b","c\r\n\nd","e""f""","2023-12-24","",""""',
        [("a,b", "c\r\n\nd", 'e"f"', DAY, None, '"')],
    ),
    "inner quotes": (
        f'{HEADER}\n6\'2",Al "Ace, "g ,,a\rb,\\\n',
        [("6'2\"", 'Al "Ace', ' "g ', None, "a\rb", "\\")],
    ),
    "repeats": (f"{HEADER}\n,,,,,\n,,,,,\n", [(None,) * 6] * 2),
    "long field": (
        f'{HEADER}\np,"' + 'é""\n' * 50_000 + '",g,,t,o',
        [("p", 'é"\n' * 50_000, "g", None, "t", "o")],
    ),
}

REJECTED = {
    "": "missing or repeated column",
    HEADER.upper(): "missing or repeated column",
    f"{HEADER},team": "missing or repeated column",
    f'{HEADER}\np,"n,g,,t,o\n': "unclosed quote",
    f'{HEADER}\np,n,g,,t,"o""': "unclosed quote",
    f"{HEADER}\np,n,g,,t,o,\n": "wrong number of fields",
    f"{HEADER}\np,n,g,,t,o\n \n": "wrong number of fields",
    f'{HEADER}\n""\n': "wrong number of fields",
    f"{HEADER}\np,n,g,2023-11-31,t,o": "invalid game_date",
    f"{HEADER}\np,n,g,2023-1-05,t,o": "invalid game_date",
    f"{HEADER}\np,n,g, 2023-11-05,t,o": "invalid game_date",
    f'{HEADER}\np,n,g,"2023-11-05\n",t,o': "invalid game_date",
}


@pytest.fixture(scope="module")
def handed_in(spark):
    rows = [(name, text) for name, (text, _) in ACCEPTED.items()] + [
        (text, text) for text in REJECTED
    ]
    return create_small_dataframe(spark, rows, "file_name STRING, csv_text STRING")


def test_parses_all_records_from_valid_files(handed_in):
    expected = [
        (name, *record) for name, (_, records) in ACCEPTED.items() for record in records
    ]
    assert list(map(tuple, parse_valid_records(handed_in).collect())) == expected


def test_reports_invalid_files_with_rejection_reason(handed_in):
    assert dict(find_rejected_files(handed_in).collect()) == REJECTED


def test_reads_slate_files_from_directory(spark, tmp_path):
    (tmp_path / "week16.csv").write_text(ACCEPTED["plain"][0])
    records = parse_valid_records(read_slate_files(spark, str(tmp_path)))
    assert records.collect() == [("week16.csv", *ACCEPTED["plain"][1][0])]


def parse_in_python(text: str) -> list[tuple]:
    header, *records = filter(
        None, csv.reader(io.StringIO(text, newline=""), strict=True)
    )
    if any(header.count(name) != 1 for name in SLATE_COLUMNS):
        raise ValueError("bad header")
    rows = [dict(zip(header, record, strict=True)) for record in records]
    for row in rows:
        if not re.fullmatch(r"(\d{4}-\d\d-\d\d)?", row["game_date"]):
            raise ValueError("bad date")
        row["game_date"] = row["game_date"] and datetime.fromisoformat(row["game_date"])
    return [tuple(row[name] or None for name in SLATE_COLUMNS) for row in rows]


def test_ingest_jobs_match_python_csv_reader(spark, medium_dir):
    records, rejected_files = [], set()
    for file in run_sql(medium_dir, "FROM slate_files").to_pylist():
        try:
            records += [
                (file["file_name"], *record)
                for record in parse_in_python(file["csv_text"])
            ]
        except (ValueError, csv.Error):
            rejected_files.add(file["file_name"])
    assert records and rejected_files
    assert sorted(
        map(tuple, ingest.read_slate_csv(spark, medium_dir).collect()), key=repr
    ) == sorted(records, key=repr)
    assert {
        row.file_name
        for row in ingest.rejected_slate_files(spark, medium_dir).collect()
    } == rejected_files
