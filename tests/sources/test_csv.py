"""The malformed lines in this module are synthetic test data."""

import calendar
import gzip
from datetime import datetime
from decimal import Decimal

import pytest

from aforo.schema import CONSUMPTION_FEED, WEATHER_FEED
from aforo.sources import csv, jobs
from tests.support import write_data_dir, frame, settings, values

NOON = "2019-01-01T12:00"


def collect_parse_errors(
    spark, lines, schema=WEATHER_FEED, null_token="NA"
) -> dict[str, tuple]:
    rows = [
        ("f", line_no, text, null_token) for line_no, text in enumerate(lines, start=2)
    ]
    malformed_rows = csv.find_malformed_lines(
        frame(spark, "clima_csv", rows), schema
    ).collect()
    return {row.line_text: (row.reason, row.field_no) for row in malformed_rows}


def make_consumption_line(tier="ALTO", neighbourhood="Centro", borough="Norte") -> str:
    return f"2019-02-28,2019,1,1,2,3,4,5,6,7,NA,{tier},{neighbourhood},{borough},19.1,-99.2"


def test_parse_errors_report_reason_and_first_invalid_field(spark):
    expected = {
        "": ("field_count", None),
        f"{NOON},1,2": ("field_count", None),
        f"{NOON},1,2,3,": ("field_count", None),
        f'{NOON},"1,2",3': ("field_count", None),
        f'{NOON},1,2,"3': ("quoting", None),
        f'{NOON},1"1,2': ("quoting", None),
        f'{NOON},"1" ,2,3': ("quoting", None),
        "2019-01-01T24:00,x,2,3": ("bad_value", 1),
        "2019-01-01T12:00:60,1,2,3": ("bad_value", 1),
        "2019-01-01T12:00Z,1,2,3": ("bad_value", 1),
        "2019-1-01T12:00,1,2,3": ("bad_value", 1),
        "2019-01-01,1,2,3": ("bad_value", 1),
        f"{NOON},,2,3": ("bad_value", 2),
        f'{NOON},"NA",2,3': ("bad_value", 2),
        f'{NOON},"1""",2,3': ("bad_value", 2),
        f"{NOON}, 1,2,3": ("bad_value", 2),
        f"{NOON},1e3,2,3": ("bad_value", 2),
        f"{NOON},١,2,3": ("bad_value", 2),
        f"{NOON},{'9' * 18}.99999999995,2,3": ("bad_value", 2),
        f"{NOON},1,2.0,3": ("bad_value", 3),
        f"{NOON},1,2147483648,3": ("bad_value", 3),
        f"{NOON},1,2,3\r": ("bad_value", 4),
    }
    valid_lines = [
        "NA,NA,NA,NA",
        '"2019-01-01 23:59:59","-1.5","+2","3"',
        f"{NOON},{'9' * 18}.99999999994,-2147483648,{'0' * 40}1",
    ]
    assert collect_parse_errors(spark, [*expected, *valid_lines]) == expected


def test_accepts_only_valid_calendar_dates(spark):
    years = [0, 999, 1900, 2000, 2019, 2020, 2100, 9996]
    days = [
        (year, month, day) for year in years for month in range(14) for day in range(33)
    ]

    def is_valid_date(year: int, month: int, day: int) -> bool:
        return (
            year > 0
            and 1 <= month <= 12
            and 1 <= day <= calendar.monthrange(year, month)[1]
        )

    lines = {
        "{:04}-{:02}-{:02}T00:00,1,2,3".format(*day): is_valid_date(*day)
        for day in days
    }
    assert collect_parse_errors(spark, lines).keys() == {
        line for line, valid in lines.items() if not valid
    }


@pytest.mark.parametrize("null_token", ["NA", "", "?"])
def test_only_configured_null_token_parses_as_null(spark, null_token):
    lines = {token: f"{NOON},{token},2,3" for token in ["NA", "", "?", '""']}
    errors = collect_parse_errors(spark, lines.values(), null_token=null_token)
    assert set(lines.values()) - errors.keys() == {lines[null_token]}


def test_length_limits_count_characters_after_unquoting(spark):
    within_limit = [make_consumption_line("😀" * 50, "ñ" * 255, '"' + '""' * 255 + '"')]
    too_long = [
        make_consumption_line(tier="x" * 51),
        make_consumption_line(borough=f'"{"x," * 50_000}"'),
    ]
    errors = collect_parse_errors(spark, within_limit + too_long, CONSUMPTION_FEED)
    assert errors == dict(zip(too_long, [("too_long", 12), ("too_long", 14)]))


def test_load_preserves_text_and_rejects_files_with_any_malformed_line(spark, tmp_path):
    lines = [
        ("good", 1, '\ufeffa header with a stray "'),
        ("good", 2, make_consumption_line('"NA"', "", "NA")),
        ("good", 3, make_consumption_line(" a ", '"Peñón, ""alto"""', '""')),
        ("bad", 2, make_consumption_line()),
        ("bad", 3, "cut off"),
    ]
    data_dir = write_data_dir(tmp_path / "in", consumo_csv=lines)
    output_dir = str(tmp_path / "out")
    staged_df = jobs.csv_load_consumption(spark, data_dir, output_dir)
    assert values(staged_df, "file_name", "indice_des", "colonia", "alcaldia") == [
        ("good", " a ", 'Peñón, "alto"', ""),
        ("good", "NA", "", None),
    ]
    assert values(spark.read.parquet(f"{output_dir}/rejected_consumo.parquet")) == [
        ("bad", 1, 3)
    ]


def test_load_handles_line_endings_compression_and_invalid_encoding(spark, tmp_path):
    input_dir = tmp_path / "clima_csv"
    input_dir.mkdir()
    # 02:30 falls in a DST gap in the session time zone; the timestamp must not shift.
    (input_dir / "año 1+1.csv").write_bytes(
        b"\xef\xbb\xbfh\r\n2019-04-07T02:30,0.00000000005,,\r\n"
    )
    (input_dir / "packed.csv.gz").write_bytes(gzip.compress(b"h\n,-0.00000000005,7,"))
    (input_dir / "header only.csv").write_bytes(b"h\n")
    (input_dir / "latin.csv").write_bytes(b"h\n,1,1,1\n,1\xb0,1,1\n")
    assert values(jobs.csv_load_weather(spark, str(tmp_path), null_token="")) == [
        ("año 1+1.csv", datetime(2019, 4, 7, 2, 30), Decimal("1e-10"), None, None),
        ("packed.csv.gz", None, Decimal("-1e-10"), 7, None),
    ]


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    lines = [str(line_no) * (line_no % 4) for line_no in range(1, 600)]
    (tmp_path / "in").mkdir()
    for name in ("a.csv", "b.csv"):
        (tmp_path / "in" / name).write_text("\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        lines_df = csv.read_lines(
            spark, str(tmp_path / "in"), WEATHER_FEED, str(tmp_path / "work")
        )
    assert values(lines_df, "file_name", "line_no", "line_text") == [
        (name, *line)
        for name in ("a.csv", "b.csv")
        for line in enumerate(lines, start=1)
    ]


def test_valid_files_are_read_without_intermediate_copy(spark, tmp_path):
    lines = [f"{NOON},{number},2,3" for number in range(100, 400)]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("\n".join(["header", *lines]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines_df = csv.read_lines(
            spark, str(tmp_path / "in"), WEATHER_FEED, str(tmp_path / "work")
        )
        assert values(lines_df, "line_text") == list(zip(lines))
    assert not (tmp_path / "work").exists()


def test_load_handles_irregular_headers_and_rejects_hidden_files(spark, tmp_path):
    line = f"{NOON},1,2,3\n"
    files = {
        "_c.csv": f"h\n{line}",
        "twice.csv": f"h\n{line}h\n",
        "data first.csv": line * 2,
    }
    (tmp_path / "clima_csv").mkdir()
    for name, text in files.items():
        (tmp_path / "clima_csv" / name).write_text(text)
    staged_df = jobs.csv_load_weather(spark, str(tmp_path), str(tmp_path / "out"))
    assert values(staged_df, "file_name") == [("data first.csv",)]
    rejected_df = spark.read.parquet(f"{tmp_path}/out/rejected_clima.parquet")
    assert values(rejected_df) == [("_c.csv", 1, 0), ("twice.csv", 1, 3)]
