"""Tests for CSV reading and writing, using synthetic edge-case text."""

import csv
import io
import random

import pytest

from marketloom.errors import SchemaMismatchError
from marketloom.schema import PRODUCTS
from marketloom.session import configured
from marketloom.sources.csv_files import read_csv, write_csv
from marketloom.sources.order_files import conform_columns
from tests.comparison import to_sorted_rows
from tests.frames import create_df
from tests.odd_data import EDGE_CASE_TEXT, write_csv_file


def edge_case_records() -> list[tuple]:
    rng = random.Random(1)
    noise = [
        "".join(rng.choices('a ,"\\\n\r\t#é\0\x85\u2028\ufeff', k=rng.randint(1, 6)))
        for _ in range(300)
    ]
    values = [*EDGE_CASE_TEXT, *noise, "y" * 40_000, None]
    return [
        *((value, rng.choice(values), value) for value in values),
        ("a", "b", "c"),
        (None, None, None),
    ]


def with_record_numbers(records: list[tuple]) -> list[tuple]:
    return [(number, *record) for number, record in enumerate(records, start=1)]


@pytest.fixture(params=["128m", "500", "97"])
def read(spark, request):
    """Provide a CSV reader parametrized over several input split sizes."""
    settings = {
        "spark.sql.files.maxPartitionBytes": request.param,
        "spark.sql.files.maxPartitionNum": "7",
    }
    with configured(spark, settings):
        yield lambda path, **options: read_csv(spark, str(path), **options)


@pytest.mark.parametrize("line_ending", ["\n", "\r\n"])
def test_reading_external_csv_preserves_values_and_order(read, tmp_path, line_ending):
    records = edge_case_records()
    for part in range(4):
        write_csv_file(
            tmp_path / f"part{part}.csv",
            ["a", "b", "c"],
            records[100 * part :][:100],
            line_ending,
        )
    (tmp_path / "part4.csv").write_bytes(
        f"a,b,c{line_ending * 2}no,final,ending".encode()
    )
    assert to_sorted_rows(read(tmp_path)) == with_record_numbers(
        [*records, ("no", "final", "ending")]
    )


def test_csv_round_trip_preserves_records(spark, read, tmp_path):
    records = edge_case_records()
    write_csv(
        create_df(spark, "a string, b string, c string", records), str(tmp_path / "out")
    )
    assert to_sorted_rows(read(tmp_path / "out")) == with_record_numbers(records)


def test_parses_quoted_and_unquoted_null_tokens_and_preserves_leading_zeros(
    read, tmp_path
):
    (tmp_path / "f.csv").write_text(
        'zip,city\n01037,NA\n"","N/A"\n NA,"\n"', encoding="utf-8-sig"
    )
    df = read(tmp_path)
    assert df.columns == ["line_no", "zip", "city"]
    assert to_sorted_rows(df) == [(1, "01037", None), (2, None, None), (3, " NA", "\n")]


def test_preserves_order_without_multiline_fields(read, tmp_path):
    records = [(str(number), 'say "hi", twice') for number in range(500)]
    write_csv_file(tmp_path / "f.csv", ["n", "text"], records)
    assert to_sorted_rows(read(tmp_path)) == with_record_numbers(records)


def test_malformed_records_match_python_csv_parser(spark, read, tmp_path):
    rng, noncharacter = random.Random(2), chr(0xFFFF)
    noise = "".join(
        rng.choices(["x", ",", '"', '""', "\n", noncharacter, "\\"], k=3_000)
    )
    body = f'r{noncharacter}s,a 5" screen,"closed" early\nshort\n1,2,3,\n{noise}x"\nlast,one'
    (tmp_path / "f.csv").write_text(f"a,b,c\n{body}", encoding="utf-8")
    records = [record for record in csv.reader(io.StringIO(body)) if record]
    expected = [
        (*(field or None for field in [*record, "", ""][:3]), len(record) > 3)
        for record in records
    ]
    assert to_sorted_rows(
        read(tmp_path / "f.csv", quarantine=str(tmp_path / "aside"))
    ) == with_record_numbers(expected)
    quarantined = to_sorted_rows(spark.read.parquet(str(tmp_path / "aside")))
    assert quarantined[0] == (3, "1,2,3,")
    assert [next(csv.reader(io.StringIO(text))) for _, text in quarantined] == [
        row for row in records if len(row) > 3
    ]


@pytest.mark.parametrize(
    ("second_file", "problem"),
    [
        ("b,a\n1,2\n", "header does not conform"),
        ("a,b\n1,2,3\n", "too many fields"),
        ('a,b\n1,"2\n', "never closed"),
    ],
)
def test_read_fails_on_misaligned_fields(read, tmp_path, second_file, problem):
    (tmp_path / "1.csv").write_text('a,b\n1,"two\nlines of text"\n')
    (tmp_path / "2.csv").write_text(second_file)
    with pytest.raises(Exception, match=problem):
        read(tmp_path).collect()


def test_columns_match_by_name_and_missing_optional_columns_are_null(spark):
    raw_df = create_df(
        spark,
        "product_name_lenght string, line_no long, product_id string",
        [("7", 1, "p")],
    )
    conformed_df = conform_columns(raw_df, PRODUCTS)
    assert conformed_df.columns == ["line_no", *PRODUCTS.columns]
    assert to_sorted_rows(conformed_df) == [(1, "p", None, "7", *[None] * 6)]


@pytest.mark.parametrize(
    ("headers", "problem"),
    [
        (["product_id", "colour"], "unknown"),
        (["product_weight_g"], "missing"),
        (["product_id", "product_name_lenght", "product_name_length"], "repeated"),
    ],
)
def test_invalid_headers_raise_schema_mismatch(spark, headers, problem):
    with pytest.raises(SchemaMismatchError, match=problem):
        conform_columns(
            create_df(
                spark, ", ".join(f"{name} string" for name in ["line_no", *headers]), []
            ),
            PRODUCTS,
        )
