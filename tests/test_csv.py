"""Check both CSV readers against the reference parser. The malformed files are synthetic test data."""

import random

import pytest
from pyspark.sql.functions import col

from tests import plain_csv
from tests.builders import frame, landing_file
from tests.compare import records, values
from walletlake.runtime import changed_settings, materialize, create_small_dataframe
from walletlake.sources.csv_files import parse_columns, split_records
from walletlake.sources.csv_folders import scan_records

FAILURE_CASES = {
    None: "MISSING",
    b"": "EMPTY",
    b"\xef\xbb\xbf\r\n\n": "EMPTY",
    b"a,b": "NO_ROWS",
    b"\na,b\r\n\r\n": "NO_ROWS",
    b"a,b\n1,\xe9\r\n": "MALFORMED",
    b'a,b\n1,"open\n2,3\n': "MALFORMED",
    b'"a,b': "MALFORMED",
    b"a,b\n1,2\n1,2,\n": "MALFORMED",
}
VALID_CASES = {
    b"a,b\n1000.50, x \n": [("1000.50", " x ")],
    b'\xef\xbb\xbf"a",b\r\n\r\n\xc3\xa9,2': [("é", "2")],
    b'a,b\n"1,\r\n\n""2""",3\n': [('1,\r\n\n"2"', "3")],
    b'a,b\n5" disk,back\\\n': [('5" disk', "back\\")],
    b"b,a,b\n1,2,3\n4\n": [("2", "1"), (None, "4")],
    b'a,c\nNULL,1\n"N/A",1\n"",1\nNull,1\n': [(None, None)] * 3 + [("Null", None)],
    b'a,b\n"' + b'x""\n' * 2000 + b'",1\n': [('x"\n' * 2000, "1")],
}


def generate_random_csvs(count: int) -> list[bytes]:
    fragments = [
        '"',
        '""',
        '"',
        ",",
        ",",
        "\n",
        "\n",
        "\r\n",
        "\r",
        "x",
        "NA",
        " ",
        "é",
        ',"',
        '"\n',
    ]
    rng = random.Random(3)
    return [
        ("a,b,c,d\n" + "".join(rng.choices(fragments, k=24))).encode()
        for _ in range(count)
    ]


def assert_matches_reference_parser(records_df, contents: list) -> None:
    records_df = materialize(records_df)
    parsed_files = list(enumerate(map(plain_csv.read, contents)))
    outcomes = values(
        records_df.filter("record is null"), "file_id", "failure", "rows_read"
    )
    assert outcomes == [
        (file_id, parsed.failure, len(parsed.records))
        for file_id, parsed in parsed_files
    ]
    actual_df = parse_columns(records_df, tuple("abcd"), col("file_id")).drop(
        "_extra_fields"
    )
    expected = [
        {**row, "file_id": file_id}
        for file_id, parsed in parsed_files
        for row in parsed.rows("abcd")
    ]
    assert plain_csv.tally(records(actual_df)) == plain_csv.tally(expected)


@pytest.mark.parametrize(
    "content", [*FAILURE_CASES, *VALID_CASES], ids=lambda content: repr(content)[:40]
)
def test_reference_parser_handles_known_cases(content):
    parsed = plain_csv.read(content)
    assert parsed.failure == FAILURE_CASES.get(content)
    assert [tuple(row.values()) for row in parsed.rows("ab")] == VALID_CASES.get(
        content, []
    )


def test_parses_files_stored_in_table(spark):
    contents = [*FAILURE_CASES, *VALID_CASES, *generate_random_csvs(2000)]
    files_df = frame(
        spark, "landing_files", [landing_file(*entry) for entry in enumerate(contents)]
    )
    assert_matches_reference_parser(split_records(files_df), contents)


def test_parses_files_on_disk_with_arbitrary_split_boundaries(spark, tmp_path):
    valid_csvs = [
        content
        for content in generate_random_csvs(2000)
        if not plain_csv.read(content + b"\n").failure
    ]
    contents = [
        *FAILURE_CASES,
        *VALID_CASES,
        *generate_random_csvs(8),
        b"\n".join(valid_csvs) + b"\n",
    ]
    files = []
    for file_id, content in enumerate(contents):
        path = tmp_path / f"{file_id}.csv"
        if content is not None:
            path.write_bytes(content)
        files.append(
            (file_id, "letters", path.name, str(path) if path.exists() else None)
        )
    files_df = create_small_dataframe(
        spark, files, "file_id bigint, dataset string, file_name string, path string"
    )
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert_matches_reference_parser(scan_records(files_df), contents)
