"""Character-by-character reference parser for the CSV dialect, used to verify the Spark expressions."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field

import pyarrow.parquet as pq

from walletlake.functions.csv_text import NULL_TOKENS


@dataclass
class ParsedCsv:
    failure: str | None = None
    header: list[str] = field(default_factory=list)
    records: list[list[str]] = field(default_factory=list)

    def rows(self, columns) -> list[dict]:
        def get_value(record: list[str], name: str) -> str | None:
            text = next(
                (
                    text
                    for header_name, text in zip(self.header, record)
                    if header_name == name
                ),
                "",
            )
            return None if text in NULL_TOKENS else text

        return [
            {name: get_value(record, name) for name in columns}
            for record in self.records
        ]


def _parse_records(text: str) -> list[list[str]] | None:
    """Return the parsed records, or None if a quoted field is unterminated."""
    records = []
    record = []
    current_field = ""
    state = "line start"
    for i, character in enumerate(text + "\n"):
        if state == "quoted":
            if character == '"':
                state = "after quote"
            else:
                current_field += character
        elif character == '"' and state != "plain":
            current_field += '"' if state == "after quote" else ""
            state = "quoted"
        elif character == ",":
            record = [*record, current_field]
            current_field = ""
            state = "field start"
        elif character == "\n":
            if state != "line start":
                records.append([*record, current_field])
            record = []
            current_field = ""
            state = "line start"
        elif text[i : i + 2] != "\r\n":
            current_field = current_field + character
            state = "plain"
    return None if state == "quoted" else records


def read(content: bytes | None) -> ParsedCsv:
    if content is None:
        return ParsedCsv("MISSING")
    try:
        records = _parse_records(content.decode("utf-8-sig"))
    except UnicodeDecodeError:
        return ParsedCsv("MALFORMED")
    if records is None or any(len(record) > len(records[0]) for record in records):
        return ParsedCsv("MALFORMED")
    if len(records) < 2:
        return ParsedCsv("NO_ROWS" if records else "EMPTY")
    return ParsedCsv(None, records[0], records[1:])


def read_landing_files(folder: str) -> list[tuple[dict, ParsedCsv]]:
    """Return each row of the folder's landing_files table with its parsed CSV content."""
    files = pq.read_table(f"{folder}/landing_files.parquet").to_pylist()
    return [(file, read(file["content"])) for file in files]


def tally(rows) -> Counter:
    """Count row dictionaries by their values for order-independent comparison."""
    return Counter(tuple(row.values()) for row in rows)
