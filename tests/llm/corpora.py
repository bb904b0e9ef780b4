"""Small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from walletlake.runtime import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = {
    "north": ["ka", "ri", "tun", "sko", "vel", "myr"],
    "south": ["ba", "lé", "ñu", "zo", "qui", "ção"],
    "east": ["да", "ви", "жо", "кл", "мы", "щу"],
}
# Names that collide with the operators' intermediate or output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "id",
    "digest",
    "data",
    "row",
    "count",
    "spans",
    "cut",
    "Score",
    "n_words",
    "size",
    "a.b",
)


def words(seed: int, count: int, lang: str = "north") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def prose(seed: int, count: int, lang: str = "north") -> str:
    return " ".join(words(seed, count, lang))


PASSAGE = prose(1000, 70)


def make_edge_case_rows() -> list[tuple]:
    """Build rows with nulls, duplicate rows and ids, and empty, long, periodic and (near-)duplicate texts."""
    near_duplicate = words(1, 400)
    near_duplicate[200] = "changed"
    rows = [
        (1, prose(1, 400)),
        (2, prose(1, 400)),
        (3, " ".join(near_duplicate)),
        (4, None),
        (5, ""),
        (6, " \t\n\x0b\x0c\r"),
        (7, "One"),
        (8, "two\u00a0joined ÉTÉ"),
        (9, prose(9, 30_000, "south")),
        (10, "again " * 300),
        (11, "again " * 40),
        (12, f"{prose(12, 60, 'east')}\n" * 3),
        (13, "x" * 3000 + " \x00\x00 😀"),
        (14, prose(14, 80)),
        (14, prose(14, 80)),
        (15, f"{PASSAGE} {prose(15, 20)}"),
        (15, f"{prose(16, 20)} {PASSAGE}"),
        (None, prose(17, 50)),
        (None, f"{prose(17, 50)} {PASSAGE.upper()}"),
        (None, None),
        (-(2**63), "\t".join(words(1000, 30))),
        (2**62, f"{prose(18, 9)}, {prose(1000, 13)}. {prose(19, 9)}"),
        *[
            (100 + n, f"{prose(100 + n, 10 + n)} {PASSAGE} {prose(200 + n, n)}")
            for n in range(24)
        ],
        *[(200 + n, prose(300, 90, "south")) for n in range(12)],
    ]
    sources = ("web", "web", "books", None, "Ärchive")
    langs = ("north", None, "north")
    text_lengths = [len(text or "") for _, text in rows]
    return [
        (*row, langs[length % 3], sources[length % 5])
        for row, length in zip(rows, text_lengths)
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame, padding short rows with nulls and adding ``CONFLICTING_COLUMNS``."""
    df = create_small_dataframe(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA
    )
    return df.select("*", *[lit("mine").alias(name) for name in CONFLICTING_COLUMNS])


def assert_columns_preserved(result_df: DataFrame, *replaced_columns: str) -> None:
    """Assert that column names are unique and conflicting columns are still strings, unless replaced."""
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    dtypes = dict(result_df.dtypes)
    assert all(
        dtypes[name] == "string"
        for name in CONFLICTING_COLUMNS
        if name not in replaced_columns
    )


def mask_to_spans(mask: list[bool]) -> list[tuple[int, int]]:
    boundaries = [
        i
        for i, pair in enumerate(zip([False, *mask], [*mask, False]))
        if pair[0] != pair[1]
    ]
    return list(zip(boundaries[::2], boundaries[1::2]))


def normalize_rows(rows) -> list[tuple]:
    """Recursively convert rows to tuples and sort them in a null-safe order."""

    def normalize_value(value: object) -> object:
        if isinstance(value, (tuple, list)):
            return tuple(map(normalize_value, value))
        return bytes(value) if isinstance(value, bytearray) else value

    return sorted(map(normalize_value, rows), key=repr)
