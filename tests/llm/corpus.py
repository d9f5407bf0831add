"""Helpers for building small test corpora. All text in this module is synthetic."""

import re
from collections.abc import Iterable
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import create_dataframe
from tillhouse.llm.tables import TABLE_SCHEMAS

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two WORDS",
    "two words",
    "ÉCOLE école İ ß no break \x1cfile \x85next",
    "a\0b 😀 😀 😀 <|endoftext|> x  y \n\n z ",
    "same\nsame\n\nsame\r\n \n \n",
]

# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMN_NAMES = """
    row name key size hash digest found start rate copies kept bytes ranges slot shards host cohort
    fingerprint failure_bits n_words n_bytes shard_id position entry part count _range _salt a.b c`d
    before after places shard_slot
""".split()


def random_text(rng: Random, n_words: int) -> str:
    """Generate words from random letters, making accidental duplicate passages unlikely."""
    letters = "abcdefghilmnoprstuéü"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(n_words)
    )


def make_near_duplicate(rng: Random, text: str, n_edits: int = 1) -> str:
    """Return a near-duplicate of `text` with `n_edits` random word replacements."""
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = random_text(rng, 1)
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def with_edge_case_rows(texts: Iterable[str | None]) -> list[tuple]:
    """Assign IDs to `texts` and edge cases, then add a duplicate row, duplicate ID and null IDs."""
    rows = [(7 * n - 20, text) for n, text in enumerate([*texts, *EDGE_CASE_TEXTS])]
    rng = Random(0)
    return [
        *rows,
        rows[0],
        (rows[1][0], random_text(rng, 50)),
        (None, random_text(rng, 60)),
        (None, None),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text[, source]) tuples.

    Adds extra columns whose names may collide with the operators' internal columns.
    """
    document_rows = [
        (doc_id, text, None, source[0] if source else None, text and len(text) or None)
        for doc_id, text, *source in rows
    ]
    return with_conflicting_columns(
        create_dataframe(spark, TABLE_SCHEMAS["documents"], document_rows)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def read_sample_rows(folder: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))
