"""Synthetic test documents, reference tokenizers and query helpers."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable
from typing import NamedTuple

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from sensorlake.sources.tables import local_table

SYLLABLES = {
    "aa": "ka ta mi no su ri ko ha".split(),
    "bb": "sch ein ung ver keit ach ü ber".split(),
    "cc": "eau oi que é ment ier aux ç".split(),
}
# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score lang_pred size copies target doc handle node piece length ids sequence_id n_words"
    " matches rule verdict id label shard salt amount before col class_id rank"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "aa"
    source: str | None = "web"


def prose(seed: int, n_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    words = (rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(n_words))
    return " ".join(map("".join, words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for idx in rng.sample(range(len(words)), n_edits):
        words[idx] = f"edit{rng.getrandbits(30)}"
    return " ".join(words)


def make_edge_case_docs() -> list[Doc]:
    """Build typical documents plus edge cases that the operators must handle."""
    langs = list(SYLLABLES)
    sources = ["web", "web", "Books", "é", "", None]
    rows = [
        Doc(n, prose(n, 20 + 7 * n, langs[n % 3]), langs[n % 3], sources[n % 6])
        for n in range(36)
    ]
    return rows + [
        Doc(100, None),
        Doc(101, ""),
        Doc(102, " \t\r\n\v\f "),
        Doc(103, "12 + 30 = 42!", None, None),
        Doc(104, "Kata"),
        Doc(105, "KATA\n"),
        Doc(106, "İSTANBUL École\u00a0école 漢字 😀 a\x00b \x1f end\u2003end"),
        Doc(107, "x" * 5000),
        Doc(150, prose(150, 220_000), source="long"),
        Doc(-50, rows[30].text, "bb"),
        Doc(2**62, replace_random_words(rows[30].text, 1, 2), None),
        rows[5],
        Doc(6, prose(600, 50)),
        Doc(None, prose(601, 40)),
        Doc(None, None, None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {
        name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns
    }
    return df.withColumns(extra_columns | {"a.b": create_map(lit(1), lit(2))})


def create_docs_df(
    spark: SparkSession, rows: Iterable[Doc], n_partitions: int = 3
) -> DataFrame:
    df = local_table(
        spark, rows, "doc_id bigint, text string, lang string, source string"
    )
    return with_conflicting_columns(df.repartition(n_partitions))


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def run_reference_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` on the documents and pages in ``data_dir``; return the column names and rows."""
    with duckdb.connect() as conn:
        for table in ("documents", "pages"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        result = conn.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
