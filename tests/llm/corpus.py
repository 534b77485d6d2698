"""Text generators for synthetic languages, and other small test helpers."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = {
    "aa": "ka lo mi tu ra ne so pa".split(),
    "bb": "sch ung ver ein ach öl zt keit".split(),
    "cc": "eau oi ré que ment ç ier ou".split(),
    "dd": "на ко ст ро ли ва ми же".split(),
}


def prose(chance: random.Random, n_words: int, lang: str = "aa") -> str:
    """Generate ``n_words`` random words in a synthetic language."""
    return " ".join(
        "".join(chance.choices(SYLLABLES[lang], k=chance.randint(1, 4)))
        for _ in range(n_words)
    )


def junk(chance: random.Random, n_words: int, lang: str = "aa") -> str:
    """Generate low-quality text with symbol noise, all caps or repeated words."""
    words = prose(chance, n_words, lang).split()
    return chance.choice(
        ["### ".join(words), "!! ".join(words).upper(), " ".join(words[:1] * n_words)]
    )


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (doc_id, text, lang, source) rows, padding short rows with nulls."""
    return make_df(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(rows: DataFrame, column_names: Iterable[str]) -> DataFrame:
    """Add string columns whose names collide with an operator's own columns."""
    return rows.selectExpr("*", *(f"'kept' AS `{name}`" for name in column_names))


def fetch_duckdb_rows(query: str, data_dir: Path, table: str) -> list[tuple]:
    """Run a DuckDB query against one table in a corpus directory and return the rows."""
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir / table}.parquet'")
    return connection.sql(query).fetchall()


def get_physical_plan(rows: DataFrame, capsys) -> str:
    """Return the DataFrame's physical plan as a string."""
    capsys.readouterr()
    rows.explain()
    return capsys.readouterr().out
