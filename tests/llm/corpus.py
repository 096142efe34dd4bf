"""Helpers for small test corpora. All text, including any offensive language, is synthetic."""

import os
import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.deliveries import sample_data_dir
from tripmart.llm.queries import VOCABULARY_FILE
from tripmart.sources.spines import create_local_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = "id key row_key row_spans row_position rank count fingerprint repeats language_verdict"
SYLLABLES = {
    "aa": "ka ki ku ta ti tu na ni nu ma mi mu".split(),
    "bb": "sch ung ver ber ein lich ach heit zu pf".split(),
    "cc": "да не по ли ст ов ка ра ни же".split(),
}


def generate_text(seed: int, num_words: int = 60, language: str = "aa") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_text_df(
    spark: SparkSession, rows: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    return create_local_table(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'mine' AS {name}" for name in CONFLICTING_COLUMNS.split())
    )


def conflicting_columns_preserved(rows: Sequence) -> bool:
    return all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS.split()
    )


def read_sample_rows(table_name: str, scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(sample_data_dir(scale) / f"{table_name}.parquet").to_pylist()


def vocabulary_path(filename: str = VOCABULARY_FILE) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / filename)
