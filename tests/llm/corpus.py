"""Test helpers for building small synthetic text corpora."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "keys",
        "cell",
        "doc",
        "place",
        "line",
        "lines",
        "words",
        "staying",
        "rebuilt",
        "wanted",
        "host",
        "hub",
    ),
    *(
        "size",
        "shard",
        "count",
        "rank",
        "kept",
        "score",
        "n_tokens",
        "n_lines",
        "n_words",
        "payload",
        "item_id",
    ),
)


def make_df(rows: Iterable[tuple], columns: str) -> DataFrame:
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return SparkSession.active().createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_documents(
    texts: Iterable[str | None], ids: Iterable[int | None] | None = None
) -> DataFrame:
    rows = enumerate(texts) if ids is None else zip(ids, texts, strict=True)
    return make_df(rows, "doc_id long, text string").repartition(3)


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: F.lit("theirs") for name in CONFLICTING_COLUMNS})


def random_words(rng: Random, count: int) -> list[str]:
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 11)))
        for _ in range(count)
    ]


def random_text(rng: Random, word_count: int) -> str:
    return " ".join(random_words(rng, word_count))


def apply_random_edits(rng: Random, words: list[str], edit_count: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(edit_count):
        position, (delete_count, insert_count) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[position : position + delete_count] = random_words(rng, insert_count)
    return words


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edit_distance(source, target, anywhere: bool = False) -> int:
    """Return the Levenshtein distance between two sequences.

    With ``anywhere``, compare ``source`` to the best-matching contiguous slice of ``target``.
    """
    row = [0 if anywhere else n for n in range(len(target) + 1)]
    for i, a in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(target):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return min(row) if anywhere else row[-1]


def uses_python_udf(rows: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|InArrow",
            rows._jdf.queryExecution().executedPlan().toString(),
        )
    )
