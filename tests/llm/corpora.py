"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from lotline.workspace import small_table

# Internal column names used by the operators or their helpers, plus one that needs quoting.
CLASHING_NAMES = [
    *(
        "_salt",
        "_key_hash",
        "_lookup_key_0",
        "_carried_0",
        "_stretch",
        "component",
        "cut",
        "group",
    ),
    *(
        "full_hash",
        "text_hash",
        "part",
        "row",
        "share",
        "stratum",
        "survives",
        "turn",
        "a.b c",
    ),
]


def make_documents_df(
    spark, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and the columns declared in ``extra_schema``."""
    return small_table(
        spark, rows, f"doc_id long, text string{extra_schema and ', '}{extra_schema}"
    ).coalesce(3)


def with_clashing_columns(docs: DataFrame, *output_columns: str) -> DataFrame:
    """Add ``CLASHING_NAMES`` and uppercased ``output_columns``, each with its name as its value."""
    names = [*CLASHING_NAMES, *map(str.upper, output_columns)]
    return docs.select("*", *(lit(name).alias(name) for name in names))


def assert_clashing_columns_preserved(rows: list, *output_columns: str) -> None:
    """Assert that input columns are preserved, and those that collide with an output are dropped."""
    assert rows
    for row in rows:
        assert [row[name] for name in CLASHING_NAMES] == CLASHING_NAMES
        assert not set(map(str.upper, output_columns)) & set(row.asDict())


def split_words(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, n_words: int) -> list[str]:
    """Generate random words of two to four syllables."""
    syllables = "ba ce di fo gu ha je ki lo mu na pe ri so tu va é ñu".split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def replace_random_words(
    rng: random.Random, words: list[str], n_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``n_edits`` randomly chosen words replaced."""
    edited = list(words)
    for position in rng.sample(range(len(edited)), n_edits):
        edited[position] = f"x{rng.getrandbits(40):x}"
    return edited


def read_sample_rows(
    source: str, table_name: str = "documents", columns=("doc_id", "text")
) -> list[tuple]:
    """Read the given columns of a sample table as tuples, without Spark."""
    arrow_table = pq.read_table(f"{source}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in arrow_table.to_pylist()]
