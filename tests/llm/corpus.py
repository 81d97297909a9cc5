"""Helpers for building small document tables. All text is synthetic."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "bucket component copies copy_no count digest draw kept key payload row segment shard size spans text_hash a.b"
).split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zan tor mek".split()


def generate_words(
    rng: random.Random, num_words: int, syllables=_SYLLABLES
) -> list[str]:
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(generate_words(random.Random(seed), num_words))


def replace_words_at(text: str, positions) -> str:
    """Return the text with the words at ``positions`` prefixed with ``x``."""
    return " ".join(
        f"x{word}" if i in positions else word for i, word in enumerate(text.split())
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(f"extra {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def documents(spark, rows) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text, ...)`` rows, padding with nulls and adding the conflicting columns."""
    padded = [(*row, None, None, None)[:5] for row in rows]
    return with_conflicting_columns(spark.createDataFrame(padded, DOCUMENTS_SCHEMA))
