"""Small test corpora. All texts, names, numbers and credentials in them are synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "an be ci do el fa gu ho is ju ka le mi no op pu ra se ti ul vé wö".split()
ASCII_LOWERCASE_TABLE = str.maketrans(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
)

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names of the operators' intermediate and output columns, plus one name containing a dot.
CONFLICTING_COLUMN_NAMES = (
    "row record key kept score spans span place slice offset count failures policy n_words "
    "measured redacted component component_id vertex node group digest content chunk topic cell "
    "n_tokens probability turn held_out vector a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "Two WORDS",
    "naïve ÉCOLE 😀 你好 \x00 \x1c \x85 \xa0 end",
    "line\r\nline\r\n\n\nline\r",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").translate(ASCII_LOWERCASE_TABLE))


def generate_text(seed: int, num_words: int) -> str:
    """Generate eight-word sentences of random words. Texts with different seeds share no passages."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[i : i + 8]).capitalize() + "." for i in range(0, num_words, 8)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = "".join(rng.choices(SYLLABLES, k=5))
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) or (doc_id, text, lang, source) tuples."""
    full_rows = [
        (*row, "en", "web")[:4] + (None if row[1] is None else len(row[1]),)
        for row in rows
    ]
    table = pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row)) for row in full_rows], SCHEMA
    )
    return spark.createDataFrame(table)


def edge_case_rows(long_words: int = 60_000) -> list[tuple]:
    """Return edge-case texts, a very long text, null IDs and labels, a duplicate row and a duplicate ID."""
    rows = [
        (doc_id, text, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS, 9000)
    ]
    return rows + [
        (9100, generate_text(9100, long_words), "en", "web"),
        (None, generate_text(9101, 40), "de", None),
        (None, None, None, None),
        *[(9102, generate_text(9102, 40), "fr", "books")] * 2,
        (9103, generate_text(9103, 40), "en", "web"),
        (9103, generate_text(9104, 40), None, "web"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *[f"'mine' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES]
    )
