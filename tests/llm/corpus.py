"""Synthetic documents for the corpus tests."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Output and intermediate column names used by the operators, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "score",
    "count",
    "size",
    "start",
    "end",
    "data",
    "shard",
    "token",
    "position",
    "rank",
    "node",
    "component",
    "n_shingles",
    "label",
    "slots",
    "host",
    "path",
    "rule",
    "verdict",
    "digest",
    "fingerprint",
    "repeated_spans",
    "piece_ids",
    "placement",
    "_spans",
    "_place",
    "_record",
    "_shard",
    "odd.name",
)

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_MAP)


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = [
        "an",
        "be",
        "ción",
        "do",
        "eau",
        "fi",
        "go",
        "ha",
        "ing",
        "ju",
        "ké",
        "lo",
        "ß",
    ]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def edge_case_texts() -> list[str | None]:
    """Return null, empty, blank, short, non-Latin, repetitive and long texts, some duplicated."""
    long_text = generate_text(1, 30_000)
    texts = [
        None,
        "",
        " \t\n",
        "x",
        "Ä\u00a0b\x0bC\x1cd",
        "汉字😀" * 40,
        "\0" * 70,
        "ab " * 500,
    ]
    return [
        *texts,
        *texts,
        long_text,
        long_text[:90_000] + " changed " + long_text[90_000:],
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, source])`` rows, with conflicting columns."""
    full_rows = [
        (
            doc_id,
            text,
            None,
            source[0] if source else None,
            None if text is None else len(text),
        )
        for doc_id, text, *source in rows
    ]
    return with_conflicting_columns(
        spark.createDataFrame(full_rows, DOCUMENT_SCHEMA).coalesce(2)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_exprs = [
        f"'extra' AS `{name}`"
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    ]
    return df.selectExpr("*", *extra_exprs)
