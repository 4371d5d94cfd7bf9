"""Test corpora. All text is synthetic, including the toxic and low-quality samples."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing wh sh".split(),
    "de": "sch ein ung keit ver ge ch lich ber zu ö ü tz pf".split(),
    "es": "ción ado os ue ll ñ que mente ez ra ci ga rr ó".split(),
}
COMMON_WORDS = {
    "en": ["the", "of", "is"],
    "de": ["der", "und", "ist"],
    "es": ["el", "los", "con"],
}
TOXIC_WORDS = ["blorkhead", "fizzwit", "mudgump", "vexpot"]
# Column names that collide with those the operators create.
CONFLICTING_COLUMNS = """
    block bucket start score label lot key other leader range spots next variant verdict kept
    n_words component_id carried has_text place sketch content digest item_id ids
""".split()


def generate_text(seed: object, n_words: int, lang: str = "en") -> str:
    rng = random.Random(f"{seed} {lang}")

    def generate_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(COMMON_WORDS[lang])
        return "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))

    return " ".join(
        generate_word() + rng.choice(["", "", "", "", ",", ".\n"])
        for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{seed}x{pos}"
    return " ".join(words)


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Build rows with clean text, assorted duplicates, a high-frequency passage and edge cases."""
    base = generate_text("base", 120)
    passage = generate_text("passage", 60)
    texts = [generate_text(i, 20 + 7 * i, "en" if i % 3 else "de") for i in range(40)]
    texts += [
        None,
        None,
        "",
        "",
        " \t\n",
        "!!! 123",
        "one",
        "One",
        "two  words",
        "two words",
    ]
    texts += [
        "x" * 5000,
        "la " * 400,
        "é" * 99,
        "ü" * 101,
        "\0\x01 \x01\xa0 𝐨𝐫 <|endoftext|> J̌ ΑΣ",
    ]
    texts += (
        [base] * 70
        + [base.upper()]
        + [apply_random_edits(base, n, 1 + n % 5) for n in range(60)]
    )
    texts += [
        f"{generate_text(n, 30, 'es')} {passage} {generate_text(-n, 30, 'es')}"
        for n in range(1, 80)
    ]
    texts += [texts[20][:199] + "#", "#" + texts[22][:200], texts[25] + texts[25]]
    texts += [
        generate_text("long", 80_000) + texts[31],
        texts[34][-150:],
        texts[35][:150],
    ]
    random.Random(0).shuffle(texts)
    rows = [(3 * i - 20, text) for i, text in enumerate(texts)]
    duplicate_row = (2**62, generate_text("twice", 50))
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (2**62, generate_text("same id", 50)),
        (None, texts[0]),
        (None, None),
    ]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], *extra_cols: str
) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text``, extra string columns and null conflicting columns."""
    string_fields = dict.fromkeys(
        ["text", *extra_cols, *CONFLICTING_COLUMNS], pa.string()
    )
    schema = pa.schema({"doc_id": pa.int64()} | string_fields)
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table)
