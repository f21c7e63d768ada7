"""Small synthetic corpora for tests."""

import random

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "en": "th er ing ed wh sh ea ly".split(),
    "de": "sch ung keit ä pf tz ein ß".split(),
    "fr": "eau oi è ç aux ré elle ou".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "a",
    "12 34",
    "\x00\x00 \x00",
    "É é 漢字 🙂",
    "Two Words",
]


def generate_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def table(spark, texts, num_partitions: int = 3):
    """Create a DataFrame of texts with sequential document IDs starting at 0."""
    rows = spark.sparkContext.parallelize(list(enumerate(texts)), num_partitions)
    return spark.createDataFrame(rows, "doc_id long, text string")


def add_conflicting_columns(df, *names):
    """Add columns whose names collide with an operator's own, plus one that needs quoting."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in (*names, "a.b")))


def collect_sorted(df):
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))
