"""Helpers for building small test corpora. All text is synthetic."""

import random

from riskframe.runtime import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string"

# Two synthetic languages with distinct syllable sets.
SYLLABLES = {
    "ka": "ka ri to mu se na po li".split(),
    "zo": "zor vëx ügh dré scha ötz blin quy".split(),
}


def documents(spark, texts):
    """Create a documents DataFrame from ``texts``, with sequential ids starting at 0."""
    return create_small_df(spark, list(enumerate(texts)), DOCUMENT_SCHEMA)


def make_distinct_words(count, prefix="w"):
    """Return ``count`` unique words, distinct from those generated with other prefixes."""
    return [f"{prefix}{i}" for i in range(count)]


def generate_text(rng: random.Random, num_words: int, language: str = "ka") -> str:
    """Generate ``num_words`` random words in a synthetic language."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def get_physical_plan(df) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
