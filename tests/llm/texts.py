"""Synthetic texts and DataFrames for tests."""

import random

from tests.support import table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "...",
    "one",
    "\x00",
    "İSTANBUL Éé 漢字 🙂",
    "a b\x0bc",
]


def random_text(seed, num_words, vocab_size=5000, prefix="w"):
    """Generate a text of random words; texts with different seeds share no long passage."""
    rng = random.Random(seed)
    return " ".join(f"{prefix}{rng.randrange(vocab_size)}" for _ in range(num_words))


def mutate_text(text, seed, num_changes):
    """Replace ``num_changes`` randomly chosen words in the text with new tokens."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_changes):
        words[position] = f"new{seed}x{position}"
    return " ".join(words)


def documents(spark, texts):
    """Create a DataFrame of the texts with sequential ``doc_id`` values starting at 0."""
    return table(spark, "doc_id bigint, text string", list(enumerate(texts)))


def collect_sorted(df, key="doc_id"):
    return sorted(df.collect(), key=lambda row: row[key])
