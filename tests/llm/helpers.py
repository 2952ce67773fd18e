"""Small tables of texts and vectors that the tests invent."""

import random

WORDS = ["river", "stone", "cloud", "Apple", "seven", "quiet", "möwe", "garden", "light", "north", "paper", "wind"]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


def documents(spark, texts, **columns):
    """``documents``-shaped rows; texts may be null and ids repeat if given."""
    ids = columns.get("ids", range(len(texts)))
    rows = [(i, t, "en", "s", 0) for i, t in zip(ids, texts, strict=True)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


def odd_texts():
    """Null, empty, blank and one-word texts, repeated ones, a very long word and a long text."""
    long_text = prose(1, 3000)
    return [None, "", " \t\n", "one", "one", None, "x" * 30000, long_text, long_text, "\x00 nul", "é  　 b", "a  b\r\nc"]
