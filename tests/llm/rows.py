"""Small made-up documents with the odd rows every operator must take."""

import random

WORDS = "river stone market window garden letter summer bridge paper silver morning candle forest table music harbour".split()
SCHEMA = "doc_id long, text string, lang string, source string, kept string, row int"


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(300)) for _ in range(n))


def documents(spark, texts):
    """Texts by id as documents, with extra columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "en", f"s{i % 3 if i else 0}", "x", 1) for i, t in texts], SCHEMA)


def odd_texts():
    """NULL, empty and blank texts, a NULL id, a repeated row, one very long text and one very long word."""
    return [(1, None), (2, ""), (3, " \n\t "), (None, prose(1, 40)), (4, prose(2, 60)), (4, prose(2, 60)),
            (5, prose(3, 40_000)), (6, "x" * 50_000), (7, "naïve É ́x “quote” 日本 don't 'S <|endoftext|> \x1c½")]
