"""Small documents made up for the tests."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies string, row string"


def prose(seed: int, n: int, letters: str = "abcdefgh") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(n))


def documents(spark, texts, source=lambda i: f"s{i % 3}", lang=lambda i: "en", ids=None):
    """A documents table with two more columns whose names operators might use themselves."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, lang(k), source(k), None if t is None else len(t), "own", "own")
                                  for k, (i, t) in enumerate(zip(ids, texts))], SCHEMA)


#: NULL, empty, blank, letterless, one-word, repeated and very long texts.
ODD = [None, "", " \n\t ", "12 34 !!", "word", "same text here", "same text here", "x" * 50_000, "lang " * 20_000,
       "caf\u00e9 \u00dcber \u65e5\u672c \U0001f600 \x00 \u00a0 end"]
ODD_IDS = [None, None, 1, 2, 2, 5, 5, 7, 8, 9]
