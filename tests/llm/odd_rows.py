"""Small tables made up for the tests, with the odd rows that every operator must take."""

from __future__ import annotations

import random

#: Columns besides id and text carry names that operators use inside.
SCHEMA = "doc_id bigint, text string, id bigint, size string, name string, key string, start int, score string"


def table(spark, texts):
    """Rows with ids 0, 1, 2 ... for the texts."""
    return frame(spark, list(enumerate(texts)))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, 7, "s", None, "k", 1, "x") for i, t in rows], SCHEMA)


def passages(seed: int, texts: int, words: list[str], lengths: list[int]) -> list[str | None]:
    """Texts that borrow stretches of earlier ones, then null, empty, blank and repeated ones."""
    pick = random.Random(seed)
    made: list[str | None] = []
    for _ in range(texts):
        own = [pick.choice(words) for _ in range(pick.choice(lengths))]
        if made and pick.random() < 0.7:
            other = pick.choice(made).split(" ")
            at = pick.randrange(len(other) + 1)
            own[len(own) // 2 : len(own) // 2] = other[at : at + pick.randint(5, 60)]
        made.append(" ".join(own))
    return made + [None, "", " \t\n", made[0], made[1].upper(), "a " * 3000]
