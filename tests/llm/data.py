"""Small tables with odd rows. All texts are made up for the tests."""

import random

WORDS = ["the", "and", "river", "stone", "walks", "blue", "über", "naïve", "tree", "song", "cloud", "paper", "seven", "glass"]

#: Null, empty and blank texts, control characters, other scripts, one very long word and one long text.
ODD = [None, "", " \n\t ", "a", "A a\x0ba\x1cb", "日本語 \U0001f389", "x" * 5000, "one two " * 4000, "é Å don't <|endoftext|> 42%"]


def sentence(seed: int, n: int, words: list[str] = WORDS) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(words) + str(r.randrange(60)) for _ in range(n))


def edited(text: str, seed: int, share: float) -> str:
    """A copy with some words replaced."""
    r = random.Random(seed)
    return " ".join(f"new{r.randrange(10**6)}" if r.random() < share else w for w in text.split(" "))


def texts() -> list[str | None]:
    """Odd texts, repeated texts, near copies and a passage that several texts share."""
    plain = [sentence(i, 60 + 7 * i) for i in range(12)]
    copies = [edited(plain[i % 3], 50 + i, 0.01 * (i % 6)) for i in range(24)]
    passage = sentence(99, 35)
    sharing = [f"{sentence(200 + i, 10)} {passage} {sentence(300 + i, 15)}" for i in range(8)]
    return [*ODD, *plain, *copies, *sharing, *plain[:4], *ODD]


def table(spark, values=None, parts: int = 4):
    """(id, text, group, row, first): the last three only clash with names used inside operators."""
    values = texts() if values is None else values
    rows = [(i * 3, t, None, "row", i % 2) for i, t in enumerate(values)]
    return spark.createDataFrame(rows, "id long, text string, `group` string, `row` string, first int").repartition(parts)
