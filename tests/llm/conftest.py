from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Made-up texts: copies, near copies, shared lines, odd white space, none at all and a very long one."""
    pick = random.Random(4)
    word = lambda: "".join(pick.choice(["ka", "lo", "mi", "é", "Tu", "re"]) for _ in range(pick.randint(1, 4)))
    base = [word() for _ in range(300)]
    out: dict[int, str | None] = {0: None, 1: "", 2: " \n\t", 3: "One", 4: "one", 5: "Two words", 6: "a\n\n\nb  c ", 7: "x\xa0\xa0 y, z\n"}
    for k in range(10, 40):
        words = list(base)
        for _ in range(k % 8):
            words[pick.randrange(300)] = word()
        out[k] = " ".join(words[:150]) + "\nAll rights reserved here.\n" + " ".join(words[150:])
    for k in range(40, 80):
        out[k] = " ".join(word() for _ in range(pick.randint(5, 200))) + ".\nAll rights reserved here."
    out[80] = " ".join(word() for _ in range(30_000))
    out[81], out[82] = out[40], out[10]
    return out


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as a table with columns whose names the operators use themselves."""
    rows = [(k, text, f"site{k % 15}", k, "x") for k, text in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n long, line string").repartition(3)
