"""Small tables that the tests of this folder share; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SPACES = [" ", "\n", "\t", "\x0b", "  ", " \r\n"]


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple[int, str | None]]:
    """Nulls, empty and blank texts, copies, near copies, repeats inside a text and one long text."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)] + ["Été", "ÜBER", "naïve.", "#tag", "a|b", "x y", "<b>", "100%"]

    def text(n: int) -> str:
        return "".join(rng.choice(vocabulary) + rng.choice(SPACES) for _ in range(n))

    passage, base = text(40), text(90)
    texts = [None, "", "  \n ", base, base, text(30) + passage + text(30), passage, text(5) + passage, text(3), "to " * 50, base.replace("w1", "w2"), text(4000), passage + text(8) + passage]
    return list(enumerate(texts, 1)) + [(100 + i, text(rng.randrange(1, 80))) for i in range(40)]
