import random

import pytest

#: Made-up words for the invented texts of these tests.
VOCABULARY = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "té", "vo") for b in ("", "ba", "der", "fin", "gus", "lith")]


@pytest.fixture
def rng():
    return random.Random(11)


def prose(rng: random.Random, words: int, separators: str = " ") -> str:
    """Invented text of ``words`` words."""
    return "".join(rng.choice(VOCABULARY) + rng.choice(separators) for _ in range(words)).strip()


def rows_of(frame) -> list[tuple]:
    return sorted((tuple(row) for row in frame.collect()), key=repr)
