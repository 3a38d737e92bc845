"""Made-up texts for the tests."""

import random


def prose(seed: int, words: int) -> str:
    """Made-up prose: words of random syllables."""
    draw = random.Random(seed)
    syllables = "an the ri so lo ka men tu ver il ost pra".split()
    return " ".join("".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(words))
