"""Made-up documents for the tests: odd rows, copies, shared passages, and a plain word splitter."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "té", "ru"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


def documents() -> list[tuple[int | None, str | None]]:
    passage = prose(1, 70)
    rows = [(0, None), (1, ""), (2, " \n\t "), (3, "one"), (4, "two words"), (5, "Two WORDS"), (6, prose(2, 6000)), (7, prose(3, 120)),
            (8, prose(3, 120)), (9, prose(3, 120) + " more words"), (10, prose(4, 60) + "\n" + passage), (11, passage + "  " + prose(5, 40)),
            (12, prose(6, 10) + " " + passage + "\n" + prose(7, 10)), (13, "x" * 5000), (14, "a b c " * 60), (15, "line one\n" * 40),
            (16, "<|endoftext|> İ é ́ 日本語 \x85 \x1c 1234 I'm\n\n  end "), (None, prose(3, 120))]
    return rows
