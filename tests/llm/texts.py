"""Invented words for test texts."""

from __future__ import annotations

import random


def words(seed: int, n: int) -> list[str]:
    """n invented words."""
    r = random.Random(seed)
    return ["".join(r.choice("abcdefghijklmnop") for _ in range(r.randint(2, 7))) for _ in range(n)]
