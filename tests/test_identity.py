"""Similar names against a comparison of every pair, and rosters that players leave and join again."""

from __future__ import annotations

import random
import re
import unicodedata
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fairway.operators import staging


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def plain(name: str | None) -> str:
    letters = "".join(c for c in unicodedata.normalize("NFD", name or "") if not unicodedata.category(c).startswith("M"))
    return re.sub(r"[\W_]+", " ", letters.lower()).strip()


@pytest.fixture(scope="module")
def names() -> list[tuple[int, str | None]]:
    """Made-up names with accents, other spellings, repeats, very short and very long ones."""
    pick = random.Random(6)
    found: list[tuple[int, str | None]] = [(1, None), (2, ""), (3, "--"), (4, "Li, A"), (5, "li a"), (6, "Lo, A")]
    bases = ["Svensson, Åke", "O'Neil, Mary Ann", "van der Bergstraaten, Hendrik Jan", "Fernández de la Cruz, José", "x" * 30 + "y" * 31,
             " ".join(f"part{i}" for i in range(30))]
    for base in bases:
        for _ in range(12):
            letters = list(base)
            for _ in range(pick.randint(0, 1 + len(base) // 8)):
                at = pick.randrange(len(letters))
                letters[at] = pick.choice(["", "a", "É", letters[at] + "k", letters[at].upper()])
            found.append((pick.randint(10, 60), "".join(letters)))
    return found


def test_stays_in_a_roster(spark):
    days = [datetime(2026, 3, d) for d in (1, 8, 15, 22)]
    held = {1: (0, 1, 2, 3), 2: (0, 2), 3: (3,), 4: (1, 2)}
    rows = [(9, 2026, "OPEN 2026", p, f"p{p} {i}", days[i]) for p, some in held.items() for i in some]
    rows += [(9, 2026, "another", 5, "p5", days[0]), rows[0]]
    feed = spark.createDataFrame(rows, "event_id long, season int, event_name string, player_id long, player_name string, fetched_at timestamp")
    calendar = spark.createDataFrame([(9, 2026, "Open", datetime(2026, 3, 16))] * 2, "event_id long, season int, event_name string, start_ts timestamp")
    found = staging.roster_history(feed, calendar).select("player_id", "player_name", F.day("joined_at"), F.day("last_seen_at"), F.day("left_at"), "at_start")
    assert {tuple(r) for r in found.collect()} == {
        (1, "p1 3", 1, 22, None, True), (2, "p2 0", 1, 1, 8, False), (2, "p2 2", 15, 15, 22, True), (3, "p3 3", 22, 22, None, False),
        (4, "p4 2", 8, 15, 22, True)}
