"""The licence scan against a plain search, on long texts, and over a table."""

from __future__ import annotations

import random
import time

from runnel.llm import license_scan as scan

SCHEMA = "doc_id bigint, text string, licences string"


def plainly_recognised(text: str) -> list[tuple[int, int]]:
    """Place and identifier of known sentences, trying every line start of every sentence."""
    found = []
    for place, (start, end) in enumerate(scan.sentences(text)):
        starts = [start, *(i + 1 for i in range(start, end) if text[i] == "\n")]
        known = [scan.SENTENCES[n] for n in (scan.normalised(text[i:end]) for i in starts) if n in scan.SENTENCES]
        found += [(place, k) for k in known[:1]]
    return found


def test_known_sentences_are_found_after_lines_without_an_end():
    dice = random.Random(3)
    notices = [text for _, text in scan.NOTICES if len(text) < 2_000]
    for _ in range(150):
        parts = []
        for _ in range(dice.randint(1, 5)):
            parts.append("\n".join(f"item {k} of a list" for k in range(dice.choice([0, 1, 3, 90]))))
            notice = dice.choice(notices)
            parts.append(dice.choice([notice, notice.replace("the copyright holder nor", "Example\nand Sons, Inc. nor"), f"1. {notice}"]))
        text = "\n".join(parts)
        assert [f[:2] for f in scan.recognised(text)] == plainly_recognised(text)


def test_a_long_list_takes_seconds():
    text = "software item of a list\n" * 50_000 + "Released under the MIT License."
    begun = time.monotonic()
    assert [m[0] for m in scan.licences(text)] == ["MIT"]
    assert time.monotonic() - begun < 10


def test_scan_of_odd_rows(spark):
    mit = "Released under the MIT License."
    rows = [(1, None, "x"), (2, "", None), (3, f"Ünï 🙂. {mit} {mit}", "x"), (3, f"Ünï 🙂. {mit} {mit}", "x"), (None, mit, "x"), (4, "no terms here", "x")]
    found = scan.scanned_licences(spark.createDataFrame(rows, SCHEMA))
    got = sorted((r["doc_id"] or 0, r["licences"], [(s["start"], s["end"]) for s in r["spans"]]) for r in found.collect())
    n = len(mit)
    both = [(7, 7 + n), (8 + n, 8 + 2 * n)]
    assert got == [(0, ["MIT"], [(0, n)]), (1, [], []), (2, [], []), (3, ["MIT"], both), (3, ["MIT"], both), (4, [], [])]
    assert scan.scanned_licences(spark.createDataFrame([], SCHEMA)).collect() == []
