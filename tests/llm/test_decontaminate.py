"""The registered form of benchmark decontamination against a plain version, over made-up texts."""

import hashlib
import random
import re

import pytest

from folio.llm import decontaminate


def plain(rows, items, span=13):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode())
    windows = {}
    for item, text in items:
        words = split(text)
        for i in range(max(1, len(words) - span + 1)) if words else ():
            windows.setdefault(tuple(words[i:i + span]), set()).add(str(item))
    for doc_id, text in rows:
        words, hit, found = split(text), set(), set()
        for length in {len(w) for w in windows}:
            for i in range(len(words) - length + 1):
                if of := windows.get(tuple(words[i:i + length])):
                    found |= of
                    hit |= set(range(i, i + length))
        yield (doc_id or 0, len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), 0 < 20 * len(hit) >= len(words))


def test_empty_tables(documents, session):
    nothing, item = session.createDataFrame([], "item_id long, text string"), session.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert decontaminate.contamination(documents([]), item).count() == 0
    assert [r["contaminated"] for r in decontaminate.contamination(documents([(1, "a b c")]), nothing).collect()] == [False]
