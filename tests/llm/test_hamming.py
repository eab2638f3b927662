"""Near copies by signatures in Hamming distance, against a plain comparison of all pairs of made-up texts."""

import random

import numpy as np
import pytest

from folio.llm import hamming
from folio.llm.components import components


def plain_components(rows, percent=80):
    sets = []
    for _, text in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets.append(set(zip(words, words[1:])) or {tuple(words)} - {()})
    least = [i for i, _ in rows]
    changed = True
    linked = [(a, b) for a in range(len(rows)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in linked:
            if least[a] != least[b]:
                least[a] = least[b] = min(least[a], least[b])
                changed = True
    return sorted((i, len(s), c, i == c) for (i, _), s, c in zip(rows, sets, least))


def edited(seed: int, text: str, n: int) -> str:
    pick, words = random.Random(seed), text.split()
    for _ in range(n):
        words[pick.randrange(len(words))] = f"new{pick.randrange(10**6)}"
    return " ".join(words)


def test_all_close_signatures_are_linked(session, monkeypatch):
    monkeypatch.setattr(hamming, "SMALL_PLACE", 40)  # places are filed further
    pick, sets = np.random.default_rng(3), []
    common = pick.integers(0, 256, hamming.SYMBOLS)
    for i in range(600):  # pairs that differ in as much as is allowed, and share some bytes with all others
        one = np.where(pick.random(hamming.SYMBOLS) < 0.45, common, pick.integers(0, 256, hamming.SYMBOLS)).astype("u1")
        other = one.copy()
        other[pick.permutation(hamming.SYMBOLS)[:hamming.DISTANCE]] += np.uint8(1)
        sets += [(2 * i, bytearray(one)), (2 * i + 1, bytearray(other))]
    label = {r["id"]: r["label"] for r in components(hamming.close_sets(session.createDataFrame(sets, "set long, signature binary"))).collect()}
    assert all(2 * i in label and label[2 * i] == label.get(2 * i + 1) for i in range(600))


def test_odd_tables(documents):
    assert hamming.near_copies(documents([])).count() == 0
    found = hamming.near_copies(documents([(1, None), (2, ""), (3, " \n"), (None, "a b"), (5, "a b"), (5, "a b")])).collect()
    assert sorted((r["doc_id"] or 0, r["n_shingles"], r["component_id"], r["kept"]) for r in found) == [
        (0, 1, 5, False), (1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True), (5, 1, 5, True), (5, 1, 5, True)]
