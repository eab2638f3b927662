"""Resampling and fill-in-the-middle examples against plain versions, over made-up texts with odd rows among them."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from folio.llm import resample

SPACE = "\x20\x09-\x0D"


def plain_draw(rows, target, buckets, longest, least_words, percent):
    def split(text):
        words = re.findall(resample.WORD, re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    features = [(doc, *split(text)) for doc, text in rows]
    of, to = Counter(b for *_, f in features for b in f), Counter(b for text in target for b in split(text)[1])
    totals = sum(of.values()) + buckets, sum(to.values()) + buckets
    gain = lambda b: math.floor(1000 * math.log((to[b] + 1) * totals[0] / ((of[b] + 1) * totals[1])))
    scored = []
    for doc, n_words, found in features:
        h = int(hashlib.sha256(f"2024:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        scored.append((doc, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words))
    able = sorted((r for r in scored if r[4] >= least_words), key=lambda r: (-r[3], r[0]))
    ranks = {r: i + 1 for i, r in enumerate(able[:len(able) * percent // 100])}
    return sorted((*r[:4], ranks.get(r)) for r in scored if r[0] is not None)


def test_draw_from_empty_tables(documents):
    some = documents([(1, "a " * 30)])
    assert resample.resampled(documents([]), some).count() == 0
    assert [r["rank"] for r in resample.resampled(some, documents([]), 100).collect()] == [1]


def plain_example(doc_id, text):
    text = text or ""
    units = re.findall(rf"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+", text)
    h = [int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[8 * i:8 * i + 8], 16) for i in range(4)]
    one, two = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    first, middle, last = ("".join(u) for u in (units[:one], units[one:two], units[two:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(units), "spm", len(first), len(middle), f"<S>{last}<P>{first}<M>{middle}"
    return len(units), "psm", len(first), len(middle), f"<P>{first}<S>{last}<M>{middle}"
