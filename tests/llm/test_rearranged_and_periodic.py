"""Fill-in-the-middle texts and periodic runs against brute-force versions, on small rows made up here."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from martforge.llm import fill_in_middle, periodic_runs


def rearranged(doc_id, text: str) -> tuple:
    """Form, units and output of one text, from a plain list of its units."""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text, re.S)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[n:n + 8], 16) for n in range(0, 32, 8)]
    a, b = sorted(d % (len(units) + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, text
    if draws[3] % 100 < 20:
        return doc_id, len(units), "spm", middle, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", middle, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_in_middle(spark):
    draw = random.Random(4)
    letters = "abcXYZ é中🙂<>PSM\n\x00.-12[`{@"
    texts = ["", None, "<P>", "a<S>b", "<", "word", "é", "x" * 200_000, "中" * 150_000, "ab, " * 40_000, "a1" * 70_000]
    texts += ["".join(draw.choice(letters) for _ in range(draw.randint(0, 60))) for _ in range(400)]
    rows = [(n if n % 50 else None, t, "own column") for n, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, units string")
    found = fill_in_middle.fill_in_middle(docs)
    back = found.select("*", fill_in_middle.restored(F.col("output"), F.col("form")).alias("text")).collect()
    key = lambda r: (repr(r[0]), r[-1])
    assert sorted(((r.doc_id, r.units, r.form, r.middle, r.output) for r in back), key=key) == sorted(
        (rearranged(i, t or "") for i, t, _ in rows), key=key)
    assert sorted(r.text for r in back) == sorted(t or "" for t in texts)
    assert fill_in_middle.fill_in_middle(docs.filter("false")).count() == 0


@pytest.mark.parametrize("share", [0.0, 0.001, 0.4, 0.999, 1.0])
def test_border_set_finds_the_nth_member(share):
    members = np.random.default_rng(2).random(200_001) < share
    found = fill_in_middle.BorderSet(members)
    places = np.flatnonzero(members)
    assert len(found) == len(places)
    assert [found.select(n) for n in range(0, len(places), 997)] == places[::997].tolist()


def runs_by_hand(words: list[str]) -> list[tuple]:
    """Every maximal stretch with its smallest period, by trying all periods from short to long."""
    found: dict[tuple, int] = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        for end in range(q, len(words) + 1):
            if end == len(words) or words[end] != words[end - q]:
                if end - start >= max(6, 4 * q):
                    found.setdefault((start, end - start), q)
                start = end - q + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def made_up_texts() -> list[str]:
    draw, texts = random.Random(6), []
    for n in range(500):  # few different words, so that runs of all kinds arise, also side by side and in each other
        words = draw.choices("abcd"[:draw.randint(1, 4)], k=draw.randint(0, 40))
        for _ in range(draw.randint(0, 3)):
            at, piece = draw.randint(0, len(words)), draw.choices("abcdef", k=draw.randint(1, 6))
            words[at:at] = piece * draw.randint(2, 7) + piece[:draw.randint(0, len(piece))]
        texts.append("".join(w + draw.choice([" ", "\n", "\t  "]) for w in words))
    texts += [" é é é  é é é", " lead " + "x y " * 300, "one two three", "a a a a a", "a a a a a a", "p q r " * 5 + "p q " + "s " * 9]
    return texts


def test_periodic_runs(spark):
    texts = [None, "", " \n", *made_up_texts()]
    docs = spark.createDataFrame([(n, t, "own column") for n, t in enumerate(texts)], "doc_id bigint, text string, runs string")
    found = {r.doc_id: r for r in periodic_runs.repeated_stretches(docs).collect()}
    assert len(found) == len(texts)
    for n, text in enumerate(texts):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
        runs = runs_by_hand(words)
        assert [tuple(r) for r in found[n].runs] == runs
        gone = {i for start, length, q in runs for i in range(start + q, start + length)}
        assert found[n].collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        assert (found[n].strongest and tuple(found[n].strongest)) == best
    assert periodic_runs.repeated_stretches(docs.filter("false")).count() == 0


def test_long_texts_with_few_different_words():
    draw = np.random.default_rng(8)
    word = draw.integers(0, 9, 120_000).astype(np.uint64)  # made up: every word is frequent, so nothing splits it
    word[50_000:90_000] = np.resize(word[50_000:57_001], 40_000)
    word[100_000:] = 3
    runs = periodic_runs.runs_of_words(word, np.zeros(len(word), np.int64))
    assert [50_000, 7_001] in runs[:, ::2].tolist() and (runs[-1, 1] >= 20_000 and runs[-1, 2] == 1)
    assert all((word[s:s + n - q] == word[s + q:s + n]).all() for s, n, q in runs)
