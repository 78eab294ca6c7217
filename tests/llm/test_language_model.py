"""Text scores against a version with plain dictionaries, on small rows made up here."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from martforge.llm import language_model
from martforge.llm.words import word_hashes

VOCABULARY = [f"{a}{b}" for a in ("ka", "Lo", "mi", "nu", "é") for b in ("ra", "te", "ZU", "po-")]


def said(seed: int, size: int) -> str:
    """A made-up text in which each word is mostly followed by one of three others."""
    draw, word, out = random.Random(seed), 0, []
    for _ in range(size):
        word = (word * 7 + draw.choice([1, 1, 1, 2, 5])) % len(VOCABULARY) if draw.random() < 0.9 else draw.randrange(len(VOCABULARY))
        out.append(VOCABULARY[word])
    return " ".join(out)


def token_list(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [w for w in re.split(r"[\x20\x09-\x0D]+", lower) if w] + ["\n"]


def estimate(count: int) -> float:
    return language_model.LEVEL_VALUES[int(math.log(count) / math.log(language_model.BASE) + 1e-9)] if count else 0.5


def scores_by_hand(learned: list, text: str | None) -> tuple[float, float]:
    word, pair = Counter(), Counter()
    for t in learned:
        tokens = token_list(t)
        word.update(tokens)
        pair.update(zip(["\n", *tokens], tokens))
    once = Counter(a for (a, _), n in pair.items() if n == 1)
    everything, base, score = word.total() + len(word) + 1, 0.0, 0.0
    tokens = token_list(text)
    for a, b in zip(["\n", *tokens], tokens):
        base += math.log10((word[b] + 1) / everything)
        context = estimate(word[a])
        if pair[a, b] > 1:
            score += math.log10(min(1, estimate(pair[a, b]) / (context + 0.5)))
        else:
            left = min(1, estimate(once[a]) / (context + 0.5)) if context >= 1 else 1
            score += math.log10(left * (estimate(word[b]) + 1) / everything)
    return base, score


@pytest.mark.parametrize("entry_bits, part_slices", [(8, 64), (60_000, 64), (60_000, 1)])
def test_scores_equal_those_of_plain_counts(spark, entry_bits, part_slices):
    learned = [said(n, 60) for n in range(40)] + [None, "", "Once only", said(0, 60)]
    asked = [said(90, 50), "unknown words here", None, "", said(1, 60), said(1, 60), "te " * 3000]
    rows = lambda texts: spark.createDataFrame([(n // 2, t, "own column") for n, t in enumerate(texts)], "doc_id int, text string, location string")
    model = language_model.fit(rows(learned), part_slices=part_slices, entry_bits=entry_bits)
    assert (model.parts > 1) == (part_slices == 1)
    assert (model.total, model.distinct) == (sum(len(token_list(t)) for t in learned), len({w for t in learned for w in token_list(t)}))
    found = sorted((r.doc_id, r.n_tokens, r.base_score, r.score) for r in language_model.score(rows(asked), model).collect())
    wanted = sorted((n // 2, len(token_list(t)), *scores_by_hand(learned, t)) for n, t in enumerate(asked))
    assert [r[:2] for r in found] == [r[:2] for r in wanted]
    assert np.allclose([r[2:] for r in found], [r[2:] for r in wanted])
    assert language_model.score(rows(asked).filter("false"), model).count() == 0


def test_rare_words_have_exact_counts(spark):
    docs = spark.createDataFrame([(1, "a b b"), (2, "b c")], "doc_id int, text string")
    model = language_model.fit(docs)
    model.frequent = tuple(x[:0] for x in model.frequent)  # all words are looked up by the join
    found = {r.doc_id: (r.n_known, r.base_score) for r in language_model.score(docs.union(docs.selectExpr("3", "'b zz'")), model).collect()}
    assert found == {n: (known, pytest.approx(scores_by_hand(["a b b", "b c"], t)[0])) for n, known, t in ((1, 4, "a b b"), (2, 3, "b c"), (3, 2, "b zz"))}


def test_model_of_nothing(spark):
    docs = spark.createDataFrame([(1, "a b b")], "doc_id int, text string")
    row = language_model.score(docs, language_model.fit(docs.filter("false"))).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (4, 0, 0) and np.isfinite(row.score)


def test_held_out_texts_are_likelier_by_the_model(spark):
    docs = spark.createDataFrame([(n, said(n, 80)) for n in range(400)], "doc_id int, text string")
    model = language_model.fit(docs.filter("doc_id < 300"))
    found = language_model.score(docs.filter("doc_id >= 300"), model).collect()
    assert len(found) == 100 and all(r.score > r.base_score + 10 for r in found)


def test_a_missing_key_costs_the_filter_hardly_more_than_one_bit():
    class Counted:
        """Bits that count how often they are read."""

        def __init__(self, bits):
            self.bits, self.reads = bits, 0

        def __len__(self):
            return len(self.bits)

        def __getitem__(self, at):
            self.reads += at.size
            return self.bits[at]

        take = __getitem__

    rng = np.random.default_rng(3)
    known, missing = rng.integers(0, 2**62, (2, 20_000))
    level = rng.integers(1, 6, len(known))
    entries = pa.table({"part": np.zeros(len(known), int), "slice": np.zeros(len(known), int), "key": known, "level": level})
    bits = Counted(np.frombuffer(language_model.fill(entries)["bits"][0].as_py(), np.uint8))
    count_filter = language_model.CountFilter(bits)
    found = count_filter.levels(known)
    assert (found >= level).all() and (found == level).mean() > 0.99
    bits.reads = 0
    assert (count_filter.levels(missing) == 0).mean() > 0.99 and bits.reads < 1.5 * len(missing)


def test_long_and_short_words_have_hashes_of_their_own():
    words = [b"a" * n for n in range(1, 40)] + [b"b" + b"a" * n for n in range(39)] + [b"a" * n + b"b" for n in range(1, 39)]
    ends = np.cumsum([len(w) for w in words])
    starts = ends - [len(w) for w in words]
    together = word_hashes(np.frombuffer(b"".join(words), np.uint8), starts, ends)
    alone = [word_hashes(np.frombuffer(w, np.uint8), np.array([0]), np.array([len(w)]))[0] for w in words]
    assert len(set(alone)) == len(set(words)) and together.tolist() == alone
