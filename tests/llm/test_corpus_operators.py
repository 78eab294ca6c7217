"""Text-corpus operators against brute-force versions, on small rows made up here."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from martforge.llm import bpe, decontaminate, exact_dedup, near_dedup, secret_scan, suffix_dedup, toxicity
from martforge.llm.components import components
from martforge.llm.preference_chats import preference_turns
from martforge.llm.shared import BATCH_BYTES, written
from martforge.llm.url_filters import judge

WORDS = ("river stone cloud amber quiet lantern orbit velvet meadow copper signal harbor winter paper violet engine "
         "garden mirror thunder basil canyon feather puzzle rocket saddle timber walnut yonder zephyr ember").split()


def prose(seed: int, size: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(size))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Ids with texts: copies, near copies, shared passages, nulls, empty and long texts, repeated and null ids."""
    base, passage = prose(1, 120), prose(2, 30)
    near = base.replace(" ", "  ", 3).split()
    near[60] = "changed"
    return [(1, base), (2, base.replace(" ", "\n ")), (3, " ".join(near)), (4, None), (5, ""), (6, " "), (7, prose(3, 90)),
            (8, f"{prose(4, 50)} {passage} {prose(5, 50)}"), (9, f"{prose(6, 40)} {passage}"), (9, f"{prose(6, 40)} {passage}"),
            (None, base), (10, "two words"), (11, prose(7, 20_000)), (12, "é" * 60), (13, "é" * 60 + "x")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "own column", "own column") for i, t in texts]
    return spark.createDataFrame(rows, "doc_id bigint, text string, location string, kept string")


def brute_copies(texts):
    norm = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for _, t in texts]
    return sorted((repr(i), min((j for (j, _), m in zip(texts, norm) if m == n and j is not None), default=None), norm.count(n),
                   hashlib.sha256(n.encode()).hexdigest()) for (i, _), n in zip(texts, norm))


def test_exact_copies(docs, texts):
    rows = exact_dedup.exact_copies(docs).collect()
    assert sorted((repr(r.doc_id), r.keep_id, r.group_size, r.text_sha256) for r in rows) == brute_copies(texts)
    assert sum(r.kept for r in rows) == len({r.text_sha256 for r in rows})
    stay = exact_dedup.drop_copies(docs)
    assert stay.columns == docs.columns
    assert stay.count() == len({r.text_sha256 for r in rows})
    assert exact_dedup.exact_copies(docs.filter("false")).count() == 0


def test_state_outlives_a_call(spark, scratch_dir):
    first, second = (spark.createDataFrame([(i, "same text")], "doc_id bigint, text string") for i in (1, 2))
    exact_dedup.exact_copies(first, state=scratch_dir).collect()
    row = exact_dedup.exact_copies(second, state=scratch_dir).first()
    assert (row.keep_id, row.group_size, row.kept) == (1, 2, False)


def test_signatures_estimate_weighted_similarity():
    draw = np.random.default_rng(0)
    shingle = draw.integers(0, 2**44, 300).astype(np.uint64)
    a = draw.integers(1, 9, 300)
    b = np.where(draw.random(300) < 0.3, draw.integers(1, 9, 300), a)
    zero = np.zeros(300, np.int64)
    agree = (near_dedup.signatures(zero, shingle, a, 1, 4000) == near_dedup.signatures(zero, shingle, b, 1, 4000)).mean()
    assert abs(agree - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.04


def test_marks_rule_out_unlike_texts_only(spark):
    draw = np.random.default_rng(1)
    text = draw.random((1, 160))
    other = lambda changed: np.where(np.arange(160) < changed, draw.random((1, 160)), text)
    marks = [near_dedup.signature_marks(x)[0].tolist() for x in (text, other(0), other(40), other(100))]
    rows = spark.createDataFrame([(marks[0], m) for m in marks[1:]], "a array<bigint>, b array<bigint>")
    passed = rows.select(near_dedup.may_match(F.col("a"), F.col("b"), 160, 0.8)).collect()
    assert [r[0] for r in passed] == [True, True, False]


def similarity(a: str, b: str) -> float:
    def shingles(text: str) -> Counter:
        words = text.split()
        return Counter(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1))))

    x, y = shingles(a), shingles(b)
    return (x & y).total() / max((x | y).total(), 1)


def test_comparison_counts_repeated_shingles():
    groups = [[prose(1, 60), prose(1, 50), prose(1, 60) + " " + prose(1, 30), "", "river"], ["", "", prose(2, 9)],
              ["river " * 40, "river " * 30, prose(3, 20)]]
    rows = [(n, k > 0, text) for n, group in enumerate(groups) for k, text in enumerate(group)]
    wanted = []
    for first, *others in groups:
        wanted += [similarity(first, t) for t in others]
    name = pa.array([str(n).encode() for n, _, _ in rows])
    batch = pa.record_batch([name, name, pa.array([r[1] for r in rows]), pa.array([r[2] for r in rows])],
                            names=["centre", "node", "is_text", "text"])
    for parts in ([batch], [batch.slice(0, 2), batch.slice(2)]):  # a centre may lie in an earlier batch
        found = [x for out in near_dedup.compare(iter(parts)) for x in out.column("similarity").to_pylist()]
        assert found == pytest.approx(wanted)


def test_near_duplicates(docs):
    rows = near_dedup.near_duplicates(docs).collect()
    classes = {(r.doc_id, r.class_id) for r in rows}
    assert len(rows) == docs.count()
    assert {(1, 1), (2, 1), (3, 1), (None, 1), (4, 4), (5, 4), (7, 7), (8, 8), (9, 9), (11, 11)} <= classes
    assert near_dedup.near_duplicates(docs.filter("false")).count() == 0


def test_link_through_a_matched_text_counts(spark):
    words = [f"word{n}" for n in range(400)]
    changed = lambda places: " ".join(f"other{n}" if n in places else w for n, w in enumerate(words))
    # made-up copies: the second text is like the first, the third only like the second
    both, last = {50, 100, 150}, {200, 250, 300, 350, 20, 75, 225}
    chain = [changed(set()), changed(both), changed(both | last)]
    assert [round(similarity(chain[i], chain[j]), 2) for i, j in ((0, 1), (1, 2), (0, 2))] == [0.93, 0.84, 0.78]
    node = lambda n: bytes([n])
    texts = spark.createDataFrame([(node(n), t) for n, t in enumerate(chain)], "node binary, text string")
    buckets = spark.createDataFrame([(7, node(n), 10 - n, [0] * 10) for n in range(3)],
                                    "bucket bigint, node binary, weight bigint, marks array<bigint>")
    labels = near_dedup.linked(buckets, texts, 160, 0.8).collect()
    assert {(bytes(r.node), bytes(r.label)) for r in labels} == {(node(n), node(0)) for n in range(3)}


def test_components(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)]
    labels = components(spark.createDataFrame(edges, "a int, b int"))
    assert {tuple(r) for r in labels.collect()} == {(i, 0) for i in range(21)} | {(i, 100) for i in range(100, 140)}


def test_bpe_equals_the_tokenizers_library(docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    codec = bpe.Codec(bpe.read_vocabulary())
    draw, letters = random.Random(5), "abcdeth ing'ré  \n\t\r\x1c\x85 0123½中🙂!?-_tion ation the"
    made = ["".join(draw.choice(letters) for _ in range(draw.randint(0, 40))) for _ in range(3000)]
    for text in [*made, "a<|endoftext|>b", ""]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert codec.encode(text).tolist() == ids
        assert codec.decode(np.array(ids, int)) == library.decode(ids, skip_special_tokens=False)
    tokens = bpe.encoded_documents(docs, bpe.read_vocabulary())
    wanted = sorted(map(repr, docs.selectExpr("doc_id", "coalesce(text, '') text").collect()))
    alone = bpe.encoded_documents(docs, bpe.read_vocabulary()).select("doc_id", bpe.decode(F.col("ids"), bpe.read_vocabulary()).alias("text"))
    assert sorted(map(repr, tokens.select("doc_id", F.col("decoded").alias("text")).collect())) == wanted
    assert sorted(map(repr, alone.collect())) == wanted
    assert bpe.encoded_documents(docs.filter("false"), bpe.read_vocabulary()).count() == 0


def test_token_ids_decode_to_the_text(spark):
    texts = ["", "two  words\n", "é 🙂 river"]
    docs = spark.createDataFrame([(n, t, "en", "made up") for n, t in enumerate(texts)], "doc_id bigint, text string, lang string, source string")
    found = corpus_pipeline.as_tokens(spark, docs, "").collect()
    assert {r.doc_id: r.decoded_sha256 for r in found} == {n: hashlib.sha256(t.encode()).hexdigest() for n, t in enumerate(texts)}


def test_benchmark_items_with_other_values(spark):
    asked = spark.createDataFrame([(9, "Then we saw how Ann ran 7 miles in 30 minutes and later Ann walked home to rest by the old mill.")],
                                  "item_id bigint, text string")
    held = spark.createDataFrame(
        [(1, "Before it. Then we saw how Tom ran 5 km in 20 minutes and later Tom walked home to rest by the old mill. After"),
         (2, "Then we saw how Tom ran 5 km in 20 minutes and later Bob walked home to rest by the old mill."),
         (3, None), (4, ""), (5, prose(8, 300))], "doc_id bigint, text string")
    found = decontaminate.contaminated(held, asked).collect()
    assert [(r.doc_id, r.item_id, r.same_values) for r in found] == [(1, 9, False)]
    assert decontaminate.contaminated(held, asked.filter("false")).count() == 0


def test_benchmark_items_with_null_or_shared_ids(spark):
    items = [(None, prose(21, 20)), (1, prose(22, 20)), (1, prose(23, 20)), (2, prose(23, 20)), (3, None)]
    asked = spark.createDataFrame(items, "item_id bigint, text string")
    held = spark.createDataFrame([(n, f"{prose(30 + n, 30)} {prose(21 + n, 20)} {prose(40 + n, 30)}") for n in range(4)],
                                 "doc_id bigint, text string")
    found = decontaminate.contaminated(held, asked).collect()
    assert sorted((r.doc_id, repr(r.item_id)) for r in found) == [(0, "None"), (1, "1"), (2, "1"), (2, "2")]


def test_short_benchmark_items_word_for_word(spark):
    items = ["What is 12 + 7 * 3 - 45?", "Name the largest ocean", "Paris lies on which long river?"]
    asked = spark.createDataFrame([*enumerate(items)], "item_id bigint, text string")
    held = spark.createDataFrame([(n, f"{prose(50 + n, 30)}, {text} {prose(60 + n, 30)}") for n, text in enumerate(
        [*items, "What is 12 + 7 * 3 - 46?", "Name the largest", "Paris lies on which short river?"])], "doc_id bigint, text string")
    found = decontaminate.contaminated(held, asked).collect()
    assert sorted((r.doc_id, r.item_id, r.coverage, r.same_values) for r in found) == [(n, n, 1.0, True) for n in range(3)]


def test_capture_is_judged_by_the_list_of_its_day(spark):
    entries = spark.createDataFrame([("bad.org", True, "2025-02-01"), ("bad.org", False, "2025-04-01"), ("bad.org/ok", False, "2025-01-01"),
                                     (None, True, "2025-01-01")], "pattern string, blocked boolean, since string")
    pages = [(1, "http://www.Bad.org/x", "2025-03-01"), (2, "http://bad.org/x", "2025-01-15"), (3, "http://bad.org/x", "2025-04-01"),
             (4, "http://bad.org/ok/y?z", "2025-03-01"), (5, "http://notbad.org", "2025-03-01"), (6, None, None), (7, "no url", "2025-03-01")]
    captures = spark.createDataFrame(pages, "page_id bigint, url string, fetched string")
    assert {r.page_id for r in judge(captures, entries).collect() if r.blocked} == {1}
    assert judge(captures, entries.filter("false")).filter("not blocked").count() == len(pages)


def test_toxicity_on_held_out_rows(spark):
    draw = random.Random(3)
    rows = []
    for i in range(1200):  # made-up texts; toxic ones hold one of three invented insults
        toxic = i % 5 == 0
        rows.append((i, f"{prose(i, 40)} {draw.choice(['grubface', 'mudbrain', 'slimehead']) if toxic else ''}", int(toxic)))
    both = spark.createDataFrame([*rows, (None, None, None), (5000, "", 0)], "doc_id bigint, text string, toxic int")
    hidden = toxicity.held_out(F.col("doc_id"))
    model = toxicity.fit(both.select("doc_id", "text"), both.filter(~hidden).select("doc_id", "toxic"))
    scored = both.filter(hidden).select("toxic", toxicity.score(F.col("text"), model).alias("score")).collect()
    assert np.mean([(r.score >= toxicity.THRESHOLD) == bool(r.toxic) for r in scored]) > 0.97


def luhn(number: str) -> bool:
    doubled = [int(c) * (1 + n % 2) for n, c in enumerate(reversed(number))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def found_by(text: str, rules: list, by_start: bool) -> str:
    spans = [(m.start(), n, m.end(), kind) for n, (kind, pattern, valid) in enumerate(rules)
             for m in re.finditer(pattern, text) if valid(m)]
    spans.sort(key=lambda s: s[:2] if by_start else (s[1], s[0]))
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)


def test_random_string_is_a_secret_and_a_name_is_not(spark):
    # both strings are made up for the test
    rows = spark.createDataFrame([(1, "use kR7vQ2mXz9LpT4wYb8NcF3hJd6GsA1eU5o here"), (2, "see report_report_report_2024_report"), (3, None)],
                                 "doc_id bigint, text string")
    found = {r.doc_id: len(r.spans) for r in secret_scan.secrets(rows, 2.0).collect()}
    assert found == {1: 1, 2: 0, 3: 0}


def test_long_random_strings_are_secrets(spark):
    # random strings made up for the test
    draw, upper, lower = random.Random(11), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    kinds = [(upper + lower + "0123456789+/", 2400), (upper + lower + "0123456789-_", 2400), (upper + lower + "0123456789", 2000),
             (upper + "234567", 600), (lower + "234567", 600), ("0123456789ABCDEF", 128)]
    rows = [(n, f"use {''.join(draw.choices(alphabet, k=size))} here") for n, (alphabet, size) in enumerate(kinds)]
    found = secret_scan.secrets(spark.createDataFrame(rows, "doc_id bigint, text string"), 2.0).collect()
    assert {r.doc_id: [s.end - s.start for s in r.spans] for r in found} == {n: [size] for n, (_, size) in enumerate(kinds)}


def test_repeated_passages(docs, texts):
    first: dict[bytes, int] = {}
    for i, text in sorted(((2**63 if i is None else i, t or "") for i, t in texts)):
        data = text.encode()
        for k in range(len(data) - 49):
            first.setdefault(data[k:k + 50], i)
    expected = []
    for i, text in texts:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 49):
            if first[data[k:k + 50]] < (2**63 if i is None else i):
                gone[k:k + 50] = True
        expected.append((repr(i), len(data), int(gone.sum()), bytes(np.frombuffer(data, np.uint8)[~gone])))
    found = suffix_dedup.without_repeats(docs).collect()
    assert sorted((repr(r.doc_id), r.n_bytes, r.n_removed, bytes(r.kept)) for r in found) == sorted(expected)


def test_a_common_passage_is_sent_once_a_chunk(spark):
    """Made-up texts, a third of which share one passage: few of its suffixes are exchanged, all copies but one go."""
    passage = prose(50, 40)
    rows = [(n, f"{prose(100 + n, 20)} {passage} {prose(900 + n, 20)}" if n % 3 == 0 else prose(100 + n, 50)) for n in range(600)]
    found = suffix_dedup.without_repeats(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)).collect()
    assert {r.doc_id for r in found if r.n_removed} == {n for n in range(3, 600, 3)}
    assert all(r.n_removed >= len(passage) for r in found if r.n_removed)
    batch = pa.record_batch({"id": pa.array(range(600)), "key": pa.array(range(600)), "text": [t for _, t in rows]})
    every = np.full(suffix_dedup.ANCHOR_BITS // 8, 255, np.uint8)
    runs = [r for b in suffix_dedup.suffix_runs(every, 1)(iter([batch])) for r in b.to_pylist()]
    numbers = lambda name, settled: [int(x) for r in runs if (r["ends"] is not None) == settled for x in np.frombuffer(r[name], np.int64)]
    assert set(numbers("keys", True)) == set(range(3, 600, 3))
    begin = {n: text.index(passage) for n, text in rows if n % 3 == 0}
    inside = {n for n, at in zip(numbers("ids", False), numbers("at", False))
              if n in begin and begin[n] + 34 <= at <= begin[n] + len(passage) - 50}
    assert inside == {0}


def test_merge_of_front_coded_runs():
    draw = random.Random(1)
    runs = [sorted(bytes(draw.choice(b"ab") for _ in range(8)) for _ in range(draw.randint(0, 9))) for _ in range(7)]
    shared = lambda a, b: len(os.path.commonprefix([a, b]))
    coded = [[(shared(run[n - 1], t) if n else 0, t) for n, t in enumerate(run)] for run in runs]
    order, known = suffix_dedup.merge(coded)
    merged = [runs[run][at] for run, at in order]
    assert merged == sorted(t for run in runs for t in run)
    assert known[1:] == [shared(a, b) for a, b in zip(merged, merged[1:])]


def test_preference_pairs_share_their_prompt(spark):
    # made-up chat turns
    rows = [(1, p, n, "assistant" if n % 2 else "user", t) for p, said in ((True, ["hi", "hello", "why", "so"]), (False, ["hi", "hello", "why", "no"]))
            for n, t in enumerate(said)] + [(2, True, 0, "user", "alone"), (3, True, 0, None, None), (3, False, 0, None, None)]
    found = preference_turns(spark.createDataFrame(rows, "pair_id int, preferred boolean, turn int, role string, text string")).collect()
    assert sorted((r.pair_id, r.part, r.turn) for r in found) == [(1, "chosen", 3), (1, "prompt", 0), (1, "prompt", 1), (1, "prompt", 2), (1, "rejected", 3)]
    assert {r.part: r.rendered[r.learn_from:r.learn_to] for r in found if r.learn_from} == {"chosen": "so<|end|>", "rejected": "no<|end|>"}


def test_near_duplicates_lose_no_link_of_all_pairs(spark):
    """Made-up texts: families of copies with growing changes, and many texts around one common passage."""
    draw, texts = random.Random(12), []
    for family in range(12):
        words = prose(200 + family, draw.choice([40, 90, 160])).split()
        for changes in range(6):
            copy = list(words)
            for at in draw.sample(range(len(words)), changes * len(words) // 160):
                copy[at] = f"new{draw.randrange(10**6)}"
            texts.append(" ".join(copy))
    texts += [f"{prose(300, 60)} {prose(400 + n, 12)}" for n in range(40)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")
    found = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs).collect()}
    links = [(a, b) for a in range(len(texts)) for b in range(a) if similarity(texts[a], texts[b]) >= 0.8]
    wanted = list(range(len(texts)))
    for _ in texts:
        for a, b in links:
            wanted[a] = wanted[b] = min(wanted[a], wanted[b])
    assert links and found == dict(enumerate(wanted))


def test_similar_texts_share_a_rare_shingle(spark):
    texts = [prose(n // 3, 60) + " " + prose(500 + n, 6) + " river" * (n % 7) for n in range(60)]
    rows = spark.createDataFrame([(str(n).encode(), t) for n, t in enumerate(texts)], "node binary, text string")
    found = near_dedup.rare_keys(rows, 0.8).collect()
    keys = {(n, leads): {r.key for r in found if int(r.node) == n and r.leads >= leads} for n in range(60) for leads in (False, True)}
    sizes = [max(len(t.split()) - 4, 1) for t in texts]
    close = [(a, b) for a in range(60) for b in range(60) if a != b and sizes[a] <= sizes[b] and similarity(texts[a], texts[b]) >= 0.8]
    assert close and all(keys[a, True] & keys[b, False] for a, b in close)


def test_written_tables_pass_long_texts_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.nbytes])], names=["size"])

    texts = spark.range(0, 200, 1, 1).select(F.repeat(F.lit("word "), 20_000).alias("text"))
    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    found = [r["size"] for r in written(texts.mapInArrow(sizes, "size bigint"), "sizes").collect()]
    assert sum(found) >= 20_000_000 and max(found) < 2 * BATCH_BYTES
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == before


def test_encoder_tables_do_not_stay_in_a_worker_that_makes_signatures():
    bpe.codec(bpe.read_vocabulary())
    assert bpe.codec.cache_info().currsize
    assert not [*near_dedup.sketcher(32, 5)(iter([]))]
    assert not bpe.codec.cache_info().currsize


def test_encoder_remembers_a_bounded_number_of_each_kind():
    text = " ".join(f"unheard{n}of_word{n * 7919}" for n in range(500))
    codec = bpe.Codec(bpe.read_vocabulary(), remembered=20)
    assert codec.encode(text).tolist() == bpe.Codec(bpe.read_vocabulary()).encode(text).tolist()
    assert len(codec.words) + len(codec.earlier_words) <= 20 and len(codec.known) + len(codec.earlier) <= 20
    assert len(codec.compatible) <= 20
