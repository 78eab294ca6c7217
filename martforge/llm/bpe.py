"""Byte-pair encoding and decoding of documents with a given vocabulary.

The encoder does not replay merges. An Aho-Corasick automaton finds the longest
vocabulary token at every byte of a word. The encoder walks these tokens from
left to right and accepts one only if the pair with its left neighbour is
compatible, that is, if merging the two by rank would leave both whole. Where
no token fits, it steps back and tries a shorter one. Each position fails at
most once, so the work is linear in the length of the word, and the result is
exactly that of the merges. Decoding copies each token's bytes by an offset
table.
"""

from __future__ import annotations

import json
import os
import re
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.shared import kept_by_worker
from martforge.llm.words import text_lists
from martforge.sources.tables import read_table

#: How byte-level vocabularies split text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                      r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
BLANK = re.compile(r" (?=\S)")
#: How many pieces of text, words and pairs of tokens a worker remembers, of each kind.
REMEMBERED = 200_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file: printable ones for themselves, others from U+0100."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


class Codec:
    """Encoder and decoder for one byte-level BPE vocabulary (the text of a ``tokenizer.json`` file)."""

    def __init__(self, vocabulary: str, remembered: int = REMEMBERED):
        file = json.loads(vocabulary)
        letters, ids = byte_letters(), file["model"]["vocab"]
        special = {t["content"]: t["id"] for t in file["added_tokens"]}
        tokens = {i: bytes(letters[c] for c in t) for t, i in ids.items() if t not in special}
        self.tokens = tokens
        self.ids = {t.decode("latin-1"): i for i, t in tokens.items()}
        pairs = [tuple(m.split(" ") if isinstance(m, str) else m) for m in file["model"]["merges"]]
        self.ranks = {ids[a] << 32 | ids[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.parts = {ids[a + b]: (rank, ids[a], ids[b]) for rank, (a, b) in enumerate(pairs)}
        self.special = special
        self.stops = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self.automaton = ahocorasick.Automaton()
        for token, i in self.ids.items():
            self.automaton.add_word(token, (len(token), i))
        self.automaton.make_automaton()
        #: For each token the next shorter one that begins it.
        self.shorter = {i: next(((n, self.ids[t[:n]]) for n in range(len(t) - 1, 0, -1) if t[:n] in self.ids), None)
                        for t, i in self.ids.items()}
        whole = tokens | {i: t.encode() for t, i in special.items()}
        table = [whole.get(i, b"") for i in range(max(whole) + 1)]
        self.lengths = np.array([len(t) for t in table])
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(table), np.uint8)
        #: Whether two tokens can be neighbours, by the number that both make together.
        self.compatible: dict[int, bool] = {}
        self.remembered = remembered
        #: Tokens of the words and of the pieces of text met lately, and of those met before them.
        self.words: dict[str, bytes] = {}
        self.earlier_words: dict[str, bytes] = {}
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether two neighbours survive merging: no merge across their border comes first.

        Undo the later of the two last merges step by step. At each step the
        tokens that touch at the border must not have a merge that ranks before
        the one just undone.
        """
        ranks, parts, single = self.ranks, self.parts, (-1, -1, -1)
        a, b, next_rank = left, right, float("inf")
        parts_a, parts_b = parts.get(a, single), parts.get(b, single)
        while True:
            rank = ranks.get(a << 32 | b)
            if rank is not None and rank < next_rank:
                return False
            if parts_a[0] < 0 and parts_b[0] < 0:
                return True
            # of equal merges the left one happens first, so the right one is undone first
            if parts_a[0] > parts_b[0]:
                next_rank, a = parts_a[0], parts_a[2]
                parts_a = parts.get(a, single)
            else:
                next_rank, b = parts_b[0] + 0.5, parts_b[1]
                parts_b = parts.get(b, single)

    def encode_word(self, word: str) -> list[int]:
        """Tokens of one word, given as one character per byte."""
        compatible, shorter, longest = self.compatible, self.shorter, self.automaton.iter_long
        path: list[int] = []
        dead: set[int] = set()
        size, at, left = len(word), 0, -1
        match = next(longest(word))[1] if word else None
        while at < size:
            while match:
                length, token = match
                if at + length not in dead:
                    if left < 0:
                        break
                    pair = left << 32 | token
                    apart = compatible.get(pair)
                    if apart is None:
                        if len(compatible) >= self.remembered:
                            compatible.clear()
                        apart = compatible[pair] = self.stay_apart(left, token)
                    if apart:
                        break
                match = shorter[token]
            if match:
                path.append(token)
                at, left = at + length, token
                if at < size:
                    match = next(longest(word, at))[1]  # the longest token that starts here
            else:
                dead.add(at)
                match = shorter[path.pop()]
                at -= len(self.tokens[left])
                left = path[-1] if path else -1
        return path

    def encode_piece(self, piece: str) -> bytes:
        """Tokens of a stretch of text as 32-bit integers."""
        tokens, known = [], self.words
        for word in WORDS.findall(piece):
            found = known.get(word)
            if found is None:
                if len(known) >= self.remembered // 2:
                    self.earlier_words, self.words = known, {}
                    known = self.words
                found = self.earlier_words.get(word)
                if found is None:
                    found = array("i", self.encode_word(word.encode("utf-8", "surrogatepass").decode("latin-1"))).tobytes()
                known[word] = found
            tokens.append(found)
        return b"".join(tokens)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; the strings of special tokens become their ids.

        No word reaches across a blank that is followed by another character
        than white space, so the text is cut there and each piece looked up
        among those met before.
        """
        out: list[bytes] = []
        start = 0
        for stop in [*self.stops.finditer(text), None]:
            first, *rest = BLANK.split(text[start:stop.start() if stop else len(text)])
            out.append(self.encode_piece(first))
            for piece in rest:
                found = self.known.get(piece)
                if found is None:
                    if len(self.known) >= self.remembered // 2:
                        self.earlier, self.known = self.known, {}
                    found = self.earlier.get(piece)
                    if found is None:
                        found = self.encode_piece(f" {piece}")
                    self.known[piece] = found
                out.append(found)
            if stop:
                out.append(array("i", [self.special[stop[0]]]).tobytes())
                start = stop.end()
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are no UTF-8 become U+FFFD."""
        lengths = self.lengths[ids]
        first = np.cumsum(lengths) - lengths
        place = np.arange(int(lengths.sum())) + np.repeat(self.offsets[ids] - first, lengths)
        return self.data[place].tobytes().decode("utf-8", "replace")


@kept_by_worker
def codec(vocabulary: str, remembered: int = REMEMBERED) -> Codec:
    return Codec(vocabulary, remembered)


def _lists(found: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, found)], dtype=np.int64).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([*found, np.zeros(0, np.int32)]))


def encode(text: Column, vocabulary: str) -> Column:
    """Token ids of each text as an array column; null counts as empty."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        known = codec(vocabulary)
        return _lists([known.encode(t) for part in text_lists(texts) for t in part])

    return ids(text)


def decode(ids: Column, vocabulary: str) -> Column:
    """The text of each array of token ids, special tokens included."""

    @F.arrow_udf("string")
    def text(rows: pa.Array) -> pa.Array:
        known, offsets, values = codec(vocabulary), rows.offsets.to_numpy(), rows.values.to_numpy()
        return pa.array([known.decode(values[a:b]) for a, b in zip(offsets, offsets[1:])], pa.string())

    return text(ids)


def encode_and_decode(text: Column, vocabulary: str, remembered: int = REMEMBERED) -> Column:
    """The token ids of each text and the text they decode to, as a struct of ``ids`` and ``decoded``.

    With a smaller number of ``remembered`` words, workers take less memory and more time.
    """

    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def both(texts: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()  # else the buffers of earlier batches stay with the worker
        known = codec(vocabulary, remembered)
        found = [known.encode(t) for part in text_lists(texts) for t in part]
        decoded = pa.array([known.decode(ids) for ids in found], pa.string())
        return pa.StructArray.from_arrays([_lists(found), decoded], names=["ids", "decoded"])

    return both(text)


def read_vocabulary(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The text of a byte-level BPE ``tokenizer.json``; ``folder`` defaults to the TOKENIZER_DIR setting."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encoded_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode it again: ``doc_id``, ``ids``, ``n_tokens`` and ``decoded``.

    Null and empty texts have no tokens. The result has one row per input row,
    repeated ones included. An empty table gives no rows. Other columns are not
    read.
    """
    return (docs.select(F.col(id_col).alias("doc_id"), encode_and_decode(F.col(text_col), vocabulary).alias("found"))
            .select("doc_id", "found.ids", F.size("found.ids").cast("long").alias("n_tokens"), "found.decoded"))


def bpe_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the number of tokens and digests of the token ids and of the text decoded from them."""
    tokens = encoded_documents(read_table(spark, data_dir, "documents"), read_vocabulary())
    return tokens.select("doc_id", "n_tokens",
                         F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))
