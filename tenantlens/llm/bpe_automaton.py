"""Byte-level BPE encoding and decoding with a tokenization automaton.

The automaton reads token labels and accepts exactly the token sequences that BPE
produces. It starts as a single state that allows every byte after every byte. The
merges then extend it one by one. The gadget of a merge (u, v) -> w

* removes the arc v from the state reached by u, since u v would now be merged;
* adds an arc w wherever u may still be read;
* lets w lead to a copy of the state that v leads to.

A state is thus known by the token last read, and an arc by the gadgets of its two
tokens. ``Automaton`` keeps the gadgets as tables and stores every arc that it has
resolved, so encoding is a walk through tables: at each position of a word, exactly
one arc continues the accepted sequence. Decoding emits the arc labels.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Words whose tokens a task remembers; beyond that it starts again with none.
REMEMBERED_WORDS = 800_000

_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?{L}+| ?{N}+| ?[^{s}{l}{n}]+|[{s}]+(?![^{s}])|[{s}]+"
_SPACES = r"\t-\r \x85\xa0"
_LETTERS, _NUMBERS = "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff", "0-9\xb2\xb3\xb9\xbc-\xbe"
#: Texts within Latin-1 are split by plain character ranges, which is faster.
SPLIT_LATIN = re.compile(_SPLIT.format(L=f"[{_LETTERS}]", N=f"[{_NUMBERS}]", l=_LETTERS, n=_NUMBERS, s=_SPACES))
SPLIT_ANY = regex.compile(_SPLIT.format(L=r"\p{L}", N=r"\p{N}", l=r"\p{L}", n=r"\p{N}", s=r"\p{White_Space}"))


def is_latin(text: str) -> bool:
    """Whether all characters are below U+0100."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


def byte_of_character() -> dict[str, int]:
    """The byte that each printable stand-in character of a byte-level vocabulary means.

    Printable bytes stand for themselves; the others take the characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Automaton:
    """Tokenization automaton of a byte-level BPE vocabulary."""

    def __init__(self, labels: dict[int, bytes], merges: list[tuple[bytes, bytes]], special: dict[str, int] | None = None):
        """``labels`` are the bytes of each id, ``merges`` in order of priority (one for each longer token), ``special`` texts that are tokens as they stand."""
        self.labels = dict(labels)
        self.ids = {label: k for k, label in labels.items()}
        self.special = dict(special or {})
        self.labels.update({k: text.encode() for text, k in self.special.items()})
        self.made: dict[int, tuple[int, int, int]] = {}
        self.removed: dict[tuple[int, int], int] = {}
        for step, (u, v) in enumerate(merges):
            self._add_gadget(step, self.ids[u], self.ids[v], self.ids[u + v])
        # Tokens that no merge can ever produce are not arcs.
        self.ids = {label: k for label, k in self.ids.items() if len(label) == 1 or k in self.made}
        #: Ids of tokens by their bytes; -1 for bytes that only begin longer tokens.
        self.starts = dict.fromkeys((label[:k] for label in self.ids for k in range(1, len(label))), -1) | self.ids
        self.arcs: dict[tuple[int, int], bool] = {}
        self.words: dict[str, tuple[int, ...]] = {}
        self._special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

    @classmethod
    def from_file(cls, path: str) -> Automaton:
        """Compile the merges of a tokenizers JSON file."""
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        table = byte_of_character()
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        as_bytes = lambda text: bytes(table[c] for c in text)
        labels = {k: as_bytes(text) for text, k in content["model"]["vocab"].items() if text not in special}
        merges = [m if isinstance(m, list) else m.split(" ") for m in content["model"]["merges"]]
        return cls(labels, [(as_bytes(u), as_bytes(v)) for u, v in merges], special)

    def _add_gadget(self, step: int, u: int, v: int, w: int) -> None:
        if self._resolve(u, v):
            self.removed[u, v] = step
            self.made[w] = step, u, v

    def _resolve(self, last: int, token: int) -> bool:
        """Whether the state reached by ``last`` has an arc ``token``."""
        until = float("inf")  # gadgets before this step count
        while True:
            if self.removed.get((last, token), until) < until:
                return False
            of_last, of_token = self.made.get(last), self.made.get(token)
            if of_last is None and of_token is None:
                return True
            if of_last is None or of_token and of_token[0] >= of_last[0]:
                # The arc was added where the first part was allowed, after the gadget's own removal.
                until, token = of_token[0] + 1, of_token[1]
            else:
                # The state was copied from that of the second part, before the removal.
                until, last = of_last[0], of_last[2]

    def _walk(self, word: bytes) -> tuple[int, ...]:
        """Tokens of one pre-split word.

        Each place in a word is reached by exactly one accepted sequence, so its last token is all there is to remember.
        """
        tokens, arcs, size = self.starts, self.arcs, len(word)
        last, came = [-1] * (size + 1), [0] * (size + 1)
        for begin in range(size):
            state = last[begin]
            if state < 0 < begin:
                raise ValueError("the vocabulary lacks a byte")
            for end in range(begin + 1, size + 1):
                token = tokens.get(word[begin:end])
                if token is None:  # no longer token begins like this
                    break
                if token >= 0 and last[end] < 0:
                    if begin:
                        allowed = arcs.get((state, token))
                        if allowed is None:
                            allowed = arcs[state, token] = self._resolve(state, token)
                        if not allowed:
                            continue
                    last[end], came[end] = token, begin
        found, at = [], size
        while at:
            found.append(last[at])
            at = came[at]
        return tuple(reversed(found))

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text."""
        parts = self._special.split(text) if self._special and any(s in text for s in self.special) else [text]
        found: list[int] = []
        for k, part in enumerate(parts):
            if k % 2:
                found.append(self.special[part])
                continue
            pieces = (SPLIT_LATIN if is_latin(part) else SPLIT_ANY).findall(part)
            words = self.words
            if len(words) > REMEMBERED_WORDS:
                words.clear()
                self.arcs.clear()
            for piece in set(pieces).difference(words):
                words[piece] = self._walk(piece.encode())
            found += chain.from_iterable(map(words.__getitem__, pieces))
        return found

    def decode(self, ids: list[int]) -> str:
        """The text that the labels of the arcs spell; invalid UTF-8 becomes U+FFFD."""
        return b"".join(map(self.labels.__getitem__, ids)).decode("utf-8", "replace")


_compiled: dict[str, Automaton] = {}


def automaton(path: str) -> Automaton:
    """The automaton of a file, compiled once in each Python process."""
    if path not in _compiled:
        _compiled[path] = Automaton.from_file(path)
    return _compiled[path]


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """Encode and decode every document: doc_id, n_tokens, ids_sha256, decoded_sha256.

    ``path`` is a tokenizers JSON file that every worker can read. A null text
    counts as empty and has no ids. Other columns of ``docs`` are ignored.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = automaton(path)
        decimals = {k: str(k) for k in coder.labels}
        for batch in batches:
            numbers, ids_hashes, text_hashes = [], [], []
            for text in batch.column("text"):
                ids = coder.encode(text.as_py() or "")
                numbers.append(len(ids))
                ids_hashes.append(hashlib.sha256(",".join(map(decimals.__getitem__, ids)).encode()).hexdigest())
                text_hashes.append(hashlib.sha256(coder.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(numbers, pa.int64()), pa.array(ids_hashes, pa.string()), pa.array(text_hashes, pa.string())],
                                             ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        describe, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def run_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of the ids and decoded texts of all documents."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return encode_documents(spark.read.parquet(f"{root}/documents.parquet"), path)
