"""Personal data in texts: pattern matches, completed by a conditional random field.

Patterns find e-mail addresses, IP addresses, payment cards and international phone
numbers exactly. A linear-chain conditional random field then labels words by their
shape (kinds of characters, number of digits, neighbours' shapes), which also finds
ways of writing that the patterns miss, such as phone numbers without a country code
or addresses written with "at" in brackets. It is trained on a small table of
labelled word sequences and decoded by Viterbi for all sequences of a batch at once.

Words that hold neither a digit nor an at sign, nor stand for one, can only be
ordinary ones. They cut a text into short sequences that are decoded separately,
without changing the result. Pattern matches cut them too; the words beside a match
are decoded like any others.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # index in KINDS, start, end (exclusive), in characters

_AT = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")
#: A word that may be part of personal data, from its first telling character on, and such words after single blanks.
_TELLING = re.compile(r"(?:[0-9@]|[(\[](?:at|dot)[)\]])")
#: Cut words without such a character are mere punctuation.
_WORDLIKE = re.compile(r"[^\W_]|@")
_EDGE = " \t\r\n.,;:!?\"'|*#$%&<>=/\\"


def _digits(text: str) -> str:
    return "".join(_DIGITS.findall(text))


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    numbers = [int(d) for d in reversed(digits)]
    return (sum(numbers[::2]) + sum(d // 5 + 2 * d % 10 for d in numbers[1::2])) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Exact matches, by kind and then by start."""
    found: list[Span] = []
    done = 0
    for match in _AT.finditer(text) if "@" in text else ():
        start = match.start()
        while start > done and _LOCAL_END.match(text, start - 1):
            start -= 1
        if start < match.start():
            found.append((0, start, match.end()))
            done = match.end()
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(part.lstrip("0")) < 4 and int(part) < 256 for part in m[0].split("."))]
    for match in _CARD.finditer(text):
        if 13 <= len(digits := _digits(match[0])) <= 19 and passes_luhn(digits):
            found.append((2, *match.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


@lru_cache(maxsize=100_000)
def _shape(word: str) -> tuple[str, ...]:
    """Features of one word."""
    core = word.strip(_EDGE)
    full = re.sub(r"[^\W\d_]", "x", re.sub(r"[0-9]", "d", core))
    short = re.sub(r"(.)\1+", r"\1", full)
    digits = sum(c == "d" for c in full)
    return (f"short={short[:24]}", f"full={full[:24]}", f"digits={min(digits, 20)}", f"letters={min(sum(c == 'x' for c in full), 3)}",
            f"first={full[:1]}", f"last={full[-1:]}", f"only={digits == len(full)}", f"at={'@' in word or word in ('(at)', '[at]')}")


def _features(words: list[str]) -> list[list[str]]:
    """Features of each word of a sequence: its own, and the short shapes beside it."""
    own = [_shape(w) for w in words]
    edge = ("short=^",)
    return [[*own[k], "before:" + (own[k - 1] if k else edge)[0], "after:" + (own[k + 1] if k + 1 < len(own) else edge)[0]] for k in range(len(own))]


def labelled_sequences() -> list[tuple[list[str], list[int]]]:
    """The training table: word sequences with a label for each word (0 ordinary, else 1 + index in KINDS).

    All values are made up. They show common ways of writing each kind, and numbers
    that are no personal data.
    """
    pick = np.random.default_rng(3)
    number = lambda n: "".join(map(str, pick.integers(0, 10, n)))
    forms = [
        (4, ["+1 (ddd) 555-dddd", "+dd ddd ddddddd", "(ddd) 555-dddd", "ddd-555-dddd", "ddd.555.dddd", "+ddddddddddd", "+dd dd dd dd dd dd", "(ddd)555-dddd", "+1-ddd-555-dddd"]),
        (3, ["dddddddddddddddd", "dddd dddd dddd dddd", "dddd-dddd-dddd-dddd", "dddd dddddd ddddd"]),
        (2, ["dd.ddd.dd.ddd", "ddd.ddd.ddd.dd", "ddd.dd.d.ddd", "d.d.d.d"]),
        (1, ["xxx.dd@xxxxd.xxxxxxx.xxx", "xxxx@xxxxxx.xxx", "xxx.xxxx@xx.xxx", "xxxx (at) xxxxxxx.xxx", "xxx [at] xxxx.xxx", "xxxxdd@xxxx.xx", "xxx (at) xxxx (dot) xxx", "xxxx [at] xxxxx [dot] xx"]),
        (0, ["dddd", "dd", "d", "d.d", "d.d.", "ddd,ddd", "dddd-dd-dd", "dd:dd", "dd:dd:dd", "xdxdddxdxxdxddxdxxddddxxddxxd", "dddd-dddd", "v1.d.d", "$dd.dd", "dd%", "xxxd",
             "ddd ddd", "dddd dddd", "dd.dd.dddd", "dd/dd/dddd", "ddd dd d", "@xxxxx", "dddddd", "dddddddd", "dddddddddddddddddddddddd", "d dd ddd dddd ddddd", "(dddd)", "ddd.ddd", "d-d"]),
    ]
    rows = []
    for label, patterns in forms:
        for pattern in patterns:
            for end in ("", ".", "%%%"):
                words = "".join(number(1) if c == "d" else chr(97 + int(pick.integers(26))) if c == "x" else c for c in pattern + end)
                words = words if "(at)" not in pattern and "[at]" not in pattern else pattern.replace("x", "a") + end
                rows.append((words.split(" "), [label] * len(words.split(" "))))
    return rows


class ShapeField:
    """Linear-chain conditional random field over word features."""

    def __init__(self, steps: int = 200, l2: float = 1e-2):
        rows = labelled_sequences()
        self.labels = len(KINDS) + 1
        described = [_features(words) for words, _ in rows]
        self.names = {name: k for k, name in enumerate(sorted({f for row in described for word in row for f in word}))}
        self.weights = np.zeros((len(self.names), self.labels))
        self.moves = np.zeros((self.labels, self.labels))
        sums = np.full_like(self.weights, 1e-8), np.full_like(self.moves, 1e-8)
        for _ in range(steps):
            slopes = l2 * self.weights, l2 * self.moves
            for word_features, (_, labels) in zip(described, rows):
                self._add_slope(word_features, labels, *slopes)
            for value, slope, total in zip((self.weights, self.moves), slopes, sums):
                total += slope**2
                value -= 0.5 * slope / np.sqrt(total)

    def _scores(self, word_features: list[list[str]]) -> np.ndarray:
        return np.array([self.weights[[self.names[f] for f in word if f in self.names]].sum(0) for word in word_features])

    def _add_slope(self, word_features: list[list[str]], labels: list[int], slope: np.ndarray, move_slope: np.ndarray) -> None:
        """Add the gradient of one sequence's negative log-likelihood, by the forward-backward algorithm."""
        scores = self._scores(word_features)
        n = len(scores)
        ahead, behind = scores.copy(), np.zeros_like(scores)
        for k in range(1, n):
            ahead[k] += np.logaddexp.reduce(ahead[k - 1][:, None] + self.moves, axis=0)
        for k in range(n - 2, -1, -1):
            behind[k] = np.logaddexp.reduce(self.moves + (scores[k + 1] + behind[k + 1])[None, :], axis=1)
        total = np.logaddexp.reduce(ahead[-1])
        for k in range(n):
            error = np.exp(ahead[k] + behind[k] - total)
            error[labels[k]] -= 1
            slope[[self.names[f] for f in word_features[k]]] += error
            if k:
                move_slope += np.exp(ahead[k - 1][:, None] + self.moves + (scores[k] + behind[k])[None, :] - total)
                move_slope[labels[k - 1], labels[k]] -= 1

    def decode(self, sequences: list[list[str]]) -> list[np.ndarray]:
        """The likeliest labels of each sequence; sequences of all lengths advance together."""
        order = sorted(range(len(sequences)), key=lambda k: -len(sequences[k]))
        if not order:
            return []
        lengths = np.array([len(sequences[k]) for k in order])
        scores = [self._scores(_features(sequences[k])) for k in order]
        best = np.array([s[0] for s in scores])
        came = []
        for step in range(1, int(lengths[0])):
            live = int((lengths > step).sum())
            ways = best[:live, :, None] + self.moves
            came.append(ways.argmax(1))
            best[:live] = ways.max(1) + np.array([s[step] for s in scores[:live]])
        label = best.argmax(1)
        found = [np.zeros(n, int) for n in lengths]
        for step in range(int(lengths[0]) - 1, -1, -1):
            live = int((lengths > step).sum())
            for k in range(live):
                found[k][step] = label[k]
            if step:
                label[:live] = came[step - 1][np.arange(live), label[:live]]
        result: list[np.ndarray] = [np.zeros(0, int)] * len(order)
        for k, labels in zip(order, found):
            result[k] = labels
        return result


_field: list[ShapeField] = []


def _sequences(text: str) -> list[list[tuple[int, int]]]:
    """Places of neighbouring telling words that no punctuation parts. An "at" in brackets brings in the word on either side of it."""
    found: list[list[tuple[int, int]]] = []
    end = -1
    for match in _TELLING.finditer(text):
        if match.start() < end:
            continue
        start = match.start()
        while start > max(end, 0) and not text[start - 1].isspace():
            start -= 1
        stop = match.end()
        while stop < len(text) and not text[stop].isspace():
            stop += 1
        near = bool(found) and end >= 0 and start == end + 1 and text[end] == " " and text[end - 1] not in ",;:.!?"
        if not near:
            found.append([])
            if match[0][0] in "([" and start > max(end, 0) + 1 and text[start - 1] == " ":
                before = start - 1
                while before > max(end, 0) and not text[before - 1].isspace():
                    before -= 1
                found[-1].append((before, start - 1))
        found[-1].append((start, stop))
        end = stop
        if match[0][0] in "([" and stop + 1 < len(text) and text[stop] == " " and not text[stop + 1].isspace():
            after = stop + 1
            while after < len(text) and not text[after].isspace():
                after += 1
            found[-1].append((stop + 1, after))
            end = after
    return found


def _between(text: str, sequence: list[tuple[int, int]], taken: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """What the sorted spans in ``taken`` leave of a sequence: one sequence for each gap that still holds telling words."""
    parts: list[list[tuple[int, int]]] = [[]]
    k = 0
    for start, stop in sequence:
        whole = start
        while k < len(taken) and taken[k][0] < stop:
            begin, end = taken[k]
            if end > start:
                if _WORDLIKE.search(text, start, max(start, begin)):
                    parts[-1].append((start, begin))
                parts.append([])
                start = end
            if end >= stop:
                break  # the span may reach into the next word
            k += 1
        if start < stop and (start == whole or _WORDLIKE.search(text, start, stop)):
            parts[-1].append((start, stop))
    return [part for part in parts if part and _TELLING.search(text, part[0][0], part[-1][1])]


def _valid(kind: int, text: str) -> bool:
    digits = _digits(text)
    if kind == 0:
        return bool(re.search(r"[A-Za-z0-9] ?(?:@|[(\[]at[)\]]) ?[A-Za-z0-9]", text)) and bool(re.search(r"\.|[(\[]dot[)\]]", text))
    if kind == 1:
        parts = _DIGITS.findall(text)
        return len(parts) == 4 and all(len(part) < 4 and int(part) < 256 for part in parts)
    if kind == 2:
        return 13 <= len(digits) <= 19 and passes_luhn(digits)
    return 9 <= len(digits) <= 15


def find_personal_data(texts: list[str | None]) -> list[tuple[list[Span], list[Span]]]:
    """(pattern spans, all spans) of each text. Added spans never overlap pattern spans; null texts have none."""
    if not _field:
        _field.append(ShapeField())
    texts = [text or "" for text in texts]
    base = [pattern_spans(text) for text in texts]
    places, words = [], []
    for row, text in enumerate(texts):
        taken = sorted((a, b) for _, a, b in base[row])
        ends = list(accumulate((b for _, b in taken), max))
        for whole in _sequences(text):
            near = taken[bisect_right(ends, whole[0][0]): bisect_left(taken, (whole[-1][1],))]
            for sequence in _between(text, whole, near) if near else [whole]:
                places.append((row, sequence))
                words.append([text[a:b] for a, b in sequence])
    spans = [list(found) for found in base]
    for (row, sequence), labels in zip(places, _field[0].decode(words)):
        begin = 0
        for k in range(1, len(labels) + 1):
            if k == len(labels) or labels[k] != labels[begin]:
                start, stop = sequence[begin][0], sequence[k - 1][1]
                core = texts[row][start:stop]
                start += len(core) - len(core.lstrip(_EDGE))
                stop -= len(core) - len(core.rstrip(_EDGE))
                if labels[begin] and start < stop and _valid(labels[begin] - 1, texts[row][start:stop]):
                    spans[row].append((int(labels[begin]) - 1, start, stop))
                begin = k
    return [(found, sorted(own)) for found, own in zip(base, spans)]


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every document (doc_id, text), read whole.

    Returns doc_id, the numbers of pattern matches n_email, n_ip, n_card and n_phone,
    base_sha256 (digest of those spans) and spans: all spans as kind:start:end, joined
    by commas, by kind and start. Null and empty texts have no spans.
    """
    names = ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = find_personal_data(batch.column("text").to_pylist())
            counts = [pa.array([sum(s[0] == k for s in base) for base, _ in found], pa.int64()) for k in range(len(KINDS))]
            digests = pa.array([hashlib.sha256(_written(base).encode()).hexdigest() for base, _ in found], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *counts, digests, pa.array([_written(own) for _, own in found], pa.string())], names)

    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(describe, f"doc_id long, {counts}, base_sha256 string, spans string")


def mask_text(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in angle brackets; of overlapping spans the first counts."""
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += text[done:start], f"<{KINDS[kind]}>"
        done = max(done, end)
    return "".join([*parts, text[done:]])


def without_personal_data(docs: DataFrame) -> DataFrame:
    """The same rows and columns, with personal data in ``text`` masked. Null texts stay null."""
    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            masked = [text if text is None else mask_text(text, own) for text, (_, own) in zip(texts, find_personal_data(texts))]
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(masked, pa.string()))

    return docs.mapInArrow(mask, docs.schema)


def run_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in the documents table."""
    return personal_data(spark.read.parquet(f"{root}/documents.parquet"))
