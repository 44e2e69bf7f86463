"""Personal data: fixed patterns, and a conditional random field for what they miss."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskscope.llm.python_code import ship
from taskscope.llm.storage import read_corpus

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # kind, start, end

# An address is looked up from its @ sign, so that long words cost no more than short ones.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NAME = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_NAME_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# A word with a digit or an @ sign; only such words can be personal data here.
_MARKED = re.compile(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+")


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by kind and start."""
    out, end = [], 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > end and text[start - 1] in _NAME_CHARACTERS:
            start -= 1
        if start < m.start():
            end = m.end()
            out.append((0, start, end))
    out += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            out.append((2, *m.span()))
    out += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return out


# Forms of personal data and of other numbers: 0 stands for any digit, a for any letter.
FORMS = {
    "email": ("aaaa.00@aaaa0.aaaaaaa.aaa", "aaaaa@aaaaaa.aa", "aaa.aaaa@aaa.aaaaaa.aaa", "aaaa@aaaaaaaaa", "aa_00@aaaa.aaa,"),
    "ip": ("000.00.000.0", "00.0.0.00", "000.000.00.000", "00.000.00.000.", "0.000.00.00,"),
    "card": ("0000000000000000", "0000 0000 0000 0000", "0000-0000-0000-0000", "000000000000000", "0000000000000000,"),
    "phone": ("+0 (000) 000-0000", "(000) 000-0000", "000-000-0000", "+00 000 000 0000", "000.000.0000", "+00 00 0000000"),
    "": ("0", "00", "0000", "00,000", "0.0", "00:00", "00.00.0000", "0000-00-00", "a0", "aaaa0", "0aa", "00%", "$00.00",
         "0000000", "0-0", "00 000", "0.0.0", "aaa = \"00a0aa0000aaa00a0aa0a\"", "(0000)", "@aaaaa", "000 000"),
}
PROSE = "in the year we paid for them and on page said about with call me at send it to from room".split()


def _shape(word: str) -> str:
    return re.sub(r"[^\W\d_]", "a", re.sub(r"[0-9]", "0", word))


def _features(before: str, word: str, after: str) -> list[str]:
    """Shapes of a word and its neighbours, whole and with repeated characters dropped."""
    def short(s):
        return re.sub(r"(.)\1+", r"\1", s)
    shape = _shape(word)
    digits = shape.count("0")
    return [f"is {re.sub('a+', 'a', shape)}", f"like {short(shape)}", f"digits {min(digits, 20)}", f"ends {shape[:1]}{shape[-1:]}",
            f"before {short(_shape(before))}", f"after {short(_shape(after))}"]


@dataclass
class Field:
    """A linear-chain conditional random field over the labels none (0) and the kinds (from 1)."""

    places: dict[str, int]
    emission: np.ndarray
    transition: np.ndarray

    def scores(self, words: Sequence[list[str]]) -> np.ndarray:
        known = [[self.places[f] for f in w if f in self.places] for w in words]
        return np.array([self.emission[k].sum(0) for k in known]).reshape(len(words), -1)

    def label(self, runs: list[np.ndarray]) -> list[np.ndarray]:
        """The best labels of each run of word scores, by Viterbi over all runs at once."""
        order = sorted(range(len(runs)), key=lambda i: -len(runs[i]))
        lengths = np.array([len(runs[i]) for i in order])
        out = [np.zeros(len(r), np.int64) for r in runs]
        if not len(lengths):
            return out
        best = np.stack([runs[i][0] for i in order])
        back, finals = [], {}
        for t in range(1, lengths[0] + 1):
            going = int((lengths > t).sum())
            finals.update({k: int(best[k].argmax()) for k in range(going, len(best))})
            if not going:
                break
            paths = best[:going, :, None] + self.transition
            back.append(paths.argmax(1))
            best = paths.max(1) + np.stack([runs[i][t] for i in order[:going]])
        for k, i in enumerate(order):
            state = finals[k]
            for t in range(len(runs[i]) - 1, -1, -1):
                out[i][t] = state
                if t:
                    state = int(back[t - 1][k, state])
        return out


def examples(copies: int = 6) -> list[tuple[list[str], list[int]]]:
    """The labelled lines shipped with the field: each form amid prose, with other digits each time."""
    random, out = np.random.default_rng(4), []
    for kind, forms in FORMS.items():
        for form in forms:
            for _ in range(copies):
                words = "".join(str(random.integers(10)) if c == "0" else c for c in form).split(" ")
                left, right = (list(random.choice(PROSE, random.integers(0, 4))) for _ in range(2))
                label = KINDS.index(kind) + 1 if kind else 0
                out.append((left + words + right, [0] * len(left) + [label] * len(words) + [0] * len(right)))
    return out


def train(lines: Iterable[tuple[list[str], list[int]]], rounds: int = 300, strength: float = 0.01) -> Field:
    """Fit on a small table of labelled lines (words, labels) by gradient ascent on the likelihood."""
    lines = [(w, y) for w, y in lines if w]
    places: dict[str, int] = {}
    words = [[[places.setdefault(f, len(places)) for f in _features(w[i - 1] if i else "", w[i], w[i + 1] if i + 1 < len(w) else "")]
              for i in range(len(w))] for w, _ in lines]
    n, longest, k = len(KINDS) + 1, max((len(w) for w in words), default=1), len(_features("", "", ""))
    ids = np.zeros((len(words), longest, k), np.int64)
    gold, inside = np.zeros((len(words), longest), np.int64), np.zeros((len(words), longest), bool)
    for i, (w, (_, y)) in enumerate(zip(words, lines, strict=True)):
        ids[i, :len(w)], gold[i, :len(w)], inside[i, :len(w)] = w, y, True
    emission, transition = np.zeros((max(len(places), 1), n)), np.zeros((n, n))
    target, pairs = np.eye(n)[gold] * inside[..., None], inside[:, 1:]
    for _ in range(rounds if words else 0):
        scores = emission[ids].sum(2)
        # Sums over all label sequences from the left and from the right, scaled at each word.
        grown, moves = np.exp(scores - scores.max(2, keepdims=True)), np.exp(transition)
        left, right = np.zeros_like(grown), np.ones_like(grown)
        left[:, 0] = grown[:, 0] / grown[:, 0].sum(1, keepdims=True)
        for t in range(1, longest):
            step = (left[:, t - 1] @ moves) * grown[:, t]
            left[:, t] = step / step.sum(1, keepdims=True)
        for t in range(longest - 2, -1, -1):
            step = (right[:, t + 1] * grown[:, t + 1]) @ moves.T
            right[:, t] = np.where(pairs[:, t, None], step / step.sum(1, keepdims=True), 1)
        belief = left * right
        belief *= inside[..., None] / belief.sum(2, keepdims=True)
        joint = left[:, :-1, :, None] * moves * (grown * right)[:, 1:, None, :]
        joint *= pairs[..., None, None] / joint.sum((2, 3), keepdims=True)
        change = np.zeros_like(emission)
        np.add.at(change, ids, np.repeat((target - belief)[:, :, None], k, 2))
        seen = np.einsum("btx,bty,bt->xy", target[:, :-1], target[:, 1:], pairs.astype(float))
        emission += 0.02 * (change - strength * emission)
        transition += 0.002 * (seen - joint.sum((0, 1)) - strength * transition)
    return Field(places, emission, transition)


def _marked_runs(text: str) -> list[list[tuple[int, int]]]:
    """Runs of neighbouring words with a digit or an @ sign."""
    runs: list[list[tuple[int, int]]] = []
    for m in _MARKED.finditer(text):
        if runs and not text[runs[-1][-1][1]:m.start()].strip("\t\n\x0b\x0c\r "):
            runs[-1].append(m.span())
        else:
            runs.append([m.span()])
    return runs


def all_spans(texts: list[str], field: Field) -> list[tuple[list[Span], list[Span]]]:
    """For each text the pattern spans, and those together with what the field adds.

    Words without a digit or an @ sign are never personal data, so the words
    between two of them form a chain of their own. A labelled span that touches a
    pattern span adds nothing.
    """
    runs = [(i, run) for i, t in enumerate(texts) for run in _marked_runs(t)]
    scores = []
    for i, run in runs:
        t = texts[i]
        words = [t[max(0, run[0][0] - 66):run[0][0]].split()[-1:], *([t[a:b]] for a, b in run), t[run[-1][1]:run[-1][1] + 66].split()[:1]]
        flat = [w[0] if w else "" for w in words]
        scores.append(field.scores([_features(*flat[k:k + 3]) for k in range(len(run))]))
    base = [pattern_spans(t) for t in texts]
    added: list[list[Span]] = [[] for _ in texts]
    for (i, run), labels in zip(runs, field.label(scores), strict=True):
        at = 0
        while at < len(run):
            to = at + 1
            while to < len(run) and labels[to] == labels[at]:
                to += 1
            if labels[at]:
                added[i].append((int(labels[at]) - 1, run[at][0], run[to - 1][1]))
            at = to
    out = []
    for fixed, more in zip(base, added, strict=True):
        taken = sorted((a, b) for _, a, b in fixed)
        starts = np.array([a for a, _ in taken], np.int64)
        ends = np.maximum.accumulate(np.array([b for _, b in taken], np.int64)) if taken else starts
        free = [s for s in more if not (k := int(np.searchsorted(starts, s[2]))) or ends[k - 1] <= s[1]]
        out.append((fixed, sorted(fixed + free)))
    return out


SPAN = "array<struct<kind:string,start:int,end:int>>"


def find(docs: DataFrame, field: Field) -> DataFrame:
    """``docs`` with ``base_spans`` and ``spans`` of its ``text``, packed as ``row``; null counts as empty.

    Spans have ``kind``, ``start`` and ``end`` (exclusive) in code points.
    """
    ship(__name__)
    struct = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                found = all_spans([t or "" for t in part.column(1).to_pylist()], field)
                columns = [pa.array([[{"kind": KINDS[k], "start": a, "end": b} for k, a, b in spans[i]] for spans in found], struct)
                           for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["row", "base_spans", "spans"])

    rows = docs.select(F.struct("*").alias("row"), "text")
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(run, f"row {kind}, base_spans {SPAN}, spans {SPAN}")


def mask(docs: DataFrame, field: Field) -> DataFrame:
    """The rows of ``docs`` with every span of ``text`` replaced by its kind in brackets."""
    ship(__name__)
    names = docs.columns

    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = part.column(names.index("text")).to_pylist()
                masked = []
                for text, (_, spans) in zip(texts, all_spans([t or "" for t in texts], field), strict=True):
                    pieces, end = [], 0
                    for start, stop, kind in sorted((a, b, k) for k, a, b in spans):
                        if start >= end:
                            pieces += [text[end:start], f"[{KINDS[kind]}]"]
                        end = max(end, stop)
                    masked.append(None if text is None else "".join([*pieces, text[end:]]))
                columns = [pa.array(masked, pa.string()) if n == "text" else part.column(i) for i, n in enumerate(names)]
                yield pa.RecordBatch.from_arrays(columns, names)

    return docs.mapInArrow(run, docs.schema)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of the fixed patterns and all spans."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    found = find(docs, train(examples()))

    def joined(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str):
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("row.doc_id", *map(count, KINDS), F.sha2(joined("base_spans"), 256).alias("base_sha256"), joined("spans").alias("spans"))
