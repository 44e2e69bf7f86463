"""Byte-level BPE: texts to token ids and back."""

from __future__ import annotations

import base64
import os
import unicodedata
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskscope.llm.python_code import ship
from taskscope.llm.storage import read_corpus

LONG_PIECE = 100  # bytes; up to here, scanning all neighbours is faster than a heap
# Classes of code points.
LETTER, NUMBER, OTHER, SPACE = range(4)
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# What the scan reads: the classes, but white space and apostrophes by what follows them.
INNER, JOINING, ALONE, SHORT, LONG, BORDER = range(3, 9)
# What it is in: a token of one class, a space that joins the next token, a
# contraction with two or one letters to come, or nothing.
NOTHING, IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_SPACE, JOINED, TWO_LEFT, ONE_LEFT = range(8)


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The next state, and whether a token starts at the symbol."""
    if symbol == LETTER and state in (TWO_LEFT, ONE_LEFT):
        return (ONE_LEFT if state == TWO_LEFT else NOTHING), False
    if symbol in (LETTER, NUMBER, OTHER):
        own = (IN_LETTERS, IN_NUMBERS, IN_OTHERS)[symbol]
        return own, state not in (own, JOINED)
    if symbol in (SHORT, LONG):
        return (IN_OTHERS, False) if state in (IN_OTHERS, JOINED) else (ONE_LEFT if symbol == SHORT else TWO_LEFT, True)
    if symbol == INNER:
        return IN_SPACE, state != IN_SPACE
    return {JOINING: JOINED, ALONE: IN_SPACE, BORDER: NOTHING}[symbol], True


class Splitter:
    """Finds where tokens may start, for many texts at once.

    Each symbol is a function from state to state. All functions that such
    functions compose to are numbered, with a table of their compositions, so the
    state before every character comes from an associative scan over small numbers.
    """

    def __init__(self):
        kinds = {"L": LETTER, "N": NUMBER}
        self.classes = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8)
        self.classes[WHITE_SPACE] = SPACE
        steps = [tuple(_step(s, x)[0] for s in range(8)) for x in range(9)]
        known = list(dict.fromkeys(steps))
        for f in known:  # grows while it is read
            known += [h for g in dict.fromkeys(steps) if (h := tuple(g[x] for x in f)) not in known]
        place = {f: i for i, f in enumerate(known)}
        self.symbol = np.array([place[f] for f in steps], np.uint16)
        self.compose = np.array([[place[tuple(g[x] for x in f)] for g in known] for f in known], np.uint16)
        self.result = np.array(known, np.uint8)
        self.begins = np.array([[_step(s, x)[1] for x in range(9)] for s in range(8)])

    def _scan(self, functions: np.ndarray, width: int = 128) -> np.ndarray:
        """The composition of all functions up to each place."""
        if len(functions) <= width:
            out = functions.copy()
            for i in range(1, len(out)):
                out[i] = self.compose[out[i - 1], out[i]]
            return out
        rows = -(-len(functions) // width)
        table = np.full(rows * width, self.symbol[BORDER], np.uint16)
        table[:len(functions)] = functions
        table = np.ascontiguousarray(table.reshape(rows, width).T)
        for i in range(1, width):
            table[i] = self.compose[table[i - 1], table[i]]
        before = self._scan(table[-1])[:-1]
        table[:, 1:] = self.compose[before[None, :], table[:, 1:]]
        return table.T.ravel()[:len(functions)]

    def starts(self, text: str, borders: np.ndarray) -> np.ndarray:
        """Places where a token starts; ``borders`` are places between texts."""
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        kind = self.classes[codes]
        kind[borders] = BORDER
        ahead = np.append(kind[1:], BORDER)
        symbols = kind.copy()
        last = (kind == SPACE) & (ahead != SPACE) & (ahead != BORDER)
        symbols[last] = np.where(codes[last] == 32, JOINING, ALONE)
        quotes = np.flatnonzero((codes == 39) & (ahead == LETTER))
        after = [text[q + 1:q + 3] for q in quotes.tolist()]
        symbols[quotes] = [SHORT if a[0] in "stmd" else LONG if a in ("re", "ve", "ll") else OTHER for a in after]
        state = self.result[self._scan(self.symbol[symbols]), NOTHING]
        return np.flatnonzero(self.begins[np.append(NOTHING, state[:-1]), symbols])


class Encoder:
    """Encodes by the ranks of byte strings, as read from a rank file's bytes.

    Merges of a piece are remembered, up to ``remembered`` pieces.
    """

    def __init__(self, rank_file: bytes, remembered: int = 1 << 18):
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines()) if a}
        self.splitter, self.remembered, self.known = Splitter(), remembered, {}

    def _merge(self, piece: str) -> tuple[int, ...]:
        """Joins the neighbours of least rank, the leftmost first, until none can be joined."""
        data = piece.encode("utf-8", "surrogatepass")
        if data in self.ranks:
            return (self.ranks[data],)
        if len(data) > LONG_PIECE:
            return self._merge_long(data)
        cuts = list(range(len(data) + 1))
        rank = [self.ranks.get(data[i:i + 2]) for i in range(len(data) - 1)]
        while found := [r for r in rank if r is not None]:
            i = rank.index(min(found))
            del cuts[i + 1], rank[i]
            for k in (i - 1, i):
                if 0 <= k < len(rank):
                    rank[k] = self.ranks.get(data[cuts[k]:cuts[k + 2]])
        return tuple(self.ranks[data[a:b]] for a, b in zip(cuts, cuts[1:], strict=False))

    def _merge_long(self, data: bytes) -> tuple[int, ...]:
        """The same merges from a heap, whose cost hardly grows faster than the piece."""
        size, ranks = len(data), self.ranks
        after, before = list(range(1, size + 2)), list(range(-1, size))
        heap = [(ranks[data[i:i + 2]], i, i + 1, i + 2) for i in range(size - 1) if data[i:i + 2] in ranks]
        heapify(heap)
        while heap:
            _, start, middle, end = heappop(heap)
            if after[start] != middle or middle >= size or after[middle] != end:
                continue  # one of the two has been merged meanwhile
            after[start], before[end] = end, start
            after[middle] = -1
            for a, b in ((before[start], start), (start, end)):
                if a >= 0 and b < size and (rank := ranks.get(data[a:after[b]])) is not None:
                    heappush(heap, (rank, a, b, after[b]))
        ids, at = [], 0
        while at < size:
            ids.append(ranks[data[at:after[at]]])
            at = after[at]
        return tuple(ids)

    def encode(self, texts: list[str]) -> Iterator[list[int]]:
        """Token ids of each text."""
        joined = "\n".join(texts) + "\n"
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        starts = self.splitter.starts(joined, ends)
        firsts = np.searchsorted(starts, ends).tolist()
        starts, known, at = starts.tolist(), self.known, 0
        for stop in firsts:
            ids: list[int] = []
            for a, b in zip(starts[at:stop], starts[at + 1:stop + 1], strict=True):
                piece = joined[a:b]
                found = known.get(piece)
                if found is None:
                    if len(known) >= self.remembered:
                        known.clear()
                    found = known[piece] = self._merge(piece)
                ids += found
            at = stop + 1
            yield ids


def _runs(text: str, size: int) -> Iterator[str]:
    """Cuts a long text before single spaces between words, where a token always starts."""
    at = 0
    while len(text) - at > size:
        cut = text.find(" ", at + size)
        while 0 < cut < len(text) - 1 and (text[cut - 1].isspace() or text[cut + 1].isspace()):
            cut = text.find(" ", cut + 1)
        if not 0 < cut < len(text) - 1:
            break
        yield text[at:cut]
        at = cut
    yield text[at:]


def encode(docs: DataFrame, rank_file: bytes, size: int = 1 << 19) -> DataFrame:
    """``id`` and ``ids`` (token ids) of the whole ``text`` of each row; null counts as empty.

    Texts are handled in runs of about ``size`` characters.
    """
    ship(__name__)
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)

    def run(batches):
        encoder = Encoder(shared.value)
        for batch in batches:
            keys, texts = batch.column(0), [t or "" for t in batch.column(1).to_pylist()]
            at = 0
            while at < len(texts):
                to, total = at, 0
                while to < len(texts) and (to == at or total + len(texts[to]) <= size):
                    total += len(texts[to])
                    to += 1
                if total > size:  # one long text
                    ids = [[x for part in _runs(texts[at], size) for x in next(encoder.encode([part]))]]
                else:
                    ids = list(encoder.encode(texts[at:to]))
                yield pa.RecordBatch.from_arrays([keys[at:to], pa.array(ids, pa.list_(pa.int32()))], ["id", "ids"])
                at = to

    return docs.select("id", "text").mapInArrow(run, "id long, ids array<int>")


def decode(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """The rows of ``encoded`` (``id``, ``ids``) with ``decoded``, the bytes that the ids stand for.

    All tokens lie in one byte string; their offsets there tell which bytes to copy.
    """
    ship(__name__)
    shared = encoded.sparkSession.sparkContext.broadcast(rank_file)

    def run(batches):
        ranks = {int(b): base64.b64decode(a) for a, b in map(bytes.split, shared.value.splitlines()) if a}
        tokens = [ranks.get(i, b"") for i in range(max(ranks, default=-1) + 1)]
        table = np.frombuffer(b"".join(tokens), np.uint8)
        lengths = np.array([len(t) for t in tokens], np.int64)
        offsets = np.cumsum(lengths) - lengths
        for batch in batches:
            out = []
            for k in range(len(batch)):
                ids = batch.column(1)[k].values.to_numpy(zero_copy_only=False)
                n = lengths[ids]
                ends = np.cumsum(n)
                out.append(table[np.repeat(offsets[ids] - ends + n, n) + np.arange(ends[-1] if len(ends) else 0)].tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.binary())], ["id", "ids", "decoded"])

    return encoded.select("id", "ids").mapInArrow(run, "id long, ids array<int>, decoded binary")


def read_ranks(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """A rank file of the tokenizer folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def token_digests(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """Token count and digests of the ids and of the text decoded from them."""
    return decode(encode(docs, rank_file), rank_file).select(
        "id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as counts and digests."""
    docs = read_corpus(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    return token_digests(docs, read_ranks()).withColumnRenamed("id", "doc_id")
