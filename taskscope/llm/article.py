"""Main text of web pages: a recurrent network labels every block of a page."""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskscope.llm.page_wording import AROUND_WORDS, PROSE_WORDS
from taskscope.llm.python_code import ship
from taskscope.llm.storage import read_corpus

# Comments, elements whose content is never text, and tags. Each part matches in one pass.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg|iframe)\b.*?(?:</\1\b[^>]*>|\Z)"""
    r"""|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)(?:>|\Z|["'][^>]*+>?)""", re.S | re.I)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
INLINE = frozenset("a abbr b bdi bdo big br button cite code data del dfn em font i img input ins kbd label mark q s samp "
                   "select small span strike strong sub sup time tt u var wbr".split())
_WORD = re.compile(r"[^\W\d_]+")
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())


@dataclass(slots=True, eq=False)
class Place:
    """Where a block stands: the names that its element adds to those around it."""

    up: Place | None
    new: tuple[str, ...]
    vector: np.ndarray | None = None

    def names(self) -> set[str]:
        found, place = set(), self
        while place:
            found.update(place.new)
            place = place.up
        return found


Block = tuple[Place, str, int]  # its place, its text, characters inside links


def blocks(page: str) -> list[Block]:
    """The leaf blocks of a page in order: runs of text that no block element interrupts.

    Character references are decoded and white space becomes single spaces. Time and
    memory grow with the page, however deep its elements are nested.
    """
    out: list[Block] = []
    path: list[tuple[str, Place]] = []
    solid: list[int] = []  # places on the path of elements that are not inline
    tags: Counter[str] = Counter()
    names: Counter[str] = Counter()
    top = Place(None, ())
    pieces: list[str] = []
    linked = at = 0

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            out.append((path[-1][1] if path else top, text, linked))
        pieces.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            pieces.append(html.unescape(text))
            linked += len(text) if any(tag == "a" for tag, _ in path[-4:]) else 0

    def leave(depth: int) -> None:
        while len(path) > depth:
            tag, place = path.pop()
            tags[tag] -= 1
            if tag not in INLINE:
                solid.pop()
                names.subtract(place.new)

    for m in _MARKUP.finditer(page):
        add(page[at:m.start()])
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if tag == "br":
            pieces.append(" ")
        elif tag not in INLINE:
            close()
        if m[2]:
            if tags[tag]:
                leave(next(k for k in range(len(path) - 1, -1, -1) if path[k][0] == tag))
        elif tag not in VOID and not m[4].endswith("/"):
            place = path[-1][1] if path else top
            if tag not in INLINE:  # an open paragraph or list item ends where the next block starts
                last = path[solid[-1]][0] if solid else ""
                if last == "p" or last == tag in ("li", "td", "th", "tr", "dt", "dd", "option"):
                    leave(solid[-1])
                    place = path[-1][1] if path else top
                named = _NAMED.findall(m[4]) if "=" in m[4] else ()
                all_names = dict.fromkeys([tag, *(f".{w}" for n in named for w in re.findall("[a-z]+", "".join(n).lower()))])
                new = tuple(n for n in all_names if not names[n])
                names.update(new)
                place = Place(place, new)
                solid.append(len(path))
            tags[tag] += 1
            path.append((tag, place))
    add(page[at:])
    close()
    return out


PATH, WORDS, HIDDEN = 48, len(AROUND_WORDS), 12
WORD_HASHES = 1 << 19
STEPS = 8192  # blocks read side by side, padding included


def _hashes(text: str) -> list[int]:
    return [zlib.crc32(w.encode("utf-8", "replace")) % WORD_HASHES for w in _WORD.findall(text.lower())]


def word_vectors() -> np.ndarray:
    """A vector per hashed word: how much more usual it is in each kind of surrounding text than in prose.

    Words of neither have zeros. Prose may use any word, so its own count for little.
    """
    counts = np.zeros((WORD_HASHES, WORDS + 1), np.float32)
    for kind, lines in enumerate((*AROUND_WORDS, PROSE_WORDS)):
        for line in lines:
            np.add.at(counts[:, kind], _hashes(line), 1)
    shares = np.log((counts + 0.6) / (counts.sum(0) + 100))
    return np.where(counts.any(1, keepdims=True), np.clip(shares[:, :-1] - shares[:, -1:], -0.5, 3), 0).astype(np.float32)


@dataclass
class Vectors:
    """Vectors of names, drawn by their hash, and of words, learnt from page wording; both from whole blocks."""

    words: np.ndarray = field(default_factory=word_vectors)
    known: dict[str, np.ndarray] = field(default_factory=dict)

    def of(self, name: str) -> np.ndarray:
        found = self.known.get(name)
        if found is None:
            if len(self.known) > 50_000:
                self.known.clear()
            found = np.random.default_rng(zlib.crc32(name.encode("utf-8", "replace"))).choice((-1.0, 1.0), PATH) / np.sqrt(PATH)
            self.known[name] = found
        return found

    def place(self, place: Place) -> np.ndarray:
        """The sum over all names around a block; each place adds its own to those above it."""
        way = []
        while place.vector is None:
            way.append(place)
            if place.up is None:
                break
            place = place.up
        total = np.zeros(PATH) if place.vector is None else place.vector
        for step in reversed(way):
            for name in step.new:
                total = total + self.of(name)
            step.vector = total
        return total

    def page(self, page: Sequence[Block]) -> np.ndarray:
        """One row per block: its place, the mean of its words (as if two more said nothing), its length and its share of links."""
        out = np.empty((len(page), PATH + WORDS + 2))
        hashes: list[int] = []
        starts = []
        for k, (place, text, linked) in enumerate(page):
            out[k, :PATH] = self.place(place)
            starts.append(len(hashes))
            hashes += _hashes(text) or [0]
            out[k, -2:] = min(len(text), 1000) / 500, linked / max(len(text), 1)
        sums = np.add.reduceat(self.words[hashes], starts, 0)
        out[:, PATH:-2] = sums / (np.diff([*starts, len(hashes)])[:, None] + 2)
        return out


def _cell(x: np.ndarray, inside: np.ndarray, w: np.ndarray, kept: list | None = None) -> np.ndarray:
    """An LSTM over steps (step, page, feature); training passes a list that keeps what it needs."""
    h = c = np.zeros((x.shape[1], HIDDEN))
    out = np.zeros((*x.shape[:2], HIDDEN))
    for t in range(len(x)):
        z = np.concatenate([x[t], h, np.ones((len(h), 1))], 1)
        gates = z @ w
        i, f, o = (1 / (1 + np.exp(-gates[:, k * HIDDEN:(k + 1) * HIDDEN])) for k in range(3))
        g = np.tanh(gates[:, 3 * HIDDEN:])
        if kept is not None:
            kept.append((z, i, f, o, g, c))
        c = np.where(inside[t, :, None], f * c + i * g, 0)
        h = np.where(inside[t, :, None], o * np.tanh(c), 0)
        out[t] = h
    return out


def _cell_change(error: np.ndarray, inside: np.ndarray, w: np.ndarray, kept: list) -> np.ndarray:
    """Gradient of the weights from the errors of all outputs, backwards through the steps."""
    change, dh, dc = np.zeros_like(w), np.zeros(error.shape[1:]), np.zeros(error.shape[1:])
    for t in range(len(error) - 1, -1, -1):
        z, i, f, o, g, before = kept[t]
        dh = (dh + error[t]) * inside[t, :, None]
        dc = dc * inside[t, :, None]
        c = np.tanh(f * before + i * g)
        dc = dc + dh * o * (1 - c * c)
        gates = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * c * o * (1 - o), dc * i * (1 - g * g)], 1)
        change += z.T @ gates
        dh, dc = (gates @ w.T)[:, -HIDDEN - 1:-1], dc * f
    return change


@dataclass
class Labeller:
    """A bidirectional LSTM and the logistic output that reads both directions."""

    ahead: np.ndarray
    back: np.ndarray
    output: np.ndarray

    def run(self, x: np.ndarray, inside: np.ndarray, kept: tuple[list, list] | tuple[None, None] = (None, None)) -> tuple[np.ndarray, np.ndarray]:
        """Probability of main text for each step, and the outputs behind it; pages are padded at the end."""
        left = _cell(x, inside, self.ahead, kept[0])
        right = _cell(x[::-1], inside[::-1], self.back, kept[1])
        both = np.concatenate([left, right[::-1], np.ones((*inside.shape, 1))], 2)
        return 1 / (1 + np.exp(-(both @ self.output))), both

    def main_text(self, pages: Sequence[Sequence[Block]], vectors: Vectors) -> list[str]:
        """The blocks of each page labelled main text, joined by line breaks.

        Pages of like length are read side by side; a page of very many blocks is read alone.
        """
        out = [""] * len(pages)
        order = sorted((i for i in range(len(pages)) if pages[i]), key=lambda i: len(pages[i]), reverse=True)
        while order:
            beside = max(1, min(64, STEPS // len(pages[order[0]])))
            group, order = order[:beside], order[beside:]
            x, inside = padded([vectors.page(pages[i]) for i in group])
            labels = self.run(x, inside)[0] >= 0.5
            for k, i in enumerate(group):
                out[i] = "\n".join(b[1] for b, y in zip(pages[i], labels[:, k], strict=False) if y)
        return out


def padded(pages: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((max(map(len, pages)), len(pages), PATH + WORDS + 2))
    inside = np.zeros(x.shape[:2], bool)
    for k, page in enumerate(pages):
        x[:len(page), k], inside[:len(page), k] = page, True
    return x, inside


# Parts that surround an article, as opening and closing tags, and how many blocks they hold.
AROUND = ("<nav><ul>|</ul></nav>", "<header>|</header>", "<div class='menu'><ul>|</ul></div>", "<aside>|</aside>", "<footer>|</footer>",
          "<div class='ad'>|</div>", "<div class='sidebar'>|</div>", "<div id='footer'>|</div>", "<div class='cookie notice'>|</div>",
          "<form>|</form>", "<div class='comments'>|</div>", "<section id='comments'>|</section>", "<div class='banner advert'>|</div>",
          "<div class='related'><ul>|</ul></div>", "<div class='share social'>|</div>", "<div class='newsletter'><form>|</form></div>",
          "<div id='header'>|</div>", "<div class='nav'>|</div>", "<div role='navigation'>|</div>", "<div class='breadcrumb'>|</div>",
          "<div class='comment'>|</div>", "<div class='ads'>|</div>", "<div class='popup'>|</div>", "<div class='consent banner'>|</div>")
WITHIN = ("<article>|</article>", "<main>|</main>", "<main><article>|</article></main>", "<div class='content'>|</div>",
          "<div id='main'><div class='post'>|</div></div>", "<div class='article body'>|</div>", "<section>|</section>")


MARK = "\x02"  # stands before made-up text that is not part of the article


def examples(count: int = 400) -> list[tuple[list[Block], list[int]]]:
    """Labelled pages made by rule: an article amid some of the parts that surround one.

    Surrounding parts are told by the names of their elements, by their wording, or by both:
    some stand in plain elements, also within the article. Part of the words of each text
    are replaced by random letters, so that labels also rest on places and on few words.
    """
    random, out = np.random.default_rng(5), []

    def letters(least: int, most: int) -> str:
        return " ".join("".join(random.choice(list("aeinorstlhdu"), random.integers(2, 9))) for _ in range(random.integers(least, most)))

    def wording(lines: Sequence[str], unknown: float) -> str:
        return " ".join(letters(1, 2) if random.random() < unknown else w for w in lines[random.integers(len(lines))].split())

    def around() -> str:
        return wording(AROUND_WORDS[random.integers(WORDS)], random.choice((0, 0.2, 0.4)))

    def any_words(least: int, most: int) -> str:
        if random.random() < 0.5:
            return letters(least, most)
        words = PROSE_WORDS[random.integers(len(PROSE_WORDS))].split()
        return " ".join(random.choice(words, min(len(words), random.integers(least, most))))

    def prose(most: int) -> str:
        form = random.random()
        if form < 0.6:
            return letters(1, most) if form < 0.4 else any_words(1, 8)
        return " ".join(wording(PROSE_WORDS, random.choice((0, 0.3, 0.7))) for _ in range(random.integers(1, 4)))

    def part(form: str) -> str:
        start, end = form.split("|")
        items = [f"<li><a href='/'>{any_words(1, 4)}</a></li>" if "<ul>" in start else f"<{t}>{any_words(2, 25) if random.random() < 0.7 else around()}</{t}>"
                 for t in random.choice(("p", "div", "span"), random.integers(1, 6))]
        return start + "".join(items) + end

    def plain() -> str:
        """A part that only its words give away; the mark is taken off before the page is read."""
        tag = random.choice(("p", "div", "p", "section", "li"))
        return f"<{tag}>{MARK}{around()}</{tag}>"

    marks = {n for form in AROUND for b in blocks(form.replace("|", "x")) for n in b[0].names()} - {"div", "ul", "section"}
    for _ in range(count):
        before, after = ([part(str(f)) for f in random.choice(AROUND, random.integers(0, 4), replace=False)]
                         + [plain() for _ in range(random.integers(0, 3))] for _ in range(2))
        start, end = str(random.choice(WITHIN)).split("|")
        body = [f"<h1>{letters(3, 12)}</h1>"] + [f"<{t}>{prose(60)}</{t}>" for t in random.choice(
            ("p", "p", "p", "p", "h2", "li", "blockquote", "pre", "td"), random.integers(1, 9))]
        if random.random() < 0.2:
            body.insert(random.integers(1, len(body) + 1), part(str(random.choice(AROUND))))
        for _ in range(random.integers(0, 3)):
            body.insert(random.integers(1, len(body) + 1), plain())
        whole = blocks(f"<html><head><title>{letters(3, 12)}</title></head><body>" + "".join(before) + start + "".join(body) + end
                       + "".join(after) + "</body></html>")
        labels = [int(MARK not in text and "title" not in place.names() and not marks & place.names()) for place, text, _ in whole]
        out.append(([(place, text.replace(MARK, ""), linked) for place, text, linked in whole], labels))
    return out


def train(pages: Sequence[tuple[list[Block], list[int]]], rounds: int = 160, pace: float = 0.02) -> Labeller:
    """Fit on labelled pages (blocks, labels) with all pages at once, by Adam."""
    random, vectors = np.random.default_rng(6), Vectors()
    x, inside = padded([vectors.page(page) for page, _ in pages])
    gold = np.zeros(inside.shape)
    for k, (_, labels) in enumerate(pages):
        gold[:len(labels), k] = labels
    size = (x.shape[2] + HIDDEN + 1, 4 * HIDDEN)
    weights = [random.normal(0, 0.15, size), random.normal(0, 0.15, size), random.normal(0, 0.15, 2 * HIDDEN + 1)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for k in range(1, rounds + 1):
        model = Labeller(*weights)
        kept, kept_back = [], []
        guess, both = model.run(x, inside, (kept, kept_back))
        wrong = (guess - gold) * inside / inside.sum()
        error = wrong[..., None] * model.output
        changes = [_cell_change(error[..., :HIDDEN], inside, model.ahead, kept),
                   _cell_change(error[::-1, :, HIDDEN:-1], inside[::-1], model.back, kept_back), np.einsum("tb,tbh->h", wrong, both)]
        for w, m, v, g in zip(weights, first, second, changes, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= pace * (m / (1 - 0.9 ** k)) / (np.sqrt(v / (1 - 0.99 ** k)) + 1e-8)
    return Labeller(*weights)


def extract(pages: DataFrame, model: Labeller) -> DataFrame:
    """Each row packed as ``row``, with ``text``, the main text of its whole ``html``; null counts as empty."""
    ship(__name__)

    def run(batches):
        vectors = Vectors()
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                found = model.main_text([blocks(h or "") for h in part.column(1).to_pylist()], vectors)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.string())], ["row", "text"])

    kept = [c for c in pages.columns if c != "html"]
    rows = pages.select(F.struct(*kept).alias("row"), "html")
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract(pages, train(examples())).select(
        "row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))
