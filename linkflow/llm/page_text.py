"""Main text of web pages: a bidirectional LSTM labels the blocks of each page in sequence.

A block is a stretch of text between block-level tags.  The network sees its tag
path, its words and how much of it is links, reads the page from both ends, and
says for every block whether it belongs to the article.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A comment, a tag with its attributes, or a declaration; each ends with the page if it isn't closed.
#: A quote opens a string only right after an equals sign; elsewhere it is part of a name or value.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""", re.S
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: How class names start that set the look of text, such as text-sm, and don't say what it is.
STYLES = re.compile(r"(?<![\w-])(?:text-|content-(?=(?:center|start|end|between|around|evenly|normal|none)\b))")
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is no text of the page.
HIDDEN = frozenset("script style template noscript iframe object svg math title textarea select".split())
#: Of these, the ones that are empty if their tag ends with a slash, and what ends an open one.
DRAWN = frozenset(("svg", "math"))
PAGE_PART = re.compile(r"<(?=/?(?:article|aside|blockquote|body|div|dl|footer|h[1-6]|header|main|nav|ol|p|pre|section|table|ul)\b)", re.I)
#: Elements that stand within a line; all others end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Elements that end an open one of the same kind.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

#: Words in tag names, classes, ids and roles that tell the article from the rest.
ARTICLE_NAMES = "article main content post entry story body text".split()
OTHER_NAMES = (
    "nav navigation menu header footer aside sidebar ad ads advert advertisement sponsored banner promo cookie consent notice alert popup modal "
    "form search login signup newsletter subscribe comment comments respond related recommended share social breadcrumb breadcrumbs "
    "pagination widget copyright toolbar contentinfo complementary"
).split()
TELLING = frozenset((*ARTICLE_NAMES, *OTHER_NAMES))

#: Elements around a block that its path names; what lies further out has no weight left.
NEAREST = 64

PATH_DIMS, WORD_DIMS, SHAPE_DIMS = 96, 32, 4
INPUTS = PATH_DIMS + WORD_DIMS + SHAPE_DIMS
UNITS = 24
#: Pages whose blocks the network is fitted on at most, and blocks taken of each.
SAMPLE_PAGES, SAMPLE_BLOCKS = 300, 200
#: Pages that are read together.
PAGES_AT_ONCE = 256


@dataclass(slots=True)
class Block:
    path: tuple[tuple[str, ...], ...]  #: the nearest elements' tags and other names, from the outermost to the innermost
    text: str
    linked: int  #: characters within links


def blocks(page: str) -> list[Block]:
    """The non-empty blocks of a page in order, references decoded and white space reduced to single blanks."""
    found: list[Block] = []
    open_tags: list[tuple[str, tuple[str, ...]]] = []
    number_open: Counter[str] = Counter()
    parts: list[str] = []
    linked = at = links = 0

    def end_block() -> None:
        nonlocal linked
        if parts:
            text = " ".join("".join(parts).split())
            if text:
                found.append(Block(tuple(names for _, names in open_tags[-NEAREST:]), text, linked))
            parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            text = html.unescape(text) if "&" in text else text
            parts.append(text)
            if links:
                linked += len(text)

    def close(depth: int) -> None:
        nonlocal links
        links -= sum(tag == "a" for tag, _ in open_tags[depth:])
        number_open.subtract(tag for tag, _ in open_tags[depth:])
        del open_tags[depth:]

    while True:
        tag = MARKUP.search(page, at)
        if tag is None:
            add(page[at:])
            end_block()
            return found
        add(page[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            end_block()
        elif name == "br":
            parts.append(" ")
        if tag[1]:
            if number_open[name]:
                close(next(i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == name))
        elif name in HIDDEN:
            if name in DRAWN and tag[3].endswith("/"):
                continue
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(page, at)
            if end is None and name in DRAWN:
                part = PAGE_PART.search(page, at)
                at = part.start() if part else len(page)
            else:
                at = end.end() if end else len(page)
        elif name not in VOID and name != "head":  # all that may stand in a head is hidden or void, so anything else is the body
            if name not in INLINE:
                ends = CLOSES.get(name, ())
                for i in range(len(open_tags) - 1, max(-1, len(open_tags) - 9), -1):
                    if open_tags[i][0] == "p" or open_tags[i][0] in ends:
                        close(i)
                        break
                    if open_tags[i][0] not in INLINE:
                        break
            given = " ".join(filter(None, (x for m in NAMES.finditer(tag[3]) for x in m.groups()))) if "=" in tag[3] else ""
            open_tags.append((name, (name, *re.findall("[a-z]+", STYLES.sub("", given.lower())))))
            number_open[name] += 1
            links += name == "a"


@cache
def _name_vector(name: str) -> np.ndarray:
    """A fixed direction for each name."""
    return np.random.default_rng(zlib.crc32(name.encode())).choice([-1.0, 1.0], PATH_DIMS).astype(np.float32) / np.sqrt(PATH_DIMS)


@cache
def _element_vector(names: tuple[str, ...]) -> np.ndarray:
    """The vectors of an element's tag and telling names, and those of all others scaled to the length of one."""
    tag, *given = dict.fromkeys(names)
    total, others = 0.7 * _name_vector(tag), [name for name in given if name not in TELLING]
    for name in given:
        total = total + _name_vector(name) / (1 if name in TELLING else np.float32(np.sqrt(len(others))))
    return total


@cache
def _path_vector(path: tuple[tuple[str, ...], ...]) -> np.ndarray:
    """The elements' vectors added up; the nearer to the text, the more an element counts."""
    total = np.zeros(PATH_DIMS, np.float32)
    for names in path:
        total = 0.7 * total + _element_vector(names)
    return total


def describe(page: list[Block]) -> np.ndarray:
    """The network's input for each block."""
    if len(page) > 0 and _path_vector.cache_info().currsize > 50_000:
        _path_vector.cache_clear()
        _element_vector.cache_clear()
        _name_vector.cache_clear()
    rows = np.zeros((len(page), INPUTS), np.float32)
    for row, block in zip(rows, page, strict=True):
        row[:PATH_DIMS] = _path_vector(block.path)
        words = block.text.lower().encode().split()
        hashed = np.bincount([zlib.crc32(word) % WORD_DIMS for word in words], minlength=WORD_DIMS)
        row[PATH_DIMS : PATH_DIMS + WORD_DIMS] = hashed / len(words)
        row[-SHAPE_DIMS:] = np.log1p(len(words)) / 5, block.linked / max(1, len(block.text)), block.text[-1] in ".!?", 1
    return rows


def named_label(path: Iterable[tuple[str, ...]]) -> int:
    """1 for article, 0 for other parts, by the innermost telling name; -1 if none tells."""
    return next((int(name in ARTICLE_NAMES) for names in reversed(tuple(path)) for name in reversed(names) if name in TELLING), -1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _read(x: np.ndarray, mask: np.ndarray, w: dict[str, np.ndarray], keep: bool = False) -> tuple[np.ndarray, list]:
    """One LSTM over x (steps, pages, inputs); where mask is 0 the state stays as it was."""
    steps, pages, _ = x.shape
    given = x @ w["x"] + w["b"]
    h = c = np.zeros((pages, UNITS), np.float32)
    out, kept = np.empty((steps, pages, UNITS), np.float32), []
    for t in range(steps):
        z = given[t] + h @ w["h"]
        gates, new = _sigmoid(z[:, : 3 * UNITS]), np.tanh(z[:, 3 * UNITS :])
        i, f, o = gates[:, :UNITS], gates[:, UNITS : 2 * UNITS], gates[:, 2 * UNITS :]
        on = mask[t][:, None]
        now = f * c + i * new
        squashed = np.tanh(now)
        if keep:
            kept.append((h, c, i, f, o, new, squashed, on))
        h, c = on * o * squashed + (1 - on) * h, on * now + (1 - on) * c
        out[t] = h
    return out, kept


def _unread(x: np.ndarray, d_out: np.ndarray, kept: list, w: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Gradients of one LSTM, backwards through its steps."""
    d_given = np.empty((*d_out.shape[:2], 4 * UNITS), np.float32)
    d_h = d_c = np.zeros(d_out.shape[1:], np.float32)
    d_wh = np.zeros_like(w["h"])
    for t in range(len(kept) - 1, -1, -1):
        h, c, i, f, o, new, squashed, on = kept[t]
        d_h = d_h + d_out[t]
        d_o = on * d_h * squashed
        d_now = on * (d_c + d_h * o * (1 - squashed**2))
        z = np.hstack([d_now * new * i * (1 - i), d_now * c * f * (1 - f), d_o * o * (1 - o), d_now * i * (1 - new**2)])
        d_given[t] = z
        d_wh += h.T @ z
        d_h, d_c = z @ w["h"].T + (1 - on) * d_h, d_now * f + (1 - on) * d_c
    flat = d_given.reshape(-1, 4 * UNITS)
    return {"x": x.reshape(-1, x.shape[2]).T @ flat, "h": d_wh, "b": flat.sum(axis=0)}


class BlockLabeller:
    """A bidirectional LSTM with one output for each block."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        side = lambda: {"x": draw(INPUTS, 4 * UNITS), "h": draw(UNITS, 4 * UNITS), "b": np.repeat(np.float32([0, 1, 0, 0]), UNITS)}
        self.weights = {"down": side(), "up": side(), "out": {"w": draw(2 * UNITS), "b": np.zeros(1, np.float32)}}

    @staticmethod
    def _stacked(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        x = np.zeros((max(map(len, pages)), len(pages), INPUTS), np.float32)
        mask = np.zeros(x.shape[:2], np.float32)
        for i, page in enumerate(pages):
            x[: len(page), i], mask[: len(page), i] = page, 1
        return x, mask

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each block of each page whether it belongs to the article."""
        result: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i, page in enumerate(pages) if len(page)), key=lambda i: len(pages[i]))
        while order:  # pages of like length are read side by side
            size = len(pages[order[0]])
            group = [i for i in order if len(pages[i]) <= 1.3 * size + 4]
            order = order[len(group) :]
            x, mask = self._stacked([pages[i] for i in group])
            down, up = _read(x, mask, self.weights["down"])[0], _read(x[::-1], mask[::-1], self.weights["up"])[0][::-1]
            score = np.concatenate([down, up], axis=2) @ self.weights["out"]["w"] + self.weights["out"]["b"]
            for column, i in enumerate(group):
                result[i] = score[: len(pages[i]), column] > 0
        return result

    def train(self, pages: list[np.ndarray], labels: list[np.ndarray], steps: int = 300, at_once: int = 48, seed: int = 5) -> None:
        """Minimise the log loss over blocks with label 0 or 1 (Adam); -1 is left out."""
        rng = np.random.default_rng(seed)
        first = {k: {n: np.zeros_like(v) for n, v in part.items()} for k, part in self.weights.items()}
        second = {k: {n: np.zeros_like(v) for n, v in part.items()} for k, part in self.weights.items()}
        for step in range(1, steps + 1):
            drawn = rng.integers(len(pages), size=at_once)
            x, mask = self._stacked([pages[i] for i in drawn])
            target = np.full(mask.shape, -1, np.float32)
            for column, i in enumerate(drawn):
                target[: len(labels[i]), column] = labels[i]
            down, kept_down = _read(x, mask, self.weights["down"], keep=True)
            up, kept_up = _read(x[::-1], mask[::-1], self.weights["up"], keep=True)
            both = np.concatenate([down, up[::-1]], axis=2)
            out = self.weights["out"]
            error = (_sigmoid(both @ out["w"] + out["b"]) - target) * (target >= 0) / max(1, (target >= 0).sum())
            d_both = error[:, :, None] * out["w"]
            gradients = {
                "down": _unread(x, d_both[:, :, :UNITS], kept_down, self.weights["down"]),
                "up": _unread(x[::-1], d_both[::-1, :, UNITS:], kept_up, self.weights["up"]),
                "out": {"w": np.tensordot(error, both, 2), "b": error.sum(keepdims=True).reshape(1)},
            }
            rate = 0.01 * (1 - 0.9 * step / steps)
            for k, part in gradients.items():
                for n, gradient in part.items():
                    first[k][n] += 0.1 * (gradient - first[k][n])
                    second[k][n] += 0.01 * (gradient**2 - second[k][n])
                    self.weights[k][n] -= rate * (first[k][n] / (1 - 0.9**step)) / (np.sqrt(second[k][n] / (1 - 0.99**step)) + 1e-7)


def _rearranged(pool: np.ndarray, pages: int, rng: np.random.Generator) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pages put together from known blocks under other names, so that no single page layout is learned."""
    for _ in range(pages):
        rows, labels = [], []
        sections = [0] * rng.integers(1, 5) + [1] + [0] * rng.integers(1, 5)
        for is_article in sections:
            name = str(rng.choice(ARTICLE_NAMES if is_article else OTHER_NAMES))
            outer = ["html", "body", *rng.choice(["div", "section", "wrapper", "page", "row", "col", "main"], rng.integers(0, 3))]
            tags = ["p", "p", "p", "h", "li", "div", "blockquote"] if is_article else ["p", "li", "div", "span", "a", "h", "label"]
            own = (name,) if name in ("article", "main", "nav", "header", "footer", "aside", "form") else ("div", name)
            for _ in range(rng.integers(1, 16) if is_article else rng.integers(1, 8)):
                row = pool[rng.integers(len(pool))].copy()
                row[:PATH_DIMS] = _path_vector((*((str(tag),) for tag in outer), own, *([("ul",)] if rng.random() < 0.2 else []), (str(rng.choice(tags)),)))
                rows.append(row)
                labels.append(is_article)
        yield np.array(rows), np.array(labels, np.float32)


def fit(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> BlockLabeller:
    """Fit the network on pages (page_id, html) whose tags name their parts, and on rearrangements of their blocks.

    The ``sample_pages`` pages with the smallest hashes of their ids are taken.
    """
    chosen = pages.where(F.length("html") > 0).select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(sample_pages)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page in batch.column("html").to_pylist():
                found = blocks(page)[:SAMPLE_BLOCKS]
                labels = np.array([named_label(block.path) for block in found], np.float32)
                yield pa.RecordBatch.from_pydict({"x": [describe(found).tobytes()], "y": [labels.tobytes()]}, schema=pa.schema([("x", pa.binary()), ("y", pa.binary())]))

    sample = pages.join(F.broadcast(chosen), "page_id", "left_semi").select("html").mapInArrow(read, "x binary, y binary").collect()
    known = [(np.frombuffer(r.x, np.float32).reshape(-1, INPUTS), np.frombuffer(r.y, np.float32)) for r in sorted(sample) if r.x][: 2 * sample_pages]
    pool = np.concatenate([x for x, _ in known]) if known else np.zeros((1, INPUTS), np.float32)
    known += _rearranged(pool, 2 * sample_pages, np.random.default_rng(9))
    network = BlockLabeller()
    network.train(*map(list, zip(*known, strict=True)))
    return network


def main_text(pages: DataFrame, network: BlockLabeller) -> DataFrame:
    """page_id, url and text: the article's blocks in page order, joined by line ends.

    Text is empty for null and empty pages and for pages without an article.
    Scripts, styles, markup and comments in the markup are never text.  A page
    may end anywhere.  Other columns are left out.
    """
    shared = pages.sparkSession.sparkContext.broadcast(network)
    chosen = pages.select("page_id", "url", "html")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, PAGES_AT_ONCE):
                batch = whole.slice(start, PAGES_AT_ONCE)
                found = [blocks(page or "") for page in batch.column("html").to_pylist()]
                kept = shared.value.label([describe(page) for page in found])
                texts = ["\n".join(b.text for b, keep in zip(page, keeps, strict=True) if keep) for page, keeps in zip(found, kept, strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    ids = {name: kind for name, kind in chosen.dtypes}
    return chosen.mapInArrow(run, f"page_id {ids['page_id']}, url {ids['url']}, text string")
