"""Main text of web pages by a linear-chain conditional random field.

A page is cut into leaf blocks: runs of text that no block-level tag interrupts.
Each block has features of its ancestors (tags, and words of their class, id and
role) and of its text (length, share of linked text, sentence marks).  The
field scores each block as main text or not and each pair of neighbours, and
Viterbi decoding picks the best labelling of the whole page.  It is trained
on labelled pages; ``sample_pages`` writes a set with common layouts.
"""

from __future__ import annotations

import html
import random
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from hackney.llm.textbytes import text_slices
from hackney.sources.tables import read_table

#: A tag's attributes.  Quotes count only after an equals sign, and a tag that nothing ends takes the rest of the page.
_ATTRIBUTES = r"""((?:[^>=]|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|[^\s"'>][^\s>]*+|(?=>)|\Z))*+)(?:>|\Z)"""
_MARKUP = re.compile(r"<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/(?![a-zA-Z]))[^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)" + _ATTRIBUTES, re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+")
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
              "strike strong sub sup time tt u var wbr object "
              "annotation annotation-xml maction math menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts "
              "mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never page text.
_SILENT = set("iframe noembed noframes script select style svg template textarea title".split())
_SILENT_END = {t: re.compile(rf"</{t}\s*>", re.I) for t in _SILENT}
#: Silent elements that hold markup: an end tag closes the last one open.
_SILENT_TAGS = {t: re.compile(rf"</{t}\s*>|<{t}(?=[\s/>]){_ATTRIBUTES}", re.I) for t in ("select", "svg", "template")}
#: Elements that a slash at the end of the start tag closes.
_SELF_CLOSING = set("math object svg".split())


class Block(NamedTuple):
    text: str
    features: tuple[str, ...]


def _element_ends(page: str, tag: str) -> dict[int, int]:
    """The end of each closed element of a silent tag by its start."""
    opened, ends = [], {}
    for mark in _SILENT_TAGS[tag].finditer(page):
        if not mark[0].startswith("</"):
            if tag not in _SELF_CLOSING or not mark[0].endswith("/>"):
                opened.append(mark.start())
        elif opened:
            ends[opened.pop()] = mark.end()
    return ends


def leaf_blocks(page: str) -> list[Block]:
    """The non-empty leaf blocks of a page in order, with their features."""
    blocks: list[Block] = []
    stack: list[tuple[str, list[str]]] = []
    active: Counter[str] = Counter()
    parts: list[str] = []
    linked = 0
    ends: dict[str, dict[int, int]] = {}
    unclosed: set[str] = set()

    def silent_end(tag: str, start: int, at: int) -> int:
        """Where the page goes on: after the element, or after its start tag if nothing closes it."""
        if tag in _SILENT_TAGS:
            if tag not in ends:
                ends[tag] = _element_ends(page, tag)
            return ends[tag].get(start, at)
        found = None if tag in unclosed else _SILENT_END[tag].search(page, at)
        if found:
            return found.end()
        unclosed.add(tag)
        return len(page) if tag in ("script", "style") else at

    def close() -> None:
        (_, names) = stack.pop()
        for n in names:
            active[n] -= 1
            if not active[n]:
                del active[n]

    def flush() -> None:
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                blocks.append(Block(text, (*active, *_text_features(text, linked))))
            parts.clear()
        linked = 0

    at = 0
    while True:
        mark = _MARKUP.search(page, at)
        if (end := mark.start() if mark else len(page)) > at:
            parts.append(page[at:end])
            if "tag a" in active:
                linked += end - at
        if not mark:
            break
        at = mark.end()
        if not mark[2]:
            continue
        tag = mark[2].lower()
        if tag not in _INLINE:
            flush()
        if mark[1]:
            if f"tag {tag}" in active:
                while stack[-1][0] != tag:
                    close()
                close()
        elif tag in _SELF_CLOSING and mark[3].endswith("/"):
            continue
        elif tag in _SILENT:
            at = silent_end(tag, mark.start(), at)
        elif tag not in _VOID:
            if tag not in _INLINE:  # a new block ends an open paragraph and what is open in it
                while stack and (stack[-1][0] in _INLINE or stack[-1][0] == "p"):
                    close()
            names = {f"tag {tag}"} | {f"name {w.lower()}" for v in _NAMES.findall(mark[3]) for w in _NAME_WORDS.findall("".join(v))}
            stack.append((tag, list(names)))
            active.update(names)
    flush()
    return blocks


def _text_features(text: str, linked: int) -> Iterator[str]:
    words = text.count(" ") + 1
    yield f"words {min(words.bit_length(), 6)}"
    if linked * 2 > len(text):
        yield "mostly links"
    if text[-1] in ".!?:;\"”»":
        yield "ends like a sentence"
    if "©" in text or "|" in text:
        yield "has legal or list marks"
    yield "any"


class Field(NamedTuple):
    """Feature weights and neighbour scores; index 1 is main text."""

    weights: dict[str, np.ndarray]
    pairs: np.ndarray


def train_field(pages: Iterable[tuple[str, list[int]]], steps: int = 150, rate: float = 0.1, decay: float = 1e-3) -> Field:
    """Fit the field to (html, label of each leaf block) by gradient ascent on the conditional likelihood."""
    rows = []
    for page, labels in pages:
        blocks = leaf_blocks(page)
        if len(blocks) != len(labels):
            raise ValueError(f"{len(labels)} labels for {len(blocks)} blocks")
        if blocks:
            rows.append((blocks, labels))
    if not rows:
        raise ValueError("no labelled pages")
    names = {n: i for i, n in enumerate(sorted({f for blocks, _ in rows for b in blocks for f in b.features}))}
    longest = max(len(labels) for _, labels in rows)
    x = np.zeros((len(rows), longest, len(names)), dtype=np.float32)
    y = np.zeros((len(rows), longest, 2))
    there = np.zeros((len(rows), longest))
    for r, (blocks, labels) in enumerate(rows):
        for t, (b, label) in enumerate(zip(blocks, labels)):
            x[r, t, [names[f] for f in b.features]] = 1
            y[r, t, label] = there[r, t] = 1
    weights, pairs = np.zeros((len(names), 2)), np.zeros((2, 2))
    seen_pairs = np.einsum("rti,rtj->ij", y[:, :-1], y[:, 1:])
    moments = [np.zeros_like(weights), np.zeros_like(weights), np.zeros_like(pairs), np.zeros_like(pairs)]
    for step in range(1, steps + 1):
        local = (x @ weights) * there[..., None]
        forward, backward = np.zeros_like(local), np.zeros_like(local)
        forward[:, 0] = local[:, 0]
        for t in range(1, longest):
            moved = np.logaddexp.reduce(forward[:, t - 1, :, None] + pairs, axis=1) + local[:, t]
            forward[:, t] = np.where(there[:, t, None] > 0, moved, forward[:, t - 1])
        for t in range(longest - 2, -1, -1):
            moved = np.logaddexp.reduce(pairs + (local[:, t + 1] + backward[:, t + 1])[:, None, :], axis=2)
            backward[:, t] = np.where(there[:, t + 1, None] > 0, moved, 0)
        total = np.logaddexp.reduce(forward[:, -1], axis=1)
        chance = np.exp(forward + backward - total[:, None, None]) * there[..., None]
        joint = np.exp(forward[:, :-1, :, None] + pairs + (local + backward)[:, 1:, None, :] - total[:, None, None, None])
        up = [np.einsum("rtf,rty->fy", x, y - chance) / len(rows) - decay * weights,
              (seen_pairs - (joint * there[:, 1:, None, None]).sum((0, 1))) / len(rows) - decay * pairs]
        for k, (value, g) in enumerate(zip((weights, pairs), up)):
            moments[2 * k] = 0.9 * moments[2 * k] + 0.1 * g
            moments[2 * k + 1] = 0.99 * moments[2 * k + 1] + 0.01 * g * g
            value += rate * (moments[2 * k] / (1 - 0.9**step)) / (np.sqrt(moments[2 * k + 1] / (1 - 0.99**step)) + 1e-8)
    return Field({n: weights[i] for n, i in names.items()}, pairs)


def main_text(page: str, field: Field) -> str:
    """The page's main text: blocks on the best path's main state, joined by spaces."""
    blocks = leaf_blocks(page)
    (stay0, to1), (to0, stay1) = field.pairs.tolist()
    known = field.weights
    best0 = best1 = 0.0
    came: list[tuple[int, int]] = []
    for block in blocks:
        found = [known[f] for f in block.features if f in known]
        own0, own1 = sum(float(w[0]) for w in found), sum(float(w[1]) for w in found)
        if came:
            from0, from1 = int(best1 + to0 > best0 + stay0), int(best1 + stay1 > best0 + to1)
            best0, best1 = max(best0 + stay0, best1 + to0) + own0, max(best0 + to1, best1 + stay1) + own1
            came.append((from0, from1))
        else:
            best0, best1 = own0, own1
            came.append((0, 0))
    state, kept = int(best1 > best0), []
    for block, step in zip(reversed(blocks), reversed(came)):
        if state:
            kept.append(block.text)
        state = step[state]
    return " ".join(reversed(kept))


#: Wrappers of main text and of everything else; {} takes the text of one block.
_MAIN = ("<h1>{}</h1>", "<h2>{}</h2>", "<p>{}</p>", "<p>{}</p>", "<p>{}</p>", "<p><b>{}</b><br>", "<p>{}", "<ul><li>{}</li></ul>",
         "<blockquote>{}</blockquote>", "<pre>{}</pre>", "<figure><figcaption>{}</figcaption></figure>", "<table><tr><td>{}</td></tr></table>",
         "<p>{}</p>", "<h3>{}</h3>", "<div>{}</div>", "<ol><li>{}</li></ol>")
_BODIES = ("<article>{}</article>", "<article>{}</article>", "<main>{}</main>", "<main><article>{}</article></main>",
           "<div class='content'>{}</div>", "<div id='post-body'>{}</div>", "<div class='article-text'>{}</div>", "<div><div>{}</div></div>",
           "<section class='entry'>{}</section>", "<div role='main'>{}</div>")
_BEFORE = ("<nav><ul><li><a href='/'>{}</a></li></ul></nav>", "<div class='menu'><a href='/'>{}</a></div>", "<header>{}</header>",
           "<div class='ad'>{}</div>", "<div class='cookie-notice'>{}</div>", "<div class='header'><span>{}</span></div>",
           "<aside>{}</aside>", "<div class='banner advert'>{}</div>", "<form><label>{}</label><input></form>", "<div role='navigation'>{}</div>",
           "<div class='breadcrumb'><a href='/'>{}</a></div>", "<noscript>{}</noscript>", "<div class='notice'>{}</div>", "<div role='alert'>{}</div>")
_AFTER = ("<footer>© {}</footer>", "<aside class='sidebar'><p>{}</p></aside>", "<div class='comments'><p>{}</p></div>",
          "<section id='comments'><div class='comment'><p>{}</p></div></section>", "<div class='related'><a href='/'>{}</a></div>",
          "<div class='footer'>{}</div>", "<form class='newsletter'><p>{}</p><button></button></form>", "<div class='share social'>{}</div>",
          "<div class='ads'>{}</div>", "<div class='sidebar'><h3>{}</h3></div>", "<footer><p>{}</p></footer>", "<div class='promo sponsored'>{}</div>",
          "<ol class='comment-list'><li>{}</li></ol>", "<div class='subscribe'>{}</div>", "<div class='disclaimer legal'>{}</div>")


def sample_pages(count: int = 400, seed: int = 7) -> Iterator[tuple[str, list[int]]]:
    """Labelled training pages: common layouts filled with made-up words.

    Menus, notices, adverts, forms and comments also stand inside the article.
    """
    rng = random.Random(seed)

    def text(low: int, high: int) -> str:
        words = ["".join(rng.choices("aeinorst", k=rng.randint(1, 9))) for _ in range(rng.randint(low, high))]
        return " ".join(words).capitalize() + rng.choice(("", ".", ".", "."))

    def others(wrappers: tuple[str, ...], most: int) -> list[tuple[str, int]]:
        return [(w.format(text(1, rng.choice((3, 12, 40)))), 0) for w in rng.choices(wrappers, k=rng.randint(0, most))]

    for _ in range(count):
        inner: list[tuple[str, int]] = []
        for wrapper in ["<h1>{}</h1>"] * (rng.random() < 0.7) + rng.choices(_MAIN, k=rng.randint(1, 9)):
            inner.append((wrapper.format(text(1, rng.choice((4, 15, 90)))), 1))
            if rng.random() < 0.08:
                inner += others(_BEFORE + _AFTER, 1)
        inner += others(_AFTER, 1) if rng.random() < 0.3 else []
        before, after = others(_BEFORE, 5), others(_AFTER, 5)
        body = rng.choice(_BODIES).format("".join(part for part, _ in inner))
        page = "<html><body>" + "".join(p for p, _ in before) + body + "".join(p for p, _ in after) + "</body></html>"
        yield page, [label for _, label in before + inner + after]


def extract_main_text(pages: DataFrame, field: Field | None = None) -> DataFrame:
    """Every row of ``pages`` with the main text of its ``html`` in ``text`` (a former ``text`` is replaced).

    A null or empty page, or one without main text, gives an empty string.
    ``field`` defaults to one trained on ``sample_pages``.
    """
    pages = pages.drop("text")
    model = pages.sparkSession.sparkContext.broadcast(field or train_field(sample_pages()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch["html"]):
                rows = batch.slice(a, b - a)
                found = [main_text(h or "", model.value) for h in rows["html"].to_pylist()]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(found, pa.string())], names=[*rows.schema.names, "text"])

    return pages.mapInArrow(run, ", ".join(f"`{n.replace('`', '``')}` {t}" for n, t in [*pages.dtypes, ("text", "string")]))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
