"""Main text of web pages, by labelling the blocks of a page in sequence.

A page becomes a row of leaf blocks of text, each with its ancestor tags.  A
linear-chain conditional random field scores every block from its ancestors
and its text, and neighbours influence each other; the best labelling
(Viterbi) tells the article from menus, adverts, forms and comments.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm import chain_crf
from tidemark.llm.batches import add_columns

MAIN_TEXT = T.StructType([T.StructField("text", T.StringType())])
FEATURES = 1 << 12
#: Pages of the corpus that training reads, at most, and the characters of each.
SAMPLE_PAGES, SAMPLE_CHARS = 200, 20_000

#: Tags that leave a block whole.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags whose content is no text of the page.
SILENT = frozenset("script style noscript template title head iframe object svg select textarea".split())
RAW = frozenset("script style title textarea".split())
#: Tags that leave an open head open.
IN_HEAD = frozenset("html head title base basefont bgsound link meta script style noscript noframes template".split())
#: Tags that features name; all others count as one.
STRUCTURE = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Tags, and words of class names and ids, by which pages name what is not their article.
ASIDE = frozenset(
    "nav navbar navigation topnav menu header footer sidebar aside widget banner advert advertisement advertising ad promo promotion "
    "sponsor sponsored cookie consent notice alert form subscribe subscription newsletter login signup search share sharing social "
    "comment commentlist reply discussion related recommended recommendation breadcrumb pager pagination copyright legal".split())
#: Tags and words by which pages name their article.
ARTICLE = frozenset("article articlebody content main maincontent post entry story body text".split())
#: A class name that begins with one of these tells what the page has elsewhere, or lacks.
ABOUT_PAGE = frozenset("has have with no without hide hidden is".split())

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^'">]|"[^"]*"|'[^']*')*+)>|<[/!?a-zA-Z][^>]*(?:>|\Z)""", re.S)
# Words of a name: runs of small letters, with a capital before them or not, or of capitals.
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


def _mark(names: str) -> str | None:
    """What the tag name, class names and ids in ``names`` say of their element:
    ``aside``, ``article`` or nothing.  Only whole words count."""
    words = set()
    for name in names.split():
        own = [w.lower() for w in _WORDS.findall(name)]
        if own and (len(own) == 1 or own[0] not in ABOUT_PAGE):
            words.update(own, [w[:-1] for w in own if w.endswith("s")])
    return "aside" if words & ASIDE else "article" if words & ARTICLE else None


class Element:
    """An open element that can hold blocks, with the features of its place.

    An element shares its features with the one around it unless it adds some,
    so a page takes memory in proportion to its length, however deep it is.
    """

    __slots__ = ("around", "tag", "named", "features")

    def __init__(self, around: Element | None, tag: str, names: str = ""):
        # Names of the page as a whole say nothing about single blocks.
        self.around, self.tag, self.named = around, tag, None if tag in ("html", "body") else _mark(names)
        self.features = place_features(around.features if around else frozenset(), tag, self.named)

    def path(self) -> list[tuple[str, str | None]]:
        """Tag and naming of each element from the page's root to this one."""
        out, element = [], self
        while element:
            out.append((element.tag, element.named))
            element = element.around
        return out[::-1]


def place_features(around: frozenset[str], tag: str, named: str | None) -> frozenset[str]:
    """Features of a place inside ``tag``, given those of the place around it."""
    own = {f"in {tag if tag in STRUCTURE else 'other'}"}
    marks = {named, None if tag in ("html", "body") else _mark(tag)} - {None}
    if marks:
        own.add("aside" if "aside" in marks else "article")
    return around if own <= around else around | own


@dataclass
class Block:
    """One leaf block: its text, the element that holds it, the characters inside links."""

    text: str
    element: Element | None
    linked: int


class _Page:
    """The open tags of a page and the blocks so far."""

    def __init__(self):
        self.stack: list[tuple[str, Element | None]] = []  # tag, the nearest element that can hold blocks
        self.open: Counter[str] = Counter()
        self.silent = 0
        self.pieces: list[str] = []
        self.linked = 0
        self.blocks: list[Block] = []

    def top(self) -> str | None:
        return self.stack[-1][0] if self.stack else None

    def push(self, tag: str, names: str) -> None:
        around = self.stack[-1][1] if self.stack else None
        self.stack.append((tag, around if tag in INLINE else Element(around, tag, names)))
        self.open[tag] += 1
        self.silent += tag in SILENT

    def pop(self) -> None:
        tag, _ = self.stack.pop()
        self.open[tag] -= 1
        self.silent -= tag in SILENT

    def close_block(self) -> None:
        if self.pieces:
            text = " ".join(html.unescape("".join(self.pieces)).split())
            if text:
                self.blocks.append(Block(text, self.stack[-1][1] if self.stack else None, self.linked))
            self.pieces, self.linked = [], 0


def blocks(page: str) -> list[Block]:
    """Leaf blocks of a page, in page order.

    Unclosed and stray tags are taken as browsers do: a new paragraph or list
    item ends an open one, and a closing tag ends what is open inside it.  Text
    or a tag that cannot stand in a head ends an open one.  A
    tag that is cut off at the page's end is dropped.
    """
    state = _Page()
    at = 0
    while at <= len(page):
        found = _TAG.search(page, at)
        piece = page[at: found.start() if found else len(page)]
        if state.top() == "head" and piece.strip():
            state.pop()
        if piece and not state.silent:
            state.pieces.append(piece)
            if state.open["a"]:
                state.linked += len(piece)
        if not found:
            break
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            state.close_block()
        if found[1]:
            if state.open[tag]:
                while state.top() != tag:
                    state.pop()
                state.pop()
            continue
        if tag not in IN_HEAD and state.top() == "head":
            state.pop()
        if tag in VOID or found[3].endswith("/") and tag not in RAW:
            continue
        if tag == "body" and state.silent:
            kept = [t for t, _ in state.stack if t not in SILENT]
            state.stack, state.open, state.silent = [], Counter(), 0
            for t in kept:
                state.push(t, "")
        if tag in ("p", "li", "dt", "dd", "tr", "td", "option") or tag[0] == "h" and tag[1:].isdigit():
            while state.stack and (state.top() in INLINE or state.top() in (tag, "p")):
                state.pop()
        state.push(tag, " ".join(filter(None, (x for m in _NAMES.findall(found[3]) for x in m))))
        if tag in RAW:  # no markup inside
            end = re.compile(rf"</{tag}", re.I).search(page, at)
            at = end.start() if end else len(page)
    state.close_block()
    return state.blocks


def element_features(element: Element | None) -> list[str]:
    """Features of the path from the page's root to a block."""
    return path_features([]) if element is None else sorted(element.features) + [_parent(element.tag, element.features)]


def _parent(tag: str | None, place: frozenset[str]) -> str:
    """The feature of a block's own element; a paragraph of an aside is not one of an article."""
    return f"{'aside' if 'aside' in place else 'parent'} {'none' if tag is None else tag if tag in STRUCTURE else 'other'}"


def path_features(path: list[tuple[str, str | None]]) -> list[str]:
    """The features that an element at the end of this path would have."""
    features: frozenset[str] = frozenset()
    for tag, named in path:
        features = place_features(features, tag, named)
    return sorted(features) + [_parent(path[-1][0] if path else None, features)]


def text_features(block: Block) -> list[str]:
    """Features of a block's own text."""
    words = block.text.count(" ") + 1
    return [f"words {min(6, words.bit_length())}", f"links {min(4, 4 * block.linked // len(block.text))}",
            f"ends {block.text[-1] in '.!?…'}", f"mark {block.text[0] in '©&|'}"]


def _hashed(names: list[str]) -> list[int]:
    return [crc32(n.encode()) % FEATURES for n in names]


class BlockModel:
    """Scores of every feature for the labels 0 (aside) and 1 (article)."""

    def __init__(self, weights: np.ndarray, transitions: np.ndarray):
        self.weights = weights.tolist()
        self.transitions = transitions.tolist()
        self.known: dict[object, tuple[float, float]] = {}

    def _score(self, key: object, names: list[str]) -> tuple[float, float]:
        if len(self.known) > 1 << 16:
            self.known.clear()
        rows = [self.weights[i] for i in _hashed(names)]
        self.known[key] = score = (sum(r[0] for r in rows), sum(r[1] for r in rows))
        return score

    def main_text(self, page: str) -> str:
        """Text of the blocks labelled as article, joined by spaces."""
        found = blocks(page)
        emissions = []
        for block in found:
            own = text_features(block)
            place = (block.element.features, block.element.tag) if block.element else None
            a = self.known.get(place) or self._score(place, element_features(block.element))
            b = self.known.get(key := "|".join(own)) or self._score(key, own)
            emissions.append((a[0] + b[0], a[1] + b[1]))
        labels = chain_crf.best_labels(emissions, self.transitions)
        return " ".join(b.text for b, label in zip(found, labels) if label)


#: Labelled pages of common layouts, made up for training; blocks that begin
#: with ``+`` belong to the article.
LAYOUTS = (
    """<body><div class=header><a href=/>Home</a></div><ul class=menu><li><a href=/a>World</a><li><a href=/b>Sport</a></ul>
    <div id=content><h1>+A quiet harbour</h1><p>+The boats came in late that evening, and nobody spoke of the storm.</p>
    <p>+Short.</p><h2>+After the storm</h2><p>+By morning the water lay still, and the nets were drying on the wall.</p></div>
    <div class=comments><h3>2 comments</h3><p>I remember that night very well, it was a long one for all of us.</p><p>Me too!</p></div>
    <div class=sidebar><h3>Popular</h3><p>Ten ways to mend a net that every sailor should know about.</p></div><div class=footer>© Harbour News</div></body>""",
    """<body><header><p>The daily paper for people who like to read slowly and well.</p></header><nav><a href=/>Start</a> <a href=/x>Contact</a></nav>
    <div class=cookie-notice><p>We use cookies to make this site better. Please agree to go on reading.</p></div>
    <main><h1>+Growing beans</h1><p>+Beans want warm soil, and they repay patience with a long harvest.</p><ul><li>+Sow in May.</li><li>+Water in the evening.</li></ul>
    <div class=advert><p>Buy the best seeds in town today, with free delivery to your door.</p></div><p>+Pick them young, before the pods turn hard.</p></main>
    <aside><p>Read also about peas, lentils and other plants for a small garden.</p></aside>
    <form><p>Subscribe to our letter and get a new recipe every week.</p></form><section id=comments><p>Great advice, my beans have never been taller than this year.</p></section><footer><p>All rights reserved.</p></footer></body>""",
    """<body><div class=top-nav><a href=/1>News</a> | <a href=/2>Video</a></div><div class=post-body><h1>+The last train</h1>+It left at nine, half empty.<br>+No one waved.
    <p>+The station master locked the door and walked home through the snow.</p><blockquote>+I will not miss the noise, he said.</blockquote></div>
    <div class=related><a href=/3>The first tram</a></div><div class=newsletter-form><p>Enter your address to hear from us.</p></div><p class=copyright>© Rail Weekly. No copying without consent.</p></body>""",
)


#: Names that pages give their body or a wrapper around everything; each layout is also learned inside these.
WRAPPERS = ("", "has-sidebar", "platform", "navy-theme information", "page wrapper")

#: A block for training: its text with the characters inside links, its path, and its label.
_Example = tuple[Block, list[tuple[str, str | None]], int]


def _rows(examples: list[_Example]) -> list[tuple[list[str], int]]:
    return [(path_features(path) + text_features(block), label) for block, path, label in examples]


def _path(block: Block) -> list[tuple[str, str | None]]:
    return block.element.path() if block.element else []


def _layout(page: str) -> list[_Example]:
    return [(Block(b.text.lstrip("+"), b.element, b.linked), _path(b), int(b.text.startswith("+"))) for b in blocks(page)]


def _marked_up(page: str) -> list[_Example] | None:
    """A page that marks its article by tag, labelled; None for others."""
    out = []
    for block in blocks(page):
        path = _path(block)
        features = path_features(path)
        out.append((block, path, int(("in article" in features or "in main" in features) and "aside" not in features)))
    return out if 0 < sum(label for *_, label in out) < len(out) else None


def _as_div(tag: str, named: str | None) -> tuple[str, str | None]:
    """An element as pages have it that name their parts by class, not by tag."""
    if tag in ("article", "main"):
        return "div", named
    return ("div", "aside") if tag in ASIDE else (tag, named)


def fit(pages: list[str]) -> BlockModel:
    """Learn from the fixed layouts and from pages that mark their article.

    Each of these pages is also seen with plain elements in place of those
    tags, and with an aside moved into the article, so that the model learns from
    the other features as well.
    """
    chains = []
    for page in LAYOUTS:
        for name in WRAPPERS:
            chains += [_rows(_layout(f"<body class='{name}'><div class='{name}'>{page}</div></body>"))] * (1 + len(pages) // 50)
    for page in pages:
        marked = _marked_up(page)
        if marked is None:
            continue
        chains.append(_rows(marked))
        first = [label for *_, label in marked].index(1)
        aside, its_path, _ = next(e for e in marked if not e[2])
        plain = [(b, [_as_div(*step) for step in path], label) for b, path, label in marked]
        moved = (aside, marked[first][1][:-1] + its_path[-2:], 0)
        chains.append(_rows(plain))
        chains.append(_rows([*marked[: first + 1], moved, *marked[first + 1:]]))
    rows = [row for chain in chains for row in chain]
    starts = np.concatenate([np.arange(len(c)) == 0 for c in chains])
    features = [_hashed(names) for names, _ in rows]
    weights, transitions = chain_crf.train(
        np.concatenate(features), np.repeat(np.arange(len(rows)), [len(f) for f in features]),
        np.array([label for _, label in rows]), starts, FEATURES, 2, rounds=60)
    return BlockModel(weights, transitions)


def train(pages: DataFrame, html_col: str = "html", sample: int = SAMPLE_PAGES, chars: int = SAMPLE_CHARS) -> BlockModel:
    """Fit a model on at most ``sample`` pages of at most ``chars`` characters,
    picked by a hash of their text."""
    usable = pages.where(F.length(html_col).between(1, chars)).select(html_col)
    total = usable.count()
    draw = F.pmod(F.xxhash64(html_col, F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    rows = usable.where(draw < 0.8 * sample / max(1, total)).limit(sample).collect()
    return fit(sorted(r[0] for r in rows))


def extract_text(pages: DataFrame, model: BlockModel, html_col: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Add ``text``, the main text of each page.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by one space in page order.  A null or empty
    page, or one without an article, has an empty text.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([shared.value.main_text(t) if t else "" for t in texts.to_pylist()], pa.string())]

    return add_columns(pages, html_col, MAIN_TEXT, compute, keep)
