"""Main text of web pages by a conditional random field over leaf blocks.

A page becomes its sequence of leaf blocks: runs of text between block-level
tags, each with the tags and class names it lies in. A linear-chain conditional
random field labels every block as main text or not from ancestor and text
features and from the label of the block before it; Viterbi decoding finds the
best labelling of the whole page. The model is trained once, on labelled page
layouts, and is a few hundred numbers that every task receives.
"""

from __future__ import annotations

import html as entities
import re
from collections import defaultdict
from collections.abc import Container, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loadcurve.session import ship_library

#: Elements that end a leaf block where they start or end.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary table "
    "tbody td tfoot th thead title tr ul".split()
)
#: Elements whose content is never page text.
HIDDEN_TAGS = "script|style|noscript|template|textarea|iframe|svg|object|math"
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: A start tag closes an open element of the same kind, up to the given ancestors.
SELF_CLOSING = {
    "p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option",
}

_LEX = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN_TAGS})\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))|[^>=]+|=)*+)(?:>|\Z)|([^<]+|<)""",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")
_CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)


@dataclass
class Block:
    """A leaf block: its text and everything it lies in."""

    text: str
    context: frozenset[str]
    links: int = 0


@dataclass
class _Open:
    tag: str
    context: frozenset[str]


@dataclass
class _Page:
    """The open elements, the depths at which each tag is open, and the blocks so far."""

    stack: list[_Open] = field(default_factory=lambda: [_Open("", frozenset())])
    depths: dict[str, list[int]] = field(default_factory=lambda: defaultdict(list))
    blocks: list[Block] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    links: int = 0

    def end_block(self) -> None:
        text = " ".join(entities.unescape("".join(self.parts)).split())
        if text:
            self.blocks.append(Block(text, self.stack[-1].context, self.links))
        self.parts, self.links = [], 0

    def open(self, tag: str, context: frozenset[str]) -> None:
        self.depths[tag].append(len(self.stack))
        self.stack.append(_Open(tag, context))

    def close(self, tags: Sequence[str], within: Sequence[str] = ()) -> None:
        """Close the innermost open element of ``tags``, unless one of ``within`` lies deeper."""
        innermost = lambda names: max((self.depths[t][-1] for t in names if self.depths.get(t)), default=0)
        depth = innermost(tags)
        if depth and depth >= innermost(within):
            for element in self.stack[depth:]:
                self.depths[element.tag].pop()
            del self.stack[depth:]


_CONTAINERS = tuple("table ul ol dl select div article section aside nav footer header main form body".split())


def leaf_blocks(page: str | None, names: Container[str] | None = None) -> list[Block]:
    """The leaf blocks of a page in page order; none for null, empty or textless pages.

    With ``names``, only those tags and class names are kept in a block's context,
    which bounds it on pages with endless nesting. The work grows with the length
    of the page, however malformed it is; a tag that never ends takes the rest.

    Unclosed and wrongly nested tags are read as browsers do in the common
    cases. White space inside a block becomes single spaces and character
    references are decoded.
    """
    state = _Page()
    for hidden, slash, name, rest, text in _LEX.findall(page or ""):
        if text:
            state.parts.append(text)
            if state.stack[-1].tag == "a":
                state.links += len(text)
            continue
        tag = name.lower()
        if not tag:
            continue
        if tag in BLOCK_TAGS:
            state.end_block()
        elif tag == "br":
            state.parts.append(" ")
        if slash:
            state.close([tag])
            continue
        if tag in VOID_TAGS:
            continue
        if tag in SELF_CLOSING:
            state.close(SELF_CLOSING[tag].split(), _CONTAINERS)
        context = state.stack[-1].context
        if tag in BLOCK_TAGS:
            own = {f"<{tag}>"}
            if rest:
                found = " ".join("".join(n) for n in _NAMES.findall(rest))
                own.update(_WORD.findall(_CAMEL.sub(" ", found).lower()))
                if _HIDDEN.search(rest):
                    own.add("hidden")
            own = {n for n in own if n not in context and (names is None or n in names)}
            context = context | own if own else context
        state.open(tag, context)
    state.end_block()
    return state.blocks


def features(blocks: Sequence[Block]) -> list[list[str]]:
    """Names of the features that hold for each block."""
    out = []
    for block in blocks:
        words = block.text.count(" ") + 1
        linked = block.links / len(block.text)
        own = [
            f"words {min(6, words.bit_length())}",
            f"links {min(3, int(4 * linked))}",
            "sentence" if block.text[-1] in ".!?…\"”»" else "no sentence",
            "bias",
        ]
        if block.text[0] in "©" or "©" in block.text[:40]:
            own.append("copyright")
        out.append(own + sorted(block.context))
    return out


#: Page layouts made up for training. Each line is one block or tag; a leading
#: "+" marks main text. S, M and L stand for a short, middle and long text,
#: K for a linked one.
LAYOUTS = (
    "<head><title>|S|</title></head><body><nav><ul><li>|K|<li>|K|<li>|K|</ul></nav><div class=ad>|S|</div><article><h1>|+S|</h1><p>|+L|<p>|+M|<p>|+S|<p>|+L|</article><footer>|S|</footer>",
    "<body><header class=site-header>|K|<p>|S|</header><main><h1>|+S|</h1><p>|+L|<h2>|+S|</h2><p>|+L|<ul><li>|+S|<li>|+M|</ul></main><aside>|M|<p>|L|</aside><footer>|K|<p>|M|</footer>",
    "<body><div class=header>|K|</div><div class=menu><ul><li>|K|<li>|K|</ul></div><div class=content><h1>|+S|</h1><p>|+M|<p>|+L|<blockquote>|+L|</blockquote><p>|+S|</div><div class=sidebar><h3>|S|</h3><p>|M|</div><div class=footer>|M|</div>",
    "<body><div class=cookie-notice>|L|</div><div id=top class=navigation>|K|</div><div class=post><h2>|+S|</h2><p>|+L|<p>|+L|<table><tr><td>|+S|<td>|+S|</table></div><section class=comments><h3>|S|</h3><div class=comment><p>|L|</div><div class=comment><p>|M|</div></section><footer>|S|</footer>",
    "<body><nav>|K|</nav><article><header><h1>|+S|</h1></header><p>|+L|<p>|+S|<aside class=related>|K|<p>|M|</aside><p>|+L|<div class=ad>|M|</div><p>|+M|<form class=newsletter><p>|M|<p>|S|</form></article><div class=comments><p>|L|<p>|L|</div><footer>|K|</footer>",
    "<body><div class=banner>|M|</div><div class=breadcrumb>|K|</div><div class=entry-content><p>|+L|<p>|+L|<p>|+M|</div><div class=share>|K|</div><div class=related>|K|<p>|K|</div><form><p>|S|<p>|M|</form><div class=copyright>|S|</div>",
    "<body><table><tr><td class=nav>|K|<td><h1>|+S|</h1><p>|+L|<p>|+L|<p>|+L|</table><p class=legal>|M|",
    "<body><h1>|+S|</h1><p>|+L|<p>|+M|<pre>|+M|</pre><p>|+L|",
    "<body><p>|+L|<p>|+S|",
    "<body><header>|K|</header><div class=alert>|M|</div><main><article><h1>|+S|</h1><p>|+S|<p>|+S|<p>|+L|<figure><figcaption>|+S|</figcaption></figure><p>|+L|</article><section id=comments><article class=comment><p>|L|</article><article class=comment><p>|S|</article></section></main><aside class=sidebar><p>|L|</aside><footer><p>|M|</footer>",
    "<body><div role=banner>|K|</div><div role=navigation>|K|</div><div role=main><p>|+L|<p>|+M|<p>|+S|</div><div role=complementary><p>|M|</div><div role=contentinfo>|S|</div>",
    "<body><div class=promo>|M|</div><div class=sponsored>|L|</div><article class=story><p>|+M|<p>|+L|<p>|+S|</article><div class=subscribe>|M|</div><div class=reviews><p>|L|<p>|M|</div><div class=popup>|M|</div><div class=notice>|M|</div><div class=advert>|L|</div><div class=advertisement>|M|</div>",
)
LAYOUT_COPIES = 24
PASSES = 150
STEP = 0.2
RIDGE = 1e-3
#: Share of container features hidden in training, so that text and other cues also count.
FORGET = 0.25


def training_pages(seed: int = 5, copies: int = LAYOUT_COPIES) -> list[tuple[str, list[bool]]]:
    """(html, label of each leaf block) of every layout, filled with invented words."""
    draw = np.random.default_rng(seed)

    def prose(low: int, high: int) -> str:
        words = ["".join(draw.choice(list("aeinorst"), draw.integers(1, 9))) for _ in range(draw.integers(low, high))]
        return " ".join(words) + ("." if draw.random() < 0.8 else "")

    pages = []
    for layout in LAYOUTS * copies:
        page, labels = [], []
        for part in layout.split("|"):
            kind = part.removeprefix("+")
            if kind in ("S", "M", "L", "K"):
                labels.append(part[0] == "+")
                text = prose(*{"S": (1, 12), "M": (5, 40), "L": (25, 160), "K": (1, 4)}[kind])
                page.append(f"<a href=x>{text}</a>" if kind == "K" else text)
            else:
                page.append(part)
        pages.append(("".join(page), labels))
    return pages


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (np.log(np.exp(x - top).sum(axis=axis, keepdims=True)) + top).squeeze(axis)


class ChainField:
    """Linear-chain conditional random field with two labels."""

    def __init__(self, weights: dict[str, np.ndarray], moves: np.ndarray):
        self.weights, self.moves = weights, moves

    @classmethod
    def fit(cls, pages: Sequence[tuple[list[list[str]], list[bool]]], seed: int = 5) -> ChainField:
        """Maximise the conditional likelihood by gradient steps over all pages at once."""
        draw = np.random.default_rng(seed)
        names = {n: i for i, n in enumerate(sorted({f for rows, _ in pages for row in rows for f in row}))}
        length = max(len(labels) for _, labels in pages)
        x = np.zeros((len(pages), length, len(names)), np.float32)
        y, mask = np.zeros((len(pages), length), int), np.zeros((len(pages), length), bool)
        for p, (rows, labels) in enumerate(pages):
            mask[p, : len(labels)], y[p, : len(labels)] = True, labels
            hidden = {n for n in names if n[0] == "<" and draw.random() < FORGET}
            for t, row in enumerate(rows):
                x[p, t, [names[f] for f in row if f not in hidden]] = 1
        w, moves = np.zeros((len(names), 2)), np.zeros((2, 2))
        speed = [np.full_like(w, 1e-8), np.full_like(moves, 1e-8)]
        truth = np.eye(2)[y] * mask[..., None]
        pairs = mask[:, 1:] & mask[:, :-1]
        seen = np.einsum("pta,ptb->ab", truth[:, :-1], truth[:, 1:])
        for _ in range(PASSES):
            node = x @ w
            ahead, behind = node.copy(), np.zeros_like(node)
            for t in range(1, length):
                step = _log_sum(ahead[:, t - 1, :, None] + moves, 1) + node[:, t]
                ahead[:, t] = np.where(mask[:, t, None], step, ahead[:, t - 1])
            for t in range(length - 2, -1, -1):
                step = _log_sum(moves + (node[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
                behind[:, t] = np.where(mask[:, t + 1, None], step, 0)
            total = _log_sum(ahead[:, -1], 1)
            chance = np.exp(ahead + behind - total[:, None, None]) * mask[..., None]
            both = ahead[:, :-1, :, None] + moves + (node + behind)[:, 1:, None, :] - total[:, None, None, None]
            expected = np.exp(np.where(pairs[..., None, None], both, -np.inf)).sum((0, 1))
            slopes = (np.einsum("ptf,ptl->fl", x, truth - chance) / len(pages) - RIDGE * w, (seen - expected) / len(pages) - RIDGE * moves)
            for value, slope, squares in zip((w, moves), slopes, speed):
                squares += slope**2
                value += STEP * slope / np.sqrt(squares)
        return cls({n: w[i] for n, i in names.items()}, moves)

    def decode(self, rows: Sequence[Sequence[str]]) -> list[bool]:
        """The most probable labels of one page (Viterbi)."""
        (m00, m01), (m10, m11) = self.moves.tolist()
        a = b = 0.0
        back = []
        for i, row in enumerate(rows):
            known = [self.weights[f] for f in row if f in self.weights]
            s0, s1 = sum(k[0] for k in known), sum(k[1] for k in known)
            if i:
                back.append((b + m10 > a + m00, b + m11 > a + m01))
                a, b = max(a + m00, b + m10), max(a + m01, b + m11)
            a, b = a + s0, b + s1
        label = b > a
        labels = [label] if rows else []
        for steps in reversed(back):
            label = steps[label]
            labels.append(label)
        return labels[::-1]


def train_model(seed: int = 5) -> ChainField:
    """Fit the field on the labelled layouts."""
    pages = [(features(leaf_blocks(page)), labels) for page, labels in training_pages(seed)]
    model = ChainField.fit(pages, seed)
    model.weights = {n: tuple(w.tolist()) for n, w in model.weights.items()}
    return model


def main_text(page: str | None, model: ChainField) -> str:
    """Main blocks of a page, one per line."""
    blocks = leaf_blocks(page, model.weights)
    return "\n".join(b.text for b, main in zip(blocks, model.decode(features(blocks))) if main)


def extract_main_text(pages: DataFrame, model: ChainField | None = None) -> DataFrame:
    """page_id, url, text and n_chars of every row; pages need page_id, url and html.

    A null or empty page, or one without main text, gives an empty text.
    """
    ship_library(pages.sparkSession)
    shared = pages.sparkSession.sparkContext.broadcast(model or train_model())

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            texts = [main_text(page.as_py(), shared.value) for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("page_id"),
                    batch.column("url"),
                    pa.array(texts, pa.string()),
                    pa.array(map(len, texts), pa.int64()),
                ],
                ["page_id", "url", "text", "n_chars"],
            )

    types = {c: pages.schema[c].dataType.simpleString() for c in ("page_id", "url")}
    return pages.select("page_id", "url", "html").mapInArrow(
        run, f"page_id {types['page_id']}, url {types['url']}, text string, n_chars long"
    )
