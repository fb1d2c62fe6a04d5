"""Main text of web pages: a linear-chain conditional random field over the blocks of a page.

A page is read into its leaf blocks, the stretches of text between block-level tags. What stands
above a block (tag names, words of class and id), how long it is, whether it ends like a sentence, how
much of it is links, and the same of the blocks beside it say how likely it is main text; the chain adds
that main text comes in runs. So an article is found in containers whose names say nothing, too. The weights
are trained on labelled pages and the best labelling of each page is found by the Viterbi algorithm.

Text inside a block keeps its order; character references are decoded, white space becomes one
space, and kept blocks are joined by an empty line. Nothing is cut or capped.

Defined results: null and empty pages, and pages without main text, give an empty text; repeated
pages give equal texts; broken markup is read as browsers do in the common cases (unclosed
paragraphs, stray end tags, comments or scripts that never end).
"""

from __future__ import annotations

import html
import random
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_CHARS = 16_000_000
#: Elements whose content is never text of the page.
HIDDEN = "script|style|noscript|template|textarea|title|svg|iframe|select|object"
#: Elements within a line of text; all others end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: A self-closed svg has no content; a tag name ends at white space, "/" or ">" only, so <title-bar> is no title.
_MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<svg(?=[\s/])(?:[^>"']++|"[^"]*+"|'[^']*+')*+(?<=/)>|<({HIDDEN})(?=[\s/>])[^>]*+>.*?(?:</\1(?=[\s/>])[^>]*+>|\Z)|<(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|</?[a-z][^>]*+>|<[!?/][^>]*+>""",
    re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")
#: Elements that shape text; what stands around them is the part of the page that a block belongs to.
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd blockquote pre figure figcaption table caption thead tbody tfoot tr td th".split())
_SENTENCE_END = re.compile(r"""[.!?:;…。！？][)"'»”’\]]*$""")
#: Words of notices and footers; they count in short blocks only.
_NOTICE = re.compile(r"©|\b(?:copyright|all rights reserved|cookies?|privacy policy|newsletter|subscribe|sponsored|advertisement)\b", re.IGNORECASE)


@dataclass
class Block:
    text: str
    path: tuple[str, ...]
    linked: int


def blocks(page: str) -> list[Block]:
    """The leaf blocks of a page. A path lists the elements above, each as tag.word.word..."""
    out: list[Block] = []
    open_tags: list[tuple[str, str]] = []
    parts: list[str] = []
    linked, link_from, at, size = 0, None, 0, 0

    def end_block() -> None:
        nonlocal linked, link_from, size
        if parts:
            if text := " ".join(html.unescape("".join(parts)).split()):
                total = linked + (size - link_from if link_from is not None else 0)
                out.append(Block(text, tuple(name for _, name in open_tags), total))
            parts.clear()
        linked, link_from, size = 0, 0 if link_from is not None else None, 0

    for m in _MARKUP.finditer(page):
        if m.start() > at:
            parts.append(page[at : m.start()])
            size += m.start() - at
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            elif tag == "a":
                if link_from is not None:
                    linked += size - link_from
                link_from = None if m[2] else size
            continue
        end_block()
        if m[2]:
            if any(t == tag for t, _ in open_tags):
                while open_tags.pop()[0] != tag:
                    pass
        elif tag not in EMPTY:
            if open_tags and open_tags[-1][0] == "p" or tag in ("li", "td", "th", "tr", "dt", "dd", "option") and open_tags and open_tags[-1][0] == tag:
                open_tags.pop()
            names = " ".join(a or b or c for a, b, c in _NAMES.findall(m[4])).lower() if m[4] else ""
            open_tags.append((tag, ".".join([tag, *(w.removesuffix("s") for w in _WORD.findall(names))])))
    parts.append(page[at:])
    size += len(page) - at
    end_block()
    return out


def path_features(path: tuple[str, ...]) -> set[str]:
    """What the elements above a block say: tags, names, and each element with the one above."""
    tags = [p.split(".")[0] for p in path if p.split(".")[0] not in ("html", "body")]
    return {f"tag {t}" for t in tags} | {f"name {w}" for p in path for w in p.split(".")[1:]} | {f"{a} > {b}" for a, b in zip(["body", *tags], tags)}


def _kind(block: Block) -> str:
    """Whether a block reads as links, as prose or as neither."""
    if block.linked > 0.5 * len(block.text):
        return "links"
    return "prose" if _length(block.text) >= 8 and _SENTENCE_END.search(block.text[-8:]) else "other"


def _length(text: str) -> int:
    """Words of a text; scripts without spaces count by characters."""
    return max(text.count(" ") + 1, len(text) // 12)


def _part(path: tuple[str, ...]) -> tuple[str, ...]:
    last = len(path)
    while last and path[last - 1].split(".")[0] in TEXT_TAGS:
        last -= 1
    return path[:last]


def text_features(page: list[Block]) -> list[tuple[str, ...]]:
    """What the text of each block says, and that of its neighbours and of its part of the page."""
    kinds = [_kind(b) for b in page]
    parts = [_part(b.path) for b in page]
    prose = Counter(part for part, kind in zip(parts, kinds) if kind == "prose")
    out = []
    for k, (block, kind, part) in enumerate(zip(page, kinds, parts)):
        words, links = _length(block.text), block.linked / max(1, len(block.text))
        size = next(name for most, name in ((3, "tiny"), (9, "short"), (24, "middle"), (79, "long"), (words, "huge")) if words <= most)
        company = "alone" if parts.count(part) == 1 else "with prose" if prose[part] > (kind == "prose") else "without prose"
        out.append((f"{size} {'sentence' if _SENTENCE_END.search(block.text[-8:]) else 'phrase'}",
                    "links" if links > 0.5 else "some links" if links > 0.2 else "no links", f"{kind} {company}",
                    f"after {kinds[k - 1] if k else 'nothing'}", f"before {kinds[k + 1] if k + 1 < len(page) else 'nothing'}",
                    f"notice in {'.'.join(part[-1:])}" if words < 40 and _NOTICE.search(block.text) else "no notice"))
    return out


@dataclass
class TextModel:
    """``weights`` of features for main text; ``steps[a, b]`` of going from label a to label b."""

    weights: dict[str, float]
    steps: np.ndarray
    start: float
    paths: dict[tuple[str, ...], float] = field(default_factory=dict)

    def _emission(self, block: Block, texts: tuple[str, ...]) -> float:
        known = self.paths.get(block.path)
        if known is None:
            if len(self.paths) > 100_000:
                self.paths.clear()
            known = self.paths[block.path] = sum(self.weights.get(f, 0.0) for f in path_features(block.path))
        return known + sum(self.weights.get(f, 0.0) for f in texts)

    def labels(self, page: list[Block]) -> list[bool]:
        """The likeliest labelling of the blocks (Viterbi); a tie goes to "not main text"."""
        if not page:
            return []
        (s00, s01), (s10, s11) = self.steps.tolist()
        own = [self._emission(block, texts) for block, texts in zip(page, text_features(page))]
        other, main, back = 0.0, self.start + own[0], []
        for score in own[1:]:
            back.append((main + s10 > other + s00, main + s11 > other + s01))
            other, main = max(other + s00, main + s10), max(other + s01, main + s11) + score
        out = [main > other]
        for from_other, from_main in reversed(back):
            out.append(from_main if out[-1] else from_other)
        return out[::-1]

    def text(self, page: str | None) -> str:
        found = blocks(page or "")
        return "\n\n".join(b.text for b, main in zip(found, self.labels(found)) if main)


def train(pages: list[tuple[str, set[str]]], rounds: int = 300, decay: float = 0.002) -> TextModel:
    """Fit the weights to pages given with the texts of their main blocks, by gradient ascent."""
    found = [blocks(page) for page, _ in pages]
    features = [[path_features(b.path) | set(texts) for b, texts in zip(page, text_features(page))] for page in found]
    seen = Counter(f for page in features for block in page for f in block)
    names = {f: k for k, f in enumerate(sorted(f for f, n in seen.items() if n > 2))}
    longest = max(map(len, found))
    truth, real = np.zeros((len(found), longest)), np.zeros((len(found), longest))
    for i, (page, (_, main)) in enumerate(zip(found, pages)):
        for t, b in enumerate(page):
            truth[i, t], real[i, t] = b.text in main, 1
    known = [[names[f] for f in block if f in names] for page in features for block in page]
    which, row = np.array([k for block in known for k in block]), np.repeat(np.arange(len(known)), [len(block) for block in known])
    places = np.flatnonzero(real)
    weights, steps, start = np.zeros(len(names)), np.zeros((2, 2)), 0.0
    sizes = [np.full_like(weights, 1e-6), np.full_like(steps, 1e-6), 1e-6]
    for _ in range(rounds):
        score = np.zeros((*truth.shape, 2))
        score[:, :, 1].flat[places] = np.bincount(row, weights[which], len(places))
        score[:, 0, 1] += start
        chance, pairs = _marginals(score, steps, real)
        both = real[:, 1:] * real[:, :-1]
        wanted = np.array([[((truth[:, :-1] == a) * (truth[:, 1:] == b) * both).sum() for b in (0, 1)] for a in (0, 1)])
        missed = (truth - chance) * real
        slopes = [np.bincount(which, missed.flat[places][row], len(names)) / len(found) - decay * weights, (wanted - pairs) / len(found) - decay * steps, missed[:, 0].mean() - decay * start]
        sizes = [s + g * g for s, g in zip(sizes, slopes)]
        weights, steps, start = (v + 0.5 * g / np.sqrt(s) for v, g, s in zip((weights, steps, start), slopes, sizes))
    return TextModel({f: float(weights[k]) for f, k in names.items()}, steps, float(start))


def _marginals(score: np.ndarray, steps: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chance of label 1 at each block, and the expected number of each step (forward-backward)."""
    pages, length, _ = score.shape
    ahead, behind = np.zeros(score.shape), np.zeros(score.shape)
    ahead[:, 0] = score[:, 0]
    for t in range(1, length):
        ahead[:, t] = np.where(real[:, t, None] > 0, np.logaddexp(*(ahead[:, t - 1, a, None] + steps[a] for a in (0, 1))) + score[:, t], ahead[:, t - 1])
    for t in range(length - 2, -1, -1):
        behind[:, t] = np.where(real[:, t + 1, None] > 0, np.logaddexp(*(steps[:, b] + (behind[:, t + 1] + score[:, t + 1])[:, b, None] for b in (0, 1))), 0)
    total = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])
    chance = np.exp(ahead[:, :, 1] + behind[:, :, 1] - total[:, None])
    joint = ahead[:, :-1, :, None] + steps + (score + behind)[:, 1:, None, :] - total[:, None, None, None]
    return chance, (np.exp(np.minimum(joint, 0)) * real[:, 1:, None, None]).sum(axis=(0, 1))


#: How pages mark their main text, and what else they hold: (opening tag, kinds of blocks inside).
MAIN = ["article", "main", 'div class="content"', 'div id="main-content"', 'div class="post"', 'div class="entry"', 'div class="article-body"',
        'section class="story"', 'div class="text"']
OTHER = ["nav", "header", "footer", "aside", "form", 'div class="sidebar"', 'div id="menu"', 'div class="navbar"', 'div class="breadcrumbs"', 'div class="ad"',
         'div class="ads"', 'div class="advert"', 'div class="advertisement"', 'div class="banner"', 'div class="sponsored"', 'div class="promo"',
         'div class="cookie-notice"', 'div class="notice"', 'div class="consent"', 'div class="alert"', 'div class="popup"', 'div class="comments"',
         'section id="comments"', 'div class="comment"', 'div class="replies"', 'div class="related"', 'div class="share"', 'div class="social"',
         'div class="newsletter"', 'div class="subscribe"', 'div class="header"', 'div class="footer"', 'div class="copyright"', 'div class="widget"', 'div class="login"']


def labelled_pages(count: int = 1200, seed: int = 3) -> list[tuple[str, set[str]]]:
    """Made-up pages in many common layouts, each with the texts of its main blocks.

    In about half of them the article stands in a container whose name says nothing, or in none.
    """
    rng = random.Random(seed)

    def word() -> str:
        return "".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randint(1, 10)))

    def phrase(most: int) -> str:
        return " ".join(word() for _ in range(rng.randint(1, most))).capitalize()

    def prose(most: int) -> str:
        left, out = rng.randint(2, most), []
        while left > 0:
            out.append(phrase(min(left, 20)).replace(" ", ", " if rng.random() < 0.3 else " ", 1) + rng.choice("......?!:"))
            left -= out[-1].count(" ") + 1
        return " ".join(out)

    def inside(container: str, content: str) -> str:
        return f"<{container}>{content}</{container.split(' ')[0]}>" if container else content

    def links() -> str:
        one, around = rng.choice([("li", "ul"), ("li", "ul"), ("p", ""), ("span", "div"), ("td", "table")])
        return inside(around, "".join(f'<{one}><a href="/">{phrase(rng.choice([2, 3, 9]))}</a></{one}>' for _ in range(rng.randint(1, 6))))

    def other(named: bool = True) -> str:
        if not named or rng.random() < 0.15:
            return inside(rng.choice(["div", "div", "", f'div class="{word()}"']), rng.choice([links(), links(), f"<p>© {phrase(8)}</p>", f"<p>Copyright {phrase(5)}.</p>"]))
        return inside(rng.choice(OTHER), rng.choice([
            links(), phrase(12), prose(12), f"<p>{prose(60)}</p>", f"<h3>{phrase(5)}</h3>{links()}", f"<h3>{phrase(5)}</h3><p>{prose(40)}</p><p>{prose(20)}</p>"]))

    out = []
    for _ in range(count):
        texts: set[str] = set()
        body = []

        def shown(text: str) -> str:
            texts.add(text)
            return text if rng.random() < 0.8 or " " not in text else text.replace(" ", ' <a href="/">', 1) + "</a>" if rng.random() < 0.3 else f"<b>{text}</b>"

        telling = rng.random() < 0.5
        if rng.random() < 0.9:
            head = f"<{(tag := rng.choice(['h1', 'h1', 'h2']))}>{shown(phrase(12))}</{tag}>"
            body.append(f"<header>{head}</header>" if rng.random() < 0.15 else head)
        for _ in range(rng.randint(1 if telling else 2, 8)):
            kind = rng.random()
            if kind < 0.1:
                body.append(inside(rng.choice(["ul", "ol"]), "".join(f"<li>{shown(rng.choice([phrase, prose])(12))}</li>" for _ in range(rng.randint(2, 5)))))
            elif kind < 0.14:
                body.append("<table>" + "".join(f"<tr><th>{shown(phrase(3))}</th><td>{shown(phrase(4))}</td></tr>" for _ in range(rng.randint(1, 4))) + "</table>")
            elif kind < 0.18:
                body.append(f'<figure><img src="a.png"><figcaption>{shown(phrase(9))}</figcaption></figure>')
            elif kind < 0.3:
                body.append(f"<{(tag := rng.choice(['h2', 'h3']))}>{shown(phrase(8))}</{tag}><p>{shown(prose(60))}</p>")
            else:
                tag = rng.choice(["p"] * 8 + ["blockquote", "pre", "div"])
                body.append(f"<{tag}>{shown(prose(rng.choice([8, 30, 120])))}</{tag}>")
            if telling and rng.random() < 0.06:  # a licence line of the text itself
                body.append(f"<p>{shown(rng.choice(['All rights reserved.', f'Copyright {phrase(6)}', f'© {phrase(4)}.', f'{phrase(5)} cookies {phrase(5)}.']))}</p>")
            if rng.random() < 0.1:
                body.append(other())
        plain = rng.choice(["", "div", "div", "section", f'div class="{word()}"', f'div id="{word()}"', "td"])
        page = inside(rng.choice(MAIN) if telling else plain, "".join(body))
        if rng.random() < 0.3:
            page = inside(rng.choice(["div", 'div class="wrapper"', 'div id="page"', "main"]), page)
        elif rng.random() < 0.08:
            page = f"<table><tr><td>{links()}</td><td>{page}</td></tr></table>"
        before, after = ("".join(other(rng.random() < 0.8) for _ in range(rng.randint(0, 3))) for _ in range(2))
        out.append((f"<html><head><title>{phrase(6)}</title></head><body>{before}{page}{after}</body></html>", texts))
    return out


@lru_cache(maxsize=1)
def default_model() -> TextModel:
    return train(labelled_pages())


def extract(pages: DataFrame, model: TextModel | None = None) -> DataFrame:
    """page_id, url, text and n_chars (in code points) of each page."""
    sent = pages.sparkSession.sparkContext.broadcast(model or default_model())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, texts, size = 0, [], 0
            for row, page in enumerate(batch.column(2)):
                texts.append(sent.value.text(page.as_py()))
                size += len(texts[-1])
                if size > BATCH_CHARS or row == len(batch) - 1:
                    rows = batch.slice(first, len(texts))
                    yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                                     names=["page_id", "url", "text", "n_chars"])
                    first, texts, size = row + 1, [], 0

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", F.col("url").cast("string"), "html").mapInArrow(run, f"page_id {kind}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract(spark.read.parquet(f"{data_dir}/pages.parquet"))
