"""The main text of web pages, found by how text is spread over their lines."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Set
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that end the line before them and start a new one.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead"
    " title tr ul".split()
)
# Blocks that hold running text, unlike those that only arrange a page.
PROSE = frozenset("blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split())
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never part of an article.
ASIDE = frozenset(
    "aside button canvas datalist dialog footer form head iframe menu nav noscript object script select style svg template"
    " textarea title".split()
)
# Words in class, id or role that mark reader comments, adverts and notices: text that reads like an article's.
INSERTS = frozenset(
    "ad ads advert advertisement adverts comment comments cookie cookies consent disqus newsletter notice notices popup promo"
    " promotion replies signup sponsor sponsored subscribe".split()
)
# Words that mark page furniture.  They also name wrappers and topics, so the text decides.
FURNITURE = frozenset(
    "banner breadcrumb breadcrumbs complementary contentinfo footer masthead menu modal nav navbar navigation related search"
    " share sharing sidebar social toolbar".split()
)
# Words before such a word that make it a property of the page, as in "with-sidebar".
_PROPERTY = re.compile(r"(?<![A-Za-z])(?:with|without|has|no)[-_]?(?:[A-Z][a-z]+|(?<=[-_])[a-z]+)")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# A comment, a declaration, or a tag with its name and attributes; an unclosed quote ends at ">".
_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*+(?:>|\Z)))""", re.S
)
_NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = re.compile(r"""\shidden(?=[\s=/>])|aria-hidden\s*=\s*["']?true""", re.I)
# Start tags that end an element left open before them: which elements, and what shields those outside it.
_CELLS, _ROWS, _PARTS = {"td", "th"}, {"tr"}, {"caption", "colgroup", "thead", "tbody", "tfoot"}
_ITEM_SHIELDS = (BLOCKS | {"button", "object", "select", "template"}) - {"address", "dd", "div", "dt", "li", "p"}
_P_SHIELDS = frozenset("button caption object table td template th".split())
ENDS = {
    "a": ({"a"}, _P_SHIELDS),
    "li": ({"li"}, _ITEM_SHIELDS),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, _ITEM_SHIELDS)),
    "option": ({"option"}, {"select", "datalist"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    **dict.fromkeys(_CELLS, (_CELLS, {"table"})),
    "tr": (_CELLS | _ROWS | {"caption", "colgroup"}, {"table"}),
    **dict.fromkeys(_PARTS, (_CELLS | _ROWS | _PARTS, {"table"})),
    **dict.fromkeys(("rt", "rp"), ({"rt", "rp"}, {"ruby"})),
}
# Blocks that end a paragraph; table parts and the page's frame cannot stand in one.
_AFTER_P = BLOCKS - _CELLS - _ROWS - _PARTS - {"body", "head", "html", "legend", "title"}
# What may stand in a head; any other start tag ends it.
_IN_HEAD = frozenset("base head link meta noscript script style template title".split())
# Elements whose content is no markup.
RAW = frozenset("iframe noembed noframes script style textarea title".split())


class _Lines:
    """Strips markup: the text lines of a page, whether each lies in an article element,
    whether it is a heading, a paragraph or the like that is not mostly link text, and how many of its
    characters are in no link."""

    def __init__(self, html: str) -> None:
        # element, is furniture, article, prose, link, innermost element that its name marks as furniture
        self.open: list[tuple[str, bool, bool, bool, bool, int]] = [("", False, False, False, False, 0)]
        self.marked = [(0, False)]  # the marked element around each marked one, and whether it is a section of an article
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # where each element stands in ``open``
        self.found: list[tuple[str, bool, bool, int, int]] = []
        self.now: list[str] = []
        self.linked = 0  # characters of link text in the current line
        at = 0
        while found := _MARKUP.search(html, at):
            self._text(html[at : found.start()])
            at = found.end()
            if tag := found[2]:
                tag = tag.lower()
                if tag in BLOCKS:
                    self._end_line()
                if found[1]:
                    self._close(tag)
                else:
                    self._start(tag, found[3])
                    if tag in RAW:
                        end = re.compile(f"</{tag}(?=[\\s/>])|\\Z", re.I).search(html, at)
                        at = end.start()
        self._text(html[at:])
        self._end_line()

    def _text(self, text: str) -> None:
        if text and not self.open[-1][1]:
            self.now.append(unescape(text) if "&" in text else text)
            if self.open[-1][4]:
                self.linked += len(" ".join(self.now[-1].split()))

    def _end_line(self) -> None:
        if self.now:
            if text := " ".join("".join(self.now).split()):
                _, _, article, prose, _, mark = self.open[-1]
                self.found.append((text, article, prose and 2 * self.linked <= len(text), max(len(text) - self.linked, 0), mark))
            self.now = []
            self.linked = 0

    def lines(self, surge: int, width: int) -> list[tuple[str, bool, bool, int]]:
        """The lines outside page furniture.

        An element with a name of furniture is none if it holds most of the page's dense text: unlinked,
        in lines that carry their share of a surge.  Nor is a section of an article, named after its topic,
        if most of its own text is dense.
        """
        text, dense = [0] * len(self.marked), [0] * len(self.marked)
        for line, _, _, unlinked, mark in self.found:
            text[mark] += len(line)
            dense[mark] += unlinked if width * unlinked >= surge else 0
        for k in range(len(self.marked) - 1, 0, -1):  # an element comes after those around it
            text[self.marked[k][0]] += text[k]
            dense[self.marked[k][0]] += dense[k]
        drop = [False]
        for k, (outer, section) in enumerate(self.marked[1:], 1):
            topic = section and 2 * dense[k] > text[k]
            drop.append(drop[outer] or not (topic or 2 * dense[k] > dense[0]))
        return [x[:4] for x in self.found if not drop[x[4]]]

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.now.append(" ")
        if tag in ENDS:
            self._end_open(*ENDS[tag])
        if tag in _AFTER_P:
            self._end_open({"p"}, _P_SHIELDS)
        if self.places["head"] and tag not in _IN_HEAD:
            self._end_open({"head"}, {"noscript", "template"})
        if tag in VOID:
            return
        _, furniture, article, prose, link, mark = self.open[-1]
        marked = hidden = named = section = False
        if len(attributes) > 1:
            names = [(x[0].lower(), {p.lower() for p in _NAME_PARTS.findall(_PROPERTY.sub(" ", "".join(x[1:])))}) for x in _NAMED.findall(attributes)]
            marked = any(not INSERTS.isdisjoint(parts) for _, parts in names)
            by = {kind for kind, parts in names if not FURNITURE.isdisjoint(parts)}
            if article and by == {"id"}:  # a link target, named after what the text is about
                section = tag == "section"
                by = by if tag not in PROSE else set()
            named = bool(by) and tag not in ("html", "body")
            hidden = bool(_HIDDEN.search(attributes))
        if tag in ("article", "main") and not (marked or named):
            # an article ends furniture that was left open before it, but not the comments it is in
            furniture = furniture and article
            mark = mark if article else 0
            article = True
        elif tag == "header":
            marked = marked or not article
        marked = marked and tag not in ("html", "body")
        if tag in BLOCKS:
            prose = tag in PROSE
        link = link or tag == "a" and "href" in attributes.lower()
        if named:
            self.marked.append((mark, section))
            mark = len(self.marked) - 1
        self.places[tag].append(len(self.open))
        self.open.append((tag, furniture or marked or hidden or tag in ASIDE, article, prose, link, mark))

    def _end_open(self, tags: set[str], shields: Set[str]) -> None:
        """Close the outermost of the ``tags`` that are open inside every shield."""
        last = [self.places[t][-1] for t in tags if self.places[t]]
        if last:
            shield = max((self.places[t][-1] for t in shields if self.places[t]), default=0)
            self._cut(min((k for k in last if k > shield), default=len(self.open)))

    def _close(self, tag: str) -> None:
        if self.places[tag]:
            self._cut(self.places[tag][-1])

    def _cut(self, size: int) -> None:
        while len(self.open) > size:
            self.places[self.open.pop()[0]].pop()


def main_text(html: str | None, width: int = 3, surge: int = 80) -> str:
    """The article in a page: markup stripped, blocks on lines of their own.

    Page furniture and reader comments are left out.  Over the other lines, the lengths of text in no
    link are summed in sliding windows of ``width`` lines.  The main text runs from the surge, the first
    window with ``surge`` characters or more, to the dive after the last one; every line between
    them stays, however short.  Only at the edges of the outermost windows, short lines go that are
    mostly link text or stand in no heading, paragraph or the like.  Where a page marks its article, all
    lines in it count, links too, and any text is a surge.  A page without a surge is taken whole.
    """
    lines = _Lines(html or "").lines(surge, width)
    if marked := any(x[1] for x in lines):
        lines, surge = [x for x in lines if x[1]], 1
    if not lines:
        return ""
    lengths = np.array([len(x[0]) if marked else x[3] for x in lines])
    block = np.convolve(lengths, np.ones(width, dtype=np.int64))[width - 1 :]  # each line and those after it
    dense = np.flatnonzero(block >= surge)
    if not len(dense):
        return "\n".join(x[0] for x in lines)
    # within the outermost windows, the text starts and ends at prose or a line that carries its share
    prose = np.array([x[2] for x in lines])
    ends = np.flatnonzero(prose | (lengths >= min(-(-surge // width), lengths.max())))
    ends = ends[(ends >= dense[0]) & (ends < dense[-1] + width)]
    return "\n".join(x[0] for x in lines[ends[0] : ends[-1] + 1])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text``, the main text of each page's ``html``.

    A null, empty or textless page has an empty text.  Pages are independent of one another,
    so repeated rows give repeated results and an empty table an empty one.
    """

    @F.pandas_udf("string")
    def extracted(html: pd.Series) -> pd.Series:
        return html.map(main_text, na_action=None)

    return pages.select("page_id", "url", extracted("html").alias("text"))
