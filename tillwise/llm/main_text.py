"""The main text of HTML pages by tree scoring.

Every paragraph gives points for its length and commas, fewer the more of it is link text, to the elements around it:
all to its parent, half to the next, a third to the one after.  The element with the most points is the article's core.
All that stands in the same article or main element belongs to it.  Of the core's siblings, containers are kept if they
have a fair share of points themselves, paragraphs if they are prose, and headings if what follows them is kept.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

BLOCKS = set("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
             "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements whose content is never text of the page.
LEFT_OUT = set("button head iframe noscript object script select style svg template textarea title".split())
#: Elements that surround an article, unless they hold it.
AROUND = set("aside dialog footer form menu nav".split())
#: Words in an element's class or id that mark what surrounds an article.
SURROUNDINGS = set("ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
                   "footer masthead menu modal nav navbar navigation newsletter notice notices popup promo promotion related replies "
                   "share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Words that go with them in names.  Inside an article a name with any other word, as in share-price, is taken to be about
#: its content.
PARTS = set("area articles bar block bottom box button buttons card container content form group header icons inner item items left "
            "link links list main media message more now outer page panel post posts right row section signup site slot text top unit "
            "us wrap wrapper".split())
#: With one of these words, a name tells how an element is laid out, as in has-sidebar, and not what it is.
LAYOUT = set("closed disabled enabled has hide no open show with without".split())
#: Marks of readers' comments, which aren't the article even if they are most of a page's text.
COMMENTS = set("comment comments disqus replies".split())
#: Marks and elements that need an article inside to be taken for more than surroundings.
PLAIN_AROUND = set("breadcrumb breadcrumbs consent cookie cookies dialog footer header menu nav navbar navigation notice notices toolbar".split())
NEVER_LEFT_OUT = {"html", "body", "article", "main"}
#: Blocks of so many characters count as paragraphs without being marked as such.
PARAGRAPH = 80
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: A sibling needs this part of the best element's points.
SIBLING_SHARE = 0.2
#: More link text than this makes a sibling a list of links.
SIBLING_LINKS = 0.25
CONTAINERS = {"div", "section", "article", "main", "body", "html", ""}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
DEPTH = 3

_UNFINISHED_TAG = re.compile(r"<[/!?a-zA-Z][^<>]*\Z")


class _Element:
    __slots__ = ("tag", "parent", "marks", "hidden", "points", "paragraphs", "holds")

    def __init__(self, tag: str, parent: _Element | None, marks: set[str]):
        self.tag, self.parent, self.marks, self.hidden, self.points = tag, parent, marks, False, 0.0
        #: Characters of paragraphs and which of article and main are inside.
        self.paragraphs, self.holds = 0.0, {tag} & {"article", "main"}

    def surrounds(self, paragraphs: float) -> bool:
        """Whether the element is marked as surroundings and doesn't hold the article of a page with so many characters."""
        most = 2 * self.paragraphs > paragraphs
        if not self.marks or "main" in self.holds:
            return False
        if "article" in self.holds and (most or self.marks == {"form"}):
            return False
        return not most or bool(self.marks & (PLAIN_AROUND | COMMENTS))


class _Page(HTMLParser):
    """Collects a page's blocks of text in order, each with its element and the part of it that is link text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.at = _Element("", None, set())
        self.elements = [self.at]
        #: How many of the elements around the present place have each tag.
        self.around = Counter()
        self.skipped: list[str] = []
        self.in_link, self.text, self.linked, self.blocks = False, [], 0, []

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((self.at, text, min(1.0, self.linked / len(text))))
        self.text, self.linked = [], 0

    def parse_comment(self, i: int, report: bool = True) -> int:
        """A comment that never ends takes the rest of the page, which is fed as a whole."""
        end = super().parse_comment(i, report)
        return end if end >= 0 else len(self.rawdata)

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """What begins like a section of another format is a comment up to the next >."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else len(self.rawdata)

    def leave(self) -> None:
        self.around[self.at.tag] -= 1
        self.at = self.at.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.skipped and self.skipped[0] in ("head", "title") and tag == "body":
            self.skipped = []
        if tag == "br":
            self.text.append(" ")
        if tag in VOID and tag != "hr":
            return
        if self.skipped:
            self.skipped.append(tag)
        elif tag in BLOCKS or tag in LEFT_OUT:
            self.end_block()
            if tag in BLOCKS and self.at.tag == "p" or tag == self.at.tag in ("li", "dt", "dd", "td", "th", "tr", "option"):
                self.leave()
            if tag == "hr":
                return
            if tag in LEFT_OUT:
                self.skipped.append(tag)
            else:
                names = [set(re.findall(r"[a-z]+", x)) for k, v in attrs if k in ("class", "id") and v for x in v.lower().split()]
                within = self.around["article"] > 0
                marks = {w for x in names if not x & LAYOUT and not (within and x - SURROUNDINGS - PARTS) for w in x & SURROUNDINGS}
                if tag in AROUND or tag == "header" and not within:
                    marks.add(tag)
                self.at = _Element(tag, self.at, set() if tag in NEVER_LEFT_OUT else marks)
                self.elements.append(self.at)
                self.around[tag] += 1
                self.in_link = False
        elif tag == "a":
            self.in_link = True

    def handle_endtag(self, tag: str) -> None:
        if self.skipped:
            if tag in self.skipped:
                while self.skipped.pop() != tag:
                    pass
                return
            if tag not in BLOCKS or not self.around[tag]:
                return
            self.skipped = []  # an element around the skipped one ends, and so does that
        if tag == "a":
            self.in_link = False
        elif tag in BLOCKS:
            self.end_block()
            if self.around[tag]:
                while self.at.tag != tag:
                    self.leave()
                self.leave()

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.text.append(data)
            self.linked += len(data) * self.in_link

    def hide_surroundings(self) -> None:
        # Parents stand before their children.
        for element in self.elements[1:]:
            element.hidden = element.parent.hidden or bool(element.marks & COMMENTS)
        for element, text, linked in self.blocks:
            if not element.hidden and (element.tag == "p" or len(text) >= PARAGRAPH):
                element.paragraphs += len(text) * (1 - linked)
        for element in reversed(self.elements[1:]):
            element.parent.paragraphs += element.paragraphs
            element.parent.holds |= element.holds
        for element in self.elements[1:]:
            element.hidden = element.parent.hidden or element.surrounds(self.elements[0].paragraphs)


def main_text(html: str) -> str:
    """The article's blocks in page order, one to a line; empty if the page has none."""
    page = _Page()
    page.feed(_UNFINISHED_TAG.sub("", html))
    page.close()
    page.end_block()
    page.hide_surroundings()
    blocks = [b for b in page.blocks if not b[0].hidden]
    best = None
    for element, text, linked in blocks:
        points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - linked)
        # Text that stands in a container itself, without a paragraph, counts for that container.
        above = element.parent if element.tag not in CONTAINERS else element
        for k in range(1, DEPTH + 1):
            if above is None:
                break
            above.points += points / k
            if above.points > 0 and (best is None or above.points > best.points):
                best = above
            above = above.parent
    if best is None:
        return ""

    home, above = best, best
    while above is not None:
        # The outermost article counts, and a main element only where there is none.
        if above.tag == "article" or above.tag == "main" and home.tag != "article":
            home = above
        above = above.parent
    inside = {None: False}
    for element in page.elements:
        inside[element] = (inside[element.parent] or element is home
                           or element.parent is best.parent and element.points >= SIBLING_SHARE * best.points)

    out, follows = [], False
    for element, text, linked in reversed(blocks):
        if inside[element]:
            follows = True
        elif element is best.parent or element.parent is best.parent and element.tag not in CONTAINERS:
            if element.tag in HEADINGS:
                follows = follows and linked <= SIBLING_LINKS or element.tag == "h1"
            else:
                follows = linked <= SIBLING_LINKS and (len(text) >= PARAGRAPH or text.rstrip("\"'”’»)")[-1:] in set(".!?:…。！？"))
        else:
            follows = False
        if follows:
            out.append(text)
    return "\n".join(reversed(out))


def _extract(names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x or "") for x in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(texts, type=pa.string()), pa.array(map(len, texts), type=pa.int64())],
                [*names, "text", "n_chars"])
    return run


def page_texts(pages: DataFrame) -> DataFrame:
    """Replace each page's html by text, its main text, and n_chars, the text's length in characters.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are left out.
    Character references are decoded, white space inside a block becomes one space, and blocks are joined by line
    feeds.  A null page is an empty one, whose text is empty.  Other columns of `pages` stay, but for any text or
    n_chars.
    """
    names = [c for c in pages.columns if c not in ("html", "text", "n_chars")]
    kinds = "".join(f"`{n}` {pages.schema[n].dataType.simpleString()}, " for n in names)
    return pages.select(*(f"`{n}`" for n in names), "html").mapInArrow(_extract(names), f"{kinds}text string, n_chars long")
