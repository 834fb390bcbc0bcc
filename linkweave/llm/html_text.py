"""Extract the main text of web pages by scoring the page's element tree.

Every block of text passes points for its length and its commas to the elements
around it, half as many for each step outwards. An element's points are
discounted by the share of its text that stands in links. The best element is
taken to hold the article; it is kept with the rest of the ``article`` or
``main`` element around it, and with the headings, paragraphs and sections
beside it that aren't mostly links. Where that is less than half of the page's
text, what stands beside the element around it is judged too, and so on.

Elements named like menus, advertisements and so on go first, unless the name
can't mean that: layouts also put such words on what surrounds the article.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkweave.llm.arrow import each, text_function

# Elements that never hold article text.
DROPPED_TAGS = frozenset(
    "head title script style noscript template svg math iframe object embed canvas audio video map"
    " nav footer aside button select textarea input dialog menu".split()
)
# Words in a class, id or role that mark an element as something other than the article, if it doesn't hold the article.
DROPPED_WORDS = frozenset(
    "ad ads adbox advert adverts advertisement advertising sponsor sponsored promo promotion banner popup modal overlay"
    " nav navbar navigation menu breadcrumb breadcrumbs pagination pager sidebar aside complementary widget"
    " footer contentinfo masthead cookie cookies consent gdpr notice notices alert warning disclaimer"
    " comment comments commentlist disqus replies respond reviews share sharing social related recommended"
    " newsletter subscribe subscription signup login search form toolbar skip hidden".split()
)
# Of these, the words for what often is longer than the article, or has article elements of its own.
BESIDE_WORDS = frozenset("comment comments commentlist disqus replies respond reviews related recommended".split())
# Page headers go, a header inside the article stays.
HEADER_WORDS = frozenset(("header", "topbar"))
BLOCK_TAGS = frozenset(
    "html body main article section div header hgroup address blockquote pre figure figcaption details summary center"
    " h1 h2 h3 h4 h5 h6 p ul ol li dl dt dd table caption thead tbody tfoot tr td th hr form fieldset legend".split()
) | DROPPED_TAGS
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# A start tag of the first kind ends an open element of the second, but not beyond the third.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
    "body": ({"head"}, set()),
}
_IN_PARAGRAPH_SCOPE = {"table", "td", "th", "button", "object", "html"}
_WORDS = re.compile(r"[a-z]+")
#: Text outside of p elements counts as a paragraph from this length on.
PARAGRAPH_CHARS = 25
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
#: Text beside the article is kept up to this share of links, whatever its length.
MAX_LINK_SHARE = 0.25
#: Elements nested deeper than this count as part of the one around them, which keeps broken pages from taking long.
MAX_DEPTH = 200


class Element:
    """An open or closed element with the points its text has earned."""

    __slots__ = ("tag", "parent", "dropped", "words", "titled", "linked", "points", "chars", "link_chars", "depth")

    def __init__(self, tag: str, parent: Element | None, dropped: bool, words: set[str]):
        self.tag, self.parent, self.dropped, self.words = tag, parent, dropped, words
        self.titled = False  # holds a main element or a heading of the first level
        self.linked = tag == "a" or (parent is not None and parent.linked)
        self.points, self.chars, self.link_chars = 0.0, 0, 0
        self.depth = parent.depth + 1 if parent is not None else 0

    def ancestors(self):
        at = self
        while at is not None:
            yield at
            at = at.parent

    def in_article(self) -> bool:
        return any(e.tag in ("article", "main") for e in self.ancestors())

    def score(self) -> float:
        return self.points * (1 - self.link_chars / self.chars) if self.chars else 0.0


class PageText(HTMLParser):
    """Builds the element tree of one page and collects its blocks of text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.at = Element("", None, False, set())
        self.too_deep: list[str] = []  # open tags without an element of their own
        self.count_too_deep: Counter[str] = Counter()
        self.parts: list[tuple[Element, str]] = []
        self.blocks: list[tuple[Element, list[tuple[Element, str]]]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.at.depth >= MAX_DEPTH and (self.at.dropped or not self.is_dropped(tag, dict(attrs))):
            if tag in BLOCK_TAGS:
                self.end_block()
            if tag not in VOID_TAGS:
                self.too_deep.append(tag)
                self.count_too_deep[tag] += 1
            return
        if tag in BLOCK_TAGS:
            self.end_block()
            self.end_element({"p"}, _IN_PARAGRAPH_SCOPE)
        elif tag == "br":
            self.parts.append((self.at, " "))
        if tag in CLOSES:
            self.end_element(*CLOSES[tag])
        if tag not in VOID_TAGS:
            named = dict(attrs)
            self.at = Element(tag, self.at, self.at.dropped or self.is_dropped(tag, named), self.words_of(tag, named))
            if tag in ("h1", "main"):
                for element in self.at.ancestors():
                    element.titled = True

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash doesn't end an HTML element

    def is_dropped(self, tag: str, named: dict[str, str | None]) -> bool:
        if tag in DROPPED_TAGS:
            return True
        unseen = "hidden" in named or (named.get("aria-hidden") or "").lower() == "true"
        return unseen and tag not in ("html", "body", "main")

    def words_of(self, tag: str, named: dict[str, str | None]) -> set[str]:
        """What marks the element as something other than the article."""
        if tag in ("html", "body", "main", "article"):
            return set()
        words = set(_WORDS.findall(" ".join(named.get(k) or "" for k in ("class", "id", "role")).lower())) | ({tag} & {"form", "header"})
        found = words & DROPPED_WORDS
        if words & HEADER_WORDS and all(e.tag != "article" for e in self.at.ancestors()):
            found.add("header")
        return found

    def end_element(self, tags: set[str], scope: set[str]) -> None:
        """End the innermost open element of ``tags`` unless one of ``scope`` lies inside it."""
        for element in self.at.ancestors():
            if element.tag in tags:
                self.end_block()
                self.at = element.parent
                return
            if element.tag in scope:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        if self.too_deep and self.at.depth <= MAX_DEPTH:
            while self.count_too_deep[tag]:
                ended = self.too_deep.pop()
                self.count_too_deep[ended] -= 1
                if ended == tag:
                    break
            return
        self.end_element({tag}, {"td", "th", "body"} - {tag} if tag not in ("table", "tr", "html") else set())

    def handle_data(self, data: str) -> None:
        if not self.at.dropped:
            self.parts.append((self.at, data))

    def end_block(self) -> None:
        if any(not data.isspace() for _, data in self.parts):
            self.blocks.append((self.at, self.parts))
        self.parts = []

    def paragraphs(self) -> list[tuple[list[Element], int]]:
        """Where the page's article may stand: elements around each piece of its paragraphs, and the piece's length.

        This is all text in article and main elements, or all paragraphs if there
        is none; comments and the like count only where there is nothing else.
        """
        found = []
        for block, parts in self.blocks:
            plain = [(e, len(data.strip())) for e, data in parts if not e.linked]
            if block.tag == "p" or block.in_article() or sum(n for _, n in plain) >= PARAGRAPH_CHARS:
                found += [(list(e.ancestors()), n) for e, n in plain if n]
        own = [x for x in found if not any(e.words & BESIDE_WORDS and not e.titled for e in x[0])]
        return [x for x in own if x[0][0].in_article()] or own or found

    def drop_named(self) -> None:
        """Drop elements by their words, except where these mark most of the page's paragraphs."""
        if not any(e.words for _, parts in self.blocks for part in parts for e in part[0].ancestors()):
            return
        paragraphs = self.paragraphs()
        most = sum(n for _, n in paragraphs) / 2
        held: Counter[Element] = Counter()
        for around, n in paragraphs:
            held.update({e: n for e in around if e.words})
        for element in [e for e, n in held.items() if n > most]:
            element.words = set()
        by_word: Counter[str] = Counter()
        for around, n in paragraphs:
            by_word.update({word: n for word in set().union(*(e.words for e in around))})
        usual = {word for word, n in by_word.items() if n > most}
        if usual:
            everywhere = not all(around[0].in_article() for around, _ in paragraphs)
            for element in {e for _, parts in self.blocks for part in parts for e in part[0].ancestors() if e.words & usual}:
                if everywhere or element.in_article():
                    element.words = element.words - usual
        self.blocks = [
            (block, [part for part in parts if not any(e.words for e in part[0].ancestors())]) for block, parts in self.blocks
        ]

    def scored_blocks(self) -> list[tuple[Element, str, int]]:
        """The text of every block and its characters in links, after handing its points outwards."""
        found = []
        for block, parts in self.blocks:
            text = " ".join("".join(data for _, data in parts).split())
            if not text:
                continue
            links = min(sum(len(data) for e, data in parts if e.linked), len(text))
            found.append((block, text, links))
            points = 1 + text.count(",") + min(len(text) / 100, 3)
            for element in block.ancestors():
                element.chars += len(text)
                element.link_chars += links
                if element.tag in BLOCK_TAGS and element.tag not in ("p", *HEADINGS):
                    element.points += points
                    points /= 2
        return found

    def main_text(self) -> str:
        self.end_block()
        self.drop_named()
        blocks = self.scored_blocks()
        around = dict.fromkeys(e for block, _, _ in blocks for e in block.ancestors())
        if not around:
            return ""
        best = max(around, key=Element.score)
        for element in best.ancestors():
            if element.tag in ("article", "main"):
                best = element
        inside, own = self.beside(best, around, blocks)
        kept = [
            (block, text) for i, (block, text, _) in enumerate(blocks) if i in own or any(e in inside for e in block.ancestors())
        ]
        while kept[-1][0].tag in HEADINGS and best not in kept[-1][0].ancestors():
            kept.pop()  # a heading of something that isn't kept
        return "\n\n".join(text for _, text in kept)

    def beside(self, best: Element, around: dict[Element, None], blocks: list[tuple[Element, str, int]]) -> tuple[set[Element], set[int]]:
        """Elements to keep, ``best`` among them, and numbers of blocks to keep that stand between them."""
        children: dict[Element | None, list[Element]] = {}
        for element in around:
            children.setdefault(element.parent, []).append(element)
        between: dict[Element, list[int]] = {}
        for i, (block, _, _) in enumerate(blocks):
            between.setdefault(block, []).append(i)
        page = next(e for e in around if e.parent is None)
        enough = max(best.score() / 5, 1)
        inside, own, at, held = {best}, set(), best, best.chars - best.link_chars
        while at.parent is not None:
            others = [e for e in children[at.parent] if e is not at]
            texts = between.get(at.parent, [])
            for e in others:
                # The title of a page is often a link to the page itself.
                if e.tag == "h1" or e.link_chars <= MAX_LINK_SHARE * e.chars or e.score() >= enough:
                    inside.add(e)
                    held += e.chars - e.link_chars
            for i in texts:
                if blocks[i][2] <= MAX_LINK_SHARE * len(blocks[i][1]):
                    own.add(i)
                    held += len(blocks[i][1]) - blocks[i][2]
            if 2 * held >= page.chars - page.link_chars and (others or texts or best.in_article()):
                break
            at = at.parent
        return inside, own


def page_text(html: str | None) -> str:
    """The main text of one page, its blocks parted by an empty line."""
    page = PageText()
    page.feed(html or "")
    page.close()
    return page.main_text()


def extract_main_text(pages: DataFrame, html_col: str = "html", into: str = "text") -> DataFrame:
    """Add the main text of every page; it replaces a column of that name.

    White space inside a block is one space. Null and empty pages, and pages
    with nothing but menus and the like, give an empty text.
    """
    return pages.withColumn(into, text_function(lambda: each(page_text), "string")(F.col(html_col)))
