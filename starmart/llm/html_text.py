"""Extract the main text of web pages by scoring their element trees.

Each paragraph is scored by its length and comma count, and the score propagates to its ancestors
with a weight that decreases with distance. A container's score is discounted by its link density.
The highest-scoring container is kept, along with any siblings that look like article content.
Pages are processed independently, in a single pass with no shuffle.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, length

# HTML tags grouped by their role in text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | set(
    "address caption dd dt figcaption li p pre summary".split()
)
_GROUP_TAGS = set(
    "blockquote dl figure hgroup ol table tbody tfoot thead tr ul".split()
)
_CONTAINER_TAGS = set(
    "article body center details div fieldset html main section td th".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_HIDDEN_TAGS = set(
    "audio button canvas iframe noscript object select svg template video".split()
)
_BLOCK_TAGS = (
    _PARAGRAPH_TAGS | _GROUP_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS | {"hr"}
)
# Maps a start tag to the open block elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role that identify boilerplate and article content, respectively.
_BOILERPLATE_WORDS = set(
    """ad ads adsense advert advertisement advertising adverts alert alertdialog banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog discussion
    footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager pagination
    popup promo recommended related replies reply respond search share sharing sidebar signup social
    sponsor sponsored subscribe toolbar widget""".split()
)
_ARTICLE_WORDS = set("article content entry main post story".split())

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|textarea|title)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*)
      (?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
    | <[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_STATE_CLASS = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S+")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")

_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_ARTICLE_BONUS = 25
_SIBLING_SCORE_RATIO = 0.2
_SHORT_PARAGRAPH = 25
_LONG_PARAGRAPH = 80


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column with each page's main ``text`` and its length, ``n_chars``.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and comments are removed.
    Blocks are joined with newlines in document order, with character references decoded and
    whitespace collapsed to single spaces. Null pages and pages without an article produce an empty
    string, and malformed markup is parsed on a best-effort basis. Other columns are preserved,
    except that existing ``text`` and ``n_chars`` columns are overwritten.
    """
    extracted = pages.withColumn("text", main_text(col("html"))).drop("html")
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def main_text(markup: Column) -> Column:
    """Extract the main text from an HTML column. See ``extract_main_text`` for details."""

    @arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        decoded = ((page.as_py() or b"").decode(errors="replace") for page in pages)
        return pa.array(map(page_text, decoded), pa.string())

    return extract(markup.cast("binary"))


def page_text(markup: str) -> str:
    """Extract the main text of one page in time linear in its length, regardless of tree depth."""
    page = _Page(markup)
    _mark_boilerplate(page.elements)
    blocks = _score_blocks(page)
    if not blocks:
        return ""
    _mark_main_content(page.elements)
    return "\n".join(text for element, text in blocks if element.kept)


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    parent: "_Element | None" = None
    block: "_Element | None" = None
    article: "_Element | None" = None
    names: frozenset[str] = frozenset()
    unseen: bool = False
    furniture: bool = False
    has_landmark: bool = False
    kept: bool = False
    links: int = 0
    chars: int = 0
    link_chars: int = 0
    points: float = 0.0

    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    def plain_score(self) -> float:
        return self.points * (1 - self.link_density())

    def score(self) -> float:
        has_article_hint = self.tag in _ARTICLE_WORDS or not self.names.isdisjoint(
            _ARTICLE_WORDS
        )
        return self.plain_score() + has_article_hint * _ARTICLE_BONUS * (
            1 - self.link_density()
        )


class _Page:
    """A parsed page, with ``elements`` in pre-order and ``blocks`` as lists of (element, text)."""

    def __init__(self, markup: str) -> None:
        root = _Element("")
        root.block = root
        self.elements, self.blocks = [root], [[]]
        self._current, self._open = root, Counter()
        self._after_break = False
        offset = 0
        for match in _MARKUP.finditer(markup):
            if match.start() > offset:
                self._add_text(markup[offset : match.start()])
            offset = match.end()
            if match["closing"]:
                self._end(match["tag"].lower())
            elif match["tag"]:
                self._start(match["tag"].lower(), match["attributes"])
        self._add_text(markup[offset:])

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_OVERSIZED_CHAR_REFERENCE.sub("�", text))
        self.blocks[-1].append((self._current, text))
        if num_chars := len(text.strip()):
            self._after_break = False
            self._current.chars += num_chars
            self._current.link_chars += num_chars * bool(self._open["a"])

    def _end_block(self) -> None:
        if self.blocks[-1]:
            self.blocks.append([])

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end("p")
            while self._current.block.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(self._current.block.tag)
            self._end_block()
        elif tag == "a":
            self._end("a")
        elif tag == "br":
            # A single <br> is whitespace; two in a row start a new paragraph.
            if self._after_break:
                self._end_block()
            self._add_text(" ")
            self._after_break = True
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and tag != "a" and attributes.endswith("/")
        ):
            return

        parent = self._current
        element = _Element(tag, parent, unseen=tag in _HIDDEN_TAGS)
        element.block = element if tag in _BLOCK_TAGS else parent.block
        element.article = element if tag == "article" else parent.article
        element.links = int(tag == "a")
        if attributes:
            _parse_attributes(element, attributes)
        boilerplate_hints = element.names & _BOILERPLATE_WORDS | (
            {tag} & _BOILERPLATE_TAGS
        )
        # A header inside an article contains its title, so it is not boilerplate.
        element.furniture = bool(
            boilerplate_hints - {"header"} if element.article else boilerplate_hints
        )
        element.has_landmark = tag in ("h1", "main", "body") or element.names == {
            "main"
        }
        self.elements.append(element)
        self._current = element
        self._open[tag] += 1

    def _end(self, tag: str) -> None:
        target_depth = self._open[tag] - 1
        while 0 <= target_depth < self._open[tag]:
            if self._current.tag in _BLOCK_TAGS:
                self._end_block()
            self._open[self._current.tag] -= 1
            self._current = self._current.parent


def _parse_attributes(element: _Element, attributes: str) -> None:
    for name, raw_value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), raw_value.strip("\"'")
        # A heading's id is usually a slug of its text, so it does not indicate its role.
        if name in ("class", "role") or (
            name == "id" and element.tag not in _HEADING_TAGS
        ):
            words = _NAME_WORD.findall(_STATE_CLASS.sub("", value))
            element.names |= {word.lower() for word in words}
        elif name == "hidden" or (name == "style" and _INVISIBLE.search(value)):
            element.unseen = True


def _mark_boilerplate(elements: list[_Element]) -> None:
    """Mark boilerplate as ``unseen`` and aggregate the remaining text and link counts up the tree."""
    non_link_chars = sum(element.chars - element.link_chars for element in elements)
    for element in reversed(elements[1:]):
        parent = element.parent
        # A form or layout element that wraps the whole page is not boilerplate.
        wraps_page = element.has_landmark and 2 * element.chars > non_link_chars
        is_wrapper = wraps_page or element.tag in ("html", "body", "main")
        is_menu = (
            element.tag in _GROUP_TAGS
            and element.links > 2
            and element.link_density() > 0.8
        )
        element.unseen |= is_menu or (element.furniture and not is_wrapper)
        if not element.unseen:
            parent.has_landmark |= element.has_landmark
            parent.links += element.links
            parent.chars += element.chars
            parent.link_chars += element.link_chars
    for element in elements[1:]:
        element.unseen |= element.parent.unseen


def _score_blocks(page: _Page) -> list[tuple[_Element, str]]:
    """Add each visible block's score to its ancestors and return the (element, text) pairs."""
    blocks = []
    for parts in page.blocks:
        text = " ".join(
            "".join(part for element, part in parts if not element.unseen).split()
        )
        if not text:
            continue
        ancestor = parts[0][0].block
        blocks.append((ancestor, text))
        num_commas = sum(map(text.count, ",，、،"))
        score = (
            min(len(text) / _SHORT_PARAGRAPH, 1) + num_commas + min(len(text) / 100, 3)
        )
        weights = list(_ANCESTOR_WEIGHTS)
        # Skip lists, quotes and table rows, which are only ever part of an article.
        for _ in range(2 * len(weights)):
            if ancestor.tag not in _PARAGRAPH_TAGS and ancestor.tag not in _GROUP_TAGS:
                ancestor.points += score * weights.pop(0)
            if not weights or ancestor.parent is None:
                break
            ancestor = ancestor.parent.block
    return blocks


def _mark_main_content(elements: list[_Element]) -> None:
    """Mark the top-scoring container, its qualifying siblings and their descendants as ``kept``."""
    candidates = (element for element in elements if element.points)
    best = max(candidates, key=_Element.score, default=elements[0])
    min_score = _SIBLING_SCORE_RATIO * best.plain_score()
    best = best.article or best
    while best.parent and best.parent.chars == best.chars:
        best = best.parent
    best.kept = True
    for element in elements[1:]:
        is_sibling = element.parent is best.parent and element.chars > 0
        element.kept |= element.parent.kept or (
            is_sibling and _is_article_sibling(element, best, min_score)
        )


def _is_article_sibling(sibling: _Element, best: _Element, min_score: float) -> bool:
    """Return whether a sibling of the top-scoring container is also article content."""
    if sibling.link_density() > 0.25:
        return False
    if sibling.tag in _PARAGRAPH_TAGS:
        return sibling.tag == "h1" or sibling.chars > _LONG_PARAGRAPH
    same_tag_and_names = bool(best.names) and (sibling.tag, sibling.names) == (
        best.tag,
        best.names,
    )
    return same_tag_and_names or sibling.plain_score() >= min_score
