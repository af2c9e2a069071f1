"""Parse an HTML page into a tree of block elements with subtree hashes and ordered text blocks."""

from __future__ import annotations

import json
import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import xxhash

# HTML tags grouped by their role in a page.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | set(
    "blockquote caption dd dl dt figcaption figure li ol p pre ul".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_CONTAINER_TAGS = (
    "address article center details div fieldset main section summary table td th tr"
)
_BLOCK_TAGS = PROSE_TAGS | _BOILERPLATE_TAGS | set(_CONTAINER_TAGS.split())
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_INLINE_TAGS = frozenset("a b em i ins label small span strong".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Words in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies share sidebar "
    "social sponsor sponsored subscribe toolbar widget".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())

# Words that only describe layout or position. Any other word next to a boilerplate word, as in
# "social-history", may refer to a topic, so the match is downgraded to a hint.
_LAYOUT_WORDS = _ARTICLE_WORDS | frozenset(
    "area articles bar block body bottom box button buttons container content form global inner "
    "item left link links list main outer page posts primary reader right secondary section site "
    "slot text thread top unit user wrap wrapper".split()
)
HINT = "hint"
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|no)[-_]\S+")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    """A block-level element. ``marks`` holds the boilerplate markers found in its own markup."""

    tag: str
    parent: Element | None
    style: str = ""
    marks: frozenset[str] = frozenset()
    subtree: int = 0
    n_parts: int = 0
    has_title: bool = False


@dataclass
class Block:
    """A contiguous block of text. ``linked`` is its link density."""

    text: str
    linked: float
    element: Element


def text_hash(text: str) -> int:
    """Return a signed 64-bit hash of the text."""
    return xxhash.xxh3_64_intdigest(text.encode(errors="replace")) - (1 << 63)


class Outline(HTMLParser):
    """HTML parser that tolerates malformed markup. Parents precede children in ``elements``.

    A subtree hash covers tags and visible text. Attributes are excluded because they vary between
    pages that show the same menu.
    """

    def __init__(self, html: str) -> None:
        super().__init__()
        self.elements = [Element("body", None)]
        self.blocks = []
        self._top = self.elements[0]
        self._contents = [[]]
        self._n_open = Counter()
        self._pieces = []
        self._n_linked = 0
        self._in_link = False
        self._after_break = False
        # The tag whose content is being skipped, and open tag counts within it (including itself).
        self._unseen, self._n_unseen = None, Counter()
        self._article_has_text = False
        self.feed(html)
        self.close()
        while self._top:
            self._end_element()

    def saved(self) -> str:
        """Serialize the outline to JSON that ``SavedOutline`` can load."""
        element_indices = {
            element: index for index, element in enumerate(self.elements)
        }
        elements = [
            (
                e.tag,
                element_indices.get(e.parent),
                e.style,
                [*e.marks],
                e.subtree,
                e.n_parts,
                e.has_title,
            )
            for e in self.elements
        ]
        blocks = [
            (block.text, block.linked, element_indices[block.element])
            for block in self.blocks
        ]
        return json.dumps([elements, blocks], ensure_ascii=False, separators=(",", ":"))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._unseen:
            self._n_unseen[tag] += 1
        elif tag in _VOID_TAGS:
            if tag == "hr" or tag == "br" and self._after_break:
                self._end_block()
            elif tag == "br":
                self._pieces.append(" ")
                self._after_break = True
        elif tag in _BLOCK_TAGS:
            self._begin_element(tag, dict(attrs))
        elif (
            tag in _IGNORED_TAGS
            or tag in _INLINE_TAGS
            and attrs
            and self._is_set_apart(dict(attrs))
        ):
            self._unseen, self._n_unseen = tag, Counter([tag])
        elif tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)

    def handle_endtag(self, tag: str) -> None:
        if self._unseen and self._n_unseen[tag]:
            self._n_unseen[tag] -= 1
            if not self._n_unseen[self._unseen]:
                self._unseen = None
        elif tag == "a":
            self._in_link = False
        elif self._n_open[tag]:
            self._unseen = None
            while self._end_element() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._pieces.append(data)
            self._after_break &= data.isspace()
            if self._in_link:
                self._n_linked += sum(map(len, data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` like a comment, as browsers do. The base class may fail on it."""
        return self.parse_bogus_comment(i, report)

    def _is_set_apart(self, attrs: dict[str, str | None]) -> bool:
        """Return whether an inline element is hidden or boilerplate and should be skipped.

        Boilerplate markers are ignored inside ``<pre>``, where names are for syntax highlighting.
        """
        marks = _marks(attrs) - {HINT}
        return "hidden" in marks or bool(marks) and not self._n_open["pre"]

    def _begin_element(self, tag: str, attrs: dict[str, str | None]) -> None:
        self._end_block()
        while self._top.tag == "p" or self._top.tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._end_element()
        # Ignore a heading's id, which is an anchor generated from the heading text.
        marks = _marks(attrs | {"id": None} if tag in HEADING_TAGS else attrs) | (
            _BOILERPLATE_TAGS & {tag}
        )
        if tag == "article":
            # Treat a nested article as a comment if the enclosing article already has text.
            self._article_has_text &= self._n_open[tag] > 0
            marks |= {"comment"} if self._article_has_text else set()
        self._top = Element(tag, self._top, attrs.get("class") or "", marks)
        self._top.has_title = tag in ("h1", "main")
        self._n_open[tag] += 1
        self.elements.append(self._top)
        self._contents.append([])

    def _end_element(self) -> str:
        self._end_block()
        element, self._top = self._top, self._top.parent
        self._n_open[element.tag] -= 1
        self._in_link = False
        content = self._contents.pop()
        element.subtree, element.n_parts = text_hash(
            "\0".join([element.tag, *content])
        ), len(content)
        if self._top and content:
            self._contents[-1].append(str(element.subtree))
            self._top.has_title |= element.has_title
        return element.tag

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if words := "".join(self._pieces).split():
            text = " ".join(words)
            link_density = self._n_linked / (len(text) - len(words) + 1)
            self.blocks.append(Block(text, link_density, self._top))
            self._contents[-1].append(text)
            self._article_has_text |= self._top.tag == "p"
        self._pieces, self._n_linked, self._after_break = [], 0, False


class SavedOutline:
    """The ``elements`` and ``blocks`` of a previously parsed page, deserialized from JSON."""

    def __init__(self, serialized: str) -> None:
        elements, blocks = json.loads(serialized)
        self.elements: list[Element] = []
        for tag, parent_index, style, marks, *subtree_fields in elements:
            parent = None if parent_index is None else self.elements[parent_index]
            self.elements.append(
                Element(tag, parent, style, frozenset(marks), *subtree_fields)
            )
        self.blocks = [
            Block(text, link_density, self.elements[i])
            for text, link_density, i in blocks
        ]


Page = Outline | SavedOutline


def _marks(attrs: dict[str, str | None]) -> frozenset[str]:
    if not attrs:
        return frozenset()
    hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
    if hidden or _HIDDEN_STYLE_PATTERN.search(attrs.get("style") or ""):
        return frozenset({"hidden"})
    names = " ".join(attrs.get(name) or "" for name in ("class", "id", "role"))
    marks: set[str] = set()
    for name in _MODIFIER_CLASS_PATTERN.sub("", names).split():
        words = set(map(str.lower, _NAME_WORD_PATTERN.findall(name)))
        matches = _BOILERPLATE_WORDS & (
            words - {"header"} if words & _ARTICLE_WORDS else words
        )
        marks |= (
            {HINT}
            if matches and words - _BOILERPLATE_WORDS - _LAYOUT_WORDS
            else matches
        )
    return frozenset(marks)
