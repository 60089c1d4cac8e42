"""Split an HTML page into text blocks annotated with their markup context."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Content zones, ordered by how strongly the markup indicates main content.
PAGE, MAIN, ARTICLE = range(3)

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that end a text block.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)

# Elements that group blocks.
_CONTAINER_TAGS = frozenset("article div main section td".split())

# Elements that some sites use to wrap the whole page, regardless of class or id.
_WRAPPER_TAGS = frozenset("article div form section".split())

# Elements without an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "a": {"a"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Elements, ARIA roles, and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer form label menu nav object select svg template
    video""".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment
    comments consent cookie cookies copyright disclaimer foot footer gdpr masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies reply share sharing
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)

# A class such as "has-sidebar" describes the surrounding layout, not the element itself.
_MODIFIER_KEYWORDS = frozenset(
    "category closed has layout no open tag with without".split()
)

# A class such as "post-header" marks the content header, not the site header.
_CONTENT_KEYWORDS = frozenset("article entry post story".split())

_TOKEN_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])
        .*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?
      | (?P<text>[^<]++|<)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class ElementContext(NamedTuple):
    """An open element and the state it inherits from its ancestors.

    ``container`` identifies the enclosing container; siblings with the same class share an id.
    ``style`` is shared by all containers with the same path of tags, classes and ids.
    ``suspect`` identifies the innermost element that looks like boilerplate but may wrap the page.
    """

    tag: str = ""
    block_tag: str = ""
    container: int = 0
    style: int = 0
    article: int = 0
    zone: int = PAGE
    is_link: bool = False
    is_header: bool = False
    is_furniture: bool = False
    suspect: int = 0


@dataclass(slots=True)
class Block:
    """A paragraph's whitespace-normalized text and the fraction of it that is link text."""

    text: str
    link_density: float
    context: ElementContext


def split_blocks(html: str) -> list[Block]:
    """Split a page into blocks in one pass, handling unclosed and unmatched tags as browsers do."""
    parser = _PageParser()
    for _, end_slash, tag, raw_attrs, text in _TOKEN_PATTERN.findall(html):
        if text:
            parser.add_text(unescape(text))
        elif end_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), raw_attrs)
    parser.end_block()
    return parser.blocks


class _PageParser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._open = [ElementContext()]
        self._open_tags = Counter()
        self._numbers: dict[tuple, int] = {}
        self._texts: list[str] = []
        self._link_chars = 0
        self._context: ElementContext | None = None
        self._after_break = False

    def add_text(self, text: str) -> None:
        context = self._open[-1]
        if context.is_furniture:
            return
        self._texts.append(text)
        if not text.isspace():
            self._context = self._context or context
            self._link_chars += len(" ".join(text.split())) if context.is_link else 0
            self._after_break = False

    def end_block(self) -> None:
        if self._context and (text := " ".join("".join(self._texts).split())):
            self.blocks.append(Block(text, self._link_chars / len(text), self._context))
        self._texts, self._link_chars, self._context = [], 0, None

    def open(self, tag: str, raw_attrs: str) -> None:
        if tag in _BLOCK_TAGS or tag == "br" and self._after_break:
            self.end_block()
        if tag in _BLOCK_TAGS and self._open[-1].block_tag == "p":
            self.close("p")
        while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
            self.close(self._open[-1].tag)
        if tag == "br":
            self._texts.append(" ")
            self._after_break = True
        elif (
            tag not in _VOID_TAGS
            and not raw_attrs.endswith((" /", '"/', "'/"))
            and raw_attrs != "/"
        ):
            self._open.append(self._enter(tag, raw_attrs))
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        while self._open_tags[tag]:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def _enter(self, tag: str, raw_attrs: str) -> ElementContext:
        parent = self._open[-1]
        attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
        }
        role = attrs.get("role")
        words = (
            _extract_name_words(attrs) if attrs and tag not in ("html", "body") else ()
        )
        block_tag = tag if tag in _BLOCK_TAGS else parent.block_tag
        container, style = parent.container, parent.style
        if tag in _CONTAINER_TAGS:
            selector = (
                tag,
                attrs.get("class", ""),
                attrs.get("id", "").rstrip("0123456789"),
            )
            is_unique = tag != "section" and not attrs.get("class")
            container = self._number(
                "box", container, selector, is_unique and len(self.blocks)
            )
            style = self._number("style", style, selector)
        if "main" in (tag, role):
            return ElementContext(
                tag, block_tag, container, style, parent.article, max(parent.zone, MAIN)
            )
        is_article = "article" in (tag, role)
        is_named_header = "header" in words and _CONTENT_KEYWORDS.isdisjoint(words)
        looks_like_boilerplate = (
            tag in _BOILERPLATE_TAGS or not _BOILERPLATE_KEYWORDS.isdisjoint(words)
        )
        may_wrap_page = looks_like_boilerplate and tag in _WRAPPER_TAGS
        return ElementContext(
            tag,
            block_tag,
            container,
            style,
            self._number("article", len(self.blocks)) if is_article else parent.article,
            ARTICLE if is_article else parent.zone,
            parent.is_link or tag == "a" and "href" in attrs,
            parent.is_header or tag == "header" or is_named_header,
            parent.is_furniture
            or (looks_like_boilerplate and not may_wrap_page)
            or role in _BOILERPLATE_ROLES
            or _is_hidden(attrs),
            (
                self._number("suspect", len(self._numbers))
                if may_wrap_page
                else parent.suspect
            ),
        )

    def _number(self, *key: object) -> int:
        return self._numbers.setdefault(key, len(self._numbers) + 1)


def _extract_name_words(attrs: dict[str, str]) -> list[str]:
    name_words = []
    for name in f"{attrs.get('class', '')} {attrs.get('id', '')}".split():
        words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
        if _MODIFIER_KEYWORDS.isdisjoint(words):
            name_words += words
    return name_words


def _is_hidden(attrs: dict[str, str]) -> bool:
    if "hidden" in attrs or attrs.get("aria-hidden") == "true":
        return True
    return "style" in attrs and bool(_HIDDEN_STYLE_PATTERN.search(attrs["style"]))
