"""Parse possibly malformed HTML into text blocks annotated with their position in the DOM tree."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

# HTML tags grouped by behaviour.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | set(
    "blockquote caption dd dl dt figcaption figure header hgroup li ol p pre section "
    "table tbody td tfoot th thead tr ul".split()
)
BOILERPLATE_TAGS = set("address aside dialog footer menu nav".split())
BLOCK_TAGS = (PROSE_TAGS | BOILERPLATE_TAGS).union(
    "article center details div fieldset form hr legend main summary".split()
)
LAYOUT_TAGS = {"div", "section", "td"}
# Start tag -> (open tags it implicitly closes, tags that bound the search scope).
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ol", "ul", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, set()),
}
# Keywords in a class, id or role that commonly indicate boilerplate.
BOILERPLATE_KEYWORDS = set(
    "ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies dialog discussion "
    "footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "related replies reply share sidebar social sponsor sponsored subscribe widget".split()
)
# Tags, roles and itemprop values that identify a page's article.
ARTICLE_MARKERS = {"article", "articlebody", "main"}
MIN_ARTICLE_BLOCKS = 2

_TOKEN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*>?
    |<(?P<raw>iframe|noembed|noframes|noscript|script|style|textarea|title)(?=[\s>])
        .*?(?:</(?P=raw)(?=[\s/>])[^>]*>?|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
    |(?P<text>.[^<]*)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z]{2})(?=[A-Z][a-z])")
_STATE_CLASS = re.compile(r"\b(?:has|with|without|no|is)[-_]\S+")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning the page's blocks from ``first`` to ``end`` (exclusive).

    ``path`` is the id of its tag path from the root, with layout tags distinguished by their first
    class. ``wrappers`` counts the non-prose elements on that path, and ``wrapper_path`` is the path
    id of the innermost one. ``hints`` counts the elements on the path that look like boilerplate,
    and ``is_furniture`` is true if a tag on the path definitively marks it as boilerplate.
    """

    tag: str = ""
    parent: Element | None = None
    path: int = 0
    is_named: bool = False
    first: int = 0
    end: int = 0
    wrappers: int = 0
    wrapper_path: int = 0
    hints: int = 0
    is_furniture: bool = False
    in_article: bool = False
    in_link: bool = False
    is_unseen: bool = False


@dataclass(frozen=True, slots=True)
class Block:
    """A paragraph, heading or other run of text, with its innermost enclosing block element."""

    text: str
    link_chars: int
    element: Element


def _parse_attributes(source: str) -> tuple[dict[str, str], set[str]]:
    """Return a tag's lowercased attributes and the words in its class, id and role."""
    attributes = {
        name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(source)
    }
    if not attributes:
        return {}, set()
    names = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    words = re.findall(
        "[a-z]+", _STATE_CLASS.sub("", _CAMEL_CASE_BOUNDARY.sub("-", names).lower())
    )
    return {name: value.lower() for name, value in attributes.items()}, set(words)


class _Parser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._open = [Element()]
        self._open_blocks = self._open.copy()
        self._depths: dict[str, list[int]] = {}
        self._paths: dict[tuple, int] = {}
        self._pieces: list[str] = []
        self._link_chars = 0
        self._after_break = False

    def _depth(self, tags: set[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if none is open."""
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths.get(tag)), default=0
        )

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(text, min(self._link_chars, len(text)), self._open_blocks[-1])
            )
        self._pieces, self._link_chars = [], 0

    def _close(self, depth: int) -> None:
        while 0 < depth < len(self._open):
            element = self._open.pop()
            self._depths[element.tag].pop()
            if element.tag in BLOCK_TAGS:
                self._end_block()
                self._open_blocks.pop().end = len(self.blocks)

    def _follows_story(self) -> bool:
        """Return whether the open article has enough blocks to treat a nested one as a comment."""
        depth = self._depth({"article"})
        return (
            depth > 0
            and len(self.blocks) - self._open[depth].first >= MIN_ARTICLE_BLOCKS
        )

    def _enter(self, tag: str, raw_attributes: str) -> None:
        attributes, words = _parse_attributes(raw_attributes)
        parent = self._open[-1]
        block_parent = self._open_blocks[-1]
        is_boilerplate = tag in BOILERPLATE_TAGS or (
            tag == "header" and not parent.in_article
        )
        has_boilerplate_hint = (
            is_boilerplate
            or tag == "form"
            or (tag == "article" and self._follows_story())
            or attributes.get("aria-hidden") == "true"
            or not (tag in HEADING_TAGS or words.isdisjoint(BOILERPLATE_KEYWORDS))
            or ("header" in words and not parent.in_article)
        )
        is_hidden = (
            tag in NON_TEXT_TAGS
            or "hidden" in attributes
            or bool(_INVISIBLE_STYLE.search(attributes.get("style", "")))
            or (
                has_boilerplate_hint
                and tag not in BLOCK_TAGS
                and block_parent.tag != "pre"
            )
        )
        markers = tag, attributes.get("role"), attributes.get("itemprop")
        first_class = (
            attributes.get("class", "").split()[:1] if tag in LAYOUT_TAGS else []
        )
        path_id = self._paths.setdefault(
            (block_parent.path, tag, *first_class), len(self._paths) + 1
        )
        element = Element(
            tag,
            block_parent,
            path_id,
            is_named=bool(first_class),
            first=len(self.blocks),
            wrappers=block_parent.wrappers + (tag not in PROSE_TAGS),
            wrapper_path=block_parent.wrapper_path if tag in PROSE_TAGS else path_id,
            hints=parent.hints + has_boilerplate_hint,
            is_furniture=parent.is_furniture or is_boilerplate,
            in_article=parent.in_article or not ARTICLE_MARKERS.isdisjoint(markers),
            in_link=parent.in_link or (tag == "a" and "href" in attributes),
            is_unseen=parent.is_unseen or is_hidden,
        )
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append(element)
        if tag in BLOCK_TAGS:
            self._open_blocks.append(element)

    def start_tag(self, tag: str, raw_attributes: str) -> None:
        if tag in IMPLIED_END_TAGS:
            depth, scope_depth = map(self._depth, IMPLIED_END_TAGS[tag])
            self._close(depth if depth > scope_depth else 0)
        if tag in BLOCK_TAGS:
            self._close(self._depth({"p"}))
        if tag in BLOCK_TAGS or (tag == "br" and self._after_break):
            self._end_block()
        if tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        is_self_closing = tag in VOID_TAGS or (
            tag in NON_TEXT_TAGS and raw_attributes.endswith("/")
        )
        if not is_self_closing and tag not in ("html", "head", "body"):
            self._enter(tag, raw_attributes)

    def end_tag(self, tag: str) -> None:
        self._close(self._depth(HEADING_TAGS if tag in HEADING_TAGS else {tag}))

    def text(self, raw_text: str) -> None:
        if not self._open[-1].is_unseen:
            text = html.unescape(_OVERLONG_REFERENCE.sub("&#xFFFD;", raw_text))
            self._pieces.append(text)
            self._link_chars += len(text) * self._open[-1].in_link
            self._after_break &= text.isspace()

    def finish(self) -> None:
        self._close(1)
        self._end_block()
        self._open[0].end = len(self.blocks)


def parse_blocks(page: str) -> list[Block]:
    """Return visible blocks in document order, with entities decoded and whitespace collapsed.

    A single ``<br>`` counts as whitespace; two in a row end the block.
    """
    parser = _Parser()
    for token in _TOKEN.finditer(page):
        if token["text"]:
            parser.text(token["text"])
        elif token["end"]:
            parser.end_tag(token["tag"].lower())
        elif token["tag"]:
            parser.start_tag(token["tag"].lower(), token["attributes"])
    parser.finish()
    return parser.blocks
