"""Parse the visible text of an HTML page into blocks, classified by their surrounding markup."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from html import unescape
from itertools import accumulate, compress
from typing import NamedTuple

# Zones, in increasing order of confidence that the text is main content. FURNITURE is boilerplate.
FURNITURE, UNMARKED, MAIN, ARTICLE = range(4)

# Tag categories.
_NON_RENDERED_TAGS_PATTERN = "script|style|title|textarea|noscript|template|iframe"
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark "
    "nobr q s samp select small span strike strong sub sup svg time tt u var wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav select svg".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Tokens in a class, id or role that indicate boilerplate or main content, respectively.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog footer gdpr "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "related replies share sharing sidebar social sponsor sponsored subscribe toolbar "
    "widget".split()
)
_MAIN_CONTENT_NAMES = frozenset(
    "article articlebody content entry main post story".split()
)

_MARKUP_RE = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <({_NON_RENDERED_TAGS_PATTERN})(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
    | <[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Word boundaries in camelCase names such as "cookieBanner".
_CAMEL_CASE_BOUNDARY_RE = re.compile(r"(?<=[a-z]{2})(?=[A-Z][a-z])")
_NUMERIC_CHAR_REF_RE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Classes such as "has-sidebar" or "tag-cookies" describe the page rather than the element itself.
_MODIFIER_CLASS_RE = re.compile(r"\S*\b(?:has|with|no|tag|category)[-_]\S*")


class Block(NamedTuple):
    """A text block with its zone and ``slot``, a hash of the enclosing tags and classes."""

    text: str
    slot: int
    zone: int


class _Element(NamedTuple):
    """A parsed element. ``claim`` is the zone its own markup declares, regardless of ancestors."""

    tag: str
    slot: int
    zone: int
    claim: int


def stable_hash(*parts: int | str) -> int:
    """Return a signed 64-bit hash that, unlike ``hash``, is stable across processes."""
    digest = hashlib.blake2b(ascii(parts).encode(), digest_size=8).digest()
    return int.from_bytes(digest, "little", signed=True)


def _unescape_html(text: str) -> str:
    """Decode character references, including numeric ones too long for Python to parse."""
    return unescape(_NUMERIC_CHAR_REF_RE.sub(r"&#\1", text)) if "&" in text else text


def _get_name_tokens(attributes: dict[str, str]) -> set[str]:
    """Tokenise class, id, role and itemprop. "sideBar" yields "sidebar", "side" and "bar"."""
    names = " ".join(
        attributes.get(key, "") for key in ("class", "id", "role", "itemprop")
    )
    variants = f"{names} {_CAMEL_CASE_BOUNDARY_RE.sub('-', names)}".lower()
    return set(re.findall("[a-z]+", _MODIFIER_CLASS_RE.sub("", variants)))


def _classify_zone(
    tag: str, attributes: dict[str, str], parent_zone: int
) -> tuple[int, int]:
    if tag in ("html", "body"):
        return UNMARKED, UNMARKED
    if "hidden" in attributes or _HIDDEN_STYLE_RE.search(attributes.get("style", "")):
        return FURNITURE, FURNITURE
    if tag == "main" or attributes.get("role") == "main":
        return max(parent_zone, MAIN), MAIN
    if tag in _BOILERPLATE_TAGS:
        return FURNITURE, UNMARKED if tag == "form" else FURNITURE
    names = _get_name_tokens(attributes) if attributes else set()
    declared_zone = ARTICLE if tag == "article" else UNMARKED
    if names & _BOILERPLATE_NAMES:
        return FURNITURE, declared_zone
    if names & _MAIN_CONTENT_NAMES and tag not in _INLINE_TAGS:
        declared_zone = max(declared_zone, MAIN)
    if parent_zone == FURNITURE or (
        parent_zone == declared_zone == UNMARKED and "header" in {tag, *names}
    ):
        return FURNITURE, declared_zone
    return max(parent_zone, declared_zone), declared_zone


class _OpenElement(NamedTuple):
    """An entry on the stack of open elements.

    ``home`` is the block-level element that contains its text, and ``first_block`` is the number of
    blocks emitted before it opened. ``claimant`` is the enclosing element that is definitely
    boilerplate or, if there is none, the one with the highest declared zone.
    """

    element: _Element
    home: _Element
    claimant: _Element
    first_block: int


class _BlockParser:
    """Lenient, browser-style HTML parser that splits text into blocks at every block-level tag.

    ``wrapped`` is set to the first element that is declared as main content and contains a headline
    but is nested in boilerplate. Passing it to a second parser as ``promoted_element`` makes that
    parser use the element's declared zone.
    """

    def __init__(
        self,
        element_cache: dict[tuple, _Element],
        promoted_element: _Element | None = None,
    ) -> None:
        root = _Element("", 0, UNMARKED, UNMARKED)
        self.wrapped: _Element | None = None
        self._unwrapped = promoted_element
        self._known = element_cache
        self._open = [_OpenElement(root, root, root, 0)]
        self._open_tags: Counter[str] = Counter()
        self._blocks: list[Block] = []
        self._parts: list[str] = []
        self._linked = 0
        self._headline: int | None = None
        self._around_headline: list[range] = []

    def read(self, html: str) -> list[Block]:
        pos = 0
        for match in _MARKUP_RE.finditer(html):
            if match.start() > pos:
                self._text(html[pos : match.start()])
            pos = match.end()
            _, closing_slash, tag, raw_attrs = match.groups()
            if closing_slash:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), raw_attrs)
        self._text(html[pos:])
        self._end_block()
        return self._without_margins()

    def _without_margins(self) -> list[Block]:
        """Mark non-article blocks outside the main container, if there is one, as boilerplate.

        The main container is an element that holds the headline and most of the text.
        """
        sizes = (len(block.text) * (block.zone != FURNITURE) for block in self._blocks)
        offsets = [*accumulate(sizes, initial=0)]
        for span in self._around_headline:
            if (
                len(span) > 1
                and 2 * (offsets[span.stop] - offsets[span.start]) > offsets[-1]
            ):
                return [
                    (
                        block
                        if i in span or block.zone == ARTICLE
                        else block._replace(zone=FURNITURE)
                    )
                    for i, block in enumerate(self._blocks)
                ]
        return self._blocks

    def _text(self, text: str) -> None:
        element, container, _, _ = self._open[-1]
        if element.zone == FURNITURE != container.zone:
            return
        self._parts.append(text := _unescape_html(text))
        if self._open_tags["a"]:
            self._linked += len(text.strip())

    def _end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            tag, path_hash, zone, _ = self._open[-1].home
            if (
                tag == "h1"
                and zone == FURNITURE
                and self._open[-1].claimant.claim > UNMARKED
            ):
                self.wrapped = self.wrapped or self._open[-1].claimant
            if tag == "h1" and zone != FURNITURE and self._headline is None:
                self._headline = len(self._blocks)
            elif zone != ARTICLE and self._linked > 0.7 * len(text):
                zone = FURNITURE
            self._blocks.append(Block(text, path_hash, zone))
        self._parts, self._linked = [], 0

    def _end_tag(self, tag: str) -> None:
        if tag not in _INLINE_TAGS and not self._in_control():
            self._end_block()
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag = self._open[-1].element.tag
            first_block = self._open[-1].first_block
            if closed_tag not in _INLINE_TAGS:
                self._end_block()
                if self._headline is not None and first_block <= self._headline:
                    self._around_headline.append(range(first_block, len(self._blocks)))
            self._open.pop()
            self._open_tags[closed_tag] -= 1

    def _start_tag(self, tag: str, raw_attrs: str) -> None:
        if tag == "br":
            self._parts.append(" ")
        elif tag not in _INLINE_TAGS and not self._in_control():
            self._end_block()
            while (
                container_tag := self._open[-1].home.tag
            ) == "p" or container_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end_tag(container_tag)
            self._enter(tag, raw_attrs)
        elif tag in _INLINE_TAGS and not (tag == "svg" and raw_attrs.endswith("/")):
            self._enter(tag, "" if tag == "a" else raw_attrs)

    def _in_control(self) -> bool:
        """Return whether an <svg> or <select> is open. Tags inside these do not end a block."""
        return bool(self._open_tags["svg"] or self._open_tags["select"])

    def _enter(self, tag: str, raw_attrs: str) -> None:
        if tag in _VOID_TAGS:
            return
        parent, container, zone_source, _ = self._open[-1]
        if (key := (tag, raw_attrs, container.slot, parent.zone)) not in self._known:
            pairs = _ATTRIBUTE_RE.findall(raw_attrs)
            attributes = {name.lower(): "".join(values) for name, *values in pairs}
            path_hash = stable_hash(
                container.slot, tag, re.sub(r"\d+", "", attributes.get("class", ""))
            )
            self._known[key] = _Element(
                tag, path_hash, *_classify_zone(tag, attributes, parent.zone)
            )
        element = self._known[key]
        if element is self._unwrapped:
            element = element._replace(zone=element.claim)
        if element.claim == FURNITURE or FURNITURE < zone_source.claim < element.claim:
            zone_source = element
        container = container if tag in _INLINE_TAGS else element
        self._open.append(
            _OpenElement(element, container, zone_source, len(self._blocks))
        )
        self._open_tags[tag] += 1


def main_content_mask(blocks: list[Block]) -> list[bool]:
    """Return a mask selecting the blocks in the page's highest-ranked non-boilerplate zone."""
    best_zone = max((block.zone for block in blocks), default=FURNITURE)
    return [block.zone == best_zone != FURNITURE for block in blocks]


def _main_content_length(blocks: list[Block]) -> int:
    return sum(len(block.text) for block in compress(blocks, main_content_mask(blocks)))


def _parse_page(html: str, element_cache: dict[tuple, _Element]) -> list[Block]:
    """Parse a page, reparsing if a form or misleading class may wrap its only declared content."""
    parser = _BlockParser(element_cache)
    blocks = parser.read(html)
    if parser.wrapped is None or any(block.zone > UNMARKED for block in blocks):
        return blocks
    return max(
        blocks,
        _BlockParser(element_cache, parser.wrapped).read(html),
        key=_main_content_length,
    )


def parse_blocks(pages: list[str]) -> list[list[Block]]:
    """Return each page's blocks in order, with HTML entities decoded and whitespace collapsed."""
    element_cache: dict[tuple, _Element] = {}
    return [_parse_page(html, element_cache) for html in pages]
