"""Parse HTML into blocks of visible text and the semantic regions that contain them."""

import html
import re
from collections import Counter
from itertools import takewhile
from typing import NamedTuple

# Element kinds inferred from markup: unclassified, main content, article, possible boilerplate, boilerplate, hidden.
PLAIN, MAIN, ARTICLE, DOUBTFUL, FURNITURE, HIDDEN = range(6)

# Standard HTML tags, grouped by how they affect text extraction.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp "
    "small source span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SIBLING_CLOSED_TAGS = frozenset("dd dt li option p td th tr".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
KIND_BY_TAG = (
    {"main": MAIN, "article": ARTICLE, "form": DOUBTFUL}
    | dict.fromkeys("aside dialog footer header menu nav".split(), FURNITURE)
    | dict.fromkeys(
        "audio button canvas datalist object select svg template video".split(), HIDDEN
    )
)

# Keywords in a class, id or role that indicate main content, boilerplate, or just layout.
CONTENT_KEYWORDS = frozenset("article content entry main post story".split())
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe widget".split()
)
LAYOUT_KEYWORDS = frozenset(
    "area bar block body bottom box container inner item left links list page panel right section site slot text "
    "top wrap wrapper".split()
)
# In a class name, words after a qualifier describe the element rather than identify it, as in "has-sidebar".
QUALIFIERS = frozenset("category has no tag with without".split())

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
    | (script|style|title|textarea|noscript|iframe)(?=[\s/>]) .*? (?:</\1\s*>|\Z)
    | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)
    | [!?/][^>]*+(?:>|\Z))""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile("[a-z]+")
_NUMERIC_CHAR_REF = re.compile(r"&#0*+(\d{0,8})\d*")


class TextBlock(NamedTuple):
    """Text between two block-level tags, with its enclosing tag, region index and effective kind (``zone``)."""

    text: str
    tag: str
    region: int
    zone: int


class ParsedPage(NamedTuple):
    """A page's text blocks, plus the parent and kind of each region in document order. Region 0 is the whole page."""

    blocks: list[TextBlock]
    parents: list[int]
    kinds: list[int]

    def add_region(self, parent: int, kind: int) -> int:
        """Append a region and return its index."""
        self.parents.append(parent)
        self.kinds.append(kind)
        return len(self.kinds) - 1


class _Element(NamedTuple):
    tag: str
    region: int
    zone: int
    is_label: bool = False


def parse_page(markup: str) -> ParsedPage:
    """Parse a page into regions and ordered visible text blocks, decoding entities and collapsing whitespace.

    Tolerates unclosed, unmatched and truncated tags. Runs in time linear in the page length.
    """
    page = ParsedPage([], [0], [PLAIN])
    stack = [_Element("", 0, PLAIN)]
    open_tags = Counter()
    fragments, boilerplate_flags = [], []

    def flush_block() -> None:
        if text := fragments and " ".join("".join(fragments).split()):
            tag, region, zone, _ = stack[-1]
            if all(boilerplate_flags) and zone != FURNITURE:
                region = page.add_region(region, FURNITURE)
                zone = FURNITURE
            page.blocks.append(TextBlock(text, tag, region, zone))
        fragments.clear()
        boilerplate_flags.clear()

    def open_element(tag: str, attributes: str) -> None:
        _, region, zone, is_label = stack[-1]
        kind = _classify_element(
            tag, attributes, zone, in_code=open_tags["pre"] + open_tags["code"] > 0
        )
        if kind == HIDDEN:
            zone = HIDDEN
        elif tag in INLINE_TAGS:
            is_label |= kind == FURNITURE
        elif kind != PLAIN:
            # A page has only one <main>, so attach it to the root even if it is nested in an unclosed menu.
            region = page.add_region(0 if tag == "main" else region, kind)
            zone = kind
        stack.append(_Element(tag, region, zone, is_label))
        open_tags[tag] += 1

    def close_element(tag: str) -> None:
        while open_tags[tag]:
            closed_tag = stack.pop().tag
            open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    parts = iter([None, None, None, None, *_MARKUP.split(markup)])
    for _, closing_slash, tag, attributes, text in zip(
        parts, parts, parts, parts, parts
    ):
        if tag:
            tag = tag.lower()
            if tag not in INLINE_TAGS and HIDDEN not in (
                stack[-1].zone,
                KIND_BY_TAG.get(tag),
            ):
                flush_block()
                if tag != "br":
                    close_element("p")
            if closing_slash or (tag in SIBLING_CLOSED_TAGS and stack[-1].tag == tag):
                close_element(tag)
            is_anchor = tag == "a" and "href" not in attributes.lower()
            if (
                not closing_slash
                and tag not in VOID_TAGS
                and not attributes.endswith("/")
                and not is_anchor
            ):
                open_element(tag, attributes)
        if text and stack[-1].zone != HIDDEN:
            fragments.append(_unescape_html(text) if "&" in text else text)
            # A block is boilerplate if it contains only inline boilerplate elements or, outside an article, links.
            is_nav_link = (
                open_tags["a"] and stack[-1].zone != ARTICLE and not open_tags["h1"]
            )
            boilerplate_flags.append(
                is_nav_link or stack[-1].is_label or text.isspace()
            )
    flush_block()
    return page


def _unescape_html(text: str) -> str:
    # Truncate long numeric references: eight digits are already out of range, and int() rejects thousands of digits.
    return html.unescape(
        _NUMERIC_CHAR_REF.sub(
            lambda match: match[0] if len(match[0]) < 12 else f"&#0{match[1]}", text
        )
    )


def _classify_element(
    tag: str, attributes: str, parent_kind: int, in_code: bool
) -> int:
    """Return an element's kind, or PLAIN to inherit ``parent_kind``. In code, classes are only syntax highlighting."""
    if parent_kind == HIDDEN or tag in ("html", "body"):
        return PLAIN
    tag_kind = (
        PLAIN
        if tag == "header" and parent_kind == ARTICLE
        else KIND_BY_TAG.get(tag, PLAIN)
    )
    if not attributes or tag_kind == HIDDEN:
        return tag_kind
    attrs = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(" ", ""):
        return HIDDEN
    if in_code or tag_kind in (MAIN, FURNITURE):
        return tag_kind

    keyword_sets = _extract_attribute_keywords(
        tag,
        attrs,
        ignored=(
            (LAYOUT_KEYWORDS | {"header"})
            if parent_kind == ARTICLE
            else LAYOUT_KEYWORDS
        ),
    )
    content_kind = PLAIN if parent_kind in (MAIN, ARTICLE) else MAIN
    if any(keywords <= BOILERPLATE_KEYWORDS for keywords in keyword_sets):
        return FURNITURE
    if tag_kind != PLAIN:
        return tag_kind
    if any(keywords <= CONTENT_KEYWORDS for keywords in keyword_sets):
        return content_kind
    if any(keywords & BOILERPLATE_KEYWORDS for keywords in keyword_sets):
        return DOUBTFUL
    return (
        content_kind
        if any(keywords & CONTENT_KEYWORDS for keywords in keyword_sets)
        else PLAIN
    )


def _extract_attribute_keywords(
    tag: str, attrs: dict[str, str], ignored: frozenset[str]
) -> list[set[str]]:
    """Return the keywords of each class and role, and of the id.

    Ids are often generated from headings, so an id is used only if all its words are known keywords.
    """

    def extract_keywords(name: str) -> set[str]:
        return (
            set(
                takewhile(lambda word: word not in QUALIFIERS, _NAME_WORD.findall(name))
            )
            - ignored
        )

    keyword_sets = [
        extract_keywords(name)
        for key in ("class", "role")
        for name in attrs.get(key, "").split()
    ]
    if (
        tag not in HEADING_TAGS
        and (id_keywords := extract_keywords(attrs.get("id", "")))
        <= BOILERPLATE_KEYWORDS | CONTENT_KEYWORDS
    ):
        keyword_sets.append(id_keywords)
    return list(filter(None, keyword_sets))
