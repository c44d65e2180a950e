"""Extract links from ingested search result pages.

The fields depend on element nesting, which Spark expressions cannot follow in malformed HTML, so a UDF
parses each page with Python's built-in HTML parser and returns the raw text values to Spark.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, TreeBuilder

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# (tag, CSS class) selectors for news portal results.
PORTAL_RESULT = ("div", "search-item__wrap")
PORTAL_LINK = ("a", "search-item__link")
PORTAL_TITLE = ("span", "search-item__title")
PORTAL_CAPTION = ("span", "search-item__category")

# (tag, CSS class) selectors for web search results.
SEARCH_LINK = ("a", "WlydOe")
SEARCH_TITLE = ("div", "MBeuO")
SEARCH_DATE = ("span", "OSrXXb")

# HTML elements that have no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,}")
_LINKS_TYPE = pa.list_(
    pa.struct({"url": pa.string(), "title": pa.string(), "date_text": pa.string()})
)


class _HtmlPage(HTMLParser):
    """A page parsed into an element tree. Unmatched end tags are ignored; unclosed elements end with their parent."""

    def __init__(self, body: str):
        super().__init__()
        self._builder = TreeBuilder()
        self._open = [self._builder.start("", {})]
        self._parents = {}
        self.handle_data = self._builder.data
        self.root = self._open[0]
        # HTMLParser raises on "<![" and overlong character references; browsers read a comment and U+FFFD instead.
        self.feed(_OVERLONG_CHAR_REF.sub("&#xFFFD", body).replace("<![", "<! ["))
        self.close()
        self._close_down_to(0)

    def handle_starttag(self, tag, attrs):
        element = self._builder.start(
            tag, {name: value or "" for name, value in reversed(attrs)}
        )
        self._parents[element] = self._open[-1]
        self._open.append(element)
        if tag in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag == tag:
                return self._close_down_to(depth)

    def _close_down_to(self, depth: int) -> None:
        while len(self._open) > depth:
            self._builder.end(self._open.pop().tag)

    def ancestors(self, element: Element) -> Iterator[Element]:
        while (element := self._parents.get(element)) is not None:
            yield element


def _select_elements(
    elements: Iterable[Element], selector: tuple[str, str]
) -> Iterator[Element]:
    tag, css_class = selector
    return (
        element
        for element in elements
        if element.tag == tag and css_class in element.get("class", "").split()
    )


def _first_text(scope: Element | None, selector: tuple[str, str]) -> str | None:
    element = (
        None
        if scope is None
        else next(_select_elements(scope.iterfind(f".//{selector[0]}"), selector), None)
    )
    return None if element is None else "".join(element.itertext())


def portal_links(body: str) -> Iterator[tuple]:
    """Yield the URL, title and caption of each result link on a portal page, with None for missing fields."""
    page = _HtmlPage(body)
    for link in _select_elements(page.root.iter("a"), PORTAL_LINK):
        result = next(_select_elements(page.ancestors(link), PORTAL_RESULT), None)
        yield link.get("href"), _first_text(link, PORTAL_TITLE), _first_text(
            result, PORTAL_CAPTION
        )


def search_links(body: str) -> Iterator[tuple]:
    """Yield the URL, title and date text of each web search result. The title falls back to the link text."""
    page = _HtmlPage(body)
    for link in _select_elements(page.root.iter("a"), SEARCH_LINK):
        _, card, *_ = *page.ancestors(link), None
        title = _first_text(link, SEARCH_TITLE)
        yield link.get("href"), (
            "".join(link.itertext()) if title is None else title
        ), _first_text(card, SEARCH_DATE)


def extract_result_links(
    pages: DataFrame, extractor: Callable[[str], Iterator[tuple]]
) -> DataFrame:
    """Return one row per link ``extractor`` finds in ``body``: ``position``, ``url``, ``title``, ``date_text``."""

    @F.arrow_udf(from_arrow_type(_LINKS_TYPE))
    def extract_links_udf(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [list(extractor(body.as_py() or "")) for body in bodies], _LINKS_TYPE
        )

    links = pages.select(
        "*", F.posexplode(extract_links_udf("body")).alias("place", "link")
    )
    return links.selectExpr(
        "* EXCEPT (body, place, link)", "place + 1 AS position", "link.*"
    )
