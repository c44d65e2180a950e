"""Reference implementations of the news ingestion jobs, processing one page at a time."""

import json
import re
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from email.utils import parsedate_to_datetime
from operator import itemgetter
from xml.dom import minidom
from xml.etree import ElementTree

MONTH_ABBREVIATIONS = "янв фев мар апр май июн июл авг сен окт ноя дек".split()
FILE_TIMESTAMP_FORMATS = (
    "%d.%m.%Y %H:%M",
    "%d.%m.%Y",
    "%Y-%m-%d %H:%M:%S",
    "%Y-%m-%d",
    "%Y-%m-%dT%H:%M:%SZ",
)


def parse_timestamp(text: str | None, *formats: str) -> datetime | None:
    for fmt in formats:
        try:
            return datetime.strptime(text or "", fmt)
        except ValueError:
            continue
    return None


def api_articles(pages):
    for page in pages:
        try:
            response = json.loads(page["body"]) if page["channel"] == "api" else {}
        except (TypeError, ValueError):
            continue
        for position, item in enumerate(
            response["articles"] if response.get("status") == "ok" else [], 1
        ):
            timestamp_text = (item.get("publishedAt") or "").removesuffix("Z")
            yield page | {
                "position": position,
                "published_at": parse_timestamp(
                    timestamp_text, "%Y-%m-%dT%H:%M:%S", "%Y-%m-%dT%H:%M:%S.%f"
                ),
                "source": (item.get("source") or {}).get("name"),
                "title": item.get("title"),
                "url": item.get("url"),
            }


def rss_articles(pages):
    for page in pages:
        try:
            items = (
                ElementTree.fromstring(page["body"] or "").iter("item")
                if page["channel"] == "rss"
                else []
            )
        except ElementTree.ParseError:
            continue
        for position, item in enumerate(items, 1):
            text_by_tag = {"source": "Google News"} | {
                child.tag: "".join(child.itertext()).strip() for child in item
            }
            try:
                published_at = (
                    parsedate_to_datetime(text_by_tag.get("pubDate"))
                    .astimezone(UTC)
                    .replace(tzinfo=None)
                )
            except ValueError:
                continue
            if page["fetched_at"] - published_at <= timedelta(days=14):
                fields = {
                    "source": text_by_tag["source"],
                    "title": text_by_tag.get("title"),
                    "url": text_by_tag.get("link"),
                }
                yield page | fields | {
                    "position": position,
                    "published_at": published_at,
                }


def find_by_class(scope, tag: str, class_name: str) -> list:
    return [
        node
        for node in scope.getElementsByTagName(tag)
        if class_name in node.getAttribute("class").split()
    ]


def text_of(node) -> str:
    return (
        node.data
        if node.nodeType == node.TEXT_NODE
        else "".join(map(text_of, node.childNodes))
    )


def links(pages, channel: str, class_name: str):
    """Yield a record and the anchor element for each link with the given CSS class in the channel's pages.

    The supplied result pages are well-formed XML except for ``&nbsp;``, so an XML parser is sufficient.
    """
    for page in pages:
        if page["channel"] == channel and page["body"]:
            document = minidom.parseString(page["body"].replace("&nbsp;", "&#160;"))
            for position, link in enumerate(
                find_by_class(document, "a", class_name), 1
            ):
                url = link.getAttribute("href") if link.hasAttribute("href") else None
                yield page | {"position": position, "url": url}, link


def portal_results(pages):
    for record, link in links(pages, "portal", "search-item__link"):
        titles = find_by_class(link, "span", "search-item__title")
        caption = "".join(
            map(
                text_of,
                find_by_class(link.parentNode, "span", "search-item__category")[:1],
            )
        )
        date_text = ", ".join(" ".join(caption.lower().split()).split(", ")[-2:])
        date_text = re.sub(
            "|".join(MONTH_ABBREVIATIONS),
            lambda match: f"#{MONTH_ABBREVIATIONS.index(match[0]) + 1}",
            date_text,
        )
        if record["window_start"] and record["url"] is not None and titles:
            title = " ".join(text_of(titles[0]).split())
            yield record | {
                "title": title,
                "published_at": parse_timestamp(date_text, "%d #%m %Y, %H:%M"),
            }


def search_dump_job(pages):
    for record, link in links(pages, "search", "WlydOe"):
        title = text_of([*find_by_class(link, "div", "MBeuO"), link][0])
        date_text = "".join(
            map(
                text_of, find_by_class(link.parentNode.parentNode, "span", "OSrXXb")[:1]
            )
        )
        yield record | {"title": title.strip(), "date_text": date_text.strip()}


def news_combined_job(pages):
    for row in [*api_articles(pages), *rss_articles(pages)]:
        yield row | {
            "date_text": row["published_at"] and f"{row['published_at']:%d.%m.%Y %H:%M}"
        }


def portal_news_job(pages):
    unique_rows, weekly_counts = {}, Counter()
    for row in sorted(
        portal_results(pages),
        key=itemgetter("window_start", "page_no", "page_id", "position"),
    ):
        url_key = (row["crawl_id"], row["url"])
        week_key = (row["crawl_id"], row["window_start"])
        if url_key not in unique_rows and weekly_counts[week_key] < 20:
            weekly_counts[week_key] += 1
            date_text = (
                f"{row['published_at']:%d.%m.%Y %H:%M}"
                if row["published_at"]
                else f"{week_key[1]:%d.%m.%Y} ~"
            )
            unique_rows[url_key] = row | {
                "rank": weekly_counts[week_key],
                "date_text": date_text,
            }
    return unique_rows.values()


def sightings(pages):
    pages = sorted(pages, key=lambda page: page["page_id"])
    rows = [
        *api_articles(pages),
        *rss_articles(pages),
        *portal_results(pages),
        *search_dump_job(pages),
    ]
    return [row for row in rows if row["url"]]


def new_urls(pages, articles):
    rows_by_url = defaultdict(list)
    for row in sightings(pages):
        rows_by_url[row["url"]].append(row)
    for url in rows_by_url.keys() - {article["url"] for article in articles}:
        channels, fetch_times = zip(
            *((row["channel"], row["fetched_at"]) for row in rows_by_url[url])
        )
        yield {
            "url": url,
            "sightings": len(fetch_times),
            "n_channels": len(set(channels)),
            "first_fetched_at": min(fetch_times),
        }


def news_archive_merge(pages, articles):
    archive = {}
    for row in sorted(
        (a for a in articles if a["url"]),
        key=lambda a: (a["loaded_at"], a["article_id"]),
    ):
        published_at = parse_timestamp(
            (row["date_text"] or "").strip(), *FILE_TIMESTAMP_FORMATS
        )
        archive.setdefault(
            row["url"], row | {"origin": "file", "published_at": published_at}
        )
    for row in sightings(pages):
        record = archive.setdefault(
            row["url"], {"url": row["url"], "origin": row["channel"]}
        )
        record.update(
            {
                name: row.get(name)
                for name in ("published_at", "source", "title")
                if record.get(name) is None
            }
        )
    return archive.values()
