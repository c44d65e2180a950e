"""Main-text extraction with a suffix array per host.

A host's pages are tokenized and concatenated into one stream. The suffix array of that stream gives the number of
distinct pages that contain each long substring. Blocks covered by frequent substrings are the host's template and
are removed; unique text is retained.

A large host is split into shards, each with its own suffix array. Each shard emits its locally frequent substrings
as candidates, then all shards count those candidates, so the result matches that of a single array. The data
exchanged is proportional to the template size, plus one count for each long block not marked up as main content.

Frequency alone isn't enough: reader comments and rare ads are unique, and an article may be posted twice. Unique
text is therefore also used to select the page's main container, and blocks outside it are removed too. Text marked
up as the article needs a much higher page frequency to count as template.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from scorevane.functions.sql import exprs, literal
from scorevane.llm.arrays import (
    counts_to_offsets,
    get_binary_buffers,
    build_list_array,
    segment_sums,
)
from scorevane.llm.batches import BatchColumns, map_text_batches, build_record_batch
from scorevane.llm.host_stream import HostTokenStream, Repeats
from scorevane.llm.html_blocks import ARTICLE, FURNITURE, MAIN, parse_page
from scorevane.llm.page_layout import WORD_WEIGHTS, main_regions
from scorevane.llm.urls import extract_host
from scorevane.operators.layout import broadcast_if_small
from scorevane.workspace import store_with_metrics

PARSED_PAGE_SCHEMA = """host STRING, shard BIGINT, host_pages BIGINT, withheld BIGINT, counted_as BIGINT, page_id BIGINT,
    url STRING, lines STRING, zones BINARY, regions ARRAY<INT>, parents ARRAY<INT>, kinds BINARY"""
FINGERPRINT_COUNTS_SCHEMA = pa.schema(
    {"host": pa.string()}
    | dict.fromkeys(("shard", "needed", "fingerprint", "pages"), pa.int64())
)
RESULT_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "text": pa.string()}
    | dict.fromkeys(("n_blocks", "n_repeated_blocks", "n_furniture_blocks"), pa.int64())
)

# Approximate match for scripts, styles and tags, which are excluded when estimating shard sizes.
NON_TEXT_PATTERN = r"(?is)<(?:(script|style)\b.*?(?:</\1|\z)|[^<>]*+>)"
# Fixed overhead added to each page's size, to bound the number of empty pages in a shard.
PAGE_BYTES = 256
SHARDS_PER_TASK = 4
# A repeated block with over this many times the words of all unique blocks on its page is treated as the article.
COPY_RATIO = 3


@dataclass(frozen=True)
class TemplateSettings:
    """Thresholds for template detection.

    A block is template if ``min_cover`` of its words are in frequent substrings of ``min_tokens`` tokens. A substring
    is frequent if it occurs on at least ``min_pages`` pages and ``min_share`` of the host's pages. Blocks marked up as
    main content use the higher article thresholds. Any other block is also template if the whole block occurs on
    ``sure_pages`` pages. ``shard_bytes`` limits the text per suffix array and doesn't affect the result.
    """

    min_tokens: int = 8
    min_cover: float = 0.8
    min_pages: int = 2
    min_share: float = 0.02
    sure_pages: int = 100
    min_article_pages: int = 5
    min_article_share: float = 0.8
    shard_bytes: int = 4 << 20


def extract_main_text(
    pages: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each row's ``html``, with one block per line.

    Of a page's ``n_blocks``, ``n_repeated_blocks`` were removed as host template and a further ``n_furniture_blocks``
    as boilerplate outside the main content. A page is not emptied just because its article is duplicated.

    Null or empty HTML yields empty text, and HTML is never truncated. Pages without a host are treated as one host.
    IDs are passed through: each input row yields one output row, and empty input yields none. Rows with the same host
    and HTML count as one page in frequency counts. Other columns are ignored.
    """
    sharded_pages, split_hosts, text_bytes = _assign_shards(pages, settings)
    shuffle_partitions = int(
        pages.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = max(
        math.ceil(text_bytes / (SHARDS_PER_TASK * settings.shard_bytes)),
        shuffle_partitions,
    )

    def group_by_shard(rows: DataFrame) -> GroupedData:
        return rows.repartition(num_partitions, "host", "shard").groupBy(
            "host", "shard"
        )

    def find_candidates(rows: pa.Table) -> pa.Table:
        return (
            _HostShard(rows, settings).proposals()
            if _is_split_host(rows)
            else FINGERPRINT_COUNTS_SCHEMA.empty_table()
        )

    def count_candidates(rows: pa.Table, candidates: pa.Table) -> pa.Table:
        return (
            _HostShard(rows, settings).counts(candidates)
            if _is_split_host(rows)
            else FINGERPRINT_COUNTS_SCHEMA.empty_table()
        )

    def extract_text(rows: pa.Table, frequent_counts: pa.Table) -> pa.Table:
        return (
            _HostShard(rows, settings).main_texts(frequent_counts)
            if len(rows)
            else RESULT_SCHEMA.empty_table()
        )

    # All three passes reuse this shuffle.
    shards = group_by_shard(
        map_text_batches(sharded_pages, _parse_pages, PARSED_PAGE_SCHEMA, text="html")
    )
    local_candidates = shards.applyInArrow(
        find_candidates, from_arrow_schema(FINGERPRINT_COUNTS_SCHEMA)
    )
    candidates = (
        local_candidates.groupBy("host", "fingerprint")
        .agg(F.sum("pages").alias("pages"))
        .join(split_hosts, "host")
    )
    candidates = candidates.where("pages >= needed - shards * withheld")
    candidates = candidates.selectExpr(
        "host", "explode(sequence(0L, shards - 1)) AS shard", "fingerprint"
    )
    shard_counts = shards.cogroup(group_by_shard(candidates)).applyInArrow(
        count_candidates, local_candidates.schema
    )
    host_counts = shard_counts.withColumn(
        "pages", F.expr("sum(pages) OVER (PARTITION BY host, fingerprint)")
    )
    return shards.cogroup(
        group_by_shard(host_counts.where("pages >= needed"))
    ).applyInArrow(extract_text, from_arrow_schema(RESULT_SCHEMA))


def _assign_shards(
    pages: DataFrame, settings: TemplateSettings
) -> tuple[DataFrame, DataFrame, int]:
    """Return the pages with ``host`` and ``shard`` added, the hosts with multiple shards, and the total text bytes."""
    pages = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "html", f"{extract_host('url')} AS host"
    )
    pages = pages.selectExpr(
        "*", "xxhash64(coalesce(html, '')) AS digest", "xxhash64(page_id, url) AS place"
    )
    size_expr = f"sum(coalesce(octet_length(regexp_replace(html, {literal(NON_TEXT_PATTERN)}, ' ')), 0) + {PAGE_BYTES}) AS bytes"
    digest_stats = pages.groupBy("host", "digest").agg(
        *exprs(size_expr, "min(place) AS first", "max(place) AS last")
    )
    digest_stats, metrics = store_with_metrics(
        digest_stats, "coalesce(sum(bytes), 0) AS bytes"
    )
    duplicates = broadcast_if_small(
        digest_stats.where("first < last").select("host", "digest", "first")
    )

    host_aggs = exprs(
        f"ceil(sum(bytes) / {settings.shard_bytes}) AS shards", "count(*) AS host_pages"
    )
    min_support_expr = (
        f"greatest(ceil({settings.min_share}D * host_pages), {settings.min_pages})"
    )
    # Shards may omit locally rare substrings: the omitted counts add up to at most half the minimum support.
    threshold_exprs = (
        f"{min_support_expr} AS needed",
        f"{min_support_expr} DIV (2 * shards) AS withheld",
    )
    split_hosts = broadcast_if_small(
        digest_stats.groupBy("host")
        .agg(*host_aggs)
        .where("shards > 1")
        .selectExpr("*", *threshold_exprs)
    )

    shard_expr = "pmod(place, coalesce(shards, 1)) AS shard"
    # Spread duplicates across shards like any other page to avoid skew. Only the first copy is counted.
    counted_as_expr = "IF(place = coalesce(first, place), digest, NULL) AS counted_as"
    sharded_pages = pages.join(split_hosts, "host", "left").join(
        duplicates, ["host", "digest"], "left"
    )
    sharded_pages = sharded_pages.selectExpr(
        "host",
        shard_expr,
        "host_pages",
        "withheld",
        counted_as_expr,
        "page_id",
        "url",
        "html",
    )
    return sharded_pages, split_hosts, metrics["bytes"]


def _parse_pages(batch: pa.RecordBatch) -> BatchColumns:
    """Parse HTML into layout columns and a token stream with one line per block: its truncated tag, then its text."""
    pages = [parse_page(markup or "") for markup in batch["html"].to_pylist()]
    return (
        *batch.drop_columns("html").columns,
        [
            "".join(f"<{block.tag:.16}> {block.text}\n" for block in page.blocks)
            for page in pages
        ],
        [bytes(block.zone for block in page.blocks) for page in pages],
        [[block.region for block in page.blocks] for page in pages],
        [page.parents for page in pages],
        [bytes(page.kinds) for page in pages],
    )


def _is_split_host(rows: pa.Table | pa.RecordBatch) -> bool:
    return len(rows) > 0 and rows["host_pages"][0].is_valid


class _HostShard:
    """The pages of one host, or of one of its shards. Only one of the passes builds the suffix array."""

    def __init__(self, rows: pa.Table, settings: TemplateSettings):
        self.rows = rows.combine_chunks().to_batches()[0]
        self.settings = settings
        self.zones, self.page_bounds = get_binary_buffers(self.rows["zones"])
        lines = pc.split_pattern(self.rows["lines"], "\n").flatten()
        lines = lines.filter(pc.not_equal(lines, ""))
        self.stream = HostTokenStream(
            lines, self.page_bounds, self.rows["counted_as"], settings.min_tokens
        )
        self.words, self.is_marked = self.stream.tokens.counts - 1, np.isin(
            self.zones, (MAIN, ARTICLE)
        )
        self.host_pages = (
            self.rows["host_pages"][0].as_py() or self.stream.distinct_pages
        )
        self.needed = max(
            math.ceil(settings.min_share * self.host_pages), settings.min_pages
        )

    def proposals(self) -> pa.Table:
        """Return candidate substrings: those whose page count in this shard exceeds the ``withheld`` threshold."""
        return self._table(
            self.stream.substrings().on_at_least(self.rows["withheld"][0].as_py() + 1),
            self.needed,
        )

    def counts(self, candidates: pa.Table) -> pa.Table:
        """Count this shard's pages containing each candidate substring and each block not marked up as main content."""
        substrings = self._table(
            self.stream.substrings_among(candidates["fingerprint"].to_numpy()),
            self.needed,
        )
        blocks = self._table(
            self.stream.whole_blocks(~self.is_marked), self.settings.sure_pages
        )
        return pa.concat_tables([substrings, blocks])

    def main_texts(self, frequent_counts: pa.Table) -> pa.Table:
        """Extract the main text of these pages, using the host-level ``frequent_counts`` if the host is split."""
        is_template = self._template(self._support(frequent_counts))
        is_main = self._in_container(self.words * ~is_template)
        keep_mask = is_main & ~is_template
        texts = pc.list_element(
            pc.split_pattern(self.stream.lines.filter(keep_mask), " ", max_splits=1), 1
        )
        texts = pc.binary_join(
            build_list_array(
                counts_to_offsets(keep_mask)[self.page_bounds], texts.cast(pa.string())
            ),
            "\n",
        )
        block_counts = (
            np.diff(self.page_bounds),
            self._per_page(is_template),
            self._per_page(~is_template & ~is_main),
        )
        return pa.table(
            build_record_batch(
                [self.rows["page_id"], self.rows["url"], texts, *block_counts],
                RESULT_SCHEMA,
            )
        )

    def _table(self, repeats: Repeats, min_support: int) -> pa.Table:
        constants = self.rows["host"][0], self.rows["shard"][0], min_support
        return pa.table(
            build_record_batch(
                [
                    *(pa.repeat(value, len(repeats.pages)) for value in constants),
                    *repeats,
                ],
                FINGERPRINT_COUNTS_SCHEMA,
            )
        )

    def _support(self, frequent_counts: pa.Table) -> np.ndarray:
        """Return the number of pages each block is repeated on, or 0 if that is below the minimum support."""
        if _is_split_host(self.rows):
            substrings = blocks = Repeats(
                frequent_counts["fingerprint"].to_numpy(),
                frequent_counts["pages"].to_numpy(),
            )
        else:
            substrings = self.stream.substrings().on_at_least(self.needed)
            blocks = self.stream.whole_blocks(~self.is_marked).on_at_least(
                self.settings.sure_pages
            )
        substring_support = self.stream.cover_support(
            substrings, self.settings.min_cover
        )
        return np.maximum(
            substring_support, self.stream.whole_support(blocks, ~self.is_marked)
        )

    def _template(self, support: np.ndarray) -> np.ndarray:
        min_article_support = max(
            math.ceil(self.settings.min_article_share * self.host_pages),
            self.settings.min_article_pages,
        )
        is_repeated = support >= np.where(self.is_marked, min_article_support, 1)

        # If even a page's longest block is repeated, the page is a duplicate, so only more frequent blocks are template.
        word_counts = self.words * (self.zones != FURNITURE)
        unique_word_counts = self._per_page(word_counts * ~is_repeated)[
            self.stream.page_of
        ]
        is_duplicate_article = (
            is_repeated
            & (word_counts == self._page_maximum(word_counts))
            & (word_counts > COPY_RATIO * unique_word_counts)
        )
        return is_repeated & (
            support > self._page_maximum(support * is_duplicate_article)
        )

    def _in_container(self, unique_word_counts: np.ndarray) -> np.ndarray:
        """Return a mask of the blocks inside their page's main container, excluding nested boilerplate regions."""
        parents = self.rows["parents"].to_pylist()
        kinds = self.rows["kinds"].to_pylist()
        region_offsets = counts_to_offsets([len(page_kinds) for page_kinds in kinds])
        region_indices = (
            region_offsets[self.stream.page_of]
            + self.rows["regions"].flatten().to_numpy()
        )
        block_weights = (
            unique_word_counts
            * np.array([WORD_WEIGHTS[zone] for zone in sorted(WORD_WEIGHTS)])[
                self.zones
            ]
        )
        region_weights = build_list_array(
            region_offsets,
            np.bincount(region_indices, block_weights, region_offsets[-1]),
        ).to_pylist()
        return np.concatenate(list(map(main_regions, parents, kinds, region_weights)))[
            region_indices
        ]

    def _per_page(self, values: np.ndarray) -> np.ndarray:
        return segment_sums(values, self.page_bounds)

    def _page_maximum(self, values: np.ndarray) -> np.ndarray:
        """Return, for each block, the maximum of ``values`` over its page. Values must be non-negative."""
        page_max = np.zeros(len(self.rows), values.dtype)
        np.maximum.at(page_max, self.stream.page_of, values)
        return page_max[self.stream.page_of]
