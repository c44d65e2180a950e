"""Plain Python reference that detects a host's template by counting every token n-gram of every page."""

import math
from collections import Counter

from scorevane.llm.main_text import COPY_RATIO, TemplateSettings
from tests.llm.corpus import build_ngrams


def remove_boilerplate(
    pages: list[list[str]], settings: TemplateSettings
) -> list[list[str]]:
    """Remove template blocks from one host's pages, each given as a list of unmarked blocks with the same tag."""
    width = settings.min_tokens
    distinct_pages = set(map(tuple, pages))

    def get_page_ngrams(page) -> list[tuple]:
        return build_ngrams(
            [token for block in page for token in (None, *block.split())], width
        )

    ngram_counts = Counter(
        ngram for page in distinct_pages for ngram in set(get_page_ngrams(page))
    )
    block_counts = Counter(
        block
        for page in distinct_pages
        for block in set(page)
        if len(block.split()) + 1 >= width
    )
    min_support = max(
        math.ceil(settings.min_share * len(distinct_pages)), settings.min_pages
    )

    def filter_blocks(page: list[str]) -> list[str]:
        counts = [
            ngram_counts[ngram] * (ngram_counts[ngram] >= min_support)
            for ngram in get_page_ngrams(page)
        ]
        sizes, supports, start = [len(block.split()) for block in page], [], 1
        for block, size in zip(page, sizes):
            token_supports = [
                max(counts[max(pos - width + 1, 0) : pos + 1], default=0)
                for pos in range(start, start + size)
            ]
            coverage_support = sorted(token_supports, reverse=True)[
                math.ceil(settings.min_cover * size) - 1
            ]
            supports.append(
                max(
                    coverage_support,
                    block_counts[block] * (block_counts[block] >= settings.sure_pages),
                )
            )
            start += size + 1
        unique_size = sum(size for size, support in zip(sizes, supports) if not support)
        copy_supports = [
            support
            for size, support in zip(sizes, supports)
            if size == max(sizes) > COPY_RATIO * unique_size
        ]
        return [
            block
            for block, support in zip(page, supports)
            if support <= max(copy_supports, default=0)
        ]

    return list(map(filter_blocks, pages))
