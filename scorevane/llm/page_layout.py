"""Select a page's main content container from the distribution of its unique words.

Markup is only a signal and never rules a region out: some sites wrap whole pages in a form, or in an element named
after the sidebar.
"""

from collections.abc import Sequence

from scorevane.llm.html_blocks import ARTICLE, DOUBTFUL, FURNITURE, MAIN, PLAIN

# Weight of a unique word, by the kind of zone it appears in.
WORD_WEIGHTS = {PLAIN: 1, MAIN: 3, ARTICLE: 4, DOUBTFUL: 1, FURNITURE: 1}
# Odds that a region of each kind contains the main text despite its markup.
CONTENT_ODDS = {DOUBTFUL: 0.2, FURNITURE: 0.01}
# Minimum share of the non-boilerplate weight that a main or article region needs to be the container.
DOMINANT_SHARE = 2 / 3


def main_regions(
    parents: Sequence[int], kinds: Sequence[int], weights: Sequence[float]
) -> list[bool]:
    """Return whether the blocks directly in each region are main text, given the ``weights`` of their unique words.

    A boilerplate region that still scores highest after discounting by ``CONTENT_ODDS`` is treated as a wrapper. The
    container is the article region with a dominant share of the weight, or otherwise the main region with one. If
    there is neither, as with several sibling posts, the container is the whole page.
    """
    regions, odds = range(1, len(kinds)), [1.0]
    for region in regions:
        odds.append(odds[parents[region]] * CONTENT_ODDS.get(kinds[region], 1))
    is_content = [kind not in CONTENT_ODDS for kind in kinds]
    scores = [
        total * region_odds
        for total, region_odds in zip(
            _sum_subtree_weights(parents, is_content, weights), odds
        )
    ]
    # Add one word to the root's score so that a little boilerplate isn't selected on an otherwise empty page.
    wrapper = scores.index(max(scores)) if max(scores) > scores[0] + 1 else 0
    while wrapper:
        is_content[wrapper], wrapper = True, parents[wrapper]

    totals = _sum_subtree_weights(parents, is_content, weights)
    innermost = 0
    container = 0
    for region in regions:
        if (
            parents[region] == innermost
            and is_content[region]
            and totals[region] >= DOMINANT_SHARE * totals[0] > 0
        ):
            innermost = region
            if kinds[container] < kinds[region] <= ARTICLE:
                container = region

    in_container = [container == 0]
    for region in regions:
        in_container.append(
            region == container
            or (is_content[region] and in_container[parents[region]])
        )
    return in_container


def _sum_subtree_weights(
    parents: Sequence[int], is_content: Sequence[bool], weights: Sequence[float]
) -> list[float]:
    """Return each region's weight plus that of its descendants, skipping non-content subtrees."""
    totals = list(weights)
    for region in range(len(totals) - 1, 0, -1):
        if is_content[region]:
            totals[parents[region]] += totals[region]
    return totals
