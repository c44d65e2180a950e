"""Build the input text for a sentiment classifier and compute scores from its predictions."""

from collections.abc import Collection

from scorevane.functions.sql import is_present
from scorevane.functions.text import matches, strip

TONES = ("negative", "neutral", "positive")
TONE_SCORES_SCHEMA = "ARRAY<STRUCT<label: STRING, score: DOUBLE>>"

# Candidate columns for the article body, in priority order.
BODY_COLUMNS = ("text", "snippet", "desc", "descr", "description")


def model_text(columns: Collection[str]) -> str:
    """Concatenate the title and the first non-empty body in ``columns`` with '. '. The result is never null."""
    title, *bodies = (
        f"nullif({strip(f'`{name}`')}, '')" if name in columns else "NULL"
        for name in ("title", *BODY_COLUMNS)
    )
    return f"concat_ws('. ', string({title}), string(coalesce({', '.join(bodies)})))"


def positivity(scores: str) -> str:
    """Compute p(positive) - p(negative), rounded to 4 decimals, from an array of label and score structs.

    Labels are case-insensitive. Duplicate labels use the last entry, and missing labels score 0.
    """

    def get_label_score(label: str) -> str:
        entries = f"filter({scores}, s -> {matches('s.label', '(?i)' + label)} AND {is_present('s.score')})"
        return f"coalesce(try_element_at({entries}, -1).score, 0)"

    return f"bround({get_label_score('positive')} - {get_label_score('negative')}, 4)"


def fixed_point_positivity(scores: str) -> str:
    """Return the positivity as an integer scaled by 10,000, so sums and retractions are exact in any order."""
    return f"bigint(rint({positivity(scores)} * 10000))"
