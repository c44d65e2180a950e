"""URL filtering with explicit rules, falling back to gradient-boosted trees on lexical features.

Feature extraction, training and scoring all use Spark SQL; no Python runs on the executors.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorevane.functions.sql import literal, quote
from scorevane.llm.boosted_trees import (
    BoostingSettings,
    fit_boosted_trees,
    log_odds_to_probability,
)
from scorevane.llm.urls import extract_host, extract_path, extract_query
from scorevane.operators.layout import broadcast_if_small
from scorevane.workspace import checkpoint, store_with_metrics

log = logging.getLogger(__name__)

# Keywords that flag a host as gambling, adult, pharmacy spam or advertising.
BLOCKLIST_WORDS = (
    "ads",
    "adserver",
    "adult",
    "bet",
    "bets",
    "betting",
    "casino",
    "escort",
    "lottery",
    "pills",
    "poker",
    "porn",
    "slots",
    "spam",
    "viagra",
    "warez",
    "xxx",
)

# Pseudo-count that smooths each suffix's block rate towards the global rate.
SUFFIX_PRIOR = 20
SUFFIX_EXPRS = {
    "host_suffix": "substring_index(substring_index(host, '.', -1), ':', 1)",
    "path_suffix": "lower(regexp_extract(path, '[.]([^./]{1,8})$'))",
}


def _count(text: str, characters: str) -> str:
    return f"(length({text}) - length(translate({text}, {literal(characters)}, '')))"


def _digit_ratio(text: str) -> str:
    return f"{_count(text, '0123456789')} / greatest(length({text}), 1)"


def _entropy(text: str) -> str:
    distinct_chars = f"array_remove(array_distinct(split({text}, '')), '')"
    frequencies = f"transform({distinct_chars}, c -> 1 - length(replace({text}, c)) / length({text}))"
    return f"aggregate({frequencies}, 0D, (bits, share) -> bits - share * log2(share))"


LEXICAL_FEATURES = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "path_length": "length(path)",
    "query_length": "length(query)",
    "host_depth": _count("host", "."),
    "path_depth": "regexp_count(path, '[^/]+')",
    "host_hyphens": _count("host", "-"),
    "digit_ratio": _digit_ratio("url"),
    "host_digit_ratio": _digit_ratio("host"),
    "entropy": _entropy("url"),
    "host_entropy": _entropy("host"),
    "parameters": "regexp_count(query, '[^&;]+')",
    "tracking_parameters": "regexp_count(query, '(?i)(^|[&;])(utm_[a-z]+|ref|aff|gclid|fbclid)=')",
    "host_suffix_length": "length(host_suffix)",
}
FEATURES = [
    *LEXICAL_FEATURES,
    *(
        f"{suffix}_{stat}"
        for suffix in SUFFIX_EXPRS
        for stat in ("share", "block_rate")
    ),
]


@dataclass(frozen=True)
class UrlRule:
    """An "allow" or "block" ``verdict`` for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


@dataclass(frozen=True)
class UrlModel:
    """Fitted trees, their suffix statistics, and their holdout accuracy (None if the holdout set is empty)."""

    log_odds: str
    suffixes: dict[str, DataFrame]
    block_rate: float
    accuracy: float | None = None


def generate_seed_labels(
    pages: DataFrame, keywords: Sequence[str] = BLOCKLIST_WORDS
) -> DataFrame:
    """Return ``url`` and a heuristic ``blocked`` label for unlabelled data: true if a host token is in ``keywords``."""
    blocked_expr = f"arrays_overlap(split({extract_host('url')}, '[^a-z]+'), {literal(keywords)}) AS blocked"
    return pages.filter("url IS NOT NULL").selectExpr("url", blocked_expr)


def train_url_model(
    labelled_df: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_examples: int = 50_000,
    boosting: BoostingSettings = BoostingSettings(),
) -> UrlModel:
    """Fit the model on rows of ``url`` and a boolean ``blocked``. Rows with a null in either column are dropped.

    URLs matching one of the ``rules`` are also dropped, since the model never decides their verdict. A hash-based 10%
    of the remainder is held out. Suffix statistics use the whole training split, and the trees use a hash-based sample
    of at most ``max_examples`` rows from it. Rows are deduplicated. Empty input gives a model that allows every URL.
    """
    df = (
        labelled_df.selectExpr("url", "boolean(blocked) AS blocked").dropna().distinct()
    )
    unmatched_df = (
        _with_matching_rule(_with_url_parts(df, "blocked"), rules)
        .filter("rule IS NULL")
        .drop("rule")
    )
    df, metrics = store_with_metrics(
        unmatched_df.withColumn("held_out", F.expr("pmod(hash(url), 10) = 0")),
        "avg(IF(held_out, NULL, int(blocked))) AS rate",
        "count_if(NOT held_out) AS urls",
    )
    train_df = df.filter("NOT held_out")
    block_rate = metrics["rate"] or 0.0
    stat_exprs = {
        "share": f"count(*) / {max(metrics['urls'], 1)}",
        "block_rate": f"(count_if(blocked) + {literal(SUFFIX_PRIOR * block_rate)}) / (count(*) + {SUFFIX_PRIOR})",
    }
    suffix_stats = {
        suffix: broadcast_if_small(
            train_df.groupBy(suffix).agg(
                *(
                    F.expr(sql).alias(f"{suffix}_{name}")
                    for name, sql in stat_exprs.items()
                )
            )
        )
        for suffix in SUFFIX_EXPRS
    }
    sample_df = checkpoint(
        train_df.orderBy(F.xxhash64("url"), "blocked").limit(max_examples)
    )
    log_odds = fit_boosted_trees(
        _with_features(sample_df, suffix_stats, block_rate),
        FEATURES,
        "blocked",
        boosting,
    )
    holdout_df = _with_features(df.filter("held_out"), suffix_stats, block_rate)
    (accuracy,) = holdout_df.agg(
        F.expr(f"avg(int(({log_odds} > 0) = blocked))")
    ).first()
    log.info(
        "URL model: %d labelled URLs, held-out accuracy %s.", metrics["urls"], accuracy
    )
    return UrlModel(log_odds, suffix_stats, block_rate, accuracy)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the model's ``block_score`` to rows with a ``url``.

    The longest matching rule takes precedence, with ties going to the first. If none matches, ``rule`` is null and
    the URL is blocked if its score exceeds ``threshold``. A null URL or one without ``://`` has an empty host and
    path, and is scored as usual. Each row is classified independently on its full URL, so duplicates get the same
    result and empty input gives empty output. Other columns pass through unless an output column has the same name.
    """
    features_df = _with_features(
        _with_matching_rule(_with_url_parts(pages, "struct(*) AS input"), rules),
        model.suffixes,
        model.block_rate,
    )
    passthrough_cols = pages.drop(
        "host", "path", "rule", "verdict", "block_score"
    ).columns
    return features_df.withColumn(
        "block_score", F.expr(log_odds_to_probability(model.log_odds))
    ).selectExpr(
        *(f"input.{quote(name)}" for name in passthrough_cols),
        "host",
        "path",
        "rule.name AS rule",
        f"coalesce(rule.verdict, IF(block_score > {literal(threshold)}, 'block', 'allow')) AS verdict",
        "block_score",
    )


def _with_url_parts(df: DataFrame, *passthrough_exprs: str) -> DataFrame:
    part_exprs = {
        "host": extract_host("url"),
        "path": extract_path("url"),
        "query": extract_query("url"),
    }
    df = df.selectExpr("coalesce(url, '') AS url", *passthrough_exprs)
    return _with_columns(_with_columns(df, part_exprs), SUFFIX_EXPRS)


def _with_columns(df: DataFrame, expressions: dict[str, str]) -> DataFrame:
    return df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def _with_matching_rule(parsed_df: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    when_clauses = [
        f"WHEN endswith('.' || host, {literal('.' + rule.host.lower())}) AND startswith(path, {literal(rule.path)}) "
        f"THEN named_struct('name', {literal(rule.host + rule.path)}, 'verdict', {literal(rule.verdict)})"
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    null_rule = "CAST(NULL AS STRUCT<name: STRING, verdict: STRING>)"
    return parsed_df.withColumn(
        "rule",
        F.expr(f"CASE {' '.join(when_clauses)} END" if when_clauses else null_rule),
    )


def _with_features(
    parsed_df: DataFrame, suffix_stats: dict[str, DataFrame], block_rate: float
) -> DataFrame:
    df = _with_columns(parsed_df, LEXICAL_FEATURES)
    for suffix, stats_df in suffix_stats.items():
        defaults = {f"{suffix}_share": 0.0, f"{suffix}_block_rate": block_rate}
        df = df.join(stats_df, suffix, "left").fillna(defaults)
    return df
