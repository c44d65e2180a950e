"""Toxicity scoring with weak supervision.

Voters (lexicon and regex labelling functions) vote on every document; more lexicons are learned from any labelled
documents. A generative label model estimates voter accuracies and dependencies from the votes over the whole corpus.
A logistic regression on words and stems is then trained on its posterior labels and is the only model used to score.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorevane.functions.sql import exprs
from scorevane.llm.arrays import build_list_array
from scorevane.llm.batches import (
    BatchColumns,
    map_batches,
    map_text_batches,
    share,
    text_portions,
    with_text_columns,
)
from scorevane.llm.label_model import LabelModel, fit_label_model
from scorevane.llm.terms import STEM_LENGTHS, Terms, get_stem_length
from scorevane.llm.voters import DEFAULT_VOTERS, VoterEnsemble, Voter
from scorevane.operators.layout import broadcast_if_small
from scorevane.workspace import store_with_metrics, stored

log = logging.getLogger(__name__)

# The driver collects a count per distinct ballot (vote bitmask), so capping the voters bounds the result size.
MAX_VOTERS = 22
TERM_FORMS = (0, *STEM_LENGTHS)
NUM_LEARNED_VOTERS = len(TERM_FORMS) + 1
# Chunk size for map-side pre-aggregation of term counts.
TERM_COUNT_CHUNK_BYTES = 8 << 20
# Smoothing pseudo-count of clean texts added when ranking a term, so rare terms need near-perfect precision.
DOUBT = 1
TERMS_PER_TASK = 2_000_000
# This feature name cannot collide with a real term.
POOLED_LEXICON_FEATURE = "listed words"


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters.

    A term is reliable if the toxic count and toxic fraction of the labelled texts containing it reach ``min_support``
    and ``min_precision``. The classifier is fitted on a sample of about ``max_examples`` documents; the lexicons use
    all labels and the label model uses all documents. ``max_terms`` caps the vocabulary size. ``penalty`` is the L2
    regularisation strength: the coefficient of half the squared weights, relative to the summed log-likelihood.
    """

    voters: Sequence[Voter] = DEFAULT_VOTERS
    min_precision: float = 0.75
    min_support: int = 4
    max_examples: int = 100_000
    max_terms: int = 50_000
    penalty: float = 0.2
    iterations: int = 40

    def __post_init__(self):
        if len(self.voters) + NUM_LEARNED_VOTERS > MAX_VOTERS:
            raise ValueError(
                f"Beside the learned word lists there is room for {MAX_VOTERS - NUM_LEARNED_VOTERS} voters."
            )


@dataclass(frozen=True)
class ToxicityModel:
    """Term ``weights`` and ``intercept`` in log-odds, plus the voters and label model used to train them."""

    weights: dict[str, float]
    intercept: float
    voters: Sequence[Voter]
    label_model: LabelModel


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame | None = None,
    settings: ToxicitySettings = ToxicitySettings(),
    held_out: str = "false",
) -> ToxicityModel:
    """Train a model on ``documents`` (``doc_id``, ``text``) and optional ``labels`` (``doc_id``, ``toxic``).

    ``held_out`` is a SQL predicate on ``doc_id``. Matching documents are excluded from the training examples and
    their labels are never used; only their votes are counted.

    Null text is treated as empty, and texts are never truncated. Null labels, labels with a null id and conflicting
    labels for the same id are ignored. Documents are not deduplicated. With no documents or no informative terms,
    the model gives every text the same score. Other columns are ignored.
    """
    df, voters = documents.selectExpr("doc_id", "text", "double(NULL) AS target"), list(
        settings.voters
    )
    if labels is not None:
        df = df.drop("target").join(
            broadcast_if_small(_get_unanimous_labels(labels, held_out)),
            "doc_id",
            "left",
        )
        voters += learn_voters(df.filter("target IS NOT NULL"), settings)
    ensemble_broadcast = share(documents.sparkSession, VoterEnsemble(voters))

    def apply_voters(batch: pa.RecordBatch) -> BatchColumns:
        return ensemble_broadcast.value.ballots(batch["text"]), batch["target"]

    votes_df = map_text_batches(
        df.select("text", "target"), apply_voters, "ballot BIGINT, target DOUBLE"
    )
    ballot_counts = (
        votes_df.groupBy(*votes_df.columns)
        .count()
        .toArrow()
        .sort_by([(name, "ascending") for name in votes_df.columns])
    )
    ballots, targets, counts = (column.to_numpy() for column in ballot_counts.columns)
    label_model = fit_label_model(
        ballots, counts, targets, [voter.toxic for voter in voters]
    )
    for voter, coverage, accuracy in zip(
        voters, label_model.coverage, label_model.accuracy
    ):
        log.info(
            "Voter '%s' votes on %.4f of the texts with an accuracy of %.3f.",
            voter.name,
            coverage,
            accuracy,
        )

    def fill_soft_labels(batch: pa.RecordBatch) -> BatchColumns:
        posterior = label_model.posterior(
            ensemble_broadcast.value.ballots(batch["text"])
        )
        return batch["text"], batch["target"].fill_null(pa.array(posterior))

    sample_filter = f"pmod(xxhash64(doc_id, text), {max(counts.sum(), 1)}) < {settings.max_examples}"
    sample = df.filter(f"({held_out}) IS NOT TRUE AND {sample_filter}").select(
        "text", "target"
    )
    examples = map_text_batches(sample, fill_soft_labels, "text STRING, target DOUBLE")
    lexicon = {
        term
        for voter in voters
        if voter.toxic
        for term in voter.terms
        if not get_stem_length(term)
    }
    return ToxicityModel(
        *_fit_classifier(examples, label_model.prior, lexicon, settings),
        voters,
        label_model,
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``score`` column with the probability that each row's ``text`` is toxic.

    Features are binary term presence, so one insult in a very long text isn't diluted. Null and empty texts score
    the same as a text with no known terms. Returns one row per input row (none for empty input) without a shuffle.
    """
    terms = pa.array(list(model.weights), pa.string())
    weights = np.array(list(model.weights.values()))
    model_broadcast = documents.sparkSession.sparkContext.broadcast((terms, weights))
    intercept = model.intercept

    def score_batch(batch: pa.RecordBatch) -> BatchColumns:
        vocabulary, term_weights = model_broadcast.value
        text_idx, term_idx = Terms(batch["text"]).find(vocabulary)
        return [
            np.exp(
                -np.logaddexp(
                    0,
                    -intercept
                    - np.bincount(text_idx, term_weights[term_idx], len(batch)),
                )
            )
        ]

    return with_text_columns(documents, score_batch, "score DOUBLE")


def _get_unanimous_labels(labels: DataFrame, held_out: str) -> DataFrame:
    train_labels = labels.filter(f"doc_id IS NOT NULL AND ({held_out}) IS NOT TRUE")
    return (
        train_labels.groupBy("doc_id")
        .agg(F.expr("avg(int(toxic)) AS target"))
        .filter("target IN (0, 1)")
    )


def _count_terms(examples: DataFrame) -> DataFrame:
    """Return each ``term`` with its document frequency (``texts``) and those texts' summed ``target`` (``toxic``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        for batch in text_portions(batches, "text", TERM_COUNT_CHUNK_BYTES):
            yield from Terms(batch["text"]).tallies(batch["target"].to_numpy())

    partial_counts = map_batches(
        examples.select("text", "target"),
        count_partition,
        "term STRING, texts BIGINT, toxic DOUBLE",
    )
    return partial_counts.groupBy("term").agg(
        *exprs("sum(texts) AS texts", "sum(toxic) AS toxic")
    )


def _select_top_terms(
    term_counts: DataFrame, score_expr: str, limit: int
) -> list[pa.Array]:
    """Collect the top ``limit`` rows by ``score_expr``, in descending order, as one Arrow array per column."""
    top_terms = (
        stored(term_counts)
        .sort(F.expr(f"-round({score_expr}, 9)"), "term")
        .limit(limit)
    )
    return [column.combine_chunks() for column in top_terms.toArrow().columns]


def learn_voters(
    labelled_df: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> list[Voter]:
    """Learn lexicon voters for whole words and each stem length from rows of ``text`` and ``target`` (0 or 1).

    Each toxic text is attributed to its most reliable term. A term is kept only if it stays reliable after excluding
    the texts attributed to its top confounder, the other term that accounts for most of its toxic texts. This keeps
    the harmless words of a heavily duplicated toxic text out of the lexicons.
    """
    precision_expr = f"toxic / (texts + {DOUBT})"
    is_reliable = f"toxic >= {settings.min_support} AND {precision_expr} >= {settings.min_precision}"
    candidates, text_counts, toxic_counts = _select_top_terms(
        _count_terms(labelled_df).filter(is_reliable),
        precision_expr,
        settings.max_terms,
    )
    candidates_broadcast = labelled_df.sparkSession.sparkContext.broadcast(candidates)

    def pair_with_best_term(batch: pa.RecordBatch) -> BatchColumns:
        text_idx, term_idx = Terms(batch["text"]).find(candidates_broadcast.value)
        return term_idx, term_idx[np.searchsorted(text_idx, text_idx)]

    attributions = map_text_batches(
        labelled_df.filter("target = 1").select("text"),
        pair_with_best_term,
        "term BIGINT, best BIGINT",
    )
    max_overlaps = (
        attributions.filter("term != best")
        .groupBy("term", "best")
        .count()
        .groupBy("term")
        .max("count")
        .toArrow()
    )
    confounded_counts = np.bincount(
        *(column.to_numpy() for column in max_overlaps.columns), len(candidates)
    )
    keep_mask = (
        toxic_counts.to_numpy() - confounded_counts
        >= settings.min_precision * (text_counts.to_numpy() - confounded_counts + DOUBT)
    )
    lexicon = sorted(candidates.filter(keep_mask).to_pylist())
    terms_by_form = {
        form: [term for term in lexicon if get_stem_length(term) == form]
        for form in TERM_FORMS
    }
    voters = [
        Voter(f"learned stems of {n}" if n else "learned words", terms)
        for n, terms in terms_by_form.items()
    ]
    return [
        voter
        for voter in (
            *voters,
            Voter("several learned words", terms_by_form[0], at_least=2),
        )
        if voter.terms
    ]


def _fit_classifier(
    examples: DataFrame, prior: float, lexicon: set[str], settings: ToxicitySettings
) -> tuple[dict[str, float], float]:
    """Fit a logistic regression on soft labels by emitting each example once per class, weighted by its probability.

    Words in ``lexicon`` share a pooled weight on top of their own, so rare words benefit from the others' examples.
    """
    # Standard deviations by which a term's toxic count exceeds the count expected under the prior.
    z_score_expr = f"(toxic - {prior}D * texts) / sqrt({prior * (1 - prior)}D * texts)"
    is_informative = f"round(toxic) >= {settings.min_support} AND toxic / (texts + {DOUBT}) > {(1 + prior) / 2}D"
    vocabulary, _, _ = _select_top_terms(
        _count_terms(examples).filter(is_informative), z_score_expr, settings.max_terms
    )
    if not (terms := vocabulary.to_pylist()):
        return {}, math.log(prior / (1 - prior))
    features = pa.array(
        [
            [term, POOLED_LEXICON_FEATURE] if term in lexicon else [term]
            for term in terms
        ]
    )
    features_broadcast = examples.sparkSession.sparkContext.broadcast(
        (vocabulary, features)
    )

    def extract_features(batch: pa.RecordBatch) -> BatchColumns:
        known_terms, term_features = features_broadcast.value
        text_idx, term_idx = Terms(batch["text"]).find(known_terms)
        return (
            build_list_array(
                np.searchsorted(text_idx, np.arange(len(batch) + 1)),
                term_features.take(term_idx),
            ),
            batch["target"],
        )

    features_df = map_text_batches(
        examples, extract_features, "terms ARRAY<ARRAY<STRING>>, target DOUBLE"
    )
    grouped = features_df.groupBy(F.flatten("terms").alias("terms"))
    grouped = grouped.agg(*exprs("round(sum(target), 6) AS toxic", "count(*) AS texts"))
    grouped, metrics = store_with_metrics(
        grouped, "sum(texts) AS examples", "sum(size(terms) + 1) AS terms"
    )
    weighted_df = grouped.selectExpr(
        "terms", "stack(2, 1D, toxic, 0D, texts - toxic) AS (label, weight)"
    )
    num_partitions = math.ceil(metrics["terms"] / TERMS_PER_TASK)
    weighted_df = weighted_df.repartition(num_partitions).sortWithinPartitions(
        "terms", "label"
    )
    lr_model = LogisticRegression(
        weightCol="weight",
        regParam=settings.penalty / metrics["examples"],
        standardization=False,
        maxIter=settings.iterations,
    ).fit(
        CountVectorizerModel.from_vocabulary(
            [POOLED_LEXICON_FEATURE, *terms], "terms", "features"
        ).transform(weighted_df)
    )
    pooled_weight, *term_weights = lr_model.coefficients.toArray().tolist()
    return {
        term: weight + pooled_weight * (term in lexicon)
        for term, weight in zip(terms, term_weights)
    }, lr_model.intercept
