"""Queries that run each corpus operator with its production settings over a full table in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from scorevane.llm.chat_perspectives import PART_CHARS, render_perspectives
from scorevane.llm.main_text import extract_main_text
from scorevane.llm.near_duplicates import group_near_duplicates
from scorevane.llm.nearest_neighbours import find_nearest_neighbours
from scorevane.llm.piece_codec import encode_pieces
from scorevane.llm.prefix_trie import build_prefix_trie
from scorevane.llm.quality_rules import judge_documents
from scorevane.llm.repeated_passages import remove_repeated_passages
from scorevane.llm.source_mix import MixSettings, plan_mix
from scorevane.llm.token_alignment import align_documents, count_links
from scorevane.llm.token_counts import count_tokens
from scorevane.llm.toxicity import score_toxicity, train_toxicity_model
from scorevane.llm.url_filter import (
    UrlRule,
    classify_urls,
    generate_seed_labels,
    train_url_model,
)
from scorevane.operators.layout import repartition_if_underparallelized
from scorevane.sources.formats import read_table
from scorevane.sources.inputs import input_path
from scorevane.workspace import resolve_output_folder

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)
COUNT_MODEL = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
MIX_SETTINGS = MixSettings(weights=(3, 1, 2), volume=1.5, max_copies=2)
HELD_OUT = "crc32(string(doc_id)) % 3 = 1"
TOXIC_FROM = 0.7


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table: ``documents``, ``pages``, ``embeddings``, ``labels`` or ``conversations``."""
    return spark.read.parquet(input_path(data_dir, table))


def _texts(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    return read_corpus(spark, data_dir).select("doc_id", "text", *more)


def url_verdicts(
    spark: SparkSession, data_dir: str, labelled: str | None = None
) -> DataFrame:
    """Classify each page's URL as allowed or blocked using the rules, falling back to a boosted tree model.

    The model is trained on ``labelled``, a table with ``url`` and ``blocked`` columns. If it is omitted, seed labels
    are generated from the pages and a keyword list.
    """
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    training_df = (
        read_table(spark, labelled) if labelled else generate_seed_labels(pages)
    )
    return classify_urls(
        pages, train_url_model(training_df, URL_RULES), URL_RULES
    ).drop("url")


def chat_perspectives(
    spark: SparkSession, data_dir: str, part_chars: int = PART_CHARS
) -> DataFrame:
    """Render each conversation from every participant's perspective, with the spans to train on.

    Rendered conversations longer than ``part_chars`` characters are split into parts; 0 disables splitting.
    """
    return render_perspectives(
        read_corpus(spark, data_dir, "conversations"), part_chars=part_chars
    )


def token_counts(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document. Without ``cache_dir``, the run uses its own empty cache."""
    cache_path = resolve_output_folder(spark, cache_dir, "token-cache")
    counts = count_tokens(
        repartition_if_underparallelized(_texts(spark, data_dir)),
        COUNT_MODEL,
        cache_path,
    )
    return counts.selectExpr(
        "doc_id",
        "n_bytes",
        "n_tokens",
        f"n_tokens > {TOKEN_LIMIT} AS over_limit",
        "cache_hit",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product, among all embeddings, of each one whose id is divisible by 20."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return find_nearest_neighbours(embeddings, embeddings.filter("vec_id % 20 = 0"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with SentencePiece, and return digests of the token ids and decoded text."""
    encoded = encode_pieces(
        repartition_if_underparallelized(_texts(spark, data_dir)),
        SENTENCEPIECE_MODEL,
        round_trip=True,
    )
    return encoded.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(read_corpus(spark, data_dir, "pages"))
    n_chars_expr = "bigint(length(text)) AS n_chars"
    return texts.selectExpr(
        "page_id", "url", "text", n_chars_expr, "* EXCEPT (page_id, url, text)"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep from each group."""
    return group_near_duplicates(_texts(spark, data_dir)).drop("text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the quality rules, with the underlying metrics."""
    return judge_documents(_texts(spark, data_dir)).drop("text", "clean_text")


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages and return each document's removed spans and a digest of its remaining words."""
    kept_words_expr = (
        r"trim(regexp_replace(coalesce(text, ''), ' \\s+|[\\x09-\\x0D]\\s*', ' '))"
    )
    return remove_repeated_passages(_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        f"sha2({kept_words_expr}, 256) AS kept_sha256",
        "removed_spans",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    plan = plan_mix(_texts(spark, data_dir, "source"), MIX_SETTINGS)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, using a model trained with a third of the labels held out."""
    texts = repartition_if_underparallelized(_texts(spark, data_dir))
    model = train_toxicity_model(
        texts, read_corpus(spark, data_dir, "labels"), held_out=HELD_OUT
    )
    return score_toxicity(texts, model).selectExpr(
        "doc_id",
        f"{HELD_OUT} AS held_out",
        "score",
        f"int(score >= {TOXIC_FROM}D) AS predicted",
    )


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level BPE and SentencePiece tokens, and score how common its alignment links are."""
    texts = repartition_if_underparallelized(_texts(spark, data_dir))
    aligned = align_documents(
        texts, count_links(texts, COUNT_MODEL, SENTENCEPIECE_MODEL)
    )
    return aligned.selectExpr(
        "* EXCEPT (groups)", "IF(groups = '', '', sha2(groups, 256)) AS groups_sha256"
    )


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix with its member and branch counts and the words a cache would save."""
    return build_prefix_trie(
        read_corpus(spark, data_dir, "conversations")
    ).nodes_with_digests()
