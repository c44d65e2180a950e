"""Pipeline that cleans, deduplicates, mixes and tokenizes raw documents into token ids for training.

Every stage takes ``(spark, docs, sf_dir)``. All but the last preserve the input columns, including extra ones,
and update ``n_chars`` where the text changed. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorevane.functions.sql import quote
from scorevane.llm.near_duplicates import without_near_duplicates
from scorevane.llm.piece_codec import encode_pieces
from scorevane.llm.quality_rules import judge_documents
from scorevane.llm.queries import MIX_SETTINGS, SENTENCEPIECE_MODEL, read_corpus
from scorevane.llm.repeated_passages import remove_repeated_passages
from scorevane.llm.source_mix import mix_sources
from scorevane.session import get_session
from scorevane.sources import files
from scorevane.sources.growing_tables import SnapshotTable
from scorevane.sources.inputs import input_path
from scorevane.workspace import resolve_output_folder


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Select the id and text, and pack the other columns into a struct so operator output can't overwrite them."""
    return docs.select(
        "doc_id",
        "text",
        F.struct(*map(quote, docs.drop("text").columns)).alias("others"),
    )


def _unpack_extra_columns(
    rows: DataFrame, docs: DataFrame, text: str = "text"
) -> DataFrame:
    """Restore the columns of ``docs``, taking the document text from the column named by ``text``."""
    overrides = {"text": F.col(text), "n_chars": F.length(text).cast("bigint")}
    return rows.select(
        *(
            overrides.get(name, F.col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out lines and documents that fail the quality rules, including null and empty texts."""
    return _unpack_extra_columns(
        judge_documents(_pack_extra_columns(docs)).filter("kept"), docs, "clean_text"
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate cluster. A row with no id or no words is its own cluster."""
    return without_near_duplicates(docs).select(*map(quote, docs.columns))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicated 35-word passage, and drop documents that have no words left as a result.

    Null and empty texts pass through unchanged.
    """
    return _unpack_extra_columns(
        remove_repeated_passages(_pack_extra_columns(docs)).filter(
            "n_removed = 0 OR n_removed < n_words"
        ),
        docs,
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice, keeping its id, so that sources reach their target weights.

    A null source counts as its own source. Texts that are null or have no words are never sampled.
    """
    return mix_sources(docs, MIX_SETTINGS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text with packed SentencePiece ``ids`` and ``n_tokens``, overwriting columns with those names.

    A null or empty text encodes to just the BOS and EOS ids.
    """
    return encode_pieces(docs, SENTENCEPIECE_MODEL).drop("text")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_to_weights),
    ("piece_encoding", encode),
]


def _register_checkpoint_source(spark: SparkSession, folder: str, source: str) -> None:
    """Record or verify the input fingerprint, so a run never resumes from checkpoints of a different input."""
    marker_path = f"{folder}/_INPUT"
    fingerprint = files.fingerprint(spark, source)
    stored_fingerprint = (
        files.read_text(spark, marker_path) if files.exists(spark, marker_path) else ""
    )
    if not stored_fingerprint:
        files.write_text(spark, marker_path, fingerprint)
    elif stored_fingerprint != fingerprint:
        raise ValueError(
            f"{folder} holds the stages of other documents than {source}. Choose a new folder."
        )


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table, checkpointing each stage as Parquet under ``out_dir``.

    A rerun with the same documents and ``out_dir`` resumes after the last completed stage. Each stage attempt
    writes to its own folder, so nothing is overwritten.
    """
    folder = resolve_output_folder(spark, out_dir, "corpus")
    docs = read_corpus(spark, sf_dir)
    _register_checkpoint_source(spark, folder, input_path(sf_dir, "documents"))
    for name, stage in STAGES:
        table = SnapshotTable(spark, f"{folder}/{name}")
        if not table.last_number():
            table.write(stage(spark, docs, sf_dir))
        docs = table.read()
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder of documents.parquet")
    parser.add_argument("out_dir", help="the folder for each stage's table")
    options = parser.parse_args()
    run(get_session(), options.data_dir, options.out_dir).selectExpr(
        "count(*) AS rows", "sum(n_tokens)"
    ).show()
