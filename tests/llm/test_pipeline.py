import os
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
from pyspark.errors import PySparkException

import corpus_pipeline
from scorevane.llm.piece_codec import TOKEN_ID_DTYPE
from scorevane.llm.queries import SENTENCEPIECE_MODEL
from scorevane.operators.layout import create_small_df
from tests.llm.corpus import generate_words
from tests.tables import collect_sorted_tuples

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, kept STRING, `n.words` INT"


def make_sentence(*parts: list[str]) -> str:
    return " ".join(word for part in parts for word in part) + " end."


def run_pipeline_on_texts(spark, data_dir, texts: list[tuple]) -> list:
    """Run the pipeline on ``(doc_id, text)`` pairs and return the rows written by each stage."""
    rows = [(doc_id, text, None, None, -1, "extra", 7) for doc_id, text in texts]
    create_small_df(spark, rows, SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    result_df = corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    tables = [
        pq.read_table(f"{data_dir}/out/{name}") for name, _ in corpus_pipeline.STAGES
    ]
    assert result_df.count() == len(tables[-1])
    assert all(
        table.column_names == create_small_df(spark, [], SCHEMA).columns
        for table in tables[:-1]
    )
    return [table.to_pylist() for table in tables]


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    passage = generate_words(9, 60)
    clean_text = make_sentence(generate_words(1, 100))
    long_text = make_sentence(generate_words(6, 100_000))
    texts = [
        (1, f"Home | News | Shop\n{clean_text}"),
        (2, make_sentence(generate_words(1, 100), ["more"])),
        (3, "too short."),
        (4, None),
    ]
    texts += [
        (5, make_sentence(generate_words(2, 50), passage, ["a"])),
        (6, make_sentence(generate_words(3, 50), passage, ["b"])),
    ]
    texts += [
        (7, long_text),
        (7, long_text),
        (None, make_sentence(generate_words(4, 20))),
        (8, ""),
    ]
    cleaned, deduplicated, trimmed, mixed, encoded = run_pipeline_on_texts(
        spark, tmp_path, texts
    )

    assert Counter(row["doc_id"] for row in cleaned) == Counter(
        [1, 2, 5, 6, 7, 7, None]
    )
    assert Counter(row["doc_id"] for row in deduplicated) == Counter([1, 5, 6, 7, None])
    expected_texts = {
        1: clean_text,
        5: make_sentence(generate_words(2, 50), ["a"]),
        6: make_sentence(generate_words(3, 50), ["b"]),
        7: long_text,
    }
    expected_texts[None] = make_sentence(generate_words(4, 20))
    assert {row["doc_id"]: row["text"] for row in trimmed} == expected_texts
    copy_counts = Counter(row["doc_id"] for row in mixed)
    assert copy_counts.keys() == expected_texts.keys() and set(
        copy_counts.values()
    ) == {1, 2}

    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{SENTENCEPIECE_MODEL}"
    )
    assert Counter(row["doc_id"] for row in encoded) == copy_counts
    for row in encoded:
        text = expected_texts[row["doc_id"]]
        assert np.frombuffer(
            row["ids"], TOKEN_ID_DTYPE
        ).tolist() == reference_tokenizer.encode(text, add_bos=True, add_eos=True)
        assert (row["n_chars"], row["kept"], row["n.words"]) == (len(text), "extra", 7)


def test_handles_empty_input(spark, tmp_path):
    assert run_pipeline_on_texts(spark, tmp_path, []) == [[]] * 5


def test_downstream_stages_handle_null_and_empty_texts_and_column_name_collisions(
    spark,
):
    text = make_sentence(generate_words(1, 20))
    rows = [
        (doc_id, doc_text, None, None, None, "extra", 7)
        for doc_id, doc_text in enumerate([None, "", " ", text])
    ]
    docs_df = create_small_df(spark, rows, SCHEMA).selectExpr(
        "*", "'old' AS ids", "'old' AS n_tokens"
    )
    for stage in (
        corpus_pipeline.drop_near_duplicates,
        corpus_pipeline.cut_repeated_passages,
    ):
        assert collect_sorted_tuples(
            stage(spark, docs_df, ""), "doc_id", "text", "ids"
        ) == [(*row[:2], "old") for row in rows]
    assert set(
        collect_sorted_tuples(
            corpus_pipeline.mix_to_weights(spark, docs_df, ""), "doc_id", "text"
        )
    ) == {(3, text)}
    encoded_df = corpus_pipeline.encode(spark, docs_df, "")
    assert sorted(encoded_df.columns) == sorted(docs_df.drop("text").columns)
    assert (
        collect_sorted_tuples(
            encoded_df.filter("doc_id < 2"), "n_tokens", "length(ids)"
        )
        == [(2, 2 * TOKEN_ID_DTYPE.itemsize)] * 2
    )


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    def append_documents(count: int) -> None:
        rows = [
            (
                doc_id,
                make_sentence(generate_words(doc_id, 30)),
                None,
                None,
                -1,
                "extra",
                7,
            )
            for doc_id in range(count)
        ]
        create_small_df(spark, rows, SCHEMA).write.parquet(
            f"{tmp_path}/documents.parquet", "append"
        )

    def run_stages(first_stage, second_stage):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [("first", first_stage), ("second", second_stage)],
        )
        return corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")

    def failing_stage(spark, docs_df, folder):
        return docs_df.selectExpr(
            "IF(doc_id = 2, raise_error('stopped'), doc_id) AS doc_id"
        )

    append_documents(3)
    with pytest.raises(PySparkException, match="stopped"):
        run_stages(corpus_pipeline.apply_quality_rules, failing_stage)
    assert collect_sorted_tuples(
        run_stages(failing_stage, corpus_pipeline.encode), "doc_id", "n_tokens > 30"
    ) == [(n, True) for n in range(3)]
    assert run_stages(failing_stage, failing_stage).count() == 3
    append_documents(1)
    with pytest.raises(ValueError, match="other documents"):
        run_stages(failing_stage, failing_stage)
