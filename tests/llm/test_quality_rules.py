import re

from scorevane.llm.plain_sql import QUALITY_COUNTS_SQL
from scorevane.llm.quality_rules import judge_documents
from scorevane.llm.queries import quality_verdicts
from scorevane.operators.layout import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_duckdb_query,
    documents,
    in_order,
    generate_words,
    find_repeated_positions,
    read_sorted_rows,
    split_words,
)
from tests.tables import collect_sorted_tuples


def make_sentence(seed: int, num_words: int = 20) -> str:
    return " ".join(generate_words(seed, num_words)) + "."


def test_counts_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a a a",
        "a b\n\n\na b\na b \n \n \n<#>|",
        "1 2 3 4\n5 x 1 2\t3 4 5 y",
        "1 2 3",
        "4 5 x",
    ]
    texts += [
        " ".join(generate_words(seed, 200, vocabulary=3 + seed)) for seed in range(5)
    ] + [make_sentence(1, 300_000)]
    for text, row in zip(
        texts, in_order(judge_documents(documents(spark, texts))), strict=True
    ):
        words = split_words(text)
        lines = [line for line in (text or "").split("\n") if split_words(line)]
        num_repeated_words = len(find_repeated_positions([words], 5)[0])
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (
            len(words),
            len("".join(words)),
            num_repeated_words,
        )
        assert row.n_symbols == len(re.findall("[#*$%&|<>]", text or ""))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.base_failed == (
            len(words) < 10 or 5 * num_repeated_words > len(words)
        )
        assert not (row.base_failed and row.kept)


def test_each_rule_removes_matching_lines(spark):
    # The spam, navigation and boilerplate lines are synthetic.
    valid_lines = [
        make_sentence(1, 60),
        "",
        f"“{make_sentence(2)}”",
        "这是一个句子。好",
        f"{make_sentence(3, 40)} See the privacy policy.",
    ]
    punctuation_lines = ["no sentence ends here", "BUY!! NOW!! CHEAP!! $$$."]
    navigation_lines = [
        "Home | News | Sport | Weather | Opinion | More.",
        "Back to top.",
    ]
    boilerplate_lines = [
        "© 2024 Made-up Press. All rights reserved.",
        "This site uses cookies.",
        valid_lines[2],
    ]
    text = "\n".join(
        [
            navigation_lines[0],
            *valid_lines[:2],
            *punctuation_lines,
            *valid_lines[2:],
            navigation_lines[1],
            *boilerplate_lines,
        ]
    )
    (row,) = judge_documents(documents(spark, [text])).collect()
    assert row.clean_text == "\n".join(valid_lines)
    assert (row.n_navigation_lines, row.n_boilerplate_lines) == (
        2,
        3,
    ) and row.n_punctuation_lines >= 2


def test_rejects_document_when_over_half_is_removed(spark):
    valid_line = " ".join(f"{number:04}" for number in range(10)) + "."
    rows = in_order(
        judge_documents(
            documents(
                spark,
                [f"{valid_line}\n{'x' * removed_chars}" for removed_chars in (41, 42)],
            )
        )
    )
    assert [(row.base_failed, row.kept) for row in rows] == [
        (False, True),
        (False, False),
    ]
    assert rows[0].lost_share == 0.5


def test_handles_duplicate_rows_column_name_collisions_and_empty_input(spark):
    rows = [(None, make_sentence(1), "old", 1)] * 2 + [(1, None, None, None)]
    df = create_small_df(
        spark, rows, "doc_id BIGINT, text STRING, KEPT STRING, `a.b` INT"
    )
    expected = [(None, 1, True, make_sentence(1))] * 2 + [(1, None, False, "")]
    assert (
        collect_sorted_tuples(
            judge_documents(df), "doc_id", "`a.b`", "kept", "clean_text"
        )
        == expected
    )
    assert judge_documents(df.limit(0)).collect() == []


def test_full_table_matches_reference_sql_and_labels(spark, medium):
    expected = run_duckdb_query(medium, QUALITY_COUNTS_SQL)
    results = in_order(quality_verdicts(spark, medium))
    assert [{name: row[name] for name in expected[0]} for row in results] == expected
    labels_by_doc_id = {
        label["doc_id"]: label["quality"] == 1
        for label in read_sorted_rows(medium, "labels")
    }
    labelled_predictions = [
        (labels_by_doc_id[row.doc_id], row.kept)
        for row in results
        if row.doc_id in labels_by_doc_id and not row.base_failed
    ]
    assert sum(
        label == prediction for label, prediction in labelled_predictions
    ) >= 0.99 * len(labelled_predictions)
