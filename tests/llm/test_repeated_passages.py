import pytest

from scorevane.llm.plain_sql import PASSAGE_REMOVALS_SQL
from scorevane.llm.queries import passage_removals
from scorevane.llm.repeated_passages import PassageSettings, remove_repeated_passages
from scorevane.operators.layout import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_duckdb_query,
    documents,
    replace_random_words,
    in_order,
    generate_words,
    find_repeated_positions,
    split_words,
)
from tests.tables import collect_sorted_tuples


def make_edge_case_corpus() -> list[str | None]:
    passage = generate_words(1, 90)
    base_words = generate_words(2, 200)
    texts = [
        generate_words(10 + n, n % 50)
        + passage[n % 30 : 90 - n % 17]
        + generate_words(200 + n, n % 7)
        for n in range(120)
    ]
    texts += [replace_random_words(base_words, seed, 3) for seed in range(40)]
    texts += [
        generate_words(3, 34),
        generate_words(3, 34),
        generate_words(4, 35),
        generate_words(5, 9) + generate_words(4, 35),
        generate_words(6, 40) * 2,
    ]
    texts += [
        ["la"] * 35,
        ["ha"] * 36,
        ["tick", "tock"] * 300,
        generate_words(7, 50_000) + passage[:35],
    ]
    texts += [["un" + passage[0], *passage[1:35]], [*passage[:34], passage[34] + "s"]]
    texts += [
        generate_words(500 + seed, 300, vocabulary=2 + seed % 3) for seed in range(12)
    ]
    return [
        *map(" ".join, texts),
        "\t" + " \r\n".join(generate_words(8, 40)) + "é\u00a0 ",
        " ".join(generate_words(8, 40)),
        *EDGE_CASE_TEXTS,
    ]


@pytest.mark.parametrize(
    "settings",
    [PassageSettings(), PassageSettings(35, 2000), PassageSettings(8, 4000)],
    ids=str,
)
def test_removal_matches_brute_force_regardless_of_sharding(spark, settings):
    texts = make_edge_case_corpus()
    word_lists = [split_words(text) for text in texts]
    rows = in_order(remove_repeated_passages(documents(spark, texts), settings))
    for words, removed_positions, row in zip(
        word_lists,
        find_repeated_positions(word_lists, settings.window),
        rows,
        strict=True,
    ):
        assert [
            position
            for start, end in row.removed_spans
            for position in range(start, end)
        ] == sorted(removed_positions)
        assert split_words(row.text) == [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        assert (row.n_words, row.n_removed) == (len(words), len(removed_positions))
        assert removed_positions or row.text == texts[row.doc_id]


def test_handles_very_long_passages_and_words(spark):
    long_passage = generate_words(1, 300_000)
    long_word = "x" * 1_000_000
    texts = [
        long_passage,
        ["Preface", *long_passage],
        [long_word, *long_passage[:34]],
        [long_word, *long_passage[:34]],
        [long_word + "y", *long_passage[:34]],
    ]
    removed_counts = collect_sorted_tuples(
        remove_repeated_passages(documents(spark, texts)), "doc_id", "n_removed"
    )
    assert removed_counts == list(enumerate([300_000, 300_000, 35, 35, 0]))


def test_handles_whitespace_null_and_duplicate_ids_and_column_name_collisions(spark):
    rows = [
        (None, "Top\n\na b c  end\n", 1),
        (1, "x a\tb c", 2),
        (1, "p q r s", 3),
        (2, "k l m", 4),
        (2, "k l m", 4),
    ]
    df = create_small_df(
        spark, rows, "doc_id BIGINT, text STRING, spans INT"
    ).selectExpr("*", "'old' AS n_words")
    result_df = remove_repeated_passages(df, PassageSettings(window=3))
    expected = [
        (1, "Top\n\nend\n", 5),
        (2, "x ", 4),
        (3, "p q r s", 4),
        (4, "", 3),
        (4, "", 3),
    ]
    assert collect_sorted_tuples(result_df, "spans", "text", "n_words") == expected


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_full_table_matches_reference_sql(spark, medium):
    rows = in_order(passage_removals(spark, medium).drop("removed_spans"))
    assert [row.asDict() for row in rows] == run_duckdb_query(
        medium, PASSAGE_REMOVALS_SQL
    )
