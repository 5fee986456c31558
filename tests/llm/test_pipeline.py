"""Integration tests that check each corpus pipeline stage's output propagates to the next."""

from collections import Counter

import corpus_pipeline
from ledgerflow.scratch import materialize
from tests.llm.corpus import generate_text, table, with_conflicting_columns, words

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def test_drops_invalid_and_duplicate_documents_and_keeps_clean_ones(spark):
    footer = generate_text("footer", 6)
    clean_texts = {doc_id: generate_text(doc_id, 120) for doc_id in range(90)} | {
        90: generate_text(90, 60_000)
    }
    rows = [
        (i, text if i % 3 else f"{text}\n{footer}", "aa", ["a", "b", None][i % 3])
        for i, text in clean_texts.items()
    ]
    invalid_rows = [
        (100, None, "aa", "a"),
        (101, "", None, None),
        (102, "the quick brown fox jumps", None, "a"),
    ]
    duplicate_rows = [
        (110, clean_texts[1], None, "a"),
        (None, f"{clean_texts[2]} kari", "aa", "b"),
        rows[4],
    ]
    docs = table(
        spark, [*rows, *invalid_rows, *duplicate_rows, (120, footer, "aa", "a")]
    )

    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(
            stage(
                spark,
                with_conflicting_columns(
                    docs, "rejected", "taken", "n_links", "length"
                ),
                "unused",
            )
        )
        assert docs.columns == COLUMNS or name == "packing"
        stage_outputs[name] = docs.collect()

    id_counts = {
        name: Counter(row.doc_id for row in output)
        for name, output in stage_outputs.items()
    }
    assert id_counts["language_id"] == Counter([*clean_texts, 110, None, 4, 120])
    assert id_counts["line_dedup"] == Counter([*clean_texts, 110, None, 4])
    assert sorted(
        (row.doc_id, row.text, row.n_chars) for row in stage_outputs["jaccard_join"]
    ) == [(doc_id, text, len(text)) for doc_id, text in clean_texts.items()]
    assert sum(len(words(row.text)) for row in stage_outputs["mixing"]) == sum(
        len(words(text)) for text in clean_texts.values()
    )
    assert {id_counts["mixing"][doc_id] for doc_id in clean_texts if doc_id % 3} == {3}
    assert (
        Counter(row.doc_id for row in stage_outputs["packing"] if row.start == 0)
        == id_counts["mixing"]
    )


def test_boilerplate_removal_keeps_one_copy_of_text_emptied_only_by_its_duplicates(
    spark,
):
    # The article, the footer and the other texts are synthetic test data.
    article = f"{generate_text('first', 40)}\n\n{generate_text('second', 40)}"
    footer = generate_text("footer", 6)
    rows, expected = [], []
    for source, start in (("a", 0), (None, 100)):
        unique_texts = {start + i: generate_text(start + i, 30) for i in range(20)}
        rows += [
            (doc_id, f"{text}\n{footer}", "aa", source)
            for doc_id, text in unique_texts.items()
        ]
        rows += [
            (doc_id, f"{article}\n{footer}", "aa", source)
            for doc_id in (None, *range(start + 30, start + 40))
        ]
        rows += [rows[-10], *((start + i, footer, "aa", source) for i in range(50, 54))]
        retained_texts = unique_texts | {start + 30: article}
        expected += [
            (doc_id, text, "aa", source, len(text))
            for doc_id, text in retained_texts.items()
        ]

    docs = with_conflicting_columns(
        table(spark, rows), "original", "emptied", "copies", "first"
    )
    assert Counter(
        map(tuple, corpus_pipeline.strip_boilerplate(spark, docs, "unused").collect())
    ) == Counter(expected)


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    table(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.isEmpty() and "sequence_id" in packed.columns
