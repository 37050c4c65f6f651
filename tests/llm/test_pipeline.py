import pytest

import corpus_pipeline
from marketlake.llm import queries
from tests.llm.corpora import make_documents_df, collect_sorted_rows, junk, prose


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write 60 labelled documents (one third junk) plus one test case per pipeline stage."""
    passage = prose(-1, 60)
    words = prose(-2, 3000).split()
    texts = [(junk if n % 3 == 0 else prose)(n, 60) for n in range(60)]
    texts += [
        f"{prose(60, 40)}\n{texts[1]}!",
        " ".join(words),
        "\n".join(
            " ".join(words[start : start + 30]) for start in range(0, len(words), 30)
        ),
        f"{prose(63, 90)}<{passage}>",
        f"{prose(64, 90)}[{passage}]",
        texts[2],
        None,
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs_df = make_documents_df(spark, texts).selectExpr(
        "*", "bigint(length(text)) AS n_chars", "7 AS score"
    )
    docs_df.write.parquet(str(corpus_dir / "documents.parquet"))
    labels_df = spark.range(60).selectExpr("id AS doc_id", "int(id % 3 > 0) AS quality")
    labels_df.write.parquet(str(corpus_dir / "labels.parquet"))
    return str(corpus_dir), texts


def test_pipeline_applies_every_stage_and_preserves_clean_documents(
    spark, corpus, tokenizer, monkeypatch
):
    (corpus_dir, texts), pack_inputs = corpus, []

    def spy_pack(spark, docs, sf_dir):
        pack_inputs.append(docs)
        return corpus_pipeline.pack(spark, docs, sf_dir)

    stages = [*corpus_pipeline.STAGES[:-1], ("packing", spy_pack)]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    pieces_df = corpus_pipeline.run(spark, corpus_dir)
    assert (
        pack_inputs[0].dtypes
        == queries.read_table(spark, corpus_dir, "documents").dtypes
    )
    rows = [row for row in collect_sorted_rows(pack_inputs[0]) if row.text is not None]
    expected = {n: texts[n] for n in range(60) if n % 3} | {
        60: prose(60, 40),
        61: texts[61],
        63: f"{prose(63, 90)}<>",
        64: f"{prose(64, 90)}[]",
    }
    assert {row.doc_id: row.text for row in rows} == expected
    assert all(row.n_chars == len(row.text) and row.score == 7 for row in rows)
    token_counts = dict(
        pieces_df.where("doc_id < 66").groupBy("doc_id").sum("length").collect()
    )
    assert token_counts == {
        n: len(tokenizer.encode(text)) + 1 for n, text in expected.items()
    }


@pytest.mark.parametrize(
    "stage, kept",
    [
        (corpus_pipeline.dedup_lines, [1, 1, 3, 4, None]),
        (corpus_pipeline.dedup_documents, [1, 3, None]),
        (corpus_pipeline.dedup_strings, [3, 4, None]),
    ],
)
def test_dedup_stage_handles_duplicate_rows_nulls_and_long_text(spark, stage, kept):
    texts = {1: prose(1, 60), 2: prose(1, 60), 3: None, 4: "", None: prose(5, 200_000)}
    ids = [1, *texts]
    rows = collect_sorted_rows(
        stage(spark, make_documents_df(spark, [texts[n] for n in ids], ids), "unused")
    )
    assert [(row.doc_id, row.text) for row in rows] == [(n, texts[n]) for n in kept]


def test_empty_corpus_produces_no_sequences(spark, corpus, tokenizer, tmp_path):
    for name in ("documents", "labels"):
        empty_df = queries.read_table(spark, corpus[0], name).limit(0)
        empty_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize(
    "query, table, is_right",
    [
        (queries.document_languages, "documents", "lang_pred = lang"),
        (queries.quality_scores, "labels", "predicted = quality"),
    ],
)
def test_model_accuracy_on_held_out_documents(spark, data_dir, query, table, is_right):
    sf_dir = str(data_dir / "sf0.01")
    predictions_df = query(spark, sf_dir).join(
        queries.read_table(spark, sf_dir, table), "doc_id"
    )
    assert (
        predictions_df.where("held_out").selectExpr(f"avg(int({is_right}))").first()[0]
        >= 0.97
    )
