import numpy as np
import pyarrow as pa
import pytest

from marketlake.llm import quality
from marketlake.llm.quality import (
    CHUNK_SIZE,
    QualityNetwork,
    score_quality,
    train_quality_network,
)
from tests.llm.corpora import make_documents_df, collect_sorted_rows, junk, prose

LABELS_SCHEMA = "doc_id long, quality int"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    labels = np.array([0.0, 1.0, 1.0])
    shapes = (weight.shape for weight in QualityNetwork.untrained(rng))
    network = QualityNetwork(*(rng.normal(0, 0.2, shape) for shape in shapes))
    chunks = rng.integers(256, size=(3, CHUNK_SIZE), dtype=np.uint8)

    def compute_loss(model):
        scores = model.scores(pa.array([chunk.tobytes() for chunk in chunks]))
        return -np.mean(np.log(np.where(labels, scores, 1 - scores)))

    for name, gradient in network.gradients(chunks, labels)._asdict().items():
        delta = rng.normal(0, 1e-7, gradient.shape)
        perturbed = network._replace(**{name: getattr(network, name) + delta})
        assert compute_loss(perturbed) - compute_loss(network) == pytest.approx(
            (gradient * delta).sum(), rel=1e-2
        )


def generate_examples(start, count):
    return [
        (junk if n % 3 == 0 else prose)(n, 10 + n % 90)
        for n in range(start, start + count)
    ]


def train_model(spark, num_partitions):
    labels = [(n, int(n % 3 > 0)) for n in range(90)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (999, 0),
    ]
    docs_df = make_documents_df(spark, generate_examples(0, 90)).repartition(
        num_partitions
    )
    return train_quality_network(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA), 60, steps=80
    )


@pytest.fixture(scope="module")
def network(spark):
    return train_model(spark, 1)


def test_classifies_unseen_junk_and_prose(spark, network):
    rows = collect_sorted_rows(
        score_quality(make_documents_df(spark, generate_examples(300, 90)), network)
    )
    assert [row.score >= 0.7 for row in rows] == [n % 3 > 0 for n in range(90)]


def test_training_is_independent_of_partitioning(spark, network):
    assert all(map(np.array_equal, network, train_model(spark, 3)))


def test_scores_long_text_without_truncation_and_handles_empty_input(spark, network):
    texts = [
        prose(0, 2000) + junk(1, 50_000),
        junk(1, 200) + prose(0, 50_000),
        None,
        "",
    ]
    scores = [
        row.score
        for row in collect_sorted_rows(
            score_quality(make_documents_df(spark, texts), network)
        )
    ]
    assert scores[0] < 0.3 and scores[1] > 0.7 and 0 <= scores[2] == scores[3] <= 1
    assert score_quality(make_documents_df(spark, []), network).isEmpty()


def test_training_samples_across_long_text_and_deduplicates_documents(
    spark, monkeypatch
):
    fit_inputs = []
    chars = [chr(code) for code in range(33, 127)]
    monkeypatch.setattr(
        quality, "_fit", lambda _, samples, *args: fit_inputs.append(samples)
    )
    docs_df = make_documents_df(
        spark, ["".join(char * 1000 for char in chars)] * 3, [7] * 3
    )
    train_quality_network(
        docs_df, spark.createDataFrame([(7, 1)], LABELS_SCHEMA), steps=20
    )
    assert (
        len(fit_inputs[0]) == 20 * 32
        and list(map(chr, np.unique(fit_inputs[0]))) == chars
    )


def test_scores_match_reference_forward_pass(network):
    def compute_chunk_logit(chunk):
        embeddings = network.embedding[[*chunk, *[256] * (CHUNK_SIZE - len(chunk))]]
        conv_outputs = [
            embeddings[pos : pos + 8].ravel() @ network.filters
            for pos in range(CHUNK_SIZE - 7)
        ]
        pooled = np.max(conv_outputs, axis=0) + network.filter_bias
        return np.tanh(pooled @ network.hidden + network.hidden_bias) @ network.output

    for text in (
        b"",
        b"short",
        b"x" * CHUNK_SIZE,
        (prose(0, 40) + junk(1, 30)).encode(),
    ):
        last_start = max(0, len(text) - CHUNK_SIZE)
        logits = [
            compute_chunk_logit(text[pos : pos + CHUNK_SIZE])
            for pos in [*range(0, last_start, CHUNK_SIZE - 7), last_start]
        ]
        expected = 1 / (1 + np.exp(-np.mean(logits) - network.output_bias))
        assert network.scores(pa.array([text])) == pytest.approx(expected, rel=1e-4)


def test_scores_default_to_one_half_without_labels(spark):
    docs_df = make_documents_df(spark, ["text", None])
    network = train_quality_network(docs_df, spark.createDataFrame([], LABELS_SCHEMA))
    assert [row.score for row in score_quality(docs_df, network).collect()] == [
        0.5,
        0.5,
    ]
