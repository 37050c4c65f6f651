"""A document quality classifier based on a small byte-level convolutional network.

Each text is split into overlapping chunks. Each chunk passes through a byte embedding, a
convolution, max pooling and a hidden layer. The resulting features are averaged across chunks to
produce a single probability, so the score covers the full text regardless of its length.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.arrays import Ragged, sizes_to_offsets, segment_ids, ranges, mix64
from marketlake.llm.frames import add_batch_columns, settled
from marketlake.operators.joins import adaptive_join
from marketlake.operators.ordering import first_per_key

CHUNK_SIZE = 128
FILTER_WIDTH = 8

# Chunks overlap so that every window of FILTER_WIDTH bytes is fully contained in some chunk.
_STRIDE = CHUNK_SIZE - FILTER_WIDTH + 1
_PADDING_ID = 256
_EMBEDDING, _FILTERS, _HIDDEN = 8, 32, 16
_CHUNKS_PER_BATCH = 32
_TEXTS_PER_STEP, _CHUNKS_PER_TEXT = 32, 4
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 0.02


class QualityNetwork(NamedTuple):
    """Weights of the quality classifier."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "QualityNetwork":
        """Return a randomly initialized network that scores every text 0.5."""
        fan_in = FILTER_WIDTH * _EMBEDDING
        weights = [
            rng.normal(0, 0.5, (_PADDING_ID + 1, _EMBEDDING)),
            rng.normal(0, fan_in**-0.5, (fan_in, _FILTERS)),
            np.full(_FILTERS, -1.0),
            rng.normal(0, _FILTERS**-0.5, (_FILTERS, _HIDDEN)),
            np.zeros(_HIDDEN),
            np.zeros(_HIDDEN),
            np.zeros(1),
        ]
        return cls(*(weight.astype(np.float32) for weight in weights))

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is of good quality."""
        data = Ragged.of_bytes(texts)
        n_chunks = _chunk_counts(data.sizes)
        row_idx = segment_ids(n_chunks)
        chunk_idx = ranges(np.zeros_like(n_chunks), n_chunks)
        chunk_logits = np.empty(len(row_idx))
        for start in range(0, len(row_idx), _CHUNKS_PER_BATCH):
            batch_slice = slice(start, start + _CHUNKS_PER_BATCH)
            _, activations = self._convolve(
                _extract_chunks(data, row_idx[batch_slice], chunk_idx[batch_slice])
            )
            chunk_logits[batch_slice] = (
                self._features(activations.max(axis=1).astype(np.float64)) @ self.output
            )
        return _sigmoid(
            np.bincount(row_idx, chunk_logits) / n_chunks + self.output_bias
        )

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> "QualityNetwork":
        """Return the gradient of the mean log loss with respect to each weight.

        `chunks` must be grouped by text, with the same number of chunks for each text.
        """
        windows, activations = self._convolve(chunks)
        max_positions = activations.argmax(axis=1)
        chunk_idx = np.arange(len(chunks))[:, None]
        pooled = activations.max(axis=1)
        features = self._features(pooled)
        logits = (features @ self.output).reshape(len(labels), -1).mean(
            axis=1
        ) + self.output_bias

        errors = ((_sigmoid(logits) - labels) / len(chunks)).astype(features.dtype)
        grad_chunk_logits = np.repeat(errors, len(chunks) // len(labels))
        grad_hidden = grad_chunk_logits[:, None] * self.output * (1 - features**2)
        grad_pooled = grad_hidden @ self.hidden.T
        grad_windows = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING
        )
        byte_ids = sliding_window_view(chunks, FILTER_WIDTH, axis=1)[
            chunk_idx, max_positions
        ].ravel()
        return QualityNetwork(
            np.stack(
                [
                    np.bincount(byte_ids, column, _PADDING_ID + 1)
                    for column in grad_windows.T
                ],
                1,
            ),
            np.einsum("cfw,cf->wf", windows[chunk_idx, max_positions], grad_pooled),
            grad_pooled.sum(axis=0),
            (pooled + self.filter_bias).T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_chunk_logits @ features,
            grad_chunk_logits.sum(keepdims=True),
        )

    def _convolve(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded byte windows and filter activations at each chunk position."""
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        windows = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::_EMBEDDING
        ]
        return windows, np.ascontiguousarray(windows) @ self.filters

    def _features(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh((pooled + self.filter_bias) @ self.hidden + self.hidden_bias)


def score_quality(
    docs: DataFrame, network: QualityNetwork, text_col: str = "text"
) -> DataFrame:
    """Add a `score` column with the probability that each text is of good quality.

    Null and empty texts are scored as a single chunk of padding.
    """
    return add_batch_columns(
        docs, [text_col], lambda texts: [network.scores(texts)], "score double"
    )


def train_quality_network(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = 8_000,
    steps: int = 800,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityNetwork:
    """Train the network on `labels`, which mark document ids as good (1) or bad (0).

    At most `max_texts` labelled texts are sampled by id hash. Each of the `steps` uses a mini-batch
    of 32 texts, with four chunks newly sampled from anywhere in each text. Chunks are sampled on
    the executors, so the data collected to the driver (at most 35 MB by default) does not depend on
    text length.

    Null ids and labels are ignored. Conflicting labels for an id are averaged, and documents are
    deduplicated by id. If there are no labels, every text scores 0.5. Training is deterministic and
    independent of input partitioning.
    """
    doc_id = F.col(id_col).alias("id")
    id_hash = F.xxhash64("id")
    targets_df = (
        labels.select(doc_id, F.col(label_col).cast("double").alias("label"))
        .dropna()
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
        .join(docs.select(doc_id).distinct(), "id")
    )
    sampled_targets = settled(targets_df.orderBy(id_hash, "id").limit(max_texts))
    rng = np.random.default_rng(0)
    network = QualityNetwork.untrained(rng)
    if not sampled_targets.count:
        return network
    examples_per_text = -(-steps * _TEXTS_PER_STEP // sampled_targets.count)

    def sample_chunks(texts: pa.Array, seeds: pa.Array) -> list:
        data = Ragged.of_bytes(texts)
        n_samples = np.full(len(texts), examples_per_text * _CHUNKS_PER_TEXT)
        row_idx = segment_ids(n_samples)
        random_bits = mix64(ranges(seeds.to_numpy(), n_samples).view(np.uint64))
        chunks = _extract_chunks(
            data,
            row_idx,
            random_bits.view(np.int64) % _chunk_counts(data.sizes)[row_idx],
        )
        return [
            Ragged(chunks.ravel(), sizes_to_offsets(n_samples) * CHUNK_SIZE).to_binary()
        ]

    labelled_df = adaptive_join(
        docs.select(doc_id, F.col(text_col).alias("text")), sampled_targets, ["id"]
    )
    deduplicated_df = first_per_key(
        labelled_df, ["id"], [F.xxhash64("text")]
    ).withColumn("seed", id_hash)
    chunks_df = add_batch_columns(
        deduplicated_df, ["text", "seed"], sample_chunks, "chunks binary"
    )
    sample = chunks_df.select("id", "label", "chunks").toArrow().sort_by("id")
    chunks = Ragged.of_bytes(sample["chunks"].combine_chunks()).values.view(np.uint16)
    labels = sample["label"].to_numpy().repeat(examples_per_text)
    _fit(network, chunks.reshape(-1, _CHUNKS_PER_TEXT, CHUNK_SIZE), labels, steps, rng)
    return network


def _fit(
    network: QualityNetwork,
    examples: np.ndarray,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Train `network` in place using AdamW with learning rate decay."""
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in network] for _ in range(2)
    )
    minibatches = rng.choice(len(labels), (steps, _TEXTS_PER_STEP), replace=False)
    for step, batch_indices in enumerate(minibatches, 1):
        gradients = network.gradients(
            examples[batch_indices].reshape(-1, CHUNK_SIZE), labels[batch_indices]
        )
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - (step - 1) / steps))
        for weight, gradient, m, v in zip(
            network, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            denom = np.sqrt(v / (1 - 0.99**step)) + 1e-8
            weight -= learning_rate * (
                m / (1 - 0.9**step) / denom + _WEIGHT_DECAY * weight
            )


def _chunk_counts(sizes: np.ndarray) -> np.ndarray:
    return 1 + -(-np.maximum(sizes - CHUNK_SIZE, 0) // _STRIDE)


def _extract_chunks(
    texts: Ragged, row_idx: np.ndarray, number: np.ndarray
) -> np.ndarray:
    """Return the chunk at index `number` for each row in `row_idx`.

    A text's last chunk is aligned to the end of the text. Texts shorter than a chunk are padded.
    """
    text_starts = texts.offsets[row_idx]
    text_ends = texts.offsets[row_idx + 1]
    chunk_starts = np.maximum(
        text_starts, np.minimum(text_starts + number * _STRIDE, text_ends - CHUNK_SIZE)
    )
    positions = chunk_starts[:, None] + np.arange(CHUNK_SIZE)
    in_bounds = positions < text_ends[:, None]
    chunks = np.full(positions.shape, _PADDING_ID, np.uint16)
    chunks[in_bounds] = texts.values[positions[in_bounds]]
    return chunks


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
