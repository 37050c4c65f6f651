"""Language identification with interpolated Kneser-Ney character n-gram models.

Spark counts each language's n-grams (see `iter_char_ngrams`) across the training texts, and
`kneser_ney` builds models from the counts. A text is assigned the language with the lowest
per-character cross-entropy, and is rejected if that is too far above the language's baseline.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.arrays import Ragged
from marketlake.llm.character_grams import iter_char_ngrams
from marketlake.llm.frames import (
    Batches,
    iter_blocks,
    map_batches,
    temp_column_name,
    settled,
    text_bytes,
)
from marketlake.llm.kneser_ney import ShardedModels

UNDETERMINED = "und"

_CALIBRATION_SPLIT_MODULUS = 8
_MIN_CALIBRATION_TEXTS = 20
_SHARPNESS_GRID = [2.0**power for power in range(-6, 1)]

# Beyond roughly this many characters, cross-entropy varies with topic rather than sampling noise.
_SATURATION_LENGTH = 200

# Maps a batch's per-model cross-entropies and text lengths (in characters) to output columns.
_ScoreTransform = Callable[[np.ndarray, np.ndarray], list]


@dataclass(frozen=True)
class LanguageModels:
    """Per-language models and their calibration parameters.

    `usual` is each language's baseline: the median cross-entropy on its own texts. `tolerance` is
    the maximum accepted excess over that baseline, and `sharpness` is the inverse temperature that
    converts cross-entropy differences into calibrated probabilities.
    """

    languages: list[str]
    models: "ShardedModels | None"
    usual: np.ndarray | None = None
    tolerance: float = np.inf
    sharpness: float = 0.25

    def predict(self, entropies: np.ndarray, lengths: np.ndarray) -> list:
        """Compute the columns added by `identify_language`. Does not require `models`."""
        best_idx = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        is_empty = lengths == 0
        effective_length = _effective_length(lengths)
        odds = np.exp(
            (min_entropy[:, None] - entropies)
            * (self.sharpness * effective_length)[:, None]
        )
        rejected = is_empty
        if self.usual is not None:
            excess = (min_entropy - self.usual[best_idx]) * np.maximum(
                effective_length, 1
            ) ** 0.5
            rejected = is_empty | (excess > self.tolerance)
        return [
            np.where(
                is_empty, UNDETERMINED, np.array(self.languages, object)[best_idx]
            ),
            np.where(is_empty, 0, 1 / odds.sum(axis=1)),
            pa.array(min_entropy, mask=is_empty),
            rejected,
        ]


def identify_language(
    docs: DataFrame, models: LanguageModels, text_col: str = "text"
) -> DataFrame:
    """Add the predicted language `lang_pred`, plus `score`, `cross_entropy` and `rejected` columns.

    `score` is the predicted language's probability among the trained languages. `rejected` flags
    texts that fit it worse than its own texts do, such as junk or unknown languages. Ties are
    broken by language name. Null texts and texts without letters are labelled `und` and rejected,
    with score 0 and null cross-entropy; the same applies to all texts if no language was trained.
    Texts are never truncated, but some letters above U+FFFF are not distinguished from each other.
    """
    if not models.languages:
        default_prediction = {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
        default_rejection = {
            "cross_entropy": F.lit(None).cast("double"),
            "rejected": F.lit(True),
        }
        return docs.withColumns(default_prediction | default_rejection)
    schema = "lang_pred string, score double, cross_entropy double, rejected boolean"
    return _read(
        docs, text_col, models.models, replace(models, models=None).predict, schema
    )


def train_language_models(
    docs: DataFrame,
    false_rejection_rate: float = 0.01,
    shard_ngrams: int = 1_000_000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModels:
    """Train on all rows with a language label and at least one letter, including duplicate rows.

    The models retain every 4-gram. They are stored in Spark's shared directory for the lifetime of
    the session. `shard_ngrams` sets the shard size and bounds how much data is collected and
    broadcast; it does not affect results beyond rounding.

    Calibration holds out one in eight texts by hash and scores them with models trained on the
    rest. The rejection threshold targets `false_rejection_rate` on that holdout set. Rejection is
    disabled if the set has fewer than 20 texts.
    """
    texts = docs.select(
        F.col(lang_col).cast("string").alias("lang"),
        (F.pmod(F.xxhash64(text_col), F.lit(_CALIBRATION_SPLIT_MODULUS)) == 0).alias(
            "reserved"
        ),
        F.col(text_col).alias("text"),
    ).dropna()
    counts, _ = settled(
        map_batches(
            texts, _count_ngrams, "lang string, gram long, count long, reserved long"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"), F.sum("reserved").alias("reserved"))
    )
    total_count = F.col("count")
    train_count = F.col("count") - F.col("reserved")
    train_totals = dict(counts.groupBy("lang").agg(F.sum(train_count)).collect())
    languages = sorted(train_totals)

    def fit(count: Column) -> ShardedModels:
        indexed_counts = counts.select(
            _language_index(languages).alias("lang"), "gram", count.alias("count")
        )
        return ShardedModels(
            indexed_counts.where(total_count > 0), len(languages), shard_ngrams
        )

    if not languages:
        return LanguageModels(languages, None)
    is_holdout_only = F.col("lang").isin(
        [lang for lang in languages if not train_totals[lang]]
    )
    uncalibrated = LanguageModels(
        languages, fit(F.when(is_holdout_only, total_count).otherwise(train_count))
    )
    return replace(
        _calibrate(uncalibrated, texts.where("reserved"), false_rejection_rate),
        models=fit(total_count),
    )


def _calibrate(
    uncalibrated: LanguageModels, holdout_df: DataFrame, false_rejection_rate: float
) -> LanguageModels:
    def to_calibration_columns(entropies: np.ndarray, lengths: np.ndarray) -> list:
        return [list(entropies), _effective_length(lengths)]

    scored_df, count = settled(
        _read(
            holdout_df,
            "text",
            uncalibrated.models,
            to_calibration_columns,
            "entropies array<double>, evidence double",
        )
        .select(
            _language_index(uncalibrated.languages).alias("own"),
            "entropies",
            "evidence",
        )
        .where((F.col("evidence") > 0) & (F.col("own") >= 0))
        .withColumn("entropy", F.get("entropies", "own"))
    )
    if count < _MIN_CALIBRATION_TEXTS:
        return uncalibrated
    baselines = np.full(len(uncalibrated.languages), np.inf)
    for index, median in (
        scored_df.groupBy("own").agg(F.percentile_approx("entropy", 0.5)).collect()
    ):
        baselines[index] = median
    entropy = F.col("entropy")
    effective_length = F.col("evidence")
    excess = (entropy - F.get(F.lit(baselines.tolist()), "own")) * F.sqrt(
        effective_length
    )

    def log_loss(sharpness: float) -> Column:
        odds = F.transform(
            "entropies", lambda h: F.exp((entropy - h) * effective_length * sharpness)
        )
        return F.avg(F.log(F.aggregate(odds, F.lit(0.0), lambda acc, x: acc + x)))

    tolerance, *losses = scored_df.agg(
        F.percentile_approx(excess, 1 - false_rejection_rate),
        *map(log_loss, _SHARPNESS_GRID),
    ).first()
    sharpness = _SHARPNESS_GRID[int(np.argmin(losses))]
    return replace(
        uncalibrated, usual=baselines, tolerance=tolerance, sharpness=sharpness
    )


def _language_index(languages: list[str]) -> Column:
    """Return the index of each row's `lang` in `languages`, or -1 if it is absent."""
    return (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")).cast(
            "int"
        )
        - 1
    )


def _effective_length(lengths: np.ndarray) -> np.ndarray:
    """Return each text's effective sample size, in independent characters."""
    return lengths * _SATURATION_LENGTH / (lengths + _SATURATION_LENGTH)


def _count_ngrams(batches: Batches) -> Iterator[list]:
    for batch in batches:
        groups = (
            batch.select(["lang", "reserved"]).to_pandas().groupby(["lang", "reserved"])
        )
        for (lang, is_holdout), row_indices in groups.indices.items():
            partial_counts = [
                np.unique(ngrams, return_counts=True)
                for block in iter_blocks([batch.take(row_indices)], "text")
                for _, _, ngrams in iter_char_ngrams(block["text"])
            ]
            if partial_counts:
                ngrams, counts = map(np.concatenate, zip(*partial_counts))
                codes, ngrams = pd.factorize(ngrams)
                counts = np.bincount(codes, counts).astype(np.int64)
                yield [
                    pa.repeat(lang, len(ngrams)),
                    ngrams.view(np.int64),
                    counts,
                    counts * is_holdout,
                ]


def _read(
    docs: DataFrame,
    text_col: str,
    models: ShardedModels,
    transform: _ScoreTransform,
    schema: str,
) -> DataFrame:
    """Score each text with `models` and add the `schema` columns computed by `transform`."""
    join_key = temp_column_name()
    digest = F.unhex(F.md5(text_bytes(text_col)))

    def apply_transform(batches: Batches) -> Iterator[list]:
        for batch in batches:
            entropies = Ragged.of_lists(batch["entropies"]).values.reshape(
                len(batch), -1
            )
            yield [batch["digest"], *transform(entropies, batch["length"].to_numpy())]

    texts = docs.select(digest.alias("digest"), text_bytes(text_col).alias("text"))
    scores_df = map_batches(
        models.cross_entropies(texts), apply_transform, f"{join_key} binary, {schema}"
    )
    keyed_df = docs.withColumn(join_key, digest).drop(*scores_df.columns[1:])
    # Force a sort-merge join: Spark cannot infer this table's size and might try to broadcast it.
    return keyed_df.join(scores_df.hint("merge"), join_key, "left").drop(join_key)
