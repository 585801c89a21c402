"""A weakly supervised text quality classifier that needs no manual labels.

Follows the data programming approach of Ratner et al. (2016). Heuristic labellers vote on every
document, a label model estimates their accuracies from their agreement, and its posterior labels
train a logistic regression over hashed features. The classifier has no rule thresholds and never
abstains, so it also scores documents that the heuristics don't cover.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    expr,
    lit,
    signum,
    when,
    xxhash64,
)

from playtally.llm.batches import map_columns, map_values, split_batch
from playtally.llm.columns import text_bytes
from playtally.llm.label_model import (
    ABSTAIN,
    GOOD,
    JUNK,
    LabelModel,
    fit_label_model,
    sigmoid,
)
from playtally.llm.text_signals import MEASURES_SCHEMA, TextSignals
from playtally.sources.scratch import materialize

MAX_LABELLERS = 12

# Smoothing term added to the word count when averaging features, so short texts are weak evidence.
_PRIOR_WORDS = 12
_SGD_STEPS = 20_000
_INITIAL_LEARNING_RATE = 4.0


def default_labellers() -> dict[str, Column]:
    """Return the default labellers as expressions over the ``MEASURES_SCHEMA`` columns.

    Each kind of junk is covered by several rules.
    """

    def build_labeller(
        junk_condition: str, good_condition: str, min_words: int
    ) -> Column:
        label = when(expr(junk_condition), JUNK).when(expr(good_condition), GOOD)
        return when(col("words") >= min_words, label)

    return {
        "few_letters": build_labeller("letters < 0.86", "letters > 0.9", 12),
        "symbols": build_labeller("symbols > 0.06", "symbols < 0.02", 3),
        "digits": build_labeller("digits > 0.3", "digits < 0.05", 12),
        "capitals": build_labeller("capitals > 0.25", "capitals < 0.1", 12),
        "shouting": build_labeller("shouted > 0.3", "shouted < 0.1", 6),
        "decorations": build_labeller("decorated > 0.25", "decorated < 0.1", 3),
        "non_words": build_labeller("wordlike < 0.75", "wordlike > 0.9", 6),
        "no_function_words": build_labeller("short < 0.1", "short > 0.2", 30),
        "no_sentences": build_labeller("stops < 0.01", "stops > 0.03", 40),
        "stutter": build_labeller("stutters > 0.25", "stutters < 0.1", 5),
        "few_distinct_words": build_labeller(
            "words * (1 - repeats) < 3 * sqrt(words)", "repeats < 0.6", 30
        ),
        "repeated_phrases": build_labeller("echoes > 0.5", "echoes < 0.25", 12),
    }


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier, with the label model used to train it and its labeller names."""

    labellers: tuple[str, ...]
    label_model: LabelModel
    weights: np.ndarray
    intercept: float

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return ``doc_id``, ``score`` and ``keep`` for each row of ``docs(doc_id, text)``.

        The score is the probability that the full, untruncated text is good, and ``keep`` is true
        when it is at least ``threshold``. Null, empty and blank texts score 0. Null ids are passed
        through, duplicate rows get the same score, and other columns are ignored.
        """
        scored = docs.select("doc_id", self._chance().alias("score"))
        return scored.withColumn("keep", col("score") >= threshold)

    def keep(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to the rows that :meth:`score` keeps, with all columns and without a shuffle."""
        return docs.filter(self._chance() >= threshold)

    def _chance(self) -> Column:
        weights = self.weights.astype(np.float32)
        intercept = self.intercept

        def predict_proba(texts: pa.Array) -> np.ndarray:
            signals = TextSignals(texts.to_pylist())
            features = signals.features(len(weights).bit_length() - 1)
            words = signals.words
            weight_sums = words.totals(sum(weights[feature] for feature in features))
            return sigmoid(intercept + weight_sums / (words.counts + _PRIOR_WORDS)) * (
                words.counts > 0
            )

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate([[], *map(predict_proba, split_batch(texts))])
            )

        return quality(text_bytes())


def fit_quality_model(
    docs: DataFrame,
    labellers: Mapping[str, Column] | None = None,
    max_training_rows: int = 4000,
    max_training_words: int = 3_000_000,
    feature_bits: int = 18,
) -> QualityModel:
    """Fit a quality classifier using only the ``text`` column of ``docs``.

    Labeller accuracies are estimated from the votes on all rows. The classifier, which has
    ``2 ** feature_bits`` weights, is then fitted to the posterior labels of a sample. Distinct,
    untruncated texts are sampled in hash order until ``max_training_rows`` or
    ``max_training_words`` is reached.

    A null vote is an abstention. Texts without words are excluded from training, and empty input
    produces a classifier that keeps every text with words. Duplicate rows all count towards the
    votes. Other columns are ignored.
    """
    labellers = labellers or default_labellers()
    if len(labellers) > MAX_LABELLERS:
        raise ValueError(
            f"the vote patterns of over {MAX_LABELLERS} labellers are too many"
        )
    votes = array(
        *(coalesce(signum(vote), lit(ABSTAIN)) for vote in labellers.values())
    )

    def to_vote_matrix(table: pa.Table) -> np.ndarray:
        return np.array(table["votes"].to_pylist()).reshape(-1, len(labellers))

    texts = docs.select(xxhash64(text_bytes()).alias("lot"), text_bytes())
    measures_df = map_columns(
        texts, ["text"], lambda text: TextSignals(text).measures(), MEASURES_SCHEMA
    )
    votes_df = materialize(
        measures_df.filter("words > 0").select(
            "lot", "words", votes.cast("array<byte>").alias("votes")
        )
    )
    pattern_counts = votes_df.groupBy("votes").count().toArrow()
    label_model = fit_label_model(
        to_vote_matrix(pattern_counts), pattern_counts["count"].to_numpy()
    )

    sample = votes_df.distinct().orderBy("lot").limit(max_training_rows).toArrow()
    word_counts = sample["words"].to_numpy()
    sample = sample.filter(word_counts.cumsum() - word_counts < max_training_words)
    if not len(sample):
        return QualityModel(
            tuple(labellers), label_model, np.zeros(2**feature_bits), np.inf
        )
    labels = dict(
        zip(
            sample["lot"].to_pylist(),
            label_model.posterior(to_vote_matrix(sample)),
            strict=True,
        )
    )
    features = _extract_features(
        texts.filter(col("lot") <= max(labels)).distinct(), feature_bits
    )
    examples = [(*features[text_hash], label) for text_hash, label in labels.items()]
    return QualityModel(
        tuple(labellers), label_model, *_fit_sgd(examples, feature_bits)
    )


def _extract_features(
    sample: DataFrame, feature_bits: int
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each text hash (``lot``) to its distinct feature indices and per-word frequencies."""

    def featurize(text: bytes) -> tuple:
        features = TextSignals([text]).features(feature_bits)
        indices, counts = np.unique_counts(features)
        return indices, counts / (len(features[0]) + _PRIOR_WORDS)

    features_df = map_values(
        sample, ["text"], featurize, "indices array<int>, shares array<float>"
    )
    text_hashes, indices, frequencies = (
        column.to_numpy() for column in features_df.toArrow().columns
    )
    return dict(
        zip(text_hashes.tolist(), zip(indices, frequencies, strict=True), strict=True)
    )


def _fit_sgd(examples: list[tuple], feature_bits: int) -> tuple[np.ndarray, float]:
    """Fit the weights and intercept by SGD, minimizing cross-entropy against the soft labels."""
    weights = np.zeros(2**feature_bits)
    intercept = 0.0
    example_ids = np.random.default_rng(0).integers(len(examples), size=_SGD_STEPS)
    for i, learning_rate in zip(
        example_ids, np.linspace(_INITIAL_LEARNING_RATE, 0, _SGD_STEPS), strict=True
    ):
        indices, frequencies, label = examples[i]
        active_weights = weights.take(indices)
        step = learning_rate * (
            label - sigmoid(intercept + (active_weights * frequencies).sum())
        )
        weights.put(indices, active_weights + step * frequencies)
        intercept += step
    return weights, float(intercept)
