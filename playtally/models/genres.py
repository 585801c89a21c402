"""Predict each metadata document's genre from the text outside its genre field."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_union,
    col,
    count_if,
    explode,
    first,
    isnull,
    lit,
    log,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    when,
    xxhash64,
)

from playtally.operators.documents import extract_document_fields
from playtally.scaling.joins import skew_safe_join
from playtally.scaling.ordered import sum_preceding, with_global_running_aggregates
from playtally.scaling.sizing import estimate_task_count
from playtally.sources.scratch import materialize

_WORD_PATTERN = r"[\p{L}\p{N}]+"
_UNLABELLED_FOLD = -1
_BATCH_KEY = ("fold", "batch")
_PREDICTION_SCHEMA = (
    "bucket string, object_key string, genre string, predicted_genre string"
)
# Scores are fixed-point integers, so sums do not depend on the order of addition.
_SCORE_SCALE = 10**9


def predict_genres(objects: DataFrame, num_folds: int = 4) -> DataFrame:
    """Return each readable document's ``genre`` and a naive Bayes ``predicted_genre``.

    Labelled documents are split into ``num_folds`` folds and predicted out-of-fold, so each
    prediction is an independent check of the existing label. Documents with identical text share
    a fold. Unlabelled documents are predicted by a model trained on all folds.
    """
    # Add an empty-string token to every document so that every genre is a candidate for it.
    words = array_union(
        regexp_extract_all(lower("other_text"), lit(_WORD_PATTERN), 0), lit([""])
    )
    fold = when(isnull("genre"), _UNLABELLED_FOLD).otherwise(
        pmod("lot", lit(num_folds))
    )
    tokenized = (
        extract_document_fields(objects, text_outside="genre")
        .filter(col("status") == "ok")
        .withColumns({"words": words, "lot": xxhash64("other_text")})
    )
    columns = ["bucket", "object_key", "genre", "words", fold.alias("fold")]
    documents = materialize(tokenized.select(columns))

    if (
        documents.filter(col("fold") != _UNLABELLED_FOLD)
        .select("fold")
        .distinct()
        .count()
        == 1
    ):
        # A single fold would have no training data, so reassign folds round-robin.
        order_by = ["fold", "bucket", "object_key"]
        numbered = with_global_running_aggregates(
            documents, order_by, lot=sum_preceding(lit(1))
        )
        documents = materialize(numbered.select(columns))

    return _predict(
        documents, *_fit_complement_nb(_count_words_by_fold(documents, num_folds))
    )


def _repartition_for_size(df: DataFrame, expected_rows: int, *keys: str) -> DataFrame:
    """Repartition ``df`` by ``keys`` into enough partitions for ``expected_rows`` downstream rows."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(estimate_task_count(expected_rows, parallelism), *keys)


def _count_words_by_fold(documents: DataFrame, num_folds: int) -> DataFrame:
    """For each ``fold``, count the out-of-fold documents with each ``word`` and ``label``.

    The counts stay distributed, so the number of genres and the vocabulary size are not limited.
    ``smoothed`` is the word's ``uses`` summed over all labels, plus one. ``is_first`` marks one
    row per word and fold.
    """
    in_fold_counts = materialize(
        documents.filter(col("fold") != _UNLABELLED_FOLD)
        .select("fold", col("genre").alias("label"), explode("words").alias("word"))
        .groupBy("fold", "label", "word")
        .count()
    )
    other_folds = array_remove(
        sequence(lit(_UNLABELLED_FOLD), lit(num_folds - 1)), col("fold")
    )
    word_window = Window.partitionBy("word", "fold")
    return materialize(
        _repartition_for_size(
            in_fold_counts, in_fold_counts.count() * num_folds, "word"
        )
        .withColumn("fold", explode(other_folds))
        .groupBy("fold", "label", "word")
        .agg(F.sum("count").alias("uses"))
        .withColumns(
            {
                "smoothed": F.sum("uses").over(word_window) + 1,
                "is_first": col("label") == first("label").over(word_window),
            }
        )
    )


def _fit_complement_nb(word_counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit complement naive Bayes, which avoids standard naive Bayes' bias toward large genres.

    The best genre is the one whose complement (all other genres) fits the document's words worst.
    Each in-vocabulary word adds the genre's ``cost`` minus a ``weight``. Weights are sparse: they
    are needed only for observed word-genre pairs.
    """
    uses, smoothed = col("uses"), col("smoothed")
    log_ratio = (log(smoothed / (smoothed - uses)) * _SCORE_SCALE).cast("long")
    costs = (
        word_counts.groupBy("fold", "label")
        .agg(F.sum(uses).alias("uses"), count_if("is_first").alias("words"))
        .withColumn(
            "smoothed", F.sum(uses + col("words")).over(Window.partitionBy("fold"))
        )
        .select("fold", "label", log_ratio.alias("cost"))
    )
    return word_counts.select(
        "fold", "word", "label", log_ratio.alias("weight")
    ), materialize(costs)


def _predict(documents: DataFrame, weights: DataFrame, costs: DataFrame) -> DataFrame:
    """Score each fold's documents in batches with a bounded number of words.

    Each batch is joined to the weights of its distinct words. A common word's weights are thus
    shuffled once per batch instead of once per document, and each task holds only the part of the
    model that its batch needs.
    """
    words_per_fold = dict(documents.groupBy("fold").agg(F.sum(size("words"))).collect())
    num_batches = lit(1)
    for fold, num_rows in words_per_fold.items():
        num_batches = when(
            col("fold") == fold, estimate_task_count(num_rows)
        ).otherwise(num_batches)
    batched_docs = documents.withColumn(
        "batch", pmod(F.hash("bucket", "object_key"), num_batches)
    )
    partitioned_docs = _repartition_for_size(
        batched_docs, sum(words_per_fold.values()), *_BATCH_KEY
    )

    join_keys = ["word", "fold"]
    batch_words = materialize(
        partitioned_docs.select(*_BATCH_KEY, explode("words").alias("word")).distinct()
    )
    num_rows = batch_words.count() + weights.count()
    batch_weights = _repartition_for_size(batch_words, num_rows, *join_keys).join(
        _repartition_for_size(weights, num_rows, *join_keys), join_keys
    )
    batch_costs = skew_safe_join(
        batch_words.filter(col("word") == "").drop("word"), costs, "fold", "inner"
    )
    batch_models = batch_weights.unionByName(batch_costs, allowMissingColumns=True)
    return (
        partitioned_docs.groupBy(*_BATCH_KEY)
        .cogroup(
            _repartition_for_size(
                batch_models, sum(words_per_fold.values()), *_BATCH_KEY
            ).groupBy(*_BATCH_KEY)
        )
        .applyInArrow(_make_batch_scorer(), _PREDICTION_SCHEMA)
    )


def _make_batch_scorer() -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build a function that assigns each document the genre with the lowest complement score.

    Ties are broken by genre name. The closure is serialized by value, so executors do not need
    this package installed.
    """

    def score_batch(documents: pa.Table, model: pa.Table) -> pa.Table:
        result = documents.select(["bucket", "object_key", "genre"])
        genres = model.filter(model["cost"].is_valid()).sort_by("label")
        if not len(genres):
            return result.append_column(
                "predicted_genre", pa.nulls(len(result), pa.string())
            )
        pairs = model.filter(model["weight"].is_valid())
        vocabulary = pairs["word"].unique()
        pair_word_ids = pc.index_in(pairs["word"], vocabulary).to_numpy()
        sort_order = np.argsort(pair_word_ids)
        pairs_per_word = np.bincount(pair_word_ids)
        label_ids = pc.index_in(pairs["label"], genres["label"]).to_numpy()[sort_order]
        weights = pairs["weight"].to_numpy()[sort_order]
        costs = genres["cost"].to_numpy()
        end_offsets = pairs_per_word.cumsum()

        word_ids = pc.index_in(
            pc.list_flatten(documents["words"]), vocabulary
        ).fill_null(-1)
        doc_boundaries = (
            pc.list_value_length(documents["words"]).to_numpy().cumsum()[:-1]
        )
        predicted_ids = []
        for doc_word_ids in np.split(word_ids.to_numpy(), doc_boundaries):
            in_vocab_ids = doc_word_ids[doc_word_ids >= 0]
            lengths = pairs_per_word[in_vocab_ids]
            pair_indices = np.repeat(
                end_offsets[in_vocab_ids] - lengths.cumsum(), lengths
            ) + np.arange(lengths.sum())
            complement_scores = len(in_vocab_ids) * costs
            np.subtract.at(
                complement_scores, label_ids[pair_indices], weights[pair_indices]
            )
            predicted_ids.append(complement_scores.argmin())
        return result.append_column(
            "predicted_genre", genres["label"].take(predicted_ids)
        )

    return score_batch
