"""Test that genre scoring uses bounded-size batches and that batching does not affect results."""

from collections import Counter
from math import log
from random import Random

from pyspark.sql.functions import spark_partition_id

from playtally import schemas
from playtally.models.genres import predict_genres
from playtally.scaling import sizing
from tests.support import assert_rows_equal, make_df, rows


def objects(spark, docs):
    bodies = (
        f"<a><genre>{genre}</genre><b>{' '.join(words)}</b></a>"
        for genre, words in docs
    )
    records = [("b", f"{n}.xml", body.encode()) for n, body in enumerate(bodies)]
    return make_df(spark, records, schemas.OBJECTS)


def predict_complement_naive_bayes(labelled_docs, words):
    pair_counts = Counter(
        (genre, word) for genre, doc_words in labelled_docs for word in {"", *doc_words}
    )
    word_counts = Counter(word for _, word in pair_counts.elements())
    genre_totals = Counter(genre for genre, _ in pair_counts.elements())

    def complement_log_likelihood(genre):
        complement_total = word_counts.total() + len(word_counts) - genre_totals[genre]
        return sum(
            log((word_counts[w] + 1 - pair_counts[genre, w]) / complement_total)
            for w in {"", *words}
            if w in word_counts
        )

    return min(sorted(genre_totals), key=complement_log_likelihood)


def test_small_batches_match_single_batch_predictions(spark, monkeypatch):
    rng = Random(0)
    vocabulary = [f"w{n}" for n in range(60)]
    genres = rng.choices(["Drama", "Kids", "Épico", ""], [5, 2, 1, 2], k=400)
    docs = [
        (genre, [f"own{n}", *rng.sample(vocabulary, 8)])
        for n, genre in enumerate(genres)
    ]
    single_batch_rows = rows(predict_genres(objects(spark, docs)))
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)
    batched_rows = rows(
        predict_genres(objects(spark, docs)).select("*", spark_partition_id())
    )

    assert max(Counter(row[-1] for row in batched_rows).values()) < len(docs) / 5
    assert_rows_equal([row[:-1] for row in batched_rows], single_batch_rows)
    labelled_docs = [doc for doc in docs if doc[0]]
    assert {
        key: predicted for _, key, genre, predicted in single_batch_rows if not genre
    } == {
        f"{n}.xml": predict_complement_naive_bayes(labelled_docs, words)
        for n, (genre, words) in enumerate(docs)
        if not genre
    }


def test_predicts_null_without_labelled_documents(spark):
    assert_rows_equal(
        predict_genres(objects(spark, [("", ["word"])])), [("b", "0.xml", None, None)]
    )
