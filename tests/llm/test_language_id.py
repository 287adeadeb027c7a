"""Test language identification: held-out accuracy, calibrated rejection and character n-gram probabilities."""

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from factloom.llm import jobs
from factloom.llm.kneser_ney import Grams, KneserNey
from factloom.llm.language_id import LanguageIdentifier, train_language_identifier
from tests.comparing import assert_same_rows, collect_rows, read_table_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose

LABELLED_DOCS = [
    (seed, prose(seed, 20 + seed, lang), lang)
    for seed in range(100, 180)
    for lang in ("north", "south")
]


@pytest.fixture(scope="module")
def identifier(spark) -> LanguageIdentifier:
    return train_language_identifier(
        documents(spark, [*LABELLED_DOCS, *EDGE_CASE_ROWS])
    )


def identify_texts(spark, identifier: LanguageIdentifier, texts: list) -> list[dict]:
    rows = collect_rows(
        documents(spark, enumerate(texts)).select("doc_id", identifier.identify("text"))
    )
    return [prediction for _, prediction in sorted(rows)]


def test_job_is_accurate_on_held_out_documents(spark, warehouse):
    docs = {row["doc_id"]: row for row in read_table_rows(warehouse, "documents")}
    predictions = jobs.document_languages(spark, warehouse).toArrow().to_pylist()
    assert sorted(row["doc_id"] for row in predictions) == sorted(docs)
    for row in predictions:
        assert (
            row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
            and 0 <= row["score"] <= 1
        )
        assert (row["lang_pred"] == "und") == (
            not any(map(str.isalpha, docs[row["doc_id"]]["text"] or ""))
        )

    eval_rows = [
        row
        for row in predictions
        if row["held_out"] and row["lang_pred"] != "und" and docs[row["doc_id"]]["lang"]
    ]
    assert (
        np.mean([row["lang_pred"] == docs[row["doc_id"]]["lang"] for row in eval_rows])
        >= 0.98
    )
    assert np.mean([row["rejected"] for row in eval_rows]) <= 0.01


def test_held_out_labels_do_not_leak_into_predictions(spark, small_warehouse, tmp_path):
    docs_df = spark.read.parquet(f"{small_warehouse}/documents.parquet")
    relabelled_lang = F.expr("if(crc32(string(doc_id)) % 4 = 2, 'other', lang)")
    docs_df.withColumn("lang", relabelled_lang).repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(
        jobs.document_languages(spark, tmp_path),
        jobs.document_languages(spark, small_warehouse),
    )


def test_rejects_unknown_languages_and_accepts_known_ones(spark, identifier):
    languages = ["north", "south", "east", "west"] * 25
    predictions = identify_texts(
        spark,
        identifier,
        [prose(-seed, 30, lang) for seed, lang in enumerate(languages, 1000)],
    )
    predicted_langs = [None if row["rejected"] else row["lang"] for row in predictions]
    assert predicted_langs == ["north", "south", None, None] * 25
    assert all((row["score"] < 0.5) == row["rejected"] for row in predictions)


def test_accepts_short_and_mixed_language_texts(spark, identifier):
    texts = [prose(seed, 1 + seed % 3, "south") for seed in range(50)]
    texts += [
        f"{prose(seed, 60, 'south').upper()} 555-0100 {prose(seed, 8, 'west')}"
        for seed in range(20)
    ]
    assert {
        (row["lang"], row["rejected"])
        for row in identify_texts(spark, identifier, texts)
    } == {("south", False)}


def test_handles_edge_case_texts(spark, identifier):
    predictions = identify_texts(spark, identifier, [row[1] for row in EDGE_CASE_ROWS])
    undetermined = {
        "lang": "und",
        "score": 0.0,
        "cross_entropy": None,
        "rejected": True,
    }
    assert [predictions[i] for i in (0, 1, 2, -1)] == [undetermined] * 4
    assert (
        predictions[5]["lang"] == "north"
        and predictions[7] == predictions[8] == predictions[10]
    )


def test_untrained_identifier_predicts_und_and_rejects_only_texts_without_words(spark):
    untrained_identifier = train_language_identifier(
        documents(spark, [(1, "words", None), (2, "123", "north")])
    )
    predictions = identify_texts(spark, untrained_identifier, ["words", None])
    assert [(row["lang"], row["rejected"]) for row in predictions] == [
        ("und", False),
        ("und", True),
    ]


def test_sample_size_limits_model_size(spark):
    small_identifier = train_language_identifier(
        documents(spark, LABELLED_DOCS), order=9, total_bytes=8000
    )
    assert [language.name for language in small_identifier.languages] == [
        "north",
        "south",
    ]
    assert all(
        1000 < len(language.model.shares.keys) <= 9 * 4000
        for language in small_identifier.languages
    )


def test_duplicates_do_not_shrink_training_sample(spark):
    baseline, with_duplicates = (
        train_language_identifier(
            documents(spark, rows), bytes_per_language=40_000
        ).languages[0]
        for rows in (LABELLED_DOCS, [*LABELLED_DOCS, *[LABELLED_DOCS[0]] * 3000])
    )
    assert with_duplicates.calibration == baseline.calibration and np.isfinite(
        with_duplicates.calibration.strange
    )
    np.testing.assert_array_equal(
        with_duplicates.model.shares.keys, baseline.model.shares.keys
    )


def test_probabilities_match_interpolated_kneser_ney_formula():
    train_text = "abra cadabra abba barbara "
    eval_text = "cab arab zebra "
    counts = {
        3: Counter(
            ("  " + train_text)[start : start + 3] for start in range(len(train_text))
        )
    }
    for length in (2, 1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])

    def probability(ngram: str) -> float:
        if not ngram:
            return 2**-16
        ngram_counts = counts[len(ngram)]
        context_counts = [
            n for candidate, n in ngram_counts.items() if candidate[:-1] == ngram[:-1]
        ]
        n1, n2 = (list(ngram_counts.values()).count(n) + 1 for n in (1, 2))
        discount = n1 / (n1 + 2 * n2)
        backoff_prob = probability(ngram[1:])
        return (
            (
                max(ngram_counts[ngram] - discount, 0)
                + discount * len(context_counts) * backoff_prob
            )
            / sum(context_counts)
            if context_counts
            else backoff_prob
        )

    ngrams = Grams.of(["", "-- Cab, ARAB... 42 zebra", "?"], order=3)
    expected = np.mean(
        [
            -np.log2(probability(("  " + eval_text)[start : start + 3]))
            for start in range(len(eval_text))
        ]
    )
    model = KneserNey.fit(Grams.of([train_text], order=3))
    np.testing.assert_allclose(
        ngrams.means(model.bits(ngrams.distinct)), [0, expected, 0], rtol=1e-6
    )
