import math
import random
import string
from collections import Counter

import pytest

from tests.llm.corpus import (
    SYLLABLES,
    evaluate_text_column,
    make_df,
    make_df_from_texts,
    generate_text,
    read_parquet_rows,
)
from weighbridge.llm.language_id import (
    filter_by_language,
    predict_language,
    train_language_classifier,
)
from weighbridge.llm.queries import document_languages


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        (i, generate_text(i, 60, lang), lang) for lang in SYLLABLES for i in range(10)
    ]
    return train_language_classifier(
        make_df(
            spark, [*rows, (0, "no label", None), (0, None, "xx"), (0, "123", "yy")]
        )
    )


def test_held_out_accuracy(spark, data):
    labels = {doc["doc_id"]: doc["lang"] for doc in read_parquet_rows(data)}
    predictions = document_languages(spark, data).collect()
    correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert (
        len(predictions) == len(labels)
        and 0.28 < len(correct) / len(predictions) < 0.39
    )
    assert sum(correct) > 0.98 * len(correct) and all(
        0 <= row.score <= 1 for row in predictions
    )


def test_scores_match_naive_bayes_on_unhashed_ngrams(spark):
    def ngrams(text):
        padded = f"   {text}   "
        return [
            gram
            for i in range(len(text) + 3)
            for n in range(1, 5)
            if (gram := padded[i : i + n]).strip()
        ]

    texts = {"a": ["ab ab", "ba"], "b": ["bc cb"]}
    counts = {
        lang: Counter(gram for text in texts[lang] for gram in ngrams(text))
        for lang in texts
    }
    vocab = counts["a"] + counts["b"]
    joint = {
        lang: len(texts[lang])
        * math.prod(
            (freqs[g] + 0.1) / (freqs.total() + 0.1 * len(vocab))
            for g in ngrams("b a c")
            if g in vocab
        )
        ** 0.25
        for lang, freqs in counts.items()
    }
    model = train_language_classifier(
        make_df(spark, [(0, text, lang) for lang in texts for text in texts[lang]])
    )
    (prediction,) = evaluate_text_column(
        spark, ["B, a... C"], predict_language("text", model)
    )
    assert tuple(prediction) == (
        max(joint, key=joint.get),
        pytest.approx(max(joint.values()) / sum(joint.values())),
    )


def test_texts_without_letters_are_undetermined_and_unknown_scripts_score_low(
    spark, classifier
):
    assert classifier.languages == ["de", "en", "ru"]
    texts = [
        None,
        "",
        "12 ... 😀 \u0301",
        "这是中文",
        generate_text(99, 5, "ru").upper(),
        generate_text(99, 200_000, "de"),
    ]
    predictions = evaluate_text_column(
        spark, texts, predict_language("text", classifier)
    )
    assert [tuple(row) for row in predictions[:3]] == [("und", 0.0)] * 3
    assert (
        predictions[3].language in classifier.languages and predictions[3].score < 0.3
    )
    assert [(row.language, round(row.score, 2)) for row in predictions[4:]] == [
        ("ru", 1.0),
        ("de", 1.0),
    ]
    docs = make_df_from_texts(spark, texts)
    assert sorted(
        row.doc_id for row in filter_by_language(docs, classifier).collect()
    ) == [4, 5]
    assert [
        row.doc_id
        for row in filter_by_language(docs, classifier, languages=["de"]).collect()
    ] == [5]


def test_prediction_is_independent_of_adjacent_rows(spark, classifier):
    docs = make_df_from_texts(
        spark, ["er", generate_text(1, 9, "ru"), "er", "", "er"]
    ).coalesce(1)
    rows = docs.select("text", predict_language("text", classifier)).collect()
    assert len({prediction for text, prediction in rows if text == "er"}) == 1


def test_tied_scores_and_empty_training_set(spark):
    ambiguous_docs = make_df(spark, [(1, "alike", "b"), (2, "alike", "a")])
    for train_docs, expected in (
        (ambiguous_docs, ("a", 0.5)),
        (ambiguous_docs.limit(0), ("und", 0.0)),
    ):
        (prediction,) = evaluate_text_column(
            spark,
            ["alike"],
            predict_language("text", train_language_classifier(train_docs)),
        )
        assert tuple(prediction) == expected


def test_rejects_unseen_languages_and_gibberish_but_keeps_held_out_documents(
    spark, data
):
    unknown_texts = [
        "Wczoraj poszliśmy do sklepu po chleb i mleko, a potem długo czekaliśmy na autobus.",
        "Saya pergi ke pasar untuk membeli sayur dan buah segar setiap pagi.",
        "xqzv kjwq zzxp qqvk",
        "a" * 200,
    ]
    docs = spark.read.parquet(f"{data}/documents.parquet")
    model = train_language_classifier(docs.filter("doc_id % 2 = 0"))
    held_out = docs.filter("doc_id % 2 = 1")
    assert all(
        row.score < 0.3
        for row in evaluate_text_column(
            spark, unknown_texts, predict_language("text", model)
        )
    )
    assert filter_by_language(held_out, model).count() >= 0.99 * held_out.count()


def test_classifies_300_languages_with_bounded_model_size(spark):
    def generate_language_text(language, seed):
        syllables = [
            "".join(
                random.Random(f"{language} {i}").choices(string.ascii_lowercase, k=2)
            )
            for i in range(8)
        ]
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(40))

    rows = [
        (0, generate_language_text(language, seed), f"l{language:03d}")
        for language in range(300)
        for seed in range(3)
    ]
    model = train_language_classifier(
        make_df(spark, rows).coalesce(2), model_cells=60_000
    )
    assert len(model.languages) == 300 and len(model.values) <= 60_000
    texts = [generate_language_text(language, 9) for language in range(300)]
    assert [
        row.language
        for row in evaluate_text_column(spark, texts, predict_language("text", model))
    ] == model.languages
    assert filter_by_language(make_df_from_texts(spark, texts), model).count() == 300
