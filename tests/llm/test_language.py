"""Tests for language identification: accuracy on held-out texts and agreement with reference calculations."""

import random
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from seatwise.llm import language as identifier
from seatwise.llm.jobs import document_languages
from seatwise.llm.language import (
    BLOCK_CHARS,
    identify_languages,
    filter_by_language_confidence,
    train_language_model,
)
from tests.llm.documents import (
    make_empty_documents,
    make_edge_case_documents,
    get_edge_case_rows,
    make_documents,
    with_clashing_columns,
    make_random_words,
)
from tests.support import assert_same_rows, make_dataframe

LABELLED_TEXT_SCHEMA = "lang string, text string"
# Synthetic languages labelled with real codes. Languages in the same family differ in one of eight syllables.
SYLLABLES = {
    "da": "ska ne ro vi tu lem gor æb",
    "nb": "ska ne ro vi tu lem gor ej",
    "es": "que la dos mi ra ta bu ñi",
    "pt": "que la dos mi ra ta bu ão",
    "ru": "да не по ко ми ст ра ль",
    "xx": "zy xo wq ph yy kh oz ux",
}


def make_synthetic_text(language: str, seed: int, n_words: int = 40) -> str:
    rng = random.Random(f"{language}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (language, make_synthetic_text(language, seed))
        for language in SYLLABLES
        for seed in range(60)
    ]
    rows += [("da", make_synthetic_text("da", 0))] * 200 + [
        (None, "unlabelled"),
        ("es", None),
        ("zz", "123"),
    ]
    return train_language_model(
        make_dataframe(spark, rows, LABELLED_TEXT_SCHEMA), max_per_language=25
    )


def test_distinguishes_similar_languages_within_family(spark, model):
    assert model.languages == {
        "germanic": ["da", "nb"],
        "romance": ["es", "pt"],
        "slavic": ["ru"],
        "like xx": ["xx"],
    }
    held_out = [
        (language, make_synthetic_text(language, seed))
        for language in SYLLABLES
        for seed in range(100, 130)
    ]
    predictions = identify_languages(
        make_dataframe(spark, held_out, "truth string, text string"), model
    ).collect()
    assert all(
        row.lang_pred == row.truth and 0.5 < row.score <= 1 for row in predictions
    )


def test_clusters_many_unlisted_languages_into_families(spark):
    def make_text(language_index: int, seed: int) -> str:
        """Generate a text from three language-specific syllables and six shared by five consecutive languages."""
        rng = random.Random(f"{language_index} {seed}")
        syllables = [
            word[:3]
            for word in make_random_words(language_index // 5, 6)
            + make_random_words(1_000 + language_index, 3)
        ]
        return " ".join(
            "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(30)
        )

    def make_labelled_docs(seeds: range):
        return make_dataframe(
            spark,
            [(f"l{n:03d}", make_text(n, seed)) for n in range(200) for seed in seeds],
            LABELLED_TEXT_SCHEMA,
        )

    trained_model = train_language_model(make_labelled_docs(range(12)))
    families = list(trained_model.languages.values())
    assert (
        len(families) >= 17
        and max(map(len, families)) <= identifier.MAX_LEARNED_FAMILY_SIZE
    )
    assert (
        sum(len({int(label[1:]) // 5 for label in members}) for members in families)
        == 40
    )
    assert (
        sum(
            array.nbytes
            for classifiers in trained_model.pair_machines.values()
            for array in classifiers
        )
        < 200 * 70_000
    )
    assert (
        identify_languages(make_labelled_docs(range(100, 103)), trained_model)
        .filter("lang_pred = lang")
        .count()
        >= 0.98 * 600
    )


def test_assigns_unlisted_language_to_similar_family_without_merging_listed_families():
    angles = {"de": 0.0, "gsw": 0.1, "fr": 0.3, "qa": 2.0, "qb": 2.1}
    profiles = {
        label: np.array([np.cos(angle), np.sin(angle)])
        for label, angle in angles.items()
    }
    families = identifier.learn_families(
        dict.fromkeys(angles) | {"de": "germanic", "fr": "romance"}, profiles
    )
    assert list(families.values()) == [
        "germanic",
        "germanic",
        "romance",
        "like qa",
        "like qa",
    ]


def test_linear_svm_matches_projected_gradient_solution():
    rng = np.random.default_rng(2)
    points = rng.random((12, 5)).astype(np.float32)
    labels = rng.choice([-1, 1], 12)
    signed_points = points * labels[:, None]
    multipliers = np.zeros(12)
    for _ in range(50_000):
        multipliers = np.clip(
            multipliers + 0.05 * (1 - signed_points @ (multipliers @ signed_points)),
            0,
            identifier.ERROR_COST,
        )
    weights = identifier.fit_linear_svm(
        [((np.arange(5), point), int(label)) for point, label in zip(points, labels)],
        2_000,
    )
    assert (
        weights[:5] == pytest.approx(multipliers @ signed_points, abs=1e-3)
        and not weights[5:].any()
    )


def test_pairwise_voting_ranks_by_wins_then_margin_then_language_code():
    languages, (indices, values) = list("abcde"), identifier.make_featurizer()("word")
    for margins in [np.zeros(10), *np.random.default_rng(3).standard_normal((200, 10))]:
        classifiers = identifier.SparseClassifiers(
            np.full((10, 1), indices[0]), margins[:, None] / values[0]
        )
        voting_model = identifier.LanguageModel(
            {"f": languages}, np.zeros((identifier.N_FEATURES, 1)), {"f": classifiers}
        )
        margins_by_language = {language: [] for language in languages}
        for (first, second), margin in zip(combinations(languages, 2), margins):
            margins_by_language[first].append(margin)
            margins_by_language[second].append(-margin)
        rank_keys = [
            (sum(np.less(scores, 0)), sum(np.exp(-4 * np.array(scores))), language)
            for language, scores in margins_by_language.items()
        ]
        _, exp_loss, winner = min(rank_keys)
        assert voting_model.predictor()("word") == (
            "f",
            winner,
            pytest.approx(1 / (1 + exp_loss)),
        )


def test_prediction_uses_full_text_and_ignores_non_letters(spark, model):
    prefix = make_synthetic_text("ru", 1, BLOCK_CHARS // 4)
    texts = [
        f"{prefix} {make_synthetic_text('pt', 1, BLOCK_CHARS)}",
        None,
        "",
        "12 + 3 ☃ _",
        "𝒳",
    ]
    docs = with_clashing_columns(make_documents(spark, texts), "score")
    predictions = identify_languages(docs, model).orderBy("doc_id").collect()
    assert [row.lang_pred for row in predictions[:4]] == ["pt", "und", "und", "und"]
    assert [row.score for row in predictions[1:4]] == [0, 0, 0] and predictions[
        4
    ].lang_pred in SYLLABLES


def test_filter_preserves_columns_and_sets_language(spark, model):
    filtered = filter_by_language_confidence(
        make_edge_case_documents(spark), model, min_score=0
    )
    assert_same_rows(
        filtered.drop("lang"),
        [row[:2] + row[3:] for row in get_edge_case_rows(*range(3, 10))],
    )
    assert {row.lang for row in filtered.select("lang").collect()} <= set(SYLLABLES)


def test_empty_model_predicts_undetermined_and_only_drops_texts_without_letters(spark):
    empty_model = train_language_model(make_empty_documents(spark))
    assert_same_rows(
        identify_languages(make_documents(spark, ["word"]), empty_model).select(
            "lang_pred"
        ),
        [("und",)],
    )
    assert (
        filter_by_language_confidence(
            make_edge_case_documents(spark), empty_model
        ).count()
        == 7
    )


def test_accuracy_on_held_out_sample_documents(spark, sample_data):
    docs = pq.read_table(f"{sample_data}/documents.parquet").to_pydict()
    labels = dict(zip(docs["doc_id"], docs["lang"]))
    predictions = document_languages(spark, sample_data).collect()
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert len(predictions) == len(labels) and len(is_correct) > len(labels) / 5
    assert sum(is_correct) >= 0.98 * len(is_correct)
