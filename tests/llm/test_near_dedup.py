"""Tests for near-duplicate detection against a brute-force all-pairs comparison."""

import random
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from seatwise.llm import hidden_links
from seatwise.llm.jobs import near_duplicate_groups
from seatwise.llm.minhash import MinHashRule
from seatwise.llm.near_dedup import drop_near_duplicates, near_duplicates
from seatwise.llm.overlap import symmetric_difference_lower_bound, parity_bitmap
from tests.llm.documents import (
    LARGE_DATA_SETTINGS,
    make_templated_texts,
    make_empty_documents,
    make_edge_case_documents,
    get_edge_case_rows,
    make_documents,
    make_random_words,
)
from tests.support import assert_same_rows, make_dataframe


def brute_force_dedup(texts: dict[int, str | None], shingle_words: int) -> list[tuple]:
    def get_shingles(text: str | None) -> set[tuple]:
        words = (text or "").encode().lower().split()
        return {
            tuple(words[start : start + shingle_words])
            for start in range(max(len(words) - shingle_words + 1, 1))
        } - {()}

    shingle_sets = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (a, left), (b, right) in combinations(shingle_sets.items(), 2):
        if left and 5 * min(len(left), len(right)) >= 4 * max(len(left), len(right)):
            if 9 * len(left & right) >= 4 * (len(left) + len(right)):
                merged = components[a] | components[b]
                components.update(dict.fromkeys(merged, merged))
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            min(components[doc_id]),
            doc_id == min(components[doc_id]),
        )
        for doc_id in shingle_sets
    ]


def make_adversarial_texts() -> list[str | None]:
    """Generate a transitive chain, a cluster straddling the threshold, duplicates, a shared passage and borderline pairs."""
    rng = random.Random(1)
    chain = make_random_words(1, 200)
    cluster_base = make_random_words(2, 100)
    passage = make_random_words(3, 70)
    borderline = make_random_words(4, 101)
    word_lists = [chain[start : start + 100] for start in range(0, 100, 8)]
    for seed in range(100):
        replacements = dict(
            zip(
                rng.sample(range(100), rng.randint(2, 8)),
                make_random_words(100 + seed, 8),
            )
        )
        word_lists.append(
            [replacements.get(index, word) for index, word in enumerate(cluster_base)]
        )
    word_lists += [make_random_words(5, 30)] * 80 + [
        passage + make_random_words(300 + seed, rng.randint(6, 25))
        for seed in range(60)
    ]
    word_lists += [
        borderline,
        borderline[:81],
        make_random_words(6, 101),
        make_random_words(6, 80),
    ]
    texts = [" ".join(words) for words in word_lists]
    texts += [None, "", " ", "Word", "word\n", "É", "é", "a\xa0b", "a b", "A\x0bB"]
    rng.shuffle(texts)
    return texts


SINGLE_BUCKET_RULE = MinHashRule(shingle_words=1, bands=1, band_rows=1)


def make_bucket_collision_texts() -> list[str]:
    """Return a dissimilar text followed by two near duplicates, all hashing to the same single LSH bucket."""
    common_words = make_random_words(7, 50)
    min_hash_word = min(
        common_words, key=lambda word: SINGLE_BUCKET_RULE.shingles(word.encode())[0]
    )
    return [
        min_hash_word,
        " ".join([*common_words, "x"]),
        " ".join([*common_words, "y"]),
    ]


@pytest.fixture(scope="module")
def runs(spark, sample_data) -> Iterator[dict[str, Future]]:
    """Run the deduplication jobs under test concurrently, since each spends most of its time waiting."""
    large_data_session = spark.newSession()
    for key, value in LARGE_DATA_SETTINGS.items():
        large_data_session.conf.set(key, value)
    jobs = {
        "as_if_large": lambda: near_duplicates(
            make_documents(large_data_session, make_adversarial_texts()),
            MinHashRule(shingle_words=2),
        ),
        "small": lambda: near_duplicates(
            make_documents(spark, make_adversarial_texts()),
            MinHashRule(shingle_words=2),
        ),
        "hidden": lambda: near_duplicates(
            make_documents(spark, make_bucket_collision_texts()), SINGLE_BUCKET_RULE
        ),
        "sample": lambda: near_duplicate_groups(spark, sample_data),
        "odd": lambda: near_duplicates(make_edge_case_documents(spark)),
        "odd_kept": lambda: drop_near_duplicates(make_edge_case_documents(spark)),
        "empty": lambda: near_duplicates(make_empty_documents(spark)),
    }
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(lambda job: job().toArrow(), job)
        for name, job in jobs.items()
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", ["small", "as_if_large"])
def test_components_match_brute_force(runs, name):
    assert_same_rows(
        runs[name].result(),
        brute_force_dedup(dict(enumerate(make_adversarial_texts())), 2),
    )


def test_links_near_duplicates_when_bucket_representative_matches_neither(runs):
    assert (
        len(
            {
                SINGLE_BUCKET_RULE.bucketer()(
                    SINGLE_BUCKET_RULE.shingles(text.encode())
                )[0]
                for text in make_bucket_collision_texts()
            }
        )
        == 1
    )
    assert_same_rows(
        runs["hidden"].result(), [(0, 1, 0, True), (1, 51, 1, True), (2, 51, 1, False)]
    )


@pytest.mark.parametrize("size", [9, 90, 900])
def test_signature_agreement_estimates_jaccard_regardless_of_empty_bins(size):
    rule = MinHashRule(shingle_words=1)
    compute_signature = rule.signer()

    def compute_agreement(vocabulary: list[str]) -> float:
        left, right = (
            compute_signature(rule.shingles(" ".join(words).encode()))
            for words in (vocabulary[:size], vocabulary[-size:])
        )
        return np.mean(left == right)

    assert np.mean(
        [
            compute_agreement(make_random_words(seed, size * 10 // 9))
            for seed in range(60)
        ]
    ) == pytest.approx(0.8, abs=0.015)


def test_reports_all_edge_case_rows_without_grouping_empty_texts(runs):
    shingle_counts = [
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 1),
        (5, 2),
        (5, 1),
        (None, 2),
        (6, 1),
        (7, 44_996),
    ]
    expected = [
        (doc_id, n_shingles, doc_id, True) for doc_id, n_shingles in shingle_counts
    ] + [(5, 2, 5, False)]
    assert_same_rows(runs["odd"].result(), expected)
    assert_same_rows(
        runs["odd_kept"].result(), get_edge_case_rows(0, 1, 2, 3, 4, 6, 7, 8, 9)
    )


def test_empty_input_has_no_duplicates(runs):
    assert runs["empty"].result().num_rows == 0


def test_job_matches_brute_force_on_sample_data(runs, sample_data):
    docs = pq.read_table(f"{sample_data}/documents.parquet").to_pydict()
    assert_same_rows(
        runs["sample"].result(),
        brute_force_dedup(dict(zip(docs["doc_id"], docs["text"])), 2),
    )


@given(st.sets(st.integers(0, 400)), st.sets(st.integers(0, 400)), st.integers(0, 300))
def test_bitmap_lower_bound_never_exceeds_symmetric_difference(left, right, n_shared):
    left, right = (values | set(range(n_shared)) for values in (left, right))
    bitmaps = [
        parity_bitmap(SINGLE_BUCKET_RULE.shingles(" ".join(map(str, values)).encode()))
        for values in (left, right)
    ]
    assert symmetric_difference_lower_bound(*bitmaps) <= len(left ^ right)


def test_templated_texts_near_threshold_are_compared_in_tiles_not_pairs(
    spark, monkeypatch
):
    texts = make_templated_texts(400, n_fields=24)
    input_row_counts = []
    original_links = hidden_links._links
    monkeypatch.setattr(
        hidden_links, "TILE_SHINGLES", 100 * hidden_links.MIN_DOC_TILE_SHINGLES
    )
    monkeypatch.setattr(hidden_links, "PASS_GROWTH", 3)
    monkeypatch.setattr(
        hidden_links,
        "_links",
        lambda *args: input_row_counts.append(args[0].count()) or original_links(*args),
    )
    expected = brute_force_dedup(dict(enumerate(texts)), 2)
    assert_same_rows(
        near_duplicates(make_documents(spark, texts), MinHashRule(shingle_words=2)),
        expected,
    )
    assert 30 < sum(not is_canonical for *_, is_canonical in expected) < 370
    assert len(input_row_counts) == 2 and sum(input_row_counts) < 20 * len(texts)


def test_exact_search_alone_finds_all_links_across_set_sizes(spark, monkeypatch):
    rng = random.Random(5)
    vocabularies = [
        make_random_words(seed, 14 + 3 * seed) + make_random_words(99, 4)
        for seed in range(12)
    ]
    word_lists = [
        rng.sample(vocabulary, round(len(vocabulary) * rng.uniform(0.6, 0.92)))
        for vocabulary in rng.choices(vocabularies, k=400)
    ]
    texts = dict(enumerate(map(" ".join, word_lists)))
    rows = [
        (key, key, SINGLE_BUCKET_RULE.shingles(text.encode()).view(np.int64))
        for key, text in texts.items()
    ]
    shingle_sets = make_dataframe(
        spark, rows, "key long, component long, shingles array<long>"
    )
    monkeypatch.setattr(
        hidden_links, "TILE_SHINGLES", 4 * hidden_links.MIN_DOC_TILE_SHINGLES
    )
    expected = [
        (key, component)
        for key, _, component, is_canonical in brute_force_dedup(texts, 1)
        if not is_canonical
    ]
    assert_same_rows(
        hidden_links.complete_components(
            shingle_sets.drop("shingles").limit(0), shingle_sets, SINGLE_BUCKET_RULE
        ),
        expected,
    )
    assert 50 < len(expected) < 350
