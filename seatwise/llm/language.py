"""Hierarchical language identification: predict the family, then the language within it.

A one-vs-rest linear support vector machine (SVM) per family selects the family. Within it, a one-vs-one SVM per
language pair uses only the features that separate those two, and the language with the most votes is chosen. All
classifiers share the same features: hashed character n-grams of the full text. Predictions depend only on the text.

Languages not listed in ``FAMILIES`` are clustered into families by text similarity. Those families are small, so the
number of classifiers grows linearly with the number of languages. Pairwise classifiers keep only their
largest-magnitude weights, and a model takes about 70 KB per language.
"""

import re
import unicodedata
import zlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    isnotnull,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from seatwise.llm.corpus import strings, text_or_empty
from seatwise.operators.columns import named
from seatwise.workspace import (
    materialize_compact,
    scratch_scope,
    repartition_across_cores,
)

UNDETERMINED = "und"
# ISO 639-1 codes by language family.
FAMILIES = {
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "indo-iranian": ("bn", "fa", "gu", "hi", "mr", "ne", "pa", "ps", "ur"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
    "semitic": ("am", "ar", "he", "mt"),
    "austronesian": ("id", "jv", "ms", "su", "tl"),
}
MAX_LEARNED_FAMILY_SIZE = 12

MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 14
N_FEATURES = 1 << FEATURE_BITS
# 2^32 divided by the golden ratio: an odd multiplier that mixes every input bit into the high bits.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
BLOCK_CHARS = 1 << 18
WEIGHTS_PER_PAIR = 2_048
# Minimum sample quota per language, regardless of how many languages share a class.
MIN_QUOTA = 10
MAX_EXCERPT_WORDS = 12
ERROR_COST = 10.0
EPOCHS = 12
# Logistic slope for converting a margin to a confidence score: a margin of 1 maps to 0.98.
CONFIDENCE_SLOPE = 4.0
CLASSIFIER_KEYS = ("family", "first", "second")

Features = tuple[np.ndarray, np.ndarray]


class SparseClassifiers(NamedTuple):
    """Sparse linear classifiers, stored as one row of feature indices (``places``) and ``weights`` per classifier."""

    places: np.ndarray
    weights: np.ndarray

    def margins(self, features: Features) -> np.ndarray:
        """Return each classifier's signed margin for a feature vector."""
        dense = np.zeros(N_FEATURES, np.float32)
        dense.put(*features)
        return np.einsum("ij,ij->i", dense.take(self.places), self.weights)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model holding each family's ``languages``, one-vs-rest weight column and pairwise classifiers."""

    languages: dict[str, list[str]]
    family_weights: np.ndarray
    pair_machines: dict[str, SparseClassifiers]

    def predictor(self) -> Callable[[str], tuple[str | None, str, float]]:
        """Return a function that predicts a text's family, language and joint confidence. Build it once per task."""
        featurize = make_featurizer()
        families = list(self.languages)
        pair_indices = {
            family: np.triu_indices(len(members), 1)
            for family, members in self.languages.items()
        }

        def predict(text: str) -> tuple[str | None, str, float]:
            if not families or not any(map(str.isalpha, text)):
                return None, UNDETERMINED, 0.0
            indices, values = features = featurize(text)
            margins = values @ self.family_weights.take(indices, axis=0)
            family = families[margins.argmax()]
            family_normalizer = np.exp(
                CONFIDENCE_SLOPE / 2 * (margins - margins.max())
            ).sum()
            members = self.languages[family]
            pair_margins = np.zeros((len(members), len(members)))
            pair_margins[pair_indices[family]] = self.pair_machines[family].margins(
                features
            )
            pair_margins = pair_margins - pair_margins.T
            language_normalizers = np.exp(-CONFIDENCE_SLOPE * pair_margins).sum(axis=1)
            best_index = np.lexsort(
                (language_normalizers, (pair_margins < 0).sum(axis=1))
            )[0]
            return (
                family,
                members[best_index],
                float(1 / (family_normalizer * language_normalizers[best_index])),
            )

        return predict


def train_language_model(
    docs: DataFrame,
    max_per_language: int = 500,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    *,
    label_col: str = "lang",
    text_col: str = "text",
) -> LanguageModel:
    """Train on up to ``max_per_language`` distinct texts, sampled by hash, for each language in ``label_col``.

    Any number and format of labels is supported; a tag such as ``pt-BR`` belongs to the family that lists ``pt``. Rows
    with a null label or no letters are ignored, and texts are deduplicated. If no valid rows remain, the model is
    empty. Classifiers are fitted in parallel, each on about ``max_per_language`` texts per class.
    """
    labelled = docs.select(
        named(label_col).cast("string").alias("label"),
        text_or_empty(text_col).alias("text"),
    )
    labelled = labelled.filter(isnotnull("label") & col("text").rlike(r"\p{L}"))
    labelled = labelled.withColumn(
        "draw", shiftrightunsigned(xxhash64("text"), 1) / float(1 << 63)
    )
    text_counts = dict(
        labelled.groupBy("label").agg(approx_count_distinct("draw")).collect()
    )
    if not text_counts:
        return LanguageModel({}, np.zeros((N_FEATURES, 0), np.float32), {})
    family_lookup = {
        language: family for family, members in families.items() for language in members
    }
    family_by_label = {
        label: family_lookup.get(
            label, family_lookup.get(re.split("[-_]", label.lower())[0])
        )
        for label in sorted(text_counts)
    }
    with scratch_scope() as scratch:
        sample = _sample_per_language(labelled, text_counts, max_per_language)
        if None in family_by_label.values():
            sample = materialize_compact(sample)
            family_by_label = learn_families(
                family_by_label, _compute_language_profiles(sample)
            )
        languages: dict[str, list[str]] = {}
        for label, family in family_by_label.items():
            languages.setdefault(family, []).append(label)
        model = _fitted(sample, languages, max_per_language)
        scratch.keep_only()
    return model


def learn_families(
    family_by_label: Mapping[str, str | None], profiles: Mapping[str, np.ndarray]
) -> dict[str, str]:
    """Assign a family to each language without one by clustering the unit-length profile vectors.

    Neighbours with above-average cosine similarity are merged, most similar first, up to ``MAX_LEARNED_FAMILY_SIZE``.
    Two predefined families are never merged. A new family is named ``like <label>`` after its first language.
    """
    labels = list(family_by_label)
    vectors = np.array([profiles[label] for label in family_by_label], float)
    similarity = vectors @ vectors.T
    mean_similarity = (similarity.sum() - similarity.trace()) / max(
        similarity.size - len(labels), 1
    )
    neighbours = np.argsort(-similarity, axis=1, kind="stable")[
        :, :MAX_LEARNED_FAMILY_SIZE
    ]
    family_names = np.array(
        [family or f"like {label}" for label, family in family_by_label.items()], object
    )
    predefined = set(family_by_label.values())
    for relative_distance, i, j in sorted(
        (mean_similarity - similarity[a, b], a, b)
        for a, row in enumerate(neighbours)
        for b in row
    ):
        target, source = sorted(
            family_names[[i, j]], key=lambda name: (name not in predefined, name)
        )
        merge_mask = (family_names == target) | (family_names == source)
        if (
            relative_distance < 1e-9
            and source not in predefined
            and merge_mask.sum() <= MAX_LEARNED_FAMILY_SIZE
        ):
            family_names[merge_mask] = target
    return dict(zip(labels, family_names))


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_family``, ``lang_pred`` and ``score``, a confidence from 0 to 1, in one pass without a shuffle.

    Texts that are null or have no letters get a null family, ``und`` and 0, as do all texts if the model is empty.
    Long texts are processed in full, block by block. Rows are scored independently, so duplicates get the same result.
    Ties in pairwise votes are broken by larger margins, then by first language code. Empty input returns no rows.
    """
    result_type = pa.struct(
        {"lang_family": pa.string(), "lang_pred": pa.string(), "score": pa.float64()}
    )

    @arrow_udf("lang_family string, lang_pred string, score double")
    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predict = model.predictor()
        for texts in batches:
            yield pa.array([predict(text) for text in strings(texts)], result_type)

    # Marked nondeterministic only to stop Spark from evaluating the UDF twice when the result is filtered downstream.
    predictions = docs.withColumn(
        "score", predict_batches.asNondeterministic()(text_or_empty(text_col))
    )
    return predictions.withColumns(
        {name: col("score")[name] for name in result_type.names}
    )


def filter_by_language_confidence(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    *,
    label_col: str = "lang",
    text_col: str = "text",
) -> DataFrame:
    """Keep documents with a confidence of at least ``min_score`` and write the predicted language to ``label_col``.

    Texts that are null or have no letters are always dropped. If the model is empty, all other rows are kept unchanged.
    """
    if not model.languages:
        return docs.filter(text_or_empty(text_col).rlike(r"\p{L}"))
    aliases = [f"column_{position}" for position in range(len(docs.columns))]
    label_alias, text_alias = (
        aliases[docs.columns.index(name)] for name in (label_col, text_col)
    )
    predictions = identify_languages(docs.toDF(*aliases), model, text_col=text_alias)
    filtered = predictions.filter(
        isnotnull("lang_family") & (col("score") >= min_score)
    )
    return (
        filtered.withColumn(label_alias, col("lang_pred"))
        .select(aliases)
        .toDF(*docs.columns)
    )


def _sample_per_language(
    labelled: DataFrame, text_counts: Mapping[str, int], sample_size: int
) -> DataFrame:
    """Sample and ``rank`` the distinct texts with the lowest hash values (``draw``) for each language.

    A pre-filter limits the shuffle to about twice as many texts as needed.
    """
    sampling_rates = pa.table(
        {
            "label": list(text_counts),
            "chance": [(2 * sample_size + 20) / n for n in text_counts.values()],
        }
    )
    candidates = labelled.join(
        broadcast(labelled.sparkSession.createDataFrame(sampling_rates)), "label"
    ).filter("draw <= chance")
    rank = row_number().over(Window.partitionBy("label").orderBy("draw"))
    return (
        candidates.dropDuplicates(["label", "draw"])
        .withColumn("rank", rank)
        .filter(col("rank") <= sample_size)
    )


def _compute_language_profiles(sample: DataFrame) -> dict[str, np.ndarray]:
    """Compute the L2-normalized mean feature vector of each language."""
    featurize = make_featurizer()

    def compute_profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(N_FEATURES)
        for batch in batches:
            for indices, values in map(featurize, strings(batch["text"])):
                total[indices] += values
        profile = (total / np.linalg.norm(total)).astype(np.float16)
        yield pa.record_batch(
            {"label": batch["label"][:1], "profile": [profile.tobytes()]}
        )

    profiles = (
        repartition_across_cores(sample, "label")
        .groupBy("label")
        .applyInArrow(compute_profile, "label string, profile binary")
    )
    return {
        label: np.frombuffer(profile, np.float16)
        for label, profile in profiles.collect()
    }


def _fitted(
    sample: DataFrame, languages: dict[str, list[str]], samples_per_class: int
) -> LanguageModel:
    featurize = make_featurizer()

    def fit_classifier(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        classifier_key = [part.as_py() for part in key]
        examples_by_key = {}
        for batch in batches:
            for text_hash, sign, text in zip(
                batch["draw"].to_pylist(),
                batch["sign"].to_pylist(),
                strings(batch["text"]),
            ):
                examples_by_key[text_hash, sign] = [
                    (featurize(variant), sign)
                    for variant in (text, _extract_excerpt(text))
                ]
        examples = [
            example
            for example_key in sorted(examples_by_key)
            for example in examples_by_key[example_key]
        ]
        indices, weights = (
            _fit_sparse_svm(examples)
            if classifier_key[-1]
            else (np.zeros(0), fit_linear_svm(examples))
        )
        yield pa.record_batch(
            {
                "contest": [classifier_key],
                "places": [indices.tobytes()],
                "weights": [weights.tobytes()],
            }
        )

    def stack_buffers(buffers: list[bytes], dtype: type, width: int) -> np.ndarray:
        return np.frombuffer(b"".join(buffers), dtype).reshape(-1, width)

    grouped_examples = repartition_across_cores(
        _build_pairwise_examples(sample, languages, samples_per_class), *CLASSIFIER_KEYS
    ).groupBy(*CLASSIFIER_KEYS)
    classifiers = {family: [] for family in languages}
    family_names = list(languages)
    for classifier in sorted(
        grouped_examples.applyInArrow(
            fit_classifier, "contest array<long>, places binary, weights binary"
        ).collect()
    ):
        classifiers[family_names[classifier.contest[0]]].append(classifier)
    family_weights = stack_buffers(
        [one_vs_rest.weights for one_vs_rest, *_ in classifiers.values()],
        np.float32,
        N_FEATURES,
    )
    pair_classifiers = {
        family: SparseClassifiers(
            stack_buffers([pair.places for pair in pairs], np.uint16, WEIGHTS_PER_PAIR),
            stack_buffers(
                [pair.weights for pair in pairs], np.float32, WEIGHTS_PER_PAIR
            ),
        )
        for family, (_, *pairs) in classifiers.items()
    }
    return LanguageModel(
        languages, np.ascontiguousarray(family_weights.T), pair_classifiers
    )


def _build_pairwise_examples(
    sample: DataFrame, languages: dict[str, list[str]], samples_per_class: int
) -> DataFrame:
    """Emit each text once per classifier trained on it, with its class label in ``sign``.

    A classifier separates the ``first`` and ``second`` members of a ``family``. If both are 0, it is that family's
    one-vs-rest classifier.
    """

    def compute_quota(n_languages: int) -> int:
        return max(MIN_QUOTA, -(-samples_per_class // max(n_languages, 1)))

    family_sizes = list(map(len, languages.values()))
    language_metadata = [
        {
            "label": label,
            "own": family_index,
            "member": member_index,
            "size": len(members),
            "quota": compute_quota(len(members)),
        }
        for family_index, members in enumerate(languages.values())
        for member_index, label in enumerate(members)
    ]
    negative_quotas_expr = f"array({', '.join(str(compute_quota(len(language_metadata) - size)) for size in family_sizes)})"
    one_vs_rest_expr = f"""transform(
        filter(sequence(0L, {len(family_sizes) - 1}), family -> rank <= IF(family = own, quota, {negative_quotas_expr}[family])),
        family -> named_struct('family', family, 'first', 0L, 'second', 0L, 'sign', IF(family = own, 1, -1))
    )"""
    one_vs_one_expr = """transform(
        array_remove(sequence(0, size - 1), member),
        rival -> named_struct(
            'family', own, 'first', least(member, rival), 'second', greatest(member, rival),
            'sign', IF(member < rival, 1, -1)
        )
    )"""
    joined = sample.join(
        broadcast(
            sample.sparkSession.createDataFrame(pa.Table.from_pylist(language_metadata))
        ),
        "label",
    )
    return joined.selectExpr(
        "draw", "text", f"inline(concat({one_vs_rest_expr}, {one_vs_one_expr}))"
    )


def _extract_excerpt(text: str) -> str:
    """Extract a few consecutive words as data augmentation, to keep the classifiers accurate on short texts."""
    words = text.split()
    text_hash = zlib.crc32(text.encode())
    start, length = divmod(text_hash, MAX_EXCERPT_WORDS)
    return " ".join(words[start % len(words) :][: length + 1])


def fit_linear_svm(
    examples: list[tuple[Features, int]], epochs: int = EPOCHS
) -> np.ndarray:
    """Fit weights that minimize L2-regularized hinge loss, using dual coordinate descent (Hsieh et al., 2008)."""
    weights = np.zeros(N_FEATURES, np.float32)
    alphas = [0.0] * len(examples)
    squared_norms = [float(values @ values) or 1.0 for (_, values), _ in examples]
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for i in rng.permutation(len(examples)):
            (indices, values), sign = examples[i]
            unclipped_alpha = (
                alphas[i]
                + (1 - sign * float(values @ weights.take(indices))) / squared_norms[i]
            )
            if step := min(max(unclipped_alpha, 0.0), ERROR_COST) - alphas[i]:
                alphas[i] += step
                weights[indices] += step * sign * values
    return weights


def _fit_sparse_svm(examples: list[tuple[Features, int]]) -> Features:
    """Fit an SVM, refit on the features with the largest absolute weights, and return their indices and weights."""
    top_indices = np.sort(
        np.argsort(np.abs(fit_linear_svm(examples)), kind="stable")[-WEIGHTS_PER_PAIR:]
    )
    is_selected = np.isin(np.arange(N_FEATURES), top_indices)
    pruned_examples = [
        ((indices[is_selected[indices]], values[is_selected[indices]]), sign)
        for (indices, values), sign in examples
    ]
    return top_indices.astype(np.uint16), fit_linear_svm(pruned_examples)[top_indices]


def make_featurizer() -> Callable[[str], Features]:
    """Return a function that maps a text to sparse feature indices and values.

    The values are square roots of relative n-gram frequencies, so the vector has unit L2 norm.
    """
    is_letter = np.array(
        [
            unicodedata.category(chr(code_point))[0] in "LM"
            for code_point in range(0x10000)
        ]
        + [True]
    )

    def featurize(text: str) -> Features:
        padded = f" {text.lower()} "
        counts = np.zeros(N_FEATURES, np.int64)
        for start in range(0, len(padded), BLOCK_CHARS):
            code_points = np.frombuffer(
                padded[start : start + BLOCK_CHARS].encode("utf-32-le"), "<u4"
            )
            letter_mask = is_letter.take(code_points, mode="clip")
            # Collapse each run of digits, punctuation and whitespace into a single space.
            code_points = np.where(letter_mask, code_points, np.uint32(ord(" ")))[
                letter_mask | np.concatenate([[True], letter_mask[:-1]])
            ]
            ngram_hashes = [code_points * HASH_MULTIPLIER]
            for offset in range(1, MAX_NGRAM_LENGTH):
                ngram_hashes.append(
                    (ngram_hashes[-1][:-1] + code_points[offset:]) * HASH_MULTIPLIER
                )
            counts += np.bincount(
                np.concatenate(ngram_hashes) >> (32 - FEATURE_BITS),
                minlength=N_FEATURES,
            )
        indices = np.flatnonzero(counts > 0)
        nonzero_counts = counts[indices].astype(np.float32)
        return indices, np.sqrt(nonzero_counts / nonzero_counts.sum())

    return featurize
