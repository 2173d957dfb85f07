"""Hierarchical language identification: predict the family, then the language within it.

Texts are represented as hashed character n-grams. One-vs-rest linear support vector machines (SVMs)
select the family, and one-vs-one SVMs separate each pair of related languages. The pairwise
classifiers never see distant languages, so their weights can focus on small differences.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, col, isnotnull

from farecraft.functions.draws import random_double
from farecraft.llm.frames import collect_bounded, nested_literal, with_struct_fields
from farecraft.llm.text_batches import (
    CharacterClass,
    character_classes,
    to_code_points,
    sanitize_utf8,
    to_struct_array,
    make_text_udf,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 1024

# Families of related languages, by ISO 639-1 code.
LANGUAGE_FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
}

_HASH_BITS = 12
_NUM_FEATURES = 2**_HASH_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MAX_NGRAM_LENGTH = 3
_EXCERPT_CHARS = 24
_CONFIDENCE_SCALE = 3.0


@dataclass(frozen=True)
class LanguageFamily:
    """A group of related languages and their one-vs-one classifiers.

    ``duels`` has one row of weights per language pair; a positive margin favours the first.
    """

    name: str
    languages: Sequence[str]
    duels: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """The language families, with one row of one-vs-rest ``weights`` per family."""

    families: Sequence[LanguageFamily]
    weights: np.ndarray


def _extract_features(text: str, classes: np.ndarray) -> np.ndarray:
    """Return the square roots of a text's hashed n-gram frequencies as a unit vector.

    A text without letters gets the zero vector.
    """
    code_points = to_code_points(f" {text.lower()} ")
    char_classes = classes[code_points]
    if not (char_classes <= CharacterClass.UNCASED).any():
        return np.zeros(_NUM_FEATURES, np.float32)
    letters = code_points * (char_classes <= CharacterClass.MARK)
    counts = np.zeros(_NUM_FEATURES, np.int64)
    hashes = np.zeros(len(letters) + 1, np.uint32)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + letters[offset:]) * (_HASH_MULTIPLIER + 2 * offset)
        counts += np.bincount(hashes >> (32 - _HASH_BITS), minlength=_NUM_FEATURES)
    # N-grams without a letter all hash to 0 and carry no language signal.
    counts[0] = 1
    return np.sqrt(counts.astype(np.float32) / np.float32(counts.sum()))


def _build_training_examples(texts: pa.Array, classes: np.ndarray) -> pa.Array:
    """Featurize each full text and an excerpt of it, so that training also covers short texts."""
    pairs = (
        [
            _extract_features(part, classes)
            for part in (text, text[len(text) // 2 :][:_EXCERPT_CHARS])
        ]
        for text in texts.to_pylist()
    )
    return pa.array(
        [np.array(pair, np.float16).tobytes() for pair in pairs], pa.binary()
    )


def fit_svm(
    vectors: np.ndarray, is_positive: np.ndarray, cost: float = 1.0, epochs: int = 15
) -> np.ndarray:
    """Fit a hinge-loss linear SVM by dual coordinate descent (Hsieh et al., 2008).

    Returns the weights. The input vectors must have unit length.
    """
    weights = np.zeros(vectors.shape[1], np.float32)
    alphas = [0.0] * len(vectors)
    signs = np.where(is_positive, 1.0, -1.0).tolist()
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for row in rng.permutation(len(vectors)).tolist():
            violation = 1 - signs[row] * float(vectors[row] @ weights)
            if step := min(max(alphas[row] + violation, 0.0), cost) - alphas[row]:
                alphas[row] += step
                weights += step * signs[row] * vectors[row]
    return weights


def _sample_training_data(labelled: DataFrame, max_rows: int, seed: int) -> pa.Table:
    """Sample and featurize at most ``max_rows`` distinct texts, roughly balanced by language."""
    lang_counts = labelled.groupBy("lang").agg(approx_count_distinct("text"))
    lang_counts = dict(collect_bounded(lang_counts, MAX_LANGUAGES, "languages"))
    lang_count = nested_literal(lang_counts, "map<string, long>")[col("lang")]
    examples_udf = make_text_udf(
        partial(_build_training_examples, classes=character_classes()), "binary"
    )
    return (
        labelled.withColumn(
            "place", random_double((0, 1), seed, "language", "text") * lang_count
        )
        .filter(col("place") < max_rows / max(len(lang_counts), 1))
        .distinct()
        .select("place", "lang", examples_udf(sanitize_utf8("text")).alias("examples"))
        .orderBy("place", "lang")
        .limit(max_rows)
        .toArrow()
    )


def train_language_model(
    docs: DataFrame,
    *,
    text: str = "text",
    lang: str = "lang",
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    max_training_rows: int = 3000,
    seed: int = 0,
) -> LanguageModel:
    """Fit all SVMs on a deterministic sample of at most ``max_training_rows`` labelled texts.

    Rows with a null language or no letters are ignored, and duplicates count once. A language not
    listed in ``families`` forms its own family. If no rows are usable, the model is empty.
    """
    labelled = docs.select(
        col(text).alias("text"), col(lang).cast("string").alias("lang")
    )
    valid_df = labelled.filter(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    sample = _sample_training_data(valid_df, max_training_rows, seed)
    packed = b"".join(sample["examples"].to_pylist())
    vectors = np.frombuffer(packed, np.float16).reshape(-1, _NUM_FEATURES)
    has_letters = vectors.any(axis=1)
    vectors = vectors[has_letters].astype(np.float32)
    labels = np.repeat(sample["lang"].to_pylist(), 2)[has_letters]

    family_by_lang = {
        member: name for name, members in families.items() for member in members
    }
    langs_by_family = {}
    for language in np.unique(labels).tolist():
        langs_by_family.setdefault(family_by_lang.get(language, language), []).append(
            language
        )

    def fit_one_vs_one(languages: Sequence[str]) -> np.ndarray:
        pairs = [
            (first, np.isin(labels, (first, second)))
            for first, second in combinations(languages, 2)
        ]
        pair_weights = [
            fit_svm(vectors[mask], labels[mask] == first) for first, mask in pairs
        ]
        return np.array(pair_weights, np.float32).reshape(-1, _NUM_FEATURES)

    return LanguageModel(
        [
            LanguageFamily(name, languages, fit_one_vs_one(languages))
            for name, languages in langs_by_family.items()
        ],
        np.array(
            [
                fit_svm(vectors, np.isin(labels, languages))
                for languages in langs_by_family.values()
            ]
        ),
    )


def _predict_language(
    vector: np.ndarray, model: LanguageModel
) -> tuple[str, float, str | None]:
    """Return the predicted language, confidence and family for a feature vector.

    A language is scored by its minimum pairwise margin, so one that wins every pair is chosen.
    """
    if not (model.families and vector.any()):
        return UNDETERMINED, 0.0, None
    margins = model.weights @ vector
    family = model.families[margins.argmax()]
    num_langs = len(family.languages)
    pair_margins = np.zeros((num_langs, num_langs))
    pair_margins[~np.tri(num_langs, dtype=bool)] = family.duels @ vector
    min_margins = np.where(
        np.eye(num_langs, dtype=bool), np.inf, pair_margins - pair_margins.T
    ).min(axis=1)
    family_norm = np.exp(_CONFIDENCE_SCALE * (margins - margins.max())).sum()
    language_norm = 1 + np.exp(-2 * _CONFIDENCE_SCALE * min_margins.max())
    return (
        family.languages[min_margins.argmax()],
        float(1 / family_norm / language_norm),
        family.name,
    )


def _predict_batch(
    texts: pa.Array, model: LanguageModel, classes: np.ndarray
) -> pa.StructArray:
    langs, scores, families = zip(
        *(
            _predict_language(_extract_features(t, classes), model)
            for t in texts.to_pylist()
        )
    )
    return to_struct_array(
        lang_pred=pa.array(langs),
        score=pa.array(scores),
        family=pa.array(families, pa.string()),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, a confidence ``score`` up to 1, and ``family`` for each full text.

    Predictions depend only on the text, so identical texts get identical results; ties go to the
    first name. Null texts, texts without letters, and all texts under an empty model get ``und``,
    a score of 0 and a null family. No shuffle is required.
    """
    predict_fn = partial(_predict_batch, model=model, classes=character_classes())
    predict_udf = make_text_udf(
        predict_fn, "lang_pred string, score double, family string"
    )
    return with_struct_fields(docs, predict_udf(sanitize_utf8(text)))
