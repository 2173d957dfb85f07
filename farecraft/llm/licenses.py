"""Paragraph-level licence notice detection using only built-in Spark functions.

Logistic regression on a paragraph's unigrams and bigrams predicts a licence family or ``unknown``,
with probabilities calibrated on held-out paragraphs. A prediction is confirmed only if the
paragraph also contains most of the n-grams in one of that family's templates.
"""

import zlib
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_intersect,
    array_max,
    array_union,
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    exp,
    explode,
    lit,
    lower,
    posexplode,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from farecraft.llm.expressions import bind_once, document_key, extract_matches
from farecraft.llm.frames import (
    attach,
    collect_bounded,
    sample_distinct_values,
    create_literal_df,
)
from farecraft.llm.license_notices import UNKNOWN_LICENSE, generate_standard_notices

PARAGRAPH_BREAK = r"[\n\r]+"
MAX_FEATURES = 50_000

# Too common to be informative alone, so they only count in a bigram with a non-stop word.
_STOP_WORDS = tuple(
    """a all an and any are as at be been before by c can do for from has in into is it may no not
    of on only or shall that the they this to v was where with without you""".split()
)
_NUM_FOLDS = 3


@dataclass(frozen=True)
class LicenseModel:
    """A trained licence classifier and the templates used to confirm its predictions.

    ``weights`` has one row per feature and one column per class; the first class is ``unknown``.
    Each template holds a family's class index and the feature indices of one of its notices.
    """

    classes: Sequence[str]
    features: Sequence[str]
    weights: np.ndarray
    biases: np.ndarray
    templates: Sequence[tuple[int, Sequence[int]]]


def _tokenize(paragraph: Column | str) -> Column:
    return extract_matches(
        replace(lower(paragraph), lit("licenc"), lit("licens")), r"[\p{L}\p{N}]+"
    )


def _extract_ngrams(tokens: Column) -> Column:
    """Return the distinct unigrams and bigrams, excluding those made up only of stop words."""

    def is_stop_word(word: Column) -> Column:
        return word.isin(*_STOP_WORDS)

    def build_ngrams(words: Column) -> Column:
        bigrams = zip_with(
            words,
            F.slice(words, 2, F.size(words)),
            lambda a, b: when(
                ~(is_stop_word(a) & is_stop_word(b)), concat(a, lit(" "), b)
            ),
        )
        return array_union(
            F.filter(words, lambda word: ~is_stop_word(word)), array_compact(bigrams)
        )

    return bind_once(tokens, build_ngrams)


def build_training_paragraphs(
    docs: DataFrame,
    notices: Iterable[tuple[str, str]] | None = None,
    *,
    text: str = "text",
    max_background: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Build (``family``, ``paragraph``) training rows from notices and background text.

    ``notices`` defaults to the standard notices. Up to ``max_background`` paragraphs are sampled
    from at most that many documents. They serve as corpus-specific ``unknown`` examples, so
    paragraphs containing legal terms are excluded.
    """
    notice_rows = [
        {"family": family, "paragraph": paragraph}
        for family, paragraph in notices or generate_standard_notices()
    ]
    legal_pattern = (
        "(?i)licen[cs]|right|permi|public domain|distribut|reproduc|prohibit| under "
    )
    background_df = (
        sample_distinct_values(docs, text, max_background, seed)
        .select(explode(split(text, PARAGRAPH_BREAK)).alias("paragraph"))
        .filter(~col("paragraph").rlike(legal_pattern))
        .orderBy(xxhash64("paragraph"), "paragraph")
        .limit(max_background)
        .select(lit(UNKNOWN_LICENSE), "paragraph")
    )
    notices_df = create_literal_df(
        docs.sparkSession, notice_rows, "family string, paragraph string"
    )
    return notices_df.union(background_df)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class _SparseTrainingSet:
    """Labelled binary feature rows in sparse coordinate (COO) form, with balanced class weights."""

    def __init__(
        self, rows: Sequence[tuple[int, Sequence[int]]], num_features: int, classes: int
    ):
        self.labels = np.array([label for label, _ in rows], np.int64)
        self.rows = np.repeat(
            np.arange(len(rows)), [len(feature_ids) for _, feature_ids in rows]
        )
        self.columns = np.array(
            [feature for _, feature_ids in rows for feature in feature_ids], np.int64
        )
        self.shares = 1 / np.bincount(self.labels)[self.labels]
        self.features = num_features
        self.classes = classes

    def _summed(self, indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
        return np.stack(
            [np.bincount(indices, column, size) for column in values.T], axis=1
        )

    def logits(self, weights: np.ndarray) -> np.ndarray:
        """Compute the class logits of every row. The last row of ``weights`` holds the biases."""
        return (
            self._summed(self.rows, weights[self.columns], len(self.labels))
            + weights[-1]
        )

    def fit(
        self, train_mask: np.ndarray, steps: int = 100, l2_penalty: float = 1e-4
    ) -> np.ndarray:
        """Minimise the L2-regularised cross-entropy of the ``train_mask`` rows with AdaGrad."""
        weights = np.zeros((self.features + 1, self.classes))
        squared_grads = np.full_like(weights, 1e-6)
        sample_weights = self.shares * train_mask / self.classes
        for _ in range(steps):
            errors = _softmax(self.logits(weights)) - np.eye(self.classes)[self.labels]
            errors *= sample_weights[:, None]
            gradient = l2_penalty * weights
            gradient[:-1] += self._summed(
                self.columns, errors[self.rows], self.features
            )
            gradient[-1] = errors.sum(axis=0)
            squared_grads += gradient**2
            weights -= gradient / np.sqrt(squared_grads)
        return weights

    def calibrated(self, folds: np.ndarray) -> np.ndarray:
        """Fit weights, calibrating the temperature and ``unknown`` offset by cross-validation."""
        held_out_logits = np.zeros((len(folds), self.classes))
        for fold in range(_NUM_FOLDS):
            held_out_logits[folds == fold] = self.logits(self.fit(folds != fold))[
                folds == fold
            ]
        unknown_one_hot = np.eye(self.classes)[0]

        def loss(params: tuple[float, float]) -> float:
            probs = _softmax(params[0] * held_out_logits + params[1] * unknown_one_hot)
            return -self.shares @ np.log(
                probs[np.arange(len(folds)), self.labels] + 1e-12
            )

        scale, offset = min(
            product(np.geomspace(0.5, 4, 10), np.linspace(-3, 3, 13)), key=loss
        )
        weights = scale * self.fit(np.ones(len(folds)))
        weights[-1] += offset * unknown_one_hot
        return weights


def train_license_model(
    labelled: DataFrame, max_training_rows: int = 20_000
) -> LicenseModel:
    """Fit and calibrate a model on at most ``max_training_rows`` (``family``, ``paragraph``) rows.

    Rows with a null are ignored and duplicates count once. The features are the n-grams of the
    notices, at most ``MAX_FEATURES``, and each notice also becomes a template for its family.
    """
    training_df = labelled.select("family", "paragraph").dropna()
    training_df = training_df.select(
        "family", sort_array(_extract_ngrams(_tokenize("paragraph")))
    )
    rows = collect_bounded(training_df, max_training_rows, "labelled paragraphs")
    rows = sorted(
        {(UNKNOWN_LICENSE, ()), *((family, tuple(ngrams)) for family, ngrams in rows)}
    )
    classes = [
        UNKNOWN_LICENSE,
        *sorted({family for family, _ in rows} - {UNKNOWN_LICENSE}),
    ]
    features = sorted(
        {
            ngram
            for family, ngrams in rows
            if family != UNKNOWN_LICENSE
            for ngram in ngrams
        }
    )
    if len(features) > MAX_FEATURES:
        raise ValueError(f"The notices have more than {MAX_FEATURES} distinct n-grams.")
    vocabulary = {ngram: index for index, ngram in enumerate(features)}
    encoded = [
        (
            classes.index(family),
            [vocabulary[ngram] for ngram in ngrams if ngram in vocabulary],
        )
        for family, ngrams in rows
    ]
    folds = np.array(
        [zlib.crc32(" ".join(ngrams).encode()) % _NUM_FOLDS for _, ngrams in rows]
    )
    weights = _SparseTrainingSet(encoded, len(features), len(classes)).calibrated(folds)
    templates = [
        (label, feature_ids) for label, feature_ids in encoded if label and feature_ids
    ]
    return LicenseModel(classes, features, weights[:-1], weights[-1], templates)


def _classify_paragraphs(paragraphs: DataFrame, model: LicenseModel) -> DataFrame:
    """Return ``features`` and class probabilities (``chances``) for paragraphs with any feature.

    Every feature contains a unigram feature, so paragraphs without one can safely be skipped.
    Weights are scaled by 1e6 and summed as integers, so the sums do not depend on row order.
    """
    scaled_weights = np.rint(model.weights * 1e6).astype(int).tolist()
    rows = [
        {"gram": ngram, "feature": index, "weights": scaled_weights[index]}
        for index, ngram in enumerate(model.features)
    ]
    schema = "gram string, feature int, weights array<long>"
    weights_df = broadcast(create_literal_df(paragraphs.sparkSession, rows, schema))
    unigrams = [ngram for ngram in model.features if " " not in ngram]
    has_feature = exists("tokens", lambda word: word.isin(unigrams))
    # Duplicate rows land in the same group, which inflates the sums but not the means.
    means = array(*(avg(col("weights")[label]) for label in range(len(model.classes))))
    logits = zip_with(
        "means",
        lit(model.biases.tolist()),
        lambda mean, bias: mean * F.size("features") / 1e6 + bias,
    )

    def softmax(values: Column) -> Column:
        def inverse_probability(logit: Column) -> Column:
            return aggregate(values, lit(0.0), lambda acc, x: acc + exp(x - logit))

        return transform(values, lambda logit: 1 / inverse_probability(logit))

    return (
        paragraphs.withColumn(
            "gram", explode(when(has_feature, _extract_ngrams(col("tokens"))))
        )
        .join(weights_df, "gram")
        .groupBy("key", "paragraph")
        .agg(collect_set("feature").alias("features"), means.alias("means"))
        .select(
            "key", "paragraph", "features", bind_once(logits, softmax).alias("chances")
        )
    )


def find_licenses(
    docs: DataFrame,
    model: LicenseModel,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    paragraph_break: str = PARAGRAPH_BREAK,
    min_probability: float = 0.3,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Return one row per paragraph and licence family that scores at least ``min_probability``.

    Columns: the document ``key``, the zero-based ``paragraph`` index, ``family``, ``probability``,
    ``similarity`` (the largest fraction of any of the family's templates found in the paragraph)
    and ``confirmed`` (whether that reaches ``min_similarity``). Null and empty texts produce no
    rows, and duplicate rows are reported once.
    """
    paragraphs = docs.select(
        document_key(id_column, text).alias("key"), col(text).alias("text")
    )
    paragraphs = paragraphs.select(
        "key", posexplode(split("text", paragraph_break))
    ).select("key", col("pos").alias("paragraph"), _tokenize("col").alias("tokens"))
    rows = [
        {
            "label": label,
            "family": family,
            "templates": [
                t for template_label, t in model.templates if template_label == label
            ],
        }
        for label, family in enumerate(model.classes)
        if family != UNKNOWN_LICENSE
    ]
    schema = "label int, family string, templates array<array<int>>"
    families_df = broadcast(create_literal_df(docs.sparkSession, rows, schema))
    similarities = transform(
        "templates", lambda t: F.size(array_intersect(t, "features")) / F.size(t)
    )
    return (
        _classify_paragraphs(paragraphs, model)
        .select("*", posexplode("chances").alias("label", "probability"))
        .filter(col("probability") >= min_probability)
        .join(families_df, "label")
        .select(
            "key",
            "paragraph",
            "family",
            "probability",
            array_max(similarities).alias("similarity"),
        )
        .withColumn("confirmed", col("similarity") >= min_similarity)
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    **options,
) -> DataFrame:
    """Annotate each row with its confirmed licences, passing ``options`` to ``find_licenses``.

    ``licenses`` lists the families sorted by name. ``license`` is the most probable one (ties go
    to the last name), with its ``probability``, ``similarity`` and ``paragraph``. A text without a
    confirmed notice, including a null or empty one, gets an empty ``licenses`` array, a
    ``license`` of ``unknown`` and nulls for the rest.
    """
    confirmed_df = find_licenses(
        docs, model, id_column=id_column, text=text, **options
    ).filter("confirmed")
    details = struct(
        "probability", col("family").alias("license"), "similarity", "paragraph"
    )
    summary_df = confirmed_df.groupBy("key").agg(
        F.max(details).alias("best"),
        sort_array(collect_set("family")).alias("licenses"),
    )
    annotated_df = attach(
        docs,
        document_key(id_column, text),
        summary_df.select("key", "best.*", "licenses"),
    )
    return annotated_df.withColumns(
        {
            "license": coalesce("license", lit(UNKNOWN_LICENSE)),
            "licenses": coalesce("licenses", array()),
        }
    )
