"""Quality filtering based on how far a document's distributions diverge from typical text.

Each language's reference has two histograms: character classes and most frequent words. A document
is kept if it passes two base rules (minimum word count, maximum repetition) and both of its
histograms are close to the same language's, by Jensen-Shannon distance.
"""

import math
import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    desc,
    median,
    row_number,
    sort_array,
    xxhash64,
)

from farecraft.functions.batches import to_list_array
from farecraft.llm.frames import collect_bounded, with_struct_fields
from farecraft.llm.text_batches import (
    CharacterClass,
    character_classes,
    to_code_points,
    compute_histograms,
    sanitize_utf8,
    to_struct_array,
    iter_batch_slices,
    make_text_udf,
)

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5
MAX_LANGUAGES = 1024

_QUALITY_METRICS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, reference_lang string, char_distance double,
    word_distance double"""
_NUM_CHAR_CLASSES = len(CharacterClass)
_PROPORTION_SCALE = 10_000


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds. Distances range from 0 to 1.

    The character and word distances are computed only for texts with at least
    ``min_chars_compared`` characters and ``min_words_compared`` words, respectively. Each squared
    threshold is increased by a multiple of the divergence expected from sampling noise at that text
    length. The multiple is larger for characters because they are bursty: a single number or
    address should not cause a short text to be rejected.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_char_distance: float = 0.12
    max_word_distance: float = 0.27
    min_chars_compared: int = 40
    min_words_compared: int = 50
    char_allowance: float = 6.0
    word_allowance: float = 1.5


@dataclass(frozen=True)
class LanguageReference:
    """Typical proportions of character classes, and of ``words`` plus an out-of-vocabulary bin."""

    lang: str
    words: Sequence[str]
    char_shares: Sequence[float]
    word_shares: Sequence[float]


class _TokenizedBatch:
    """A batch of texts, with each token's dictionary id (``ids``) and row index (``owners``)."""

    def __init__(self, texts: pa.Array):
        self.texts, self.rows = texts, len(texts)
        tokens = pc.ascii_split_whitespace(texts)
        self.words, self.ids, self.owners = _dictionary_encode(
            tokens, pc.not_equal(tokens.flatten(), "")
        )
        self.terms = pc.utf8_lower(pc.ascii_trim(self.words, string.punctuation))

    def per_text(
        self, row_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(row_indices, weights, self.rows).astype(np.int64)

    def char_histograms(self, classes: np.ndarray) -> np.ndarray:
        """Count character classes per text.

        A run of digits counts once, so numeric tables are penalized but one long number is not.
        """
        row_indices = np.repeat(
            np.arange(self.rows), pc.utf8_length(self.texts).to_numpy()
        )
        class_ids = classes[to_code_points("".join(self.texts.to_pylist()))]
        counts = compute_histograms(
            row_indices, class_ids, self.rows, _NUM_CHAR_CLASSES
        )
        is_digit = class_ids == CharacterClass.DIGIT
        digit_pairs = np.flatnonzero(is_digit[1:] & is_digit[:-1])
        digit_pairs = digit_pairs[
            row_indices[digit_pairs] == row_indices[digit_pairs + 1]
        ]
        counts[:, CharacterClass.DIGIT] -= self.per_text(row_indices[digit_pairs])
        return counts

    def word_histograms(self, common: Sequence[str]) -> np.ndarray:
        bins = pc.index_in(self.terms, pa.array(common, self.terms.type)).fill_null(
            len(common)
        )
        return compute_histograms(
            self.owners, bins.to_numpy()[self.ids], self.rows, len(common) + 1
        )

    def repeated_lines(self) -> np.ndarray:
        lines = pc.split_pattern(self.texts, "\n")
        has_word = pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
        distinct_lines, line_ids, row_indices = _dictionary_encode(lines, has_word)
        _, first_indices = np.unique(
            row_indices * len(distinct_lines) + line_ids, return_index=True
        )
        return self.per_text(row_indices) - self.per_text(row_indices[first_indices])

    def repeated_words(self) -> np.ndarray:
        """Count the words in each text that are covered by a repeated n-gram.

        N-grams are extended one word at a time and pruned as soon as they become unique.
        """
        last_offset = REPEAT_WINDOW - 1
        starts = np.flatnonzero(self.owners[:-last_offset] == self.owners[last_offset:])
        ngram_ids = self.owners[starts]
        for offset in range(REPEAT_WINDOW):
            ngram_keys = pa.array(
                ngram_ids * len(self.words) + self.ids[starts + offset]
            )
            ngram_ids = (
                pc.dictionary_encode(ngram_keys).indices.to_numpy().astype(np.int64)
            )
            is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
            starts = starts[is_repeated]
            ngram_ids = ngram_ids[is_repeated]
        covered = np.zeros(len(self.owners), bool)
        covered[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
        return self.per_text(self.owners[covered])


def _dictionary_encode(
    lists: pa.ListArray, mask: pa.Array
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode list elements selected by ``mask`` as (dictionary, ids, row indices)."""
    encoded = pc.dictionary_encode(lists.flatten().filter(mask))
    row_indices = pc.list_parent_indices(lists).filter(mask)
    return encoded.dictionary, encoded.indices.to_numpy(), row_indices.to_numpy()


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    totals = counts.sum(axis=-1, keepdims=True)
    return counts / np.where(totals > 0, totals, 1)


def jensen_shannon_distance(
    counts: np.ndarray, reference: Sequence[float]
) -> np.ndarray:
    """Return each row's distance from ``reference``: the square root of the divergence in bits."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    observed = _normalize_counts(counts)
    expected = _normalize_counts(np.asarray(reference))
    divergence = (
        entropy((observed + expected) / 2) - (entropy(observed) + entropy(expected)) / 2
    )
    return np.sqrt(divergence.clip(0, 1))


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield term frequencies per language, pre-aggregated within each batch."""
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            lang_texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            partial_counts = []
            for batch_slice in iter_batch_slices(lang_texts):
                tokenized = _TokenizedBatch(lang_texts[batch_slice])
                partial_counts.append(
                    pa.table(
                        {"term": tokenized.terms, "uses": np.bincount(tokenized.ids)}
                    )
                )
            grouped = pa.concat_tables(partial_counts).group_by(
                "term", use_threads=False
            )
            counts = grouped.aggregate([("uses", "sum")]).rename_columns(
                {"uses_sum": "uses"}
            )
            yield from counts.append_column(
                "lang", pa.repeat(lang, len(counts))
            ).to_batches()


def _find_common_words(labelled_df: DataFrame, top_n: int) -> dict[str, list[str]]:
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("uses"), "term"))
    top_terms_df = (
        labelled_df.mapInArrow(_count_terms, "term string, uses long, lang string")
        .where(col("term") != "")
        .groupBy("lang", "term")
        .agg(F.sum("uses").alias("uses"))
        .withColumn("place", rank)
        .where(col("place") <= top_n)
        .groupBy("lang")
        .agg(sort_array(collect_list("term")))
    )
    return dict(collect_bounded(top_terms_df, MAX_LANGUAGES, "languages"))


def _compute_text_profiles(
    batch: pa.Array,
    langs: pa.Array,
    common: dict[str, list[str]],
    width: int,
    classes: np.ndarray,
) -> pa.StructArray:
    """Compute each text's proportions in fixed point, with the out-of-vocabulary word bin last."""
    tokenized = _TokenizedBatch(batch)
    word_counts = np.zeros((tokenized.rows, width + 1))
    for lang in set(langs.to_pylist()) & set(common):
        lang_mask = pc.equal(langs, lang).to_numpy(zero_copy_only=False)
        bin_indices = [*range(len(common[lang])), width]
        word_counts[np.ix_(lang_mask, bin_indices)] = tokenized.word_histograms(
            common[lang]
        )[lang_mask]
    char_profiles, word_profiles = (
        to_list_array(
            np.rint(_normalize_counts(counts) * _PROPORTION_SCALE).astype(np.int16)
        )
        for counts in (tokenized.char_histograms(classes), word_counts)
    )
    return to_struct_array(
        n_words=tokenized.per_text(tokenized.owners),
        chars=char_profiles,
        words=word_profiles,
    )


def fit_language_references(
    docs: DataFrame,
    *,
    text: str = "text",
    lang: str = "lang",
    common_words: int = 32,
    min_words: int = 10,
) -> list[LanguageReference]:
    """Fit each language's reference on all of its documents, including low-quality ones.

    Character proportions are medians over documents and word proportions are means, so neither
    outliers nor one huge text skews a reference. Texts are deduplicated, and those shorter than
    ``min_words`` are excluded. Rows with a null language are dropped, unless every row has one, in
    which case they are all labelled ``und``.
    """
    labelled_df = docs.select(
        sanitize_utf8(text).alias("text"), col(lang).cast("string").alias("lang")
    )
    all_unlabelled = labelled_df.select("lang").dropna().isEmpty()
    labelled_df = (
        labelled_df.fillna("und")
        if all_unlabelled
        else labelled_df.dropna(subset="lang")
    )
    vocabularies = _find_common_words(labelled_df, common_words)
    profile_udf = make_text_udf(
        partial(
            _compute_text_profiles,
            common=vocabularies,
            width=common_words,
            classes=character_classes(),
        ),
        "n_words long, chars array<short>, words array<short>",
    )
    char_medians = [median(col("chars")[i]) for i in range(_NUM_CHAR_CLASSES)]
    word_means = [avg(col("words")[i]) for i in range(common_words + 1)]
    lang_profiles_df = (
        with_struct_fields(labelled_df, profile_udf("text", "lang"))
        .groupBy(xxhash64("text"), "lang", "chars", "words")
        .agg(F.max("n_words").alias("n_words"))
        .where(col("n_words") >= min_words)
        .groupBy("lang")
        .agg(array(*char_medians), array(*word_means))
    )
    return [
        LanguageReference(
            name,
            vocabularies[name],
            _normalize_counts(np.array(char_profile)).tolist(),
            _normalize_counts(
                np.array([*word_profile[: len(vocabularies[name])], word_profile[-1]])
            ).tolist(),
        )
        for name, char_profile, word_profile in sorted(
            collect_bounded(lang_profiles_df, MAX_LANGUAGES, "languages")
        )
        if name in vocabularies
    ]


def _compute_distance_ratios(
    counts: np.ndarray,
    reference: Sequence[float],
    max_distance: float,
    min_length: int,
    allowance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's distance (NaN below ``min_length``) and its ratio to the allowed limit."""
    lengths = counts.sum(axis=1)
    sampling_noise = (counts.shape[1] - 1) / (8 * math.log(2) * np.maximum(lengths, 1))
    distances = np.where(
        lengths >= max(min_length, 1),
        jensen_shannon_distance(counts, reference),
        np.nan,
    )
    return distances, np.nan_to_num(
        distances / np.sqrt(max_distance**2 + allowance * sampling_noise)
    )


def _assess_batch(
    batch: pa.Array,
    references: Sequence[LanguageReference],
    rules: QualityRules,
    classes: np.ndarray,
) -> pa.StructArray:
    tokenized = _TokenizedBatch(batch)
    n_words = tokenized.per_text(tokenized.owners)
    n_repeat_words = tokenized.repeated_words()
    is_repetitive = 100 * n_repeat_words > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    char_rule = rules.max_char_distance, rules.min_chars_compared, rules.char_allowance
    word_rule = rules.max_word_distance, rules.min_words_compared, rules.word_allowance
    char_counts = tokenized.char_histograms(classes)
    has_match = np.full(tokenized.rows, not references)
    best_ratio = np.full(tokenized.rows, np.inf)
    nearest_lang = np.full(tokenized.rows, None)
    distances = np.full((2, tokenized.rows), np.nan)
    for reference in references:
        word_counts = tokenized.word_histograms(reference.words)
        char_distance, char_ratio = _compute_distance_ratios(
            char_counts, reference.char_shares, *char_rule
        )
        word_distance, word_ratio = _compute_distance_ratios(
            word_counts, reference.word_shares, *word_rule
        )
        is_match = np.maximum(char_ratio, word_ratio) <= 1
        total_ratio = char_ratio + word_ratio
        is_better = (is_match > has_match) | (
            (is_match == has_match) & (total_ratio < best_ratio)
        )
        has_match = has_match | is_match
        best_ratio = np.where(is_better, total_ratio, best_ratio)
        nearest_lang[is_better & ~np.isnan(char_distance)] = reference.lang
        distances = np.where(is_better, [char_distance, word_distance], distances)
    return to_struct_array(
        n_words=n_words,
        word_chars=tokenized.per_text(
            tokenized.owners, pc.utf8_length(tokenized.words).to_numpy()[tokenized.ids]
        ),
        n_symbols=pc.count_substring_regex(batch, f"[{SYMBOLS}]").cast(pa.int64()),
        n_dup_lines=tokenized.repeated_lines(),
        n_repeat_words=n_repeat_words,
        base_failed=base_failed,
        kept=has_match & ~base_failed,
        reference_lang=pa.array(nearest_lang, pa.string()),
        char_distance=pa.array(distances[0], from_pandas=True),
        word_distance=pa.array(distances[1], from_pandas=True),
    )


def _quality_metrics(
    text: str, references: Sequence[LanguageReference], rules: QualityRules
) -> Column:
    assess = partial(
        _assess_batch, references=references, rules=rules, classes=character_classes()
    )
    return make_text_udf(assess, _QUALITY_METRICS_SCHEMA)(sanitize_utf8(text))


def assess_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
    text: str = "text",
) -> DataFrame:
    """Add each text's counts, its nearest reference and distances, and the ``kept`` flag.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines
    that duplicate an earlier line) and ``n_repeat_words`` (words in 5-grams that occur more than
    once). Every reference is tried, with ties going to the first, so a missing or wrong language
    label has no effect. Null and empty texts have no words and are marked ``base_failed``. A
    distance is null below its minimum text length; without references only the base rules apply.
    Rows are evaluated independently, without deduplication or a shuffle.
    """
    return with_struct_fields(docs, _quality_metrics(text, references, rules))


def drop_low_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
    text: str = "text",
) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as ``kept``, without adding columns."""
    return docs.where(_quality_metrics(text, references, rules)["kept"])
