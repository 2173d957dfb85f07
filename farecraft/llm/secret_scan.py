"""Detect and redact credentials in text using only built-in Spark functions.

Three regexes match the common formats. Any other long token is scored by two character-level Markov
chains, one for random strings and one for ordinary identifiers, and is flagged as a secret if it is
much more likely under the first. Scanning is row-wise and requires no shuffle.
"""

import math
import string
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_join,
    array_prepend,
    call_function,
    col,
    concat,
    explode,
    greatest,
    initcap,
    isnotnull,
    left,
    lit,
    regexp_extract,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from farecraft.functions.draws import random_choice, random_integer
from farecraft.llm.expressions import (
    bind_once,
    extract_matches,
    null_to_empty,
    prefix_sums,
)
from farecraft.llm.frames import sample_distinct_values, nested_literal

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 6
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
HEX_RUN_PATTERN = "[0-9a-f]{24,}"
PATTERN_KINDS = ("assign", "access", "hex")
SECRET_KINDS = (*PATTERN_KINDS, "random")
MASK = "[SECRET]"

_TOKEN_CHAR_PATTERN = "[A-Za-z0-9+/_-]"
_ALPHABET = string.ascii_letters + string.digits + "+/_-"
_MIN_CODE_POINT = ord(min(_ALPHABET))
_NUM_CODE_POINTS = ord(max(_ALPHABET)) - _MIN_CODE_POINT + 1

# Alphabets for synthetic keys: hex, base32, base36, base62, and standard and URL-safe base64.
_KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_lowercase + string.digits,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "_-",
)
# Common words in code identifiers, config keys and paths.
_IDENTIFIER_WORDS = tuple(
    """abstract access account adapter address application array async backup batch buffer build
    cache callback change check class client column config connection context count create current
    data database default delete directory document download element enable error event exception
    execute export factory field file filter find format function get global group handler header
    http image index input instance interface item java job json key length library list load local
    lookup manager map max message method model module name network new node number object of option
    output package page parse path payment pool process property provider proxy public query queue
    read request resource response result retry row search service session set size source start
    state status stream string system table task test thread timeout to type update user util value
    version view window with worker write zone""".split()
)


@dataclass(frozen=True)
class SecretModel:
    """Log-likelihood ratios (random vs. ordinary) for each character bigram, scaled by 100.

    A token of at least ``min_length`` characters is a secret if its unscaled ratios sum to at least
    ``min_ratio`` and average at least ``min_ratio_per_step``.
    """

    ratios: Sequence[int]
    min_length: int = 20
    min_ratio: float = 8.0
    min_ratio_per_step: float = 0.25


def _transition_indices(token: Column) -> Column:
    """Return the ratio table index of each transition in a token of two or more characters."""

    def encode_bigrams(codes: Column) -> Column:
        count = size(codes) - 1
        from_codes = F.slice(codes, 1, count)
        to_codes = F.slice(codes, 2, count)
        return zip_with(
            from_codes,
            to_codes,
            lambda first, second: first * _NUM_CODE_POINTS + second,
        )

    return bind_once(
        transform(split(token, ""), lambda char: F.ascii(char) - _MIN_CODE_POINT),
        encode_bigrams,
    )


def generate_training_samples(
    docs: DataFrame,
    *,
    text: str = "text",
    per_kind: int = 10_000,
    max_documents: int = 500,
    seed: int = 0,
) -> DataFrame:
    """Generate (``sample``, ``is_secret``) training rows for use when no labelled data exists.

    Positives are ``per_kind`` synthetic keys. Negatives are ``per_kind`` synthetic identifiers plus
    up to ``per_kind`` plain words from ``max_documents`` sampled documents, so that the model
    learns the languages of the corpus.
    """

    def draw_int(bounds: tuple[int, int], salt: str, *extra_keys: Column) -> Column:
        return random_integer(bounds, seed, salt, "id", *extra_keys)

    def random_key(alphabet: Column) -> Column:
        def random_char(index: Column) -> Column:
            return alphabet.substr(
                draw_int((0, 2**30), "at", index) % F.length(alphabet) + 1, lit(1)
            )

        return array_join(
            transform(sequence(lit(1), draw_int((20, 44), "n")), random_char), ""
        )

    def random_identifier_part(index: Column) -> Column:
        word = nested_literal(_IDENTIFIER_WORDS, "array<string>")[
            draw_int((0, len(_IDENTIFIER_WORDS) - 1), "w", index)
        ]
        number = left(
            draw_int((0, 10**9), "number", index).cast("string"),
            draw_int((1, 8), "digits"),
        )
        cased_word = array(word, initcap(word), upper(word))[draw_int((0, 2), "case")]
        return when(draw_int((0, 11), "numeric", index) == 0, number).otherwise(
            cased_word
        )

    parts = transform(
        sequence(lit(1), draw_int((2, 6), "parts")), random_identifier_part
    )
    separator = random_choice(("", "", "_", "_", "-", "/"), seed, "joint", "id")
    ids = docs.sparkSession.range(0, per_kind, 1, 1)
    keys = ids.select(
        bind_once(random_choice(_KEY_ALPHABETS, seed, "set", "id"), random_key),
        lit(True),
    )
    identifiers = ids.select(call_function("array_join", parts, separator), lit(False))
    word_pattern = r"(?<![\w+/-])[A-Za-z][a-z]{1,18}(?![\w+/-])"
    words = (
        sample_distinct_values(docs, text, max_documents, seed)
        .select(explode(extract_matches(text, word_pattern)).alias("word"))
        .distinct()
        .orderBy(xxhash64("word"), "word")
        .limit(per_kind // 2)
        .select(explode(array("word", upper("word"))), lit(False))
    )
    return keys.union(identifiers).union(words).toDF("sample", "is_secret")


def train_secret_model(samples: DataFrame, smoothing: float = 0.5) -> SecretModel:
    """Fit both Markov chains by counting transitions in all (``sample``, ``is_secret``) rows.

    Rows containing a null are ignored. Only the counts, two per bigram, are collected to the
    driver. With no samples the chains are identical, so only the regexes detect secrets.
    """
    tokens = explode(extract_matches("sample", f"{_TOKEN_CHAR_PATTERN}{{2,}}")).alias(
        "token"
    )
    counts_df = (
        samples.filter(isnotnull("is_secret"))
        .select("is_secret", tokens)
        .select("is_secret", explode(_transition_indices(col("token"))).alias("step"))
        .groupBy("is_secret", "step")
        .count()
    )
    transition_counts = Counter()
    state_counts = Counter()
    for is_secret, transition, count in counts_df.collect():
        transition_counts[is_secret, transition] = count
        state_counts[is_secret, transition // _NUM_CODE_POINTS] += count

    def probability(is_secret: bool, transition: int) -> float:
        total = state_counts[
            is_secret, transition // _NUM_CODE_POINTS
        ] + smoothing * len(_ALPHABET)
        return (transition_counts[is_secret, transition] + smoothing) / total

    ratios = (
        math.log(probability(True, i) / probability(False, i))
        for i in range(_NUM_CODE_POINTS**2)
    )
    return SecretModel([round(100 * ratio) for ratio in ratios])


def log_likelihood_ratio(token: Column, model: SecretModel) -> Column:
    """Return a token's log-likelihood ratio (random string vs. identifier) in nats."""
    ratio_table = nested_literal(list(model.ratios), "array<int>")
    zero = lit(0).cast("long")
    return (
        aggregate(_transition_indices(token), zero, lambda acc, i: acc + ratio_table[i])
        / 100
    )


def _match_spans(
    text: Column,
    kind: str,
    pattern: str,
    secret_length: Callable[[Column], Column] = F.length,
) -> Column:
    """Return the spans of the regex matches that end in a secret.

    ``secret_length`` returns null for matches without a secret. Offsets are the cumulative sum of
    the lengths of the matches and the gaps between them.
    """

    def build_span(match: Column, end: Column) -> Column:
        return struct(
            (end - F.length(match)).alias("start"),
            lit(SECRET_KINDS.index(kind)).alias("precedence"),
            end.alias("end"),
            lit(kind).alias("kind"),
            (end - secret_length(match)).alias("secret_start"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = prefix_sums(
            zip_with(gaps, matches, lambda a, b: F.length(a) + F.length(b))
        )
        spans = F.filter(
            zip_with(matches, ends, build_span),
            lambda span: isnotnull(span.secret_start),
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return bind_once(extract_matches(text, pattern), locate_matches)


def secret_spans(text: Column | str, model: SecretModel) -> Column:
    """Return a text's secrets as (``start``, ``end``, ``kind``, ``secret_start``) structs.

    Offsets are zero-based code point positions with exclusive ends. Spans are sorted by start, then
    by ``SECRET_KINDS`` order. Spans of the same kind never overlap, and a ``random`` span that
    duplicates a secret found by a regex is dropped. An ``assign`` span covers the whole assignment,
    with the value beginning at ``secret_start``. A null or empty text has no spans.
    """
    text = null_to_empty(text)

    def assigned_value_length(match: Column) -> Column:
        length = F.length(regexp_extract(match, ASSIGNMENT_PATTERN, 2))
        return when(length >= MIN_ASSIGNED_LENGTH, length)

    def length_if_random(token: Column) -> Column:
        threshold = greatest(
            (F.length(token) - 1) * model.min_ratio_per_step, lit(model.min_ratio)
        )
        return when(log_likelihood_ratio(token, model) >= threshold, F.length(token))

    def pack_offsets(spans: Column) -> Column:
        return transform(
            spans, lambda span: span.secret_start.cast("long") * 2**32 + span.end
        )

    def unpack_random_span(packed: Column) -> Column:
        start = shiftright(packed, 32).cast("int")
        end = (packed % 2**32).cast("int")
        return struct(
            start.alias("start"),
            lit(len(PATTERN_KINDS)).alias("precedence"),
            end.alias("end"),
            lit("random").alias("kind"),
            start.alias("secret_start"),
        )

    def add_random_spans(spans: Column) -> Column:
        random_spans = _match_spans(
            text,
            "random",
            f"{_TOKEN_CHAR_PATTERN}{{{model.min_length},}}",
            length_if_random,
        )
        return concat(
            spans,
            transform(
                array_except(pack_offsets(random_spans), pack_offsets(spans)),
                unpack_random_span,
            ),
        )

    pattern_spans = concat(
        _match_spans(text, "assign", ASSIGNMENT_PATTERN, assigned_value_length),
        _match_spans(text, "access", ACCESS_KEY_PATTERN),
        _match_spans(text, "hex", HEX_RUN_PATTERN),
    )
    sorted_spans = sort_array(bind_once(pattern_spans, add_random_spans))
    return transform(sorted_spans, lambda span: span.dropFields("precedence"))


def mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace each run of overlapping or adjacent secrets with a single ``mask``."""

    def apply_mask(secrets: Column) -> Column:
        # With starts and ends sorted independently, unmasked text runs from an end to the next start.
        ends = array_prepend(sort_array(secrets["end"]), 0)
        starts = array_append(sort_array(secrets["secret_start"]), F.length(text))
        gaps = F.filter(
            zip_with(ends, starts, lambda end, start: array(end, start - end)),
            lambda gap, index: (gap[1] > 0) | (index == 0) | (index == size(secrets)),
        )

        def extract_unmasked(characters: Column) -> Column:
            return transform(
                gaps,
                lambda gap: array_join(F.slice(characters, gap[0] + 1, gap[1]), ""),
            )

        masked_text = array_join(bind_once(split(text, ""), extract_unmasked), mask)
        return when(size(secrets) > 0, masked_text).otherwise(text)

    return bind_once(spans, apply_mask)


def find_secrets(docs: DataFrame, model: SecretModel, text: str = "text") -> DataFrame:
    """Add a ``secrets`` column with each row's ``secret_spans``. Duplicate rows are preserved."""
    return docs.withColumn("secrets", secret_spans(text, model))


def redact_secrets(
    docs: DataFrame, model: SecretModel, text: str = "text", mask: str = MASK
) -> DataFrame:
    """Mask every secret, keeping all rows. Null texts and texts without secrets are unchanged."""
    return docs.withColumn(text, mask_spans(col(text), secret_spans(text, model), mask))
