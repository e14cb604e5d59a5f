"""Heuristic quality filters that reject documents with atypical character or word distributions.

All rules are row-level column expressions, so they run in a single scan with no shuffle or Python
UDFs. Reference profiles come from trusted text rather than the corpus being filtered, where a large
group of low-quality duplicates could skew them.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colink.llm.batches import sanitize_text
from colink.llm.documents import DocumentEnvelope
from colink.llm.languages import COMMON_WORDS

# Regex and typical relative frequency in prose for each character class. The first match wins.
CHARACTER_CLASSES = {
    "letter": (r"[a-z\p{Ll}\p{Lo}\p{Lm}\p{M}]", 0.770),
    "space": (r"[\s\p{Z}]", 0.160),
    "capital": (r"[\p{Lu}\p{Lt}]", 0.030),
    "punctuation": (r"[.,;:'\"()\p{Pd}\p{Pi}\p{Pf}]", 0.030),
    "digit": (r"\p{N}", 0.007),
    "exclamation": (r"[!?¡¿]", 0.001),
    "symbol": (r"[\s\S]", 0.002),
}

_NON_SYMBOL_PATTERN = r"[^#*$%&|<>]"
_TERM_PATTERN = r"[a-z\p{L}]+"
_POSITION_MASK = 2**31 - 1


@dataclass(frozen=True)
class LanguageProfile:
    """Relative frequencies of a language's ``CHARACTER_CLASSES`` and common words.

    Word frequencies are relative to all words, not just the common ones.
    """

    characters: Sequence[float]
    words: Mapping[str, float]


def built_in_references() -> dict[str, LanguageProfile]:
    """Build the default profiles from typical character frequencies and Zipf word frequencies."""
    char_freqs = [freq for _, freq in CHARACTER_CLASSES.values()]
    return {
        language: LanguageProfile(
            char_freqs,
            {word: 0.11 / (rank + 1) for rank, word in enumerate(words.split(), 1)},
        )
        for language, words in COMMON_WORDS.items()
    }


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet. Distances are Jensen-Shannon distances, from 0 to 1."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.18
    max_word_distance: float = 0.33
    # Minimum sample sizes, in characters and in terms (runs of letters), for comparing histograms.
    min_histogram_characters: int = 200
    min_histogram_words: int = 50
    references: Mapping[str, LanguageProfile] = field(
        default_factory=built_in_references
    )


def assess_quality(
    documents: DataFrame,
    rules: QualityRules | None = None,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns followed by each document's quality metrics and filter result.

    Words are split on ASCII whitespace, and null text has no words.

    - ``n_words``, ``word_chars``, ``n_symbols`` (count of ``#*$%&|<>``), ``n_dup_lines`` (non-blank
      lines that duplicate an earlier line) and ``n_repeat_words`` (words in a trigram that occurs
      more than once);
    - ``base_failed``: too few words, or too many repeated words;
    - ``character_distance`` and ``word_distance`` to the nearest reference profile. Each is null if
      its sample is too small, or if the optional ``lang`` column names a language with no profile;
    - ``kept``: the base checks passed and no distance exceeds its threshold. Thresholds are relaxed
      to allow for the sampling noise expected at the document's length.
    """
    rules = rules or QualityRules()
    is_known_language = F.lit(True)
    if "lang" in documents.columns:
        is_known_language = F.coalesce(
            F.col("lang").cast("string").isin(*rules.references), F.lit(True)
        )
    metrics = _let(sanitize_text(), lambda text: _compute_metrics(text, rules))
    # The inline generator evaluates the metrics once; a projection would be copied into each filter.
    # Metrics that no rule needs stay outside it, so they are only computed when read.
    metrics_df = documents.select(
        *keep,
        is_known_language.alias("is_known"),
        F.length(_remove_characters(sanitize_text(), _NON_SYMBOL_PATTERN))
        .cast("bigint")
        .alias("n_symbols"),
        _count_repeated_lines(sanitize_text()).alias("n_dup_lines"),
        F.inline(F.array(metrics)),
    )
    flattened_df = metrics_df.select(
        *keep, "is_known", "n_symbols", "n_dup_lines", "words.*", "characters", "terms"
    )

    base_failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")
    )
    num_word_bins = max(len(reference.words) for reference in rules.references.values())
    character_distance, character_check_failed = _check_distance(
        "characters",
        rules.min_histogram_characters,
        rules.max_character_distance,
        len(CHARACTER_CLASSES),
    )
    word_distance, word_check_failed = _check_distance(
        "terms", rules.min_histogram_words, rules.max_word_distance, num_word_bins
    )
    return flattened_df.select(
        *keep,
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~(base_failed | character_check_failed | word_check_failed)).alias("kept"),
        character_distance.alias("character_distance"),
        word_distance.alias("word_distance"),
    )


def drop_low_quality(
    documents: DataFrame, rules: QualityRules | None = None
) -> DataFrame:
    """Return the documents that pass ``assess_quality``, unchanged."""
    envelope = DocumentEnvelope(documents, visible=("text", "lang"))
    return envelope.restore(
        assess_quality(envelope.rows, rules, envelope.columns).where("kept")
    )


def fit_language_profile(
    trusted_df: DataFrame, num_common_words: int = 24
) -> LanguageProfile:
    """Fit a reference profile for an additional language from a set of trusted documents."""
    texts_df = trusted_df.select(sanitize_text().alias("text"))
    class_counts_df = (
        texts_df.select(F.posexplode(_count_character_classes(F.col("text"))))
        .groupBy("pos")
        .sum("col")
    )
    char_counts = [count for _, count in sorted(class_counts_df.collect())]
    terms_df = texts_df.select(F.explode(_extract_terms(F.col("text"))).alias("term"))
    total_terms = terms_df.count()
    if not total_terms:
        raise ValueError("a reference needs text")
    top_terms_df = (
        terms_df.groupBy("term")
        .count()
        .orderBy(F.desc("count"), "term")
        .limit(num_common_words)
    )
    return LanguageProfile(
        [count / sum(char_counts) for count in char_counts],
        {term: count / total_terms for term, count in top_terms_df.collect()},
    )


def _check_distance(
    histogram_col: str, min_size: int, max_distance: float, num_bins: int
) -> tuple[Column, Column]:
    """Return the distance (null where not applicable) and whether it exceeds the threshold."""
    size = F.col(f"{histogram_col}.size")
    divergence = F.col(f"{histogram_col}.divergence")
    is_applicable = F.col("is_known") & (size >= max(min_size, 1))
    # Expected divergence between a sample and the distribution it was drawn from.
    sampling_bias = num_bins / (8 * math.log(2) * F.greatest(size, F.lit(1)))
    return F.when(is_applicable, F.sqrt(divergence)), is_applicable & (
        divergence > max_distance**2 + sampling_bias
    )


def _compute_metrics(text: Column, rules: QualityRules) -> Column:
    references = list(rules.references.values())
    return F.struct(
        _let(F.array_remove(F.split(text, r"\s"), ""), _compute_word_metrics).alias(
            "words"
        ),
        F.struct(
            F.length(text).alias("size"),
            _character_divergence(text, references).alias("divergence"),
        ).alias("characters"),
        _let(
            _extract_terms(text), lambda terms: _compute_term_metrics(terms, references)
        ).alias("terms"),
    )


def _count_repeated_lines(text: Column) -> Column:
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return _let(
        non_blank_lines,
        lambda lines: _array_size(lines) - _array_size(F.array_distinct(lines)),
    )


def _compute_word_metrics(words: Column) -> Column:
    repeated_positions = F.flatten(
        F.transform(_find_repeated_trigrams(words), lambda i: F.array(i, i + 1, i + 2))
    )
    return F.struct(
        _array_size(words).alias("n_words"),
        F.length(F.concat_ws("", words)).cast("bigint").alias("word_chars"),
        _array_size(F.array_distinct(repeated_positions)).alias("n_repeat_words"),
    )


def _find_repeated_trigrams(words: Column) -> Column:
    """Return the start positions of word trigrams that occur more than once.

    Sorting integers that pack a hash and a position cheaply rules out most trigrams. The remaining
    candidates are sorted and compared as strings, so the result is exact.
    """

    def get_trigram(i: Column) -> list[Column]:
        return [F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)]

    packed_hashes = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda _, i: F.xxhash64(*get_trigram(i))
        .bitwiseAND(~_POSITION_MASK)
        .bitwiseOR(i),
    )
    candidates = _filter_duplicates_by_key(
        packed_hashes, lambda value: value.bitwiseAND(~_POSITION_MASK)
    )
    candidate_trigrams = F.transform(
        F.transform(
            candidates, lambda value: value.bitwiseAND(_POSITION_MASK).cast("int")
        ),
        lambda i: F.struct(
            F.concat_ws(" ", *get_trigram(i)).alias("run"), i.alias("at")
        ),
    )
    return _filter_duplicates_by_key(candidate_trigrams, lambda value: value["run"])[
        "at"
    ]


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the values whose key occurs more than once. Values must sort by their key first."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, i: (key(value) == key(F.get(sorted_values, i - 1)))
            | (key(value) == key(F.get(sorted_values, i + 1))),
        )

    return _let(F.sort_array(values), keep_adjacent_duplicates)


def _count_character_classes(text: Column) -> Column:
    """Count the characters in each class.

    Most prose consists of a-z and spaces. These are stripped first, in long runs, so that only the
    remainder is matched against Unicode categories.
    """

    def count_removed_bytes(remainder: Column) -> Column:
        return F.octet_length(text) - F.octet_length(remainder)

    def count_by_class(remainder: Column, num_spaces: Column) -> Column:
        ascii_counts = {
            "letter": count_removed_bytes(remainder) - num_spaces,
            "space": num_spaces,
        }
        return F.zip_with(
            F.array(*(ascii_counts.get(name, F.lit(0)) for name in CHARACTER_CLASSES)),
            _count_pattern_matches(
                remainder, [pattern for pattern, _ in CHARACTER_CLASSES.values()]
            ),
            lambda ascii_count, match_count: ascii_count + match_count,
        )

    return _let(
        count_removed_bytes(F.replace(text, F.lit(" "))),
        lambda num_spaces: _let(
            _remove_characters(text, "[a-z ]"),
            lambda remainder: count_by_class(remainder, num_spaces),
        ),
    )


def _count_pattern_matches(text: Column, patterns: list[str]) -> Column:
    """Count the characters matching each pattern, excluding those matched by earlier patterns.

    The last pattern is treated as a catch-all.
    """
    first_pattern, *remaining_patterns = patterns
    if not remaining_patterns:
        return F.array(F.length(text))

    def count_matches(remainder: Column) -> Column:
        return F.concat(
            F.array(F.length(text) - F.length(remainder)),
            _count_pattern_matches(remainder, remaining_patterns),
        )

    return _let(_remove_characters(text, first_pattern), count_matches)


def _character_divergence(text: Column, references: list[LanguageProfile]) -> Column:
    distinct_freqs = dict.fromkeys(
        tuple(reference.characters) for reference in references
    )
    return _let(
        _count_character_classes(text),
        lambda counts: F.array_min(
            F.array(*(_js_divergence(counts, freqs) for freqs in distinct_freqs))
        ),
    )


def _extract_terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_TERM_PATTERN), 0)


def _compute_term_metrics(terms: Column, references: list[LanguageProfile]) -> Column:
    """Return the term count and the divergence from the nearest reference profile.

    Each histogram has one bin per common word of the language, plus one for all other words.
    """
    vocabulary = sorted({word for reference in references for word in reference.words})

    def compute_divergence(counts: Column, reference: LanguageProfile) -> Column:
        word_indices = F.lit([vocabulary.index(word) for word in reference.words])
        histogram = _let(
            F.transform(word_indices, lambda i: F.get(counts, i)),
            lambda common_counts: F.concat(
                common_counts, F.array(F.size(terms) - _array_sum(common_counts))
            ),
        )
        freqs = list(reference.words.values())
        return _let(
            histogram,
            lambda bins: _js_divergence(bins, [*freqs, max(0, 1 - sum(freqs))]),
        )

    min_divergence = _let(
        _count_vocabulary_words(terms, vocabulary),
        lambda counts: F.array_min(
            F.array(
                *(compute_divergence(counts, reference) for reference in references)
            )
        ),
    )
    return F.struct(F.size(terms).alias("size"), min_divergence.alias("divergence"))


def _count_vocabulary_words(terms: Column, vocabulary: list[str]) -> Column:
    """Count the occurrences in ``terms`` of each word in a sorted vocabulary.

    Sorting the terms together with the vocabulary gives one run per word, of length count + 1.
    """

    def find_run_boundaries(sorted_terms: Column) -> Column:
        return F.filter(
            F.sequence(F.lit(0), F.size(sorted_terms)),
            lambda i: ~F.get(sorted_terms, i - 1).eqNullSafe(F.get(sorted_terms, i)),
        )

    def count_occurrences(boundaries: Column) -> Column:
        return F.transform(
            vocabulary_array,
            lambda _, i: F.get(boundaries, i + 1) - F.get(boundaries, i) - 1,
        )

    vocabulary_array = F.lit(vocabulary).cast("array<string>")
    matched_terms = F.filter(terms, lambda term: term.isin(vocabulary))
    return _let(
        _let(
            F.sort_array(F.concat(matched_terms, vocabulary_array)), find_run_boundaries
        ),
        count_occurrences,
    )


def _js_divergence(counts: Column, expected_freqs: Sequence[float]) -> Column:
    """Compute the Jensen-Shannon divergence, in bits, between a histogram and a distribution."""

    def half_kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q)) / 2).otherwise(0.0)

    def compute_divergence(total: Column) -> Column:
        observed = F.transform(counts, lambda count: count / total)
        expected = F.lit([float(freq) for freq in expected_freqs])
        return _array_sum(
            F.zip_with(
                observed, expected, lambda p, q: half_kl_term(p, q) + half_kl_term(q, p)
            )
        )

    return F.greatest(
        _let(F.greatest(_array_sum(counts), F.lit(1.0)), compute_divergence), F.lit(0.0)
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _remove_characters(text: Column, char_pattern: str) -> Column:
    return F.regexp_replace(text, f"{char_pattern}+", "")


def _array_size(values: Column) -> Column:
    return F.size(values).cast("bigint")


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
