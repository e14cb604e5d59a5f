import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from colink.llm import queries
from colink.llm.quality_rules import (
    LanguageProfile,
    QualityRules,
    assess_quality,
    drop_low_quality,
    fit_language_profile,
)
from tests.helpers import get_executed_plan, create_df, in_order, rows, read_table_rows
from tests.llm.corpus import (
    documents,
    collect_retained_docs,
    generate_edge_case_rows,
    generate_text,
)

BASE_METRIC_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)

# Original text written for these tests.
ENGLISH_TEXT = (
    "The harbour was quiet when the ferry came in, and most of the passengers went straight to the"
    " station. Anna stayed behind to look for her uncle, who had promised to meet her at six."
    " It was 1998, the year of the long winter, and a thin sheet of ice still lay on the steps."
    " Would he come? She waited by the clock for an hour before she set out on foot, carrying both"
    " bags."
)


def compute_base_metrics(doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def distance(left, right):
    def kl_divergence_to_mixture(probs, other_probs):
        return sum(
            p * math.log2(2 * p / (p + q)) for p, q in zip(probs, other_probs) if p
        )

    return math.sqrt(
        (kl_divergence_to_mixture(left, right) + kl_divergence_to_mixture(right, left))
        / 2
    )


def test_base_metrics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "ab ", "A ", "\n", "\r\n", " ", "#", "😀", " ", "\x0b"]
    docs = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id))) for doc_id in range(200)
    ] + generate_edge_case_rows()
    result_df = assess_quality(documents(spark, docs)).select(*BASE_METRIC_COLUMNS)
    assert rows(result_df) == in_order(compute_base_metrics(*row) for row in docs)


def test_distances_use_nearest_language_profile(spark):
    near_profile = LanguageProfile(
        [0.5, 0.2, 0.1, 0.1, 0.1, 0, 0], {"ab": 0.3, "zz": 0.2}
    )
    far_profile = LanguageProfile([0, 0, 0, 0, 0, 0.5, 0.5], {"zz": 1.0})
    references = {"x": far_profile, "y": near_profile}
    rules = QualityRules(
        min_histogram_characters=1, min_histogram_words=1, references=references
    )
    row = assess_quality(documents(spark, [(1, "Ab ab, é7! #")]), rules).first()
    char_freqs = [count / 12 for count in (4, 3, 1, 1, 1, 1, 1)]
    assert row.character_distance == pytest.approx(
        distance(char_freqs, near_profile.characters)
    )
    assert row.word_distance == pytest.approx(
        distance([2 / 3, 0, 1 / 3], [0.3, 0.2, 0.5])
    )


def test_character_and_word_distances_match_brute_force(spark):
    profile_word_freqs = {
        "zz": 0.1,
        "é": 0.2,
        "a": 0.3,
        "ａ": 0.05,
        "𝐚": 0.05,
        "absent": 0.1,
    }
    profile = LanguageProfile([0.4, 0.2, 0.1, 0.1, 0.1, 0.06, 0.04], profile_word_freqs)
    rules = QualityRules(
        min_histogram_characters=1, min_histogram_words=1, references={"x": profile}
    )
    char_classes = ["abzéａ𝐚", " \t\n\u00a0", "AÉ", ",", "7", "¿", "#😀"]
    rng = random.Random(1)
    words, separators = [
        "zz",
        "é",
        "É",
        "a",
        "A",
        "ab",
        "ａ",
        "𝐚",
    ], "    \t\n\u00a0,7¿#😀"
    terms_per_doc = [rng.choices(words, k=size) for size in range(1, 60)]
    texts = [
        "".join(word + rng.choice(separators) for word in terms)
        for terms in terms_per_doc
    ]
    result_df = assess_quality(documents(spark, list(enumerate(texts))), rules)
    for row, text, terms in zip(
        sorted(result_df.collect()), texts, terms_per_doc, strict=True
    ):
        char_freqs = [
            sum(map(text.count, char_class)) / len(text) for char_class in char_classes
        ]
        word_counts = Counter(
            term if term in profile_word_freqs else None
            for term in map(str.lower, terms)
        )
        word_freqs = [
            word_counts[word] / len(terms) for word in [*profile_word_freqs, None]
        ]
        assert row.character_distance == pytest.approx(
            distance(char_freqs, profile.characters)
        )
        assert row.word_distance == pytest.approx(
            distance(word_freqs, [*profile_word_freqs.values(), 0.2])
        )


def test_keeps_prose_and_drops_low_quality_text(spark):
    clean_texts = [
        ENGLISH_TEXT,
        *(
            generate_text(size, 1, lang)
            for size in (55, 900)
            for lang in ("en", "de", "es")
        ),
    ]
    words = generate_text(400, 2).split()
    # Deliberately corrupted text.
    low_quality_texts = [
        " ".join(words).upper(),
        "### ".join(words),
        " | ".join(words),
        " ".join(word for word in words if len(word) > 5),
        " ".join(str(i**3) for i in range(200)),
        " ".join(words[:30] * 5),
        generate_text(49, 3),
        "",
        None,
    ]
    docs = [*enumerate(clean_texts + low_quality_texts), (0, ENGLISH_TEXT)]
    assert sorted(collect_retained_docs(drop_low_quality(documents(spark, docs)))) == [
        (0, ENGLISH_TEXT),
        *enumerate(clean_texts),
    ]


def test_skips_distance_checks_for_small_samples_and_unknown_languages(spark):
    uppercase_text = generate_text(200, 1).upper()
    short_numeric_text = " ".join(f"{i:02}" for i in range(60))
    docs = [
        (1, uppercase_text, "en"),
        (2, uppercase_text, None),
        (3, uppercase_text, "fi"),
        (4, short_numeric_text, "en"),
    ]
    result_df = assess_quality(
        create_df(spark, docs, "doc_id bigint, text string, lang string")
    )
    null_distance_cols = F.isnull("character_distance"), F.isnull("word_distance")
    flags_df = result_df.select("doc_id", "kept", *null_distance_cols)
    assert rows(flags_df) == [(doc_id, *[doc_id > 2] * 3) for doc_id in (1, 2, 3, 4)]


def test_fitted_profile_adds_language_support(spark):
    latin_to_greek = str.maketrans("abcdefghiklmnoprstuw", "αβγδεζηθικλμνξπρστυφ")
    docs = [
        (doc_id, generate_text(400, doc_id).translate(latin_to_greek))
        for doc_id in range(12)
    ]
    unseen_df = documents(spark, docs[10:])
    assert drop_low_quality(unseen_df).count() == 0
    rules = QualityRules(
        references={"el": fit_language_profile(documents(spark, docs[:10]))}
    )
    assert drop_low_quality(unseen_df, rules).count() == 2


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(documents(spark, [])).count() == 0


def test_sample_data_report_matches_labels_without_shuffle_or_python_udfs(
    spark, sample_dir
):
    report_df = queries.quality_rule_report(spark, sample_dir)
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(report_df))
    report = {row.doc_id: row for row in report_df.collect()}
    for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text"):
        assert tuple(
            report[doc_id][: len(BASE_METRIC_COLUMNS)]
        ) == compute_base_metrics(doc_id, text)
    matches_label = [
        report[doc_id].kept == bool(quality)
        for doc_id, quality in read_table_rows(
            sample_dir, "labels", "doc_id", "quality"
        )
        if not report[doc_id].base_failed
    ]
    assert sum(matches_label) >= 0.99 * len(matches_label)
