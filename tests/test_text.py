"""Tests for text normalization, tokenization and timestamp functions."""

import random
import unicodedata
from datetime import datetime, timedelta, timezone

from pyspark.sql.functions import lit

from pagesheaf.functions import text, timestamps
from tests.support import plain_text
from tests.support.compare import evaluate_column_function


def test_normalize_examples(spark):
    examples = {
        None: "",
        "": "",
        "  A -\tB!\n": "a  b!",
        "E-mail_X: 50% (ok)?": "email_x 50 ok?",
        "É²½\xa0ß": "é²½ ß",
        "- edge -": "edge",
        "ΟΔΟΣ ΣΟΣ.": "οδος σος.",
        "İ": "i\N{COMBINING DOT ABOVE}",
        "e\N{COMBINING ACUTE ACCENT}\N{ZERO WIDTH SPACE}x\x1c\x85y": "ex y",
    }
    assert evaluate_column_function(spark, text.normalize, examples) == list(
        examples.values()
    )


def test_normalize_matches_python_on_unicode_3_2_characters(spark):
    characters = [
        c
        for c in map(chr, range(0x30000))
        if unicodedata.ucd_3_2_0.category(c) not in ("Cn", "Cs")
    ]
    texts = [
        " x".join(characters[start : start + 500])
        for start in range(0, len(characters), 500)
    ]
    assert evaluate_column_function(spark, text.normalize, texts) == list(
        map(plain_text.normalized, texts)
    )


def test_whitespace_collapse_and_strip_match_python(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices([*text.WHITE_SPACE, *" aé-" * 10], k=12))
        for _ in range(500)
    ]
    assert evaluate_column_function(spark, text.collapse_space, texts) == [
        " ".join(value.split()) for value in texts
    ]
    assert evaluate_column_function(spark, text.strip_space, texts) == [
        value.strip() for value in texts
    ]


def test_distinct_words_strips_punctuation(spark):
    assert evaluate_column_function(
        spark, text.distinct_words, [None, "", "a.b,  c! ? ab"]
    ) == [[], [], ["ab", "c"]]


def test_whole_word_match_requires_word_boundaries(spark):
    examples = {
        "c++": True,
        "abc++ c++.": True,
        "c+": False,
        "éc++": False,
        "𠮷c++": False,
        "🌱c++": True,
        "c++_": False,
    }
    phrase = text.mark_word_boundaries(lit("c++"))
    matches = evaluate_column_function(
        spark, lambda value: text.mark_word_boundaries(value).contains(phrase), examples
    )
    assert matches == list(examples.values())


def test_timestamps_ignore_session_timezone_dst_gap(spark):
    datetimes = [
        datetime(2025, 3, 9, 2, 30, 0, 7),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]
    expected_micros = [
        (dt - datetime(1970, 1, 1)) // timedelta(microseconds=1) for dt in datetimes
    ]
    assert (
        evaluate_column_function(
            spark, timestamps.epoch_micros, datetimes, "timestamp_ntz"
        )
        == expected_micros
    )
    expected_hours = [datetime(2025, 3, 9, 2), datetime(1969, 12, 31, 23)]
    assert (
        evaluate_column_function(
            spark, timestamps.hour_start, datetimes, "timestamp_ntz"
        )
        == expected_hours
    )


def test_timezone_aware_datetime_is_stored_as_utc(spark):
    noon = datetime(2025, 1, 1, 12, tzinfo=timezone(timedelta(hours=2)))
    assert spark.range(1).select(timestamps.timestamp_literal(noon)).first()[
        0
    ] == datetime(2025, 1, 1, 10)
