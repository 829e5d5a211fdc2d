"""Tests for category parsing, store name sanitization and category column detection. Invalid bytes are synthetic."""

import random

import pytest
from pyspark.sql.types import ArrayType, IntegerType, StringType

from pagesheaf.functions import cells
from pagesheaf.operators.stores import find_category_column
from tests.support import model
from tests.support.compare import evaluate_column_function


def test_category_names_parses_strings(spark):
    examples = {
        **{
            blank: ["Uncategorized"]
            for blank in (None, "", " ", ",", "[]", '["  ",""]')
        },
        "a|b;c/d": ["a", "b", "c", "d"],
        "a,a": ["a", "a"],
        ' ["a,b", " c"] ': ["a,b", "c"],
        '["a",null,1,true,"true",false]': ["a", "None", "1", "True", "true", "False"],
        "[a, b]": ["[a", "b]"],
        "['a','b']": ["['a'", "'b']"],
        '["a",]': ['["a"', "]"],
        '["a"': ['["a"'],
        '["a"] x': ['["a"] x'],
        '["a"],["b"]': ['["a"]', '["b"]'],
        '["a"]]': ['["a"]]'],
        '[{"a":1,"a":2},"x,y"]': ['{"a":1,"a":2}', "x,y"],
        "[01]": ["[01]"],
        f"[{10**45}]": [str(10**45)],
    }
    assert evaluate_column_function(spark, cells.category_names, examples) == list(
        examples.values()
    )


def test_category_names_matches_reference_model_on_random_strings(spark):
    rng = random.Random(0)
    tokens = ['"a"', '"b;c"', '"\\u00e9"', '"\\x"', "null", "true", *'"7,,, \t\xa0]|']
    texts = [
        "[" + "".join(rng.choices(tokens, k=rng.randrange(6))) + "]"
        for _ in range(5000)
    ]
    for text, names in zip(
        texts, evaluate_column_function(spark, cells.category_names, texts)
    ):
        assert names == model.parse_category_names(text), text


def test_category_names_does_not_split_array_elements(spark):
    arrays = [None, [None, " "], [" a,b ", None, "a,b"]]
    actual = evaluate_column_function(
        spark,
        lambda col: cells.category_names(col, ArrayType(StringType())),
        arrays,
        "array<string>",
    )
    assert actual == [["Uncategorized"], ["Uncategorized"], ["a,b", "a,b"]]


def test_category_names_casts_integers_to_strings(spark):
    actual = evaluate_column_function(
        spark,
        lambda col: cells.category_names(col, IntegerType()),
        [0, -3, None],
        "int",
    )
    assert actual == [["0"], ["-3"], ["Uncategorized"]]


def test_decode_utf8_drops_invalid_bytes(spark):
    rng = random.Random(0)
    boundary_bytes = bytes.fromhex(
        "00 41 7F 80 8F 90 9F A0 BD BF C1 C2 E0 ED EF F0 F1 F4 FF"
    )
    data = [bytes(rng.choices(boundary_bytes, k=8)) for _ in range(5000)] + [
        b"a\xef\xbf\xbdb"
    ]
    assert evaluate_column_function(spark, cells.decode_utf8, data, "binary") == [
        value.decode(errors="ignore") for value in data
    ]


def test_store_name_sanitizes_input_and_is_idempotent(spark):
    examples = {
        None: "Uncategorized",
        "\xa0": "Uncategorized",
        " Market  Trends ": "Market_Trends",
        "a/b:c": "a_b_c",
        "a<>b": "a_b",
        "a * b": "a___b",
        "007=5%": "007=5%",
        "🌱" * 250: "🌱" * 200,
    }
    assert evaluate_column_function(spark, cells.store_name, examples) == list(
        examples.values()
    )
    assert evaluate_column_function(spark, cells.store_name, examples.values()) == list(
        examples.values()
    )


@pytest.mark.parametrize(
    ("columns", "expected"),
    [
        (["Type", "Tag"], "Tag"),
        (["mime_type"], None),
        (["label", "CATEGORY"], "CATEGORY"),
        (["tags", "TAGS"], "TAGS"),
    ],
)
def test_find_category_column(columns, expected):
    assert find_category_column(columns) == expected
