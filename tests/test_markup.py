"""Tests for parsing HTML titles, text, links and entities. The malformed markup here is synthetic."""

import html
import random
import time
from dataclasses import astuple
from html.entities import html5

import pytest
from pyspark.sql.functions import struct

from pagesheaf.functions import markup
from pagesheaf.functions.entities import decode_entities
from tests.support.compare import evaluate_column_function
from tests.support.fixtures import get_cached_model
from tests.support.plain_text import parse_markup


def all_parts(page):
    return struct(
        markup.title_source(page), markup.readable_text(page), markup.hrefs(page)
    )


def test_extracts_readable_text(spark):
    examples = {
        "<title> T </title><li>a</li><li>b</li>": " T ab",
        '<script>var t="</p>";</script>x<!-- c --><style>p{}</style>y': "xy",
        "<p>R&amp;D &amp;lt;": "R&D &lt;",
        "3 < 4 > 2 <é> <": "3 < 4 > 2 <é> <",
        "<img alt='a > b'>x<p it's>y": "xy",
        "a<SCRIPT src=x>never closed": "a",
        "a<!-- never closed <p>": "a",
        'a<a href="cut > off': "a",
        "a<!-->b<!--->c<!-- --!>d<?xml ?>e</>f</ x>g": "abcdefg",
        "<scripted>a</scripted>": "a",
        "&am<b>p;": "&amp;",
        "<title>a <b> c</title>": "a <b> c",
        "<script><!-- w('<script>x</script>') --></script>after": "after",
        "<script><!-- open </script>after": "after",
        "<svg><title/><style/></svg><p>a</p><svg></svg>": "a",
        "<title/><p>a</p><svg></svg>": "<p>a</p><svg></svg>",
        "&lt;<xmp><b>&amp;</b></xmp>&gt;<IFRAME src=x><p>a</iframe><noframes></noframes>&amp;": "<<b>&amp;</b>><p>a&",
    }
    assert evaluate_column_function(spark, markup.readable_text, examples) == list(
        examples.values()
    )


def test_text_extraction_preserves_characters_and_handles_raw_and_foreign_content(
    spark,
):
    examples = {
        "<p>a\ufdd0 &amp; &eacute;\ufdd0\ufdd0\x01</p>": "a\ufdd0 & é\ufdd0\ufdd0\x01",
        "a<plaintext><b>&amp;</b></plaintext><svg>\n<i>": "a<b>&amp;</b></plaintext><svg>\n<i>",
        "<svg><![CDATA[x<y]]></svg>": "x<y",
        "<svg>&am<![CDATA[p; &lt;]]]><![cdata[no]]></svg><![CDATA[no>yes]]>": "&amp; &lt;]yes]]>",
        "<math><![CDATA[<b>never closed": "<b>never closed",
        "<svg/><![CDATA[a]]><svg><svg></svg><![CDATA[b]]></SVG><![CDATA[c]]>": "b",
        "<svg><g><p><![CDATA[a]]><title/><i>b": "<i>b",
        "<svg><desc><![CDATA[a]]></desc><title>b<tspan>c</tspan><![CDATA[<d>]]></title></svg>": "abc<d>",
        "<svg><foreignObject><xmp><i></xmp><p><![CDATA[a]]></p></foreignObject><![CDATA[b]]></svg>": "<i>b",
        "<svg><script/>a<style>x</style>b<plaintext><g>c</g><xmp><g>&lt;</xmp></svg>": "abc<",
        "<script src=x /><svg></script><![CDATA[a]]>b<svg><style/></svg>c": "bc",
        "<!-- <svg> --><a title='<svg>'><script><svg></script><![CDATA[a]]><textarea/><svg><b>": "<svg><b>",
        "<svg><title/></svg>x" * 700: "x" * 700,
    }
    assert evaluate_column_function(spark, markup.readable_text, examples) == list(
        examples.values()
    )


def test_extracts_title_source(spark):
    examples = {
        "no title": None,
        "<title></title>x": "",
        "<title>": "",
        "<title": None,
        "<svg><title/></svg><iframe><title>x</title></iframe><title>A</title>": "A",
        "<!-- <title>Draft</title> --><script>'<title>'</script><TITLE lang=en> A </TITLE><title>B</title>": " A ",
        "<svg><title>A<tspan>&amp;</tspan><![CDATA[&]]></title></svg><title>B</title>": "A&amp;&amp;",
        "<plaintext><title>A</title>": None,
        "<meta content='<title>x</title>'><title>cut": "cut",
    }
    assert evaluate_column_function(spark, markup.title_source, examples) == list(
        examples.values()
    )


def test_extracts_hrefs(spark):
    examples = {
        "<a href=a target=_blank><A title='>' HREF = \"b\"><a href='c' href='d'>": [
            "a",
            "b",
            "c",
        ],
        "<a href=''><a name=x><a href><a href href=x><area href=m><a data-href=n><a title='href=o'>": [],
        "<!-- <a href=a> --><script><a href=b></script><a href=c": [],
        '<a href="cut off': [],
        "<svg><![CDATA[><a href=a>]]><script/><style></style><a href=b></svg><plaintext><a href=c>": [
            "b"
        ],
        "<svg><title/></svg><a href=a><noframes><a href=b></noframes><a href=c><xmp><a href=d>": [
            "a",
            "c",
        ],
        "<a href='?a=1&amp;b=2&copy=3&copy'>": ["?a=1&b=2&copy=3©"],
    }
    assert evaluate_column_function(spark, markup.hrefs, examples) == list(
        examples.values()
    )


@pytest.mark.parametrize("start", ["", "<svg><title/></svg>"])
def test_parsing_random_markup_matches_reference_tokenizer(spark, start):
    fragments = "< > </ / <! <? <!-- --> - ! = \" ' <a <A href =x <p"
    fragments += " <title> </title <textarea> </textarea> <style> </style"
    fragments = [
        *fragments.split(),
        " ",
        " ",
        " ",
        "\n",
        "x",
        "é",
        "&amp;",
        "&",
        "<a href=",
        "<a href='y'>",
        ">",
        ">",
    ]
    rng = random.Random(0)
    pages = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(20_000)
    ]
    for page, actual in zip(
        pages,
        evaluate_column_function(spark, all_parts, [start + page for page in pages]),
    ):
        assert tuple(actual) == astuple(parse_markup(page)), page


def test_parsing_sample_pages_matches_reference_tokenizer(spark, sample_dir):
    pages = [row.html for row in get_cached_model(sample_dir).table("pages")]
    assert list(map(tuple, evaluate_column_function(spark, all_parts, pages))) == [
        astuple(parse_markup(page)) for page in pages
    ]


def test_decodes_all_named_entities(spark):
    texts = [f"a&{name} b&{name}x;" for name in html5] + [
        "&notit; &nope; && &; &Amp; &"
    ]
    assert evaluate_column_function(spark, decode_entities, texts) == list(
        map(html.unescape, texts)
    )


def test_decodes_numeric_entities(spark):
    code_points = [
        0,
        9,
        38,
        233,
        *range(0x80, 0xA1),
        0xD7FF,
        0xD800,
        0xDFFF,
        0xFEFF,
        0x1F331,
        0x110000,
        10**30,
    ]
    texts = [f"&#{n}; &#x{n:x}; &#X000000000{n:X}- &#{n}" for n in code_points] + [
        "&#; &#x; &#xg;"
    ]
    assert evaluate_column_function(spark, decode_entities, texts) == list(
        map(html.unescape, texts)
    )


@pytest.mark.parametrize(
    "unit",
    [
        *[
            "<",
            "<a ",
            "<a b='",
            "<!--",
            "<script><!--<script>",
            "<title",
            "<title/>",
            "&",
            "&#1",
            "<b>x",
        ],
        *["<svg ", "<svg>", "<svg><![CDATA["],
    ],
)
def test_large_pathological_pages_parse_without_overflow_or_timeout(spark, unit):
    start_time = time.monotonic()
    evaluate_column_function(spark, all_parts, [unit * 200_000])
    assert time.monotonic() - start_time < 30
