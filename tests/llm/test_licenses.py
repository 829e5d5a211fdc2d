"""Tests for template automata and license scanning. The copyright holders are fictional."""

import random
import re

import pytest
from pyspark.sql.functions import col

from pagesheaf.llm.license_templates import FULL_TEXT, TEMPLATES, optional, replaceable
from pagesheaf.llm.licenses import format_match_labels, scan_licenses
from pagesheaf.llm.template_automata import TemplateAutomaton, extract_words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_dirty_documents_df,
)


def labels(docs):
    return [
        doc_labels
        for _, doc_labels in sorted(
            scan_licenses(docs)
            .select("doc_id", format_match_labels(col("matches")))
            .collect()
        )
    ]


def test_automaton_agrees_with_equivalent_regex():
    nested_optional = optional(f"b {optional('c')}")
    markup = f"a {nested_optional} {replaceable('gap', 'words{1,2}')} a a {replaceable('end', 'b|c c')}"
    automaton = TemplateAutomaton(markup)
    pattern = re.compile("a(bc?)?.{1,2}aa(b|cc)")
    rng = random.Random(0)
    for _ in range(3000):
        text = "".join(rng.choices("aabc", k=rng.randrange(14)))
        matches = list(automaton.matches(extract_words(" ".join(text))))
        assert bool(matches) == bool(pattern.search(text))
        assert all(pattern.fullmatch(text[start:end]) for start, end in matches)


@pytest.mark.parametrize(
    "markup",
    ["", optional("a"), "a <<beginOptional>>", "a <<endOptional>>", "a <<other>>"],
)
def test_rejects_invalid_templates(markup):
    with pytest.raises(ValueError):
        TemplateAutomaton(markup)


def test_detects_license_mentions_and_notices(spark):
    examples = {
        **dict.fromkeys(EDGE_CASE_TEXTS, ""),
        "ends with MIT": "",
        "License follows in another document": "",
        "submit license, émit license, mit licenses": "",
        "the_MIT\n\nlicense; cc-BY": "cc-by,mit",
        "Licensed under the Apache License, Version 2.0.": "apache,apache-2.0",
        "Licensed under the Apache License, Version 1.1.": "apache",
        "This work is licensed under the GNU General Public License, version 3.": "gpl,gpl-3.0",
        "under the terms of the GNU Lesser General Public License v2.1": "lgpl-2.1",
        "Licensed under CC BY-NC 4.0. All rights reserved.": "all-rights-reserved,cc-by,cc-by-nc-4.0",
        "available under a Creative Commons Attribution-ShareAlike 3.0 License": "cc-by-sa-3.0",
        "filler " * 50_000 + "mit license " * 5000: "mit",
    }
    assert labels(make_dirty_documents_df(spark, dict(enumerate(examples)))) == list(
        examples.values()
    )


def test_full_text_match_allows_any_holder_but_rejects_altered_wording(spark):
    full_text_templates = [
        template for template in TEMPLATES if template.score == FULL_TEXT
    ]
    texts = []
    for template in full_text_templates:
        filled_markup = re.sub(
            "<<var.*?>>", "2031 Example Widgets and friends", template.markup
        )
        required_text = re.sub(
            "<<beginOptional>>.*?<<endOptional>>", " ", filled_markup
        )
        texts += [
            "preface " * 500 + re.sub("<<.*?>>", "", filled_markup).upper(),
            required_text,
            required_text.replace(" no event", " event"),
        ]
    expected = [
        label
        for template in full_text_templates
        for label in (template.label, template.label, "")
    ]
    assert labels(make_documents_df(spark, enumerate(texts))) == expected


def test_matches_published_mit_and_isc_texts(spark):
    mit = """MIT License

        Copyright (c) 2031 Example Widgets

        Permission is hereby granted, free of charge, to any person obtaining a copy
        of this software and associated documentation files (the "Software"), to deal
        in the Software without restriction, including without limitation the rights
        to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is
        furnished to do so, subject to the following conditions:

        The above copyright notice and this permission notice shall be included in all
        copies or substantial portions of the Software.

        THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
        IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
        FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
        AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
        LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
        OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
        SOFTWARE."""
    isc = """Copyright (c) 2031, Ada Example

        Permission to use, copy, modify, and/or distribute this software for any
        purpose with or without fee is hereby granted, provided that the above
        copyright notice and this permission notice appear in all copies.

        THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES
        WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
        MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
        ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
        WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
        ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF
        OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
    rows = sorted(scan_licenses(make_documents_df(spark, {1: mit, 2: isc})).collect())
    assert [
        [match.label for match in row.matches if match.score == FULL_TEXT]
        for row in rows
    ] == [["mit"], ["isc"]]


def test_distinguishes_published_bsd_variants_by_clauses(spark):
    conditions = """Copyright (c) 2031, Example Widgets

        Redistribution and use in source and binary forms, with or without
        modification, are permitted provided that the following conditions are met:

        1. Redistributions of source code must retain the above copyright notice, this
           list of conditions and the following disclaimer.

        2. Redistributions in binary form must reproduce the above copyright notice,
           this list of conditions and the following disclaimer in the documentation
           and/or other materials provided with the distribution."""
    endorsement = """3. Neither the name of the copyright holder nor the names of its
           contributors may be used to endorse or promote products derived from
           this software without specific prior written permission."""
    disclaimer = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
        AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
        IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
        DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
        FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
        DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
        SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
        CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
        OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
        OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
    # The last clause is made up for the test.
    texts = [
        f"{conditions}\n{third_clause}\n{disclaimer}"
        for third_clause in ("", endorsement, "3. It may not be sold.")
    ]
    texts.append(re.sub(r"\b[123]\. ", "* ", texts[1]))
    assert labels(make_documents_df(spark, enumerate(texts))) == [
        "bsd-2-clause",
        "bsd-3-clause",
        "",
        "bsd-3-clause",
    ]


def test_matches_include_word_offsets(spark):
    (row,) = scan_licenses(
        make_documents_df(spark, {1: "Hello. Released under the MIT License!"})
    ).collect()
    assert (row.n_words, row.matches) == (6, [(1, 6, "mit", 0.9), (4, 6, "mit", 0.5)])
