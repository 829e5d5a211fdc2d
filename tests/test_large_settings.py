"""Tests that compare large taxonomies and whitelists against brute-force substring matching."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length

from pagesheaf.operators.automata import AUTOMATON_BYTES
from pagesheaf.operators.taxonomy import Taxonomy
from pagesheaf.operators.whitelist import Whitelist
from tests.support.compare import assert_same_rows
from tests.support.metrics import recorded


def made_up(rng, alphabet, min_length, max_length):
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))


def find_matching_entries(entries, text):
    return sorted({entry for entry in entries if entry[-1] in (text or "")})


def test_matches_100k_keywords_in_single_scan(spark, tmp_path):
    rng = random.Random(0)
    entries = {
        (f"c{rng.randrange(500)}", made_up(rng, "abcé🌱 ", 4, 14))
        for _ in range(101_000)
    }
    texts = [None, "", *(made_up(rng, "abcé🌱 ", 1, 400) for _ in range(40))]
    assert len(entries) > 100_000
    spark.createDataFrame(zip(texts), "content string").write.parquet(
        f"{tmp_path}/texts"
    )
    taxonomy = Taxonomy(
        spark.createDataFrame(entries, "category string, keyword string")
    )
    with recorded(spark, tmp_path) as metrics:
        actual = taxonomy.with_hits(spark.read.parquet(f"{tmp_path}/texts")).collect()
    assert metrics.rows_read("content") == len(texts)
    expected = {text: find_matching_entries(entries, text) for text in texts}
    assert {text: list(map(tuple, hits)) for text, hits in actual} == expected

    for text, category, score in taxonomy.classify(
        spark.read.parquet(f"{tmp_path}/texts")
    ).collect():
        scores = Counter(name for name, _ in expected[text])
        assert (score, category) == max(
            ((n, name) for name, n in scores.items()), default=(0, "Uncategorized")
        )


@pytest.mark.parametrize(
    ("max_inline", "max_bytes"), [(100, 0), (0, AUTOMATON_BYTES), (0, 1000)]
)
def test_matches_overlapping_nested_and_multi_category_keywords(
    spark, max_inline, max_bytes
):
    entries = [
        *(("x", word) for word in ("a", "aa", "aaa", "aba", "bab", "a\0", "", "aa")),
        ("y", "aa"),
        ("Y", "b"),
    ]
    texts = [None, "", "aaa", "aaa", "ababa", "Aa\0", "c" * 100_000 + "ab"]
    taxonomy = Taxonomy(
        spark.createDataFrame([*entries, ("z", None)], Taxonomy.COLUMNS),
        max_inline,
        max_bytes,
    )
    actual = taxonomy.with_hits(
        spark.createDataFrame(zip(texts), "content string")
    ).collect()
    assert_same_rows(
        [(text, list(map(tuple, hits))) for text, hits in actual],
        [(t, find_matching_entries(entries, t)) for t in texts],
    )


@pytest.mark.parametrize(
    "max_bytes", [AUTOMATON_BYTES, 0], ids=["automaton", "signatures"]
)
@pytest.mark.parametrize("odd_entries", [[], ["", "é", "🌱.a"]])
def test_large_whitelist_finds_all_substring_matches_in_host(
    spark, max_bytes, odd_entries
):
    rng = random.Random(1)
    names = [made_up(rng, "abcdé🌱.-", 4, 40) for _ in range(6000)]
    entries = list(zip([*names, *odd_entries]))
    hosts = [
        None,
        "",
        *names[:20],
        *[f"www.{names[0]}"] * 100,
        *(f"{a}{b[1:]}:81" for a, b in zip(names, names[-99:])),
    ]
    whitelist = Whitelist(
        spark.createDataFrame(entries, "host string"), max_automaton_bytes=max_bytes
    )
    flagged_df = whitelist.with_gates(
        spark.createDataFrame(zip(hosts), "name string"), col("name")
    )
    actual = whitelist.with_matches(flagged_df, col("name"), "entries").collect()
    expected = [
        (
            host,
            (host or "",) in entries,
            bool(find_matching_entries(entries, host)),
            find_matching_entries(entries, host),
        )
        for host in hosts
    ]
    assert_same_rows(
        [(*row[:3], list(map(tuple, row.entries))) for row in actual], expected
    )


def test_probe_count_scales_with_host_length_not_entry_lengths(spark):
    entries_df = spark.range(20_000).selectExpr(
        "concat(left(sha2(string(id), 256), 5 + id % 60), '.example.org') AS host"
    )
    signatures = Whitelist(entries_df).signatures
    hosts_df = entries_df.filter("hash(host) % 50 = 0").selectExpr(
        "concat('www.', host) AS name"
    )
    n_hosts, n_characters = hosts_df.agg(count("*"), F.sum(length("name"))).first()
    assert signatures.probes(hosts_df, "name").count() < n_characters
    # All entries share a suffix, but none is indexed by that suffix.
    assert n_hosts <= signatures.candidates(hosts_df, "name").count() < 1.1 * n_hosts
