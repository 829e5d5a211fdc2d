"""Small input tables covering edge cases. All URLs, pages and malformed bytes are synthetic."""

import hashlib
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import plain_text

TEXT = pa.string()
LONG = pa.int64()
INT = pa.int32()
TIME = pa.timestamp("us")
_ARTICLE_SCHEMA = {
    "url": TEXT,
    "title": TEXT,
    "content": TEXT,
    "category": TEXT,
    "scraped_date": TIME,
    "hash": TEXT,
}
COLUMNS = {
    "fetches": {
        "fetch_id": LONG,
        "url": TEXT,
        "site_id": LONG,
        "fetched_at": TIME,
        "http_status": INT,
        "content_type": TEXT,
        "content_language": TEXT,
        "html": TEXT,
    },
    "start_urls": {"list_pos": LONG, "url": TEXT},
    "pending_urls": {"id": LONG, "url": TEXT, "depth": INT},
    "visited_urls": {"url": TEXT},
    "articles": _ARTICLE_SCHEMA,
    "article_writes": {
        "write_id": LONG,
        "url": TEXT,
        "title": TEXT,
        "content": TEXT,
        "category": TEXT,
        "hash": TEXT,
        "written_at": TIME,
    },
    "mirror_articles": {"store_name": TEXT, **_ARTICLE_SCHEMA},
    "reader_notes": {
        "note_id": LONG,
        "url": TEXT,
        "genre": TEXT,
        "tags": TEXT,
        "note_text": TEXT,
        "noted_at": TIME,
    },
    "attachments": {
        "file_id": LONG,
        "note_id": LONG,
        "file_name": TEXT,
        "mime_type": TEXT,
        "labels": pa.binary(),
        "topics": pa.list_(TEXT),
        "details": pa.struct({"size_bytes": LONG, "page_count": INT}),
    },
    "category_keywords": {"category": TEXT, "keyword": TEXT},
    "trusted_hosts": {"host": TEXT},
    "function_words": {"lang": TEXT, "word": TEXT},
    "documents": {"doc_id": LONG, "text": TEXT, "lang": TEXT, "source": TEXT},
    "embeddings": {"vec_id": LONG, "embedding": pa.list_(pa.float32()), "label": INT},
    "labels": {"doc_id": LONG, "quality": INT},
    "events": {"event_id": LONG, "event_type": TEXT},
}

TRUSTED_HOSTS = ["ok.test", "b.ok.test", "my_site.example", "unused.example"]
HOSTS = (
    ["ok.test"] * 9
    + "OK.test b.ok.test my_site.example www.ok.test book.test u@ok.test:81 x.test".split()
)
KEYWORDS = [
    *[("Mill", word) for word in ("press", "oil press", "purée", "c++")],
    *[("Farm", word) for word in ("soil", "press", "Run-Off", "leaf rust")],
    *[("farm trials/b", word) for word in ("plot", "soil", "f1")],
]
FUNCTION_WORDS = [
    ("en", "the"),
    ("en", "of"),
    ("en", "in"),
    ("de", "der"),
    ("de", "in"),
    ("de", "für"),
    ("fr", "le"),
]
WORDS = [
    *"the the the the of of in der für le".split(),
    *"press impressive oil soil. (soil) 𠮷soil plot_ plot, leaf rust f1 PURÉE".split(),
    *"İz ΟΔΟΣ ΟΔΟΣ. é ½ - it's 🌱 a\xa0b c　 d \x1c \x85 ​".split(" "),
]
HTML_SNIPPETS = [
    "<script>if (a<b) w('<a href=\"/ad\">x</a></p>')</script>",
    "<STYLE>p>b{}</STYLE >",
    "<!-- <a href='/old'>gone</a> -->",
    "<img alt='a > b'>",
    "3 < 4 &amp;lt; &copy 5 &#233;&#x2019;&bogus; &euro;",
    "<svg><title>Logo</title></svg>",
    "<textarea><a href=/no>t</textarea>",
    "<a name=x></a><a href=''></a><area href=/map>",
    "<a href='http://[broken/x'>b</a><a href=mailto:desk@post.invalid>m</a><a href=#top>t</a>",
    "<A title='>' HREF = ' ../p/1?a=1&amp;copy=2'>r</A><a href=//x.test/out>o</a><a href=https://y.test>y</a>",
]
CATEGORY_VALUES = [
    None,
    "",
    " \xa0",
    ",",
    "[]",
    "Mill",
    " Mill\t",
    "mill",
    "Farm",
    "Farm, Mill",
    "Farm|Farm",
    "a b;a_b/a  b",
    "007",
    "7",
    '["x/y", " Mill", null, true, "true", 12]',
    '["a",]',
    "['a','b']",
    "[a, b]",
    '["a"] ["b"]',
    '["a"],["b"]',
    '["\\u00f1"]',
    "a * b",
    "q:a",
    "q?a",
    "rate=5%",
    "_hidden",
    ".dot",
    "..",
    "__HIVE_DEFAULT_PARTITION__",
    "x" * 205,
    "x" * 210,
    "ぬぺ",
    "[x]{y}#1",
    "ぬ" * 200,
]
START_TIME = datetime(2025, 3, 9, 1, 58)


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table in ``COLUMNS`` to ``output_dir`` as Parquet. Tables missing from ``tables`` are empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, columns in COLUMNS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def make_settings_tables() -> dict[str, list[tuple]]:
    return {
        "category_keywords": KEYWORDS,
        "trusted_hosts": [(name,) for name in TRUSTED_HOSTS],
        "function_words": FUNCTION_WORDS,
    }


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate randomly ordered crawl tables with hot keys, key conflicts, nulls, and duplicate content and rows."""
    rng = random.Random(seed)
    pick = rng.choice

    def maybe_null(value):
        return None if rng.random() < 0.1 else value

    def random_text(n_words):
        return " ".join(rng.choices(WORDS, k=n_words))

    def random_time():
        return START_TIME + timedelta(
            seconds=pick([0, 1, rng.randrange(300), rng.randrange(200_000)])
        )

    def hash_content(content):
        return hashlib.md5(content.encode()).hexdigest()

    suffixes = [*[""] * 8, "/", "?q=Oil_Press", "#f", ".PDF", "/leaf-rust"]
    urls = [f"https://{pick(HOSTS)}/p/{i}{pick(suffixes)}" for i in range(160)]
    edge_case_urls = [
        "",
        "ok.test/p/1",
        "https://ok.test/p/2 ",
        "//ok.test/soil",
        "file:///soil",
    ]
    shared_texts = [random_text(60) + " the of the" for _ in range(5)]

    def random_html():
        anchors = "".join(
            f'<a href="{target}"></a>'
            for target in [urls[0], *rng.choices(urls, k=pick([2, 5, 9]))]
        )
        if rng.random() < 0.3:
            return f"<p>{pick([shared_texts[0], *shared_texts])}{anchors}"
        title = pick(
            [
                *["<title> T &amp; <b> </title>"] * 8,
                "",
                "<title></title>",
                "<TITLE> </TITLE>",
            ]
        )
        markup = f"<!DOCTYPE html>{title}{random_text(pick([3, 50, 50, 80]))} the{anchors}{''.join(rng.sample(HTML_SNIPPETS, 3))}"
        return pick([*[markup] * 12, markup[: rng.randrange(len(markup))], "", None])

    statuses = [*[200] * 30, 203, 300, 999, 403, 404, 410, 429, 503, None]
    fetched_urls = (
        rng.sample(urls, 150)
        + rng.choices(urls, k=60)
        + [urls[0]] * 90
        + edge_case_urls[1:]
    )
    rng.shuffle(fetched_urls)
    fetches = [
        (
            3 * i - 20,
            url,
            maybe_null(pick([1, 1, 2, i])),
            random_time() + timedelta(microseconds=pick([0, 0, 999_999])),
            pick(statuses),
            None,
            pick([None, "", "en", " EN-gb", "de, en"]),
            random_html(),
        )
        for i, url in enumerate(fetched_urls)
    ]

    contents = {
        url: plain_text.normalized(plain_text.parse_markup(html or "").text)
        for _, url, *_, html in fetches
    }
    url_by_content = {
        pick(
            [
                contents.get(url, ""),
                contents[pick(fetched_urls)],
                random_text(60),
                random_text(60),
            ]
        ): url
        for url in rng.sample(urls, 45)
    }
    categories = CATEGORY_VALUES[-12:] + rng.choices(
        CATEGORY_VALUES + ["Mill", "Farm"] * 25, k=40
    )
    articles = [
        (
            url,
            maybe_null("t"),
            pick([content, content, content[:40], None]),
            category,
            maybe_null(random_time()),
            hash_content(content),
        )
        for (content, url), category in zip(url_by_content.items(), categories)
    ]
    hashes = [article[-1] for article in articles[:20]] + [
        hash_content(str(i)) for i in range(40)
    ]
    writes = [
        (
            2 * i - 9,
            pick([urls[0], *rng.sample(urls[:70], 2)]),
            maybe_null("w"),
            maybe_null(random_text(4)),
            pick(CATEGORY_VALUES[:12]),
            pick([hashes[0], *rng.sample(hashes, 3)]),
            random_time(),
        )
        for i in range(90)
    ]
    mirror_articles = [
        (
            store,
            pick([url, url, url, f"{url}-moved"]),
            pick([title, title, "", None]),
            *rest,
        )
        for store in ("Mill", "Farm", "farm_trials_b", "Uncategorized", "007")
        for url, title, *rest in rng.sample(articles, 15)
    ]
    notes = [
        (
            i // 2,
            maybe_null(pick([articles[0][0], pick(urls), pick(urls)])),
            maybe_null("g"),
            tags,
            maybe_null("n"),
            maybe_null(random_time()),
        )
        for i, tags in enumerate(CATEGORY_VALUES * 3)
    ]
    labels = [
        b"\xffa,b",
        b"dry\xef\xbf\xbding",
        b"a\xe2\x82",
        b'\xc3["x"]',
        b"\xed\xa0\x80z",
        b"",
        None,
    ]
    topics = [
        None,
        [],
        [None, " "],
        ["a,b", " a,b "],
        ["a b", "a_b", None],
        ["Mill"],
        ["x" * 300],
    ]
    attachments = [
        (
            i,
            maybe_null(1),
            maybe_null("f"),
            None,
            label,
            pick(topics),
            maybe_null({"size_bytes": maybe_null(9), "page_count": None}),
        )
        for i, label in enumerate(
            labels + [value.encode() for value in CATEGORY_VALUES[1:]]
        )
    ]
    tables = {
        **make_settings_tables(),
        "fetches": fetches + rng.sample(fetches, 20),
        "start_urls": list(
            enumerate(rng.choices(urls, k=22) + edge_case_urls + [urls[1]] * 3)
        ),
        "pending_urls": [
            (7 * i - 5, url, pick([-1, 0, 1, 2, 3, 4]))
            for i, url in enumerate(rng.sample(urls + edge_case_urls, 30))
        ],
        "visited_urls": [(url,) for url in rng.sample(urls, 35) + edge_case_urls[1:]],
        "articles": articles,
        "article_writes": writes + rng.sample(writes, 10),
        "mirror_articles": mirror_articles,
        "reader_notes": notes + notes[:9],
        "attachments": attachments,
        "documents": [
            (
                i,
                pick([None, "", random_text(5), random_text(70), *shared_texts]),
                pick(["en", "en", "EN", "de", None]),
                pick(["src1", "SRC13", "src14", None]),
            )
            for i in range(60)
        ],
        "embeddings": [
            (i, pick([None, [], [1.0, None]]), pick([None, 0, -3, 12]))
            for i in range(20)
        ],
        "labels": [(1, 0)],
        "events": [(1, "view"), (1, "view")],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
