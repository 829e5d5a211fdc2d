"""Names, schemas and keys of the tables that the jobs read and write. All timestamps are in UTC."""

FETCHES = "fetches"
START_URLS = "start_urls"
QUEUE = "pending_urls"
VISITED = "visited_urls"
ARTICLES = "articles"
ARTICLE_WRITES = "article_writes"
MIRROR = "mirror_articles"
NOTES = "reader_notes"
ATTACHMENTS = "attachments"
DOCUMENTS = "documents"
DATABASE_FILES = "database_files"
KEYWORDS = "category_keywords"
TRUSTED_HOSTS = "trusted_hosts"
FUNCTION_WORDS = "function_words"

VISIT_LOG = "visit_log"
REJECTED = "rejected_urls"
QUARANTINE = "quarantined_articles"
DISCOVERED = "discovered_urls"
FIRST_SEEN = "first_seen_urls"
FETCH_HEALTH = "fetch_health"
REOPENED = "reopened_urls"
REFRESH_OUTCOMES = "refresh_outcomes"
SKIPPED_FILES = "skipped_files"

# Internal job state tables. The underscore prefix excludes them when a database is used as input.
ACCEPTED_HASHES = "_accepted_hashes"
COUNTED_FETCHES = "_counted_fetches"
HASHES_BEFORE_STREAM = "_hashes_before_stream"
MIRROR_BACKLOG = "_mirror_backlog"
OPEN_VISITS = "_open_visits"
WRITE_LEDGER = "_write_ledger"

ARTICLE_COLUMNS = ("url", "title", "content", "category", "scraped_date", "hash")
_ARTICLE_SCHEMA = "url string, title string, content string, category string, scraped_date timestamp_ntz, hash string"

SCHEMAS = {
    FETCHES: (
        "fetch_id bigint, url string, site_id bigint, fetched_at timestamp_ntz, http_status int, "
        "content_type string, content_language string, html string"
    ),
    START_URLS: "list_pos bigint, url string",
    # parent_url and start_url record how a URL was discovered; they are null in queues saved without these columns.
    QUEUE: "id bigint, url string, depth int, parent_url string, start_url string",
    VISITED: "url string",
    ARTICLES: _ARTICLE_SCHEMA,
    ARTICLE_WRITES: (
        "write_id bigint, url string, title string, content string, category string, hash string, "
        "written_at timestamp_ntz"
    ),
    MIRROR: f"store_name string, {_ARTICLE_SCHEMA}",
    NOTES: "note_id bigint, url string, genre string, tags string, note_text string, noted_at timestamp_ntz",
    ATTACHMENTS: (
        "file_id bigint, note_id bigint, file_name string, mime_type string, labels binary, topics array<string>, "
        "details struct<size_bytes: bigint, page_count: int>"
    ),
    DOCUMENTS: "doc_id bigint, text string, lang string, source string",
    DATABASE_FILES: "db_id bigint, file_name string, body binary",
    KEYWORDS: "category string, keyword string",
    TRUSTED_HOSTS: "host string",
    FUNCTION_WORDS: "lang string, word string",
    VISIT_LOG: (
        "run bigint, id bigint, url string, depth int, parent_url string, start_url string, hash string, reason string"
    ),
    OPEN_VISITS: (
        "id bigint, url string, depth int, parent_url string, start_url string, hash string, usable boolean, "
        "right_language boolean, trusted boolean, long_enough boolean, eligible boolean, accepted boolean"
    ),
    ACCEPTED_HASHES: "hash string",
    COUNTED_FETCHES: "fetch_id bigint",
    REJECTED: "url string, fetch_id bigint, reason string",
    MIRROR_BACKLOG: f"turn bigint, {_ARTICLE_SCHEMA}",
    WRITE_LEDGER: "write_id bigint, url string, hash string",
    DISCOVERED: "url string, parent_url string, parent_fetch_id bigint, link_pos int",
    FIRST_SEEN: "url string, host string",
    FETCH_HEALTH: (
        "host string, hour_start timestamp_ntz, n_fetches bigint, n_no_answer bigint, n_errors bigint, n_refused bigint"
    ),
}

STORE_COLUMNS = {MIRROR: "store_name"}

# Key columns for batch lookups in each table, and all the columns a lookup can return.
LOOKUP_KEYS = {
    **dict.fromkeys((ARTICLES, WRITE_LEDGER), ("url", "hash")),
    **dict.fromkeys((VISITED, QUEUE, DISCOVERED), ("url",)),
    **dict.fromkeys((ACCEPTED_HASHES, HASHES_BEFORE_STREAM), ("hash",)),
    COUNTED_FETCHES: ("fetch_id",),
}
LOOKUP_COLUMNS = ("id", "url", "hash", "write_id", "fetch_id")

# Tables consumed in FIFO order, mapped to the monotonically increasing column their files are sorted by.
CURSOR_COLUMNS = {QUEUE: "id"}

# Each key is a tuple of columns forming a separate unique constraint. A table's first key is its primary key.
Keys = tuple[tuple[str, ...], ...]

ARTICLE_KEYS: Keys = (("url",), ("hash",))

KEYS: dict[str, Keys] = {
    ARTICLES: ARTICLE_KEYS,
    QUEUE: (("id",), ("url",)),
    VISITED: (("url",),),
    ATTACHMENTS: (("file_id",),),
}
