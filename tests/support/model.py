"""An in-memory reference crawler that processes URLs sequentially.

Each public method without arguments returns the expected rows for the query of the same name.
"""

import hashlib
import html
import json
import re
from collections import Counter, defaultdict, deque, namedtuple
from functools import cache, cached_property
from itertools import pairwise

import pyarrow.parquet as pq

from pagesheaf.defaults import RUN_TIME
from tests.support import plain_text
from tests.support.plain_text import host

Page = namedtuple("Page", "url fetch_id title text content hash links")
Article = namedtuple("Article", "url title content category scraped_date hash")
Entry = namedtuple("Entry", "url depth parent start")
CrawlResult = namedtuple("CrawlResult", "visits stored queue")

REASONS = ("Failed", "Language", "Duplicate", "Source", "Short", "Accepted")


def store_name(category):
    return (
        re.sub(r'[\\/:*?"<>|]+', "_", "_".join((category or "").split()))[:200]
        or "Uncategorized"
    )


def parse_category_names(raw_value):
    text = (raw_value or "").strip()
    try:
        items = json.loads(text) if text.startswith("[") else None
    except ValueError:
        items = None
    names = (
        str(item).strip()
        for item in (re.split("[,|;/]", text) if items is None else items)
    )
    return [name for name in names if name] or ["Uncategorized"]


def apply_upserts(rows, writes):
    """Return ``rows`` with ``writes`` upserted in order, each replacing any row with the same URL or hash."""
    by_url = {row.url: row for row in rows}
    by_hash = group_by_key(rows, lambda row: row.hash)
    for write in writes:
        for conflict in by_hash.pop(write.hash, []):
            if by_url.get(conflict.url) is conflict:
                del by_url[conflict.url]
        by_url[write.url], by_hash[write.hash] = write, [write]
    return list(by_url.values())


def group_by_key(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


class Model:
    def __init__(self, data_dir, languages=("en",), min_length=100):
        self.folder = data_dir
        self.languages = languages
        self.min_length = min_length

    @cache
    def table(self, name):
        arrow_table = pq.read_table(f"{self.folder}/{name}.parquet")
        row_type = namedtuple("Row", arrow_table.column_names)
        return [row_type(**row) for row in arrow_table.to_pylist()]

    @cached_property
    def fetches(self):
        return sorted(set(self.table("fetches")), key=lambda fetch: fetch.fetch_id)

    @cached_property
    def first_fetches(self):
        return {
            url: fetches[0]
            for url, fetches in group_by_key(
                self.fetches, lambda fetch: fetch.url
            ).items()
        }

    @cached_property
    def pages(self):
        return {
            url: page
            for url, fetch in self.first_fetches.items()
            if (page := self.read(fetch))
        }

    @cached_property
    def articles(self):
        return [Article(**row._asdict()) for row in self.table("articles")]

    @cached_property
    def visited(self):
        return {row.url for row in self.table("visited_urls")}

    @cached_property
    def trusted(self):
        return {row.host for row in self.table("trusted_hosts")}

    @cache
    def read(self, fetch):
        is_pdf = fetch.url.lower().endswith(".pdf")
        if (
            fetch.http_status is None
            or 400 <= fetch.http_status <= 599
            or (fetch.html is None and not is_pdf)
        ):
            return None
        markup = plain_text.parse_markup("" if is_pdf else fetch.html)
        if markup.title == "":
            return None
        content = plain_text.normalized(markup.text)
        title = html.unescape(markup.title or "").strip()
        text = " ".join(markup.text.split())
        digest = hashlib.md5(content.encode()).hexdigest()
        return Page(
            fetch.url,
            fetch.fetch_id,
            title,
            text,
            content,
            digest,
            plain_text.links(fetch.url, markup.hrefs),
        )

    @cache
    def followable(self, url):
        url_host = host(url)
        return any(trusted_host in url_host for trusted_host in self.trusted)

    @cache
    def language(self, content):
        token_counts = Counter(plain_text.split_words(content))
        scores = Counter()
        for entry in set(self.table("function_words")):
            scores[entry.lang] += token_counts[entry.word]
        return min(
            (+scores).items(),
            key=lambda score: (-score[1], score[0]),
            default=(None, 0),
        )

    def category(self, content):
        scores = Counter(
            entry.category
            for entry in set(self.table("category_keywords"))
            if entry.keyword in content
        )
        return max(
            scores, key=lambda name: (scores[name], name), default="Uncategorized"
        )

    def failed_checks(self, page, hashes):
        wrong_lang = self.language(page.content)[0] not in (*self.languages, None)
        return (
            wrong_lang,
            page.hash in hashes,
            host(page.url) not in self.trusted,
            len(page.content) < self.min_length,
        )

    def verdict(self, url, hashes):
        """Return the reason code for ``url``, adding the page's hash to ``hashes`` if it is accepted."""
        if url not in self.pages:
            return "Failed"
        reason = REASONS[
            1 + [*self.failed_checks(self.pages[url], hashes), True].index(True)
        ]
        if reason == "Accepted":
            hashes.add(self.pages[url].hash)
        return reason

    def article(self, url):
        page = self.pages[url]
        return Article(
            url,
            page.title,
            page.content,
            self.category(page.content),
            RUN_TIME,
            page.hash,
        )

    def gate(self, saved=False):
        hashes = {article.hash for article in self.articles} if saved else set()
        visited = self.visited if saved else set()
        return {
            url: "Visited" if url in visited else self.verdict(url, hashes)
            for url in self.first_fetches
        }

    def accepted(self, saved=False):
        return [url for url, reason in self.gate(saved).items() if reason == "Accepted"]

    def crawl(
        self,
        saved=False,
        starts=True,
        cap=None,
        max_taken=None,
        max_depth=3,
        reopened=(),
    ):
        visited = self.visited - set(reopened) if saved else set()
        hashes = {article.hash for article in self.articles} if saved else set()
        queue = deque(
            Entry(row.url, row.depth, None, None)
            for row in sorted(self.table("pending_urls"))
            if saved
        )
        seen_urls = visited | {entry.url for entry in queue}

        def enqueue_if_new(entry):
            if entry.url not in seen_urls:
                seen_urls.add(entry.url)
                queue.append(entry)

        for url in sorted(reopened):
            enqueue_if_new(Entry(url, 0, None, url))
        for row in sorted(self.table("start_urls")) if starts else []:
            enqueue_if_new(Entry(row.url, 0, None, row.url))
        visits, stored, n_dequeued = [], [], 0
        while queue and len(stored) != cap and n_dequeued != max_taken:
            entry, n_dequeued = queue.popleft(), n_dequeued + 1
            if entry.url in visited:
                continue
            visits.append((entry, self.verdict(entry.url, hashes)))
            if visits[-1][1] == "Accepted":
                stored.append(self.article(entry.url))
                for target in filter(
                    self.followable,
                    self.pages[entry.url].links if entry.depth < max_depth else [],
                ):
                    enqueue_if_new(
                        Entry(target, entry.depth + 1, entry.url, entry.start)
                    )
        pending = [
            (entry.url, position, entry.depth, entry.parent)
            for position, entry in enumerate(queue, start=1)
        ]
        return CrawlResult(visits, stored, pending)

    def mirrored(self, new_articles):
        stores = defaultdict(list)
        for row in self.table("mirror_articles"):
            stores[row.store_name].append(
                Article(*(getattr(row, column) for column in Article._fields))
            )
        for store, writes in group_by_key(
            new_articles, lambda article: store_name(article.category)
        ).items():
            stores[store] = apply_upserts(stores[store], writes)
        new_object_ids = set(map(id, new_articles))
        return [
            (store, *row, id(row) in new_object_ids)
            for store, rows in stores.items()
            for row in rows
        ]

    def crawl_articles(self):
        return self.crawl().stored

    def crawl_visit_log(self):
        return [
            (e.url, i, e.depth, e.parent, reason)
            for i, (e, reason) in enumerate(self.crawl().visits, start=1)
        ]

    def crawl_resume(self):
        new_articles = self.crawl(saved=True).stored
        new_urls = {article.url for article in new_articles}
        return [
            (*article, article.url in new_urls)
            for article in apply_upserts(self.articles, new_articles)
        ]

    def crawl_with_mirror(self):
        return self.mirrored(self.crawl(saved=True, starts=False).stored)

    def crawl_backfill(self):
        relaxed = Model(self.folder, ("en", "de"), 50)
        reopened = self.visited - {row.url for row in self.articles}
        result = relaxed.crawl(saved=True, starts=False, max_depth=4, reopened=reopened)
        categories = {article.url: article.category for article in result.stored}
        return [
            (
                entry.url,
                visit_number,
                entry.depth,
                entry.url in reopened,
                reason,
                categories.get(entry.url),
            )
            for visit_number, (entry, reason) in enumerate(result.visits, start=1)
        ]

    def crawl_stop_at_cap(self):
        return self.crawl(cap=len(self.table("start_urls"))).queue

    def frontier_advance(self):
        return self.crawl(
            saved=True, starts=False, max_taken=len(self.table("pending_urls"))
        ).queue

    def daily_update_and_split(self):
        stores = defaultdict(list)
        for _, _, content, category, scraped_date, _, is_new in self.crawl_resume():
            for store in set(map(store_name, parse_category_names(category))):
                stores[store].append((is_new, len(content or ""), scraped_date))
        columns = {store: list(zip(*rows)) for store, rows in stores.items()}
        return [
            (
                store,
                len(is_new_flags),
                sum(is_new_flags),
                sum(lengths),
                max(filter(None, dates), default=None),
            )
            for store, (is_new_flags, lengths, dates) in columns.items()
        ]

    def start_url_yield(self):
        return [
            (
                start_url,
                len(visits),
                sum(reason == "Accepted" for _, reason in visits),
                max(e.depth for e, _ in visits),
            )
            for start_url, visits in group_by_key(
                self.crawl().visits, lambda visit: visit[0].start
            ).items()
        ]

    def crawl_depth_yield(self):
        return self.reason_counts(
            (entry.depth, reason) for entry, reason in self.crawl().visits
        )

    def host_yield_report(self):
        return self.reason_counts(
            (host(url), reason) for url, reason in self.gate().items()
        )

    def reason_counts(self, pairs):
        counts = {
            key: Counter(reason for _, reason in rows)
            for key, rows in group_by_key(pairs, lambda p: p[0]).items()
        }
        return [
            (
                key,
                n.total(),
                *(n[reason] for reason in REASONS),
                n["Accepted"] / n.total(),
            )
            for key, n in counts.items()
        ]

    def curate_snapshot(self):
        return [self.article(url) for url in self.accepted()]

    def curate_new_pages(self):
        return [
            (
                url,
                self.first_fetches[url].fetch_id,
                reason,
                self.article(url).category if reason == "Accepted" else None,
            )
            for url, reason in self.gate(saved=True).items()
        ]

    def mirror_after_new_pages(self):
        return self.mirrored([self.article(url) for url in self.accepted(saved=True)])

    def discovered_links(self):
        seen_urls = self.visited | {row.url for row in self.table("pending_urls")}
        new_links = []
        for url, reason in self.gate(saved=True).items():
            seen_urls.add(url)
            for target, position in (
                self.pages[url].links.items() if reason == "Accepted" else []
            ):
                if self.followable(target) and target not in seen_urls:
                    seen_urls.add(target)
                    new_links.append((target, url, self.pages[url].fetch_id, position))
        return new_links

    def page_text(self):
        return [(page.url, page.title, page.text) for page in self.pages.values()]

    def page_content(self):
        return [
            (page.url, page.fetch_id, page.content, len(page.content), page.hash)
            for page in self.pages.values()
        ]

    def page_links(self):
        return [
            (page.url, *link)
            for page in self.pages.values()
            for link in page.links.items()
        ]

    def page_language(self):
        detected = {
            url: self.language(page.content) for url, page in self.pages.items()
        }
        return [
            (url, lang, hits, lang in ("en", None))
            for url, (lang, hits) in detected.items()
        ]

    def quality_verdicts(self):
        reasons = self.gate()
        return [
            (url, page.fetch_id, page.hash, reasons[url])
            for url, page in self.pages.items()
        ]

    def quality_reason_counts(self):
        days = {
            url: fetch.fetched_at.date() for url, fetch in self.first_fetches.items()
        }
        totals = Counter(days.values())
        counts = Counter((days[url], reason) for url, reason in self.gate().items())
        return [
            (day, reason, n, n / totals[day]) for (day, reason), n in counts.items()
        ]

    def gate_overlap(self):
        hashes, groups = set(), defaultdict(list)
        for page in self.pages.values():
            groups[self.failed_checks(page, hashes)].append(page.hash)
            self.verdict(page.url, hashes)
        return [
            (*flags, len(group_hashes), len(set(group_hashes)))
            for flags, group_hashes in groups.items()
        ]

    def duplicate_groups(self):
        accepted_url_by_hash = {self.pages[url].hash: url for url in self.accepted()}
        return [
            (
                digest,
                len(pages),
                len({host(page.url) for page in pages}),
                len(pages[0].content),
                pages[0].url,
                accepted_url_by_hash.get(digest),
            )
            for digest, pages in group_by_key(
                self.pages.values(), lambda page: page.hash
            ).items()
            if len(pages) > 1
        ]

    def known_content_lookup(self):
        by_hash = {article.hash: article for article in self.articles}
        matches = (
            (page, by_hash[page.hash])
            for page in self.pages.values()
            if page.hash in by_hash
        )
        return [
            (page.url, page.hash, match.url, match.scraped_date, page.url == match.url)
            for page, match in matches
        ]

    def stale_article_check(self):
        latest_fetches = {
            fetch.url: fetch
            for fetch in sorted(self.fetches, key=lambda fetch: fetch.fetched_at)
        }

        def check_freshness(article):
            if not (fetch := latest_fetches.get(article.url)):
                return "not_fetched", None, None
            if not (page := self.read(fetch)):
                return (
                    "gone" if fetch.http_status in (404, 410) else "failed",
                    fetch.fetched_at,
                    None,
                )
            return (
                "unchanged" if page.hash == article.hash else "changed",
                fetch.fetched_at,
                page.hash,
            )

        return [(article.url, *check_freshness(article)) for article in self.articles]

    def refresh_stored_articles(self):
        latest_fetches = {
            fetch.url: fetch
            for fetch in sorted(self.fetches, key=lambda fetch: fetch.fetched_at)
        }
        outcomes = {url: status for url, status, *_ in self.stale_article_check()}
        articles = {row.url: row for row in self.articles}
        hashes = {row.hash for row in self.articles}
        copies = {
            (row.store_name, row.url, row.hash) for row in self.table("mirror_articles")
        }
        for url in sorted(
            outcomes.keys() & latest_fetches.keys(),
            key=lambda url: latest_fetches[url].fetch_id,
        ):
            page = self.read(latest_fetches[url])
            if outcomes[url] == "changed":
                outcomes[url] = REASONS[
                    1 + [*self.failed_checks(page, hashes), True].index(True)
                ]
            if outcomes[url] in ("gone", "Accepted"):
                articles[url], copies = Article(url, *[None] * 5), {
                    copy for copy in copies if copy[1] != url
                }
            if outcomes[url] == "Accepted":
                hashes.add(page.hash)
                articles[url] = Article(
                    url,
                    page.title,
                    page.content,
                    self.category(page.content),
                    RUN_TIME,
                    page.hash,
                )
                store = store_name(articles[url].category)
                copies = {
                    copy for copy in copies if copy[::2] != (store, page.hash)
                } | {(store, url, page.hash)}
        by_url = group_by_key(sorted(copies), lambda copy: copy[1])
        return [
            (url, status, *articles[url][1:], "|".join(c[0] for c in by_url[url]))
            for url, status in outcomes.items()
        ]

    def page_change_history(self):
        valid_fetches = sorted(
            filter(self.read, self.fetches), key=lambda fetch: fetch.fetched_at
        )
        rows = []
        for url, fetches in group_by_key(
            valid_fetches, lambda fetch: fetch.url
        ).items():
            changes = [
                b.fetched_at
                for a, b in pairwise(fetches)
                if self.read(a).hash != self.read(b).hash
            ]
            versions = {self.read(fetch).hash for fetch in fetches}
            rows.append(
                (
                    url,
                    len(fetches),
                    len(versions),
                    len(changes),
                    max(changes, default=None),
                )
            )
        return [row for row in rows if row[1] > 1]

    def dead_link_report(self):
        rows = []
        for target, edges in group_by_key(
            self.page_links(), lambda edge: edge[1]
        ).items():
            if target in self.first_fetches and (
                status := self.first_fetches[target].http_status
            ) in (404, 410):
                sources = [edge[0] for edge in edges]
                rows.append(
                    (
                        target,
                        status,
                        len(sources),
                        len(set(map(host, sources))),
                        min(sources),
                    )
                )
        return rows

    def host_link_graph(self):
        return [
            (
                *hosts,
                len(edges),
                len({edge[0] for edge in edges}),
                len({edge[1] for edge in edges}),
            )
            for hosts, edges in group_by_key(
                self.page_links(), lambda edge: (host(edge[0]), host(edge[1]))
            ).items()
            if all(hosts)
        ]

    def whitelist_candidates(self):
        edges = [(url, dst) for url in self.accepted() for dst in self.pages[url].links]
        edges = [
            (url, dst) for url, dst in edges if host(dst) and not self.followable(dst)
        ]
        rows = [
            (
                name,
                len({host(src) for src, _ in links}),
                len({src for src, _ in links}),
                len({dst for _, dst in links}),
            )
            for name, links in group_by_key(edges, lambda edge: host(edge[1])).items()
        ]
        return [
            (*row, rank)
            for rank, row in enumerate(
                sorted(rows, key=lambda r: (-r[1], -r[2], r[0])), start=1
            )
        ]

    def link_depths(self):
        visited = {row.url: (0, None) for row in self.table("start_urls")}
        frontier = list(visited)
        while frontier:
            next_frontier = []
            for url in sorted(frontier):
                for target in filter(
                    self.followable, self.pages[url].links if url in self.pages else []
                ):
                    if target not in visited:
                        visited[target] = (visited[url][0] + 1, url)
                        next_frontier.append(target)
            frontier = next_frontier
        return [(url, *depth_and_parent) for url, depth_and_parent in visited.items()]

    def host_trust_rank(self):
        edges = [row[:3] for row in self.host_link_graph() if row[0] != row[1]]
        scores = compute_trust_scores(
            edges, {name: 1 / len(self.trusted) for name in self.trusted}, iterations=20
        )
        return [(name, name in self.trusted, score) for name, score in scores.items()]

    def article_identity_groups(self):
        pairs = {
            (row.url, row.hash)
            for name in ("articles", "article_writes")
            for row in self.table(name)
        }
        roots = find_component_roots(((0, url), (1, digest)) for url, digest in pairs)
        sizes = Counter((root, kind) for (kind, _), root in roots.items())
        return [
            (url, root[1], sizes[root, 0], sizes[root, 1])
            for (kind, url), root in roots.items()
            if kind == 0
        ]

    def article_upsert(self):
        row_type = namedtuple("Version", [*Article._fields, "write_id"])
        writes = sorted(
            set(self.table("article_writes")), key=lambda write: write.write_id
        )
        writes = [
            row_type(
                w.url, w.title, w.content, w.category, w.written_at, w.hash, w.write_id
            )
            for w in writes
        ]
        return apply_upserts(
            [row_type(*article, None) for article in self.articles], writes
        )


def compute_trust_scores(edges, seed_scores, iterations, damping=0.85):
    out_weights = Counter()
    for source, _, weight in edges:
        out_weights[source] += weight
    scores = {
        node: seed_scores.get(node, 0.0)
        for node in {*seed_scores, *out_weights, *(edge[1] for edge in edges)}
    }
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in out_weights
        )
        next_scores = {
            node: (1 - damping + damping * dangling_mass) * seed_scores.get(node, 0.0)
            for node in scores
        }
        for source, target, weight in edges:
            next_scores[target] += (
                damping * scores[source] * weight / out_weights[source]
            )
        scores = next_scores
    return scores


def find_component_roots(edges):
    """Map each node to the smallest node in its connected component."""
    neighbours, roots = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack.extend(neighbours[node])
    return roots
