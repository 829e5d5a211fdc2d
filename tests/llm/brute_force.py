"""Brute-force reference implementations of the corpus operators, over ``{doc_id: text}`` dicts."""

import hashlib
import math
import os
import random
import re
import string
import struct
from collections import Counter, defaultdict
from itertools import combinations, cycle

import numpy as np
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").translate(_LOWER_ASCII)


def ngrams(items, width):
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def remove_repeated_passages(texts, window=20):
    """Deduplicate passages and return ``(doc_id, n_words, n_removed, SHA-256 of the remaining text)`` rows."""
    seen, rows = set(), []
    for doc_id, text in sorted(texts.items()):
        words, removed = split_words(text), set()
        for start, passage in enumerate(map(" ".join, ngrams(words, window))):
            if passage in seen:
                removed.update(range(start, start + window))
            seen.add(passage)
        deduplicated = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        rows.append(
            (
                doc_id,
                len(words),
                len(removed),
                hashlib.sha256(deduplicated.encode()).hexdigest(),
            )
        )
    return rows


def shingles(text, width=5):
    words = split_words(lower_ascii(text))
    return set(ngrams(words, min(width, len(words)))) if words else set()


def jaccard(left, right):
    return len(left & right) / len(left | right) if left or right else 1.0


def find_near_duplicate_groups(texts, min_percent):
    """Cluster documents by Jaccard similarity and return ``(doc_id, n_shingles, component_id, kept)`` rows."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    parent = {doc_id: doc_id for doc_id in shingle_sets}

    def find_root(doc_id):
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    for doc_id, doc_shingles in shingle_sets.items():
        for other, overlap in Counter(
            other for shingle in doc_shingles for other in inverted_index[shingle]
        ).items():
            if 100 * overlap >= min_percent * (
                len(doc_shingles) + len(shingle_sets[other]) - overlap
            ):
                low, high = sorted((find_root(doc_id), find_root(other)))
                parent[high] = low
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    return [
        (doc_id, len(doc_shingles), find_root(doc_id), find_root(doc_id) == doc_id)
        for doc_id, doc_shingles in shingle_sets.items()
    ]


def compute_text_statistics(text):
    """Return ``(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)``."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    counts = Counter(ngrams(words, 8))
    repeated = {
        start + i
        for start, ngram in enumerate(ngrams(words, 8))
        if counts[ngram] > 1
        for i in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def tokenize_texts(texts, tokenizer_file="byte_bpe_50k.json"):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_file)
    )
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def find_license_mentions(text):
    """Return ``(n_words, mention count, first word offset, last word offset, labels)``."""
    phrases = {
        "gnu general public license": "gpl",
        "apache license": "apache",
        "cc by": "cc-by",
        "mit license": "mit",
    }
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    candidates = (
        (start, " ".join(ngram))
        for width in (2, 4)
        for start, ngram in enumerate(ngrams(words, width))
    )
    mentions = {
        start: phrases[phrase] for start, phrase in candidates if phrase in phrases
    }
    labels = ",".join(sorted(set(mentions.values())))
    return (
        len(words),
        len(mentions),
        min(mentions, default=None),
        max(mentions, default=None),
        labels,
    )


def compute_mix_targets(sizes):
    """Return target sizes for ``{source: size}``, capping each at 3x its size and redistributing the excess."""
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle((5, 2, 1)))
    )
    targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * scale > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def find_maximal_conversations(chats):
    """Deduplicate ``{conv_id: [(role, text), ...]}`` and drop conversations that are a prefix of a longer one.

    Returns ``(conv_id, n_turns, n_copies, ChatML text)`` rows.
    """
    rows = []
    for conv_id, chat in chats.items():
        prefix_matches = [
            other_id for other_id, other in chats.items() if other[: len(chat)] == chat
        ]
        if conv_id == min(prefix_matches) and all(
            chats[other_id] == chat for other_id in prefix_matches
        ):
            text = "".join(
                f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in chat
            )
            rows.append((conv_id, len(chat), len(prefix_matches), text))
    return rows


def spark_hash(*values):
    """Hash byte strings like Spark's ``xxhash64``: each hash seeds the next, and the result is a signed integer."""
    digest = 42
    for value in values:
        digest = xxh64_intdigest(value, digest)
    return digest - (digest >> 63 << 64)


def minhash_bins(text, n_bins=128):
    """Return the one-permutation MinHash signature of 5-word shingles, densifying empty bins by probing."""
    pack_int = struct.Struct("<i").pack
    pack_long = struct.Struct("<q").pack
    hashes = [spark_hash(pack_int(0), word.encode()) for word in split_words(text)]
    for step in (1, 2, 1):
        hashes = [
            spark_hash(*map(pack_long, hashes[i : i + step + 1 : step]))
            for i in range(len(hashes))
        ]
    min_hashes = {}
    for shingle_hash in sorted([*hashes, 0][: max(len(hashes) - 4, 1)]):
        min_hashes.setdefault((shingle_hash + 2**63) * n_bins >> 64, shingle_hash)
    rng, bins = random.Random(0), []
    strides = [rng.randrange(1, n_bins, 2) for _ in range(n_bins)]
    for bin_index, stride in enumerate(strides):
        probe_index = rng.randrange(n_bins)
        while probe_index not in min_hashes:
            probe_index = (probe_index + stride) % n_bins
        bins.append(
            min_hashes.get(
                bin_index,
                spark_hash(pack_long(min_hashes[probe_index]), pack_int(bin_index)),
            )
        )
    return bins


def simhash(text):
    """Return the unsigned SimHash fingerprint of 4-word shingles."""
    words = split_words(lower_ascii(text))
    hashes = (
        [
            xxh64_intdigest(" ".join(ngram).encode(), 42)
            for ngram in ngrams(words, min(4, len(words)))
        ]
        if words
        else []
    )
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0"
        + "".join(
            "1" if 2 * column.count("1") > len(hashes) else "0"
            for column in bit_columns
        ),
        2,
    )


def find_hamming_components(fingerprints, radius=4):
    """Return ``{doc_id: minimum ID in its connected component}``, given ``{doc_id: fingerprint}``."""
    component = {doc_id: doc_id for doc_id in fingerprints}
    for (left_id, left_hash), (right_id, right_hash) in combinations(
        fingerprints.items(), 2
    ):
        if (
            component[left_id] != component[right_id]
            and ((left_hash ^ right_hash) % 2**64).bit_count() <= radius
        ):
            low, high = sorted((component[left_id], component[right_id]))
            component = {
                doc_id: low if root == high else root
                for doc_id, root in component.items()
            }
    return component


def quantize_vectors(vectors, n_subspaces=16, n_centroids=64, n_iterations=2):
    """Product-quantize equal-length ``vectors`` and return the codebooks and a ``(code, error)`` pair per vector.

    The first ``n_centroids`` vectors initialize the centroids.
    """
    width = len(vectors[0]) // n_subspaces

    def find_nearest(subvector, centroids):
        return min(
            (sum((a - b) ** 2 for a, b in zip(subvector, centroid)), i)
            for i, centroid in enumerate(centroids)
        )

    codebooks, assignments = [], []
    for start in range(0, n_subspaces * width, width):
        subvectors = [
            [math.floor(256 * x) for x in vector[start : start + width]]
            for vector in vectors
        ]
        centroids = subvectors[:n_centroids]
        for _ in range(n_iterations):
            clusters = defaultdict(list)
            for subvector in subvectors:
                clusters[find_nearest(subvector, centroids)[1]].append(subvector)
            centroids = [
                [sum(xs) // len(xs) for xs in zip(*clusters[i])] or old
                for i, old in enumerate(centroids)
            ]
        codebooks.append(centroids)
        assignments.append(
            [find_nearest(subvector, centroids) for subvector in subvectors]
        )
    return codebooks, [
        (bytes(index for _, index in row), sum(error for error, _ in row))
        for row in zip(*assignments)
    ]


def rank_documents(texts, queries, depth=20):
    """Score every document with BM25 and return the top ``depth`` ``(item_id, rank, doc_id, score)`` rows per query."""

    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower_ascii(text)
        )

    counts = {
        doc_id: Counter(tokenize(text))
        for doc_id, text in texts.items()
        if tokenize(text)
    }
    n_terms = sum(tf.total() for tf in counts.values())
    doc_freqs = Counter(t for tf in counts.values() for t in tf)
    idf = {
        term: math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * n + 1)))
        for term, n in doc_freqs.items()
    }
    rows = []
    for item_id, query in queries.items():
        query_terms, scores = tokenize(query), []
        for doc_id, tf in counts.items():
            norm = 75 + 25 * tf.total() * len(counts) // n_terms
            score = sum(
                idf[t] * (10**9 * tf[t] // (1000 * tf[t] + 12 * norm))
                for t in query_terms
                if t in tf
            )
            scores += [(-score, doc_id)] if score else []
        rows += [
            (item_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(sorted(scores)[:depth], 1)
        ]
    return rows


def whiten_by_mcd(points):
    """Whiten ``points`` using a minimum covariance determinant (MCD) estimate with 75% support."""
    variance_floors = np.diag([0.04, 0.025, 0.025, 0.03, 0.045, 0.15]) ** 2
    normal_consistency = 1.3614
    center = np.median(points, axis=0)
    covariance = variance_floors
    prev_log_determinant = math.inf
    while True:
        deviations = np.linalg.solve(
            np.linalg.cholesky(covariance), (points - center).T
        ).T
        if prev_log_determinant is None:
            return deviations
        support = points[
            np.argsort((deviations**2).sum(axis=1))[: math.ceil(0.75 * len(points))]
        ]
        center = support.mean(axis=0)
        covariance = normal_consistency * np.cov(support.T, bias=True) + variance_floors
        log_determinant = np.linalg.slogdet(covariance)[1]
        prev_log_determinant = (
            log_determinant if prev_log_determinant - log_determinant > 0.02 else None
        )


def compute_robust_distances(texts, group_keys):
    """Return the robust Mahalanobis distance of each text, given its ``(language, source)`` group key."""

    def extract_features(text):
        n_words, n_chars, n_symbols, _, n_repeat_words, _ = compute_text_statistics(
            text
        )
        counts = [
            sum(c in chars for c in text)
            for chars in (string.ascii_uppercase, string.digits + string.punctuation)
        ]
        ratios = [
            *(count / n_chars for count in (n_symbols, *counts)),
            n_repeat_words / n_words,
        ]
        lexical_diversity = math.log1p(len(set(split_words(text)))) / math.log1p(
            n_words
        )
        return [
            math.log(n_chars / n_words),
            lexical_diversity,
            *np.arcsin(np.sqrt(ratios)),
        ]

    points = np.array(list(map(extract_features, texts)))
    deviations = whiten_by_mcd(points)
    for width in (1, 2):
        for key_prefix in {key[:width] for key in group_keys}:
            members = [
                index
                for index, key in enumerate(group_keys)
                if key[:width] == key_prefix
            ]
            weight = len(members) ** 2 / (len(members) ** 2 + 50**2)
            deviations[members] += weight * (
                whiten_by_mcd(points[members]) - deviations[members]
            )
    return np.linalg.norm(deviations, axis=1).tolist()


def assign_kd_tree_shards(rows, n_shards):
    """Return ``{doc_id: shard}`` for ``(doc_id, text, lang, source)`` rows, assuming no text is heavily duplicated."""
    groups = defaultdict(list)
    for row in sorted(rows):
        groups[row[1] or ""].append(row)
    sizes = [len(text.encode()) + 1 for text in groups]
    first_rows = [duplicates[0] for duplicates in groups.values()]
    ranks = (
        np.unique([row[column] or "" for row in first_rows], return_inverse=True)[1]
        for column in (2, 3)
    )
    points = np.column_stack((*ranks, np.log(sizes)))
    points = (points - points.min(axis=0)) / np.ptp(points, axis=0)
    weights = [
        size * len(duplicates) for size, duplicates in zip(sizes, groups.values())
    ]
    shards = {}

    def split(members, start_shard, end_shard, weight_offset):
        if end_shard - start_shard == 1:
            shards.update(
                {
                    row[0]: start_shard
                    for member in members
                    for row in groups[first_rows[member][1] or ""]
                }
            )
            return
        axis = np.argmax(np.ptp(points[members], axis=0))
        mid_shard = (start_shard + end_shard) // 2
        right = sorted(
            members, key=lambda member: (points[member, axis], first_rows[member][0])
        )
        left, cumulative_weight = [], weight_offset
        while (
            cumulative_weight + weights[right[0]] / 2
            < mid_shard * sum(weights) / n_shards
        ):
            left.append(right.pop(0))
            cumulative_weight += weights[left[-1]]
        split(left, start_shard, mid_shard, weight_offset)
        split(right, mid_shard, end_shard, cumulative_weight)

    split(list(range(len(groups))), 0, n_shards, 0)
    return shards


def compute_min_bin_count(lengths, capacity):
    """Return the optimal bin-packing bin count, using dynamic programming over all subsets of items."""
    best = [(1, 0)]
    for mask in range(1, 2 ** len(lengths)):
        states = (
            (*best[mask ^ 1 << index], length)
            for index, length in enumerate(lengths)
            if mask >> index & 1
        )
        best.append(
            min(
                (n, load + size) if load + size <= capacity else (n + 1, size)
                for n, load, size in states
            )
        )
    return best[-1][0]
