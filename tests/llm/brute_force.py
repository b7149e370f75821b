"""Brute-force reference implementations of the operators, over ``(doc_id, text)`` rows."""

import hashlib
import re
import struct
import zlib
from collections import defaultdict

from tokenizers import Tokenizer
from xxhash import xxh64_intdigest


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def sha256(content):
    return hashlib.sha256(
        content if isinstance(content, bytes) else content.encode()
    ).hexdigest()


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def crc32(ids):
    return zlib.crc32(packed(ids))


def fingerprint(text, shingle_size=4):
    words = re.findall(r"[^\x20\x09-\x0d]+", ascii_lower(text))
    starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_component_roots(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def close_pairs(hashes, max_distance):
    hashes = sorted(set(hashes))
    pairs = (
        (left, right) for i, left in enumerate(hashes) for right in hashes[i + 1 :]
    )
    return {
        (left, right)
        for left, right in pairs
        if (left ^ right).bit_count() <= max_distance
    }


def components(rows, shingle_size=4, max_distance=4):
    """Return ``(doc_id, fingerprint, component_id)`` for each row."""
    hashes = [fingerprint(text, shingle_size) for _, text in rows]
    roots = find_component_roots(hashes, close_pairs(hashes, max_distance))
    members = defaultdict(set)
    for (doc_id, _), simhash in zip(rows, hashes):
        members[roots[simhash]] |= {doc_id} - {None}
    return [
        (doc_id, simhash, min(members[roots[simhash]], default=None))
        for (doc_id, _), simhash in zip(rows, hashes)
    ]


def remove_common_lines(rows, min_length=40, min_documents=5):
    """Return ``(doc_id, text, n_lines, n_dropped)`` for each row."""

    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    def should_keep(doc_id, line):
        ids = ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < min_length
            or len(ids) < min_documents
            or doc_id == max(ids)
        )

    docs = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    ids_by_line = defaultdict(set)
    for doc_id, lines in docs:
        for line in lines:
            ids_by_line[normalize(line)] |= {doc_id} - {None}
    result = []
    for doc_id, lines in docs:
        kept_lines = [line for line in lines if should_keep(doc_id, line)]
        result.append(
            (doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines))
        )
    return result


def find_duplicate_groups(rows, select_id=max):
    """Return ``(doc_id, keep_id, group_size)`` for each row."""
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[ascii_lower(text)].append(doc_id)
    return [
        (doc_id, select_id(set(ids) - {None}, default=None), len(ids))
        for ids in groups.values()
        for doc_id in ids
    ]


def remove_repeated_substrings(rows, length=50):
    """Return ``(doc_id, n_bytes, spans, kept)`` for each row."""
    ranked = [
        (2**63 - 1 if i is None else i, i, (text or "").encode()) for i, text in rows
    ]
    min_ranks, result = {}, []
    for rank, _, text in sorted(ranked, key=lambda row: row[0]):
        for start in range(len(text) - length + 1):
            min_ranks.setdefault(text[start : start + length], rank)
    for rank, doc_id, text in ranked:
        drop_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if min_ranks[text[start : start + length]] < rank:
                drop_mask[start : start + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", drop_mask)]
        result.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(b for b, drop in zip(text, drop_mask) if not drop),
            )
        )
    return result


def token_ids(texts, tokenizer_path, eos_id=0):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]


def best_fit_loads(lengths, capacity):
    """Pack items one at a time with best-fit decreasing and return the sorted bin loads."""
    loads = []
    for length in sorted(lengths, reverse=True):
        candidates = [load for load in loads if load + length <= capacity]
        if candidates:
            loads[loads.index(max(candidates))] += length
        else:
            loads.append(length)
    return sorted(loads)


def overlap(rows, items, window=13):
    """Return ``(doc_id, n_words, n_hit, items, contaminated)`` for each row."""

    def split_words(text):
        return tuple(re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", ascii_lower(text)))

    ids_by_ngram, result = defaultdict(set), []
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - window + 1, min(len(words), 1))):
            ids_by_ngram[words[start : start + window]].add(item_id)
    ngram_sizes = set(map(len, ids_by_ngram))
    for doc_id, text in rows:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if words[start : start + size] in ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    matched_ids |= ids_by_ngram[words[start : start + size]]
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        sorted_ids = sorted(map(str, matched_ids - {None}))
        result.append(
            (doc_id, len(words), len(hit_positions), sorted_ids, is_contaminated)
        )
    return result


def find_standalone_secrets(text):
    """Return ``(kind, start, end)`` for matches that count as secrets regardless of context."""
    assign_regex = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", re.compile(assign_regex, re.IGNORECASE | re.ASCII), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])
