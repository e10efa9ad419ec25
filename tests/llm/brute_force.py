"""Brute-force reference implementations used to verify the corpus operators."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable
from itertools import combinations, groupby

from xxhash import xxh64_intdigest

Corpus = dict[int, str | None]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_marked_spans(mask: Iterable[bool]) -> list[tuple[int, int]]:
    spans, start = [], 0
    for is_marked, run in groupby(mask):
        run_length = len(list(run))
        spans += [(start, start + run_length)] if is_marked else []
        start += run_length
    return spans


def components(ids: Iterable[int], edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    parent = {node: node for node in ids}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        min_root, max_root = sorted([find_root(a), find_root(b)])
        parent[max_root] = parent[a] = parent[b] = min_root
    return {node: find_root(node) for node in parent}


def simhash(text: str | None, shingle_words: int = 4) -> int:
    tokens = [word.encode().lower() for word in words(text)]
    starts = range(max(len(tokens) - shingle_words + 1, min(len(tokens), 1)))
    hashes = [
        xxh64_intdigest(b" ".join(tokens[i : i + shingle_words]), 42) for i in starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def hamming_components(
    fingerprints: dict[int, int], max_distance: int = 4
) -> dict[int, int]:
    pairs = combinations(fingerprints.items(), 2)
    edges = ((a, b) for (a, x), (b, y) in pairs if (x ^ y).bit_count() <= max_distance)
    return components(fingerprints, edges)


def cosine_links(
    vectors: dict[int, list | None], threshold: float
) -> dict[int, tuple[int, int]]:
    """Return each vector's degree and connected component in the cosine similarity graph."""
    valid_vectors = {
        vec_id: (vector, math.sqrt(math.sumprod(vector, vector)))
        for vec_id, vector in vectors.items()
        if vector
        and all(x is not None and math.isfinite(x) for x in vector)
        and any(vector)
    }
    edges = [
        (a, b)
        for (a, (x, x_norm)), (b, (y, y_norm)) in combinations(valid_vectors.items(), 2)
        if len(x) == len(y) and math.sumprod(x, y) / (x_norm * y_norm) >= threshold
    ]
    degrees = Counter(node for edge in edges for node in edge)
    return {
        vec_id: (degrees[vec_id], root)
        for vec_id, root in components(vectors, edges).items()
    }


def repeated_bytes(
    corpus: Corpus, window_size: int = 100
) -> dict[int, tuple[bytes, list]]:
    """Deduplicate byte substrings and return each document's remaining bytes and removed spans."""
    seen, result = set(), {}
    for doc_id in sorted(corpus):
        data = (corpus[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for i in range(len(data) - window_size + 1):
            if (window := data[i : i + window_size]) in seen:
                removal_mask[i : i + window_size] = b"\1" * window_size
            seen.add(window)
        result[doc_id] = bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        ), find_marked_spans(removal_mask)
    return result


def repeated_words(
    corpus: Corpus, ngram_size: int = 13
) -> dict[int, tuple[list[str], list]]:
    """Drop n-grams seen in earlier documents; return each one's remaining words and removed spans."""
    first_doc_by_ngram, result = {}, {}
    for doc_id in sorted(corpus):
        tokens = words(corpus[doc_id])
        removal_mask = [False] * len(tokens)
        for i in range(len(tokens) - ngram_size + 1):
            if (
                first_doc_by_ngram.setdefault(
                    " ".join(tokens[i : i + ngram_size]), doc_id
                )
                < doc_id
            ):
                removal_mask[i : i + ngram_size] = [True] * ngram_size
        result[doc_id] = [
            word for word, removed in zip(tokens, removal_mask) if not removed
        ], find_marked_spans(removal_mask)
    return result


def quality_measures(text: str | None) -> dict[str, int | bool]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(tokens) < 20
        or 100 * len(repeated_positions) > 30 * len(tokens),
    }
