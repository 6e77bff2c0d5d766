"""Brute-force reference implementations used to verify the operators."""

import math
import re
import string
from collections import Counter, defaultdict
from itertools import combinations

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def removed_spans(
    texts: dict[int, str | None], min_bytes: int
) -> dict[int, list[tuple[int, int]]]:
    seen, spans = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[offset : offset + min_bytes]
            for offset in range(len(data) - min_bytes + 1)
        ]
        duplicate_mask = bytearray(len(data))
        for offset, window in enumerate(windows):
            if window in seen:
                duplicate_mask[offset : offset + min_bytes] = b"x" * min_bytes
        spans[doc_id] = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        seen.update(windows)
    return spans


def kept_parts(text: str | None, spans: list[tuple[int, int]]) -> list[bytes]:
    data = (text or "").encode()
    boundaries = [0, *(offset for span in spans for offset in span), len(data)]
    return [data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]


def shingle_set(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    words = WORD.findall((text or "").translate(LOWER_ASCII))
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, 1))
    } - {()}


def links(
    texts: dict[int, str | None], shingle_size: int, threshold_pct: int
) -> set[tuple[int, int]]:
    shingles = {
        doc_id: shingle_set(text, shingle_size) for doc_id, text in texts.items()
    }
    pairs = set()
    for x, y in combinations(sorted(shingles), 2):
        overlap = len(shingles[x] & shingles[y])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[x]) + len(shingles[y]) - overlap
        ):
            pairs.add((x, y))
    return pairs


def components(nodes, edges) -> dict[int, int]:
    neighbours, component_ids = defaultdict(set), {}
    for x, y in edges:
        neighbours[x].add(y)
        neighbours[y].add(x)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = root
                stack.extend(neighbours[node])
    return component_ids


def best_windows(
    texts: dict, items: dict, shingle_size: int, threshold_pct: int
) -> dict[tuple, tuple]:
    """Return the best window's (weighted Jaccard similarity, start) per matching document-item pair."""

    def get_shingles(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return [
            tuple(words[i : i + shingle_size])
            for i in range(len(words) - shingle_size + 1)
        ]

    shingles_by_item = {
        item_id: get_shingles(text)
        for item_id, text in items.items()
        if get_shingles(text)
    }
    item_freq = Counter(
        shingle for item in shingles_by_item.values() for shingle in set(item)
    )

    def sum_idf(shingles):
        return sum(
            round(100 * math.log1p(len(shingles_by_item) / max(item_freq[x], 1)))
            for x in shingles
        )

    best_matches = {}
    for doc_id, text in texts.items():
        doc_shingles = get_shingles(text)
        for item_id, item in shingles_by_item.items():
            for start in range(max(len(doc_shingles) - len(item), 0) + 1):
                window = set(doc_shingles[start : start + len(item)])
                overlap = sum_idf(window & set(item))
                union = overlap and sum_idf(window | set(item))
                if overlap and 100 * overlap >= threshold_pct * union:
                    if overlap / union > best_matches.get((doc_id, item_id), (0,))[0]:
                        best_matches[doc_id, item_id] = overlap / union, start
    return best_matches


def base_measurements(text: str | None) -> dict[str, int]:
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, x in enumerate(trigrams)
        if counts[x] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }
