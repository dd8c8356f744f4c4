"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import math
import re
import string
import zlib
from collections import Counter, defaultdict
from itertools import groupby
from struct import pack

import numpy as np
import xxhash

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def find_rule_secrets(text: str | None) -> list[tuple[str, int, int]]:
    key_pattern = "(password|passwd|secret|token|api_?key)"
    value_pattern = "([A-Za-z0-9+/_.=-]+)"
    assignment_pattern = rf"""{key_pattern}["']?\x20*[:=]\x20*["']?{value_pattern}"""
    rules = [
        ("assign", re.compile(assignment_pattern, re.I | re.A), 2, 8),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
        ("hex", re.compile("[0-9a-f]+"), 0, 32),
    ]
    hits = [
        (kind, *match.span(group))
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(hits, key=lambda hit: hit[1])


def flags_to_spans(flags) -> list[tuple[int, int]]:
    spans, offset = [], 0
    for flag, run in groupby(flags):
        run_length = len(list(run))
        spans += [(offset, offset + run_length)] * bool(flag)
        offset += run_length
    return spans


def remove_repeated_passages(
    texts: dict[int, str | None], length: int
) -> dict[int, tuple[list, bytes]]:
    """Return the removed spans and the remaining bytes for each document id."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [data[n : n + length] for n in range(len(data) - length + 1)]
        mask = bytearray(len(data))
        for n, window in enumerate(windows):
            if window in seen:
                mask[n : n + length] = b"\1" * length
        seen.update(windows)
        result[doc_id] = flags_to_spans(mask), bytes(
            b for b, removed in zip(data, mask) if not removed
        )
    return result


def simhash(text: str | None, width: int = 3) -> int:
    words = re.findall(WORD_PATTERN, (text or "").translate(ASCII_LOWER))
    starts = range(max(1, len(words) - width + 1)) if words else []
    hashes = [
        xxhash.xxh64(" ".join(words[n : n + width]).encode(), 42).intdigest()
        for n in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component."""
    components: dict[int, int] = {}
    for root in sorted(fingerprints):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in components:
                components[node] = root
                stack += [
                    other_id
                    for other_id, fingerprint in fingerprints.items()
                    if (fingerprint ^ fingerprints[node]).bit_count() <= max_distance
                ]
    return components


def base_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, word characters, symbols, duplicate lines and words in repeated 5-grams."""
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = Counter(line for line in text.split("\n") if re.search(WORD_PATTERN, line))
    ngram_starts = defaultdict(list)
    for n in range(len(words) - 4):
        ngram_starts[tuple(words[n : n + 5])].append(n)
    repeated_starts = [
        n for starts in ngram_starts.values() if len(starts) > 1 for n in starts
    ]
    repeated_positions = {n + k for n in repeated_starts for k in range(5)}
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        lines.total() - len(lines),
        len(repeated_positions),
    )


def tokenize_for_benchmark(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )


def build_benchmark_index(items, window: int) -> dict[tuple, set[str]]:
    index = defaultdict(set)
    for item_id, text in items:
        words = tokenize_for_benchmark(text)
        for n in range(max(1, len(words) - window + 1) if words else 0):
            index[tuple(words[n : n + window])].update(
                [] if item_id is None else [str(item_id)]
            )
    return dict(index)


def contamination(
    text: str | None, index: dict[tuple, set[str]]
) -> tuple[int, list, list[str]]:
    """Return the word count, the contaminated spans and the matching benchmark item ids."""
    words = tokenize_for_benchmark(text)
    hit_mask, item_ids = [False] * len(words), set()
    for size in set(map(len, index)):
        for n in range(len(words) - size + 1):
            if (ngram := tuple(words[n : n + size])) in index:
                hit_mask[n : n + size] = [True] * size
                item_ids |= index[ngram]
    return len(words), flags_to_spans(hit_mask), sorted(item_ids)


def checksum(ids: list[int]) -> int:
    return zlib.crc32(pack(f"<{len(ids)}I", *ids))


def product_quantize(
    rows, n_subspaces: int = 8, n_centroids: int = 16, n_iter: int = 6
) -> tuple[list, list]:
    """Run brute-force Lloyd's k-means; return (id, code, error) per valid row and the codebooks."""
    valid_rows = [
        (vec_id, vector)
        for vec_id, vector in rows
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    valid_rows.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    sub_dim = math.ceil(
        max((len(vector) for _, vector in valid_rows), default=0) / n_subspaces
    )
    padded = [
        [math.floor(4096 * x) for x in v] + [0] * n_subspaces * sub_dim
        for _, v in valid_rows
    ]

    def find_nearest_centroid(point: list[int], codebook: list) -> tuple[int, int]:
        distances = [
            sum((a - b) ** 2 for a, b in zip(point, centroid)) for centroid in codebook
        ]
        return min(distances), distances.index(min(distances))

    codebooks, assignments = [], []
    for subspace in range(n_subspaces):
        points = [
            vector[subspace * sub_dim : (subspace + 1) * sub_dim] for vector in padded
        ]
        codebook = points[:n_centroids]
        for _ in range(n_iter):
            clusters = defaultdict(list)
            for point in points:
                clusters[find_nearest_centroid(point, codebook)[1]].append(point)
            for code, members in clusters.items():
                codebook[code] = [
                    sum(values) // len(members) for values in zip(*members)
                ]
        codebooks.append(codebook)
        assignments.append([find_nearest_centroid(point, codebook) for point in points])
    encoded = [
        (
            vec_id,
            bytes(code for _, code in nearest),
            sum(distance for distance, _ in nearest),
        )
        for (vec_id, _), nearest in zip(valid_rows, zip(*assignments))
    ]
    return encoded, codebooks


def sequence_log_likelihood(network, symbols) -> float:
    """Compute the GRU log-likelihood one symbol at a time, using scalar arithmetic."""

    def linear(weights, inputs) -> list[float]:
        return [
            sum(w * x for w, x in zip(row, [*inputs, 1.0])) for row in weights.tolist()
        ]

    def log_softmax(logits: list[float], target: int) -> float:
        return logits[target] - math.log(sum(map(math.exp, logits)))

    hidden_size = network.settings.hidden
    state, prev_symbol, total = [0.0] * hidden_size, 0, 0.0
    for symbol in map(int, symbols):
        embedding = network.embedding[prev_symbol].tolist()
        gates = [
            1 / (1 + math.exp(-x)) for x in linear(network.gates, state + embedding)
        ]
        reset_state = [reset * old for reset, old in zip(gates[hidden_size:], state)]
        candidate = map(math.tanh, linear(network.candidate, reset_state + embedding))
        state = [
            (1 - z) * old + z * new for z, old, new in zip(gates, state, candidate)
        ]
        class_id, member_id = divmod(symbol, network.settings.members)
        total += log_softmax(linear(network.classes, state), class_id)
        total += log_softmax(linear(network.members[class_id], state), member_id)
        prev_symbol = symbol
    return total


def discriminant_scores(points, labels, query_points) -> list[float]:
    """Return the regularized QDA posterior of label 1, via an explicit inverse and determinant."""

    def log_density(label: int, point: np.ndarray) -> float:
        class_points = points[labels == label]
        shrunk_cov = 0.98 * np.cov(class_points.T, bias=True) + 0.02 * np.cov(
            points.T, bias=True
        )
        cov = shrunk_cov + 0.001 * np.eye(len(point))
        offset = point - class_points.mean(axis=0)
        deviance = offset @ np.linalg.inv(cov) @ offset + math.log(np.linalg.det(cov))
        return math.log((len(class_points) + 1) / (len(points) + 2)) - deviance / 2

    return [
        (1 + math.tanh((log_density(1, x) - log_density(0, x)) / 2)) / 2
        for x in query_points
    ]


def forest_score(forest, point) -> float:
    """Score a point by traversing each tree from root to leaf."""
    margin = forest.base
    for feature, threshold, value in zip(
        forest.feature, forest.threshold, forest.value
    ):
        node = 1
        while node < len(feature):
            node = 2 * node + 1 if point[feature[node]] > threshold[node] else 2 * node
        margin += value[node - len(feature)]
    return 1 / (1 + math.exp(-margin))


def language_probabilities(network, text: str, window: int = 128) -> np.ndarray:
    """Convolve each window one position at a time and return length-weighted mean probabilities."""
    data = text.encode()
    kernel_size = len(network.filters) // network.embedding.shape[1]
    weighted_sum = np.zeros(len(network.output_bias))
    for start in range(0, len(data), window):
        chunk = data[start : start + window]
        padded = [*chunk, *[256] * (window + kernel_size)]
        patches = (
            network.embedding[padded[n : n + kernel_size]].ravel()
            for n in range(window)
        )
        pooled = (
            np.max([patch @ network.filters for patch in patches], axis=0)
            + network.filter_bias
        )
        exp_logits = np.exp(
            np.maximum(pooled, 0).astype(float) @ network.output + network.output_bias
        )
        weighted_sum += len(chunk) * exp_logits / exp_logits.sum()
    return weighted_sum / len(data)
