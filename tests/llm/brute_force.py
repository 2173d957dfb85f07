"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter
from itertools import groupby

import numpy as np
from xxhash import xxh64_intdigest

SECRET_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fingerprint(text: str | None) -> int:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(tokens[start : start + 4])
        for start in range(max(len(tokens) - 3, bool(tokens)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(
    fingerprints: dict[int, int], radius: int
) -> dict[int, int]:
    """Map each ID to its component's smallest ID, linking fingerprints within the Hamming radius."""
    components = {}
    for root in sorted(fingerprints):
        frontier = [] if root in components else [root]
        components.setdefault(root, root)
        while frontier:
            current_fp = fingerprints[frontier.pop()]
            neighbors = [
                i
                for i, fp in fingerprints.items()
                if i not in components and (fp ^ current_fp).bit_count() <= radius
            ]
            components.update(dict.fromkeys(neighbors, root))
            frontier += neighbors
    return components


def compute_quality_counts(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens),
    )


def compute_target_sizes(
    sizes: dict[str | None, int], max_epochs: float = 3
) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        budget = sum(sizes.values()) - sum(capped.values())
        shares = {
            source: budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            s: max_epochs * sizes[s]
            for s, share in shares.items()
            if share > max_epochs * sizes[s]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def remove_repeated_spans(
    texts: list[str | None], min_length: int
) -> list[tuple[list, bytes]]:
    """Return the removed spans and remaining bytes for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[start : start + min_length]
        for data in encoded_texts
        for start in range(len(data) - min_length + 1)
    )
    results = []
    for data in encoded_texts:
        removal_mask = np.zeros(len(data), bool)
        for start in range(len(data) - min_length + 1):
            if window_counts[data[start : start + min_length]] > 1:
                removal_mask[start : start + min_length] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        remaining_bytes = np.frombuffer(data, np.uint8)[~removal_mask].tobytes()
        results.append(([(run[0], run[-1] + 1) for run in runs], remaining_bytes))
    return results


def build_suffix_array(strings: list[list[int]], max_lcp: int) -> list[tuple[int, int]]:
    """Return (position, capped LCP with the previous suffix) pairs in descending suffix order."""
    suffixes, offset = [], 0
    for string_index, string in enumerate(strings):
        suffixes += [
            ((*string[start:], 0, string_index), offset + start)
            for start in range(len(string))
        ]
        offset += len(string) + 1
    suffix_array, previous_suffix = [], (0,)
    for suffix, position in sorted(suffixes, reverse=True):
        lcp = next(
            n
            for n, (a, b) in enumerate(zip(suffix, previous_suffix))
            if a != b or a == 0
        )
        suffix_array.append((position, min(lcp, max_lcp)))
        previous_suffix = suffix
    return suffix_array


def find_pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    text = text or ""
    spans = [
        ("assign", *m.span())
        for m in SECRET_ASSIGNMENT_PATTERN.finditer(text)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def nearest(
    vectors: dict[int, list[float]], query_id: int, k: int
) -> list[tuple[int, float]]:
    query_vector = np.array(vectors[query_id], np.float64)
    scores = {
        candidate_id: float(
            (query_vector * vector).sum()
            / (np.linalg.norm(query_vector) * np.linalg.norm(vector))
        )
        for candidate_id, vector in vectors.items()
        if candidate_id != query_id and len(vector) == len(query_vector)
    }
    return sorted(scores.items(), key=lambda item: (-item[1], item[0]))[:k]
