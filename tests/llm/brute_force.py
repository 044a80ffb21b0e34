"""Brute-force reference implementations of the operators."""

import re
from collections import Counter, defaultdict
from itertools import accumulate, combinations, cycle

import xxhash


def fingerprint(text, shingle_words=3):
    """Return a text's SimHash as an unsigned integer."""
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + shingle_words])
        for start in range(max(len(words) - shingle_words + 1, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(nodes, edges):
    """Return the connected components as a set of frozensets."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            component_by_node[src] |= component_by_node[dst]
            component_by_node.update(
                dict.fromkeys(component_by_node[dst], component_by_node[src])
            )
    return {
        frozenset(component)
        for component in {
            id(component): component for component in component_by_node.values()
        }.values()
    }


def near_duplicate_components(fingerprints, max_distance=2):
    distinct = set(fingerprints)
    return connected_components(
        distinct,
        [
            (a, b)
            for a, b in combinations(distinct, 2)
            if (a ^ b).bit_count() <= max_distance
        ],
    )


def benchmark_hits(text, items, window):
    """Return a text's normalized words, the matched word positions and the ids of the matching benchmark items."""
    words = _normalized_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = _normalized_words(item_text)
        width = min(window, len(item_words))
        ngrams = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
        } - {()}
        for start in range(len(words) - width + 1):
            if tuple(words[start : start + width]) in ngrams:
                matched_positions.update(range(start, start + width))
                matched_ids.add(str(item_id))
    return words, matched_positions, sorted(matched_ids)


def shard_assignments(sizes, n_shards):
    """Yield a (shard, slot) pair for each document size, in input order."""
    shard_counts, total_size = Counter(), sum(sizes)
    for size, end in zip(sizes, accumulate(sizes)):
        shard = (2 * end - size) * n_shards // (2 * total_size)
        yield shard, shard_counts[shard]
        shard_counts[shard] += 1


def n_words(text):
    return len((text or "").encode().split())


def source_targets(docs, weights=(5, 2, 1), max_epochs=3):
    """Return the input and target word counts for each source."""
    sizes = defaultdict(int)
    for doc in docs:
        sizes[doc["source"]] += n_words(doc["text"])
    remaining_weights = dict(
        zip(sorted(sizes, key=lambda source: (source is None, source)), cycle(weights))
    )
    targets = {}
    while remaining_weights:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            remaining_weights.values()
        )
        capped_sources = [
            source
            for source, weight in remaining_weights.items()
            if words_per_weight * weight > max_epochs * sizes[source]
        ]
        for source in capped_sources or list(remaining_weights):
            targets[source] = min(
                words_per_weight * remaining_weights.pop(source),
                max_epochs * sizes[source],
            )
    return sizes, targets


def _normalized_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
