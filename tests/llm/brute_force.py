"""Brute-force reference implementations of the corpus operators, used as test oracles."""

import re
from collections import Counter
from itertools import combinations, groupby

import numpy as np
import xxhash


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    groups = {node: {node} for node in nodes}
    for left, right in edges:
        if groups[left] is not groups[right]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def simhash(text, shingle_size=4):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + shingle_size])
        for i in range(max(1, len(words) - shingle_size + 1))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest()
        for shingle in shingles
        if words
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def simhash_groups(rows, radius=4):
    """Return (id, fingerprint, smallest id in its cluster) for each (id, text) row."""
    fingerprints = [simhash(text) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if (a ^ b).bit_count() <= radius
    ]
    roots = components(fingerprints, edges)
    ids_by_root = {}
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        ids_by_root.setdefault(roots[fingerprint], set()).add(doc_id)
    return [
        (
            doc_id,
            fingerprint,
            min(ids_by_root[roots[fingerprint]] - {None}, default=None),
        )
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]


def remove_repeated_spans(texts, length):
    """Return the remaining bytes and the removed spans of each text."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        t[i : i + length] for t in texts for i in range(len(t) - length + 1)
    )
    results = []
    for text in texts:
        removed = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                removed[i : i + length] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removed.__getitem__)
            if is_removed
        ]
        remaining = np.frombuffer(text, np.uint8)[~removed].tobytes()
        results.append((remaining, [(run[0], run[-1] + 1) for run in runs]))
    return results


def without_similar_lines(texts, threshold=0.8, shingle_size=5):
    """Keep only the first line of each near-duplicate cluster. Texts must be ordered by id."""
    first_positions = {}
    for row, text in enumerate(texts):
        for line_number, line in enumerate(text.split("\n")):
            if line.strip():
                first_positions.setdefault(line, (row, line_number))
    shingles = {
        position: {
            line[i : i + shingle_size]
            for i in range(max(1, len(line) - shingle_size + 1))
        }
        for line, position in first_positions.items()
    }
    edges = []
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap / (len(shingles[a]) + len(shingles[b]) - overlap) >= threshold:
            edges.append((a, b))
    retained_positions = set(components(shingles, edges).values())
    return [
        "\n".join(
            line
            for line_number, line in enumerate(text.split("\n"))
            if (row, line_number) in retained_positions or not line.strip()
        )
        for row, text in enumerate(texts)
    ]


def find_nearest_neighbours(vectors, query_id, k):
    """Return the top k (id, inner product) pairs from an id-to-vector map, excluding the query."""
    query = np.array(vectors[query_id], float)
    scored = [
        (vec_id, float(query @ v))
        for vec_id, v in vectors.items()
        if vec_id != query_id
    ]
    return sorted(scored, key=lambda pair: (-pair[1], pair[0]))[:k]


def find_periodic_runs(words, min_length=24, min_repeats=3):
    """Return (start, length, period) for each run by testing every period at every position."""
    min_periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for is_match, group in groupby(a == b for a, b in zip(words, words[period:])):
            matches = len(list(group))
            if is_match and matches + period >= max(min_length, min_repeats * period):
                min_periods.setdefault((start, matches + period), period)
            start += matches
    return sorted(
        ((*span, period) for span, period in min_periods.items()),
        key=lambda run: run[::2],
    )


def collapsed(words, runs):
    """Join the words into a text, collapsing each run to its first period."""
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def phrase_counts(rows, max_words=5):
    """Count each (language, n-gram) in (language, text) rows; the n-gram () counts all words."""
    counts = Counter()
    for language, text in rows:
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        for clause in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = tuple(re.findall(r"[^\x20\x09]+", clause))
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts[
                        "und" if language is None else language, words[start:end]
                    ] += 1
    return counts


def find_collocations(rows, min_count=100, limit=2000, subsumption_pct=100):
    """Return (language, rank, phrase, a, l, r, n, score) for each language's top phrases."""
    counts = phrase_counts(rows)
    subsumed = set()
    scored = []
    frequent = {
        key: a for key, a in counts.items() if len(key[1]) > 1 and a >= min_count
    }
    for (language, words), a in frequent.items():
        subphrases = {
            (language, words[i:j]) for i, j in combinations(range(len(words) + 1), 2)
        }
        subphrases.remove((language, words))
        subsumed |= {
            key for key in subphrases if 100 * a >= subsumption_pct * counts[key]
        }
    for language, words in frequent.keys() - subsumed:
        a, n, splits = counts[language, words], counts[language, ()], []
        for k in range(1, len(words)):
            left = counts[language, words[:k]]
            right = counts[language, words[k:]]
            splits.append((1000 * a * n // (left * right), k, left, right))
        score, _, left, right = min(splits)
        scored.append((language, " ".join(words), a, left, right, n, score))
    scored.sort(key=lambda row: (row[0], -row[-1], -row[2], row[1].encode()))
    ranked = (enumerate(group, 1) for _, group in groupby(scored, lambda row: row[0]))
    return [
        (row[0], rank, *row[1:])
        for group in ranked
        for rank, row in group
        if rank <= limit
    ]
