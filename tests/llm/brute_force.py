"""Brute-force reference implementations that compute the operators' expected results."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction

from tests.llm.corpora import lower_ascii, split_normalized_words, split_on_whitespace


def windows(words, width):
    if not words:
        return []
    return [tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))]


def components(rows, width, threshold):
    shingle_sets = [
        (doc_id, set(windows(split_on_whitespace(lower_ascii(text)), width)))
        for doc_id, text, *_ in rows
    ]
    parents = {doc_id: doc_id for doc_id, _ in shingle_sets}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    min_similarity = Fraction(str(threshold))
    for index, (left_id, left_set) in enumerate(candidates):
        for right_id, right_set in candidates[:index]:
            overlap = len(left_set & right_set)
            if overlap and overlap >= min_similarity * (
                len(left_set) + len(right_set) - overlap
            ):
                min_root, max_root = sorted((find_root(left_id), find_root(right_id)))
                parents[max_root] = min_root
    return [
        (doc_id, len(shingles), find_root(doc_id)) for doc_id, shingles in shingle_sets
    ]


def pairwise_similarities(rows, width, threshold):
    """Return the Jaccard similarity of each pair meeting the threshold, keyed by sorted id pair."""
    shingle_sets = {
        doc_id: set(windows(split_on_whitespace(lower_ascii(text)), width))
        for doc_id, text, *_ in rows
    }
    min_similarity = Fraction(str(threshold))
    return {
        (left_id, right_id): len(left_set & right_set) / len(left_set | right_set)
        for left_id, left_set in shingle_sets.items()
        for right_id, right_set in shingle_sets.items()
        if left_id < right_id
        and left_set
        and len(left_set & right_set) >= min_similarity * len(left_set | right_set)
    }


def contamination(rows, items, width):
    """Yield (doc id, word count, matched word positions, sorted matched item ids) for each row."""
    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in windows(split_normalized_words(text), width):
            items_by_ngram[ngram].add(item_id)
    lengths = {len(ngram) for ngram in items_by_ngram}
    for doc_id, text, *_ in rows:
        words, hit_positions, matched_items = split_normalized_words(text), set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in items_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_items |= items_by_ngram[ngram]
        yield doc_id, len(words), hit_positions, sorted(
            str(item) for item in matched_items if item is not None
        )


def base_signals(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def find_secrets_by_pattern(text):
    assign_pattern = "(password|passwd|secret|token|api_?key)"
    assign_pattern += r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assign_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    matches = [
        (match.start(), priority, f"{kind}:{match.start()}:{match.end()}")
        for priority, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "", re.ASCII | (re.I if group else 0))
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def find_license_phrases(text):
    """Return (start word index, label) for each exact license phrase in the normalized text."""
    phrases = {
        "gnu general public license": "gpl",
        "apache license": "apache",
        "cc by": "cc-by",
        "mit license": "mit",
    }
    words = split_normalized_words(text)
    return [
        (start, label)
        for phrase, label in phrases.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]


def allocate_by_highest_quotient(weights, n_slots):
    """Return the key allocated each slot (Sainte-Lague). Ties go to the earliest key."""
    slot_counts, assignments = Counter(), []
    for _ in range(n_slots):
        assignments.append(
            max(weights, key=lambda key: weights[key] / (2 * slot_counts[key] + 1))
        )
        slot_counts[assignments[-1]] += 1
    return assignments


def capped_targets(sizes, weights, scale, max_repeats):
    targets = {}
    remaining_budget = scale * sum(sizes.values())
    while uncapped_sources := [source for source in sizes if source not in targets]:
        budget_per_weight = remaining_budget / sum(
            weights[source] for source in uncapped_sources
        )
        over_cap = [
            s
            for s in uncapped_sources
            if budget_per_weight * weights[s] > max_repeats * sizes[s]
        ]
        if not over_cap:
            return targets | {
                source: budget_per_weight * weights[source]
                for source in uncapped_sources
            }
        for source in over_cap:
            targets[source] = max_repeats * sizes[source]
            remaining_budget -= targets[source]
    return targets


def remove_boilerplate(texts, min_documents=3, depth=3, min_similarity=0.5):
    """Map each distinct text to its cleaned text and the number of boilerplate lines removed."""

    def mask_tokens(line):
        return tuple(
            "<*>" if re.search("[0-9@]|://", t) else t
            for t in split_on_whitespace(line)
        )

    def extract_fields(line):
        """Return positional token keys. Mostly-wildcard lines have none and only match verbatim."""
        if len(line) - line.count("<*>") < min_similarity * len(line):
            return []
        return [
            (len(line), line[:depth], position, token)
            for position, token in enumerate(line)
        ]

    parsed = {
        text: [mask_tokens(line) for line in text.split("\n")]
        for text in texts
        if text is not None
    }
    support = Counter(
        f
        for lines in parsed.values()
        for line in set(lines)
        for f in extract_fields(line)
    )

    def build_template(line):
        if not extract_fields(line):
            return None
        suffix_fields = extract_fields(line)[depth:]
        ranked_fields = sorted(
            (f for f in suffix_fields if f[-1] != "<*>"), key=lambda f: -support[f]
        )
        top_k = max(math.floor(min_similarity * len(suffix_fields)), 1)
        return len(line), line[:depth], frozenset(ranked_fields[:top_k])

    template_doc_counts = Counter(
        t for lines in parsed.values() for t in set(map(build_template, lines)) if t
    )
    verbatim_doc_counts = Counter(
        words
        for text in parsed
        for words in {tuple(split_on_whitespace(x)) for x in text.split("\n")}
    )

    def is_boilerplate(raw_line, masked_line):
        verbatim_count = (
            verbatim_doc_counts[tuple(split_on_whitespace(raw_line))]
            if masked_line
            else 0
        )
        return (
            max(verbatim_count, template_doc_counts[build_template(masked_line)])
            >= min_documents
        )

    result = {None: (None, 0)}
    for text, lines in parsed.items():
        content_lines = [
            raw_line
            for raw_line, masked_line in zip(text.split("\n"), lines)
            if not is_boilerplate(raw_line, masked_line)
        ]
        result[text] = "\n".join(content_lines), len(lines) - len(content_lines)
    return result
