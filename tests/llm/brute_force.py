"""Plain-Python reference implementations that share no code with the operators under test."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from hashlib import sha1, sha256
from itertools import combinations

import numpy as np


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def least_reachable(nodes, edges) -> dict:
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def shingle_set(text: str | None) -> set[tuple]:
    words = words_of((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def near_duplicates(texts: dict[int, str | None]) -> list[tuple]:
    shingles_by_doc = {doc: shingle_set(text) for doc, text in texts.items()}
    docs_by_shingle = defaultdict(list)
    for doc, shingles in shingles_by_doc.items():
        for shingle in shingles:
            docs_by_shingle[shingle].append(doc)
    overlaps = Counter(
        pair for docs in docs_by_shingle.values() for pair in combinations(docs, 2)
    )
    edges = [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if 100 * overlap
        >= 75 * (len(shingles_by_doc[a]) + len(shingles_by_doc[b]) - overlap)
    ]
    return [
        (doc, len(shingles_by_doc[doc]), component_id, doc == component_id)
        for doc, component_id in least_reachable(shingles_by_doc, edges).items()
    ]


def repeated_word_positions(texts: list[str | None], width: int = 35) -> list[set[int]]:
    """Return each text's word positions covered by a ``width``-word window that occurs more than once in ``texts``."""
    windows = [
        [tuple(words[start : start + width]) for start in range(len(words) - width + 1)]
        for words in map(words_of, texts)
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    return [
        {
            start + offset
            for start, window in enumerate(doc_windows)
            if counts[window] > 1
            for offset in range(width)
        }
        for doc_windows in windows
    ]


def source_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while weights:
        scale = (Fraction(3, 2) * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            source: 2 * sizes[source]
            for source in weights
            if weights[source] * scale > 2 * sizes[source]
        }
        targets |= capped or {
            source: weight * scale for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return {source: float(target) for source, target in targets.items()}


def archived_pages(pages: dict[int, str | None]) -> list[tuple]:
    payloads = {page_id: (html or "").encode() for page_id, html in pages.items()}
    max_id_by_payload = {
        payload: page_id for page_id, payload in sorted(payloads.items())
    }
    return [
        (page_id, len(payload), sha1(payload).hexdigest())
        + (
            ("revisit", max_id_by_payload[payload])
            if len(payload) >= 1000 and max_id_by_payload[payload] != page_id
            else ("response", None)
        )
        for page_id, payload in payloads.items()
    ]


def conversation_digests(rows) -> list[tuple]:
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append((turn is None, turn, role or "", text or ""))
    digests = []
    for conv_id, turns in turns_by_conv.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests.append(
            (
                conv_id,
                len(turns),
                digest(transcript),
                len(assistant_text),
                digest(assistant_text),
            )
        )
    return digests


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> list[int]:
        return [int(character) for character in match if character.isdigit()]

    def passes_luhn(digits: list[int]) -> bool:
        return (
            sum(digits[-1::-2]) + sum(2 * n - 9 * (n > 4) for n in digits[-2::-2])
        ) % 10 == 0

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 16 <= len(extract_digits(match)) <= 19
            and passes_luhn(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def near_duplicate_vectors(rows) -> list[tuple]:
    spaces = defaultdict(dict)
    for vec_id, embedding, label in rows:
        vector = np.array(embedding or [], np.float32).astype(float)
        if label is not None and np.isfinite(vector).all() and vector.any():
            spaces[label, len(vector)][vec_id] = vector / np.linalg.norm(vector)
    edges = []
    for space in spaces.values():
        ids = np.array(list(space))
        points = np.array(list(space.values()))
        edges += ids[np.argwhere(np.triu(points @ points.T >= 0.93, 1))].tolist()
    degrees = Counter(vec_id for edge in edges for vec_id in edge)
    components = least_reachable([row[0] for row in rows], edges)
    return [
        (vec_id, degrees[vec_id], component_id, vec_id == component_id)
        for vec_id, component_id in components.items()
    ]
