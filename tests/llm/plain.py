"""Plain-Python versions of what the corpus operators compute, for comparison."""

from __future__ import annotations

import re
from collections import Counter

import xxhash

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
BARE = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def measures(text: str | None) -> tuple:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    text = text or ""
    words = SPACED.findall(text)
    lines = [line for line in text.split("\n") if SPACED.search(line)]
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(runs)
    repeated = {i + k for i, r in enumerate(runs) if often[r] > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def benchmark_hits(texts: list, items: list[tuple]) -> list[tuple]:
    """n_words, n_hit and sorted item ids per text."""
    windows: dict[tuple, set] = {}
    for item_id, text in items:
        words = BARE.findall(lower(text))
        for i in range(max(len(words) - 13, 0) + 1 if words else 0):
            windows.setdefault(tuple(words[i:i + 13]), set()).add(item_id)
    sizes = {len(w) for w in windows}
    out = []
    for text in texts:
        words, hit, found = BARE.findall(lower(text)), set(), set()
        for n in sizes:
            for i in range(len(words) - n + 1):
                if (ids := windows.get(tuple(words[i:i + n]))) is not None:
                    hit.update(range(i, i + n))
                    found |= ids
        out.append((len(words), len(hit), sorted(str(f) for f in found if f is not None)))
    return out


def simhash(text: str | None) -> int:
    words = SPACED.findall(lower(text))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes: list, linked) -> dict:
    """Least node of each node's component, by comparing all pairs."""
    label = {n: n for n in nodes}

    def top(n):
        while label[n] != n:
            n = label[n]
        return n

    for i, a in enumerate(nodes):
        for b in nodes[i + 1:]:
            if linked(a, b) and top(a) != top(b):
                low, high = sorted((top(a), top(b)))
                label[high] = low
    return {n: top(n) for n in nodes}


def phrase_places(text: str | None, phrases: dict[str, str]) -> list[tuple[int, str]]:
    words = BARE.findall(lower(text))
    return sorted((i, label) for phrase, label in phrases.items() for p in [phrase.split()]
                  for i in range(len(words) - len(p) + 1) if words[i:i + len(p)] == p)
