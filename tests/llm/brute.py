"""Plain Python versions of the text operators, for comparison on small tables."""

from __future__ import annotations

import base64
import hashlib
import re
from collections import Counter

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def figures(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, words in repeated windows of 8."""
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    count, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if count[window] > 1:
            covered.update(range(i, i + 8))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def without_repeats(texts: list[str | None], size: int) -> list[tuple[str, int, int]]:
    """Each text without windows of ``size`` words that start elsewhere too."""
    split = [WORD.findall(t or "") for t in texts]
    count = Counter(tuple(w[i:i + size]) for w in split for i in range(len(w) - size + 1))
    out = []
    for words in split:
        kept = [True] * len(words)
        for i in range(len(words) - size + 1):
            if count[tuple(words[i:i + size])] > 1:
                kept[i:i + size] = [False] * size
        out.append((" ".join(w for w, k in zip(words, kept) if k), len(words), kept.count(False)))
    return out


def without_repeated_lines(rows: list[tuple[int | None, str | None]], size: int) -> dict:
    """Text by (id, text) without later copies of runs of ``size`` lines."""
    docs = sorted({r for r in rows if r[1] is not None}, key=lambda r: (r[0] is not None, r[0] or 0))
    seen, out = set(), {}
    for doc in docs:
        lines = doc[1].split("\n")
        full = [i for i, x in enumerate(lines) if WORD.search(x)]
        gone = set()
        for at in range(len(full) - size + 1):
            window = tuple(lines[i] for i in full[at:at + size])
            if window in seen:
                gone.update(full[at:at + size])
            seen.add(window)
        out[doc] = "\n".join(x for i, x in enumerate(lines) if i not in gone)
    return out


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """SimHash by the definition."""
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + shingle]).encode(), 42)
              for i in range(max(1, len(words) - shingle + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: list[tuple[int | None, int]], most: int
           ) -> list[tuple[int | None, int, int | None, int]]:
    """(id, fingerprint, smallest id reachable, group) by comparing all pairs."""
    distinct = sorted({p for _, p in prints})
    root = {p: p for p in distinct}

    def find(p: int) -> int:
        while root[p] != p:
            p = root[p]
        return p

    for i, a in enumerate(distinct):
        for b in distinct[i + 1:]:
            if (a ^ b).bit_count() <= most:
                root[find(b)] = find(a)
    least: dict = {}
    for i, p in prints:
        if i is not None:
            least[find(p)] = min(i, least.get(find(p), i))
    return [(i, p, least.get(find(p)), find(p)) for i, p in prints]


def payload_digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()
