"""Plain Python versions of the operators, one text or pair at a time."""

from __future__ import annotations

import math
import re
from itertools import combinations

SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def ascii_lower(text: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def private_spans(text: str | None) -> list[tuple[int, int, int]]:
    """(start, kind, end) of valid matches."""
    kinds = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    out = []
    for kind, pattern in enumerate(kinds):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == 2 and 14 <= len(digits) <= 19 and luhn(digits) or kind == 3 and 10 <= len(digits) <= 15):
                out.append((m.start(), kind, m.end()))
    return sorted(out)


def drop_lines(texts: list[str | None], at_least: int) -> list[tuple[int, int, str]]:
    split = [(t or "").split("\n") for t in texts]
    keys = [[ascii_lower(x.strip(SPACE)) for x in lines] for lines in split]
    counts: dict[str, int] = {}
    for own in keys:
        for key in set(own):
            counts[key] = counts.get(key, 0) + 1
    out = []
    for lines, own in zip(split, keys):
        kept = [x for x, key in zip(lines, own) if not key or counts[key] < at_least]
        out.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def quality(text: str | None) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    text, own = text or "", words(text)
    lines = [x for x in text.split("\n") if words(x)]
    windows = [tuple(own[i:i + 3]) for i in range(len(own) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def shingles(text: str | None) -> set[tuple[str, ...]]:
    own = words(ascii_lower(text or ""))
    return {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


def near_groups(texts: dict[int, str | None]) -> dict[int, int]:
    sets = {d: shingles(t) for d, t in texts.items()}
    group = {d: d for d in texts}
    for a, b in combinations(sorted(texts), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {d: low if g == high else g for d, g in group.items()}
    return group


def benchmark_hits(text: str | None, items: dict[int, str | None]) -> tuple[int, int, list[str]]:
    def split(x):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(x or ""))

    own, hit, found = split(text), set(), set()
    for item, benchmark in items.items():
        theirs = split(benchmark)
        n = min(10, len(theirs))
        windows = {tuple(theirs[i:i + n]) for i in range(len(theirs) - n + 1)} if n else set()
        for i in range(len(own) - n + 1):
            if n and tuple(own[i:i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add(str(item))
    return len(own), len(hit), sorted(found)


def collocations(rows: list[tuple[str | None, str | None]], limit: int, at_least: int) -> list[tuple]:
    """``rows`` are (text, lang); returns lang, rank, phrase, a, l, r, n, score."""
    counts: dict[str, dict[tuple[str, ...], int]] = {}
    for text, lang in rows:
        own = counts.setdefault(lang or "und", {})
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text or "")):
            found = re.findall(r"[^\x20\x09]+", piece)
            for n in range(1, 5):
                for i in range(len(found) - n + 1):
                    own[tuple(found[i:i + n])] = own.get(tuple(found[i:i + n]), 0) + 1
    out = []
    for lang, own in counts.items():
        phrases, kept = {p: a for p, a in own.items() if len(p) > 1 and a >= at_least}, []
        covered = {q for p, a in phrases.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
                   if 100 * a >= 80 * own[q := p[i:i + n]]}
        for p, a in phrases.items():
            if p not in covered:
                score, _, left, right = min((2_000_000 * a // (own[p[:k]] + own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), left, right))
        total = sum(a for p, a in own.items() if len(p) == 1)
        out += [(lang, k + 1, p.decode(), -a, left, right, total, -score) for k, (score, a, p, left, right) in enumerate(sorted(kept)[:limit])]
    return sorted(out)


def search(texts: dict[int, str | None], items: dict[int, str | None], k: int) -> list[tuple[int, int, int, int]]:
    """item_id, rank, doc_id, score."""
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text or ""))

    held = {d: terms(t) for d, t in texts.items()}
    documents, total = sum(bool(t) for t in held.values()), sum(map(len, held.values()))
    out = []
    for item, text in items.items():
        scores = []
        for d, own in held.items():
            score = 0
            for term in terms(text):
                if tf := own.count(term):
                    weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * sum(term in o for o in held.values()) + 1)))
                    score += weight * (10 ** 9 * tf // (1000 * tf + 12 * (75 + 25 * len(own) * documents // total)))
            if score:
                scores.append((-score, d))
        out += [(item, rank + 1, d, -score) for rank, (score, d) in enumerate(sorted(scores)[:k])]
    return sorted(out)
