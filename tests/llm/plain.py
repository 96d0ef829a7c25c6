"""Plain Python statements of what the training-data queries return, for comparison on small tables."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations
from math import log10

import numpy as np
import xxhash

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sha(text):
    return sha256(text.encode()).hexdigest()


def simhash(docs):
    prints = {}
    for i, text in docs:
        words = SPACED.findall(lower(text))
        shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    ids, root = sorted(prints), {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    values = np.array([prints[i] for i in ids], np.uint64)
    for k, i in enumerate(ids):
        for j in np.flatnonzero(np.bitwise_count(values[k + 1:] ^ values[k]) <= 2):
            a, b = sorted((find(i), find(ids[k + 1 + j])))
            root[b] = a
    return {i: (f"{prints[i]:016x}", find(i)) for i in ids}


def contamination(docs, items, window=10):
    windows = defaultdict(set)
    for item, text in items:
        words = ALNUM.findall(lower(text))
        for k in range(max(1, len(words) - window + 1)) if words else []:
            windows[tuple(words[k:k + window])].add(str(item))
    sizes, out = {len(w) for w in windows}, {}
    for i, text in docs:
        words, hit, found = ALNUM.findall(lower(text)), set(), set()
        for n in sizes:
            for k in range(len(words) - n + 1):
                if (w := tuple(words[k:k + n])) in windows:
                    hit.update(range(k, k + n))
                    found |= windows[w]
        out[i] = (len(words), len(hit), len(found), sha(",".join(sorted(found))), bool(hit))
    return out


def licenses(docs):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    out = {}
    for i, text in docs:
        words = ALNUM.findall(lower(text))
        found = [(k, label) for p, label in phrases.items() for k in range(len(words)) if words[k:k + len(p.split())] == p.split()]
        places = [k for k, _ in found]
        out[i] = (len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in found})))
    return out


def quality_counts(docs):
    out = {}
    for i, text in docs:
        text = text or ""
        words, lines = SPACED.findall(text), [x for x in text.split("\n") if SPACED.search(x)]
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        times, hit = Counter(windows), set()
        for k, w in enumerate(windows):
            if times[w] > 1:
                hit.update(range(k, k + 5))
        out[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit),
                  len(words) < 10 or 100 * len(hit) > 20 * len(words))
    return out


def targets(docs):
    """Words per source and what to take from it: share by weight, and again what is over, until none is above."""
    sizes = Counter()
    for _, source, text in docs:
        sizes[source] += len(SPACED.findall(text or ""))
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    left, free, out = 1.5 * sum(sizes.values()), set(order), {}
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * level >= 2 * sizes[s]}
        for s in full or free:
            out[s] = 2.0 * sizes[s] if full else weight[s] * level
        left -= sum(out[s] for s in full)
        free -= full or free
    return {s: (sizes[s], out[s]) for s in order}


def unigram_scores(docs):
    texts = {i: [*lower_words(t), "\n"] for i, t in docs}
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in texts}
    counts = Counter(w for i, t in texts.items() if not held[i] for w in t)
    total, base = sum(counts.values()), 0.1 * (len(counts) + 1)
    return {i: (held[i], len(t), sum(counts[w] > 0 for w in t), total,
                sum(log10((counts[w] + 0.1) / (total + base)) for w in t)) for i, t in texts.items()}


def lower_words(text):
    return SPACED.findall(lower(text))


def repeated_bytes(docs, size=200):
    texts, starts = {i: (t or "").encode() for i, t in docs}, defaultdict(list)
    for i, t in texts.items():
        for k in range(len(t) - size + 1):
            starts[t[k:k + size]].append((i, k))
    gone = defaultdict(set)
    for places in starts.values():
        if len(places) > 1:
            for i, k in places:
                gone[i].update(range(k, k + size))
    return {i: (len(t), len(gone[i]), sum(k - 1 not in gone[i] for k in gone[i]),
                sha256(bytes(b for k, b in enumerate(t) if k not in gone[i])).hexdigest()) for i, t in texts.items()}


def digests(turns):
    """``turns``: conversation, turn, role, text."""
    rows = defaultdict(list)
    for conv, turn, role, text in turns:
        rows[conv].append((turn is not None, turn or 0, role or "", text or ""))
    out = {}
    for conv, found in rows.items():
        found.sort()
        learned = "".join(t for *_, role, t in found if role == "assistant")
        out[conv] = (len(found), sha("".join(f"{r}\n{t}\n" for *_, r, t in found)), len(learned), sha(learned))
    return out


def katz(texts, order):
    """Probability of a word after a context by the recursive definition, the known words, and all contexts seen."""
    counts = [Counter() for _ in range(order + 1)]
    for text in texts:
        tokens = ["<s>"] * (order - 1) + text.split() + ["</s>"]
        for i in range(order - 1, len(tokens)):
            for n in range(1, order + 1):
                counts[n][tuple(tokens[i - n + 1:i + 1])] += 1

    def share(n, gram):
        c, times = counts[n][gram], Counter(counts[n].values())
        total = sum(k for g, k in counts[n].items() if g[:-1] == gram[:-1])
        if c > 5:
            return (c - 0.05) / total
        rest = 6 * times[6] / times[1] if times[1] else 1
        factor = ((c + 1) * times[c + 1] / (c * times[c]) - rest) / (1 - rest) if rest < 1 else 0
        return c * (factor if 0 < factor < 1 else 1 - 0.5 / c) / total

    def chance(context, word):
        n = len(context) + 1
        if counts[n][(*context, word)]:
            return share(n, (*context, word))
        if n == 1:
            return 1 - sum(share(1, g) for g in counts[1])
        after = [g for g in counts[n] if g[:-1] == context]
        if not after:
            return chance(context[1:], word)
        left = 1 - sum(share(n, g) for g in after)
        return left / (1 - sum(chance(context[1:], g[-1]) for g in after)) * chance(context[1:], word)

    return chance, [g[0] for g in counts[1]], {g[:-1] for g in counts[order]}
