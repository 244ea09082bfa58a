"""Periodic runs: stretches of a text that say the same words over and over.

A run is a stretch of at least ``SHORTEST`` words that repeats one sequence of
words ``REPEATS`` times or more and can't be made longer on either side.

The words are read into a suffix automaton, whose suffix links form a tree: the
path from a prefix to the root holds all strings that end there.  Appending a
word *accesses* that path, as in a link-cut tree: every string on it gets the
new end as its last occurrence.  The path falls into segments by their previous
ends.  Where the longest string of a segment is at least as long as the way
back to its previous end, the two occurrences touch: a square, which is already
extended to the left as far as it goes.  It is a whole run once the next word
breaks the period.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Times that a run repeats its period, at least.
REPEATS = 4
#: Words of a run, at least.
SHORTEST = 6

RUNS_TYPE = "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def suffix_automaton(words: list) -> tuple[list[int], list[int], list[int]]:
    """Suffix link and longest string of each state, and the state of each prefix."""
    link, longest, follow, prefixes = [-1], [0], [{}], []
    last = 0
    for word in words:
        state = len(link)
        prefixes.append(state)
        link.append(0)
        longest.append(longest[last] + 1)
        follow.append({})
        at, last = last, state
        while at >= 0 and word not in follow[at]:
            follow[at][word] = state
            at = link[at]
        if at < 0:
            continue
        known = follow[at][word]
        if longest[known] > longest[at] + 1:  # split off the strings that now end in two places
            clone = len(link)
            link.append(link[known])
            longest.append(longest[at] + 1)
            follow.append(follow[known].copy())
            link[known] = clone
            while at >= 0 and follow[at].get(word) == known:
                follow[at][word] = clone
                at = link[at]
            known = clone
        link[state] = known
    return link, longest, prefixes


def heavy_paths(link: list[int], longest: list[int]) -> list[int]:
    """The top state of the heavy path that each state of the link tree lies on."""
    order = np.argsort(longest, kind="stable").tolist()
    size = [1] * len(link)
    for state in reversed(order[1:]):
        size[link[state]] += size[state]
    heavy, top = [-1] * len(link), list(range(len(link)))
    for state in order[1:]:
        if heavy[link[state]] < 0 or size[state] > size[heavy[link[state]]]:
            heavy[link[state]] = state
    for state in order[1:]:
        if heavy[link[state]] == state:
            top[state] = top[link[state]]
    return top


def find_runs(words: list) -> list[tuple[int, int, int]]:
    """All runs of a sequence as (start, length, period), in order."""
    link, longest, prefixes = suffix_automaton(words)
    top = heavy_paths(link, longest)
    # Per heavy path, from the bottom up: the longest string of each segment and its last end.
    segments: list[list[tuple[int, int]]] = [[] for _ in link]
    runs = {}
    for end, state in enumerate(prefixes):
        while state > 0:
            length, path = longest[state], segments[top[state]]
            met = []
            while path and path[-1][0] <= length:
                met.append(path.pop())
            if path and not (met and met[-1][0] == length):  # this segment goes on below the state
                met.append((length, path[-1][1]))
            path.append((length, end))
            for size, previous in met:
                period = end - previous
                if (size >= (REPEATS - 1) * period and size + period >= SHORTEST
                        and (end + 1 == len(words) or words[end + 1] != words[end + 1 - period])):
                    runs[end, period] = max(size, runs.get((end, period), 0))
            state = link[top[state]]
    return sorted((end - size - period + 1, size + period, period) for (end, period), size in runs.items())


def repetitive_stretches(words: list[bytes]) -> list[tuple[int, int]]:
    """Disjoint stretches (start, end) of the words outside which no run can lie.

    In a run of period q, each three words from the second round on were seen q
    words before.  That gives 3q - 2 neighbouring places or more, so a place
    whose last occurrence is too far back for its stretch can't be part of a run.
    """
    if len(words) < SHORTEST:
        return []
    code = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    triple = (code[:-2] * np.uint64(0x9E3779B97F4A7C15) + code[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) + code[2:]
    order = np.argsort(triple, kind="stable")
    again = np.flatnonzero(triple[order[1:]] == triple[order[:-1]])
    place, back = order[again + 1], order[again + 1] - order[again]
    by_place = np.argsort(place)
    place, back = place[by_place], back[by_place]
    while len(place):
        first = np.flatnonzero(np.diff(place, prepend=-2) != 1)
        count = np.diff(np.append(first, len(place)))
        kept = back * (REPEATS - 1) <= np.repeat(count, count) + 2
        if kept.all():
            break
        place, back = place[kept], back[kept]
    if not len(place):
        return []
    starts = np.maximum(place[first] - (count + 2) // (REPEATS - 1), 0).tolist()
    ends = (place[first + count - 1] + 3).tolist()
    found = []
    for start, end in zip(starts, ends):
        while found and start <= found[-1][1]:
            start = min(start, found.pop()[0])
        found.append((start, end))
    return found


def runs_of_text(text: bytes | None) -> tuple[int, list[tuple[int, int, int]], bytes]:
    """Number of words of UTF-8 text, its runs, and its words with each run cut to one period."""
    words = text.split() if text else []
    runs, dropped = [], []
    for start, end in repetitive_stretches(words):
        runs += [(start + first, length, period) for first, length, period in find_runs(words[start:end])]
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period: start + length] = False
    kept = words if keep.all() else [words[i] for i in np.flatnonzero(keep)]
    return len(words), sorted((s, n, p) for s, n, p in runs), b" ".join(kept)


def periodic_runs(text: Column) -> Column:
    """Struct of ``n_words``, ``runs`` and ``collapsed`` for each text.

    Words are parted by ASCII white space and numbered from 0.  ``runs`` lists
    start, length and period in words, by start, then period.  ``collapsed``
    is the text's words joined by single spaces, without those that a run
    repeats after its first period.  Null and blank texts have no words, no
    runs and an empty ``collapsed``.  Memory follows the repetitive stretches
    of one text, about a kilobyte a word.
    """
    @F.pandas_udf(RUNS_TYPE)
    def found(texts: pd.Series) -> pd.DataFrame:
        rows = [runs_of_text(t) for t in texts]
        return pd.DataFrame({"n_words": [n for n, _, _ in rows],
                             "runs": [[{"start": s, "length": n, "period": p} for s, n, p in runs] for _, runs, _ in rows],
                             "collapsed": [kept.decode("utf-8", "replace") for _, _, kept in rows]})
    # Spark then keeps the result in a column instead of searching anew for each field that is read.
    return found.asNondeterministic()(text.cast("binary"))
