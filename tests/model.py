"""A plain-Python statement of the rules, used as a brute-force check.

It reads the tables with DuckDB into Python rows and applies each rule
line by line: Python's strict JSON parser, the ``regex`` module's Unicode
classes, plain loops for batches and windows.  Slow, but obviously right
on the few thousand rows of the small table sets.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter, defaultdict
from functools import cached_property

import duckdb
import regex

EPOCH = dt.datetime(1970, 1, 1)
BATCH_US = 20_000_000
WORD = regex.compile(r"[\p{L}\p{Nd}_]+")
CREATED = regex.compile(r"(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) (?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
                        r"[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \+0000 [0-9]{4}")
INT_TEXT = regex.compile(r"[+-]?[0-9]+")


def naive(ts):
    if ts is not None and ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return ts


def micros(ts) -> int:
    return (ts - EPOCH) // dt.timedelta(microseconds=1)


def batch(ts) -> int:
    return micros(ts) // BATCH_US


def _reject(c):
    raise ValueError(c)


def strict(value):
    """(kind, obj): kind is 'ok', 'not_json', 'not_object' or 'missing_keys'."""
    if value is None:
        return "not_json", None
    try:
        obj = json.loads(value, parse_constant=_reject)
    except (ValueError, RecursionError):
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_object", None
    if "text" not in obj or "created_at" not in obj:
        return "missing_keys", None
    return "ok", obj


def as_str(v):
    return v if isinstance(v, str) else None


def as_long(v):
    if isinstance(v, int) and not isinstance(v, bool) and -(2 ** 63) <= v < 2 ** 63:
        return v
    return None


def parse_created(s):
    if not isinstance(s, str) or not CREATED.fullmatch(s):
        return None
    try:
        return dt.datetime.strptime(s[4:], "%b %d %H:%M:%S +0000 %Y")
    except ValueError:
        return None


def payload(value):
    """(delta, reason) for a count record payload."""
    if value is None:
        return None, "null_value"
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return None, "not_utf8"
    text = text.strip(" \t\r\n")
    if not INT_TEXT.fullmatch(text):
        return None, "not_integer"
    n = int(text)
    if not -(2 ** 63) <= n < 2 ** 63:
        return None, "out_of_range"
    return n, None


class Model:
    def __init__(self, tables_dir: str):
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")

        def t(name):
            return f"'{tables_dir}/{name}.parquet'"
        raw = con.execute(f"SELECT line_id, arrival_ts, user_id, value FROM {t('feed_lines')}").fetchall()
        self.feed = {}
        for line_id, ts, user_id, value in raw:
            self.feed.setdefault(line_id, (line_id, naive(ts), user_id, value))
        self.tracks = sorted({r[0] for r in con.execute(f"SELECT track FROM {t('tracks')}").fetchall()
                              if r[0] is not None})
        msgs = con.execute(f'SELECT topic, "partition", "offset", published_ts, key, value '
                           f"FROM {t('count_messages')}").fetchall()
        self.records = {}
        for topic, part, off, ts, key, value in msgs:
            self.records.setdefault((topic, part, off), (topic, part, off, naive(ts),
                                                         None if key is None else bytes(key),
                                                         None if value is None else bytes(value)))
        self.topics = [(r[0], r[1], naive(r[2])) for r in
                       con.execute(f"SELECT topic, partitions, created_ts FROM {t('broker_topics')}").fetchall()]
        self.counters = {r[0]: r[1] for r in con.execute(f"SELECT tags, count FROM {t('counters')}").fetchall()}

    @cached_property
    def tags(self) -> set[str]:
        return {"#" + t for t in self.tracks}

    @cached_property
    def checked(self) -> dict:
        return {lid: strict(row[3]) for lid, row in self.feed.items()}

    @cached_property
    def posts(self) -> dict:
        """line_id -> decoded fields of every valid line."""
        out = {}
        for lid, (kind, obj) in self.checked.items():
            if kind != "ok":
                continue
            _, ts, relay_user, value = self.feed[lid]
            user = obj.get("user")
            quoted = obj.get("quoted")
            out[lid] = dict(line_id=lid, arrival_ts=ts, value=value, obj=obj,
                            post_id=as_long(obj.get("id")), created_at=as_str(obj.get("created_at")),
                            text=as_str(obj.get("text")), lang=as_str(obj.get("lang")),
                            source=as_str(obj.get("source")),
                            user_id=as_long(user.get("id")) if isinstance(user, dict) else None,
                            handle=as_str(user.get("handle")) if isinstance(user, dict) else None,
                            quoted_text=as_str(quoted.get("text")) if isinstance(quoted, dict) else None)
        return out

    def matched(self, text) -> list[str]:
        if text is None:
            return []
        words = {w.lower() for w in WORD.findall(text)}
        return sorted(t for t in self.tracks if t.lower() in words)

    @cached_property
    def forwarded(self) -> dict:
        return {lid: p for lid, p in self.posts.items()
                if p["lang"] == "en" and self.matched(p["text"])}

    @cached_property
    def occurrences(self) -> list[tuple]:
        """(line_id, pos, batch_id, hashtag) in forwarded raw lines."""
        out = []
        for lid, p in self.forwarded.items():
            for pos, tok in enumerate(p["value"].split(" ")):
                if tok in self.tags:
                    out.append((lid, pos, batch(p["arrival_ts"]), tok))
        return out

    @cached_property
    def arrival_batches(self) -> set[int]:
        return {batch(r[1]) for r in self.feed.values()}

    @cached_property
    def span(self):
        return min(self.arrival_batches), max(self.arrival_batches)

    @cached_property
    def sparse(self) -> Counter:
        return Counter((b, tag) for _, _, b, tag in self.occurrences)

    def with_zeros(self, batches) -> dict:
        first = {}
        for (b, tag) in self.sparse:
            first[tag] = min(first.get(tag, b), b)
        return {(b, tag): self.sparse.get((b, tag), 0)
                for tag, f in first.items() for b in batches if b >= f}

    @cached_property
    def zeros(self) -> dict:
        lo, hi = self.span
        return self.with_zeros(range(lo, hi + 1))

    @cached_property
    def totals(self) -> Counter:
        return Counter(tag for *_, tag in self.occurrences)

    def text_totals(self) -> Counter:
        c = Counter()
        for p in self.forwarded.values():
            if p["text"] is not None:
                c.update(t for t in p["text"].split(" ") if t in self.tags)
        return c

    @cached_property
    def accepted(self) -> dict:
        out = {}
        for k, (topic, part, off, ts, key, value) in self.records.items():
            d, _ = payload(value)
            if d is not None:
                out[k] = d
        return out

    def consumer_start(self):
        return min(r[3] for r in self.records.values())

    def kept_deliveries(self) -> set[int]:
        """Line ids kept by the one-hour redelivery rule."""
        by_post = defaultdict(list)
        kept = set()
        for lid, p in self.posts.items():
            if p["post_id"] is None:
                kept.add(lid)
            else:
                by_post[p["post_id"]].append((micros(p["arrival_ts"]), lid))
        for items in by_post.values():
            last = None
            for us, lid in sorted(items):
                if last is None or us - last > 3600 * 1_000_000:
                    kept.add(lid)
                    last = us
        return kept


def rank_ok(values: list[int], got: int, q: float) -> bool:
    """got is a value whose 1-based rank lies within 0.01 n + 1 of q n."""
    s = sorted(values)
    n = len(s)
    tol = 0.01 * n + 1
    return any(v == got and abs((i + 1) - q * n) <= tol for i, v in enumerate(s))


def isclose(a, b) -> bool:
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)


def event_time_counts(m: Model, lateness_s: int = 600) -> Counter:
    """Per-minute counts by creation time behind a per-arrival-batch watermark."""
    by_batch = defaultdict(list)
    for lid, p in m.forwarded.items():
        ev = parse_created(p["created_at"])
        if ev is not None:
            by_batch[batch(p["arrival_ts"])].append((lid, ev))
    occ = defaultdict(list)
    for lid, _, _, tag in m.occurrences:
        occ[lid].append(tag)
    out = Counter()
    top = None
    for b in sorted(by_batch):
        wm = None if top is None else top - dt.timedelta(seconds=lateness_s)
        for lid, ev in by_batch[b]:
            if wm is None or ev >= wm:
                for tag in occ[lid]:
                    out[(ev.replace(second=0, microsecond=0), tag)] += 1
        bmax = max(ev for _, ev in by_batch[b])
        top = bmax if top is None else max(top, bmax)
    return out


def merge_counters(stored: dict, deltas: Counter) -> dict:
    out = dict(stored)
    for k, d in deltas.items():
        if k in out:
            out[k] = None if out[k] is None else out[k] + d
        else:
            out[k] = d
    return out
