"""A small sequential model of the trending job, written straight from its rules.

It walks each cell's searches one at a time, the way a single-machine
implementation would, and serves as an independent check of the Spark plan
on small inputs. It is deliberately naive: no Spark, no vectorization.
"""

from __future__ import annotations

import calendar
import math
import re
from collections import defaultdict

ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
TIME_RE = re.compile(r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$")


def parse_time(text):
    """Epoch seconds of strict zoneless text read as UTC, or None."""
    if text is None:
        return None
    m = TIME_RE.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(g) for g in m.groups())
    if not (1 <= mo <= 12 and h <= 23 and mi <= 59 and s <= 59):
        return None
    if not 1 <= d <= calendar.monthrange(y, mo)[1]:
        return None
    return calendar.timegm((y, mo, d, h, mi, s, 0, 0, 0))


def geohash(lat, lng, precision=5):
    if lat is None or lng is None or math.isnan(lat) or math.isnan(lng) or math.isinf(lng):
        return None
    if not -90.0 <= lat < 90.0:
        return None
    lng = lng - 360.0 * math.floor((lng + 180.0) / 360.0)
    n = 5 * precision
    lng_bits, lat_bits = (n + 1) // 2, n // 2
    x = min(max(math.floor((lng + 180.0) / 360.0 * 2**lng_bits), 0), 2**lng_bits - 1)
    y = min(max(math.floor((lat + 90.0) / 180.0 * 2**lat_bits), 0), 2**lat_bits - 1)
    bits = []
    for k in range(n):
        if k % 2 == 0:
            bits.append((x >> (lng_bits - 1 - k // 2)) & 1)
        else:
            bits.append((y >> (lat_bits - 1 - k // 2)) & 1)
    out = ""
    for c in range(precision):
        v = 0
        for b in bits[5 * c : 5 * c + 5]:
            v = v * 2 + b
        out += ALPHABET[v]
    return out


def reason(row):
    ts = parse_time(row["timestamp"])
    if ts is None:
        return "bad_timestamp"
    if row["search_keyword"] is None:
        return "null_keyword"
    if row["hash"] is None:
        return "null_user"
    lat, lng = row["lat"], row["lng"]
    if lat is None or math.isnan(lat) or not -90.0 <= lat < 90.0:
        return "bad_lat"
    if lng is None or math.isnan(lng) or math.isinf(lng):
        return "bad_lng"
    return None


def normalize(rows, precision=5):
    out = []
    for r in rows:
        if reason(r) is None:
            out.append((parse_time(r["timestamp"]), geohash(r["lat"], r["lng"], precision), r["search_keyword"], r["hash"]))
    return out


def dedup(searches, ttl=5):
    """Kept (geo, epoch_start, keyword, user, ts) in event-time order per cell."""
    by_cell = defaultdict(list)
    for ts, geo, kw, user in searches:
        by_cell[geo].append((ts, kw, user))
    kept = []
    for geo, items in by_cell.items():
        items.sort()
        deadline = None
        start = None
        seen = set()
        for ts, kw, user in items:
            if deadline is None or ts > deadline:
                start, deadline, seen = ts, ts + ttl, set()
            if (kw, user) not in seen:
                seen.add((kw, user))
                kept.append((geo, start, kw, user, ts))
    return kept



def bloom_dedup(searches, hashes, k, bits, ttl=5):
    """``dedup`` with each epoch's seen-set replaced by a Bloom filter, one row at a time.

    ``hashes`` maps (keyword, user) to its two 64-bit hashes and ``bits(n)`` sizes
    the filter of an epoch with n distinct (ts, keyword, user) rows.
    """
    mask = (1 << 64) - 1
    by_cell = defaultdict(set)
    for ts, geo, kw, user in searches:
        by_cell[geo].add((ts, kw, user))
    kept = []
    for geo, items in by_cell.items():
        epochs, deadline = [], None
        for ts, kw, user in sorted(items):
            if deadline is None or ts > deadline:
                epochs.append((ts, []))
                deadline = ts + ttl
            epochs[-1][1].append((ts, kw, user))
        for start, rows in epochs:
            m = bits(len(rows))
            filt = set()
            for ts, kw, user in rows:
                h1, h2 = hashes[(kw, user)]
                a, b = h1 & mask, (h2 & mask) | 1
                pos = {((a + i * b) & mask) % m for i in range(k)}
                if not pos <= filt:
                    filt |= pos
                    kept.append((geo, start, kw, user, ts))
    return kept

def window_counts(kept, size, slide):
    counts = defaultdict(int)
    for geo, _, kw, _, ts in kept:
        k = ts // slide
        while k * slide > ts - size:
            counts[(geo, k * slide + size, kw)] += 1
            k -= 1
    return counts


def ema_steps(long_counts, alpha=0.1):
    """{geo: [(window_end, {keyword: ema})]} stepping once per non-empty long window."""
    by_cell = defaultdict(lambda: defaultdict(dict))
    for (geo, end, kw), c in long_counts.items():
        by_cell[geo][end][kw] = c
    out = {}
    for geo, windows in by_cell.items():
        state = {}
        steps = []
        for end in sorted(windows):
            given = windows[end]
            state = {k: alpha * float(given.get(k, 0)) + (1.0 - alpha) * state.get(k, 0.0) for k in set(state) | set(given)}
            steps.append((end, dict(state)))
        out[geo] = steps
    return out


def trending(rows, short=(3600, 300), long=(7200, 3600), alpha=0.1, ttl=5, n=20, precision=5, by_score=False):
    """[(geo, window_end, ranking, keyword, score, change_symbol)] for every list."""
    kept = dedup(normalize(rows, precision), ttl)
    short_counts = window_counts(kept, *short)
    steps = ema_steps(window_counts(kept, *long), alpha)
    lists = defaultdict(dict)
    for (geo, end, kw), c in short_counts.items():
        lists[(geo, end)][kw] = c
    out = []
    prev_of_cell = {}
    for geo, end in sorted(lists):
        latest = {}
        for step_end, state in steps.get(geo, []):
            if step_end <= end:
                latest = state
        scored = [(kw, c - latest.get(kw, 0.0)) for kw, c in lists[(geo, end)].items()]
        if by_score:
            scored.sort(key=lambda x: (-round(x[1], 9), x[0]))
        else:
            scored.sort(key=lambda x: x[0])
        scored = scored[:n]
        prev = prev_of_cell.get(geo, {})
        current = {}
        for rank, (kw, score) in enumerate(scored):
            p = prev.get(kw)
            sym = "new" if p is None else "up" if rank < p else "down" if rank > p else "-"
            out.append((geo, end, rank, kw, score, sym))
            current[kw] = rank
        prev_of_cell[geo] = current
    return out
