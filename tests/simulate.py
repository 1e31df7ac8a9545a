"""Row-by-row simulations of the watermark rules, for small test inputs.

They follow the rules literally, one arrival at a time, with no shortcuts, so
they check the distributed plans independently.  Inputs are lists of dicts with
seq, user_name, ts_ms and arrival_ms; rows with a null ts_ms are skipped.
"""

from __future__ import annotations


def _ordered(rows):
    return sorted((r for r in rows if r["ts_ms"] is not None), key=lambda r: (r["arrival_ms"], r["seq"]))


def _window(ts, size):
    start = ts - ts % size  # Python's % floors for negative numbers too
    return start, start + size


def allowed_lateness(rows, size=5000, lateness=3000):
    out, kept, emitted, closed, opened = [], {}, set(), set(), set()
    wm = None
    for r in _ordered(rows):
        start, end = _window(r["ts_ms"], size)
        key = (r["user_name"], start)
        before = wm
        wm = r["ts_ms"] - 1 if wm is None else max(wm, r["ts_ms"] - 1)
        if before is not None and before >= end - 1 + lateness:
            pass  # dropped
        else:
            kept[key] = kept.get(key, 0) + 1
            if before is not None and before >= end - 1:
                out.append((r["user_name"], start, r["seq"], "late", kept[key]))
                emitted.add(key)
        if key in kept and key not in closed and not (before is not None and before >= end - 1):
                opened.add(key)
        for k in [k for k in opened if wm >= k[1] + size - 1]:
            opened.discard(k)
            closed.add(k)
            out.append((k[0], k[1], r["seq"], "on_time", kept[k]))
            emitted.add(k)
    for k, n in kept.items():
        if k not in emitted:
            out.append((k[0], k[1], None, "flush", n))
    return out


def early_firing(rows, size=5000, interval=1000):
    out, kept, closed, finished = [], {}, set(), {}
    wm = None
    for r in _ordered(rows):
        start, end = _window(r["ts_ms"], size)
        key = (r["user_name"], start)
        before = wm
        wm = r["ts_ms"] - 1 if wm is None else max(wm, r["ts_ms"] - 1)
        if not (before is not None and before >= end - 1):
            kept[key] = kept.get(key, 0) + 1
        b = None if before is None else before - before % interval + interval
        if b is None or b <= wm:
            for k in kept:
                if k not in closed and (b is None or b < k[1] + size):
                    out.append((k[0], k[1], r["seq"], kept[k], False))
        for k in [k for k in kept if k not in closed and wm >= k[1] + size - 1]:
            closed.add(k)
            out.append((k[0], k[1], r["seq"], kept[k], True))
        for k in [k for k in kept if k in closed]:
            del kept[k]
            finished[k] = True
    for k, n in kept.items():
        out.append((k[0], k[1], None, n, True))
    return out


def event_time_followups(rows, delay=10000):
    pending = {}  # (user, timer) -> registered seq
    out = []
    wm = None
    for r in _ordered(rows):
        key = (r["user_name"], r["ts_ms"] + delay)
        if key not in pending:
            pending[key] = r["seq"]
        before = wm
        wm = r["ts_ms"] - 1 if wm is None else max(wm, r["ts_ms"] - 1)
        if before is None or wm > before:
            for k in [k for k in pending if k[1] <= wm]:
                out.append((k[0], k[1], pending.pop(k), r["seq"]))
    for k, reg in pending.items():
        out.append((k[0], k[1], reg, None))
    return out
