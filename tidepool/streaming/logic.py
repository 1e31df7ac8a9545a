"""Timed logic that is ready to use: clicks gathered per timer, sessions, and windows that report while they are open."""

from __future__ import annotations

from typing import Any

from tidepool.streaming.timed import KeyContext, TimedLogic


def clicks_until_timer(delay_ms: int = 10_000) -> TimedLogic:
    """Counts a key's rows from the one that sets a timer until the timer fires; later rows start anew."""
    def on_row(state: list | None, row: dict[str, Any], context: KeyContext) -> list:
        if not context.timers:
            context.set_timer(row["ts_ms"] + delay_ms)
            return [1, row["seq"]]
        return [state[0] + 1, state[1]]

    def on_timer(state: list, at_ms: int, context: KeyContext) -> None:
        context.emit(state[1], at_ms, state[0])

    return TimedLogic("set_at_seq long, timer_ms long, clicks long", on_row, on_timer)


def sessions(gap_ms: int = 60_000) -> TimedLogic:
    """Sessions of a key: rows at most a gap apart, as far as they arrive before the watermark closes the session.

    A row can join several open sessions and make them one. A row that no open session takes opens its own, unless the
    watermark has already passed that session's end. The state lists each open session's start, end and row count.
    """
    def on_row(state: list | None, row: dict[str, Any], context: KeyContext) -> list | None:
        at = row["ts_ms"]
        state = state or []
        near = [x for x in state if x[0] - gap_ms <= at <= x[1]]
        if not near and context.watermark is not None and context.watermark >= at + gap_ms - 1:
            return state or None
        for x in near:
            context.delete_timer(x[1] - 1)
        rest = [x for x in state if x not in near]
        merged = [min([at, *[x[0] for x in near]]), max([at + gap_ms, *[x[1] for x in near]]), 1 + sum(x[2] for x in near)]
        context.set_timer(merged[1] - 1)
        return [*rest, merged]

    def on_timer(state: list, at_ms: int, context: KeyContext) -> list | None:
        for x in state:
            if x[1] - 1 == at_ms:
                context.emit(*x)
        return [x for x in state if x[1] - 1 != at_ms] or None

    return TimedLogic("session_start long, session_end long, clicks long", on_row, on_timer)


def live_extremes(value: str, size_ms: int = 5000, every_ms: int = 1000) -> TimedLogic:
    """A key's largest and smallest value in each window: again whenever the watermark passes a multiple of every_ms, then final.

    Rows come in time order. The state lists each open window's start, largest and smallest value.
    """
    def on_row(state: list | None, row: dict[str, Any], context: KeyContext) -> list:
        state = state or []
        start = row["ts_ms"] // size_ms * size_ms
        window = next((x for x in state if x[0] == start), None)
        if window is None:
            window = [start, row[value], row[value]]
            state.append(window)
            before = context.watermark if context.watermark is not None else row["ts_ms"] - 1
            context.set_timer(min((before // every_ms + 1) * every_ms, start + size_ms - 1))
        window[1:] = max(window[1], row[value]), min(window[2], row[value])
        if context.watermark is None:  # the first row of all passes every earlier multiple
            context.emit(start, False, *window[1:])
        return state

    def on_timer(state: list | None, at_ms: int, context: KeyContext) -> list | None:
        left = []
        for window in state or []:
            end = window[0] + size_ms
            final = context.ended or end - 1 <= at_ms
            if final or at_ms % every_ms == 0:
                context.emit(window[0], final, *window[1:])
            if not final:
                left.append(window)
                context.set_timer(min((at_ms // every_ms + 1) * every_ms, end - 1))
        return left or None

    return TimedLogic("window_start long, final boolean, max_temp int, min_temp int", on_row, on_timer, once=True)
