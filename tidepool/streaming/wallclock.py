"""Follow-ups by the wall clock: each row is followed up a fixed time after the job received it.

Rows are dealt out to groups of about equal size, whatever a user's share of them. Spark calls a group again when its timeout has
passed, with or without new rows, and keeps pending follow-ups in its state store.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

FOLLOWUPS = "seq long, user_name string, received_ms long, due_ms long, fired_ms long"
#: Groups that share out the rows. A stream's checkpoint depends on it.
GROUPS = 2048


def wall_clock_followups(stream: DataFrame, delay_ms: int = 10_000) -> DataFrame:
    """One row for each row of the stream (seq, user_name), emitted once its timer has fired.

    ``received_ms`` and ``fired_ms`` are the times of the micro-batches that took the row and fired its timer, so rows of a user
    that one micro-batch takes share a timer. The query must keep running, with a processing-time trigger, for timers to fire.
    """
    def run(group: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        now = state.getCurrentProcessingTimeMs()
        pending = pickle.loads(state.get[0]) if state.exists else []  # (received_ms, seq, user_name) of each micro-batch, in order
        if not state.hasTimedOut:
            rows = pd.concat(list(batches), ignore_index=True)
            pending.append((now, rows["seq"].to_numpy(), rows["user_name"].tolist()))
        # A timeout fires after its time, not at it; so do timers that new rows find due.
        due = sum(received + delay_ms < now for received, *_ in pending)
        if due < len(pending):
            state.update((pickle.dumps(pending[due:]),))
            state.setTimeoutDuration(max(1, pending[due][0] + delay_ms - now))
        elif state.exists:
            state.remove()
        for received, seq, user_name in pending[:due]:
            yield pd.DataFrame({"seq": seq, "user_name": user_name, "received_ms": received, "due_ms": received + delay_ms, "fired_ms": now})

    rows = stream.select("seq", "user_name", F.pmod(F.xxhash64("seq"), F.lit(GROUPS)).alias("__group"))
    return rows.groupBy("__group").applyInPandasWithState(
        run, FOLLOWUPS, "pending binary", "append", GroupStateTimeout.ProcessingTimeTimeout)
