"""Consuming a stored topic from saved positions, and the most active user after every message.

A topic table has one row per message with partition, offset and timestamp, which never falls within a partition. Each batch takes
the next messages in time order and commits one position per partition as the last thing it writes. A batch that was cut short is
taken again and overwrites what it had written, so a stop at any point neither loses nor repeats a message.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.parse import parse_clicks
from tidepool.operators.scan import Running, ordered_scan
from tidepool.streaming.counted import NEW, after_state
from tidepool.streaming.runner import Step, apply_step, committed_versions, load_state, read_output

MESSAGE_ORDER = ["timestamp", "partition", "offset"]
POSITIONS = "positions"


def consume(topic: DataFrame, root: str, step: Step, state_names: tuple[str, ...], batch_size: int = 1_000_000,
            most_batches: int | None = None) -> int:
    """Apply a step to all messages after the saved positions, about ``batch_size`` at a time; return the number of batches.

    Messages of one timestamp stay together. Progress, state and output live under ``root``; there are no positions at first.
    """
    spark, written, done = topic.sparkSession, [], 0
    while most_batches is None or done < most_batches:
        positions = load_state(spark, root, POSITIONS)
        waiting = topic
        if positions is not None:
            # One row for each partition of the topic.
            waiting = topic.join(F.broadcast(positions), "partition", "left").where("next is null or offset >= next").drop("next")
        count = waiting.count()
        if not count:
            break
        if count > batch_size:
            time = F.unix_micros("timestamp")
            until = waiting.select(F.percentile_approx(time, batch_size / count)).first()[0]
            waiting = waiting.where(time <= until)
        versions = committed_versions(spark, f"{root}/state/{POSITIONS}")
        apply_step(waiting, versions[-1] + 1 if versions else 0, root, _with_positions(step), (*state_names, POSITIONS), written)
        done += 1
    return done


def _with_positions(step: Step) -> Step:
    def run(batch: DataFrame, batch_id: int, prev: Mapping[str, DataFrame | None]):
        outputs, state, *used = step(batch, batch_id, prev)
        reached = batch.groupBy("partition").agg((F.max("offset") + 1).alias("next"))
        if prev[POSITIONS] is not None:
            reached = reached.unionByName(prev[POSITIONS]).groupBy("partition").agg(F.max("next").alias("next"))
        return outputs, {**state, POSITIONS: reached}, *used  # the positions are written last

    return run


def leader_step(batch: DataFrame, batch_id: int, prev: Mapping[str, DataFrame | None]):
    """After each valid click message, the user with the most messages so far; the latest message wins a tie.

    Output ``leaders`` has partition, offset, leader and leader_visits; ``dead_letters`` the invalid messages, unchanged.
    """
    text = F.col("value").cast("string")
    parsed = parse_clicks(batch.withColumn("line", text), "line", keep=tuple(batch.columns))
    valid = F.is_valid_utf8(text) & F.col("valid")
    one = parsed.where(valid).select(*MESSAGE_ORDER, "user_name", F.lit(1).cast("long").alias("visits"))
    order = [NEW, *MESSAGE_ORDER]
    numbered = ordered_scan(after_state(one, prev["visits"]), order, [Running("__n", "sum", F.col("visits"))], ["user_name"]).persist()
    top = F.struct(F.col("__n").alias("visits"), *MESSAGE_ORDER, "user_name").alias("top")
    led = ordered_scan(after_state(numbered.where(F.col(NEW) == 1).select(*MESSAGE_ORDER, top), prev["leader"]), order,
                       [Running("best", "max", F.col("top"))]).persist()
    leaders = led.where(F.col(NEW) == 1).select("partition", "offset", F.col("best.user_name").alias("leader"),
                                                F.col("best.visits").alias("leader_visits"))
    state = {"visits": numbered.groupBy("user_name").agg(F.max("__n").alias("visits")), "leader": led.agg(F.max("top").alias("top"))}
    return {"leaders": leaders, "dead_letters": parsed.where(~valid).select(*batch.columns)}, state, [numbered, led]


def follow_leader(topic: DataFrame, root: str, batch_size: int = 1_000_000, most_batches: int | None = None) -> int:
    """Consume click messages from the saved positions on, and write the leader after each."""
    return consume(topic, root, leader_step, ("visits", "leader"), batch_size, most_batches)


def leaders(spark: SparkSession, root: str) -> DataFrame:
    return read_output(spark, root, "leaders").drop("batch_id")
