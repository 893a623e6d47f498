"""Listening sessions: runs of listens without a long pause.

Time is cut into slots as long as the longest pause within a session.  Two listens
in one slot always share a session, so sessions follow from the first and last
listen of each slot alone.  A listener has no more slots than the log's period has,
however many listens there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.positions import running_positions
from encore.sources.listens import KEY, TS, USER

MAX_PAUSE_SECONDS = 1800


def listening_sessions(events: DataFrame, max_pause_seconds: int = MAX_PAUSE_SECONDS) -> DataFrame:
    """``(user_id, recording_msid, timestamp, session, position)`` of every distinct
    complete listen.

    A user's sessions are numbered from 1 in time order, and so are the listens of a
    session, those at the same time by key.  A session ends where the next listen
    comes more than ``max_pause_seconds`` later.
    """
    pause = F.lit(max_pause_seconds * 1_000_000)
    micros = F.unix_micros(TS)
    listens = (events.select(USER, KEY, TS).dropna().distinct()
               .withColumn("slot", (micros - F.pmod(micros, pause)) / pause))
    slots = listens.groupBy(USER, "slot").agg(F.min(micros).alias("first"), F.max(micros).alias("last"))
    in_time = Window.partitionBy(USER).orderBy("slot")
    continues = F.col("first") - F.lag("last").over(in_time) <= pause
    sessions = (slots.withColumn("begins", F.when(continues, 0).otherwise(1))
                .select(USER, "slot", F.sum("begins").over(in_time).alias("session")))
    placed = running_positions(listens.join(sessions, [USER, "slot"]), [USER, "session"], [TS, KEY])
    return placed.select(USER, KEY, TS, "session", (F.col("n_before") + 1).alias("position"))
