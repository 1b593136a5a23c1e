"""Streaming alerts for bursts of cases from one requester and for overdue cases."""

from collections.abc import Iterator
from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from casetally.functions.dates import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    epoch_micros,
    parse_time,
    time_bucket,
)
from casetally.functions.text import clean_id, normalize_text, is_present
from casetally.functions.verdicts import is_invalid
from casetally.operators.columns import computed_once
from casetally.operators.joins import size_aware_lookup, stack
from casetally.sources.sinks import Tables
from casetally.streaming.live_table import BucketSpec, LiveTable
from casetally.workspace import checkpoint

# Session fields (timestamps in microseconds) and the aggregations used to merge sessions.
_BURST_AGGREGATIONS = {
    "burst_start": "min",
    "burst_end": "max",
    "case_count": "sum",
    "invalid_case_count": "sum",
}
_BURST_SCHEMA = ", ".join(f"{name} long" for name in _BURST_AGGREGATIONS)


class CaseBursts(LiveTable):
    """Sessionizes cases by requester to detect bursts, which suggest the requester is stuck.

    A burst is a session of at least ``min_cases`` cases, each within ``gap_minutes`` of the last.

    Batches must arrive in ``received_at`` order. The state for each requester is their latest
    session, exposed in the ``open`` table. A burst is appended to ``closed`` exactly once, when
    the requester's next session starts.
    """

    gap_minutes = 30
    min_cases = 3
    keyed = {"open": BucketSpec(["requester"], buckets=8)}

    def prepare(self, cases: DataFrame) -> Tables:
        gap_micros = self.gap_minutes * MICROS_PER_MINUTE
        events = cases.where(
            is_present("requester") & F.isnotnull("received_at")
        ).select(
            normalize_text("requester").alias("requester"),
            time_bucket("received_at", gap_micros).alias("slot"),
            *(
                epoch_micros("received_at").alias(name)
                for name in ("burst_start", "burst_end")
            ),
            F.lit(1).alias("case_count"),
            F.when(is_invalid(), 1).otherwise(0).alias("invalid_case_count"),
        )
        schema = f"requester string, {_BURST_SCHEMA}"
        sessions = (
            events.mapInArrow(_preaggregate_by_slot, schema)
            .groupBy("requester")
            .applyInPandasWithState(
                partial(_update_burst_state, gap_micros),
                outputStructType=f"{schema}, is_open boolean",
                stateStructType=_BURST_SCHEMA,
                outputMode="update",
                timeoutConf=GroupStateTimeout.NoTimeout,
            )
        )
        timestamp_sql = "TIMESTAMP_NTZ '1970-01-01' + {} * INTERVAL 1 MICROSECOND"
        timestamp_cols = {
            name: F.expr(timestamp_sql.format(name))
            for name in ("burst_start", "burst_end")
        }
        return {"runs": sessions.withColumns(timestamp_cols)}

    def apply(self, batch_id: int, runs: DataFrame) -> None:
        closed_bursts = runs.where(
            f"NOT is_open AND case_count >= {self.min_cases}"
        ).drop("is_open")
        self.at_once(
            partial(self.append, "closed", batch_id, closed_bursts),
            partial(self.tables["open"].upsert, runs.where("is_open").drop("is_open")),
        )

    def result(self) -> DataFrame:
        open_bursts = self.read("open").where(F.col("case_count") >= self.min_cases)
        return stack(self.read("closed"), open_bursts)


def _preaggregate_by_slot(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate by requester and time slot to reduce shuffle volume for hot keys.

    A slot is as long as the session gap, so a requester's rows in one slot share a session.
    """
    for batch in batches:
        grouped = pa.table(batch).group_by(["requester", "slot"], use_threads=False)
        partial_sessions = grouped.aggregate(
            list(_BURST_AGGREGATIONS.items())
        ).drop_columns("slot")
        yield from partial_sessions.rename_columns(
            ["requester", *_BURST_AGGREGATIONS]
        ).to_batches()


def _update_burst_state(
    gap: int, key: tuple, slots: Iterator[pd.DataFrame], latest: GroupState
) -> Iterator[pd.DataFrame]:
    partial_sessions = [
        tuple(row[1:]) for pdf in slots for row in pdf.to_numpy().tolist()
    ]
    sessions = []
    for start, end, num_cases, num_invalid in sorted(
        partial_sessions + ([latest.get] if latest.exists else [])
    ):
        if sessions and start <= sessions[-1][1] + gap:
            start, prev_end, prev_cases, prev_invalid = sessions.pop()
            end = max(end, prev_end)
            num_cases = num_cases + prev_cases
            num_invalid = num_invalid + prev_invalid
        sessions.append((start, end, num_cases, num_invalid))
    latest.update(sessions[-1])
    rows = [(*key, *session, session is sessions[-1]) for session in sessions]
    yield pd.DataFrame(rows, columns=["requester", *_BURST_AGGREGATIONS, "is_open"])


class OverdueCases(LiveTable):
    """Alerts on cases with no resolution activity within ``days`` days.

    The latest resolution timestamp serves as the current event time. A case without on-time
    activity stays in the ``waiting`` table until event time passes its deadline, then moves to
    ``alerts``. An on-time resolution removes it from either table, however late it arrives.

    The state holds two timestamps per case ID and time slot of ``days`` days: the last resolution
    in that slot and the first in the next slot, which contains the deadline. These are enough to
    evaluate every case in the slot, so a heavily repeated ID costs no more than any other.
    """

    days = 7
    keyed = {
        "waiting": BucketSpec(["row_no"], buckets=1),
        "alerts": BucketSpec(["row_no"], "slot"),
    }

    def prepare(self, cases: DataFrame, resolutions: DataFrame) -> Tables:
        slot = time_bucket("time", self.days * MICROS_PER_DAY)
        new_cases = cases.select("row_no", clean_id("case_id"), parse_time("case_date"))
        new_cases = computed_once(
            new_cases.toDF("row_no", "case_id", "time"), "case_id", "time"
        )
        new_cases = new_cases.dropna().withColumn("slot", slot)
        resolution_times = resolutions.select(clean_id("case_id"), "resolved_at").toDF(
            "case_id", "time"
        )
        slot_activity = (
            resolution_times.dropna()
            .withColumn("slot", slot)
            .selectExpr(
                "case_id",
                "stack(2, slot, time, NULL, slot - 1, NULL, time) AS (slot, latest, next)",
            )
        )
        slot_state = (
            stack(new_cases, slot_activity)
            .groupBy("case_id", "slot")
            .agg(
                F.max("latest").alias("latest"),
                F.min("next").alias("next"),
                F.count("row_no").alias("cases"),
            )
        )
        max_event_time = stack(resolutions, cases.select()).agg(
            F.max("resolved_at").alias("now")
        )
        return {
            "raised": new_cases,
            "work": slot_state.where("cases > 0").drop("cases"),
            "clock": max_event_time,
        }

    def apply(
        self, batch_id: int, raised: DataFrame, work: DataFrame, clock: DataFrame
    ) -> None:
        waiting = self.tables["waiting"]
        alerts = self.tables["alerts"]
        raised = raised.withColumn(
            "due_at", F.expr(f"time + INTERVAL {self.days} DAYS")
        )
        work = work.dropna(how="all", subset=["latest", "next"])
        work_count = work.count()

        def drop_resolved_on_time(cases: DataFrame) -> DataFrame:
            joined = size_aware_lookup(
                cases, work, work_count, ["case_id", "slot"], "row_no", "left"
            )
            on_time_sql = "latest >= time OR next <= due_at"
            return joined.where(f"({on_time_sql}) IS NOT TRUE").select(cases.columns)

        pending = drop_resolved_on_time(
            stack(waiting.read(like=raised), raised).distinct()
        )
        pending = checkpoint(
            pending.withColumn("is_due", F.col("due_at") < clock.scalar())
        )
        overdue = pending.where("is_due").drop("is_due")
        affected_buckets = alerts.buckets_of(stack(work, overdue))
        active_alerts = drop_resolved_on_time(
            alerts.read(affected_buckets, like=raised)
        )
        # Write ``alerts`` before removing cases from ``waiting`` so an interruption loses no cases.
        alerts.rewrite(
            affected_buckets,
            checkpoint(stack(active_alerts, overdue).distinct()),
            may_empty=True,
        )
        waiting.rewrite(
            [0], pending.where("is_due IS NOT TRUE").drop("is_due"), may_empty=True
        )

    def result(self) -> DataFrame:
        return self.read("alerts").selectExpr(
            "row_no", "case_id", "time AS case_time", "due_at"
        )
