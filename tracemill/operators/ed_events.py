"""Emergency-department events: six activities built from the six source tables.

Each constructor is a plain DataFrame transformation. Stays are joined on
``stay_id`` only through the few columns an event needs, so the join reads a
narrow projection of ``edstays``; Spark's adaptive execution picks broadcast or
sort-merge at run time from the measured size and splits skewed stays.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracemill.functions.text import integer_text
from tracemill.functions.time import parse_time_text, shift_seconds

# Activity labels in tie-break order: an earlier label sorts first among events at the same time.
ENTER = "Enter the ED"
TRIAGE = "Triage in the ED"
VITAL = "Vital sign check"
MEDRECON = "Medicine reconciliation"
PYXIS = "Medicine dispensations"
DISCHARGE = "Discharge from the ED"
ACTIVITY_ORDER = (ENTER, TRIAGE, VITAL, MEDRECON, PYXIS, DISCHARGE)

_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()

# The 31 columns of the event log, in order.
LOG_SCHEMA = T.StructType(
    [
        T.StructField(n, t, True)
        for n, t in [
            ("stay_id", _L), ("subject_id", _L), ("hadm_id", _L),
            ("timestamps", T.TimestampNTZType()), ("activity", _S),
            ("gender", _S), ("race", _S), ("arrival_transport", _S), ("disposition", _S),
            ("seq_num", _I), ("icd_code", _S), ("icd_version", _I), ("icd_title", _S),
            ("temperature", _D), ("heartrate", _D), ("resprate", _D), ("o2sat", _D),
            ("sbp", _D), ("dbp", _D), ("pain", _S), ("acuity", _D), ("chiefcomplaint", _S),
            ("rhythm", _S), ("name", _S), ("gsn", _S), ("ndc", _S), ("etc_rn", _I),
            ("etccode", _S), ("etcdescription", _S), ("med_rn", _I), ("gsn_rn", _I),
        ]
    ]
)
LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]
VITALS = ("temperature", "heartrate", "resprate", "o2sat", "sbp", "dbp")
STAY_VALID = "_stay_valid"
ARRIVAL = "_arrival"
# Hidden stay columns carried by every event until the log is stored.
HIDDEN = (STAY_VALID, ARRIVAL)


def _hidden_cols() -> tuple:
    return (STAY_VALID, F.col("in_ts").alias(ARRIVAL))


def activity_rank(activity: str | Column = "activity") -> Column:
    """Tie-break rank of an activity label; unknown labels sort after the six."""
    c = F.col(activity) if isinstance(activity, str) else activity
    expr = F.when(c == ACTIVITY_ORDER[0], F.lit(0))
    for i, label in enumerate(ACTIVITY_ORDER[1:], start=1):
        expr = expr.when(c == label, F.lit(i))
    return expr.otherwise(F.lit(len(ACTIVITY_ORDER)))


def prepared_stays(edstays: DataFrame) -> DataFrame:
    """``edstays`` with parsed ``in_ts``/``out_ts`` and the validity flag cleaning uses.

    A stay is valid when both times parse (a bare date is midnight) and arrival
    precedes departure.
    """
    in_ts, out_ts = parse_time_text("intime"), parse_time_text("outtime")
    return edstays.withColumns({"in_ts": in_ts, "out_ts": out_ts}).withColumn(
        STAY_VALID,
        F.coalesce(F.col("in_ts") < F.col("out_ts"), F.lit(False)),
    )


def _stay_keys(stays: DataFrame) -> DataFrame:
    return stays.select("stay_id", "subject_id", "hadm_id", "in_ts", "out_ts", STAY_VALID)


def enter_events(stays: DataFrame) -> DataFrame:
    """One arrival event per stay row at its arrival time."""
    return stays.select(
        "stay_id", "subject_id", "hadm_id",
        F.col("in_ts").alias("timestamps"),
        F.lit(ENTER).alias("activity"),
        "gender", "race", "arrival_transport", *_hidden_cols(),
    )


def discharge_events(stays: DataFrame, diagnosis: DataFrame, keep_unmatched: bool = False) -> DataFrame:
    """Departure events paired with the primary diagnosis.

    Every stay is matched to all its diagnosis rows and then only pairs whose
    ``seq_num`` is 1 or null are kept, so a stay whose diagnoses all rank above 1
    loses its event and two primary rows give two events. With
    ``keep_unmatched`` the filter runs before the match instead, which keeps one
    event for such stays.
    """
    dx = diagnosis.select("stay_id", "seq_num", "icd_code", "icd_version", "icd_title")
    primary = (F.col("seq_num") == 1) | F.col("seq_num").isNull()
    if keep_unmatched:
        dx = dx.where(primary)
    joined = stays.select(
        "stay_id", "subject_id", "hadm_id", "in_ts", "out_ts", "disposition", STAY_VALID
    ).join(dx, "stay_id", "left")
    if not keep_unmatched:
        joined = joined.where(primary)
    return joined.select(
        "stay_id", "subject_id", "hadm_id",
        F.col("out_ts").alias("timestamps"),
        F.lit(DISCHARGE).alias("activity"),
        "disposition", "seq_num", "icd_code", "icd_version", "icd_title", *_hidden_cols(),
    )


def triage_events(triage: DataFrame, stays: DataFrame, offset_seconds: int = 1) -> DataFrame:
    """One triage event per triage row whose stay exists, ``offset_seconds`` after arrival.

    Triage is never trimmed at departure.
    """
    t = triage.select("stay_id", *VITALS, "pain", "acuity", "chiefcomplaint")
    return t.join(_stay_keys(stays), "stay_id", "inner").select(
        "stay_id", "subject_id", "hadm_id",
        shift_seconds("in_ts", offset_seconds).alias("timestamps"),
        F.lit(TRIAGE).alias("activity"),
        *VITALS, "pain", "acuity", "chiefcomplaint", *_hidden_cols(),
    )


def _timed_detail(detail: DataFrame, stays: DataFrame, label: str, payload: dict[str, Column]) -> DataFrame:
    """Join timed detail rows to their stay and drop those at or after departure.

    A null time on either side keeps the event; events before arrival are kept.
    """
    events = detail.select(
        "stay_id",
        parse_time_text("charttime").alias("timestamps"),
        *[c.alias(n) for n, c in payload.items()],
    ).join(_stay_keys(stays), "stay_id", "inner")
    at_or_after_exit = F.col("timestamps").isNotNull() & F.col("out_ts").isNotNull() & (
        F.col("timestamps") >= F.col("out_ts")
    )
    return events.where(~at_or_after_exit).select(
        "stay_id", "subject_id", "hadm_id", "timestamps",
        F.lit(label).alias("activity"), *payload, *_hidden_cols(),
    )


def vitalsign_events(vitalsign: DataFrame, stays: DataFrame) -> DataFrame:
    payload = {c: F.col(c) for c in (*VITALS, "pain", "rhythm")}
    return _timed_detail(vitalsign, stays, VITAL, payload)


def medrecon_events(medrecon: DataFrame, stays: DataFrame) -> DataFrame:
    payload = {
        "name": F.col("name"), "gsn": F.col("gsn"), "ndc": F.col("ndc"), "etc_rn": F.col("etc_rn"),
        "etccode": integer_text("etccode"), "etcdescription": F.col("etcdescription"),
    }
    return _timed_detail(medrecon, stays, MEDRECON, payload)


def pyxis_events(pyxis: DataFrame, stays: DataFrame) -> DataFrame:
    payload = {
        "name": F.col("name"), "gsn": integer_text("gsn"),
        "med_rn": F.col("med_rn"), "gsn_rn": F.col("gsn_rn"),
    }
    return _timed_detail(pyxis, stays, PYXIS, payload)


def conform_events(events: DataFrame, keep: tuple[str, ...] = HIDDEN) -> DataFrame:
    """Cast an activity's events to the 31 log columns, null-padding the others."""
    present = set(events.columns)
    cols = [
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in LOG_SCHEMA.fields
    ]
    return events.select(*cols, *[c for c in keep if c in present])


def detail_events_one_join(
    triage: DataFrame, vitalsign: DataFrame, medrecon: DataFrame, pyxis: DataFrame, stays: DataFrame,
    offset_seconds: int = 1, n_parts: int | None = None,
) -> DataFrame:
    """Triage, vital-sign, reconciliation and dispensation events with a single join to the stays.

    The four detail tables are widened to the log columns and unioned first, so
    the stay table is shuffled once for all of them rather than once per table.
    The result equals the union of the four per-table constructors. With ``n_parts`` it is in that many
    partitions by stay.
    """
    def widen(df: DataFrame, label: str, ts, payload: dict[str, Column]) -> DataFrame:
        return conform_events(
            df.select(
                "stay_id",
                ts.alias("_chart_ts"),
                F.lit(label).alias("activity"),
                *[c.alias(n) for n, c in payload.items()],
            ),
            keep=("_chart_ts",),
        ).drop("subject_id", "hadm_id", "timestamps")

    null_ts = F.lit(None).cast("timestamp_ntz")
    parts = [
        widen(triage, TRIAGE, null_ts, {c: F.col(c) for c in (*VITALS, "pain", "acuity", "chiefcomplaint")}),
        widen(vitalsign, VITAL, parse_time_text("charttime"), {c: F.col(c) for c in (*VITALS, "pain", "rhythm")}),
        widen(medrecon, MEDRECON, parse_time_text("charttime"), {
            "name": F.col("name"), "gsn": F.col("gsn"), "ndc": F.col("ndc"), "etc_rn": F.col("etc_rn"),
            "etccode": integer_text("etccode"), "etcdescription": F.col("etcdescription"),
        }),
        widen(pyxis, PYXIS, parse_time_text("charttime"), {
            "name": F.col("name"), "gsn": integer_text("gsn"), "med_rn": F.col("med_rn"), "gsn_rn": F.col("gsn_rn"),
        }),
    ]
    details = reduce(lambda a, b: a.unionByName(b), parts)
    if n_parts:
        details = details.repartition(n_parts, "stay_id")
    joined = details.join(_stay_keys(stays), "stay_id", "inner")
    is_triage = F.col("activity") == TRIAGE
    ts = F.when(is_triage, shift_seconds("in_ts", offset_seconds)).otherwise(F.col("_chart_ts"))
    joined = joined.withColumn("timestamps", ts)
    at_or_after_exit = F.col("timestamps").isNotNull() & F.col("out_ts").isNotNull() & (
        F.col("timestamps") >= F.col("out_ts")
    )
    kept = joined.where(is_triage | ~at_or_after_exit)
    return kept.select(*LOG_COLUMNS, *_hidden_cols())


def build_event_log(parts: list[DataFrame]) -> DataFrame:
    """Bag union of the activities' events in the 31 log columns; repeats are kept."""
    return reduce(lambda a, b: a.unionByName(b), [conform_events(p) for p in parts])



def boundary_events(stays: DataFrame, diagnosis: DataFrame) -> DataFrame:
    """Bag union of arrivals (no diagnosis) and departures paired with the primary diagnosis."""
    return conform_events(enter_events(stays)).unionByName(conform_events(discharge_events(stays, diagnosis)))


def trim_after_end(events: DataFrame, ends: DataFrame) -> DataFrame:
    """Drop events at or after their case's end time; a null on either side keeps the event.

    ``ends`` has (stay_id, end_ts), one row per stay.
    """
    late = F.col("timestamps").isNotNull() & F.col("end_ts").isNotNull() & (F.col("timestamps") >= F.col("end_ts"))
    return events.join(ends.select("stay_id", "end_ts"), "stay_id", "left").where(~late).drop("end_ts")



def keep_valid_cases(log: DataFrame, stays: DataFrame) -> DataFrame:
    """Keep events of stays whose arrival and departure parse with arrival before departure."""
    valid = stays.where(F.col(STAY_VALID)).select("stay_id")
    return log.join(valid, "stay_id", "left_semi")
