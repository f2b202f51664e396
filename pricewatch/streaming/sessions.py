"""Guided-search dialogs tracked as chat events stream in.

One dialog state per user lives in the state store (``applyInPandasWithState``):
the step reached, the ``/find`` that opened it, the budget and the brand.
Each micro-batch's events of a user are applied in ``seq`` order; a completed
request is emitted once and the user's state is cleared. Events that no
dialog step can use are left out first; of the others, those delivered twice
are dropped by ``seq`` before they reach the dialog.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..functions.text import is_ascii_digits
from ..plans.sessions import is_find
from ..session import store_folder, ship_package
from .common import run_available, table_stream

COMPLETED = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("completed_seq", T.LongType()),
    T.StructField("completed_at", T.TimestampType()),
    T.StructField("max_price", T.LongType()),
    T.StructField("brand", T.StringType()),
    T.StructField("vram", T.StringType()),
])

DIALOG_STATE = T.StructType([
    T.StructField("step", T.StringType()),
    T.StructField("find_seq", T.LongType()),
    T.StructField("max_price", T.LongType()),
    T.StructField("brand", T.StringType()),
])

_DIGITS = re.compile(r"[0-9]+")
_MAX_LONG = 2 ** 63 - 1


def _budget(payload: str) -> int | None:
    """The digits of a budget as a number; None if it doesn't fit 64 bits, however long."""
    digits = payload.lstrip("0") or "0"
    if not _DIGITS.fullmatch(payload) or len(digits) > 19 or int(digits) > _MAX_LONG:
        return None
    return int(digits)


def _button(payload: str) -> str:
    parts = payload.split("_")
    return parts[1] if len(parts) > 1 else ""


def may_advance(kind: Column, payload: Column) -> Column:
    """Whether some dialog step could use the event: ``/find``, a number, a brand or memory button."""
    return (is_find(kind, payload) | ((kind == "message") & is_ascii_digits(payload))
            | ((kind == "callback") & (payload.startswith("brand_") | payload.startswith("vram_"))))


def advance(state: tuple | None, kind: str, payload: str | None, seq: int, ts) -> tuple:
    """Apply one event to a dialog state; returns (new_state, completed_row_or_None)."""
    step, find_seq, max_price, brand = state if state else ("none", None, None, None)
    if payload is None or kind not in ("message", "callback"):
        return (step, find_seq, max_price, brand), None
    if kind == "message" and (payload == "/find" or payload.startswith("/find ")):
        return ("budget", seq, None, None), None
    if step == "budget" and kind == "message" and (budget := _budget(payload)) is not None:
        return ("brand", find_seq, budget, None), None
    if step == "brand" and kind == "callback" and payload.startswith("brand_"):
        value = _button(payload)
        return ("vram", find_seq, max_price, "" if value == "any" else value), None
    if step == "vram" and kind == "callback" and payload.startswith("vram_"):
        value = _button(payload)
        vram = "" if value == "any" else f"{value} ГБ"
        return ("none", None, None, None), (seq, ts, max_price, brand, vram)
    return (step, find_seq, max_price, brand), None


def _fold(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    user_id = key[0]
    current = tuple(state.get) if state.exists else None
    events = pd.concat(list(batches), ignore_index=True).sort_values("seq", kind="stable")
    done = []
    for kind, payload, seq, ts in zip(events["kind"], events["payload"], events["seq"],
                                      events["ts"]):
        payload = None if payload is None or (isinstance(payload, float) and pd.isna(payload)) \
            else payload
        current, completed = advance(current, kind, payload, int(seq), ts)
        if completed is not None:
            done.append((user_id, *completed))
    if current is None or current[0] == "none":
        if state.exists:
            state.remove()
    else:
        state.update(current)
    if done:
        yield pd.DataFrame(done, columns=COMPLETED.fieldNames())


def start_sessions(events: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Emit each completed guided search once into the Parquet ``sink``."""
    ship_package(events.sparkSession)
    unique = (events.where(may_advance(F.col("kind"), F.col("payload"))).dropDuplicates(["seq"])
              .select("user_id", "kind", "payload", "seq", "ts"))
    completed = unique.groupBy("user_id").applyInPandasWithState(
        _fold, COMPLETED, DIALOG_STATE, "append", GroupStateTimeout.NoTimeout)
    writer = (completed.writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_stream_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = store_folder(spark, "stream_sessions", tables_dir)
    run_available(start_sessions(table_stream(spark, tables_dir, "dialog_events"),
                                 f"{root}/requests", f"{root}/checkpoint"))
    return spark.read.schema(COMPLETED).parquet(f"{root}/requests")

