"""The live board against picking the best reading from all messages at the end."""

import json
import random

import pytest

from parkflow.schemas import MESSAGE_SCHEMA
from parkflow.sources.messages import read_messages
from parkflow.streaming.board import read_board, start_board, update_board

# Made-up payloads that don't count as readings.
ODD = [None, b"", b"{bad", b"[]", b"\xff", b'{"id":"A"}', json.dumps(dict(id="S1", lotType="Y", dt="2030-01-01T00:00:00Z", availableLots="1")).encode(),
       json.dumps(dict(id="S1", lotType="C", dt="2030-01-01T00:00:00+08:00", availableLots="1")).encode(),
       json.dumps(dict(id="S1", lotType="C", dt="2030-01-01T00:00:00Z\n", availableLots="1")).encode(),
       json.dumps(dict(id="S1", lotType="C", dt="2030-01-01T00:00:00Z", availableLots="full")).encode()]


def made_up_messages(rng, n=400):
    readings = []
    for _ in range(n):
        dt = f"2024-03-10T0{rng.randint(0, 3)}:{rng.choice(['00', '05'])}:00{rng.choice(['', '.000'])}Z"
        readings.append(dict(dt=dt, id=f"S{rng.randint(1, 9)}", lotType=rng.choice(["C", "H", "y", ""]), availableLots=rng.choice(["-3", " 7", "12.9", "12"]),
                             development=rng.choice([None, "", "B", "é", "z"]), location=rng.choice([None, "1 2", "1 3"])))
    payloads = [json.dumps({k: v for k, v in r.items() if v is not None}).encode() for r in readings]
    return readings, payloads + rng.sample(payloads, 50) + ODD


def expected(readings):
    def rank(r):
        text = [(r[k] is not None, (r[k] or "").encode()) for k in ("development", "location")]
        return [-int(r["dt"][11:13]), -int(r["dt"][14:16]), -int(r["availableLots"].partition(".")[0]), *text]

    best = {}
    for r in sorted(readings, key=rank):
        best.setdefault((r["id"], r["lotType"]), (r["dt"][:16], int(r["availableLots"].partition(".")[0]), r["development"], r["location"]))
    return best


def rows(board):
    found = board.selectExpr("*", "unix_seconds(slot) as s").collect()
    from datetime import datetime, timezone
    return {(r.id, r.lotType): (datetime.fromtimestamp(r.s, timezone.utc).strftime("%Y-%m-%dT%H:%M"), r.available, r.development, r.location) for r in found}


@pytest.mark.parametrize("seed", [1, 2])
def test_board_is_right_after_stops_and_repeats(spark, scratch, seed):
    rng = random.Random(seed)
    readings, payloads = made_up_messages(rng)
    rng.shuffle(payloads)
    versions, cut = [], len(payloads) // 2
    assert read_board(spark, f"{scratch}/board").count() == 0
    for start, part in ((0, payloads[:cut]), (cut, payloads[cut:])):
        log = [("t", 0, start + i, None, None, value) for i, value in enumerate(part)]
        spark.createDataFrame(log, MESSAGE_SCHEMA).repartition(4).write.mode("append").parquet(f"{scratch}/log")
        stream = read_messages(spark, f"{scratch}/log", max_files_per_trigger=1)
        start_board(stream, f"{scratch}/board", f"{scratch}/checkpoint", {"availableNow": True}, on_update=versions.append).awaitTermination()
    assert len(versions) == 8
    assert rows(read_board(spark, f"{scratch}/board")) == expected(readings)
    # A batch that runs again changes nothing, and a version that was not finished is passed over.
    update_board(spark.createDataFrame(log, MESSAGE_SCHEMA), f"{scratch}/board")
    spark.createDataFrame([("x",)], "id string").write.parquet(f"{scratch}/board/999999999999-unfinished")
    assert rows(read_board(spark, f"{scratch}/board")) == expected(readings)
