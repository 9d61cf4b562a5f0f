"""Message codec: decode, quarantine, encode round trip, lot types, history layout."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from parkflow.operators import messages as M
from parkflow.schemas import READING_FIELDS

MSG_DDL = "partition int, offset long, value binary"


def log(spark, *values):
    return spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], MSG_DDL)


def test_decode_nulls_empty_objects_and_numbers(spark):
    got = M.decode_messages(log(spark, None, b"{}", b'{"dt":"x","availableLots":130,"extra":1,"lotType":"C"}',
                                b'{"id":"a\\u0026b"}')).orderBy("offset").collect()
    assert [tuple(r)[2:] for r in got] == [
        (None,) * 6, (None,) * 6, ("x", None, None, None, "130", "C"), (None, "a&b", None, None, None, None)]


# Deliberately corrupted payloads, made up for the test.
@pytest.mark.parametrize("bad", [b"{bad", b'{"dt":"cut', b"\xff\xfe\x00junk", b"[1,2]", b"", b'"text"'])
def test_bad_message_fails_by_default_and_is_quarantined_on_request(spark, bad):
    messages = log(spark, b'{"dt":"x"}', bad, None)
    with pytest.raises(PySparkException):
        M.decode_messages(messages).collect()
    good, quarantined = M.split_messages(messages)
    assert sorted(r["offset"] for r in good.collect()) == [0, 2]
    assert [(r["offset"], bytes(r["value"])) for r in quarantined.collect()] == [(1, bad)]


def test_decode_inverts_encode(spark):
    # Made-up readings with quotes, commas, non-Latin text, padding and missing fields.
    readings = [("2024-01-01T16:00:00Z", "7", 'x "y", z', "1.3 103.8", "130", "C"),
                ("2024-01-01T16:00:00Z", " 8 ", "宏茂 Hub <&>='", "", "n/a", None),
                (None, None, None, None, None, None),
                ("t", "i", "d" * 500, "1 2 3", "", "y")]
    df = spark.createDataFrame(readings, ", ".join(f"{f} string" for f in READING_FIELDS))
    encoded = M.encode_messages(df).withColumn("partition", F.lit(0)).withColumn("offset", F.monotonically_increasing_id())
    assert encoded.where(F.col("key").isNotNull()).count() == 0
    back = M.decode_messages(encoded).select(*READING_FIELDS).collect()
    assert sorted(map(tuple, back), key=str) == sorted(readings, key=str)


def test_lot_type_exclusion_is_case_sensitive_and_drops_null(spark):
    df = spark.createDataFrame([(t,) for t in ["C", "H", "y", "", "Y", None, "Y "]], "lotType string")
    assert sorted(r[0] for r in M.exclude_lot_types(df).collect()) == ["", "C", "H", "Y ", "y"]


def test_to_history_layout_and_key(spark):
    df = spark.createDataFrame([("2024-01-01T16:00:00Z", "7", "Site 7", "1.25 103.65", "130", "C"),
                                ("bad time", "8", "Site 8", "", "9", "H"),
                                ("2024-01-01T16:00:00Z", "9", "Site 9", None, "9", "Y")],
                               ", ".join(f"{f} string" for f in READING_FIELDS))
    out = M.to_history(df)
    assert out.columns == ["dt", "id", "development", "availableLots", "lat", "lon", "_dt"]
    got = sorted(tuple(r) for r in out.collect())
    assert got == [("2024-01-01T16:00:00Z", "7", "Site 7", "130", "1.25", "103.65", "20240102_0000"),
                   ("bad time", "8", "Site 8", "9", "", None, None)]
