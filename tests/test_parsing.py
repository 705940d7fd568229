"""Line format rules, on hand-made lines covering every accept and reject case."""

import pytest
from pyspark.sql import functions as F

from reachkit.operators import ingest
from reachkit.sources.messages import with_value_text
from reachkit.sources.tables import VIEW_LINES

# Made-up message values for the test, with the expected outcome in full mode and id-only mode.
CASES = [
    (b"1;6;18-34;M;time", ("ok", 1, 6, "18-34", "M", "time"), "ok"),
    (b"1;6;18-34;M", ("ok", 1, 6, "18-34", "M", None), "ok"),
    (b"x;6;18-34;M;time;extra", ("ok", None, 6, "18-34", "M", "time"), "ok"),
    (b"1;007;18-34;F;time", ("ok", 1, 7, "18-34", "F", "time"), "ok"),
    (b"1;-4;18-34;M;time", ("ok", 1, -4, "18-34", "M", "time"), "ok"),
    (b"1;+4;18-34;M;time", ("ok", 1, 4, "18-34", "M", "time"), "ok"),
    (b"1;6;18-34;m;time", ("ok", 1, 6, "18-34", "m", "time"), "ok"),
    (b"1;6;18-34;;time", ("ok", 1, 6, "18-34", "", "time"), "ok"),
    (b"1;6;18-34;M\r", ("ok", 1, 6, "18-34", "M\r", None), "ok"),
    (b"1;6;18-34;M;;;", ("ok", 1, 6, "18-34", "M", None), "ok"),
    (b"1;6;18-34;", ("too_few_fields",), "ok"),
    (b"1;6", ("too_few_fields",), "ok"),
    (b"1;6;;", ("too_few_fields",), "ok"),
    (b"1;abc;18-34;M;time", ("bad_id",), "bad_id"),
    (b"1; 7;18-34;M;time", ("bad_id",), "bad_id"),
    (b"1;7 ;18-34;M;time", ("bad_id",), "bad_id"),
    (b"1;7\n;18-34;M;time", ("bad_id",), "bad_id"),
    (b"1;;18-34;M;time", ("bad_id",), "bad_id"),
    (b"1;9223372036854775808;65+;M;time", ("bad_id",), "bad_id"),
    (b"1;9223372036854775807;65+;M;time", ("ok", 1, 9223372036854775807, "65+", "M", "time"), "ok"),
    (b"1;-9223372036854775808;65+;M;time", ("ok", 1, -9223372036854775808, "65+", "M", "time"), "ok"),
    (b"", ("empty",), "empty"),
    (None, ("empty",), "empty"),
    (b";;;;", ("too_few_fields",), "too_few_fields"),
    (b"\xff\xfe;6;18-34;M", ("encoding",), "encoding"),
    (b"6", ("too_few_fields",), "too_few_fields"),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [("site_views", 0, i, None, None, v) for i, (v, _, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, VIEW_LINES).withColumn("arrival_ts", F.current_timestamp())


def test_full_mode(lines):
    got = {r.bus_offset: r for r in ingest.classify(lines, id_only=False).collect()}
    for i, (_, want, _) in enumerate(CASES):
        r = got[i]
        if want[0] == "ok":
            assert r.reason is None, (CASES[i][0], r.reason)
            assert (r.asset_id, r.user_id, r.age_id, r.user_seg, r.event_time_raw) == want[1:], CASES[i][0]
        else:
            assert r.reason == want[0], (CASES[i][0], r.reason)


def test_id_only_mode(lines):
    got = {r.bus_offset: r for r in ingest.classify(lines, id_only=True).collect()}
    for i, (_, _, want) in enumerate(CASES):
        r = got[i]
        assert (r.reason or "ok") == want, (CASES[i][0], r.reason)
        if want == "ok":
            assert r.age_id is None and r.user_seg is None and r.event_time_raw is None


def test_accepted_plus_rejected_is_everything(lines):
    c = ingest.classify(lines)
    assert ingest.accepted(c).count() + ingest.rejected(c).count() == lines.count()
    assert set(r.reason for r in ingest.rejected(c).collect()) <= {"empty", "encoding", "too_few_fields", "bad_id"}


def test_strict_mode_fails_on_a_bad_line(lines):
    with pytest.raises(Exception):
        ingest.parse_views(lines, strict=True).collect()


def test_value_text_is_null_for_invalid_utf8(lines):
    texts = {r.bus_offset: r.value_text for r in with_value_text(lines).collect()}
    assert texts[0] == "1;6;18-34;M;time"
    assert texts[len(CASES) - 2] is None and texts[22] is None
