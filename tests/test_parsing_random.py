"""Random lines against a plain-Python statement of the format rules (a brute-force check of the parser)."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from reachkit.operators import ingest
from reachkit.sources.tables import VIEW_LINES

INT64_MIN, INT64_MAX = -(2 ** 63), 2 ** 63 - 1
INTEGER = re.compile(r"[+-]?[0-9]+")


def strict_int(token):
    if token is None or not INTEGER.fullmatch(token):
        return None
    value = int(token)
    return value if INT64_MIN <= value <= INT64_MAX else None


def expected(value: bytes | None, need: int):
    """(reason, asset_id, user_id, age_id, user_seg, event_time_raw) by the written rules."""
    if value is None or len(value) == 0:
        return ("empty",)
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return ("encoding",)
    fields = text.rstrip(";").split(";") if text.rstrip(";") else [""]
    if len(fields) < need:
        return ("too_few_fields",)
    uid = strict_int(fields[1])
    if uid is None:
        return ("bad_id",)
    if need == 2:
        return (None, strict_int(fields[0]), uid, None, None, None)
    return (None, strict_int(fields[0]), uid, fields[2], fields[3], fields[4] if len(fields) > 4 else None)


# Made-up line pieces: ids with signs, spaces and overflow, labels with case and stray characters.
TOKENS = st.sampled_from(["1", "007", "-4", "+9", " 7", "7 ", "", "abc", "9223372036854775807",
                          "9223372036854775808", "-9223372036854775808", "18-34", "M", "m", "F\r", "time",
                          "2026-03-01T00:00:00.000Z", "é", "x y"])
LINES = st.lists(TOKENS, min_size=0, max_size=7).map(lambda ts: ";".join(ts)) | st.sampled_from(["", ";", ";;;;"])
VALUES = st.one_of(st.none(), LINES.map(lambda s: s.encode("utf-8")),
                   st.binary(min_size=1, max_size=8).filter(lambda b: b"\n" not in b))


@settings(max_examples=3, deadline=None)
@given(st.lists(st.tuples(VALUES, st.booleans()), min_size=300, max_size=300))
def test_parser_matches_the_rules(spark, samples):
    rows = [("site_views", 0, i, None, None, v) for i, (v, _) in enumerate(samples)]
    df = spark.createDataFrame(rows, VIEW_LINES)
    for id_only in (False, True):
        need = 2 if id_only else 4
        got = {r.bus_offset: r for r in ingest.classify(df, id_only).collect()}
        for i, (v, _) in enumerate(samples):
            want = expected(v, need)
            r = got[i]
            assert r.reason == want[0], (v, r.reason, want)
            if want[0] is None:
                assert (r.asset_id, r.user_id, r.age_id, r.user_seg, r.event_time_raw) == want[1:], (v, want)
