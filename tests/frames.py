"""Order-free comparison of a Spark result with a DuckDB result."""

import datetime
import math

import pandas as pd


def _canon(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return "None"
    if isinstance(v, float):
        if math.isnan(v):
            return "None"
        if v.is_integer() and abs(v) < 2 ** 63:
            return str(int(v))
        return repr(round(v, 9))
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        if v.hour == v.minute == v.second == v.microsecond == 0:
            return v.date().isoformat()
        return v.isoformat()
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return _canon(pd.Timestamp(v))
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    return str(v)


def canonical(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame({c: [_canon(x) for x in df[c].astype(object).tolist()] for c in df.columns})
    return out.sort_values(list(out.columns)).reset_index(drop=True)


def assert_same_rows(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame) -> None:
    assert list(spark_pdf.columns) == list(duck_pdf.columns)
    a, b = canonical(spark_pdf), canonical(duck_pdf)
    if not a.equals(b):
        diff = a.merge(b, how="outer", indicator=True).query("_merge != 'both'")
        raise AssertionError(f"{len(a)} vs {len(b)} rows; differences:\n{diff.head(12).to_string()}")
