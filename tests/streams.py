"""Helpers that land small message files for stream tests, one file per micro-batch.

The users and their lines are made up for the tests.
"""

import datetime
import os

import pyarrow as pa
import pyarrow.parquet as pq

#: Gender and age label of a user by the last digit of the id; some have none or a misspelt one.
LABELS = {"0": ("M", "18-34"), "1": ("F", "50-64"), "2": ("M", "65+"), "3": ("", ""), "4": ("F", "18-34"),
          "5": ("M", "18-34"), "6": ("m", "35-49"), "7": ("F", "12-17"), "8": ("M", ""), "9": ("", "18-34")}
SCHEMA = pa.schema([
    ("topic", pa.string()), ("bus_partition", pa.int32()), ("bus_offset", pa.int64()),
    ("arrival_ts", pa.timestamp("us", tz="UTC")), ("msg_key", pa.binary()), ("value", pa.binary()),
])
_clock = [1_700_000_000]


def line_for(uid: int) -> bytes:
    gender, age = LABELS[str(uid)[-1]]
    return f"77;{uid};{age};{gender};2026-03-01T00:00:00Z".encode()


def audiences_of(ids) -> dict[str, set[int]]:
    """The users of each audience among ``ids``, by the label table."""
    users = set(ids)
    male = {u for u in users if LABELS[str(u)[-1]][0] == "M"}
    young = {u for u in users if LABELS[str(u)[-1]][1] == "18-34"}
    return {"all": users, "male": male, "age_18_34": young, "male&age_18_34": male & young}


def write_batch(folder: str, name: str, rows: list[tuple]) -> str:
    """Rows are (topic, partition, offset, arrival datetime, key, value); the file gets a later mtime than any before."""
    os.makedirs(folder, exist_ok=True)
    cols = list(zip(*rows)) if rows else [[] for _ in SCHEMA]
    table = pa.Table.from_arrays([pa.array(list(c), type=f.type) for c, f in zip(cols, SCHEMA)], schema=SCHEMA)
    path = f"{folder}/{name}.parquet"
    pq.write_table(table, path)
    _clock[0] += 10
    os.utime(path, (_clock[0], _clock[0]))
    return path


def view_rows(ids: list[int], start_offset: int, when: datetime.datetime, topic: str = "site_views") -> list[tuple]:
    return [(topic, 0, start_offset + i, when + datetime.timedelta(seconds=i), None, line_for(u))
            for i, u in enumerate(ids)]
