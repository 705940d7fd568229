"""Format rules for raw site-view lines ``asset_id;user_id;age_id;user_seg;event_time``.

A line is the message value as UTF-8. Trailing ``;`` are dropped, then the text is
split on ``;``. Full mode needs 4 fields, id-only mode 2. The user id must be
an optionally signed digit string within BIGINT range; the asset id follows the
same rule or becomes NULL. Labels are kept exactly as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rejection reasons, in the order they are tested.
EMPTY = "empty"
ENCODING = "encoding"
TOO_FEW_FIELDS = "too_few_fields"
BAD_ID = "bad_id"
REASONS = (EMPTY, ENCODING, TOO_FEW_FIELDS, BAD_ID)

FULL_FIELDS = 4
ID_ONLY_FIELDS = 2

# \A and \z anchor at the true ends; '$' would also match before a final line break.
_INTEGER_TEXT = r"\A[+-]?[0-9]+\z"


def value_text(value: Column) -> Column:
    """The message bytes as text, or NULL when they are NULL or not valid UTF-8."""
    raw = value.cast("string")
    return F.when(F.is_valid_utf8(raw), raw)


def strict_bigint(token: Column) -> Column:
    """Parse a signed decimal integer; NULL for spaces, other characters or overflow."""
    return F.when(token.rlike(_INTEGER_TEXT), token.try_cast("bigint"))


def fields(text: Column) -> Column:
    """Split a line on ';' after dropping all trailing ';' (inner empty fields are kept)."""
    return F.split(F.rtrim(text, F.lit(";")), ";", -1)


def rejection_reason(value: Column, min_fields: int) -> Column:
    """The first rule a message value breaks, or NULL when it is accepted."""
    text = value_text(value)
    toks = fields(text)
    return (
        F.when(value.isNull() | (F.length(value) == 0), F.lit(EMPTY))
        .when(text.isNull(), F.lit(ENCODING))
        .when(F.size(toks) < min_fields, F.lit(TOO_FEW_FIELDS))
        .when(strict_bigint(F.get(toks, 1)).isNull(), F.lit(BAD_ID))
    )


def parsed_columns(value: Column, id_only: bool) -> dict[str, Column]:
    """Typed fields of a line; only meaningful where ``rejection_reason`` is NULL."""
    toks = fields(value_text(value))
    if id_only:
        label = F.lit(None).cast("string")
        return {
            "asset_id": strict_bigint(F.get(toks, 0)),
            "user_id": strict_bigint(F.get(toks, 1)),
            "age_id": label,
            "user_seg": label,
            "event_time_raw": label,
        }
    return {
        "asset_id": strict_bigint(F.get(toks, 0)),
        "user_id": strict_bigint(F.get(toks, 1)),
        "age_id": F.get(toks, 2),
        "user_seg": F.get(toks, 3),
        "event_time_raw": F.get(toks, 4),
    }


def event_time(raw: Column) -> Column:
    """Client event time written as UTC text ``YYYY-MM-DDTHH:MM:SS.fffZ``; NULL when unreadable."""
    pattern = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z"
    return F.when(raw.rlike(pattern), F.try_to_timestamp(raw, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX")))
