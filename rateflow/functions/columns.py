"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_WEEK = 604_800
# Epoch second of Sunday 1970-01-04 00:00 UTC, the first Sunday after epoch 0.
FIRST_SUNDAY = 259_200
HALF_WEEK = SECONDS_PER_WEEK // 2

# Whole-star values of the rating scale.
WHOLE_RATINGS = [1.0, 2.0, 3.0, 4.0, 5.0]
# Every valid value of the rating scale: 0.5 to 5 in half steps.
SCALE_RATINGS = [x / 2 for x in range(1, 11)]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nearest_sunday_seconds(ts: str | Column) -> Column:
    """Epoch second of the Sunday 00:00 UTC nearest to ``ts``.

    An instant exactly halfway (Wednesday 12:00) goes to the later Sunday.
    Pure integer arithmetic: ``pmod`` floors correctly for negative times.
    """
    shifted = _col(ts) - F.lit(FIRST_SUNDAY) + F.lit(HALF_WEEK)
    return shifted - F.pmod(shifted, F.lit(SECONDS_PER_WEEK)) + F.lit(FIRST_SUNDAY)


def nearest_sunday(ts: str | Column) -> Column:
    """The rounded week of an epoch-second column, as a timestamp."""
    return F.timestamp_seconds(nearest_sunday_seconds(ts))


def utc_year(ts: str | Column) -> Column:
    """Calendar year (UTC) of an epoch-second column, independent of the session time zone."""
    return F.year(F.date_from_unix_date(F.floor(_col(ts) / F.lit(86_400)).cast("int")))


def release_year(title: str | Column) -> Column:
    """Release year from the fifth- to second-last characters of a title.

    Null unless those four characters are ASCII digits, so a title with no
    year, a space after the year or a year range yields null.
    """
    piece = F.substring(_col(title), -5, 4)
    return F.when(piece.rlike("^[0-9]{4}$"), piece.cast("int"))


def rating_type(rating: str | Column) -> Column:
    """'whole_rating' for 1 to 5 stars, 'half_rating' otherwise (0 included)."""
    r = _col(rating)
    return F.when(r.isin(*WHOLE_RATINGS), F.lit("whole_rating")).when(
        r.isNotNull(), F.lit("half_rating")
    )


def on_scale(rating: str | Column) -> Column:
    """True when the rating is one of 0.5, 1, ..., 5."""
    return _col(rating).isin(*SCALE_RATINGS)


def split_fixed(text: str | Column, sep_regex: str, n: int, index: int) -> Column:
    """Piece ``index`` (0-based) of ``text`` cut into exactly ``n`` pieces.

    The last piece keeps the rest of the text, separators included; pieces
    past the end of a short line are the empty string.
    """
    parts = F.split(_col(text), sep_regex, n)
    return F.coalesce(F.get(parts, index), F.lit(""))


def trim_blanks(text: str | Column) -> Column:
    """Remove spaces and tabs around a field."""
    return F.btrim(_col(text), F.lit(" \t"))


def digits_to_long(text: str | Column) -> Column:
    """A non-empty ASCII digit string that fits a signed 64-bit integer, else null."""
    t = _col(text)
    return F.when(t.rlike(r"\A[0-9]+\z"), t.try_cast("bigint"))


def numeric_grid(start: float, stop: float, step: float) -> Column:
    """Inclusive arithmetic sequence as an array column, e.g. 0, 0.25, ..., 10.

    Built from an integer sequence so that every value is an exact multiple
    of the step and no floating drift accumulates.
    """
    count = int(round((stop - start) / step))
    return F.transform(
        F.sequence(F.lit(0), F.lit(count)),
        lambda i: F.lit(start) + i.cast("double") * F.lit(step),
    )


def split_hash(salt: str, user_id="user_id", item_id="item_id", ts="ts", rating="rating") -> Column:
    """Hex MD5 of ``salt|user_id|item_id|ts|r`` with r the rating doubled, as an integer.

    Depends on row content only, so the split it drives is the same for any
    partitioning or row order.
    """
    return F.md5(
        F.concat_ws(
            "|",
            F.lit(salt),
            _col(user_id).cast("string"),
            _col(item_id).cast("string"),
            _col(ts).cast("string"),
            (_col(rating) * F.lit(2)).cast("int").cast("string"),
        )
    )
