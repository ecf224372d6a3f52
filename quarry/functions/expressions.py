"""Column expressions used across the workloads.

All of them are built-in Spark expressions, so they stay inside whole-stage
codegen; none needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hashtag: '#' then one or more letters, digits (any script) or underscores.
# Java's \w is ASCII only, so the Unicode classes are spelled out.
HASHTAG_PATTERN = r"#[\p{L}\p{N}_]+"

MICROS_PER_DAY = 86_400_000_000


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_birthday(text: Column | str, min_year: int = 1900) -> Column:
    """A real calendar date written YYYY-MM-DD or DD.MM.YYYY, else NULL."""
    t = F.trim(col_(text))
    iso = F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_timestamp(t, F.lit("yyyy-MM-dd")))
    dotted = F.when(t.rlike(r"^\d{2}\.\d{2}\.\d{4}$"), F.try_to_timestamp(t, F.lit("dd.MM.yyyy")))
    day = F.to_date(F.coalesce(iso, dotted))
    return F.when(F.year(day) >= min_year, day)


def age_years(birthday: Column | str, as_of_year: int, min_year: int = 1900) -> Column:
    """Difference of calendar years as of ``as_of_year``; 0 when the date is unusable."""
    born = parse_birthday(birthday, min_year)
    return F.coalesce(F.lit(as_of_year) - F.year(born), F.lit(0))


def month_start(ts: Column | str) -> Column:
    """First day of the month of a timestamp or date, as a date."""
    return F.trunc(F.to_date(col_(ts)), "month")


def month_label(month: Column | str) -> Column:
    """``2019-03-01`` becomes ``2019-Mar``."""
    return F.date_format(col_(month), "yyyy-MMM")


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end``, rounded down: minus half a second is -1."""
    micros = F.timestamp_diff("MICROSECOND", col_(start), col_(end))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("bigint")


def epoch_to_local(seconds: Column | str, tz: str) -> Column:
    """Epoch seconds as wall-clock time in ``tz``, without a zone, whatever the session's zone is."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    utc = epoch + F.make_dt_interval(secs=col_(seconds).cast("decimal(18,6)"))
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def months_spanned(start: Column | str, end: Column | str, month_ends_only: bool = False) -> Column:
    """First days of the months an interval covers, both ends included.

    A finish month before the start month covers nothing. ``month_ends_only``
    lists only months whose last day lies inside the interval's months, which
    drops the finish month of a multi-month span.
    """
    a = month_start(start)
    b = month_start(end)
    if month_ends_only:
        b = F.when(a == b, b).otherwise(F.add_months(b, -1))
    return F.when(
        a <= b, F.sequence(a, b, F.expr("INTERVAL 1 MONTH"))
    ).otherwise(F.array().cast("array<date>"))


def bucketize(value: Column | str, edges: Sequence[float], labels: Sequence[str], right: bool = False) -> Column:
    """Bands between edges: below ``edges[0]`` gets ``labels[0]``, and so on; NULL stays NULL.

    A value on an edge belongs to the band above it, or with ``right`` to the one below.
    """
    v = col_(value)
    expr = None
    for edge, label in zip(edges, labels):
        inside = v <= edge if right else v < edge
        expr = F.when(inside, label) if expr is None else expr.when(inside, label)
    return expr.when(v.isNotNull(), labels[len(edges)])


def extract_hashtags(text: Column | str) -> Column:
    """Every hashtag in text order, repeats and case kept; an empty list when none."""
    t = col_(text)
    return F.coalesce(
        F.regexp_extract_all(t, F.lit(HASHTAG_PATTERN), 0), F.array().cast("array<string>")
    )


def nested_count(obj: Column | str) -> Column:
    """The ``count`` field of an engagement object; NULL when the object is NULL."""
    return col_(obj).getField("count")


def percent_ratio(num: Column | str, den: Column | str) -> Column:
    """100 times the ratio rounded half-even to two places; NULL for a zero denominator."""
    return F.bround(F.try_divide(col_(num).cast("double"), col_(den).cast("double")), 2) * 100.0


def overlap_at_n(recommended: Column | str, bought: Column | str, n: int) -> Column:
    """Size of the set intersection divided by ``n``."""
    return F.size(F.array_intersect(col_(recommended), col_(bought))) / F.lit(float(n))


def equal_width_bin(value: Column | str, lo: Column, hi: Column, bins: int) -> Column:
    """Bin 1..bins of equal width over [lo, hi], last bin closed; all in bin 1 when lo = hi.

    Bin ``b`` starts at ``lo + (b - 1) * width``; a value equal to that edge is in it, however the division rounds.
    """
    v = col_(value).cast("double")
    width = (hi - lo) / F.lit(float(bins))
    near = F.floor((v - lo) / width).cast("int") + 1
    raw = F.when(v >= lo + near * width, near + 1).when(v < lo + (near - 1) * width, near - 1).otherwise(near)
    return F.when(v.isNull(), None).when(hi == lo, 1).otherwise(F.least(F.greatest(raw, F.lit(1)), F.lit(bins)))
