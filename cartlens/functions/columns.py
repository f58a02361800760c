"""Column expressions shared by reports, features and recommendations.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday names of order_dow 0..6; the shop's week starts on Saturday.
WEEKDAY_NAMES = ["sat", "sun", "mon", "tue", "wed", "thu", "fri"]

# Gap ratio given when the customer's average gap is 0 but the target gap is not.
INFINITE_GAP_RATIO = 5000.0


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalise_name(c: str | Column) -> Column:
    """Each U+0020 space becomes an underscore, then letters are lower-cased.

    Tabs, accents and other characters are kept and nothing is trimmed.
    """
    return F.lower(F.translate(col_of(c), " ", "_"))


def weekday_name(c: str | Column) -> Column:
    """Name of an order_dow value, 0 being Saturday; null outside 0..6."""
    dow = col_of(c)
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.when((dow >= 0) & (dow <= 6), F.get(names, dow))


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, null when den is 0 or either side is null."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def zero_if_undefined(num: str | Column, den: str | Column) -> Column:
    """num / den, with 0 where the denominator is 0 (metric convention)."""
    return F.coalesce(ratio(num, den), F.lit(0.0))


def gap_ratio(gap: str | Column, avg_gap: str | Column) -> Column:
    """Target-order gap over the customer's average gap.

    A positive gap over a zero average counts as ``INFINITE_GAP_RATIO`` and
    0/0 counts as 0, so the feature is always defined.
    """
    g, a = col_of(gap), col_of(avg_gap)
    return (F.when(a != 0, g / a)
            .when(g > 0, F.lit(INFINITE_GAP_RATIO))
            .otherwise(F.lit(0.0)))


def hour_distance(a: str | Column, b: str | Column) -> Column:
    """Distance between two hours on a 24-hour clock, 0..12, as a tinyint."""
    d = F.abs(col_of(a) - col_of(b))
    return F.least(d, F.lit(24) - d).cast("tinyint")


def id_list(ids: Column) -> Column:
    """Ascending, distinct, space-separated decimal text of an array of ids."""
    return F.array_join(F.sort_array(F.array_distinct(ids)).cast("array<string>"), " ")


def collect_id_list(c: str | Column) -> Column:
    """Aggregate: the group's distinct non-null ids as ascending decimal text."""
    return id_list(F.collect_set(col_of(c)))


def is_real(c: str | Column) -> Column:
    """True for a non-null, non-NaN double."""
    x = col_of(c)
    return x.isNotNull() & ~F.isnan(x)


def above(score: str | Column, threshold: float) -> Column:
    """Strict threshold test; a null or NaN score is never above."""
    s = col_of(score)
    return F.coalesce(is_real(s) & (s > F.lit(threshold)), F.lit(False))
