"""Month arithmetic and local-time conversions as Spark column expressions.

The book keeps local dates at a fixed UTC+2 offset and instants in UTC. Every
conversion here is integer arithmetic on epoch values, so results do not depend
on the session time zone and stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duecast.config import DAY_MS, DEFAULT

DAY_US = DAY_MS * 1000


def to_date(value) -> date:
    """A date from a date or an ISO string."""
    if isinstance(value, date):
        return value
    return date.fromisoformat(str(value)[:10])


def add_months(d: date, n: int) -> date:
    """The first day of the month n calendar months from the month of d."""
    idx = d.year * 12 + (d.month - 1) + n
    return date(idx // 12, idx % 12 + 1, 1)


def month_start(d: date) -> date:
    return date(d.year, d.month, 1)


def label_months(first, count: int = 1) -> list[date]:
    """Consecutive label months starting at the month of `first`."""
    start = month_start(to_date(first))
    return [add_months(start, i) for i in range(count)]


def months_between_dates(first: date, last: date) -> list[date]:
    """Month starts from the month of `first` to that of `last`, both included."""
    return label_months(first, (last.year - first.year) * 12 + last.month - first.month + 1)


def as_months(months) -> list[date]:
    """Normalise one month or a sequence of months to a sorted list of month starts."""
    if isinstance(months, (str, date)):
        months = [months]
    out = sorted({month_start(to_date(m)) for m in months})
    if not out:
        raise ValueError("at least one label month is needed")
    return out


def local_midnight_ms(d: date, offset_ms: int = DEFAULT.offset_ms) -> int:
    """Epoch milliseconds of local midnight at the start of date d."""
    return (d - date(1970, 1, 1)).days * DAY_MS - offset_ms


# ---------------------------------------------------------------- column expressions


def floor_div(c: Column, n: int) -> Column:
    """Integer division rounding down, exact for bigint inputs."""
    return ((c - F.pmod(c, F.lit(n))) / F.lit(n)).cast("long")


def trunc_div(c: Column, n: int) -> Column:
    """Integer division truncated toward zero, exact for bigint inputs."""
    return ((c - c % F.lit(n)) / F.lit(n)).cast("long")


def local_date(ts: Column, offset_ms: int = DEFAULT.offset_ms) -> Column:
    """Calendar date at the book's local offset of a UTC instant."""
    micros = F.unix_micros(ts) + F.lit(offset_ms * 1000)
    return F.date_from_unix_date(floor_div(micros, DAY_US).cast("int"))


def local_midnight_ms_col(d: Column, offset_ms: int = DEFAULT.offset_ms) -> Column:
    """Epoch milliseconds of local midnight at the start of a date column."""
    return F.unix_date(d).cast("long") * F.lit(DAY_MS) - F.lit(offset_ms)


def month_index(d: Column) -> Column:
    """Months since year zero, so that differences are calendar-month distances."""
    return F.year(d) * 12 + F.month(d)


def months_apart(later: Column, earlier: Column) -> Column:
    """Whole calendar months from the month of `earlier` to the month of `later`."""
    return (month_index(later) - month_index(earlier)).cast("long")


def month_lits(months: Sequence[date]) -> Column:
    return F.array(*[F.lit(m) for m in months])


def explode_months(
    df: DataFrame,
    months: Sequence[date],
    keep: Callable[[Column], Column] | None = None,
    name: str = "label_month",
) -> DataFrame:
    """Pair each row with every label month for which `keep(label_month)` holds.

    The month list is a literal array known on the driver, so this is a
    projection and a generator, never a join: each row is copied at most
    len(months) times and the copies that do not apply are filtered at once.
    """
    out = df.withColumn(name, F.explode(month_lits(months)))
    if keep is not None:
        out = out.where(keep(F.col(name)))
    return out


def month_calendar(months: DataFrame, offset_ms: int = DEFAULT.offset_ms) -> DataFrame:
    """Window bounds of each label month: M-1, M-3, M-4, M+1 and local midnights in ms."""
    m = F.col("label_month")
    return months.select(
        m.alias("label_month"),
        F.add_months(m, -1).alias("m_minus_1"),
        F.add_months(m, -3).alias("m_minus_3"),
        F.add_months(m, -4).alias("m_minus_4"),
        F.add_months(m, 1).alias("m_plus_1"),
        local_midnight_ms_col(m, offset_ms).alias("label_start_ms"),
        local_midnight_ms_col(F.add_months(m, 1), offset_ms).alias("label_end_ms"),
    )


def calendar_frame(spark: SparkSession, months: Iterable) -> DataFrame:
    """A one-column frame of label months, for joins and reports."""
    rows = [(m,) for m in as_months(list(months))]
    return spark.createDataFrame(rows, "label_month date")


def stack_months(frames: Iterable[DataFrame]) -> DataFrame:
    """Append per-month frames, aligning columns by name and keeping every row."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
