"""Academic term helpers.

Within a year the four terms run Spring, Summer, Fall, Winter.  Any other
semester value ranks after Winter of its year.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four terms of a year in calendar order.
SEASONS = ("Spring", "Summer", "Fall", "Winter")

# Month in which each term's registration calendar starts.
SEASON_START_MONTH = {"Spring": 1, "Summer": 4, "Fall": 7, "Winter": 10}


def season_rank(semester: Column) -> Column:
    """1..4 for Spring..Winter, 5 for any other value (NULL stays NULL)."""
    expr = F.when(semester.isNull(), None)
    for rank, name in enumerate(SEASONS, start=1):
        expr = expr.when(semester == name, F.lit(rank))
    return expr.otherwise(F.lit(len(SEASONS) + 1))


def term_key(year: Column, semester: Column) -> Column:
    """A string key for a term, e.g. ``2024|Fall``."""
    return F.concat_ws("|", year.cast("string"), semester)


def term_start(year: Column, semester: Column) -> Column:
    """Midnight UTC on the first day of the term's starting month (NULL for other values)."""
    month = F.when(semester.isNull(), None)
    for name, m in SEASON_START_MONTH.items():
        month = month.when(semester == name, F.lit(m))
    return F.make_timestamp(year.cast("int"), month, F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


@dataclass(frozen=True)
class Term:
    """One academic term as plain values, used as literals in plans.

    Using literals (rather than joining a one-row table) lets Spark push the
    term filter into Parquet scans and prune folders of tables laid out by
    term.  ``semester is None`` stands for "no current term".
    """

    year: Decimal | None
    semester: str | None

    @property
    def exists(self) -> bool:
        return self.semester is not None and self.year is not None

    def matches(self, year_col: str = "year", semester_col: str = "semester") -> Column:
        """True for rows of this term (False everywhere when there is no term)."""
        if not self.exists:
            return F.lit(False)
        return (F.col(year_col) == F.lit(self.year)) & (F.col(semester_col) == F.lit(self.semester))

    def year_col(self) -> Column:
        return F.lit(self.year).cast("decimal(4,0)")

    def semester_col(self) -> Column:
        return F.lit(self.semester).cast("string")

    def key_col(self) -> Column:
        return term_key(self.year_col(), self.semester_col())


def resolve_term(term) -> Term:
    """A ``Term`` from a one-row ``(year, semester)`` DataFrame, a pair, or a ``Term``.

    A DataFrame is read once (at most two rows are fetched, to reject a
    table with several terms); an empty one means there is no current term.
    """
    if isinstance(term, Term):
        return term
    if isinstance(term, tuple):
        year, semester = term
        return Term(None if year is None else Decimal(str(year)), semester)
    rows = term.select("year", "semester").take(2)
    if len(rows) > 1:
        raise ValueError("the current term must be a single (year, semester) row")
    if not rows:
        return Term(None, None)
    year = rows[0]["year"]
    return Term(None if year is None else Decimal(str(year)), rows[0]["semester"])
