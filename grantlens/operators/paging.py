"""Sorted, paged results and their JSON form.

A page near the start is a top-k: ``orderBy().offset().limit()`` plans as one
``TakeOrderedAndProject`` that keeps at most ``offset + n`` rows per partition, so no full
sort or single-partition window over the whole result is needed. A page far from it would
bring its whole offset into one task. It is found by selection instead: rows between two
sampled keys are counted, and only the stretch that holds the page is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

MIN_PER_PAGE = 20
#: Rows before a page, and rows sorted for it, up to which it is read as a top-k.
DEEP = 100_000
#: Keys sampled to cut a table, and the number of stretches that they cut it into.
SAMPLE, STRETCHES = 10_000, 100


class SortKey(NamedTuple):
    """A column to sort by. NULL is its largest value in a ``leading`` key and the smallest in others."""

    name: str
    descending: bool = False
    leading: bool = False

    @property
    def column(self) -> Column:
        c = F.col(self.name)
        if self.leading:
            return c.desc_nulls_first() if self.descending else c.asc_nulls_last()
        return c.asc()


def sort_columns(sort: str | None, columns: Sequence[str], tiebreak: Sequence[str]) -> list[SortKey]:
    """Order for a ``sort`` parameter: a column name, leading ``-`` (all stripped) for descending.

    Ascending puts NULLs last and descending first; ``tiebreak`` columns follow in
    ascending order. No sort orders by the tiebreak alone.
    """
    order = [SortKey(t) for t in tiebreak]
    if sort:
        name = sort.lstrip("-")
        if name not in columns:
            raise ValueError(f"cannot sort by {name!r}; choose one of {list(columns)}")
        order.insert(0, SortKey(name, sort.startswith("-"), leading=True))
    return order


def _comes_before(order: Sequence[SortKey], key: Sequence[Any], schema: dict[str, Any]) -> Column:
    """Whether a row comes before the one with the sort values ``key``."""
    before = F.lit(False)
    for k, value in reversed(list(zip(order, key))):
        c, given = F.col(k.name), F.lit(value).cast(schema[k.name])
        if value is None:
            smaller = F.lit(False) if k.leading == k.descending else c.isNotNull()
        else:
            smaller = F.coalesce(c > given if k.descending else c < given, F.lit(k.leading == k.descending))
        before = smaller | (c.eqNullSafe(given) & before)
    return before


def _stretch_around(df: DataFrame, order: Sequence[SortKey], skip: int, n: int, most: int) -> tuple[DataFrame, int]:
    """Rows of ``df`` that hold the page after ``skip`` rows, ``most`` or so, and how many of them precede it.

    Each pass reads the sort columns twice and leaves about a twentieth of the rows. Rows
    with equal sort values are never parted, so a stretch of them may stay longer.
    """
    schema = {f.name: f.dataType for f in df.schema}
    columns, size = [k.column for k in order], None
    while size is None or size > most:
        seen = Observation()
        keys = df.select(*dict.fromkeys(k.name for k in order)).observe(seen, F.count(F.lit(1)).alias("rows"))
        place = F.row_number().over(Window.orderBy(*columns))
        sample = keys.orderBy(F.rand()).limit(SAMPLE).withColumn("_place", place).withColumn(
            "_cut", F.floor(F.col("_place") * STRETCHES / F.count(F.lit(1)).over(Window.partitionBy())))
        cuts = sample.groupBy("_cut").agg(F.min_by(F.struct(*[k.name for k in order]), "_place").alias("key")).orderBy("_cut").collect()
        before, size = size, seen.get["rows"]
        if size <= most or size == before:
            break
        if skip >= size:
            return df.limit(0), 0
        end = skip + n
        low, high = int(skip * len(cuts) / size) - 2, int(end * len(cuts) / size) + 3
        bounds = [_comes_before(order, cuts[i]["key"], schema) if 0 < i < len(cuts) else None for i in (low, high)]
        counts = df.agg(*[F.count_if(F.lit(i == 1) if b is None else b) for i, b in enumerate(bounds)]).first()
        # A cut that the sample put on the wrong side of the page is not used.
        if bounds[0] is not None and counts[0] <= skip:
            df, skip = df.filter(~bounds[0]), skip - counts[0]
        if bounds[1] is not None and counts[1] >= end:
            df = df.filter(bounds[1])
    return df, skip


def page_size(per_page: int) -> int:
    return max(int(per_page), MIN_PER_PAGE)


def paginate(df: DataFrame, order: Sequence[SortKey], page: int = 1, per_page: int = MIN_PER_PAGE,
             deep: int = DEEP) -> DataFrame:
    """Rows ``(page - 1) * n + 1`` to ``page * n`` in ``order``, with a 1-based ``position`` first.

    ``n`` is ``max(per_page, 20)``; a page below 1 is an error. After more than ``deep`` rows,
    the page is looked for first, which runs a few jobs at once.
    """
    if int(page) < 1:
        raise ValueError("page must be 1 or more")
    n = page_size(per_page)
    skip = (int(page) - 1) * n
    near, ahead = _stretch_around(df, order, skip, n, deep) if skip > deep else (df, skip)
    columns = [k.column for k in order]
    rows = near.orderBy(*columns).offset(ahead).limit(n) if ahead else near.orderBy(*columns).limit(n)
    numbered = rows.withColumn("position", F.row_number().over(Window.orderBy(*columns)) + F.lit(skip))
    return numbered.select(F.col("position").cast("bigint"), *[c for c in df.columns])


def page_json(page: DataFrame) -> DataFrame:
    """One row, one column ``json``: ``{"results": [...]}`` in position order, NULLs kept."""
    rows = F.sort_array(F.collect_list(F.struct(*page.columns)))
    return page.agg(F.to_json(F.struct(rows.alias("results")), {"ignoreNullFields": "false"}).alias("json"))
