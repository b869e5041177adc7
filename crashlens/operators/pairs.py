"""Counting the rows of a many-to-many join without producing them.

Several analyses pair every row of one table with every row of another that
shares a ``CRASH_ID`` and then count the pairs per attribute. Producing the
pairs is quadratic per crash, and a catch-all crash that holds a large share
of all units would put all of its pairs in one task. The number of joined rows
per attribute combination is instead

    sum over crashes of  count_left(crash, a) * count_right(crash, b)

so each side is first aggregated per join key and attribute (combined on the
map side, so a hot key is one row per attribute value by the time it is
shuffled), then the small per-key tables are joined and the products summed.
The result is exactly the count of the joined rows, NULL attributes included.

These tables hold a row or more per crash, however well the files they come from
are compressed. They are therefore joined by sorting: a broadcast, which Spark
chooses by the size of the files, would put a whole table into every executor.
"""

from __future__ import annotations

from functools import reduce
from operator import mul

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def joined_row_counts(sides: list[tuple], on: list[str], name: str = "count",
                      keep: list[str] | tuple = ()) -> DataFrame:
    """Counts ``side_1 ⋈ side_2 ⋈ ...`` (inner, on ``on``) per the listed attributes.

    Each entry of ``sides`` is ``(df, attributes)`` or ``(df, attributes, weight)``:
    the input, the attributes it contributes to the grouping, and optionally a
    column holding how many rows each input row stands for (the result of an
    earlier ``joined_row_counts``). ``keep`` lists join keys to keep in the
    grouping, for chaining a further join. Returns one row per combination that
    has at least one joined row, with the count in column ``name`` (bigint).
    """
    if len(sides) < 2:
        raise ValueError("need at least two sides")
    grouped = []
    attributes: list[str] = list(keep)
    for i, side in enumerate(sides):
        df, attrs = side[0], list(side[1])
        measure = F.sum(side[2]) if len(side) > 2 else F.count(F.lit(1))
        grouped.append(df.groupBy(*on, *attrs).agg(measure.cast("bigint").alias(f"_n{i}")))
        attributes.extend(attrs)
    joined = reduce(lambda left, right: left.join(right.hint("merge"), on, "inner"), grouped)
    product = reduce(mul, [F.col(f"_n{i}") for i in range(len(sides))])
    return joined.groupBy(*attributes).agg(F.sum(product).cast("bigint").alias(name))


def matched_row_counts(left: DataFrame, right: DataFrame, on: list[str], attributes: list[str],
                       name: str = "count") -> DataFrame:
    """Counts ``left ⋈ right`` per attribute where ``on`` nearly identifies the rows of one side.

    Counting such a side first, as ``joined_row_counts`` does, would not make
    it smaller and costs a shuffle more, so the rows are joined as they are.
    """
    return left.join(right, on).groupBy(*attributes).agg(F.count(F.lit(1)).alias(name))
