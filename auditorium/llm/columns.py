"""Column helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it.

    Named columns do not ensure that: the optimizer may write their definition
    into each place that reads them, also inside a function run per element.
    """
    return F.transform(F.array(value), use)[0]


def running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """What ``join`` makes of each element of an array of longs and all before it, such as running sums or maxima.

    An array grows by being copied, so long arrays are worked on in blocks of
    about the square root of their length: first within each block, then with
    what all blocks before it come to.
    """
    none = F.array().cast("array<long>")

    def along(items: Column) -> Column:
        return F.aggregate(items, none, lambda done, x: F.concat(done, F.array(
            F.when(F.size(done) > 0, join(F.try_element_at(done, F.lit(-1)), x)).otherwise(x))))

    def in_blocks(items: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(items))).cast("int")
        blocks = F.transform(F.sequence(F.lit(1), F.size(items), width), lambda i: along(F.slice(items, i, width)))
        return let(blocks, lambda b: let(along(F.transform(b, lambda one: F.element_at(one, -1))), lambda ends: F.flatten(
            F.transform(b, lambda one, i: F.when(i == 0, one).otherwise(
                F.transform(one, lambda x: join(F.get(ends, i - 1), x)))))))

    return let(values.cast("array<long>"), lambda items: F.when(F.size(items) > 0, in_blocks(items)).otherwise(none))
