"""Marks for 64-bit values, small enough that every task gets a copy of all of them.

Values share a mark when their last bits are equal, so a mark only says what may be true of a value.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Last bits of a value that choose its mark. When most marks are set, callers do more work, with the same result.
MARK_BITS = 27


def collect_marks(values: DataFrame) -> np.ndarray:
    """All marks of ``values`` (``value long, mark long`` from 1 to 3), combined by "or" where values share one."""
    cell = F.shiftright(F.col("value").bitwiseAND(F.lit((1 << MARK_BITS) - 1)), 5).cast("int")
    cells = (values.groupBy(cell.alias("cell"))
             .agg(F.bit_or(F.expr("shiftleft(mark, cast(2 * (value & 31) as int))")).alias("marks")).toArrow())
    marks = np.zeros(1 << MARK_BITS - 5, np.int64)
    marks[cells["cell"].to_numpy()] = cells["marks"].to_numpy()
    return marks.view(np.uint64)


def marks_of(marks: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The mark of each of ``values`` (unsigned), 0 where there is none."""
    slot = values & np.uint64((1 << MARK_BITS) - 1)
    return marks[slot >> np.uint64(5)] >> (slot & np.uint64(31)) * np.uint64(2) & np.uint64(3)
