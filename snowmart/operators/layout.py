"""One stored order that serves lookups by several columns.

A table sorted by one column answers lookups by that column alone from few row
groups. Here each column's values are cut into slices, and the bits of the
slice numbers are interleaved into one position on a space-filling curve. Rows
near each other on the curve are near in every column, so each row group spans
a small part of each column's range and a filter on any of them skips most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BITS = 8


def slice_number(value: Column, low: int, high: int, bits: int = SLICE_BITS) -> Column:
    """Which of 2**bits equal slices of [low, high] holds ``value``; values outside fall in the nearest one, NULL in the last."""
    width = max(high - low + 1, 1)
    slice_ = F.floor((value.cast("long") - low) * (1 << bits) / width)
    return F.greatest(F.lit(0), F.least(F.lit((1 << bits) - 1), slice_)).cast("long")


def curve_position(slices: list[str], bits: int = SLICE_BITS) -> Column:
    """The slice numbers' bits interleaved, highest first, the first column's leading."""
    position = F.lit(0).cast("long")
    for bit in range(bits):
        for place, name in enumerate(reversed(slices)):
            taken = F.shiftright(F.col(name), bit).bitwiseAND(F.lit(1))
            position = position.bitwiseOR(F.shiftleft(taken, bit * len(slices) + place))
    return position


def along_curve(df: DataFrame, ranges: dict[str, tuple[Column, int, int]], then: list[str]) -> DataFrame:
    """``df`` dealt to files by ranges of the curve and sorted along it inside each file.

    ``ranges`` gives each lookup column its value as a number, and the lowest
    and highest one expected. ``then`` splits and orders rows that share a position.
    """
    names = [f"_slice_{name}" for name in ranges]
    sliced = df.select("*", *[slice_number(*r).alias(n) for n, r in zip(names, ranges.values())])
    placed = sliced.withColumn("_position", curve_position(names)).drop(*names)
    return placed.repartitionByRange("_position", *then).sortWithinPartitions("_position", *then).drop("_position")
