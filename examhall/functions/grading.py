"""Grading expressions shared by batch and streaming jobs."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from examhall.sources.schemas import MARKS



def zero_marks() -> Column:
    """0.00 as a marks literal."""
    return F.lit(Decimal("0.00")).cast(MARKS)


def correct_flag(given: Column, key: Column) -> Column:
    """1 when the answer equals the key exactly (bytes, case and blanks count), else 0.

    A NULL on either side is wrong, so this is ``==``, never a null-safe equality.
    """
    return F.coalesce((given == key).cast("int"), F.lit(0))


def won_marks(is_correct: Column, mark: Column) -> Column:
    """The paper's mark for a correct answer; 0.00 when wrong or when the pair is not on the paper."""
    return F.when((is_correct == 1) & mark.isNotNull(), mark).otherwise(zero_marks()).cast(MARKS)


def as_marks(total: Column) -> Column:
    """Narrow a widened decimal sum back to the stored marks type, 0.00 for NULL."""
    return F.coalesce(total.cast(MARKS), zero_marks())
