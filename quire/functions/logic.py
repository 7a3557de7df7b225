"""Boolean helpers and declarative value predicates for use in configuration."""

from __future__ import annotations

import operator
import re
from abc import ABC, abstractmethod
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. Return true if there are none."""
    conditions = list(conditions)
    return reduce(operator.and_, conditions) if conditions else F.lit(True)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. Return false if there are none."""
    conditions = list(conditions)
    return reduce(operator.or_, conditions) if conditions else F.lit(False)


def is_true(condition: Column | str) -> Column:
    """Return the condition with null coalesced to false."""
    return F.coalesce(condition, F.lit(False))


@dataclass(frozen=True, init=False)
class ValuePredicate(ABC):
    """A predicate on a single value. Call it with a column to build the Spark condition.

    Unlike a ``Column``, it can be declared before a session exists, compared and printed, so
    collections and rule sets can be defined as plain data.
    """

    operands: tuple

    def __init__(self, *operands: str | int) -> None:
        object.__setattr__(self, "operands", operands)

    @abstractmethod
    def __call__(self, value: Column) -> Column: ...


class OneOf(ValuePredicate):
    """Match values equal to any of the operands."""

    def __call__(self, value: Column) -> Column:
        return value.isin(*self.operands)


class NoneOf(ValuePredicate):
    """Match values equal to none of the operands."""

    def __call__(self, value: Column) -> Column:
        return ~value.isin(*self.operands)


class StartsWith(ValuePredicate):
    """Match values that start with any of the operands."""

    def __call__(self, value: Column) -> Column:
        return any_of(value.startswith(prefix) for prefix in self.operands)


class Matches(ValuePredicate):
    """Match values in which any of the regular expressions is found."""

    def __call__(self, value: Column) -> Column:
        return any_of(value.rlike(pattern) for pattern in self.operands)


class NotContains(ValuePredicate):
    """Match values that contain none of the operands."""

    def __call__(self, value: Column) -> Column:
        return ~any_of(value.contains(substring) for substring in self.operands)


class NotContainsIgnoreCase(ValuePredicate):
    """Match values that contain none of the operands, ignoring ASCII case."""

    def __call__(self, value: Column) -> Column:
        return ~value.rlike("(?i)" + "|".join(map(re.escape, self.operands)))


class AtMost(ValuePredicate):
    """Match values less than or equal to the operand."""

    def __call__(self, value: Column) -> Column:
        (upper_bound,) = self.operands
        return value <= upper_bound


class NonEmpty(ValuePredicate):
    """Match non-empty strings."""

    def __call__(self, value: Column) -> Column:
        return value != ""


class IsNull(ValuePredicate):
    """Match null values."""

    def __call__(self, value: Column) -> Column:
        return value.isNull()
