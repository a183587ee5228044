"""Vector views over Spark columns.

Every metric in :mod:`tessera.functions.metrics` is written once against the small
interface below and evaluates on three physical layouts:

* :class:`Unrolled` -- a fixed list of scalar columns or literals.  Expressions are
  plain arithmetic, so they stay inside whole-stage code generation.  This is the
  layout used in the hot k-means loop, where the centres are literals.
* :class:`ArrayVec` -- one ``array<double>`` column, folded with the higher-order
  functions ``zip_with`` and ``aggregate``.  Used when the dimension is not known
  up front or the unrolled expression would be too large to compile.
* :class:`MapVec` -- one ``map<int,double>`` column holding a sparse vector, where
  a missing key means zero.  Folded over the union of keys with ``map_zip_with``.

Sums run from index 0 upwards, so the unrolled and array forms agree bit for bit.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.expr import SqlExpr, column, double_literal

Pairwise = Callable[[Column, Column], Column]


def _add(a: Column, b: Column) -> Column:
    return a + b


class Vec:
    """A vector expression: supports element-wise folds with another vector."""

    def is_sql(self) -> bool:
        return False

    def dims(self) -> int | None:
        """The length when it is known up front."""
        return None

    def fold(self, other: "Vec", f: Pairwise) -> Column:
        raise NotImplementedError

    def sumsq(self) -> Column:
        raise NotImplementedError

    def elem(self, i: int) -> Column:
        raise NotImplementedError


class Unrolled(Vec):
    """A vector given as one column (or literal) per dimension."""

    def __init__(self, elems: Sequence[Column], norm_sq=None):
        self.elems = list(elems)
        # The sum of squares when it is already stored (for example as a column).
        self.norm_sq = norm_sq

    @classmethod
    def of_array(cls, col: Column, dims: int) -> "Unrolled":
        return cls([col.getItem(i) for i in range(dims)])

    @classmethod
    def literal(cls, values: Sequence[float]) -> "Unrolled":
        return cls([F.lit(float(v)) for v in values])

    @classmethod
    def sql_columns(cls, names: Sequence[str], norm_sq: str | None = None) -> "Unrolled":
        """Named columns as SQL text (see :mod:`tessera.functions.expr`)."""
        return cls([column(n) for n in names], None if norm_sq is None else column(norm_sq))

    @classmethod
    def sql_literal(cls, values: Sequence[float]) -> "Unrolled":
        return cls([SqlExpr(double_literal(v)) for v in values])

    def is_sql(self) -> bool:
        return any(isinstance(e, SqlExpr) for e in self.elems)

    def dims(self) -> int | None:
        return len(self.elems)

    def fold(self, other: Vec, f: Pairwise) -> Column:
        if not isinstance(other, Unrolled):
            raise TypeError("an unrolled vector folds only with another unrolled vector")
        if len(self.elems) != len(other.elems):
            raise ValueError(
                f"vector lengths differ: {len(self.elems)} and {len(other.elems)}"
            )
        if not self.elems:
            return F.lit(0.0)
        return reduce(_add, [f(a, b) for a, b in zip(self.elems, other.elems)])

    def sumsq(self) -> Column:
        if self.norm_sq is not None:
            return self.norm_sq
        if not self.elems:
            return F.lit(0.0)
        return reduce(_add, [e * e for e in self.elems])

    def elem(self, i: int) -> Column:
        return self.elems[i]


class ArrayVec(Vec):
    """A vector stored as an ``array<double>`` column."""

    def __init__(self, col: Column, norm_sq: Column | None = None):
        self.col = col
        # The sum of squares when it is already known.
        self.norm_sq = norm_sq

    def fold(self, other: Vec, f: Pairwise) -> Column:
        if not isinstance(other, ArrayVec):
            raise TypeError("an array vector folds only with another array vector")
        folded = F.aggregate(F.zip_with(self.col, other.col, f), F.lit(0.0), _add)
        # zip_with pads the shorter array with NULL; vectors of different lengths are an error.
        return F.when(F.size(self.col) == F.size(other.col), folded).otherwise(
            F.raise_error(F.lit("vector lengths differ"))
        )

    def sumsq(self) -> Column:
        if self.norm_sq is not None:
            return self.norm_sq
        return F.aggregate(self.col, F.lit(0.0), lambda acc, x: acc + x * x)

    def elem(self, i: int) -> Column:
        return F.get(self.col, i)


class MapVec(Vec):
    """A sparse vector stored as ``map<int,double>``; an absent key counts as 0."""

    def __init__(self, col: Column):
        self.col = col

    def fold(self, other: Vec, f: Pairwise) -> Column:
        if not isinstance(other, MapVec):
            raise TypeError("a sparse vector folds only with another sparse vector")
        zero = F.lit(0.0)
        merged = F.map_zip_with(
            self.col,
            other.col,
            lambda _k, x, y: f(F.coalesce(x, zero), F.coalesce(y, zero)),
        )
        return F.aggregate(F.map_values(merged), zero, _add)

    def sumsq(self) -> Column:
        return F.aggregate(F.map_values(self.col), F.lit(0.0), lambda acc, x: acc + x * x)

    def elem(self, i: int) -> Column:
        return F.coalesce(F.element_at(self.col, F.lit(i)), F.lit(0.0))


def literal_map(values: dict[int, float]) -> Column:
    """A ``map<int,double>`` literal, keys in ascending order."""
    if not values:
        return F.create_map().cast("map<int,double>")
    parts: list[Column] = []
    for key in sorted(values):
        parts.extend([F.lit(int(key)), F.lit(float(values[key]))])
    return F.create_map(*parts)
