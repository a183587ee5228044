"""Scalar operations that build either Spark Columns or Spark SQL expression text.

Metrics are written once with these helpers and Python operators.  Given Columns
they build Columns; given :class:`SqlExpr` values they build SQL text, which the
JVM parses in one call.  The text form matters in iterative jobs: a k-means round
rebuilds its argmin expression over k centres, and assembling it from Column
objects costs one Python-to-JVM call per node, while the text costs one call.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


class SqlExpr:
    """A fragment of Spark SQL expression text."""

    __slots__ = ("text",)

    def __init__(self, text: str):
        self.text = text

    def _bin(self, op: str, other, reverse: bool = False) -> "SqlExpr":
        a, b = (sql(other), self.text) if reverse else (self.text, sql(other))
        return SqlExpr(f"({a} {op} {b})")

    def __add__(self, o):
        return self._bin("+", o)

    def __radd__(self, o):
        return self._bin("+", o, True)

    def __sub__(self, o):
        return self._bin("-", o)

    def __rsub__(self, o):
        return self._bin("-", o, True)

    def __mul__(self, o):
        return self._bin("*", o)

    def __rmul__(self, o):
        return self._bin("*", o, True)

    def __truediv__(self, o):
        return self._bin("/", o)

    def __rtruediv__(self, o):
        return self._bin("/", o, True)

    def __neg__(self):
        return SqlExpr(f"(- {self.text})")

    def __eq__(self, o):  # type: ignore[override]
        return self._bin("=", o)

    def __hash__(self):
        return hash(self.text)

    def __repr__(self) -> str:
        return f"SqlExpr({self.text!r})"


def double_literal(v: float) -> str:
    """Exact SQL text for a double: the shortest round-trip form with a D suffix."""
    v = float(v)
    if math.isnan(v):
        return "double('NaN')"
    if math.isinf(v):
        return "double('Infinity')" if v > 0 else "double('-Infinity')"
    return f"{v!r}D"


def sql(x) -> str:
    if isinstance(x, SqlExpr):
        return x.text
    if isinstance(x, bool):
        return "true" if x else "false"
    if isinstance(x, int):
        return str(x)
    if isinstance(x, float):
        return double_literal(x)
    if x is None:
        return "CAST(NULL AS DOUBLE)"
    raise TypeError(f"cannot write {type(x).__name__} as SQL")


def column(name: str) -> SqlExpr:
    return SqlExpr(f"`{name}`")


def _is_sql(*args) -> bool:
    return any(isinstance(a, SqlExpr) for a in args)


def _call(name: str, *args) -> SqlExpr:
    return SqlExpr(f"{name}({', '.join(sql(a) for a in args)})")


def sqrt(x):
    return _call("sqrt", x) if _is_sql(x) else F.sqrt(x)


def abs_(x):
    return _call("abs", x) if _is_sql(x) else F.abs(x)


def sin(x):
    return _call("sin", x) if _is_sql(x) else F.sin(x)


def cos(x):
    return _call("cos", x) if _is_sql(x) else F.cos(x)


def acos(x):
    return _call("acos", x) if _is_sql(x) else F.acos(x)


def _col(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def greatest(*xs):
    return _call("greatest", *xs) if _is_sql(*xs) else F.greatest(*[_col(x) for x in xs])


def least(*xs):
    return _call("least", *xs) if _is_sql(*xs) else F.least(*[_col(x) for x in xs])


def when(cond, then, otherwise):
    """``CASE WHEN cond THEN then ELSE otherwise END``; ``None`` is a NULL double."""
    if _is_sql(cond, then, otherwise):
        return SqlExpr(f"(CASE WHEN {sql(cond)} THEN {sql(then)} ELSE {sql(otherwise)} END)")
    then_col = F.lit(None).cast("double") if then is None else _col(then)
    other_col = F.lit(None).cast("double") if otherwise is None else _col(otherwise)
    return F.when(cond, then_col).otherwise(other_col)


def nullif_zero(x):
    """NULL where ``x`` is 0, else ``x``."""
    return _call("nullif", x, 0.0) if _is_sql(x) else F.nullif(x, F.lit(0.0))


def coalesce(x, default):
    return _call("coalesce", x, default) if _is_sql(x, default) else F.coalesce(_col(x), _col(default))


def to_column(x) -> Column:
    """A Column from either form."""
    if isinstance(x, SqlExpr):
        return F.expr(x.text)
    return _col(x)
