"""Caller-supplied Python functions applied as vectorised, typed UDFs."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def typed_udf(
    fn: Callable[..., object], return_type: T.DataType | str
) -> Callable[..., Column]:
    """Wrap a scalar Python function as an Arrow-batched UDF.

    ``fn`` takes one plain value per argument, of the column's own type, and
    returns one value of ``return_type``.  The JVM-Python exchange is batched
    even though ``fn`` itself is scalar.  A null argument gives a null result
    without calling ``fn``.  Native column expressions remain the fast path;
    this is for logic they cannot express.
    """

    def apply(*values: object) -> object:
        return None if any(value is None for value in values) else fn(*values)

    return F.udf(apply, return_type, useArrow=True)


def vectorized_udf(
    fn: Callable[..., pd.Series], return_type: T.DataType | str
) -> Callable[..., Column]:
    """Wrap a function of whole pandas Series as an Arrow-batched pandas UDF.

    ``fn`` receives one Series per argument for a whole batch and returns a
    Series of the same length, so NumPy does the per-row work; prefer it to
    :func:`typed_udf` whenever the logic can be written over arrays.
    """

    def apply(*series: pd.Series) -> pd.Series:
        return fn(*series)

    return F.pandas_udf(apply, returnType=return_type)
