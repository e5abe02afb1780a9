"""Lookups in the repeated key/value parameter list of analytics hits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def matching_params(params: Column, key: str) -> Column:
    return F.filter(params, lambda p: p["key"] == F.lit(key))


def event_param(params: Column, key: str, field: str = "int_value", on_repeat: str = "error") -> Column:
    """Value ``field`` of the parameter named ``key`` (exact, case-sensitive); NULL when absent.

    A hit holding the key twice makes the lookup ambiguous: with
    ``on_repeat='error'`` the query fails naming the key, with ``'first'`` the
    first entry wins.  Other keys may repeat freely.  Runs as a JVM higher-order
    function, with no explode, join or Python.
    """
    matches = matching_params(params, key)
    value = F.get(matches, 0)["value"][field]
    if on_repeat == "first":
        return value
    if on_repeat != "error":
        raise ValueError(f"on_repeat must be 'error' or 'first', not {on_repeat!r}")
    message = F.lit(f"parameter key '{key}' occurs more than once in one hit")
    return F.when(F.size(matches) > 1, F.raise_error(message)).otherwise(value)
