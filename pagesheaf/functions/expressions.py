"""Helpers for composing column expressions."""

import json
from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import array, from_json, lit, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, regardless of how many times ``body`` references it."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def built_once(build: Callable[[], Column]) -> Callable[[], Column]:
    """Cache a large expression for the lifetime of the Spark application.

    Building one takes hundreds of JVM calls, which a streaming query would otherwise repeat for every micro-batch.
    """
    cached_build = lru_cache(maxsize=1)(lambda _context: build())
    return wraps(build)(lambda: cached_build(SparkContext.getOrCreate()))


def quoted(name: str) -> str:
    """Quote a column name from the input data so it can safely contain dots or backticks."""
    return "`{}`".format(name.replace("`", "``"))


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal from a single JSON string, avoiding one JVM call per element."""
    return from_json(lit(json.dumps(value)), data_type)
