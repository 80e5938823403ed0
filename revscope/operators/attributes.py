"""Ratings by business attribute.

Exports hold attribute values as Python literals in text, such as u'free',
True or {'garage': False, 'lot': True}.
"""

import ast
import warnings
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revscope.operators.prepare import open_businesses

ENTRIES = T.ArrayType(T.StructType([T.StructField("attribute", T.StringType()), T.StructField("value", T.StringType())]))


def _entries(name: str, node: ast.expr, text: str, written: str) -> Iterator[tuple[str, str]]:
    if isinstance(node, ast.Dict):
        for key, value in zip(node.keys, node.values):
            inner = key.value if isinstance(key, ast.Constant) and isinstance(key.value, str) else ast.get_source_segment(text, key)
            yield from _entries(f"{name}.{inner}", value, text, ast.get_source_segment(text, value))
    elif not isinstance(node, ast.Constant) or node.value is not None:
        yield name, node.value if isinstance(node, ast.Constant) and isinstance(node.value, str) else written


@lru_cache(maxsize=10_000)
def literal_entries(name: str, text: str) -> list[tuple[str, str]]:
    """The (attribute, value) entries that an attribute's text holds.

    A string literal stands for its content, other literals and texts that are
    no literal for themselves without white space around them. Dictionaries are
    taken apart, at any depth; of a repeated key the last value counts. None
    and empty values give no entry.
    """
    text = text.strip()
    try:
        with warnings.catch_warnings():
            warnings.simplefilter("ignore", SyntaxWarning)
            ast.literal_eval(text)
            found = dict(_entries(name, ast.parse(text, mode="eval").body, text, text))
        "".join([*found, *found.values()]).encode()
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        found = {name: text}
    return [(attribute, value) for attribute, value in found.items() if value]


@F.pandas_udf(ENTRIES)
def _attribute_values(names: pd.Series, texts: pd.Series) -> pd.Series:
    """Each business's different entries."""
    return pd.Series([[{"attribute": a, "value": v} for a, v in dict.fromkeys(
        entry for name, text in zip(of, values) if text is not None for entry in literal_entries(name, text))]
        for of, values in zip(names, texts)], dtype=object)


def attribute_ratings(businesses: DataFrame) -> DataFrame:
    """(attribute, value, businesses, mean_stars) over open businesses with finite stars, repeated records once.

    Entries of dictionaries are named like BusinessParking.garage.
    """
    stars = F.col("stars").cast("double")
    rated = (open_businesses(businesses).where((F.abs(stars) < float("inf")) & ~F.isnan(stars) & F.col("attributes").isNotNull())
             .select("business_id", stars.alias("stars"), "attributes").dropDuplicates(["business_id"]))
    entries = rated.select("stars", F.inline(_attribute_values(F.map_keys("attributes"), F.map_values("attributes"))))
    return entries.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("businesses"), F.avg("stars").alias("mean_stars"))
