"""Column expressions: text cleaning, lenient casts, labels and keyed hashing."""

from revscope.functions.casts import lenient_float, lenient_int, parse_timestamp
from revscope.functions.keys import in_keyed_share, keyed_fraction_bound
from revscope.functions.sentiment import sentiment
from revscope.functions.text import cleans_to_empty, normalize

__all__ = [
    "lenient_float", "lenient_int", "parse_timestamp", "in_keyed_share",
    "keyed_fraction_bound", "sentiment", "cleans_to_empty", "normalize",
]
