"""Handling of valid JSON that exceeds Spark's parser limits on number length, key length or nesting depth."""

import json
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

# Text shorter than this cannot hit any of the parser limits.
MIN_LENGTH_EXCEEDING_LIMITS = 1000

_MAX_RETAINED_DEPTH = 2
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_TOKEN = re.compile(rf"({_STRING}|true|false|null|[][{{}}:,])|({_NUMBER})|[^ \t\n\r]")


def within_parser_limits(text: Column) -> Column:
    """Replace numbers with 0, containers more than two levels deep with ``[]``, and oversized keys with ``""``.

    Invalid JSON stays invalid or becomes null.
    """

    def simplify_batch(texts: pd.Series) -> pd.Series:
        return texts.map(_simplify_json, na_action="ignore")

    return pandas_udf(simplify_batch, "string")(text)


def _simplify_json(text: str) -> str | None:
    """Simplify JSON without recursion by validating and collapsing deeply nested containers, innermost first."""
    stack = [[]]
    for token, number in _TOKEN.findall(text):
        if not token and not number:
            return None
        if token in ("[", "{"):
            stack.append([])
        elif (
            token == ":"
            and stack[-1]
            and len(key := stack[-1][-1]) > MIN_LENGTH_EXCEEDING_LIMITS
        ):
            stack[-1][-1] = key[0] + key[-1]
        stack[-1].append(token or "0")
        if token in ("]", "}") and len(stack) > 1:
            container = " ".join(stack.pop())
            if len(stack) > _MAX_RETAINED_DEPTH and not _is_json(container):
                return None
            stack[-1].append("[]" if len(stack) > _MAX_RETAINED_DEPTH else container)
    return " ".join(stack[0]) if len(stack) == 1 else None


def _is_json(text: str) -> bool:
    try:
        json.loads(text)
    except ValueError:
        return False
    return True
