"""Simplify well-formed JSON to fit the limits of Spark's parser.

The parser rejects values nested 1,000 levels deep, 1,000-digit numbers and very long keys or
strings, even though they are valid JSON and may occur only in a field that is never read.
"""

import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_BRACKETS = 500
_MAX_NUMBER_LENGTH = 300
_MAX_TEXT_LENGTH = 40_000
_MAX_STRING_LENGTH = 2_000

_TOKEN = re.compile(
    r"""(?P<s>"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")
    | (?P<v>-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null)
    | [^ \t\n\r]""",
    re.VERBOSE,
)

# Matches an array or object whose strings are replaced by "s" and other values by "v".
_FLAT_CONTAINER = re.compile(r"\[(?:[sv](?:,[sv])*+)?\]|\{(?:s:[sv](?:,s:[sv])*+)?\}")


def simplify_if_oversized(text: Column) -> Column:
    """Apply :func:`simplify_json` to values that may exceed a limit. Others stay in the JVM."""

    def simplify_batch(texts: pa.Array) -> pa.Array:
        if texts.null_count == len(texts):
            return texts
        return pa.array(
            [text and simplify_json(text) for text in texts.to_pylist()], pa.string()
        )

    bracket_count = F.regexp_count(text, F.lit(r"[\[{]"))
    may_exceed_limit = (F.octet_length(text) > _MAX_NUMBER_LENGTH + _MAX_BRACKETS) & (
        (F.octet_length(text) > _MAX_TEXT_LENGTH)
        | (bracket_count > _MAX_BRACKETS)
        | text.rlike(f"(?<![0-9])[0-9]{{{_MAX_NUMBER_LENGTH}}}")
    )
    return F.coalesce(
        F.arrow_udf(simplify_batch, "string")(F.when(may_exceed_limit, text)), text
    )


def simplify_json(text: str) -> str | None:
    """Empty a JSON object's nested containers and shorten its long strings and numbers.

    Fields keep their types, numbers keep their value as a double, and strings too long for any
    field remain too long. Returns ``None`` unless ``text`` is exactly one well-formed object.
    """
    stack: list[list[str]] = [[]]
    output_tokens = []
    for match in _TOKEN.finditer(text):
        token = match[0]
        if len(stack) <= 2 + (token in ("]", "}")):
            output_tokens.append(
                _shorten_token(token) if len(token) > _MAX_NUMBER_LENGTH else token
            )
        if token in ("[", "{"):
            stack.append([token])
        elif token in ("]", "}"):
            if not _FLAT_CONTAINER.fullmatch("".join(stack.pop()) + token):
                return None
            stack[-1].append("v")
        elif match.lastgroup or token in (":", ","):
            stack[-1].append(match.lastgroup or token)
        else:
            return None
    return (
        "".join(output_tokens) if stack == [["v"]] and output_tokens[0] == "{" else None
    )


def _shorten_token(token: str) -> str:
    if token.startswith('"'):
        return json.dumps(json.loads(token)[:_MAX_STRING_LENGTH])
    return repr(float(token)).replace("inf", "1e999")
