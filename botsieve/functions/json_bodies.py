"""Fallback parsing for potentially valid JSON that Spark's parser rejects.

Spark rejects duplicate keys and enforces limits on string length, number length and nesting
depth, even in fields that are not selected.
"""

import json
import math
from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Longer integer literals cannot fit in 64 bits.
_MAX_INTEGER_LENGTH = 20


def select_json_fields(text: Column, fields: Collection[str]) -> Column:
    """Re-serialize JSON with only the given fields, keeping the last value of duplicate keys.

    Returns null if the input is null or invalid JSON.
    """

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def prune_body(body: str | None) -> str | None:
        try:
            value = json.loads(
                body or "",
                object_pairs_hook=lambda pairs: {k: v for k, v in pairs if k in fields},
                parse_int=lambda digits: (
                    int(digits) if len(digits) <= _MAX_INTEGER_LENGTH else None
                ),
                parse_float=lambda digits: (
                    float(digits) if math.isfinite(float(digits)) else None
                ),
                parse_constant=reject_constant,
            )
            return json.dumps(value)
        except (ValueError, RecursionError):
            return None

    @F.arrow_udf("string")
    def prune_bodies(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [body and prune_body(body) for body in bodies.to_pylist()], pa.string()
        )

    return prune_bodies(text)
