"""Lookup arrays embedded in the query plan as a single literal."""

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal_array(values: Sequence[Any], element_type: str) -> Column:
    """Build an array literal of numbers, dates, strings or structs of these (passed as dicts).

    Catalyst constant-folds the JSON into one literal. The values reach the JVM in one call
    regardless of array length, whereas ``F.array`` needs several calls per element.
    """
    return F.from_json(
        F.lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )
