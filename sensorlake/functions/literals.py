"""Array literals with one element per sensor."""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def array_literal(values: Sequence | np.ndarray, element_type: str) -> Column:
    """Build an array literal, sent to the JVM in one call (``lit`` makes one per element)."""
    return from_json(
        lit(json.dumps(np.asarray(values).tolist())), f"array<{element_type}>"
    )


def positions(width: int) -> Column:
    """Return the index array ``[0, 1, ..., width - 1]``, which is empty if ``width`` is 0."""
    return array_literal(range(width), "int")
