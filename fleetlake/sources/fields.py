"""Map undeclared message fields to columns in a lake layer."""

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode
from pyspark.sql.types import StructField

from fleetlake.schemas import undeclared_field
from fleetlake.sources.files import Journal
from fleetlake.sources.layer import Layer

# A feed with more undeclared fields is treated as malformed or malicious and rejected entirely.
MAX_FURTHER_FIELDS = 1000


def register_fields(layer: Layer, keys_df: DataFrame) -> list[StructField]:
    """Assign a stable column to each distinct JSON key in the `keys` array column of `keys_df`.

    `firmware` maps to `firmware_raw`, reserving the original name for a future typed column.
    Spark column names are case-insensitive, so keys that collide or are not simple identifiers
    get a numbered name. The mapping is persisted in the layer's field journal.
    """
    distinct_keys_df = (
        keys_df.select(explode("keys")).distinct().limit(MAX_FURTHER_FIELDS + 1)
    )
    incoming_keys = sorted(key for (key,) in distinct_keys_df.collect())
    journal = Journal(layer.spark, f"{layer.path}/_fields")
    column_map = journal.latest() or {}
    new_keys = [key for key in incoming_keys if key not in column_map]
    if len(column_map) + len(new_keys) > MAX_FURTHER_FIELDS:
        raise ValueError(
            f"the feed has more than {MAX_FURTHER_FIELDS} undeclared fields"
        )
    for key in new_keys:
        used_names = {
            name.lower() for name in [*layer.schema.names, *column_map.values()]
        }
        stem = (
            key
            if re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", key)
            else f"field_{len(column_map)}"
        )
        while f"{stem}_raw".lower() in used_names:
            stem += f"_{len(column_map)}"
        column_map[key] = f"{stem}_raw"
    if new_keys:
        journal.add(column_map)
    return [undeclared_field(column_map[key], key) for key in incoming_keys]
