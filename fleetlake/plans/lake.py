"""Directory layout of a data lake under a single root folder."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql.types import LongType, StructType, TimestampType

from fleetlake.schemas import (
    BRONZE_SCHEMA,
    MESSAGE_SCHEMA,
    PARTITION_COLUMNS,
    SILVER_SCHEMA,
    build_schema,
)
from fleetlake.sources.layer import Layer


@dataclass(frozen=True)
class Lake:
    """Bronze, silver, gold and auxiliary folders under `root`, on any file system Spark supports.

    `locations` overrides the location of any folder, keyed by its relative path: "bronze",
    "silver", "gold", "reports", "archive", or a single report such as "gold/top_fastest". Bronze
    stores `message_schema` fields with their declared types and extra fields as JSON strings.
    Silver has a fixed schema.
    """

    spark: SparkSession
    root: str
    message_schema: StructType = MESSAGE_SCHEMA
    locations: Mapping[str, str] = field(default_factory=dict)

    def folder(self, *names: str) -> str:
        """Resolve the path of a lake folder, applying any `locations` override."""
        parts = [part for name in names for part in name.split("/")]
        base_paths = {"": self.root, **self.locations}
        depth = max(
            n for n in range(len(parts) + 1) if "/".join(parts[:n]) in base_paths
        )
        return "/".join(
            [str(base_paths["/".join(parts[:depth])]).rstrip("/"), *parts[depth:]]
        )

    @property
    def bronze(self) -> Layer:
        """All raw deliveries, with their arrival timestamps."""
        metadata_fields = [
            column
            for column in BRONZE_SCHEMA
            if column.name not in MESSAGE_SCHEMA.names
        ]
        return Layer(
            self.spark,
            self.folder("bronze"),
            StructType([*self.message_schema, *metadata_fields]),
        )

    @property
    def silver(self) -> Layer:
        """Cleaned messages."""
        return Layer(self.spark, self.folder("silver"), SILVER_SCHEMA)

    @property
    def first_deliveries(self) -> Layer:
        """Raw, deduplicated messages emitted by a stream."""
        return Layer(self.spark, self.folder("first_deliveries"), BRONZE_SCHEMA)

    @property
    def silver_distinct(self) -> Layer:
        """Cleaned, deduplicated messages, with their first arrival time and delivery count."""
        schema = build_schema(
            SILVER_SCHEMA, first_received_at=TimestampType(), copies=LongType()
        )
        return Layer(self.spark, self.folder("silver_distinct"), schema)

    @property
    def archive(self) -> Layer:
        """Bronze rows past the retention period."""
        return Layer(self.spark, self.folder("archive"), self.bronze.schema)

    @property
    def expired_states(self) -> Layer:
        """Each vehicle's last-state records from expired silver rows, stored with a null date."""
        column_names = (
            "vin",
            "timestamp",
            "front_left_door_state",
            "wipers_state",
            *PARTITION_COLUMNS,
        )
        schema = StructType([SILVER_SCHEMA[name] for name in column_names])
        return Layer(self.spark, self.folder("tables", "expired_states"), schema)

    @property
    def held_out(self) -> Layer:
        """Cleaned messages that a stream excluded from silver because of a purge policy."""
        return Layer(self.spark, self.folder("quarantine", "held_out"), SILVER_SCHEMA)
