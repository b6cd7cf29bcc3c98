"""A schema registry: versioned record schemas under subjects, each with an id.

The registry's state is a small table with the columns ``schema_id, subject,
version, schema_json, registered_at`` (one row per registered version).  It
is read once on the Spark driver (a subject has a handful of versions, so the
table is tiny and its size is checked) and handed to operators as plain
metadata; no operator looks schemas up per row.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketlane.functions.avro_schema import RecordSchema, parse_record_schema, same_schema

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("schema_id", T.LongType()),
        T.StructField("subject", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("schema_json", T.StringType()),
        T.StructField("registered_at", T.TimestampType()),
    ]
)

# A registry table larger than this is not a registry snapshot.
MAX_REGISTRY_ROWS = 100_000


@dataclass(frozen=True)
class RegisteredSchema:
    schema_id: int
    subject: str
    version: int
    schema_json: str

    @property
    def record(self) -> RecordSchema:
        return parse_record_schema(self.schema_json)


def subject_for(name: str, kind: str | None = "kafka") -> str:
    """``<name>-value`` for a topic (kind ``kafka`` in any case), else the name itself."""
    return f"{name}-value" if kind is not None and kind.lower() == "kafka" else name


class SchemaRegistry:
    """Subjects and their schema versions, with idempotent registration."""

    def __init__(self, entries: list[RegisteredSchema] | None = None):
        self._entries: list[RegisteredSchema] = []
        self._registered_at: dict[int, dt.datetime] = {}
        for e in entries or []:
            self._add(e)

    def _add(self, entry: RegisteredSchema) -> None:
        if any(e.subject == entry.subject and e.version == entry.version for e in self._entries):
            return
        self._entries.append(entry)

    @classmethod
    def from_table(cls, df: DataFrame) -> "SchemaRegistry":
        rows = df.select("schema_id", "subject", "version", "schema_json").limit(MAX_REGISTRY_ROWS + 1).collect()
        if len(rows) > MAX_REGISTRY_ROWS:
            raise ValueError("registry table is too large to be a schema snapshot")
        return cls([RegisteredSchema(int(r[0]), r[1], int(r[2]), r[3]) for r in rows])

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SchemaRegistry":
        return cls.from_table(spark.read.parquet(path))

    def subjects(self) -> list[str]:
        return sorted({e.subject for e in self._entries})

    def versions(self, subject: str) -> list[RegisteredSchema]:
        return sorted((e for e in self._entries if e.subject == subject), key=lambda e: e.version)

    def latest(self, subject: str) -> RegisteredSchema:
        versions = self.versions(subject)
        if not versions:
            raise KeyError(f"subject {subject!r} is not registered")
        return versions[-1]

    def version(self, subject: str, version: int) -> RegisteredSchema:
        for e in self.versions(subject):
            if e.version == version:
                return e
        raise KeyError(f"subject {subject!r} has no version {version}")

    def by_id(self, schema_id: int) -> RegisteredSchema:
        for e in self._entries:
            if e.schema_id == schema_id:
                return e
        raise KeyError(f"schema id {schema_id} is not registered")

    def schemas_by_id(self) -> dict[int, str]:
        """Every known id with its schema text (an id shared by subjects appears once)."""
        return {e.schema_id: e.schema_json for e in self._entries}

    def register(self, subject: str, schema_json: str, check_compatible: bool = False) -> int:
        """Register a schema under a subject and return its id.

        Registering a schema the subject already has returns the existing id.
        A schema already known under another subject keeps its id.  With
        ``check_compatible`` the new schema must be able to read data written
        under every earlier version of the subject.
        """
        for e in self.versions(subject):
            if same_schema(e.schema_json, schema_json):
                return e.schema_id
        if check_compatible:
            from marketlane.functions.avro_schema import check_resolvable

            reader = parse_record_schema(schema_json)
            for e in self.versions(subject):
                check_resolvable(e.record, reader)
        schema_id = next((e.schema_id for e in self._entries if same_schema(e.schema_json, schema_json)), None)
        if schema_id is None:
            schema_id = max((e.schema_id for e in self._entries), default=0) + 1
        version = max((e.version for e in self.versions(subject)), default=0) + 1
        entry = RegisteredSchema(schema_id, subject, version, schema_json)
        self._entries.append(entry)
        self._registered_at[schema_id] = dt.datetime.now(dt.timezone.utc)
        return schema_id

    def to_dataframe(self, spark: SparkSession) -> DataFrame:
        now = dt.datetime.now(dt.timezone.utc)
        rows = [
            (e.schema_id, e.subject, e.version, e.schema_json, self._registered_at.get(e.schema_id, now))
            for e in self._entries
        ]
        return spark.createDataFrame(rows, REGISTRY_SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the registry as a one-file table at a new path."""
        self.to_dataframe(spark).coalesce(1).write.parquet(path)
