"""Read and write the warehouse tables in a relational database over JDBC.

Spark's JDBC writer only supports inserts. To upsert, executors insert into a short-lived staging
table, where a trigger or rule turns each row into an update or insert on the target table. Rows
are never funnelled through a single process, and task retries are idempotent.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field, replace

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from quadrangle.operators.validation import rule_violation_conditions
from quadrangle.schema import TableSpec
from quadrangle.sources.scratch import is_local_mode

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.quadrangle.jdbc."
TRANSACTION_ROWS = 500
# Backoff in seconds before each retry of a deadlocked write.
RETRY_DELAYS = (0.25, 0.5, 1, 2, 4, 8, 16)

# Embedded Derby: disable the log file, check for deadlocks after two seconds instead of twenty,
# and disable background statistics collection, which would cause triggers to be recompiled.
EMBEDDED_SETTINGS = {
    "derby.stream.error.method": "java.io.Writer.nullWriter",
    "derby.locks.deadlockTimeout": "2",
    "derby.storage.indexStats.auto": "false",
}


class PostgresDialect:
    text_type = "text"
    rename = "ALTER TABLE {old} RENAME TO {new}"

    @staticmethod
    def upsert_on_insert(staging_table: str, spec: TableSpec) -> list[str]:
        set_clause = ", ".join(
            f'"{name}" = EXCLUDED."{name}"' for name in _non_key_columns(spec)
        )
        return [
            f"CREATE RULE {staging_table}_upsert AS ON INSERT TO {staging_table} DO INSTEAD "
            f"INSERT INTO {spec.name} VALUES (NEW.*) "
            f"ON CONFLICT ({_quote_identifiers(spec.key)}) DO UPDATE SET {set_clause}"
        ]


class DerbyDialect:
    text_type = "clob"
    rename = "RENAME TABLE {old} TO {new}"

    @staticmethod
    def upsert_on_insert(staging_table: str, spec: TableSpec) -> list[str]:
        on_insert = (
            f"AFTER INSERT ON {staging_table} REFERENCING NEW AS incoming FOR EACH ROW"
        )
        key_matches = " AND ".join(f'"{name}" = incoming."{name}"' for name in spec.key)
        is_new = f"NOT EXISTS (SELECT 1 FROM {spec.name} WHERE {key_matches})"
        set_clause = ", ".join(
            f'"{name}" = incoming."{name}"' for name in _non_key_columns(spec)
        )
        values = ", ".join(f'incoming."{name}"' for name in spec.names)
        return [
            f"CREATE TRIGGER {staging_table}_update {on_insert} "
            f"UPDATE {spec.name} SET {set_clause} WHERE {key_matches}",
            f"CREATE TRIGGER {staging_table}_insert {on_insert} "
            f'WHEN (incoming."unitid" IS NOT NULL AND {is_new}) '
            f"INSERT INTO {spec.name} VALUES ({values})",
            # Precompile the triggers with a no-op row so that tasks don't all compile them at once.
            f'INSERT INTO {staging_table} ("unitid") VALUES (NULL)',
        ]


DIALECTS = {"postgresql": PostgresDialect, "derby": DerbyDialect}


def _quote_identifiers(names) -> str:
    return ", ".join(f'"{name}"' for name in names)


def _non_key_columns(spec: TableSpec) -> list[str]:
    return [name for name in spec.names if name not in spec.key]


@dataclass(frozen=True)
class Database:
    """A JDBC database client. ``properties`` holds credentials and other connection settings.

    At most ``connections`` tasks connect concurrently. Connection errors propagate to the caller.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> Database:
        """Create a client from ``spark.quadrangle.jdbc.url``, ``.user`` and ``.password``."""
        settings = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        if "url" not in settings:
            raise RuntimeError(
                f"set {SETTINGS_PREFIX}url to a database that all executors reach"
            )
        return cls(spark, settings.pop("url"), settings)

    @classmethod
    def for_rehearsal(cls, spark: SparkSession) -> Database:
        """Return the session's configured database, falling back to a new in-memory Derby one.

        An embedded database is visible only to its own process, so the fallback needs local mode.
        """
        if spark.conf.get(f"{SETTINGS_PREFIX}url", None) or not is_local_mode(spark):
            return cls.from_session(spark)
        for name, value in EMBEDDED_SETTINGS.items():
            spark._jvm.System.setProperty(name, value)
        return cls(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")

    def has_table(self, spec: TableSpec) -> bool:
        with closing(self._connect()) as connection:
            metadata = connection.getMetaData()
            name = (
                spec.name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else spec.name
            )
            return metadata.getTables(None, connection.getSchema(), name, None).next()

    def create_table(
        self, spec: TableSpec, df: DataFrame, with_foreign_key: bool = False
    ) -> None:
        """Create a table from ``df`` with its primary key, constraints and optional foreign key.

        The table is loaded under a temporary name, so it is never visible partially loaded.
        """
        temp_spec = replace(spec, name=f"draft_{uuid.uuid4().hex}")
        primary_key = f"PRIMARY KEY ({_quote_identifiers(spec.key)})"
        self.execute(
            f"CREATE TABLE {temp_spec.name} ({self._columns(spec)}, {primary_key})"
        )
        constraints = [
            f"CHECK (NOT ({violation}))"
            for column in spec.columns
            for rule, violation in rule_violation_conditions(
                column, f'"{column.name}"'
            ).items()
            if rule != "required"
        ]
        if with_foreign_key and spec.parent:
            constraints.append(
                f'FOREIGN KEY ("unitid") REFERENCES {spec.parent} ON DELETE CASCADE'
            )
        try:
            self.upsert(temp_spec, df)
            self.execute(
                self._dialect.rename.format(old=temp_spec.name, new=spec.name),
                *(
                    f"ALTER TABLE {spec.name} ADD {constraint}"
                    for constraint in constraints
                ),
            )
        finally:
            if self.has_table(temp_spec):
                self.execute(f"DROP TABLE {temp_spec.name}")

    def upsert(self, spec: TableSpec, df: DataFrame) -> None:
        """Upsert whole rows from ``df``, at most 500 per transaction. Keys must be unique.

        No two tasks share a key, but a database can still deadlock on its own catalog, as Derby
        does when several tasks recompile a trigger. Deadlocks are retried with exponential backoff.
        """
        for delay in RETRY_DELAYS:
            try:
                return self._send(spec, df)
            except Py4JJavaError as error:
                if "deadlock" not in str(error):
                    raise
            log.warning(
                "deadlock while writing %s; trying again in %s s", spec.name, delay
            )
            time.sleep(delay)
        return self._send(spec, df)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table in parallel by ``unitid`` range and cast columns to their declared types."""
        reader = self.spark.read
        properties = dict(self.properties)
        bounds_query = f'(SELECT MIN("unitid") AS low, MAX("unitid") AS high FROM {spec.name}) AS ids'
        low, high = reader.jdbc(self.url, bounds_query, properties=properties).first()
        df = reader.jdbc(
            self.url,
            spec.name,
            "unitid",
            low or 0,
            high or 0,
            self.connections,
            None,
            properties,
        )
        casts = [
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in spec.types.items()
        ]
        return df.selectExpr(*casts)

    def execute(self, *statements: str) -> None:
        """Execute statements in a single transaction."""
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            finally:
                connection.rollback()

    def _send(self, spec: TableSpec, df: DataFrame) -> None:
        staging_table = f"intake_{uuid.uuid4().hex}"
        self.execute(
            f"CREATE TABLE {staging_table} ({self._columns(spec, strict=False)})"
        )
        try:
            self.execute(*self._dialect.upsert_on_insert(staging_table, spec))
            # With no isolation level, Spark commits every batch instead of once per task.
            options = {"batchsize": str(TRANSACTION_ROWS), "isolationLevel": "NONE"}
            partitioned_df = df.select(*spec.names).repartition(
                self.connections, "unitid"
            )
            partitioned_df.write.jdbc(
                self.url, staging_table, "append", {**self.properties, **options}
            )
        finally:
            self.execute(f"DROP TABLE {staging_table}")

    @property
    def _dialect(self):
        subprotocol = self.url.removeprefix("jdbc:").partition(":")[0]
        if subprotocol not in DIALECTS:
            raise ValueError(
                f"cannot write to {subprotocol!r}; supported are {', '.join(DIALECTS)}"
            )
        return DIALECTS[subprotocol]

    def _connect(self):
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.update(self.properties)
        return java.sql.DriverManager.getConnection(self.url, properties)

    def _columns(self, spec: TableSpec, strict: bool = True) -> str:
        types = {"string": self._dialect.text_type, "float": "real"}
        return ", ".join(
            f'"{c.name}" {types.get(c.data_type, c.data_type)}'
            + (" NOT NULL" if strict and c.required else "")
            for c in spec.columns
        )
