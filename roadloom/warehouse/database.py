"""The star schema in a relational database, accessed over JDBC."""

import logging
import math
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadloom.sources.storage import is_local_mode
from roadloom.sources.versioned import LoadId
from roadloom.warehouse.constraints import conform_to_schema
from roadloom.warehouse.model import DIM_LOCATION, Field, Table

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.roadloom.warehouse."

_WRITE_ATTEMPTS = 3
_DERBY_LOG = "derby.stream.error.method"

_SQL_TYPES = {
    "smallint": "SMALLINT",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE PRECISION",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp": "TIMESTAMP WITH TIME ZONE",
    "string": "TEXT",
}

# Tracks the surrogate key range assigned to each fact load and whether the load completed.
_LOAD_LEDGER = Table(
    "load_ledger",
    (
        Field("attempt_id", "string", required=True, width=32),
        Field("fact_table", "string", required=True, width=100),
        Field("writer", "string", required=True, width=2000),
        Field("load_number", "bigint", required=True),
        Field("first_key", "bigint", required=True),
        Field("last_key", "bigint", required=True),
        Field("is_finished", "boolean", required=True),
    ),
)


class _Transaction:
    """Executes control statements. Table data always goes through Spark's JDBC reader and writer."""

    def __init__(self, connection):
        self._connection = connection

    def run(self, statement: str, *parameters: str | int):
        """Execute a statement and return the first value of its result, if it has one."""
        prepared = self._connection.prepareStatement(statement)
        try:
            for index, parameter in enumerate(parameters, start=1):
                prepared.setObject(index, parameter)
            if not prepared.execute():
                return None
            result = prepared.getResultSet()
            return result.getObject(1) if result.next() else None
        finally:
            prepared.close()

    def has_table(self, table_name: str) -> bool:
        """Return whether the table exists in the connection's schema."""
        metadata = self._connection.getMetaData()
        stored_name = (
            table_name.upper() if metadata.storesUpperCaseIdentifiers() else table_name
        )
        tables = metadata.getTables(
            None, self._connection.getSchema(), stored_name, None
        )
        try:
            return tables.next()
        finally:
            tables.close()


@dataclass(frozen=True)
class DatabaseWarehouse:
    """A `Warehouse` backed by PostgreSQL or Derby.

    `options` are Spark JDBC options such as `user`, `password` and `driver`. `column_types` overrides
    the SQL type of columns by name, for example to store `geom` as a PostGIS geometry.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8
    column_types: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "DatabaseWarehouse | None":
        """Create a warehouse from the session's `spark.roadloom.warehouse.*` settings; return None if no URL is set."""
        names = ("url", "user", "password", "driver", "maxConnections", "geometryType")
        settings = {
            name: value
            for name in names
            if (value := spark.conf.get(SETTINGS_PREFIX + name, None))
        }
        url = settings.pop("url", None)
        max_connections = int(settings.pop("maxConnections", cls.max_connections))
        column_types = (
            {"geom": settings.pop("geometryType")} if "geometryType" in settings else {}
        )
        return cls(spark, url, settings, max_connections, column_types) if url else None

    @classmethod
    @contextmanager
    def in_process(cls, spark: SparkSession) -> Iterator["DatabaseWarehouse"]:
        """Create an in-memory Derby database and drop it on exit. Requires Spark local mode."""
        if not is_local_mode(spark):
            raise ValueError(
                f"set {SETTINGS_PREFIX}url: executors cannot reach a database inside this process"
            )
        java = spark._jvm.java
        if not java.lang.System.getProperty(_DERBY_LOG):
            java.lang.System.setProperty(
                _DERBY_LOG, "java.io.OutputStream.nullOutputStream"
            )
        url = f"jdbc:derby:memory:roadloom_{uuid.uuid4().hex}"
        java.sql.DriverManager.getConnection(f"{url};create=true").close()
        try:
            yield cls(spark, url)
        finally:
            # Derby reports a successful drop as an exception.
            with suppress(Py4JJavaError):
                java.sql.DriverManager.getConnection(f"{url};drop=true")

    def create_statement(self, table: Table, table_name: str | None = None) -> str:
        """Return the table's DDL, including defaults and NOT NULL, CHECK, unique and foreign key constraints."""
        definitions = [
            f'"{f.name}" {self._sql_type(f)}{_column_constraints_sql(f)}'
            for f in table.fields
        ]
        definitions += [
            f'PRIMARY KEY ("{table.key}")',
            *(f"UNIQUE ({_quote_columns(key)})" for key in table.unique),
        ]
        # Defer foreign key checks until commit so that a dimension can be replaced within one transaction.
        definitions += [
            f'FOREIGN KEY ("{f.name}") REFERENCES {f.parent.name} ("{f.parent.key}") DEFERRABLE INITIALLY DEFERRED'
            for f in table.fields
            if f.parent
        ]
        return f"CREATE TABLE {table_name or table.name} ({', '.join(definitions)})"

    def create(self, table: Table) -> None:
        with self._transaction() as txn:
            for required_table in (_LOAD_LEDGER, table):
                if not txn.has_table(required_table.name):
                    txn.run(self.create_statement(required_table))

    def read(self, table: Table) -> DataFrame:
        """Read the table in parallel by key range, with predicate pushdown and column pruning."""
        partition_options = {
            "partitionColumn": table.key,
            "lowerBound": 0,
            "upperBound": max(self.last_key(table), 0),
        }
        reader = self.spark.read.format("jdbc").options(
            **self._spark_options(table.name), **partition_options
        )
        return reader.option(
            "customSchema", ", ".join(f"`{f.name}` {f.kind}" for f in table.fields)
        ).load()

    def insert(self, table: Table, df: DataFrame) -> None:
        """Insert rows after deduplicating on each unique key, keeping the row that lookups would select."""
        sort_order = (
            [F.desc("is_current"), F.desc(table.key)]
            if table is DIM_LOCATION
            else [table.key]
        )
        for key in table.unique:
            row_number = F.row_number().over(
                Window.partitionBy(*key).orderBy(*sort_order)
            )
            df = df.withColumn("_place", row_number).filter("_place = 1")
        self._write(conform_to_schema(df, table), table.name)

    def replace(self, table: Table, df: DataFrame) -> None:
        self._swap_in(table, df, "")

    def upsert(self, table: Table, df: DataFrame) -> None:
        self._swap_in(
            table, df, f'WHERE "{table.key}" IN (SELECT "{table.key}" FROM {{staging}})'
        )

    def _swap_in(
        self, table: Table, df: DataFrame, delete_filter: str, ledger_entry: tuple = ()
    ) -> None:
        staging = f"staging_{uuid.uuid4().hex}"
        columns = _quote_columns(table.schema.names)
        self._run(self.create_statement(table, staging))
        try:
            self._write(conform_to_schema(df, table), staging)
            with self._transaction() as txn:
                txn.run(
                    f"DELETE FROM {table.name} {delete_filter.format(staging=staging)}"
                )
                txn.run(
                    f"INSERT INTO {table.name} ({columns}) SELECT {columns} FROM {staging}"
                )
                if ledger_entry:
                    txn.run(
                        "INSERT INTO load_ledger VALUES (?, ?, ?, ?, ?, ?, TRUE)",
                        *ledger_entry,
                    )
        finally:
            self._run(f"DROP TABLE {staging}")

    def last_key(self, table: Table) -> int:
        return self._run(f'SELECT MAX("{table.key}") FROM {table.name}') or 0

    def has_load(self, table: Table, load_id: LoadId) -> bool:
        query = 'SELECT MAX("load_number") FROM load_ledger WHERE "fact_table" = ? AND "writer" = ? AND "is_finished"'
        latest_load_number = self._run(query, table.name, load_id.writer)
        return latest_load_number is not None and latest_load_number >= load_id.number

    def append(
        self,
        table: Table,
        df: DataFrame,
        load_id: LoadId,
        key_range: range,
        replace_date_keys: Collection[int] = (),
    ) -> None:
        """Append facts with retries. Tasks commit independently, so each attempt first deletes any partial load.

        This also handles a task that is retried after committing, which violates the primary key.
        Replacement facts would conflict with existing rows on the unique key, so they are staged and swapped in.
        """
        ledger_entry = (
            table.name,
            load_id.writer,
            load_id.number,
            key_range.start,
            key_range.stop - 1,
        )
        if replace_date_keys:
            date_keys_sql = ", ".join(
                str(int(date_key)) for date_key in replace_date_keys
            )
            self._swap_in(
                table,
                df,
                f'WHERE "date_key" IN ({date_keys_sql})',
                (uuid.uuid4().hex, *ledger_entry),
            )
            return
        for attempts_left in reversed(range(_WRITE_ATTEMPTS)):
            attempt_id = uuid.uuid4().hex
            self.undo_unfinished(table)
            self._run(
                "INSERT INTO load_ledger VALUES (?, ?, ?, ?, ?, ?, FALSE)",
                attempt_id,
                *ledger_entry,
            )
            try:
                self._write(conform_to_schema(df, table), table.name)
            except Py4JJavaError:
                if not attempts_left:
                    raise
                log.warning(
                    "load %s into %s failed and is tried again", load_id, table.name
                )
            else:
                break
        self._run(
            'UPDATE load_ledger SET "is_finished" = TRUE WHERE "attempt_id" = ?',
            attempt_id,
        )

    def undo_unfinished(self, table: Table) -> None:
        unfinished_sql = 'FROM load_ledger WHERE "fact_table" = ? AND NOT "is_finished"'
        with self._transaction() as txn:
            first_key, last_key = (
                txn.run(f'SELECT "{bound}_key" {unfinished_sql}', table.name)
                for bound in ("first", "last")
            )
            if first_key is not None:
                txn.run(
                    f'DELETE FROM {table.name} WHERE "{table.key}" BETWEEN ? AND ?',
                    first_key,
                    last_key,
                )
                txn.run(f"DELETE {unfinished_sql}", table.name)

    @property
    def finite_only(self) -> bool:
        """Whether doubles must be finite. Derby does not support NaN or infinity."""
        return self._is_derby

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _sql_type(self, column: Field) -> str:
        if column.name in self.column_types:
            return self.column_types[column.name]
        if self._is_derby:
            if column.kind == "timestamp":
                return "TIMESTAMP"
            if column.kind == "string":
                # Derby measures length in UTF-16 code units and accepts Spark's null strings only in CLOB columns.
                size = f"({2 * column.width})" if column.width else ""
                return f"VARCHAR{size}" if column.required and size else f"CLOB{size}"
        return f"VARCHAR({column.width})" if column.width else _SQL_TYPES[column.kind]

    def _spark_options(self, table_name: str) -> dict:
        tuning_options = {
            "numPartitions": self.max_connections,
            "batchsize": 10_000,
            "fetchsize": 10_000,
        }
        return {
            "url": self.url,
            "dbtable": table_name,
            **tuning_options,
            **self.options,
        }

    def _write(self, df: DataFrame, table_name: str) -> None:
        if self._is_derby:
            # Facts with NaN or infinity are already quarantined. For locations, these values mean missing coordinates.
            double_columns = [
                column for column, dtype in df.dtypes if dtype == "double"
            ]
            df = df.withColumns(
                {
                    column: F.when(F.abs(column) < math.inf, F.col(column))
                    for column in double_columns
                }
            )
            # Concurrent writers would deadlock on a unique index with a nullable column.
            df = df.coalesce(1)
        df.write.format("jdbc").options(**self._spark_options(table_name)).mode(
            "append"
        ).save()

    def _run(self, statement: str, *parameters: str | int):
        with self._transaction() as txn:
            return txn.run(statement, *parameters)

    @contextmanager
    def _transaction(self) -> Iterator[_Transaction]:
        java = self.spark._jvm.java
        if driver_class := self.options.get("driver"):
            # DriverManager cannot find a driver loaded via `--packages` or `--jars` until Spark has registered it.
            self.spark._jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                driver_class
            )
        properties = java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield _Transaction(connection)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def _quote_columns(columns: Collection[str]) -> str:
    return ", ".join(f'"{name}"' for name in columns)


def _column_constraints_sql(column: Field) -> str:
    default = (
        "CURRENT_TIMESTAMP" if callable(column.default) else str(column.default).upper()
    )
    clauses = {
        f" DEFAULT {default}": column.default is not None,
        " NOT NULL": column.required,
        f' CHECK ("{column.name}" IN ({", ".join(map(str, column.allowed or ()))}))': column.allowed,
    }
    return "".join(clause for clause, applies in clauses.items() if applies)
