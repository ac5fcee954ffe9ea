"""Relational database tables accessed over JDBC."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from functools import partial

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType

from haulmetry.schemas import validate_schema
from haulmetry.sources.scratch import materialize, scratch_scope
from haulmetry.sources.tables import BatchId, Table

COMMIT_LOG_TABLE = "haulmetry_batches"
MAX_STAGING_ATTEMPTS = 3
DEFAULT_OPTIONS = {"numPartitions": "16", "batchsize": "10000", "fetchsize": "10000"}


class JdbcTable(Table):
    """A database table with exactly-once batch writes.

    Spark's JDBC writer commits per task, so a crash or task retry can leave partial writes or duplicate
    rows. Executors therefore load a staging table in parallel. Once its row count is verified, a single
    transaction copies the rows into the target table and records the batch in the commit log.

    ``options`` are passed to Spark's JDBC source. They include credentials and TLS settings, and
    ``numPartitions`` caps the number of connections. Reads are range-partitioned on the numeric column
    ``split_on``, which defaults to the first integer column.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str,
        options: Mapping[str, str] | None = None,
        split_on: str | None = None,
    ):
        self.spark = spark
        self.url = url
        self.name = name
        self.options = {**DEFAULT_OPTIONS, **(options or {})}
        self.split_on = split_on

    def exists(self) -> bool:
        return self._has_table(self.name)

    def read(self) -> DataFrame:
        reader = self.spark.read.format("jdbc").options(
            url=self.url, dbtable=self.name, **self.options
        )
        integer_columns = (
            field.name
            for field in reader.load().schema
            if isinstance(field.dataType, IntegralType)
        )
        if partition_column := self.split_on or next(integer_columns, None):
            quoted_column = self._quoted(partition_column)
            lower, upper = self._first_row(
                f"SELECT MIN({quoted_column}), MAX({quoted_column}) FROM {self.name}"
            )
            if lower is not None:
                reader = reader.options(
                    partitionColumn=partition_column, lowerBound=lower, upperBound=upper
                )
        return reader.load()

    def last_batch(self, writer_id: str) -> int | None:
        if not self._has_table(COMMIT_LOG_TABLE):
            return None
        query = f"SELECT MAX(batch_no) FROM {COMMIT_LOG_TABLE} WHERE table_name = ? AND writer_id = ?"
        return self._first_row(query, self.name, writer_id)[0]

    def append(self, rows: DataFrame, batch_id: BatchId | None = None) -> None:
        self._write(rows, batch_id, displaced=None)

    def replace(self, rows: DataFrame) -> None:
        self._write(rows, None, displaced=lambda staging_table: "1 = 1")

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], batch_id: BatchId | None = None
    ) -> None:
        self._write(rows, batch_id, displaced=partial(self._has_staged_key, keys))

    def remove(self, rows: DataFrame, keys: Sequence[str]) -> None:
        with self._staged(
            rows.select(*keys)
        ) as staging_table, self._transaction() as connection:
            _execute(
                connection,
                f"DELETE FROM {self.name} WHERE {self._has_staged_key(keys, staging_table)}",
            )

    def _has_staged_key(self, keys: Sequence[str], staging_table: str) -> str:
        join_condition = " AND ".join(
            f"staged.{key} = {self.name}.{key}" for key in map(self._quoted, keys)
        )
        return f"EXISTS (SELECT 1 FROM {staging_table} staged WHERE {join_condition})"

    def _write(
        self,
        rows: DataFrame,
        batch_id: BatchId | None,
        displaced: Callable[[str], str] | None,
    ) -> None:
        """Write ``rows``. ``displaced`` maps the staging table name to a SQL predicate for the rows to delete first."""
        if self.holds(batch_id):
            return
        self._prepare_tables(rows)
        columns = ", ".join(map(self._quoted, rows.columns))
        with self._staged(rows) as staging_table, self._transaction() as connection:
            if displaced:
                _execute(
                    connection,
                    f"DELETE FROM {self.name} WHERE {displaced(staging_table)}",
                )
            _execute(
                connection,
                f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {staging_table}",
            )
            if batch_id:
                log_key = self.name, batch_id.writer
                _execute(
                    connection,
                    f"DELETE FROM {COMMIT_LOG_TABLE} WHERE table_name = ? AND writer_id = ?",
                    *log_key,
                )
                _execute(
                    connection,
                    f"INSERT INTO {COMMIT_LOG_TABLE} VALUES (?, ?, {int(batch_id.number)})",
                    *log_key,
                )

    def _prepare_tables(self, rows: DataFrame) -> None:
        if self.exists():
            target_df = self.spark.read.jdbc(
                self.url, self.name, properties=self.options
            )
            validate_schema(rows.schema, target_df.schema, self.name)
        else:
            rows.limit(0).write.jdbc(self.url, self.name, properties=self.options)
        if not self._has_table(COMMIT_LOG_TABLE):
            with self._transaction() as connection:
                columns = (
                    "table_name VARCHAR(255), writer_id VARCHAR(1024), batch_no BIGINT"
                )
                _execute(connection, f"CREATE TABLE {COMMIT_LOG_TABLE} ({columns})")

    @contextmanager
    def _staged(self, rows: DataFrame) -> Iterator[str]:
        """Yield the name of a new staging table containing exactly ``rows``, and drop the table on exit."""
        staging_table = f"haulmetry_stage_{uuid.uuid4().hex[:12]}"
        try:
            with scratch_scope():
                self._fill(staging_table, materialize(rows))
            yield staging_table
        finally:
            if self._has_table(staging_table):
                with self._transaction() as connection:
                    _execute(connection, f"DROP TABLE {staging_table}")

    def _fill(self, staging_table: str, rows: DataFrame) -> None:
        """Load the staging table, retrying from scratch on a row count mismatch.

        Rows are duplicated when an already committed task is rerun, for example after executor loss.
        """
        expected_count = rows.count()
        for _ in range(MAX_STAGING_ATTEMPTS):
            rows.write.jdbc(
                self.url, staging_table, mode="overwrite", properties=self.options
            )
            if self._first_row(f"SELECT COUNT(*) FROM {staging_table}") == [
                expected_count
            ]:
                return
        raise RuntimeError(
            f"could not stage exactly {expected_count} rows for {self.name}"
        )

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        jvm = self.spark._jvm
        settings = jvm.PythonUtils.toScalaMap(
            {**self.options, "url": self.url, "dbtable": self.name}
        )
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            settings
        )
        with closing(
            self._dialect().createConnectionFactory(options).apply(-1)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    def _has_table(self, name: str) -> bool:
        schema, _, table = name.rpartition(".")
        with self._transaction() as connection:
            metadata = connection.getMetaData()
            if metadata.storesUpperCaseIdentifiers():
                schema, table = schema.upper(), table.upper()
            elif metadata.storesLowerCaseIdentifiers():
                schema, table = schema.lower(), table.lower()
            with closing(
                metadata.getTables(connection.getCatalog(), schema or None, table, None)
            ) as matches:
                return any(
                    matches.getString("TABLE_NAME") == table
                    for _ in iter(matches.next, False)
                )

    def _first_row(self, query: str, *parameters: str) -> list:
        with self._transaction() as connection, closing(
            _prepare_statement(connection, query, parameters)
        ) as statement:
            result = statement.executeQuery()
            result.next()
            return [
                result.getObject(index + 1)
                for index in range(result.getMetaData().getColumnCount())
            ]

    def _dialect(self) -> JavaObject:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _quoted(self, column: str) -> str:
        return self._dialect().quoteIdentifier(column)


def _prepare_statement(
    connection: JavaObject, sql: str, parameters: Sequence[str]
) -> JavaObject:
    statement = connection.prepareStatement(sql)
    for index, value in enumerate(parameters, start=1):
        statement.setString(index, value)
    return statement


def _execute(connection: JavaObject, sql: str, *parameters: str) -> None:
    with closing(_prepare_statement(connection, sql, parameters)) as statement:
        statement.executeUpdate()
