"""Parallel JDBC reads and writes for relational database tables."""

from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession

from platemark import files
from platemark.operators.sizes import ensure_parallelism
from platemark.workspace import output_folder, is_local_mode

JDBC_URL_KEY = "spark.platemark.jdbc.url"

_JDBC_BATCH_SIZE = 5000


@dataclass(frozen=True)
class Database:
    """Client for the database at a JDBC ``url``, with Spark JDBC ``options`` such as ``user``."""

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database":
        """Use ``spark.platemark.jdbc.url``, falling back to an embedded database in local mode."""
        if url := spark.conf.get(JDBC_URL_KEY, None):
            return cls(spark, url)
        if not is_local_mode(spark):
            raise ValueError(
                f"set {JDBC_URL_KEY} to a database that all executors can reach"
            )
        return cls.embedded(spark)

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create an embedded Derby database, visible only to this process.

        It is stored on disk if the shared folder is local, and in memory otherwise.
        """
        # Prevent Derby from writing a log file to the working directory.
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        scheme, _, path = files.qualify_path(
            spark, output_folder(spark, "database")
        ).partition(":")
        subprotocol = "directory" if scheme == "file" else "memory"
        return cls(spark, f"jdbc:derby:{subprotocol}:{path};create=true")

    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows to a table, creating it if it does not exist.

        Writes are at-least-once: tasks commit independently, so a task that is retried after
        committing inserts duplicates.
        """
        self._write(table, rows, "append")

    def replace(self, table: str, rows: DataFrame, max_attempts: int = 3) -> None:
        """Overwrite a table, retrying if the row counts differ, e.g. after a task retry."""
        for _ in range(max_attempts):
            self._write(table, rows, "overwrite")
            if self._has_as_many(table, rows):
                return
        raise RuntimeError(f"{table} does not hold as many rows as were written to it")

    def create(self, table: str, rows: DataFrame) -> None:
        """Create a table and load each row exactly once. Fails if the table already exists."""
        self._write(table, rows.limit(0), "errorifexists")
        self.append(table, rows)
        if not self._has_as_many(table, rows):
            self.replace(table, rows)

    def read(self, table: str, columns: Sequence[str], partition_col: str) -> DataFrame:
        """Read ``columns`` in parallel, range-partitioned on the integer ``partition_col``."""
        quoted = self._quote(partition_col)
        low, high = self._ask(
            f"SELECT MIN({quoted}) AS low, MAX({quoted}) AS high FROM {table}"
        )
        reader = self._reader().option("dbtable", table)
        if low is not None:
            reader = reader.options(
                partitionColumn=partition_col, lowerBound=low, upperBound=high
            )
        return reader.load(numPartitions=self.connections).select(*columns)

    def execute(self, *statements: str) -> list[int]:
        """Execute statements in one transaction and return the affected row count of each."""
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                row_counts = [
                    connection.createStatement().executeUpdate(sql)
                    for sql in statements
                ]
                connection.commit()
            finally:
                connection.rollback()
        return row_counts

    def has_table(self, table: str) -> bool:
        """Return whether the table exists."""
        with closing(self._connect()) as connection:
            options = self._jdbc.JdbcOptionsInWrite(
                self.url, table, self._scala_options()
            )
            return self._jdbc.JdbcUtils.tableExists(connection, options)

    def highest(self, table: str, column: str) -> int:
        """Return the maximum value of an integer column, or 0 if the table is empty."""
        return (
            self._ask(f"SELECT MAX({self._quote(column)}) AS high FROM {table}")[0] or 0
        )

    def text_type(self) -> str:
        """Return the dialect's SQL type for strings of arbitrary length."""
        string_type = self.spark._jvm.org.apache.spark.sql.types.DataTypes.StringType
        return self._jdbc.JdbcUtils.getJdbcType(
            string_type, self._dialect
        ).databaseTypeDefinition()

    @property
    def _jdbc(self):
        return self.spark._jvm.org.apache.spark.sql.execution.datasources.jdbc

    @property
    def _dialect(self):
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _scala_options(self):
        return self.spark._jvm.PythonUtils.toScalaMap(dict(self.options))

    def _connect(self):
        options = self._jdbc.JDBCOptions(self.url, "any_table", self._scala_options())
        return self._dialect.createConnectionFactory(options).apply(-1)

    def _write(self, table: str, rows: DataFrame, mode: str) -> None:
        writer = (
            ensure_parallelism(rows, rows.columns[0]).write.format("jdbc").mode(mode)
        )
        writer.options(
            url=self.url, numPartitions=self.connections, batchsize=_JDBC_BATCH_SIZE
        )
        writer.options(**self.options).save(dbtable=table)

    def _has_as_many(self, table: str, rows: DataFrame) -> bool:
        return self._ask(f"SELECT COUNT(*) AS held FROM {table}")[0] == rows.count()

    def _ask(self, query: str) -> Row:
        return self._reader().load(query=query).first()

    def _reader(self) -> DataFrameReader:
        reader = self.spark.read.format("jdbc").options(
            url=self.url, fetchsize=_JDBC_BATCH_SIZE
        )
        return reader.options(**self.options)

    def _quote(self, column: str) -> str:
        return self._dialect.quoteIdentifier(column)
