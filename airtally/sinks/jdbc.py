"""Idempotent writes to a SQL database over JDBC."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

# Tracks the last committed batch ID of each stream.
LEDGER_TABLE = "airtally_ledger"


@dataclass(frozen=True)
class Database:
    """A database whose JDBC driver is on Spark's classpath.

    ``options`` are Spark JDBC writer options, such as ``user`` and ``password``.
    """

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 4

    def replace(
        self, table: str, df: DataFrame, column: str, values: Sequence[str]
    ) -> None:
        """Replace the rows where ``column`` is in ``values`` with ``df``.

        Spark's writer cannot overwrite selectively, so rows from earlier attempts are deleted
        first. The delete and append are not one transaction: readers may briefly see partial data.
        """
        if not values:
            return
        # Appending an empty DataFrame creates the table if it does not exist.
        self._append(table, df.limit(0))
        with self._transaction(df.sparkSession) as execute:
            quoted_col = self._quoted(df.sparkSession, table, [column])[0]
            for value in values:
                execute(f"DELETE FROM {table} WHERE {quoted_col} = ?", value)
        self._append(table, df)

    def overwrite(self, table: str, df: DataFrame) -> None:
        """Like :meth:`replace`, but for all rows. Preserves the table definition and indexes."""
        self._append(table, df.limit(0))
        with self._transaction(df.sparkSession) as execute:
            execute(f"DELETE FROM {table}")
        self._append(table, df)

    def append_once(
        self, tables: Mapping[str, DataFrame], stream: str, batch_id: int
    ) -> None:
        """Append a micro-batch to the tables exactly once, without changing their schemas.

        Tasks load a staging table for each target. A single transaction then copies all staged rows
        and advances the stream's ledger entry, unless it shows the batch is already committed.
        """
        spark = next(iter(tables.values())).sparkSession
        insert_statements = []
        for table, df in tables.items():
            staging_table = f"{table}_{stream}"
            self._append(table, df.limit(0))
            self.overwrite(staging_table, df)
            target_cols = ", ".join(self._quoted(spark, table, df.columns))
            source_cols = ", ".join(self._quoted(spark, staging_table, df.columns))
            insert_statements.append(
                f"INSERT INTO {table} ({target_cols}) SELECT {source_cols} FROM {staging_table}"
            )

        ledger_df = spark.sql(
            "SELECT :stream AS stream, -1L AS batch_id", {"stream": stream}
        )
        self._append(LEDGER_TABLE, ledger_df.limit(0))
        stream_col, batch_col = self._quoted(spark, LEDGER_TABLE, ledger_df.columns)
        with self._transaction(spark) as execute:
            if not execute(
                f"UPDATE {LEDGER_TABLE} SET {batch_col} = {batch_col} WHERE {stream_col} = ?",
                stream,
            ):
                execute(
                    f"INSERT INTO {LEDGER_TABLE} ({stream_col}, {batch_col}) VALUES (?, -1)",
                    stream,
                )
            update_ledger_sql = f"UPDATE {LEDGER_TABLE} SET {batch_col} = ? WHERE {stream_col} = ? AND {batch_col} < ?"
            if execute(update_ledger_sql, batch_id, stream, batch_id):
                for statement in insert_statements:
                    execute(statement)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a table into a DataFrame."""
        return spark.read.jdbc(self.url, table, properties=dict(self.options))

    def _append(self, table: str, df: DataFrame) -> None:
        # By default, Spark creates string columns as large objects, which cannot be indexed.
        varchar_cols = [
            f"{name} VARCHAR(255)" for name, dtype in df.dtypes if dtype == "string"
        ]
        options = {
            "numPartitions": str(self.connections),
            "createTableColumnTypes": ", ".join(varchar_cols),
            **self.options,
        }
        df.write.jdbc(self.url, table, mode="append", properties=options)

    def _quoted(
        self, spark: SparkSession, table: str, columns: Sequence[str]
    ) -> list[str]:
        """Return the columns as quoted SQL identifiers, matching the table's casing."""
        table_cols = {name.lower(): name for name in self.read(spark, table).columns}
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        return [dialect.quoteIdentifier(table_cols[name.lower()]) for name in columns]

    @contextmanager
    def _transaction(self, spark: SparkSession) -> Iterator[Callable[..., int]]:
        """Yield a function that runs SQL in one transaction and returns the affected row count."""
        jvm = spark._jvm
        properties = jvm.java.util.Properties()
        properties.putAll(dict(self.options))

        def execute(statement: str, *params: str | int) -> int:
            with closing(connection.prepareStatement(statement)) as prepared:
                for index, value in enumerate(params, start=1):
                    prepared.setObject(index, value)
                return prepared.executeUpdate()

        with closing(
            jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield execute
                connection.commit()
            except BaseException:
                connection.rollback()
                raise
