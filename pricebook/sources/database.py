"""Read and write relational database tables over JDBC.

Spark's JDBC writer only appends, commits per task, and duplicates a task's rows if its executor is lost
just after the commit. Executors therefore load a staging table in parallel, and a single transaction moves
the staged rows into the target table. The target table needs no extra bookkeeping columns.
"""

import logging
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from pricebook.operators.numbering import first_free_id
from pricebook.sources.stored import empty_dataframe
from pricebook.workspace import is_single_process, materialize

log = logging.getLogger(__name__)

URL_SETTING = "spark.pricebook.jdbc.url"

# Columns that exist only in staging tables.
_ROW = "stage_row"
_COPY = "stage_copy"
_IS_NEW = "stage_is_new"
# Some databases cannot compare the unbounded text type that Spark creates.
_COMPARABLE_TEXT = "VARCHAR(32672)"
_ID_HEADROOM = 2**40
# SQLSTATE class for statements that reference an undefined object.
_UNKNOWN_NAME_SQLSTATE_CLASS = "42"


def _unique_suffix() -> str:
    return uuid.uuid4().hex[:12]


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


@dataclass(frozen=True)
class Database:
    """JDBC connection settings: URL, ``properties`` such as credentials, and a limit on concurrent connections."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Database":
        """Return the database configured in ``spark.pricebook.jdbc.url``.

        If unset, a single-process session falls back to Spark's embedded in-memory Derby database. Other
        processes cannot access that database, so the setting is required on a cluster.
        """
        url = spark.conf.get(URL_SETTING, None)
        if not url and not is_single_process(spark):
            raise RuntimeError(
                f"Pass a database that all executors can reach, or set {URL_SETTING}."
            )
        return cls(url or "jdbc:derby:memory:pricebook;create=true")

    @contextmanager
    def transaction(self, spark: SparkSession) -> Iterator:
        """Yield a ``java.sql.Statement`` in a transaction that commits on success and rolls back on error."""
        properties = spark._jvm.java.util.Properties()
        properties.putAll(dict(self.properties))
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def append(self, df: DataFrame, table: str, column_types: str = "") -> None:
        """Append ``df`` with Spark's parallel JDBC writer, creating ``table`` if it does not exist."""
        writer = df.write.options(batchsize=10_000, numPartitions=self.max_connections)
        if column_types:
            writer = writer.option("createTableColumnTypes", column_types)
        writer.jdbc(self.url, table, "append", dict(self.properties))

    def read(
        self,
        spark: SparkSession,
        table: str,
        partition_column: str,
        lower_bound: int,
        upper_bound: int,
    ) -> DataFrame:
        """Read all of ``table`` in parallel, range-partitioned on a numeric column. The bounds may be approximate."""
        return spark.read.jdbc(
            self.url,
            table,
            _quote_identifier(partition_column),
            lower_bound,
            upper_bound,
            self.max_connections,
            properties=dict(self.properties),
        )


@dataclass(frozen=True, eq=False)
class DatabaseTable:
    """A JDBC table, created if it does not exist. The first column of ``schema`` is the ID column.

    Columns of an existing table are matched case-insensitively, and extra columns are allowed if they have defaults.
    ``renamed`` maps schema columns to their alternative names in the database. The ID column may be named ``id``,
    contain nulls or be missing; non-null IDs must be unique.
    """

    spark: SparkSession
    database: Database
    name: str
    schema: StructType
    renamed: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if not re.fullmatch(r"\w+(\.\w+){0,2}", self.name):
            raise ValueError(
                f"A table name may hold only letters, digits and '_', in parts joined by '.': {self.name}"
            )

    @property
    def id_column(self) -> str:
        """Name of the ID column."""
        return self.schema.names[0]

    def exists(self) -> bool:
        """Return whether the table exists and can be queried."""
        try:
            self._first_row(f"SELECT 1 FROM {self.name} WHERE 1 = 0")
        except Py4JJavaError as error:
            if not str(error.java_exception.getSQLState()).startswith(
                _UNKNOWN_NAME_SQLSTATE_CLASS
            ):
                raise
            return False
        return True

    def is_empty(self) -> bool:
        """Return whether the table is missing or has no rows."""
        return (
            not self.exists() or self._first_row(f"SELECT 1 FROM {self.name}") is None
        )

    def read(self) -> DataFrame:
        """Read the table in parallel by ID range. The read is lazy, so each action sees the current rows."""
        df = self._unsplit
        if db_id_column := self._columns.get(self.id_column):
            bounds = self._first_row(
                f"SELECT MIN({_quote_identifier(db_id_column)}), MAX({_quote_identifier(db_id_column)}) FROM {self.name}"
            )
            df = self.database.read(self.spark, self.name, db_id_column, *bounds)
        columns = {self.id_column: F.lit(None)} | {
            name: df[db_column] for name, db_column in self._columns.items()
        }
        return df.select(
            *(
                columns[f.name].cast(f.dataType).alias(f.name, metadata={})
                for f in self.schema
            )
        )

    def fill(self, df: DataFrame) -> int:
        """Bulk load ``df``, including its IDs, into an empty or missing table and return the row count.

        A newly created table gets an index on the ID column and generates IDs for later inserts.
        """
        if not self.is_empty():
            raise ValueError(f"The table {self.name} already holds rows")
        is_new_table = not self.exists()
        if is_new_table:
            self._create(*df.agg(F.min(self.id_column), F.max(self.id_column)).first())
        elif df.isEmpty():
            return 0
        with self._staged(
            df.to(self.schema)
        ) as staging_table, self.database.transaction(self.spark) as statement:
            row_count = statement.executeLargeUpdate(
                self._insertion(staging_table, list(self._columns))
            )
            if is_new_table:
                statement.execute(
                    f"CREATE INDEX by_id_{_unique_suffix()} ON {self.name} ({_quote_identifier(self.id_column)})"
                )
        log.info("Wrote %d rows to %s", row_count, self.name)
        return row_count

    def append(self, df: DataFrame, *, replace: bool = False) -> int:
        """Insert ``df`` in row order in a single transaction, deleting all existing rows first if ``replace`` is set.

        The database generates the IDs. Returns the number of rows inserted.
        """
        if not self.exists():
            self._create(None, None)
        value_schema = self.schema[1:]
        with self._staged(
            df.to(value_schema)
        ) as staging_table, self.database.transaction(self.spark) as statement:
            if replace:
                statement.execute(f"DELETE FROM {self.name}")
            row_count = statement.executeLargeUpdate(
                f"{self._insertion(staging_table, value_schema.names)} ORDER BY {_quote_identifier(_ROW)}"
            )
        log.info("Wrote %d rows to %s", row_count, self.name)
        return row_count

    def change(
        self,
        updates: DataFrame,
        keys: Sequence[str],
        inserts: DataFrame | None = None,
        *,
        ignore_nulls: bool = True,
    ) -> None:
        """Apply ``updates`` and ``inserts`` in a single transaction. The database generates IDs for the inserts.

        ``updates`` holds the ID and ``keys`` of each row to update; its other columns are the new values. With
        ``ignore_nulls``, a null preserves the existing value. Rows are matched by ID, so the database's collation
        has no effect. Only rows without an ID are matched by key, in which case string lengths must also match
        because some databases ignore trailing spaces.
        """
        value_columns = updates.drop(self.id_column, *keys).columns
        changes_df = updates.distinct().withColumn(_IS_NEW, F.lit(0))
        if inserts is not None:
            changes_df = changes_df.unionByName(
                inserts.to(self.schema[1:]).withColumn(_IS_NEW, F.lit(1)),
                allowMissingColumns=True,
            )
        target_cols = {
            name: f"t.{_quote_identifier(db_column)}"
            for name, db_column in self._columns.items()
        }
        source_cols = {
            name: f"s.{_quote_identifier(name)}" for name in changes_df.columns
        }
        value_template = "COALESCE({}, {})" if ignore_nulls else "{}"
        set_clause = ", ".join(
            f"{_quote_identifier(self._columns[c])} = {value_template.format(source_cols[c], target_cols[c])}"
            for c in value_columns
        )
        missing_id_condition = (
            f"{source_cols[_IS_NEW]} = 0 AND {source_cols[self.id_column]} IS NULL"
        )
        key_conditions = [
            missing_id_condition,
            *(self._equal(key, source_cols[key], target_cols[key]) for key in keys),
        ]

        with self._staged(changes_df) as staging_table:
            merge_conditions = []
            if self.id_column in target_cols:
                merge_conditions.append(
                    f"{target_cols[self.id_column]} = {source_cols[self.id_column]}"
                )
                key_conditions.append(f"{target_cols[self.id_column]} IS NULL")
            if self._first_row(
                f"SELECT 1 FROM {staging_table} s WHERE {missing_id_condition}"
            ):
                merge_conditions.append(" AND ".join(key_conditions))
            with self.database.transaction(self.spark) as statement:
                for condition in merge_conditions:
                    statement.executeLargeUpdate(
                        f"MERGE INTO {self.name} t USING {staging_table} s ON {condition} WHEN MATCHED THEN UPDATE SET {set_clause}"
                    )
                if inserts is not None:
                    insert_sql = self._insertion(staging_table, self.schema.names[1:])
                    statement.executeLargeUpdate(
                        f"{insert_sql} WHERE {_quote_identifier(_IS_NEW)} = 1"
                    )

    @cached_property
    def _unsplit(self) -> DataFrame:
        return self.spark.read.jdbc(
            self.database.url, self.name, properties=dict(self.database.properties)
        )

    @cached_property
    def _columns(self) -> dict[str, str]:
        """Mapping from ``schema`` column names to database column names, for the columns present in the table."""
        db_columns = {name.lower(): name for name in self._unsplit.columns}
        column_mapping = {}
        aliases = {self.id_column: "id", **self.renamed}
        for name in self.schema.names:
            if db_column := db_columns.get(name) or db_columns.get(aliases.get(name)):
                column_mapping[name] = db_column
            elif name != self.id_column:
                raise ValueError(
                    f"The table {self.name} lacks the column {aliases.get(name, name)}"
                )
        return column_mapping

    def _equal(self, key: str, left: str, right: str) -> str:
        if not isinstance(self.schema[key].dataType, StringType):
            return f"{left} = {right}"
        text_condition = (
            f"CAST({left} AS {_COMPARABLE_TEXT}) = CAST({right} AS {_COMPARABLE_TEXT})"
        )
        return f"LENGTH({left}) = LENGTH({right}) AND {text_condition}"

    def _insertion(self, staging_table: str, columns: Sequence[str]) -> str:
        target_cols = ", ".join(
            _quote_identifier(self._columns[name]) for name in columns
        )
        return f"INSERT INTO {self.name} ({target_cols}) SELECT {', '.join(map(_quote_identifier, columns))} FROM {staging_table}"

    def _first_row(self, query: str) -> list[int] | None:
        """Return the first row of ``query`` as integers, with nulls read as 0, or None if there are no rows."""
        with self.database.transaction(self.spark) as statement:
            statement.setMaxRows(1)
            result_set = statement.executeQuery(query)
            column_indexes = range(1, result_set.getMetaData().getColumnCount() + 1)
            return (
                [result_set.getLong(index) for index in column_indexes]
                if result_set.next()
                else None
            )

    def _create(self, min_id: int | None, max_id: int | None) -> None:
        self.database.append(
            empty_dataframe(self.spark, self.schema[1:]).withColumnsRenamed(
                dict(self.renamed)
            ),
            self.name,
        )
        first_id = first_free_id(min_id, max_id, _ID_HEADROOM)
        identity_clause = f"GENERATED BY DEFAULT AS IDENTITY (START WITH {first_id})"
        with self.database.transaction(self.spark) as statement:
            statement.execute(
                f"ALTER TABLE {self.name} ADD COLUMN {_quote_identifier(self.id_column)} BIGINT {identity_clause}"
            )

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        """Load each row of ``df`` exactly once into a new staging table, yield its name, and drop it on exit."""
        staging_table = f"{self.name}_stage_{_unique_suffix()}"
        numbered_df = materialize(
            df.withColumn(_ROW, F.monotonically_increasing_id()), "to-database"
        )
        # Unlike uuid(), this generates new values when a task is retried, so duplicates can be distinguished.
        staging_df = numbered_df.withColumn(
            _COPY, F.reflect(F.lit("java.util.UUID"), F.lit("randomUUID"))
        )
        self.database.append(
            empty_dataframe(self.spark, staging_df.schema),
            staging_table,
            f"{_COPY} VARCHAR(64)",
        )
        try:
            self.database.append(staging_df, staging_table)
            if (
                self._first_row(f"SELECT COUNT(*) FROM {staging_table}")[0]
                > numbered_df.count()
            ):
                self._drop_repeats(staging_table)
            yield staging_table
        finally:
            with self.database.transaction(self.spark) as statement:
                statement.execute(f"DROP TABLE {staging_table}")

    def _drop_repeats(self, staging_table: str) -> None:
        row_id_col = _quote_identifier(_ROW)
        copy_id_col = _quote_identifier(_COPY)
        with self.database.transaction(self.spark) as statement:
            statement.execute(
                f"CREATE INDEX by_row_{_unique_suffix()} ON {staging_table} ({row_id_col})"
            )
            statement.executeLargeUpdate(
                f"DELETE FROM {staging_table} s WHERE EXISTS"
                f" (SELECT 1 FROM {staging_table} o WHERE o.{row_id_col} = s.{row_id_col} AND o.{copy_id_col} < s.{copy_id_col})"
            )
