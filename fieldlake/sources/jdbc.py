"""Read and write relational database tables over JDBC."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from urllib.parse import urlparse
from uuid import UUID, uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.functions.text import stable_uuid
from fieldlake.schemas import TableSpec
from fieldlake.session import require_settings
from fieldlake.sources.tables import empty_dataframe

logger = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.fieldlake.jdbc."
BATCH_ROWS = 1000

# The SQLSTATE class for integrity constraint violations.
_INTEGRITY_VIOLATION_CLASS = "23"

# Many databases ignore trailing spaces or case when comparing strings. A digest of the key is
# stored as the last key column to enforce exact matches.
_KEY_DIGEST = "key_digest"
_UUID_LENGTH = 36


class KeyConflictError(ValueError):
    """Raised when a row shares an id or key with a different stored row, rejecting its batch."""


@dataclass(frozen=True)
class Database:
    """JDBC connection settings, including the maximum number of concurrent connections."""

    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database:
        """Read ``url``, ``user``, ``password`` and ``connections`` under ``SETTINGS_PREFIX``."""
        url, user, password, connections = (
            spark.conf.get(SETTINGS_PREFIX + name, None)
            for name in ("url", "user", "password", "connections")
        )
        require_settings(**{SETTINGS_PREFIX + "url": url})
        return cls(url, user, password, int(connections or cls.connections))

    @classmethod
    def embedded(cls, spark: SparkSession, folder: str) -> Database:
        """Configure an in-process Derby database in a local folder. Works only in local mode."""
        local_path = urlparse(folder).path
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.file", f"{local_path}/log"
        )
        return cls(f"jdbc:derby:{local_path}/database;create=true", connections=4)

    @property
    def credentials(self) -> dict[str, str]:
        properties = {"user": self.user, "password": self.password}
        return {name: value for name, value in properties.items() if value}


class DatabaseTable:
    """A database table defined by ``spec``, whose first column is a unique lower-case UUID."""

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        spec: TableSpec,
        name: str | None = None,
    ):
        self.spark = spark
        self.database = database
        self.spec = spec
        self.name = name or spec.name
        self.id = spec.names[0]
        self._digests = () if spec.key == (self.id,) else (_KEY_DIGEST,)
        self._key, self._columns = (*spec.key, *self._digests), (
            *spec.names,
            *self._digests,
        )

    def create(self) -> None:
        """Create the table if it does not exist, with unique indexes on its id and key."""
        self._create({self._key: "key", (self.id,): "id"})

    def _create(self, unique_indexes: Mapping[tuple[str, ...], str]) -> None:
        name, columns = self.name, map(self.spec.column, self.spec.key)
        # Some databases count characters outside the Unicode Basic Multilingual Plane as two.
        widths = {c.name: 2 * c.max_length for c in columns if c.max_length}
        widths |= dict.fromkeys((self.id, *self._digests), _UUID_LENGTH)
        types = ", ".join(
            f"{column} VARCHAR({width})" for column, width in widths.items()
        )
        writer = self._laid_out(empty_dataframe(self.spark, self.spec.ddl)).write
        writer.option("createTableColumnTypes", types).jdbc(
            self.database.url, name, "ignore", self.database.credentials
        )
        with self._connection() as connection:
            metadata = connection.getMetaData()
            stored_name = (
                name.upper() if metadata.storesUpperCaseIdentifiers() else name
            )
            with closing(
                metadata.getIndexInfo(None, None, stored_name, True, True)
            ) as indexes:
                if indexes.next():
                    return
        for columns, suffix in unique_indexes.items():
            self._execute(
                f"CREATE UNIQUE INDEX {name}_{suffix} ON {name} ({self._list(columns)})"
            )

    def read(self) -> DataFrame:
        """Read all rows in parallel, range-partitioned on the indexed id column."""
        column = self._list([self.id])
        boundaries = self._id_cuts()
        lower = ["1 = 1", *(f"{column} >= '{boundary}'" for boundary in boundaries)]
        upper = [*(f"{column} < '{boundary}'" for boundary in boundaries), "1 = 1"]
        options = {"fetchsize": str(BATCH_ROWS), "preferTimestampNTZ": "true"}
        df = self.spark.read.jdbc(
            self.database.url,
            self.name,
            predicates=[f"{start} AND {end}" for start, end in zip(lower, upper)],
            properties={**self.database.credentials, **options},
        )
        return df.select(*(F.col(c.name).cast(c.type) for c in self.spec.columns))

    def append(self, df: DataFrame) -> None:
        """Insert rows atomically, creating the table if it does not exist.

        Exact duplicates of stored rows are skipped. Any other id or key conflict with a stored
        row raises :class:`KeyConflictError`.
        """
        insert_sql = f"INSERT INTO {self.name} ({self._list(self._columns)}) SELECT * FROM {{batch}}"
        try:
            self._apply(insert_sql, df)
        except KeyConflictError:
            self._apply(insert_sql, df.select(self.spec.names).subtract(self.read()))

    def upsert(self, df: DataFrame) -> None:
        """Upsert rows atomically using the warehouse's merge rules. Input keys must be unique."""
        spec = self.spec
        update_cols = [
            name for name in spec.names if name not in (*spec.key, *spec.kept_on_update)
        ]
        self._apply(
            f"MERGE INTO {self.name} t USING {{batch}} b "
            f"ON {self._list(self._key, 't.{0} = b.{0}', ' AND ')} "
            f"WHEN MATCHED THEN UPDATE SET {self._list(update_cols, '{0} = b.{0}')} "
            f"WHEN NOT MATCHED THEN INSERT ({self._list(self._columns)}) "
            f"VALUES ({self._list(self._columns, 'b.{0}')})",
            df,
        )

    def _apply(self, statement: str, df: DataFrame) -> None:
        """Load a staging table in parallel, then run ``statement`` with that table as ``{batch}``.

        If an executor is lost just after committing, the staging table's unique index stops the
        retried task from inserting duplicates, and a second attempt writes only the missing rows.
        """
        staging_table = DatabaseTable(
            self.spark, self.database, self.spec, f"batch_{uuid4().hex}"
        )
        self.create()
        staging_table._create({(self.id,): "id"})
        try:
            try:
                staging_table._insert(df)
            except (Py4JJavaError, PySparkException):
                logger.warning(
                    "sending a batch for %s failed; sending the rest", self.name
                )
                staging_table._insert(
                    df.select(self.spec.names).exceptAll(staging_table.read())
                )
            self._execute(statement.format(batch=staging_table.name))
        finally:
            self._execute(f"DROP TABLE {staging_table.name}")

    def _laid_out(self, df: DataFrame) -> DataFrame:
        digest = stable_uuid(*map(F.col, self.spec.key))
        return df.withColumn(_KEY_DIGEST, digest).select(*self._columns)

    def _insert(self, df: DataFrame) -> None:
        self._laid_out(df).repartition(
            self.database.connections, self.id
        ).write.options(batchsize=BATCH_ROWS, isolationLevel="READ_COMMITTED").jdbc(
            self.database.url, self.name, "append", self.database.credentials
        )

    def _execute(self, sql: str) -> None:
        with self._connection() as connection, closing(
            connection.createStatement()
        ) as statement:
            try:
                statement.execute(sql)
            except Py4JJavaError as error:
                if (error.java_exception.getSQLState() or "").startswith(
                    _INTEGRITY_VIOLATION_CLASS
                ):
                    raise KeyConflictError(error.java_exception.getMessage()) from error
                raise

    def _id_cuts(self) -> list[UUID]:
        """Return partition boundaries that split the stored id range evenly across connections."""
        column = self._list([self.id])
        num_partitions = self.database.connections
        with self._connection() as connection, closing(
            connection.createStatement()
        ) as statement:
            result = statement.executeQuery(
                f"SELECT MIN({column}), MAX({column}) FROM {self.name}"
            )
            result.next()
            bounds = [result.getString(1), result.getString(2)]
        if None in bounds:
            return []
        min_id, max_id = (UUID(bound).int for bound in bounds)
        return [
            UUID(int=min_id + (max_id - min_id) * i // num_partitions)
            for i in range(1, num_partitions)
        ]

    def _list(
        self, columns: Sequence[str], template: str = "{0}", separator: str = ", "
    ) -> str:
        """Quote column names for the SQL dialect, format each with ``template``, and join them."""
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.database.url
        )
        return separator.join(
            template.format(dialect.quoteIdentifier(name)) for name in columns
        )

    @contextmanager
    def _connection(self) -> Iterator:
        database = self.database
        manager = self.spark._jvm.java.sql.DriverManager
        with closing(
            manager.getConnection(database.url, database.user, database.password)
        ) as connection:
            yield connection
