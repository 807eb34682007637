"""JDBC sink that upserts temperatures into a relational database.

The JDBC driver must be on the classpath of every Spark process. Credentials are read from the
session settings ``spark.heatline.jdbc.user`` and ``spark.heatline.jdbc.password``.
"""

from __future__ import annotations

import math
import re
import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

MAX_CONNECTIONS = 16

_CREDENTIALS_PREFIX = "spark.heatline.jdbc."
# IDs that are safe to use as unescaped string literals in every SQL dialect.
_SAFE_ID_PATTERN = re.compile(r"[\w .:/@#+-]+", re.ASCII)
_NONSTANDARD_OFFSET_PREFIXES = ("jdbc:mysql:", "jdbc:mariadb:", "jdbc:sqlite:")


class DatabaseTable:
    """An existing database table with an ``id`` key and a ``temperature`` column.

    IDs are compared using the database's collation, which may ignore case or trailing spaces.
    """

    def __init__(self, spark: SparkSession, url: str, name: str):
        self.spark = spark
        self.url = url
        self.name = name

    def upsert(self, temperatures: DataFrame) -> None:
        """Upsert one row per ``sensor_id``. The operation is atomic and idempotent.

        Spark tasks load a staging table in parallel, which is then merged in one transaction. A
        retried task can stage duplicate rows, so the merge statements deduplicate by ID.
        """
        table = self.name
        staging_table = f"{self.name}_staged_{uuid.uuid4().hex[:12]}"
        columns = f"id {self._id_type()}, temperature DOUBLE PRECISION"
        self._transact(f"CREATE TABLE {staging_table} ({columns})")
        try:
            updates_df = temperatures.selectExpr("sensor_id AS id", "temperature")
            writer = updates_df.write.option("numPartitions", MAX_CONNECTIONS)
            writer.jdbc(self.url, staging_table, "append", self._credentials())
            self._transact(
                f"CREATE INDEX {staging_table.rpartition('.')[2]}_id ON {staging_table} (id)"
            )
            self._transact(
                f"""UPDATE {table} SET temperature = (
                        SELECT MAX(s.temperature) FROM {staging_table} s WHERE s.id = {table}.id)
                    WHERE id IN (SELECT id FROM {staging_table})""",
                f"""INSERT INTO {table} (id, temperature)
                    SELECT s.id, MAX(s.temperature)
                    FROM {staging_table} s LEFT JOIN {table} t ON t.id = s.id
                    WHERE t.id IS NULL GROUP BY s.id""",
            )
        finally:
            self._transact(f"DROP TABLE {staging_table}")

    def read(self, rows_per_task: int = 100_000) -> DataFrame:
        """Read ``sensor_id`` and ``temperature`` using up to `MAX_CONNECTIONS` tasks."""
        options = {
            "predicates": self._id_ranges(rows_per_task),
            "properties": self._credentials(),
        }
        df = self.spark.read.jdbc(self.url, self.name, **options)
        return df.select("id", "temperature").toDF("sensor_id", "temperature")

    def _id_ranges(self, rows_per_range: int) -> list[str]:
        """Build disjoint ID range predicates covering all rows, using the database's sort order."""
        offset_clause = "OFFSET {} ROWS FETCH FIRST 1 ROW ONLY"
        if self.url.startswith(_NONSTANDARD_OFFSET_PREFIXES):
            offset_clause = "LIMIT 1 OFFSET {}"
        with self._connect() as connection:

            def query_scalar(expression: str, clauses: str = "") -> str | None:
                query = f"SELECT {expression} FROM {self.name} {clauses}"
                result = connection.createStatement().executeQuery(query)
                return result.getString(1) if result.next() else None

            n_rows = int(query_scalar("COUNT(*)"))
            stride = max(rows_per_range, math.ceil(n_rows / MAX_CONNECTIONS))
            predicates, lower_predicate, start = [], "1 = 1", 0
            for offset in range(stride, n_rows, stride):
                boundary = query_scalar(
                    "id",
                    f"WHERE {lower_predicate} ORDER BY id {offset_clause.format(offset - start)}",
                )
                if _SAFE_ID_PATTERN.fullmatch(boundary or ""):
                    predicates.append(f"{lower_predicate} AND id < '{boundary}'")
                    lower_predicate, start = f"id >= '{boundary}'", offset
        return [*predicates, f"({lower_predicate} OR id IS NULL)"]

    def _id_type(self) -> str:
        """Return the SQL type of ``id``, so the staging table accepts the same values."""
        with self._connect() as connection:
            schema_query = f"SELECT id FROM {self.name} WHERE 1 = 0"
            metadata = (
                connection.createStatement().executeQuery(schema_query).getMetaData()
            )
            name = metadata.getColumnTypeName(1)
            length = metadata.getPrecision(1)
        return (
            f"{name}({length})"
            if "CHAR" in name.upper() and 0 < length < 2**31 - 1
            else name
        )

    def _connect(self) -> closing:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self._credentials().items():
            properties.setProperty(key, value)
        return closing(java.sql.DriverManager.getConnection(self.url, properties))

    def _transact(self, *statements: str) -> None:
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
            except Exception:
                connection.rollback()
                raise
            connection.commit()

    def _credentials(self) -> dict[str, str]:
        names = ("user", "password")
        settings = {
            name: self.spark.conf.get(_CREDENTIALS_PREFIX + name, None)
            for name in names
        }
        return {name: value for name, value in settings.items() if value is not None}
