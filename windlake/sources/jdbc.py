"""The operations database over JDBC: catalog discovery, table scans,
snapshots into the landing zone and guarded loads.

Discovery runs its query inside the database and returns the catalog as a
DataFrame; everything after that is ordinary DataFrame work, so the same
functions take a catalog read from anywhere with the same columns. Table names
are always schema-qualified and quoted, so equal table names in two schemas,
mixed case and spaces are handled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CATALOG_COLUMNS = [
    "table_schema",
    "table_name",
    "column_name",
    "ordinal_position",
    "column_default",
    "is_nullable",
    "data_type",
    "character_maximum_length",
]

# Column catalog of the database's base tables and views, run inside the
# database through the JDBC ``query`` option.
CATALOG_QUERY = """
SELECT c.TABLE_SCHEMA AS table_schema, c.TABLE_NAME AS table_name, c.COLUMN_NAME AS column_name,
       c.ORDINAL_POSITION AS ordinal_position, c.COLUMN_DEFAULT AS column_default,
       c.IS_NULLABLE AS is_nullable, c.DATA_TYPE AS data_type,
       c.CHARACTER_MAXIMUM_LENGTH AS character_maximum_length, t.TABLE_TYPE AS table_type
FROM INFORMATION_SCHEMA.COLUMNS c
JOIN INFORMATION_SCHEMA.TABLES t
  ON t.TABLE_CATALOG = c.TABLE_CATALOG AND t.TABLE_SCHEMA = c.TABLE_SCHEMA AND t.TABLE_NAME = c.TABLE_NAME
"""


def _reader(spark: SparkSession, url: str, properties: Mapping[str, str] | None):
    r = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        r = r.option(k, v)
    return r


def read_catalog(spark: SparkSession, url: str, properties: Mapping[str, str] | None = None) -> DataFrame:
    """The database's column catalog, one row per column of a table or view."""
    return _reader(spark, url, properties).option("query", CATALOG_QUERY).load()


def is_base_table() -> F.Column:
    return F.col("table_type") == F.lit("BASE TABLE")


def list_schemas(catalog: DataFrame) -> DataFrame:
    """Distinct schemas that own at least one base table, names as stored."""
    return catalog.where(is_base_table()).select("table_schema").distinct()


def list_columns(catalog: DataFrame, schemas: DataFrame) -> DataFrame:
    """Every column of every base table in ``schemas``, sorted by schema,
    table and position; views are left out."""
    cols = catalog.where(is_base_table()).join(schemas.select("table_schema"), "table_schema", "left_semi")
    return cols.select(*CATALOG_COLUMNS).orderBy("table_schema", "table_name", "ordinal_position")


def base_tables(columns: DataFrame) -> list[tuple[str, str]]:
    """The distinct (schema, table) pairs of a column listing, as metadata on
    the driver (one entry per table, never per row)."""
    pairs = columns.select("table_schema", "table_name").distinct().orderBy("table_schema", "table_name")
    return [(r.table_schema, r.table_name) for r in pairs.collect()]


def quote_name(schema: str, table: str) -> str:
    """Bracket-quoted name for the SQL Server dialect, qualified unless
    ``schema`` is empty."""
    return ".".join("[" + part.replace("]", "]]") + "]" for part in (schema, table) if part)


def table_scan(
    spark: SparkSession,
    url: str,
    schema: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    split: tuple[str, int, int, int] | None = None,
) -> DataFrame:
    """Read one whole table. ``split`` = (column, lower, upper, parts) reads it
    in parallel over a numeric range; it changes only how rows are read."""
    r = _reader(spark, url, properties).option("dbtable", quote_name(schema, table))
    if split:
        column, lower, upper, parts = split
        r = (
            r.option("partitionColumn", column)
            .option("lowerBound", str(lower))
            .option("upperBound", str(upper))
            .option("numPartitions", str(parts))
        )
    return r.load()


def landing_path(landing: str, schema: str, table: str) -> str:
    return f"{landing}/{schema}/{table}"


def snapshot_tables(
    tables: list[tuple[str, str]],
    read: Callable[[str, str], DataFrame],
    landing: str,
) -> DataFrame:
    """Land a full copy of each table under ``landing/<schema>/<table>/``,
    replacing the previous copy, and report the rows each copy holds.

    ``read(schema, table)`` returns the table's rows (``table_scan`` for a
    database). Each copy is its own distributed write; only the table list
    lives on the driver. The report counts the landed files, so it states
    what was written.
    """
    if not tables:
        raise ValueError("no base tables to snapshot")
    counts = []
    for schema, table in tables:
        path = landing_path(landing, schema, table)
        df = read(schema, table)
        df.write.mode("overwrite").parquet(path)
        landed = df.sparkSession.read.parquet(path)
        counts.append(
            landed.agg(F.count(F.lit(1)).cast("bigint").alias("landed_rows")).select(
                F.lit(schema).alias("table_schema"), F.lit(table).alias("table_name"), "landed_rows"
            )
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def guarded_append(
    df: DataFrame,
    held_rows: Callable[[], int | None],
    append: Callable[[DataFrame, bool], None],
    below_rows: int = 1,
) -> bool:
    """Append ``df`` to a table only while it holds fewer than ``below_rows`` rows.

    ``held_rows()`` counts the target's rows where it lives (``None`` when it
    does not exist); ``append(df, create)`` writes, creating the table first
    when ``create`` is true. Returns whether rows were appended. Guards a seed
    load against being repeated when a job is rerun.
    """
    held = held_rows()
    if held is not None and held >= below_rows:
        return False
    append(df, held is None)
    return True


def existence_query(schema: str, table: str) -> str:
    """Counts the tables of that name, in any schema if ``schema`` is empty."""

    def text(value: str) -> str:
        return "'" + value.replace("'", "''") + "'"

    named = f"SELECT COUNT(*) AS n FROM INFORMATION_SCHEMA.TABLES WHERE TABLE_NAME = {text(table)}"
    return named + (f" AND TABLE_SCHEMA = {text(schema)}" if schema else "")


def guarded_load(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    below_rows: int = 1,
    column_types: str | None = None,
    batch_size: int = 1000,
) -> bool:
    """``guarded_append`` into a database table over JDBC.

    Existence is looked up in the database's catalog and the row count runs
    inside the database; a missing table is created with ``column_types``
    (``createTableColumnTypes``) and rows are inserted in batches of
    ``batch_size``.
    """
    spark = df.sparkSession
    props = dict(properties or {})
    schema_name, _, table_name = table.rpartition(".")
    quoted = quote_name(schema_name, table_name)

    def held_rows():
        def number(query: str) -> int:
            return _reader(spark, url, props).option("query", query).load().first()[0]

        return number(f"SELECT COUNT(*) AS n FROM {quoted}") if number(existence_query(schema_name, table_name)) else None

    def append(rows: DataFrame, create: bool):
        w = rows.write.format("jdbc").option("url", url).option("dbtable", quoted).option("batchsize", str(batch_size))
        for k, v in props.items():
            w = w.option(k, v)
        if create and column_types:
            w = w.option("createTableColumnTypes", column_types)
        w.mode("append").save()

    return guarded_append(df, held_rows, append, below_rows)
