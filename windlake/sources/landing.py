"""The landing zone: typed copies of source tables as Snappy Parquet."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from windlake.sources.staging import stage

#: How far the clocks of storage and driver may be apart.
CLOCKS_DIFFER = dt.timedelta(hours=1)
_TEXT = (T.StringType, T.BinaryType)


def exact_cast(col: str, source: T.DataType, target: T.DataType) -> F.Column:
    """Cast ``col`` to ``target``, failing the task on any value that does not
    convert exactly (overflow, bad text, lost digits). Never truncates."""
    c = F.col(col)
    if source == target:
        return c
    converted = c.try_cast(target)
    bad = c.isNotNull() & converted.isNull()
    if not isinstance(source, _TEXT) and not isinstance(target, _TEXT):
        bad = bad | (c.isNotNull() & (converted.cast(source) != c))  # lost digits, or a lost time of day
    message = F.concat(F.lit(f"value of {col} does not convert to {target.simpleString()}: "), c.cast("string"))
    return F.when(bad, F.raise_error(message)).otherwise(converted)


def copy_to_landing(source: DataFrame, path: str, column_types: Mapping[str, str]) -> DataFrame:
    """Copy a source table to ``path`` as Snappy Parquet with declared types.

    Columns are converted exactly to ``column_types`` (name -> Spark SQL
    type) into a staged table first, so a value that does not convert fails
    the job with the earlier copy intact. Returns the landed files read back.
    """
    declared = source.select(*[F.col(n).try_cast(t).alias(n) for n, t in column_types.items()]).schema
    cols = [
        exact_cast(f.name, source.schema[f.name].dataType, f.dataType).alias(f.name) for f in declared.fields
    ]
    converted = stage(source.select(*cols))
    converted.rows.write.mode("overwrite").option("compression", "snappy").parquet(path)
    converted.discard()
    return source.sparkSession.read.parquet(path).select(*column_types)


class SavedSchema(NamedTuple):
    """Columns of the landing files that were there at ``seen_until``."""

    schema: T.StructType | None = None
    seen_until: str | None = None


def read_saved_schema(spark, path: str) -> SavedSchema:
    """What is remembered at ``path`` (JSON text on shared storage), if anything."""
    try:
        text = spark.read.text(path).first()
    except AnalysisException:
        text = None
    if text is None:
        return SavedSchema()
    saved = json.loads(text[0])
    return SavedSchema(T.StructType.fromJson(saved["schema"]), saved["seen_until"])


def save_schema(spark, saved: SavedSchema, path: str) -> None:
    text = json.dumps({"schema": saved.schema.jsonValue(), "seen_until": saved.seen_until})
    spark.createDataFrame([(text,)], "saved string").coalesce(1).write.mode("overwrite").text(path)


def evolve_schema(saved: T.StructType | None, inferred: T.StructType) -> T.StructType:
    """The saved schema plus any columns ``inferred`` adds, in arrival order.

    A column whose type differs from the saved one is rejected: files that
    change a type need a deliberate migration, not a silent cast.
    """
    if saved is None:
        return inferred
    known = {f.name: f for f in saved.fields}
    changed = [
        f"{f.name}: {known[f.name].dataType.simpleString()} -> {f.dataType.simpleString()}"
        for f in inferred.fields
        if f.name in known and known[f.name].dataType != f.dataType
    ]
    if changed:
        raise ValueError("landing files change column types: " + ", ".join(changed))
    return T.StructType(saved.fields + [f for f in inferred.fields if f.name not in known])


def landing_schema(spark, landing: str, schema_path: str) -> T.StructType:
    """The columns of all landing files, checked against the remembered ones and
    remembered for the next run.

    Only files that came since the last run are opened. Storage and driver may
    disagree on the time by up to an hour.
    """
    now = dt.datetime.now(dt.timezone.utc)
    saved = read_saved_schema(spark, schema_path)
    reader = spark.read.option("mergeSchema", "true")
    if saved.seen_until:
        reader = reader.option("modifiedAfter", saved.seen_until).option("timeZone", "UTC")
    try:
        schema = evolve_schema(saved.schema, reader.parquet(landing).schema)
    except AnalysisException as e:
        if saved.schema is None or "UNABLE_TO_INFER_SCHEMA" not in str(e):
            raise
        schema = saved.schema  # nothing has come
    save_schema(spark, SavedSchema(schema, f"{now - CLOCKS_DIFFER:%Y-%m-%dT%H:%M:%S}"), schema_path)
    return schema
