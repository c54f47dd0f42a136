"""Passing columns through Arrow batches beside what an operator adds."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def texts_as_bytes(docs: DataFrame, *columns: str, text: str = "text") -> DataFrame:
    """The named columns and the text as UTF-8 bytes, so tasks skip decoding."""
    return docs.select(*columns, F.col(text).cast("binary").alias(text))


def as_text(values: Sequence[bytes | None]) -> pa.Array:
    """UTF-8 bytes as an Arrow text column."""
    return pa.array(values, pa.binary()).view(pa.string())


def add_columns(
    docs: DataFrame,
    added: Mapping[str, T.DataType],
    compute: Callable[[pa.RecordBatch], Mapping[str, pa.Array]],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add columns that ``compute`` derives from each batch of rows.

    ``keep`` names the input columns to pass on (all of them if omitted). An
    added column replaces an input column of the same name.
    """
    names = docs.columns if keep is None else keep
    fields = [f for f in docs.schema.fields if f.name in names and f.name not in added]
    fields += [T.StructField(name, kind) for name, kind in added.items()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = compute(batch)
            yield pa.RecordBatch.from_arrays(
                [new[f.name] if f.name in new else batch.column(f.name) for f in fields],
                [f.name for f in fields],
            )

    return docs.mapInArrow(run, T.StructType(fields))
