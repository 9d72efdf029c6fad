"""Append columns that a Python function computes from the text of each row."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from panelcast.llm.words import slices


def append_columns(
    documents: DataFrame,
    compute: Callable[[pa.RecordBatch], dict[str, pa.Array]],
    added: str,
    text: str = "text",
    keep: Sequence[str] | None = None,
    state: Sequence[str] = (),
) -> DataFrame:
    """``documents`` with the columns of the DDL string ``added``, computed from slices of rows.

    ``keep`` names the input columns to return, all by default; a column that
    ``added`` or ``compute`` also names is replaced.  ``state`` names columns
    that ``compute`` reads although they are not returned as they are.  Rows
    stay in their partitions, so nothing is shuffled.
    """
    new = StructType.fromDDL(added)
    names = {f.name.lower() for f in new}
    kept = [f for f in documents.schema if f.name.lower() not in names and (keep is None or f.name in keep)]
    schema = StructType([*kept, *new])
    read = list(dict.fromkeys([text, *(f.name for f in kept), *state]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            made = compute(part)
            yield pa.RecordBatch.from_arrays(
                [made[f.name] if f.name in made else part.column(f.name) for f in schema], [f.name for f in schema])

    return documents.select(*[f"`{c}`" for c in read]).mapInArrow(run, schema)
