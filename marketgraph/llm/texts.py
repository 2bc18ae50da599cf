"""Running per-text Python work inside Spark tasks, in bounded pieces.

Spark partitions the rows and hands each task Arrow batches. A batch is cut
into pieces of a few million characters, so a worker's memory follows the
longest text, not the batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

PIECE_BYTES = 4_000_000

# Word separators shared by the operators: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def pieces(batch: pa.RecordBatch, column: int, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of ``batch`` whose texts in ``column`` hold about ``limit`` bytes at most (one row at least)."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    start = total = 0
    for row, size in enumerate(sizes):
        if total + size > limit and row > start:
            yield batch.slice(start, row - start)
            start, total = row, 0
        total += size
    if start < len(sizes):
        yield batch.slice(start)


def add_text_columns(docs: DataFrame, new_columns: str, start: Callable[[], Callable[[list], list]],
                     text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add columns computed from each row's whole value of ``text_col``.

    ``start()`` runs once per task and returns a function from a list of
    values (nulls become the type's empty value) to one list or Arrow array
    per new column; ``new_columns`` gives their names and types. ``keep``
    names the columns to carry along (default: all). A carried column with
    the name of a new one is replaced by it.
    """
    added = StructType.fromDDL(new_columns)
    names = {f.name.lower() for f in added}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in names]
    # A text that is carried along travels to the worker only once.
    place = kept.index(text_col) if text_col in kept else len(kept)
    source = docs.select(*kept) if place < len(kept) else docs.select(*kept, F.col(text_col).alias("_value"))
    schema = StructType([*source.schema.fields[:len(kept)], *added.fields])
    empty = b"" if docs.schema[text_col].dataType.typeName() == "binary" else ""

    def run(batches):
        arrow = to_arrow_schema(schema)
        compute = start()
        for batch in batches:
            for piece in pieces(batch, place):
                values = [empty if v is None else v for v in piece.column(place).to_pylist()]
                made = compute(values)
                columns = [*piece.columns[:len(kept)], *made]
                yield pa.RecordBatch.from_arrays(
                    [c.cast(t) if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, arrow.types)],
                    schema=arrow)

    return source.mapInArrow(run, schema)


def word_count(text: Column | str) -> Column:
    """Number of words of a text column; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def row_key(*columns: str) -> Column:
    """A hash that identifies a row by these columns; nulls at different places give different keys."""
    return F.xxhash64(*[part for name in columns for part in (F.col(name), F.col(name).isNull())])
