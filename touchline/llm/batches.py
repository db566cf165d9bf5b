"""Working through document tables in Arrow batches of bounded size.

Python operators add columns to documents with :func:`add_columns`: rows keep
their place in the table, so no shuffle and no join back is needed.  Very long
texts are never gathered in large numbers, because a batch is cut by the bytes
of its texts as well as by rows.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from touchline.sources.workspace import base_dir

PART_BYTES = 4_000_000


def parts(batch: pa.RecordBatch, column: str, limit: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts add up to about ``limit`` bytes each."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0), dtype=np.int64)
    group = np.cumsum(sizes) // limit
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(sizes)]):
        yield batch.slice(start, end - start)


def add_columns(df: DataFrame, text: str, schema: str, start: Callable, keep: list[str] | None = None) -> DataFrame:
    """``df`` with the columns of ``schema`` computed from its text column.

    ``start`` is called once per task and returns a function from a list of
    texts (null texts are None) to one sequence per new column.  ``keep`` names
    the columns to carry, all by default; a carried column whose name clashes
    with a new one gives way to it.
    """
    added = StructType.fromDDL(schema)
    new = {f.name.lower() for f in added}
    carried = [f for f in df.schema if f.name.lower() not in new and (keep is None or f.name in keep)]
    types = [to_arrow_type(f.dataType) for f in added]
    names = [f.name for f in carried] + added.names

    def run(batches):
        compute = start()
        for batch in batches:
            for part in parts(batch, text):
                columns = compute(part[text].to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part[f.name] for f in carried] + [pa.array(c, t) for c, t in zip(columns, types)], names=names)

    read = list(dict.fromkeys([f.name for f in carried] + [text]))
    return df.select(*(f"`{c}`" for c in read)).mapInArrow(run, StructType([*carried, *added]))


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, with its lineage cut."""
    base_dir(df.sparkSession)
    return df.checkpoint()
