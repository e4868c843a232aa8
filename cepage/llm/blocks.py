"""Run a function over the texts of a DataFrame, block by block."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cepage.llm.textarrays import Texts, text_blocks


def map_texts(docs: DataFrame, text: str, kept: Sequence[str], added: str,
              function: Callable[[Texts], Sequence]) -> DataFrame:
    """Return the ``kept`` columns and the columns that ``function`` gives for each block of texts.

    ``added`` declares the new columns as in ``"score double, flag boolean"``.
    Every input row gives one row, in order.
    """
    fresh = StructType.fromDDL(added)
    # A text that is kept is sent to the function once.
    place = kept.index(text) if text in kept else len(kept)
    schema = StructType([docs.schema[name] for name in kept] + fresh.fields)
    names = schema.names

    def run(batches):
        for batch in batches:
            for texts in text_blocks(batch.column(place)):
                arrays = [column.slice(texts.first_row, len(texts.starts)) for column in batch.columns[:len(kept)]]
                made = [x if isinstance(x, pa.Array) else pa.array(x) for x in function(texts)]
                yield pa.record_batch(arrays + made, names=names)

    return docs.select(*[docs[f"`{name}`"] for name in [*kept, text][:max(len(kept), place + 1)]]).mapInArrow(run, schema)


def free_name(docs: DataFrame, name: str) -> str:
    """Return ``name``, with underscores before it if ``docs`` has such a column."""
    taken = {column.lower() for column in docs.columns}
    while name.lower() in taken:
        name = "_" + name
    return name
