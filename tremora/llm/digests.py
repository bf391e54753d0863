"""SHA-256 of texts joined in order, without holding a joined text in memory."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

from tremora.llm.shipping import ship_package


def ordered_digests(rows: DataFrame, group: list[str], order: list[str], text_col: str, separator: str) -> DataFrame:
    """One row per group: its columns and ``sha256`` (lower-case hex) of its texts, joined in order.

    A null text counts as empty. A digest has to be computed in order, so one task reads all texts of
    a group, but never holds more than a batch of them.
    """
    ship_package(rows.sparkSession)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, found = None, None
        for batch in batches:
            done = []
            for *key, text in zip(*(batch[c].to_pylist() for c in [*group, text_col])):
                if found is None or key != last:
                    if found is not None:
                        done.append((*last, found.hexdigest()))
                    last, found = key, sha256()
                else:
                    found.update(separator.encode())
                found.update((text or "").encode())
            yield table(done)
        if found is not None:
            yield table([(*last, found.hexdigest())])

    def table(done: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch({c: pa.array([row[i] for row in done], kind) for i, (c, kind) in enumerate(types.items())})

    types = {c: to_arrow_type(rows.schema[c].dataType) for c in group} | {"sha256": pa.string()}
    fields = [f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in group]
    sorted_rows = rows.select(*group, *order, text_col).repartition(*group).sortWithinPartitions(*group, *order)
    return sorted_rows.mapInArrow(digest, ", ".join([*fields, "sha256 string"]))
