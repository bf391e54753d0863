"""Numbers and running digests of rows in order, for groups of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremora.llm.shipping import ship_package
from tremora.llm.tables import stored
from tremora.llm.wordhash import mix

# A row's digest counts this factor to the power of its position, so that order matters.
_FACTOR = np.uint64(0xD1342543DE82EF95)


def _powers(n: int) -> np.ndarray:
    """The factor to the power of 0 to n, modulo 2^64."""
    return np.multiply.accumulate(np.append(np.uint64(1), np.full(n, _FACTOR)))


def number_rows(rows: DataFrame, group: str, order: list[str | Column], digests: tuple[str, ...] = ()) -> DataFrame:
    """Add ``position``, from 1 within each group, and digests of the rows up to each one.

    Each column of ``digests`` holds a row's own 64-bit hash; it becomes the digest of the group's rows so
    far, and ``before_`` with its name that of the rows before. No rows have digest 0. Rows with a null group
    form one group. Rows that ``order`` doesn't tell apart must be equal for a repeatable result.

    Rows are sorted over all tasks, so a large group is spread over many. Only one row per run of a
    group (a batch of sorted rows) comes together to find where each run begins.
    """
    ship_package(rows.sparkSession)
    kept = [c for c in rows.columns if c not in digests]

    def running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = TaskContext.get().partitionId() << 33
        for batch in batches:
            code = batch[group].dictionary_encode("encode").indices.to_numpy()
            begins = np.flatnonzero(np.diff(code, prepend=-1))
            sizes = np.diff(begins, append=len(code))
            position = np.arange(len(code)) - np.repeat(begins, sizes) + 1
            powers = _powers(position.max(initial=0))[position]
            found = {"place": np.repeat(begins, sizes) + place, "ends": position == np.repeat(sizes, sizes), "position": position}
            for name in digests:
                own = mix(batch[name].to_numpy().view(np.uint64)) * powers
                total = np.cumsum(own, dtype=np.uint64)
                total -= np.repeat((total - own)[begins], sizes)
                found |= {name: total.view(np.int64), f"before_{name}": (total - own).view(np.int64)}
            yield pa.record_batch({c: batch[c] for c in kept} | found)
            place += len(code)

    def offsets(runs: pa.Table) -> pa.Table:
        runs = runs.sort_by("place")
        sizes = runs["position"].to_numpy()
        start = np.cumsum(sizes) - sizes
        factor = np.array([pow(int(_FACTOR), int(n), 1 << 64) for n in start], np.uint64)
        found = {"run": runs["place"], "start": start, "factor": factor.view(np.int64)}
        for name in digests:
            own = runs[name].to_numpy().view(np.uint64) * factor
            found[f"start_{name}"] = (np.cumsum(own, dtype=np.uint64) - own).view(np.int64)
        return pa.table(found)

    def shifted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = lambda c, other=0: pc.fill_null(batch[c], other).to_numpy()
            found = {"position": number("position") + number("start")}
            for name in digests:
                for column in (name, f"before_{name}"):
                    values = number(column).view(np.uint64) * number("factor", 1).view(np.uint64)
                    found[column] = (values + number(f"start_{name}").view(np.uint64)).view(np.int64)
            yield pa.record_batch({c: batch[c] for c in kept} | found)

    fields = [f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in kept]
    added = ["position bigint", *(f"`{x}` bigint" for c in digests for x in (c, f"before_{c}"))]
    spread = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    local = stored(spread.mapInArrow(running, ", ".join([*fields, "place bigint", "ends boolean", *added])))
    runs = local.where("ends").select(F.col(group).alias("owner"), "place", "position", *digests)
    split = runs.groupBy("owner").count().where("count > 1").select(F.col("owner").alias("split"))
    starts = runs.join(split, F.col("owner").eqNullSafe(F.col("split")), "left_semi").groupBy("owner")
    starts = starts.applyInArrow(offsets, ", ".join(["run bigint", "start bigint", "factor bigint", *(f"`start_{c}` bigint" for c in digests)]))
    return local.join(starts, F.col("place") == F.col("run"), "left").mapInArrow(shifted, ", ".join([*fields, *added]))
