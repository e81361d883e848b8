"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.llm.text import mix
from affinity.plans.outputs import write_table
from affinity.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the session's shared folder and read back.

    Cuts the lineage at files every executor can reach, and lets Spark see
    the size of the result when it chooses how to join it.
    """
    return write_table(df, f"{new_run_dir(df.sparkSession, name)}/table")


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is not in ``ids``; rows without a doc_id stay.

    Only the ids are hashed or broadcast, the texts are never sorted.
    """
    return docs.join(ids.select("doc_id").hint("shuffle_hash"), "doc_id", "left_anti").select(*docs.columns)


@dataclass(frozen=True)
class KeyFilter:
    """A bitmap of fixed size that holds every key of a set and few others.

    Tasks drop rows whose key is surely not in the set before they shuffle
    the rest to the join that decides.  The size bound makes it safe to send
    to every task however large the set is; a set too large for the bitmap
    only lets more rows pass.
    """

    bits: np.ndarray
    """Packed bits, a power of two of them."""

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        slot = mix(keys.astype(np.uint64)) & np.uint64(8 * len(self.bits) - 1)
        return (self.bits[(slot >> np.uint64(3)).astype(np.int64)]
                >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def key_filter(keys: DataFrame, log2_bits: int = 24) -> KeyFilter:
    """The :class:`KeyFilter` of the one BIGINT column of ``keys``; the driver gets its bits only (2 MB by default)."""
    name = keys.columns[0]

    def slots(batches):
        import pyarrow as pa
        for batch in batches:
            values = batch.column(0).drop_null().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            slot = np.unique(mix(values) & np.uint64(2**log2_bits - 1)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(slot >> 6), pa.array(np.int64(1) << (slot & 63))],
                                             names=["word", "bit"])

    words = (keys.select(F.col(name)).mapInArrow(slots, "word bigint, bit bigint")
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas())
    bits = np.zeros(2**log2_bits // 64, np.int64)
    bits[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return KeyFilter(bits.view(np.uint8))
