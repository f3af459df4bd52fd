"""Deal records to weighted shards by rendezvous hashing.

Each record scores every shard by a hash of its key and the shard's number and
goes to the best. The choice depends on the key and the shards alone, so a new
shard only takes records that it wins, and no record moves between old shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acervo.llm.numbering import number_within
from acervo.session import cut_lineage


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, of a record with this key; a shard's share follows its weight.

    A null key counts as one key of its own. Shards of weight 0 get nothing.
    """
    offers = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            draw = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) * F.lit(2.0**-53)
            offers.append(F.struct((-F.log(draw) / F.lit(float(weight))).alias("cost"), F.lit(shard).alias("shard")))
    if not offers:
        raise ValueError("no shard has a positive weight")
    return (F.least(*offers) if len(offers) > 1 else offers[0])["shard"]


def assign_shards(docs: DataFrame, weights: Sequence[float], key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per record: its key, size, text checksum, shard, slot, and shard after growth.

    ``size`` is the text's UTF-8 length plus 1 (a null text counts as empty),
    ``slot`` numbers a shard's records from 0 without gaps, and ``grown_shard`` is
    the shard if one more of average weight joins. Repeated keys share a shard but
    get slots of their own; an empty table gives no rows. Only keys and sizes are
    shuffled, never texts.
    """
    grown = [*weights, sum(weights) / len(weights)]
    content = F.coalesce(F.col(text), F.lit(""))
    placed = cut_lineage(
        docs.select(
            F.col(key),
            (F.octet_length(content) + 1).cast("long").alias("size"),
            F.crc32(content).alias("text_crc32"),
            shard_of(F.col(key), weights).alias("shard"),
            shard_of(F.col(key), grown).alias("grown_shard"),
            F.monotonically_increasing_id().alias("_row"),
        )
    )
    return number_within(placed, "shard", "_row", "slot").drop("_row")
