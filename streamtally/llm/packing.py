"""Best-fit packing of documents into training sequences, with conflicts.

A sequence never holds two documents of one source, nor two copies of one text. Documents are dealt
into shards that are packed on their own, longest first. The open bins of a shard are ordered by the
room they have left and carry bitmaps of the sources and duplicate clusters in them. A document looks
from the tightest bin it fits into upwards until a bin has no conflict, and opens a new one otherwise.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.common import Scratch

#: Documents and parts of documents that a task packs together.
SHARD_PARTS = 4096


def best_fit(lengths: list[int], sources: list, clusters: list, capacity: int) -> list[tuple[int, int]]:
    """(bin, place in it) for each part; lengths are at most ``capacity``."""
    bits: dict = {}
    source_bit = [0 if s is None else 1 << bits.setdefault(s, len(bits)) for s in sources]
    repeated = {c for c, n in Counter(clusters).items() if n > 1 and c is not None}
    bits = {}
    cluster_bit = [1 << bits.setdefault(c, len(bits)) if c in repeated else 0 for c in clusters]
    rooms: list[tuple[int, int]] = []  # (room, bin), tightest first
    in_sources, in_clusters, places = [], [], [(0, 0)] * len(lengths)
    for part in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        length, source, cluster = lengths[part], source_bit[part], cluster_bit[part]
        at = bisect_left(rooms, (length, -1))
        while at < len(rooms) and (in_sources[rooms[at][1]] & source or in_clusters[rooms[at][1]] & cluster):
            at += 1
        if at < len(rooms):
            room, chosen = rooms.pop(at)
        else:
            room, chosen = capacity, len(in_sources)
            in_sources.append(0)
            in_clusters.append(0)
        places[part] = chosen, capacity - room
        in_sources[chosen] |= source
        in_clusters[chosen] |= cluster
        if room > length:
            insort(rooms, (room - length, chosen))
    return places


def pack(spark: SparkSession, docs: DataFrame, capacity: int, id_col: str = "doc_id", length_col: str = "n_tokens",
         source: Column | None = None, cluster: Column | None = None) -> DataFrame:
    """(id, part, first_token, tokens, sequence, position): where each part of each document goes.

    A document longer than ``capacity`` is cut into full sequences and a rest, so every token has one place.
    Empty documents and those of null length take no room: they have one row without a sequence. Null
    sources and clusters conflict with nothing. Ids can be null or repeat; rows are packed one by
    one. An empty table gives an empty table. Sequences are numbered uniquely, not without gaps.
    """
    scratch = Scratch(spark, "packing")
    none = F.lit(None).cast("string")
    rows = scratch.keep(docs.select(F.col(id_col).alias("id"), F.greatest(F.coalesce(F.col(length_col), F.lit(0)), F.lit(0)).cast("long").alias("length"),
                                    (none if source is None else source).alias("source"), (none if cluster is None else cluster).alias("cluster")))
    parts = rows.withColumn("row", F.monotonically_increasing_id()).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(F.col("length") / capacity).cast("int") - 1, F.lit(0)))))
    first = F.col("part").cast("long") * capacity
    parts = parts.select("row", "id", "part", first.alias("first_token"), F.least(F.col("length") - first, F.lit(capacity)).alias("tokens"), "source", "cluster")
    shards = max(1, math.ceil((rows.agg(F.sum(F.greatest(F.ceil(F.col("length") / capacity), F.lit(1)))).first()[0] or 0) / SHARD_PARTS))

    def run(key: tuple, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("row", "ascending"), ("part", "ascending")])
        some = [k for k, n in enumerate(shard.column("tokens").to_pylist()) if n]
        columns = [shard.column(c).take(pa.array(some, pa.int64())).to_pylist() for c in ("tokens", "source", "cluster")]
        sequence, position = [None] * shard.num_rows, [None] * shard.num_rows
        for k, (chosen, place) in zip(some, best_fit(*columns, capacity), strict=True):
            sequence[k], position[k] = (key[0].as_py() << 32) + chosen, place
        return pa.table({**{c: shard.column(c) for c in ("id", "part", "first_token", "tokens")},
                         "sequence": pa.array(sequence, pa.int64()), "position": pa.array(position, pa.int64())})

    id_type = rows.schema["id"].dataType.simpleString()
    return parts.groupBy(F.pmod(F.xxhash64("row", "part"), F.lit(shards)).alias("shard")).applyInArrow(
        run, f"id {id_type}, part int, first_token long, tokens long, sequence long, position long")
