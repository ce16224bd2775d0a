"""Packs tokenized documents into training sequences of a fixed length.

Hierarchical best fit: pieces are dealt into groups, each group is packed by
best fit, bins with hardly any room left are set aside, and the underfull bins
become the items of the next round, in fewer groups. The rounds end when what
is left fits one group, or when a round no longer saves a bin. Pieces of a few
tokens wait until then and fill the room that is left in any bin.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.tables import stored
from fareline.llm.tokens import encoder

CAPACITY = 1024
END_ID = 2
ROOM = 4
GROUP_ITEMS = 50_000
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def document_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Tokenizes whole texts and cuts those longer than ``capacity``.

    A document is its token ids and ``end_id``; a null text has only the latter.
    In a long document every piece is full but the first, which takes the rest.
    """

    def run(batches):
        names = [part.split()[0] for part in PIECE.split(", ")]
        for batch in batches:
            for low in range(0, len(batch), 500):
                part, rows = batch.slice(low, 500), []
                texts = [t or "" for t in part.column("text").to_pylist()]
                for doc, ids in zip(part.column("doc_id").to_pylist(), encoder(tokenizer).encode(texts), strict=True):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    edges = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                    for i, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                        rows.append((doc, i, a, b - a, zlib.crc32(ids[a:b].tobytes())))
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select("doc_id", "text").mapInArrow(run, PIECE)


def best_fit(lengths: np.ndarray, capacity: int, rooms: Sequence[int] = ()) -> np.ndarray:
    """The bin of each item when items, longest first, go where they leave the least room.

    Bins 0 and up are already open with the given ``rooms``; later ones are new.
    """
    bins = np.empty(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms, count = 0, len(rooms)
    for opened, room in enumerate(rooms):
        if room:
            by_room[room].append(opened)
            open_rooms |= 1 << int(room)
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = open_rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                open_rooms ^= 1 << room
        else:
            room, chosen, count = capacity, count, count + 1
        bins[i] = chosen
        room -= length
        if room:
            by_room[room].append(chosen)
            open_rooms |= 1 << room
    return bins


def _fill_rooms(bins: DataFrame, small: DataFrame, capacity: int) -> DataFrame:
    """Places ``small`` items behind what ``bins`` hold, and in new bins when no room is left."""
    schema = f"sequence_id long, offset long, members {small.schema['members'].dataType.simpleString()}"

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("waits", kind="stable", ignore_index=True)
        waits = rows["waits"].to_numpy(bool)
        filled = rows["filled"].to_numpy()
        rows["bin"] = np.append(np.arange((~waits).sum()), best_fit(filled[waits], capacity, capacity - filled[~waits]))
        by_bin = rows.groupby("bin")
        rows["offset"] = by_bin["filled"].cumsum() - rows["filled"]
        rows["sequence_id"] = by_bin["sequence_id"].transform("first")
        return rows.loc[waits, ["sequence_id", "offset", "members"]]

    no_members = F.lit(None).cast(small.schema["members"].dataType)
    rooms = bins.where(F.col("filled") < capacity).select("sequence_id", "filled", no_members.alias("members"), F.lit(False).alias("waits"))
    rows = rooms.unionByName(small.withColumn("waits", F.lit(True)))
    groups = -(-rows.count() // GROUP_ITEMS)
    return rows.groupBy(F.pmod(F.xxhash64("sequence_id"), F.lit(max(1, groups)))).applyInPandas(fill, schema)


def pack_sequences(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces whose ``length`` is 1 to ``capacity``.

    The pieces of a sequence follow each other without gaps from offset 0.
    """
    fields = [f for f in pieces.columns if f not in ("sequence_id", "offset")]
    item = [F.monotonically_increasing_id().alias("sequence_id"), F.col("length").alias("filled"), F.array(F.struct(*fields)).alias("members")]
    pieces = stored(pieces.select(*item), "pieces")
    full, is_small = F.col("filled") >= capacity - ROOM, F.col("filled") <= ROOM
    final = [pieces.where(full & ~is_small)]
    items, small = pieces.where(~full & ~is_small), pieces.where(is_small)
    left = items.count()
    schema = items.schema

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        bins = best_fit(rows["filled"].to_numpy(), capacity)
        order = np.argsort(bins, kind="stable")
        cuts = np.flatnonzero(np.diff(bins[order], prepend=-1, append=len(bins)))
        members, filled = rows["members"].to_numpy()[order], rows["filled"].to_numpy()[order]
        joined = [[m for part in members[a:b] for m in part] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        # A bin takes the id of its first item, which no other bin holds.
        ids = rows["sequence_id"].to_numpy()[order][cuts[:-1]]
        return pd.DataFrame({"sequence_id": ids, "filled": np.add.reduceat(filled, cuts[:-1]), "members": joined})

    turn = 0
    while left:
        groups = -(-left // GROUP_ITEMS)
        key = F.pmod(F.xxhash64("sequence_id", F.lit(turn)), F.lit(groups))
        packed = items.withColumn("group", key).groupBy("group")
        packed = stored(packed.applyInPandas(lambda _, rows: pack(rows[schema.names]), schema), "bins")
        bins, rest = packed.agg(F.count("*"), F.count(F.when(~full, 1))).first()
        if groups == 1 or bins == left:
            final.append(packed)
            break
        final.append(packed.where(full))
        items, left, turn = packed.where(~full), rest, turn + 1

    bins = final[0]
    for more in final[1:]:
        bins = bins.union(more)
    before = F.aggregate(F.slice("members", F.lit(1), F.col("at")), F.lit(0).cast("long"), lambda n, m: n + m["length"])
    placed = bins.select("sequence_id", "members", F.posexplode("members").alias("at", "member"))
    placed = placed.select("member.*", "sequence_id", before.alias("offset"))
    if small.isEmpty():
        return placed
    filled = stored(_fill_rooms(bins, small, capacity), "filled-rooms")
    return placed.unionByName(filled.select(F.inline("members"), "sequence_id", "offset"))
