"""Deal documents into shards of equal row counts that keep equal texts together.

Documents with equal texts are a group. Large groups are placed first, one by
one. The others go in units, each of many groups, to the shards with most
room; what fits nowhere is dealt into smaller units and placed again.
Documents without a group then fill the shards up to the row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.llm.tables import numbered, stored

_TEXT = ["text_hash", "text_crc32", "size"]  # together they name a text


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """(``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot``) for every row of ``docs``.

    Row counts of shards differ by at most one; ``slot`` numbers the rows of a
    shard from 0. ``size`` is the text's UTF-8 bytes plus 8. A NULL text
    counts as empty. A group that no shard has room for is split over as few
    shards as can take it. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    nodes = stored(docs.select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash")), "nodes")
    total = nodes.count()
    quota = [total // shards + (i < total % shards) for i in range(shards)]
    groups = stored(nodes.groupBy(*_TEXT).agg(F.count(F.lit(1)).alias("copies")), "groups")
    room, large = list(quota), max(1, quota[0] // 50)
    pieces = _place_large(groups.filter(F.col("copies") > large), room)
    shard = _place_units(groups.filter(F.col("copies").between(2, large)), room)
    marked = nodes.join(groups, _TEXT).withColumn(
        "shard", F.when(F.col("copies").between(2, large), F.coalesce(shard, F.lit(-1))).otherwise(-1))
    marked = _deal_large(marked.withColumn("large", F.col("copies") > large).drop("copies"), pieces)
    placed, counts = numbered(marked, "shard", "slot")
    return _fill(placed, {r["shard"]: r["rows"] for r in counts.collect()}, quota)


def _place_large(groups: DataFrame, room: list[int]) -> list[tuple[tuple, list[tuple[int, int]]]]:
    """(text, [(shard, rows)]) of every large group; takes the rows from ``room``.

    A group goes where it fits most closely, or else fills the emptiest shards.
    """
    out = []
    for *text, left in sorted(groups.select(*_TEXT, "copies").collect(), key=lambda g: (-g["copies"], g)):  # 50 a shard at most
        parts = []
        while left:
            fits = [i for i, r in enumerate(room) if r >= left]
            shard = min(fits, key=room.__getitem__) if fits else max(range(len(room)), key=room.__getitem__)
            parts.append((shard, min(left, room[shard])))
            room[shard] -= parts[-1][1]
            left -= parts[-1][1]
        out.append((tuple(text), parts))
    return out


def _place_units(groups: DataFrame, room: list[int]) -> Column:
    """The shard of a text by its hash, NULL if its group fits nowhere; takes the rows from ``room``."""
    units, found = 64 * len(room), [F.lit(None).cast("int")]
    while True:
        unit = F.pmod(F.xxhash64(*_TEXT, F.lit(len(found))), F.lit(units)).cast("int")
        waiting = (groups.filter(F.coalesce(*found).isNull()).groupBy(unit.alias("unit"))
                   .agg(F.sum("copies").alias("rows")).collect())  # one row per unit
        target = [""] * units
        for r in sorted(waiting, key=lambda r: (-r["rows"], r["unit"])):
            shard = max(range(len(room)), key=room.__getitem__)
            if room[shard] >= r["rows"]:
                target[r["unit"]] = str(shard)
                room[shard] -= r["rows"]
        if not any(target):
            return F.coalesce(*found)
        # One literal in place of a column for every unit; "" becomes NULL.
        found.append(F.get(F.split(F.lit(",".join(target)), ","), unit).try_cast("int"))


def _deal_large(marked: DataFrame, pieces: list[tuple[tuple, list[tuple[int, int]]]]) -> DataFrame:
    """Give the rows of large groups their shards, those of a split group by their number in it."""
    columns = [c for c in marked.columns if c != "large"]
    if not pieces:
        return marked.select(*columns)
    spark = marked.sparkSession
    marked = stored(marked, "marked")
    names = spark.createDataFrame([(*text, i) for i, (text, _) in enumerate(pieces)],
                                  "text_hash long, text_crc32 long, size long, group_no int")
    rows, _ = numbered(marked.filter("large").join(F.broadcast(names), _TEXT), "group_no", "row_in_group")
    parts = []
    for i, (_, dealt) in enumerate(pieces):
        start = 0
        for shard, n in dealt:
            parts.append((i, start, start + n, shard))
            start += n
    parts = spark.createDataFrame(parts, "group_no int, first long, after long, part_shard int")
    within = (F.col("row_in_group") >= F.col("first")) & (F.col("row_in_group") < F.col("after"))
    dealt = (rows.join(F.broadcast(parts), "group_no").filter(within)
             .withColumn("shard", F.col("part_shard")).select(*columns))
    return marked.filter(~F.col("large")).select(*columns).unionByName(dealt)


def _fill(placed: DataFrame, held: dict[int, int], quota: list[int]) -> DataFrame:
    """Deal the rows of shard -1, and what exceeds a quota, into the free slots."""
    kept = [min(held.get(i, 0), q) for i, q in enumerate(quota)]
    starts, over, at, next_over = [], [], 0, held.get(-1, 0)
    for i, q in enumerate(quota):
        starts.append(at)
        over.append(next_over)
        at += q - kept[i]
        next_over += held.get(i, 0) - kept[i]
    ends = [*starts[1:], at]

    def of(values: list[int], index) -> F.Column:
        return F.get(F.array(*[F.lit(int(v)).cast("long") for v in values]), index)

    single = F.col("shard") < 0
    waiting = F.when(single, F.col("slot")).when(
        F.col("slot") >= of(quota, F.col("shard")),
        of(over, F.col("shard")) + F.col("slot") - of(quota, F.col("shard")))
    target = F.size(F.filter(F.array(*[F.lit(int(e)).cast("long") for e in ends]), lambda e: e <= F.col("waiting")))
    free = F.col("waiting").isNotNull()
    return (placed.withColumn("waiting", waiting).withColumn("target", target)
            .select("doc_id", "size", "text_crc32",
                    F.when(free, F.col("target")).otherwise(F.col("shard")).cast("int").alias("shard"),
                    F.when(free, F.col("waiting") - of(starts, F.col("target")) + of(kept, F.col("target")))
                    .otherwise(F.col("slot")).alias("slot")))
