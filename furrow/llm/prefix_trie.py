"""The trie of conversation prefixes: which turns conversations share from their start on.

It is built as a burst trie. A prefix that many turns follow is a head: only
counts are kept for it, and its conversations burst into one container per
next turn. Containers hold few turns, so they are sorted and swept into nodes
one after another. Sums over the part of the trie below a head need no walk:
they follow from what each conversation owns (see ``_below_heads``).
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.llm.tables import stored
from furrow.operators.ids import assign_positions
from furrow.session import work_root

#: A prefix by two 64-bit hashes of its turns, and the prefix one turn shorter; the root is (0, 0).
KEY, ABOVE = ["a", "b"], ["above_a", "above_b"]
#: Rows of one group that a running total takes in one piece.
_PIECE = 1024
_NODE = ("depth int, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string, above_a long, above_b long")
_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def _running(df: DataFrame, group: str, columns: dict[str, str], total: Callable[[str], Column],
             add: Callable[[Column, Column], Column]) -> DataFrame:
    """Add running totals of ``columns`` (name: new name) within ``group`` by ``depth``.

    A long group is taken in pieces, so that no task gets all of it.
    """
    df = df.withColumn("piece", F.floor(F.col("depth") / _PIECE))
    within = Window.partitionBy(group, "piece").orderBy("depth")
    earlier = Window.partitionBy(group).orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    before = (df.groupBy(group, "piece").agg(*[total(c).alias(c) for c in columns])
              .select(group, "piece", *[total(c).over(earlier).alias(f"{c}_before") for c in columns])
              .filter(F.col("piece") > 0))
    return (df.select("*", *[total(c).over(within).alias(new) for c, new in columns.items()])
            .join(before, [group, "piece"], "left")
            .withColumns({new: add(F.col(new), F.coalesce(f"{c}_before", F.lit(0))) for c, new in columns.items()})
            .drop("piece", *[f"{c}_before" for c in columns]))


def _prefixes(turns: DataFrame) -> DataFrame:
    """Every turn with its depth, the turns after it (``rest``), its words, and its prefix's ``KEY`` and ``ABOVE``."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashed = turns.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), "turn", F.xxhash64(role, text).alias("h"), F.xxhash64(text, role).alias("i"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("h"), F.col("i")]
    placed = assign_positions(hashed, order, "place")
    lengths = stored(placed.groupBy("conv_id").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("turns")), "lengths")
    depth = (F.col("place") - F.col("first") + 1).cast("int")
    rows = stored(placed.join(lengths, "conv_id").withColumn("depth", depth).select(
        "conv_id", "depth", (F.col("turns") - F.col("depth")).alias("rest"), "words",
        F.xxhash64("depth", "h", "i").alias("own_a"), F.xxhash64("i", "depth", "h").alias("own_b")), "turns")
    found = _running(rows, "conv_id", {"own_a": "a", "own_b": "b"}, F.bit_xor, lambda x, y: x.bitwiseXOR(y))
    return stored(found.select("conv_id", "depth", "rest", "words", *KEY, *[
        F.col(c).bitwiseXOR(F.col(f"own_{c}")).alias(f"above_{c}") for c in KEY]), "prefixes")


class _Open:
    """A node whose members are still coming in."""

    def __init__(self, depth: int, key: tuple[int, int], words: int):
        self.depth, self.key, self.words = depth, key, words
        self.conv_id, self.n_convs, self.n_leaves, self.saved = None, 0, 0, 0
        self.ends: list[int] = []
        self.children: list[list] = []

    def joined(self, conv_id: int, n_convs: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_convs += n_convs


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of containers whose conversations come sorted by their turns."""
    names = [c.split()[0] for c in _NODE.split(", ")]
    types = [{"int": pa.int32(), "long": pa.int64(), "string": pa.string()}[c.split()[1]] for c in _NODE.split(", ")]
    path: list[_Open] = []
    ready: list[list] = []

    def close(above: tuple) -> None:
        node = path.pop()
        saved = node.saved + (node.n_convs - 1) * node.words
        digest = hashlib.sha256(",".join(map(str, node.ends)).encode()).hexdigest()
        row = [node.depth, node.conv_id, None, node.n_convs, len(node.children), node.n_leaves or 1, saved, digest, *above]
        for child in node.children:
            child[2] = node.conv_id
        ready.extend(node.children)
        if path:
            path[-1].joined(node.conv_id, node.n_convs)
            path[-1].n_leaves += node.n_leaves or 1
            path[-1].saved += saved
            path[-1].children.append(row)
        else:
            ready.append(row)

    def close_to(length: int) -> None:
        while len(path) > length:
            close(above if len(path) == 1 else (None, None))

    def rows() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*ready), types)], names=names)
        ready.clear()
        return batch

    above = (None, None)
    for batch in batches:
        turns = batch.column("path")
        ends, fields = turns.offsets.to_pylist(), turns.values
        depths, a, b, words, up_a, up_b = (fields.field(n).to_pylist() for n in ("depth", *KEY, "words", *ABOVE))
        for conv_id, start, end in zip(batch.column("conv_id").to_pylist(), ends, ends[1:]):
            same = 0
            while same < min(len(path), end - start) and path[same].key == (a[start + same], b[start + same]):
                same += 1
            close_to(same)
            if not same:
                above = up_a[start], up_b[start]
            path.extend(_Open(depths[i], (a[i], b[i]), words[i]) for i in range(start + same, end))
            path[-1].ends.append(conv_id)
            path[-1].joined(conv_id, 1)
            if len(ready) >= 10_000:
                yield rows()
    close_to(0)
    if ready:
        yield rows()


def _end_digests(ends: DataFrame) -> DataFrame:
    """(``KEY``, ``ends_sha256``): digest of all conv_ids of a key, ascending and joined by commas.

    Ids are first joined in many tasks; then only the pieces of text of one key meet, and are read as a stream.
    """
    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces: dict[tuple, list[int]] = {}
            for a, b, conv_id in zip(*(batch.column(c).to_pylist() for c in (*KEY, "conv_id"))):
                pieces.setdefault((a, b), []).append(conv_id)
            yield pa.RecordBatch.from_pylist([{"a": a, "b": b, "first": ids[0], "ids": ",".join(map(str, ids))}
                                              for (a, b), ids in pieces.items()], schema)

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(c) for c in (*KEY, "ids"))):
                if (a.as_py(), b.as_py()) == key:
                    digest.update(b",")
                else:
                    done += [(*key, digest.hexdigest())] if key else []
                    key, digest = (a.as_py(), b.as_py()), hashlib.sha256()
                digest.update(ids.as_py().encode())
            yield pa.RecordBatch.from_pylist([dict(zip((*KEY, "ends_sha256"), row)) for row in done], out)
        if key:
            yield pa.RecordBatch.from_pylist([dict(zip((*KEY, "ends_sha256"), (*key, digest.hexdigest())))], out)

    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("first", pa.int64()), ("ids", pa.string())])
    out = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])
    return (ends.repartitionByRange(*KEY, "conv_id").sortWithinPartitions(*KEY, "conv_id")
            .mapInArrow(joined, "a long, b long, first long, ids string")
            .repartition(*KEY).sortWithinPartitions(*KEY, "first")
            .mapInArrow(digested, "a long, b long, ends_sha256 string"))


def _below_heads(heads: DataFrame, tops: DataFrame, members: DataFrame) -> DataFrame:
    """``heads`` with ``n_leaves`` and ``saved_tokens`` of all that lies below them, themselves included.

    A node belongs to its smallest conversation. Whatever the members of a
    head own lies below it, except what its own owner has above it.
    """
    owned = stored(heads.select("conv_id", "leaf", "saved")
                   .unionByName(tops.select("conv_id", F.col("n_leaves").alias("leaf"), F.col("saved_tokens").alias("saved")))
                   .groupBy("conv_id").agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved")), "owned")
    sums = (members.join(owned, "conv_id").groupBy(*KEY)
            .agg(F.sum("leaf").alias("all_leaves"), F.sum("saved").alias("all_saved")))
    so_far = _running(heads, "conv_id", {"leaf": "leaves_to", "saved": "saved_to"}, F.sum, lambda x, y: x + y)
    return (so_far.join(sums, KEY)
            .withColumn("n_leaves", F.col("all_leaves") - F.col("leaves_to") + F.col("leaf"))
            .withColumn("saved_tokens", F.col("all_saved") - F.col("saved_to") + F.col("saved")))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None,
                      container_turns: int = 100_000) -> DataFrame:
    """One row per distinct start of a conversation, from the empty one on.

    ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) are ordered by
    ``turn`` with NULL first; equal turns go by a hash of their content, and
    repeated rows are turns of their own. NULL role or text counts as empty;
    rows without conv_id take no part, and other columns are ignored.
    ``conversations`` (``conv_id``) may name conversations without turns. A
    container holds at most ``container_turns`` turns.

    A node is named by its smallest member (``conv_id``) and ``depth``.
    ``n_leaves`` and ``saved_tokens`` count the nodes below it too: the words that
    need no second reading if shared turns are read once. ``ends_sha256`` is the
    digest of the conversations that end there. Without conversations there is no root.
    """
    work_root(turns.sparkSession)
    rows = _prefixes(turns)
    heads = stored(rows.groupBy(*KEY, *ABOVE, "depth", "words")
                   .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
                        F.sum(F.col("rest") + 1).alias("turns"))
                   .filter(F.col("turns") > container_turns), "heads")
    keys = heads.select(*KEY)
    containers = (rows.join(keys, KEY, "left_anti").groupBy("conv_id")
                  .agg(F.sort_array(F.collect_list(F.struct("depth", *KEY, *ABOVE, "words"))).alias("path")))
    nodes = stored(containers.repartition(F.col("path")[0]["a"], F.col("path")[0]["b"])
                   .sortWithinPartitions("path", "conv_id").mapInArrow(_sweep, _NODE), "nodes")

    tops = nodes.filter(F.col("above_a").isNotNull())
    children = (tops.select(*ABOVE).unionByName(heads.select(*ABOVE)).groupBy(*ABOVE)
                .agg(F.count(F.lit(1)).alias("n_children"))
                .select(F.col("above_a").alias("a"), F.col("above_b").alias("b"), "n_children"))
    heads = stored(heads.join(children, KEY, "left").fillna(0, ["n_children"])
                   .withColumn("leaf", (F.col("n_children") == 0).cast("long"))
                   .withColumn("saved", (F.col("n_convs") - 1) * F.col("words")), "heads")
    members = rows.join(keys, KEY, "left_semi")
    heads = stored(_below_heads(heads, tops, members.select("conv_id", *KEY)), "heads")

    known = rows.filter("rest = 0").select("conv_id")
    silent = (known.limit(0) if conversations is None else
              conversations.select(F.col("conv_id").cast("long")).filter("conv_id is not null").distinct()
              .join(known, "conv_id", "left_anti"))
    everyone = known.unionByName(silent).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"))
    first = tops.filter("depth = 1").unionByName(heads.filter("depth = 1"), allowMissingColumns=True)
    below = first.agg(F.count(F.lit(1)).alias("n_children"), F.greatest(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"),
                      F.coalesce(F.sum("saved_tokens"), F.lit(0)).alias("saved_tokens"))
    root = stored(everyone.filter("n_convs > 0").withColumn("one", F.lit(1)).join(below.withColumn("one", F.lit(1)), "one")
                  .select("*", F.lit(0).alias("depth"), *[F.lit(0).cast("long").alias(c) for c in KEY],
                          *[F.lit(None).cast("long").alias(c) for c in ABOVE]), "root")

    columns = [*KEY, *ABOVE, *[c for c in _COLUMNS if c not in ("parent_conv_id", "ends_sha256")]]
    upper = root.select(*columns).unionByName(heads.select(*columns))
    ends = members.filter("rest = 0").select(*KEY, "conv_id").unionByName(
        silent.select(*[F.lit(0).cast("long").alias(c) for c in KEY], "conv_id"))
    upper = upper.join(_end_digests(ends), KEY, "left").fillna(hashlib.sha256().hexdigest(), ["ends_sha256"]).drop(*KEY)
    owners = root.select(*KEY, "conv_id").unionByName(heads.select(*KEY, "conv_id")).select(
        F.col("a").alias("above_a"), F.col("b").alias("above_b"), F.col("conv_id").alias("parent_conv_id"))
    hanging = upper.unionByName(tops.drop("parent_conv_id")).join(owners, ABOVE, "left")
    return (hanging.select(*_COLUMNS).unionByName(nodes.filter(F.col("above_a").isNull()).select(*_COLUMNS))
            .withColumn("depth", F.col("depth").cast("long")))
