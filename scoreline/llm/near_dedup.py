"""Near-duplicate groups of documents by min-hashing.

A document is its set of word shingles. Documents with equal sets are one from the
start. Each of many hash functions picks the shingle that it puts first in a set; two
sets agree on a pick as often as they are similar. ``BAND`` picks together make a key,
and documents with a key in common meet in its list. Unrelated texts hardly ever do,
however many there are and however common their words. Pairs that meet are estimated
from one bit of every pick and then compared on their full sets.

A long list, which many copies of one text give, is not expanded into pairs. Its members
are first compared with the most typical of them. Those that this leaves apart meet the
others in blocks, in which one matrix product gives the overlaps of all their sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoreline.llm.textbatch import binary_runs, hash_ranges, map_text, mix64, slices, starts_of, text_bytes, texts_of
from scoreline.session import new_run_dir, ship_package

BAND = 7  # picks in a key
MISSED = 1e-5  # of the pairs that lie exactly on the threshold, the share without a common key
LONG = 24  # members of a list that is not expanded into pairs
BLOCK_SHINGLES = 250_000  # in a block of full sets
FILTER_BITS = 1 << 26
SLICE_BYTES = 3 << 20  # of text at a time: hashing takes some fifty bytes for each


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in ascending order, end to end, and how many
    each has. Words are separated by ASCII white space and compared without the case of
    A to Z; a text of fewer than ``size`` words is one shingle, without words none."""
    raw, ends = text_bytes(texts)
    fold = np.arange(256, dtype=np.uint8)
    fold[65:91] += 32
    fold[0] = 255  # a NUL is part of a word, and UTF-8 has no byte 255; 0 now marks white space
    fold[[9, 10, 11, 12, 13, 32]] = 0
    raw = fold[raw]
    solid = np.concatenate([[False], raw != 0, [False]])
    begins, stops = solid[1:-1] & ~solid[:-2], solid[1:-1] & ~solid[2:]
    inner = ends[1:-1]
    inner = inner[(inner > 0) & (inner < len(raw))]
    begins[inner] = solid[1:-1][inner]  # a word doesn't go on into the next text
    stops[inner - 1] = solid[1:-1][inner - 1]
    begins, stops = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    words = hash_ranges(raw, begins, stops)
    doc = np.searchsorted(ends[1:], begins, side="right")
    count = np.bincount(doc, minlength=len(texts))
    first = starts_of(count)
    kept = np.maximum(count - size + 1, np.minimum(count, 1))
    owner = np.repeat(np.arange(len(texts)), kept)
    at = np.arange(len(owner)) - np.repeat(starts_of(kept), kept) + first[owner]
    last = first + count
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        inside = at + k < last[owner]
        word = words[np.minimum(at + k, max(0, len(words) - 1))] if len(words) else total
        total = total * np.uint64(0x9E3779B97F4A7C15) + np.where(inside, word | np.uint64(1), np.uint64(0))
    total = mix64(total)
    order = np.lexsort((total, owner))
    total, owner = total[order], owner[order]
    new = np.ones(len(total), bool)
    new[1:] = (total[1:] != total[:-1]) | (owner[1:] != owner[:-1])
    return total[new], np.bincount(owner[new], minlength=len(texts))


def bands(threshold: float) -> int:
    """Keys that a document needs for two sets of this similarity to share one."""
    agree = min(threshold, 0.999) ** BAND
    return max(1, int(np.ceil(np.log(MISSED) / np.log1p(-agree))))


def bit_names(threshold: float) -> list[str]:
    """Columns that hold a bit of every pick."""
    return [f"m{k}" for k in range(-(-bands(threshold) * BAND // 64))]


def min_keys(values: np.ndarray, starts: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """``number`` keys of each set, and a bit of every pick as rows of 64-bit numbers.
    The sets begin at ``starts``; none is empty."""
    picks = number * BAND
    values = (values >> np.uint64(32)).astype(np.uint32)  # enough to order a set, at half the work
    factors = (mix64(np.arange(1, picks + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    keys, bits = np.zeros((len(starts), number), np.uint64), np.zeros((-(-picks // 64), len(starts)), np.uint64)
    for k in range(picks if len(starts) else 0):
        first = mix64(np.minimum.reduceat(values * factors[k], starts) + (np.uint64(k) << np.uint64(32)))
        keys[:, k // BAND] = mix64(keys[:, k // BAND] + first)
        bits[k // 64] |= (first & np.uint64(1)) << np.uint64(k % 64)
    return keys, bits


def sketch_documents(docs: DataFrame, size: int, threshold: float, id_col: str, text_col: str) -> DataFrame:
    """``doc``, the size ``n`` and a hash ``same`` of its set, its packed ``keys`` and a bit of every pick."""
    number, names = bands(threshold), bit_names(threshold)

    def step(part: pa.RecordBatch) -> list[pa.Array]:
        values, counts = shingle_sets(texts_of(part, text_col), size)
        starts = starts_of(counts)
        total = np.concatenate([[0], np.cumsum(mix64(values), dtype=np.uint64)]).astype(np.uint64)
        same = total[starts + counts] - total[starts]
        keys, some = min_keys(values, starts[counts > 0], number)
        bits = np.zeros((len(names), len(counts)), np.uint64)
        bits[:, counts > 0] = some
        return [pa.array(counts), pa.array(same.view(np.int64)), binary_runs(keys.ravel(), np.where(counts > 0, number, 0)),
                *map(pa.array, bits.view(np.int64))]

    return map_text(docs, text_col, [id_col], [T.StructField("n", T.LongType()), T.StructField("same", T.LongType()),
                                               T.StructField("keys", T.BinaryType()),
                                               *[T.StructField(m, T.LongType()) for m in names]], step, SLICE_BYTES).withColumnRenamed(id_col, "doc")


def key_lists(sets: DataFrame) -> DataFrame:
    """``value, doc, n`` for every key that several documents have, with its number of ``members``."""
    def run(batches):
        for batch in batches:
            packed = batch.column("keys").to_pylist()
            owner = pa.array(np.repeat(np.arange(len(packed)), np.fromiter(map(len, packed), np.int64, len(packed)) // 8))
            yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(b"".join(packed), np.int64)), batch.column("doc").take(owner),
                                              batch.column("n").take(owner)], names=["value", "doc", "n"])

    # Dealt by key once, for the count and for the join with it.
    lists = sets.select("doc", "n", "keys").mapInArrow(run, "value long, doc long, n long").repartition("value")
    return lists.join(lists.groupBy("value").agg(F.count("*").alias("members")).filter("members > 1"), "value")


def alike(a: str, b: str, threshold: float) -> Column:
    """Whether the bits of two documents, in columns with the prefixes ``a`` and ``b``, allow for
    similar sets: half of the picks on which sets differ differ in their bit."""
    picks, differ = bands(threshold) * BAND, (1 - threshold) / 2
    most = picks * differ + 5 * (picks * differ * (1 - differ)) ** 0.5
    return sum((F.bit_count(F.col(f"{a}{m}").bitwiseXOR(F.col(f"{b}{m}"))) for m in bit_names(threshold)), F.lit(0)) <= most


class Workspace:
    """Tables of one run in the shared working folder; reading them back ends their lineage."""

    def __init__(self, spark):
        self.spark, self.folder, self.made = spark, new_run_dir(spark, "near-dedup"), 0

    def save(self, df: DataFrame) -> DataFrame:
        self.made += 1
        path = f"{self.folder}/{self.made:02d}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def id_filter(ids: DataFrame) -> np.ndarray:
    """A bit map of fixed size in which the bit of every id's hash is set."""
    bit = F.pmod(F.xxhash64("doc"), F.lit(FILTER_BITS))
    words = ids.select(F.shiftright(bit, 6).alias("word"), F.expr("shiftleft(1L, int(pmod(xxhash64(doc), 64)))").alias("bits"))
    rows = words.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros(FILTER_BITS >> 6, np.int64)
    out[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return out


def full_sets(work: Workspace, docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """``doc`` and its packed ``shingles`` for the documents in ``ids``. The bit map keeps
    the texts of others out of every shuffle."""
    bits = id_filter(ids)

    def run(batches):
        for batch in batches:
            hashes = batch.column("_hash").to_numpy()
            known = bits[(hashes % FILTER_BITS) >> 6] >> (hashes % 64) & 1
            for part in slices(batch.filter(pa.array(known == 1)), "text", SLICE_BYTES):
                values, counts = shingle_sets(texts_of(part, "text"), size)
                yield pa.RecordBatch.from_arrays([part.column("doc"), binary_runs(values, counts)], names=["doc", "shingles"])

    found = docs.withColumn("_hash", F.xxhash64("doc")).mapInArrow(run, "doc long, shingles binary")
    return work.save(found.join(ids.distinct(), "doc", "left_semi").dropDuplicates(["doc"]))


def similar_counts(both: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Whether sets of ``left`` and ``right`` members with ``both`` in common are similar."""
    return 100 * both >= round(100 * threshold) * (left + right - both)


def overlaps(left: list[np.ndarray], right: list[np.ndarray], columns: int = 8192) -> np.ndarray:
    """Sizes of the intersections of each set on the left with each on the right."""
    out = np.zeros((len(left), len(right)), np.float32)
    common = np.intersect1d(np.concatenate(left), np.concatenate(right))
    for k in range(0, len(common), columns):
        some, sides = common[k : k + columns], []
        for sets in (left, right):
            flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), list(map(len, sets)))
            at = np.minimum(np.searchsorted(some, flat), len(some) - 1)
            hit = some[at] == flat
            side = np.zeros((len(sets), len(some)), np.float32)
            side[owner[hit], at[hit]] = 1
            sides.append(side)
        out += sides[0] @ sides[1].T
    return out.astype(np.int64)


def link_long_lists(work: Workspace, docs: DataFrame, lists: DataFrame, size: int, threshold: float) -> DataFrame:
    """Links (``a``, ``b``) between groups that long lists reach over.

    The lists of one head form a family, so that two documents with a list in common
    meet in one. Members apart from the head's group are compared with all members.
    """
    family = work.save(lists.filter(F.col("members") > LONG).select("head", "doc", "n", "g", "h").distinct())
    apart = family.filter("g != h")
    blocks = lambda rows, name: rows.groupBy("head").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias(name))
    sizes = blocks(family, "all").join(blocks(apart, "few"), "head")  # families with someone apart
    sets = full_sets(work, docs, family.join(sizes, "head", "left_semi").select("doc"), size)

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in its own block, once for each block of the other side."""
        names = {"few": "i", "all": "j"}
        return rows.join(sizes, "head").join(sets, "doc").select(
            F.col("head").alias("family"), F.col("doc").alias("id"), F.col("g").alias("group"), F.col("shingles").alias("set"), F.pmod(F.xxhash64("doc"), F.col(own)).cast("int").alias(names[own]),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(names[other]))

    def compare(few: pa.Table, many: pa.Table) -> pa.Table:
        found = [], []
        if few.num_rows and many.num_rows:
            left, right = ([np.frombuffer(x, np.uint64) for x in t["set"].to_pylist()] for t in (few, many))
            (a, ga), (b, gb) = ((t["id"].to_numpy(), t["group"].to_numpy()) for t in (few, many))
            n, m = (np.array(list(map(len, x))) for x in (left, right))
            linked = similar_counts(overlaps(left, right), n[:, None], m, threshold) & (ga[:, None] != gb)
            for row in np.flatnonzero(linked.any(1)):  # one link to each group is enough
                at = np.flatnonzero(linked[row])
                at = at[np.unique(gb[at], return_index=True)[1]]
                found[0].extend([a[row]] * len(at))
                found[1].extend(b[at])
        return pa.table({"a": pa.array(found[0], pa.int64()), "b": pa.array(found[1], pa.int64())})

    keys = ["family", "i", "j"]
    return work.save(dealt(apart, "few", "all").groupBy(*keys).cogroup(dealt(family, "all", "few").groupBy(*keys))
                     .applyInArrow(compare, "a long, b long"))


def confirm(work: Workspace, docs: DataFrame, pairs: DataFrame, sketches: DataFrame, size: int, threshold: float) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose full sets are similar."""
    side = lambda name: sketches.select(F.col("doc").alias(name), *[F.col(m).alias(f"{name}{m}") for m in bit_names(threshold)])
    pairs = work.save(pairs.join(side("a"), "a").join(side("b"), "b").filter(alike("a", "b", threshold)).select("a", "b"))
    sets = full_sets(work, docs, pairs.select(F.explode(F.array("a", "b")).alias("doc")), size)

    def similar(batches):
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("xa").to_pylist(), batch.column("xb").to_pylist()):
                a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                keep.append(similar_counts(len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b), threshold))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    full = lambda name: sets.select(F.col("doc").alias(name), F.col("shingles").alias(f"x{name}"))
    return work.save(pairs.join(full("a"), "a").join(full("b"), "b").mapInArrow(similar, "a long, b long"))


def components(work: Workspace, links: DataFrame) -> DataFrame:
    """``doc`` and ``group``, the smallest id it is linked with over any number of
    ``links`` (``a``, ``b``), for all that have a link."""
    edges = work.save(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = work.save(edges.groupBy(F.col("a").alias("doc")).agg(F.min("b").alias("m")).select(
        "doc", F.least("doc", "m").alias("group")))
    while True:
        near = edges.join(labels.withColumnRenamed("doc", "b"), "b").groupBy(F.col("a").alias("doc")).agg(F.min("group").alias("near"))
        step = labels.join(near, "doc").select("doc", F.col("group").alias("old"), F.least("group", "near").alias("group"))
        jump = labels.select(F.col("doc").alias("group"), F.col("group").alias("further"))
        moved = work.save(step.join(jump, "group", "left").select("doc", "old", F.least("group", "further").alias("group")))
        labels = moved.select("doc", "group")
        if moved.filter("old != group").isEmpty():
            return labels


def near_duplicate_groups(docs: DataFrame, size: int = 5, threshold: float = 0.8, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id`` of every row.

    Documents are linked when the Jaccard similarity of their sets of ``size``-word
    shingles is at least ``threshold``; ``component_id`` is the smallest id that links
    lead to, the own one included. Null and empty texts are linked with nothing. Rows
    with a null id keep a null ``component_id``. Repeated rows are returned as often as
    they come. Ids are whole numbers; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    work = Workspace(spark)
    docs = docs.select(docs[id_col].cast("long").alias("doc"), docs[text_col].alias("text"))
    rows = work.save(sketch_documents(docs, size, threshold, "doc", "text"))
    known = rows.filter("n > 0 AND doc IS NOT NULL")
    # Equal sets: the smallest id stands for all.
    names = bit_names(threshold)
    sets = work.save(known.groupBy("same", "n").agg(F.min("doc").alias("doc"), F.first("keys").alias("keys"),
                                                      *[F.first(m).alias(m) for m in names]))
    lists = work.save(key_lists(sets))
    # A list's head is its most typical member: the one whose own lists are the longest.
    typical = lists.groupBy("doc").agg(F.sum("members").alias("typical"))
    lists = lists.join(typical, "doc")
    heads = lists.groupBy("value").agg(F.max_by("doc", F.struct("typical", -F.col("doc"))).alias("head"))
    lists = work.save(lists.drop("typical").join(heads, "value"))

    # First each document with the one that heads most of its lists.
    shares = lists.filter("doc != head").groupBy("doc", "head").agg(F.count("*").alias("shared"))
    stars = shares.groupBy("doc").agg(F.max_by("head", F.struct("shared", -F.col("head"))).alias("a"))
    links = confirm(work, docs, stars.select("a", F.col("doc").alias("b")), sets, size, threshold)
    groups = components(work, links)

    # Then the pairs of lists that still reach over two groups.
    of = lambda name, out: groups.select(F.col("doc").alias(name), F.col("group").alias(out))
    placed = (lists.join(of("doc", "g"), "doc", "left").join(of("head", "h"), "head", "left")
              .select("value", "doc", "n", "members", "head", F.coalesce("g", "doc").alias("g"), F.coalesce("h", "head").alias("h")))
    placed = work.save(placed)
    short = placed.filter(F.col("members") <= LONG).join(sets.select("doc", *names), "doc")
    apart = short.filter("g != h").select("value", F.col("doc").alias("a"), F.col("n").alias("na"), F.col("g").alias("ga"),
                                             *[F.col(m).alias(f"a{m}") for m in names])
    others = short.select("value", F.col("doc").alias("b"), F.col("n").alias("nb"), F.col("g").alias("gb"),
                          *[F.col(m).alias(f"b{m}") for m in names])
    sized = (F.col("na") >= threshold * F.col("nb") - 1e-6) & (F.col("nb") >= threshold * F.col("na") - 1e-6)
    once = (F.col("ga") != F.col("gb")) & sized & alike("a", "b", threshold)
    pairs = apart.join(others, "value").filter(once).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    more = confirm(work, docs, pairs, sets, size, threshold)
    groups = components(work, links.union(more).union(link_long_lists(work, docs, placed, size, threshold)))

    group_of = sets.select("same", "n", "doc").join(groups, "doc", "left").select(
        "same", "n", F.coalesce("group", "doc").alias("component_id"))
    return rows.join(group_of, ["same", "n"], "left").select(
        F.col("doc").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("doc").isNotNull(), F.coalesce("component_id", "doc")).alias("component_id"))
