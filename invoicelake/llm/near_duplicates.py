"""Near-duplicate groups of documents from SetSketch registers.

A document is the set of its 5-word shingles.  Each register holds the
smallest hash of the set under one hash function, rounded down to an
exponential scale: registers of two parts of a set merge by maximum, and two
similar sets agree in many of them.  The work goes in steps:

1. one pass over the texts makes the registers; documents with equal sets
   form a class, which goes on as one row;
2. five registers make a band; classes that share a band are candidates.
   In the first rounds each class is linked with one class at most, a pivot of
   one of its bands, which joins up a large group of copies with one link and
   one comparison of texts per member;
3. then only classes that share a band but not yet a group are compared;
4. a pair first has to pass a comparison of its sizes and of one bit per
   register, inside the join, so documents that merely share a passage make no
   rows.  Then its similarity is estimated by likelihood from both registers,
   and pairs that may reach the threshold are confirmed on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from invoicelake.llm.components import connected_components
from invoicelake.llm.storage import Scratch
from invoicelake.llm.text_arrays import mix, shingle_sets

SHINGLE_WORDS = 5
BANDS = 40
BAND_REGISTERS = 5
REGISTERS = BANDS * BAND_REGISTERS
#: Ratio of two steps of the register scale; 255 steps reach sets of 10**8 shingles.
SCALE = 1.08
#: How far below the threshold an estimate may lie before its pair is dropped: four standard errors.
SLACK = 0.125

#: Rounds in which classes meet only the pivots of their bands.
PIVOT_ROUNDS = 2
#: Largest band whose members are joined pair by pair, and members per block in larger ones.
PAIRED_MEMBERS = 32
BLOCK_MEMBERS = 128
#: Registers that give a bit each, in three numbers.
MARK_BITS = 192
MARKS = ("mark_0", "mark_1", "mark_2")

_SEEDS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)


def registers_of(shingles: np.ndarray) -> np.ndarray:
    """The registers of one non-empty set, a byte each."""
    smallest = np.full(REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 512):
        hashed = shingles[at : at + 512, None] * _SEEDS
        hashed ^= hashed >> np.uint64(29)
        hashed *= np.uint64(0xBF58476D1CE4E5B9)
        np.minimum(smallest, hashed.min(axis=0), out=smallest)
    share = (smallest.astype(np.float64) + 1.0) / 2.0**64
    return np.clip(np.floor(1 - np.log(share) / np.log(SCALE)), 0, 255).astype(np.uint8)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, tags, packed = [], [], []
        for shingles in shingle_sets(batch.column(1), SHINGLE_WORDS):
            sizes.append(len(shingles))
            sums = (shingles.sum(dtype=np.uint64), mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64))
            tags.append(np.array(sums, np.uint64).tobytes())
            packed.append(registers_of(shingles).tobytes() if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(tags, pa.binary()), pa.array(packed, pa.binary())],
            ["doc_id", "n_shingles", "set_tag", "registers"],
        )


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lowest bit of each register: a coarse fingerprint that joins can compare."""
    for batch in batches:
        table = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(-1, REGISTERS)
        marks = np.packbits(table[:, :MARK_BITS] & 1, axis=1).view(np.int64)
        columns = [pa.array(np.ascontiguousarray(marks[:, k])) for k in range(len(MARKS))]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], ["id", "n_shingles", *MARKS])


def _may_be_similar(left: str, right: str, percent: int) -> Column:
    """Whether two classes (structs of size and marks) can reach the threshold.

    Sets that differ more in size cannot.  At the threshold half of the
    unequal registers differ in their lowest bit; the limit lies
    four and a half standard errors above that.
    """
    share = (1 - percent / 100) / 2
    most = MARK_BITS * share + 4.5 * (MARK_BITS * share * (1 - share)) ** 0.5
    sizes = [F.col(f"{side}.n_shingles") for side in (left, right)]
    differ = sum(F.bit_count(F.col(f"{left}.{mark}").bitwiseXOR(F.col(f"{right}.{mark}"))) for mark in MARKS)
    return (100 * F.least(*sizes) >= percent * F.greatest(*sizes)) & (differ <= int(most))


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shifts = np.arange(BAND_REGISTERS, dtype=np.uint64) * np.uint64(8)
    for batch in batches:
        table = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(-1, BANDS, BAND_REGISTERS)
        values = (table.astype(np.uint64) << shifts).sum(axis=2, dtype=np.uint64)
        keys = mix(values | (np.arange(BANDS, dtype=np.uint64) << np.uint64(48)))
        ids = np.repeat(np.asarray(batch.column(0)), BANDS)
        yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(ids)], ["band", "id"])


def estimated_similarity(
    left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray
) -> np.ndarray:
    """Most likely Jaccard similarity of each pair, given both register tables and set sizes."""
    above = (left > right).sum(axis=1)[:, None]
    below = (left < right).sum(axis=1)[:, None]
    equal = left.shape[1] - above - below
    share = (left_size / (left_size + right_size))[:, None]
    grid = np.linspace(0, 1, 51)[None, :]
    step = (SCALE - 1) / SCALE

    def chance(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-np.clip(x, 0, 1) * step) / np.log(SCALE), 1e-9, 1)

    up, down = chance(share - (1 - share) * grid), chance((1 - share) - share * grid)
    score = above * np.log(up) + below * np.log(down) + equal * np.log(np.clip(1 - up - down, 1e-9, 1))
    return grid[0][score.argmax(axis=1)]


def _estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, 2048):
            batch = whole.slice(at, 2048)
            left, right = (
                np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8).reshape(-1, REGISTERS) for k in (2, 4)
            )
            found = estimated_similarity(left, right, np.asarray(batch.column(3)), np.asarray(batch.column(5)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found)], ["a", "b", "estimate"])


def _confirm(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for left, right in zip(
                shingle_sets(batch.column(2), SHINGLE_WORDS), shingle_sets(batch.column(3), SHINGLE_WORDS), strict=True
            ):
                common = len(np.intersect1d(left, right, assume_unique=True))
                linked.append(100 * common >= percent * (len(left) + len(right) - common))
            rows = batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))
            if rows.num_rows:
                yield rows

    return confirm


def _likely(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that may reach the threshold, with the estimate."""
    left = sketches.select(F.col("id").alias("a"), F.col("registers").alias("left"), F.col("n_shingles").alias("left_size"))
    right = sketches.select(F.col("id").alias("b"), F.col("registers").alias("right"), F.col("n_shingles").alias("right_size"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .select("a", "b", "left", "left_size", "right", "right_size")
        .mapInArrow(_estimate, "a long, b long, estimate double")
        .filter(F.col("estimate") >= percent / 100 - SLACK)
    )


def _links(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets reach the threshold."""
    return (
        pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("left")), "a")
        .join(texts.select(F.col("id").alias("b"), F.col("text").alias("right")), "b")
        .select("a", "b", "left", "right")
        .mapInArrow(_confirm(percent), "a long, b long")
    )


def _mixed_bands(grouped: DataFrame, turn: int) -> DataFrame:
    """Bands whose members aren't all in one group yet, each with one member as its pivot.

    The first turn takes the same order in all bands, so a group of copies
    meets few pivots; later turns draw another pivot for each band.
    """
    order = F.xxhash64("id") if turn == 0 else F.xxhash64("id", "band", F.lit(turn))
    pivot = F.min_by(F.struct("id", "component", "mark"), order)
    return (
        grouped.groupBy("band")
        .agg(
            F.min("component").alias("low"),
            F.max("component").alias("high"),
            pivot.alias("pivot"),
            F.count(F.lit(1)).alias("members"),
        )
        .filter("low < high")
        .select("band", "pivot", "members")
    )


def _pairs_with_pivots(grouped: DataFrame, turn: int, percent: int) -> DataFrame:
    """Each member (a) with the pivots (b) of its bands that are in other groups."""
    return (
        grouped.join(_mixed_bands(grouped, turn), "band")
        .filter((F.col("component") != F.col("pivot.component")) & _may_be_similar("mark", "pivot.mark", percent))
        .select(F.col("id").alias("a"), F.col("pivot.id").alias("b"))
        .distinct()
    )


def _one_pivot_each(likely: DataFrame, percent: int) -> DataFrame:
    """One pivot per member: the first in an order that all share, so that pivots link up as well.

    Pivots whose estimate lies below the threshold come last.  What a member misses here
    is found when groups are compared.
    """
    order = F.struct(F.col("estimate") < percent / 100, F.xxhash64("b"), "b")
    return likely.groupBy("a").agg(F.min_by("b", order).alias("b"))


def _across_groups(grouped: DataFrame, texts: DataFrame, percent: int, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """For bands with several groups: pairs (a, b) that may reach the threshold, and links that do.

    In a band of few members, those of different groups are joined pair by pair.
    In a larger band, members travel in blocks with their full sets, and a task
    compares a block of those outside the band's main group with another block.
    It returns a link only if it joins two groups that its earlier links haven't
    joined, so a group of many copies gives no more links than it has members.
    """
    mixed = _mixed_bands(grouped, PIVOT_ROUNDS).select("band", F.col("pivot.component").alias("main"), "members")
    open_rows = scratch.save(grouped.join(mixed, "band"), "open")
    few = open_rows.filter(F.col("members") <= PAIRED_MEMBERS)
    outside = few.filter("component <> main").select(
        "band", F.col("id").alias("x"), F.col("component").alias("x_component"), F.col("mark").alias("x_mark")
    )
    paired = (
        outside.join(few, "band")
        .filter(F.expr("x_component <> component and (component = main or x < id)") & _may_be_similar("mark", "x_mark", percent))
        .select(F.least("x", "id").alias("a"), F.greatest("x", "id").alias("b"))
    )

    many = open_rows.filter(F.col("members") > PAIRED_MEMBERS).select(
        "band",
        "id",
        "component",
        (F.col("component") != F.col("main")).alias("outside"),
        F.pmod(F.xxhash64("id"), F.ceil(F.col("members") / BLOCK_MEMBERS)).alias("block"),
    )
    sets = texts.join(many.select("id").distinct(), "id", "left_semi").mapInArrow(_full_sets, "id long, hashes binary")
    sets = scratch.save(sets, "sets")
    many = scratch.save(many.join(sets, "id"), "blocks")
    scratch.remove(sets)
    member = F.struct("id", "component", "hashes")
    blocks = many.groupBy("band", "block").agg(F.collect_list(member).alias("right"))
    outsiders = many.filter("outside").groupBy("band", "block").agg(F.collect_list(member).alias("left"))
    compared = (
        outsiders.select("band", "left").join(blocks.select("band", "right"), "band")
        .select("left", "right")
        .mapInArrow(_compare_blocks(percent), "a long, b long")
    )
    return paired.distinct(), compared


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = [s.tobytes() for s in shingle_sets(batch.column(1), SHINGLE_WORDS)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(hashes, pa.binary())], ["id", "hashes"])


def _compare_blocks(percent: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        joined: dict[int, int] = {}

        def group_of(component: int) -> int:
            """The group that ``component`` belongs to by the links found so far."""
            while (above := joined.get(component, component)) != component:
                joined[component] = joined.get(above, above)
                component = above
            return component

        for batch in batches:
            found: list[tuple[int, int]] = []
            for row in range(batch.num_rows):
                left, right = (batch.column(k)[row].as_py() for k in (0, 1))
                sets = [np.frombuffer(m["hashes"], np.uint64) for m in right]
                sizes = np.array([len(s) for s in sets])
                owner, values = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
                groups = np.array([group_of(m["component"]) for m in right])
                for one in left:
                    own, group = np.frombuffer(one["hashes"], np.uint64), group_of(one["component"])
                    if not len(own) or (groups == group).all():
                        continue
                    at = np.minimum(np.searchsorted(own, values), len(own) - 1)
                    common = np.bincount(owner[own[at] == values], minlength=len(sets))
                    similar = 100 * common >= percent * (len(own) + sizes - common)
                    while len(apart := np.flatnonzero(similar & (groups != group))):
                        found.append((one["id"], right[apart[0]]["id"]))
                        other = groups[apart[0]]
                        joined[int(other)] = group
                        groups[groups == other] = group
            if found:
                pairs = np.array(found, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return compare


def near_duplicate_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Reads the columns ``doc_id`` (integer) and ``text``; others are ignored.
    Returns one row per input row: doc_id, n_shingles, component_id (smallest
    doc_id reached over links, its own included) and kept (doc_id is
    component_id).

    Texts that are NULL or without words have an empty set and link with
    nothing.  Repeated rows are returned as often as they come.  Rows that
    share a doc_id count as one document that has all their texts.  A NULL
    doc_id takes no part: its component_id is NULL and it is kept.
    """
    scratch = Scratch()
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    sketched = scratch.save(
        rows.mapInArrow(_sketch, "doc_id long, n_shingles long, set_tag binary, registers binary"), "sketches"
    )
    classes = scratch.save(
        sketched.filter("doc_id is not null and registers is not null")
        .groupBy("set_tag")
        .agg(F.min("doc_id").alias("id"), F.first("registers").alias("registers"), F.first("n_shingles").alias("n_shingles")),
        "classes",
    )
    bands = scratch.save(classes.select("id", "registers").mapInArrow(_bands, "band long, id long"), "bands")
    shared = bands.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low < high")
    marks = scratch.save(
        classes.select("id", "n_shingles", "registers").mapInArrow(_marks, f"id long, n_shingles long, {', '.join(f'{m} long' for m in MARKS)}"),
        "marks",
    ).select("id", F.struct("n_shingles", *MARKS).alias("mark"))
    members = scratch.save(bands.join(shared.select("band"), "band").join(marks, "id"), "members")
    scratch.remove(bands)
    texts = scratch.save(
        rows.withColumnRenamed("doc_id", "id").join(members.select("id").distinct(), "id", "left_semi"), "texts"
    )

    groups = None
    grouped = members.withColumn("component", F.col("id"))
    for turn in range(PIVOT_ROUNDS):
        pairs = _one_pivot_each(_likely(_pairs_with_pivots(grouped, turn, percent), classes, percent), percent)
        links = _links(pairs, texts, percent)
        if groups is not None:
            links = links.union(groups.select("id", "component"))
        groups = connected_components(links).withColumnRenamed("node", "id")
        before, grouped = grouped, scratch.save(
            members.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id")), "grouped"
        )
        scratch.remove(before)
    across, certain = _across_groups(grouped, texts, percent, scratch)
    more_links = _links(_likely(across, classes, percent).select("a", "b"), texts, percent)
    final = connected_components(more_links.union(certain).union(groups.select("id", "component")))
    scratch.keep_only(sketched, classes)
    # Classes whose documents share an id are one node already; copies of a class follow their smallest id.
    same_id = sketched.join(classes.select("set_tag", F.col("id").alias("class_id")), "set_tag", "left")
    return (
        same_id.join(final.withColumnRenamed("node", "class_id"), "class_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "class_id", "doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
