"""SimHash fingerprints of documents, and the search for near ones."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from carelens.llm.common import join_skewed, read_table, saved, ship_package
from carelens.llm.groups import block_pairs
from carelens.llm.near_dedup import mixed

BITS = 128
#: Texts with four fifths of their three-word shingles in common differ in 5 to 24 bits, half of them in over 14; unrelated texts in over 30.
NEAR_BITS = 24


def fingerprint(text: str) -> np.ndarray:
    """The 128-bit SimHash of a text, as 16 bytes.

    Its terms are pairs of neighbouring words and, at a quarter of the weight, words of over four
    bytes, which are seldom function words. A term weighs the square root of its occurrences, so one
    that is repeated all over a passage doesn't drown the others. Its hash votes on every bit, up or
    down; a tie is down. A text without terms has a fingerprint of zeros.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(BITS // 8, np.uint8)
    one = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    pairs = mixed(one[:-1] * np.uint64(3) + one[1:])
    long_words = one[np.fromiter(map(len, words), np.int64, len(words)) > 4] if len(words) > 1 else one
    votes = np.zeros(BITS)
    for all_terms, share in ((pairs, 4), (long_words, 1)):
        terms, counts = np.unique(all_terms, return_counts=True)
        weights = (share * np.sqrt(counts)).astype(np.float32)
        for at in range(0, len(terms), 1 << 15):
            part, weight = terms[at : at + (1 << 15)], weights[at : at + (1 << 15)]
            halves = np.stack([mixed(part), mixed(part + np.uint64(0x9E3779B97F4A7C15))], axis=1)
            bits = np.unpackbits(halves.view(np.uint8), axis=1)
            votes += 2 * (weight @ bits.astype(np.float32)) - weight.sum()
    return np.packbits(votes > 0)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The cosine of the angle that the differing bits suggest: 1 for equal fingerprints, about 0 for unrelated texts."""
    return max(0.0, float(np.cos(np.pi * np.bitwise_count(a ^ b).sum() / BITS)))


def with_next(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` in ranges of ascending ids, one partition each, with the row that follows
    each range at its end, marked by ``is_next``. After the last document comes the first."""
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Ids of null come first; ties are in the order of the texts.
    number = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    shares = [i / partitions for i in range(1, partitions)]
    row = docs.select(number.alias("id")).agg(F.min("id").alias("first"), F.percentile_approx("id", shares or [0.5], 100 * partitions).alias("cuts")).first()
    first = row.first if row.first is not None else 0
    cuts = np.array(sorted({c for c in row.cuts or [] if c > first}) if shares else [], np.int64)

    @F.pandas_udf("long")
    def range_of(ids: pd.Series) -> pd.Series:
        """Twice the range's number, and 1 more for the id that it begins with."""
        at = np.searchsorted(cuts, ids.to_numpy(), side="right")
        begins = (at > 0) & (np.append(cuts, 0)[at - 1] == ids.to_numpy())
        return pd.Series(2 * at + begins)

    place = lambda number, is_next: F.struct(number.cast("int").alias("range"), F.lit(is_next).alias("is_next"))
    own = F.floor(F.col("code") / 2)
    places = F.array_compact(
        F.array(
            place(own, False),
            F.when(F.col("code") % 2 == 1, place(own - 1, True)),
            F.when(F.col("id") == first, place(F.lit(len(cuts)), True)),
        )
    )
    return (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), number.alias("id"))
        .withColumn("code", range_of("id"))
        .select("doc_id", "text", "id", F.inline(places))
        .repartitionById(len(cuts) + 1, F.col("range"))
        .sortWithinPartitions("is_next", "id", "text")
        .select("doc_id", "text", "is_next")
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited text: its last quarter replaced by the start of the next document.

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint`` and ``edited_fingerprint`` (32
    hex digits), and the likeness of the document's fingerprint to its edited text's (``near_edited``)
    and to the next document's (``near_next``). Documents follow each other by ascending id, null
    first, ties by text; the first comes after the last. A null text counts as empty. Other columns
    are ignored; an empty table gives no rows. Texts are read whole, their terms in parts of bounded size.
    """
    ship_package(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    schema = pa.schema(list(zip(names, [to_arrow_type(id_type), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()])))

    def described(doc_id: object, text: str, own: np.ndarray, next_text: str, next_own: np.ndarray) -> dict:
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + next_text[:quarter]
        changed = fingerprint(edited)
        sha = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
        return dict(zip(names, (doc_id, len(text), sha, own.tobytes().hex(), changed.tobytes().hex(), likeness(own, changed), likeness(own, next_own))))

    def fingerprinted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            rows = []
            for doc_id, text, is_next in zip(*(c.to_pylist() for c in batch.columns)):
                if before is None and is_next:
                    continue
                own = fingerprint(text)
                if before is not None:
                    rows.append(described(*before, text, own))
                before = None if is_next else (doc_id, text, own)
            yield pa.RecordBatch.from_pylist(rows, schema)

    return with_next(docs).mapInArrow(
        fingerprinted,
        f"doc_id {id_type.simpleString()}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )


def key_bits(n_prints: int, radius: int, recall: float = 0.95, per_key: int = 2048) -> np.ndarray:
    """For each table of the search, the numbers of the bits that make its key.

    Keys are blocks of shuffled bits, long enough to part the fingerprints into lots of about
    ``per_key``, and as many as it takes to find the share ``recall`` of the pairs that differ in just
    ``radius`` bits; nearer pairs are found more often. With a ``recall`` of 1 all pairs are found, at
    any size: the fingerprint is cut into ``radius + 1`` blocks, of which near ones have at least one in
    common. Lots then grow with the fingerprints, unless the radius is small.
    """
    if recall >= 1:
        width = BITS // (radius + 1)
        return np.arange((radius + 1) * width).reshape(radius + 1, width)[:, :40]
    needed = math.ceil(math.log2(max(n_prints / per_key, 2)))
    tables = math.ceil(math.log(1 - recall) / math.log(1 - (1 - radius / BITS) ** needed)) if radius else 1
    shuffle, blocks = np.random.default_rng(0), BITS // needed
    orders = [shuffle.permutation(BITS)[: blocks * needed].reshape(blocks, needed) for _ in range(0, tables, blocks)]
    return np.concatenate(orders)[:tables]


def near_in(a: np.ndarray, b: np.ndarray, radius: int, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """For each fingerprint of ``a`` and of ``b``, how many of the other side differ in at most ``radius`` bits.

    Fingerprints are rows of two 64-bit numbers. They are compared in tiles that fit a core's cache, the second
    numbers only where the first ones are near. With ``same``, ``b`` is ``a`` and each pair is compared once.
    """
    rows, columns = 16, 8192
    links_a, links_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    (a1, a2), (b1, b2) = np.ascontiguousarray(a.T), np.ascontiguousarray(b.T)
    for i in range(0, len(a), rows):
        for j in range(i if same else 0, len(b), columns):
            apart = np.bitwise_count(a1[i : i + rows, None] ^ b1[None, j : j + columns])
            at = np.flatnonzero(apart <= radius)
            row, column = np.divmod(at, apart.shape[1])
            near = apart.ravel()[at] + np.bitwise_count(a2[i + row] ^ b2[j + column]) <= radius
            if same:
                near &= i + row < j + column
            if near.any():
                links_a[i : i + rows] += np.bincount(row[near], minlength=apart.shape[0])
                links_b[j : j + columns] += np.bincount(column[near], minlength=apart.shape[1])
    return links_a, links_b


def count_near_of_all(prints: DataFrame, radius: int, unit_rows: int, n_prints: int) -> DataFrame:
    """What ``count_near`` returns, from comparing all fingerprints with all others.

    They are dealt into blocks, and each task compares two blocks. A block has at most about ``2**18``
    fingerprints (4 MB); there are more blocks where the tasks would otherwise be too few for the session's partitions.
    """
    partitions = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(1, math.ceil(n_prints / 2**18), min(math.ceil(n_prints / unit_rows), math.ceil(math.sqrt(2 * partitions))))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit = pa.Table.from_batches(batches, pa.schema({"print": pa.binary(), "is_low": pa.bool_(), "is_high": pa.bool_()}))
        sides = [unit.filter(unit[side])["print"].to_pylist() for side in ("is_low", "is_high")]
        low, high = (np.frombuffer(b"".join(side), np.uint64).reshape(len(side), BITS // 64) for side in sides)
        same = bool(unit.num_rows) and unit["is_low"][0].as_py() and unit["is_high"][0].as_py()
        links = near_in(low, high, radius, same)
        for side, n in zip(sides, links):
            found = np.flatnonzero(n)
            yield pa.RecordBatch.from_pydict({"print": pa.array([side[i] for i in found], pa.binary()), "links": pa.array(n[found])})

    units = block_pairs(prints.select(F.unhex("fingerprint").alias("print")), "print", F.lit(blocks))
    number = (F.col("high") * (F.col("high") + 1) / 2 + F.col("low")).cast("int")
    dealt = units.select("print", (F.col("block") == F.col("low")).alias("is_low"), (F.col("block") == F.col("high")).alias("is_high"), number.alias("unit"))
    found = dealt.repartitionById(blocks * (blocks + 1) // 2, F.col("unit")).drop("unit").mapInArrow(counted, "print binary, links long")
    return found.groupBy(F.lower(F.hex("print")).alias("fingerprint")).agg(F.sum("links").alias("links"))


def count_near(prints: DataFrame, radius: int = 3, recall: float = 1.0, unit_rows: int = 4096, per_key: int = 2048) -> DataFrame:
    """For each distinct ``fingerprint``, how many others differ in at most ``radius`` bits (``links``); those without any are left out.

    Fingerprints are compared where they agree on the key of a table; a pair counts in the first
    table in which it meets. ``recall`` chooses between finding all pairs and a bounded search for far ones (see ``key_bits``).
    All pairs within a wide radius have only short keys in common; then all fingerprints are compared.
    """
    ship_package(prints.sparkSession)
    n_prints = prints.count()
    if recall >= 1 and BITS // (radius + 1) < 8:
        return count_near_of_all(prints, radius, unit_rows, n_prints)
    bits = key_bits(n_prints, radius, recall, per_key)
    masks = np.zeros((len(bits), BITS), np.uint8)
    np.put_along_axis(masks, bits, 1, axis=1)
    masks = np.packbits(masks, axis=1).view(np.uint64)

    @F.pandas_udf("array<long>")
    def keys(prints: pd.Series) -> pd.Series:
        """The table's number, and below it the bits of its key."""
        digits = np.unpackbits(np.frombuffer(b"".join(prints), np.uint8).reshape(len(prints), BITS // 8), axis=1)
        place = 1 << np.arange(bits.shape[1], dtype=np.int64)
        return pd.Series(list(np.stack([digits[:, b] @ place + (i << 40) for i, b in enumerate(bits)], axis=1)))

    def counted(unit: pd.DataFrame) -> pd.DataFrame:
        table, one_block = int(unit["key"].iloc[0]) >> 40, unit["low"].iloc[0] == unit["high"].iloc[0]
        value = np.frombuffer(b"".join(unit["print"]), np.uint64).reshape(len(unit), BITS // 64)
        block = unit["block"].to_numpy()
        links = np.zeros(len(unit), np.int64)
        for at in range(0, len(unit), 64):
            apart = sum(np.bitwise_count(value[at : at + 64, None, i] ^ value[None, at:, i]) for i in range(BITS // 64))
            a, b = np.nonzero(apart <= radius)
            a, b = a[a < b] + at, b[a < b] + at
            new = one_block | (block[a] != block[b])
            differing = value[a] ^ value[b]
            for mask in masks[:table]:
                new &= (differing & mask).any(axis=1)
            links += np.bincount(a[new], minlength=len(unit)) + np.bincount(b[new], minlength=len(unit))
        return pd.DataFrame({"print": unit["print"], "links": links})[links > 0]

    rows = prints.select(F.unhex("fingerprint").alias("print")).select("print", F.explode(keys("print")).alias("key"))
    # Keys too frequent for one unit. Those of more than a 4096-th of the rows are fewer than 4096 and broadcast.
    frequent = saved(rows.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > unit_rows).withColumn("blocks", F.ceil(F.col("n") / unit_rows).cast("int")))
    heavy = F.col("n") * 4096 > n_prints * len(bits)
    most, others = F.broadcast(frequent.where(heavy).select("key", "blocks")), frequent.where(~heavy).select("key", "blocks")
    sized = rows.join(most, "key").unionByName(rows.join(most, "key", "left_anti").join(others, "key", "left"))
    units = block_pairs(sized, "print", F.coalesce("blocks", F.lit(1))).drop("blocks")
    partitions = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = units.repartition(partitions, "key", "low", "high").groupBy("key", "low", "high").applyInPandas(counted, "print binary, links long")
    return found.groupBy(F.lower(F.hex("print")).alias("fingerprint")).agg(F.sum("links").alias("links"))


def fingerprint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, with the smallest id of the same fingerprint (``class_id``) and the number
    of other fingerprints within ``NEAR_BITS`` bits (``links``)."""
    rows = saved(fingerprint_documents(read_table(spark, folder, "documents")))
    classes = saved(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("n_rows")))
    linked = saved(classes.join(count_near(classes, NEAR_BITS), "fingerprint", "left").withColumn("links", F.coalesce("links", F.lit(0))))
    return join_skewed(rows, linked, ["fingerprint"], "n_rows", rows.count()).select(*rows.columns, "class_id", "links")
