"""Near-duplicate documents by MinHash with tensored tables and exact verification."""

from __future__ import annotations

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
from carelens.llm.groups import components, work_units

#: Minima in one hash of a collection. A table's key needs twice as many to agree, which unrelated texts do less than
#: once in 100 million pairs while they share under 2 % of their shingles.
ROWS = 3
#: Shingles whose minima are taken together.
CHUNK = 4096


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that every input bit bears on every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def words_key(text: str | None) -> tuple[list[bytes], bytes]:
    """The words of a text, A to Z in lower case, and a 128-bit key of their sequence."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return words, xxhash.xxh3_128_digest(b" ".join(words))


def shingle_set(words: list[bytes], size: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``size`` words; a shorter text is one run."""
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    runs = max(len(words) - size + 1, 1)
    total = np.full(runs, len(words) if len(words) < size else size, np.uint64)
    for i in range(min(size, len(words))):
        total = mixed(total + hashes[i : i + runs])
    return np.unique(total)


def collection_size(similarity: float, miss: float = 1e-4) -> int:
    """Hashes per collection for which a pair at the threshold shares no table key with probability ``miss`` at most."""
    return math.ceil(math.log(miss / 2) / math.log(1 - similarity**ROWS))


def table_hashes(shingles: np.ndarray, count: int) -> np.ndarray:
    """``count`` hashes, each of ``ROWS`` minima of the shingles."""
    seeds = mixed(np.arange(1, count * ROWS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    minima = np.min([(shingles[at : at + CHUNK, None] * seeds).min(axis=0) for at in range(0, len(shingles), CHUNK)], axis=0).reshape(count, ROWS)
    combined = np.arange(count, dtype=np.uint64)
    for i in range(ROWS):
        combined = mixed(combined + minima[:, i])
    return combined.view(np.int64)


def linked_groups(sets: list[np.ndarray], blocks: np.ndarray, groups: np.ndarray, percent: int) -> np.ndarray:
    """For each set, a position that all sets connected with it have in common.

    ``groups`` says so for the links known before. Sets are linked when the intersection is at least
    ``percent`` % of the union. When the sets come from two blocks, only those of different blocks are
    compared. An inverted index gives a set's intersections with all others at once. Sets of small groups are
    looked up first, and the search ends when the sets that are left hang together anyway.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, run = np.unique(np.concatenate(sets), return_inverse=True)
    owner = owner[np.argsort(run, kind="stable")]
    lengths = np.bincount(run)
    starts, first = np.cumsum(lengths) - lengths, np.cumsum(sizes) - sizes
    two_blocks = blocks.min() != blocks.max()
    group = groups.copy()
    order = np.argsort(np.bincount(group, minlength=len(group))[group], kind="stable")
    for done, i in enumerate(order):
        left = group[order[done:]]
        if (left == left[0]).all():
            break
        runs = run[first[i] : first[i] + sizes[i]]
        runs = runs[lengths[runs] > 1]
        n = lengths[runs]
        places = np.arange(n.sum()) + np.repeat(starts[runs] - (np.cumsum(n) - n), n)
        shared = np.bincount(owner[places], minlength=len(sets))
        linked = 100 * shared >= percent * (sizes[i] + sizes - shared)
        if two_blocks:
            linked &= blocks != blocks[i]
        linked[i] = True
        joined = np.unique(group[linked])
        if len(joined) > 1:
            group[np.isin(group, joined)] = joined[0]
    return group


def confirmed_links(members: DataFrame, texts: DataFrame, shingle_words: int, percent: int, unit_shingles: int) -> DataFrame:
    """Links (``a``, ``b``) that join the groups ``root`` of the ``members`` of each ``hub``, on their full shingle sets.

    ``texts`` has ``node``, ``words_key``, ``n_shingles`` and ``text``. Large groups are compared in blocks over many tasks.
    """
    units = work_units(members.join(texts.select("node", "n_shingles"), "node"), "hub", "node", F.col("n_shingles") + 500, unit_shingles)
    with_text = units.select("hub", "low", "high", "block", "node", "root").join(texts.drop("n_shingles"), "node")

    def compared(unit: pd.DataFrame) -> pd.DataFrame:
        found: dict[int, tuple[int, int, np.ndarray]] = {}
        for node, root, block, key, text in zip(unit["node"], unit["root"], unit["block"], unit["words_key"], unit["text"]):
            words, own = words_key(text)
            if own == bytes(key) and node not in found:  # rows may be repeated
                found[node] = (block, root, shingle_set(words, shingle_words))
        blocks, roots, sets = zip(*found.values())
        _, first, place = np.unique(np.array(roots), return_index=True, return_inverse=True)
        before = first[place]
        group = linked_groups(list(sets), np.array(blocks), before, percent)
        joined = np.flatnonzero((before == np.arange(len(before))) & (group != before))
        nodes = np.array(list(found), np.int64)
        return pd.DataFrame({"a": nodes[joined], "b": nodes[group[joined]]})

    partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return with_text.repartition(partitions, "hub", "low", "high").groupBy("hub", "low", "high").applyInPandas(compared, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, unit_shingles: int = 500_000) -> DataFrame:
    """Groups documents whose word shingles overlap by ``percent`` % or more.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that the document is
    connected with over links, its own included), ``kept`` (that id is its own) and ``text_key``, the
    text's ``xxhash64``.

    Texts with the same words form a class; only classes are compared. Each has two collections of
    small MinHashes, and the key of each table pairs one hash of either: m x m tables from 2m
    hashes. The smallest class that has a key is the key's hub, and classes are compared on their
    full shingle sets where they have a hub in common: first each with those of its smallest hub, then, for
    hubs whose classes the links so far don't connect, with those of its other hubs. So a class meets
    only those that share a key with the same hub, never a chain of candidates, and groups come from confirmed links alone.
    Links are exact; a pair at the threshold is missed as a candidate with a probability of 1 in 10,000.

    Documents without words have no shingles and no links. Rows with the same id and words count as
    one document, so both are kept or neither. Rows without an id have a null ``component_id`` unless
    a document with one is connected. Other columns are ignored; an empty table gives no rows. Texts
    are compared whole; a very long one takes memory in proportion to its words.
    """
    spark = docs.sparkSession
    ship_package(spark)
    m = collection_size(percent / 100)
    id_type = docs.schema["doc_id"].dataType
    schema = pa.schema([("doc_id", to_arrow_type(id_type)), ("words_key", pa.binary()), ("text_key", pa.int64()), ("n_shingles", pa.int64()), ("hashes", pa.list_(pa.int64()))])

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, counts, hashes = [], [], []
            for text in batch["text"]:
                words, key = words_key(text.as_py())
                shingles = shingle_set(words, shingle_words)
                keys.append(key)
                counts.append(len(shingles))
                hashes.append(table_hashes(shingles, 2 * m) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(keys, pa.binary()), batch["text_key"], pa.array(counts, pa.int64()), pa.array(hashes, schema.types[4])], schema=schema)

    described_docs = saved(docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(described, f"doc_id {id_type.simpleString()}, words_key binary, text_key long, n_shingles long, hashes array<long>"))
    classes = saved(
        described_docs.where("n_shingles > 0").groupBy("words_key")
        .agg(F.min("doc_id").alias("first_id"), F.min(F.struct("doc_id", "text_key")).alias("row"), F.first("n_shingles").alias("n_shingles"), F.first("hashes").alias("hashes"), F.count("*").alias("n_rows"))
        .withColumn("node", F.monotonically_increasing_id())
    )

    pairs = F.transform(F.slice("hashes", 1, m), lambda a: F.transform(F.slice("hashes", m + 1, m), lambda b: F.xxhash64(a, b)))
    keyed = classes.select("node", F.explode(F.flatten(pairs)).alias("key"))
    hubs = saved(keyed.groupBy("key").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1"))
    met = join_skewed(keyed, hubs, ["key"], "n", classes.count() * m * m).select("node", "hub")
    # A class has at most one hub for each of its tables.
    stars = saved(met.groupBy("node").agg(F.array_sort(F.collect_set("hub")).alias("hubs")).withColumn("first_hub", F.get("hubs", F.lit(0))))

    rows = stars.select("node").join(classes.select("node", "words_key", "row", "n_shingles"), "node")
    same_row = (F.col("row.text_key") == F.col("text_key")) & F.col("row.doc_id").eqNullSafe(F.col("doc_id"))
    texts = docs.select(F.xxhash64("text").alias("text_key"), "doc_id", "text")
    texts = saved(rows.join(texts, same_row).select("node", "words_key", "n_shingles", "text"))

    members = stars.select("node", F.col("first_hub").alias("hub")).unionByName(stars.select(F.col("first_hub").alias("node"), F.col("first_hub").alias("hub"))).distinct()
    linked = components(confirmed_links(members.withColumn("root", F.col("node")), texts, shingle_words, percent, unit_shingles))

    rooted = stars.join(linked, "node", "left").select("node", F.coalesce("root", "node").alias("root"), "first_hub", F.explode("hubs").alias("hub"))
    new = (F.col("first_hub") != F.col("hub")) & (F.col("node") != F.col("hub"))
    apart = saved(rooted.groupBy("hub").agg(F.count("*").alias("n"), (F.min("root") != F.max("root")).alias("apart"), F.max(new).alias("new")).where("apart and new"))
    members = join_skewed(rooted, apart, ["hub"], "n", stars.count()).select("node", "hub", "root")
    more = confirmed_links(members, texts, shingle_words, percent, unit_shingles)
    linked = components(linked.toDF("a", "b").unionByName(more))
    grouped = classes.join(linked, "node", "left").withColumn("root", F.coalesce("root", "node")).select("words_key", "first_id", "n_rows", "root")
    grouped = saved(grouped)
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"), F.count("*").alias("n_classes"))
    by_class = saved(join_skewed(grouped, saved(smallest), ["root"], "n_classes", grouped.count()).select("words_key", "n_rows", "component_id"))
    with_words = described_docs.where("n_shingles > 0").select("doc_id", "n_shingles", "words_key", "text_key")
    total = by_class.agg(F.coalesce(F.sum("n_rows"), F.lit(0))).first()[0]
    rows = join_skewed(with_words, by_class, ["words_key"], "n_rows", total)
    alone = described_docs.where("n_shingles = 0").withColumn("component_id", F.col("doc_id"))
    kept = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    columns = ["doc_id", "n_shingles", "component_id", kept, "text_key"]
    return rows.select(*columns).unionByName(alone.select(*columns))


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The documents, all columns, without those that ``near_duplicates`` doesn't keep."""
    groups = near_duplicates(docs, shingle_words, percent)
    dropped = groups.where("not kept").select(F.col("doc_id").alias("id"), "text_key").distinct()
    same = F.col("doc.doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("doc.text") == F.col("text_key"))
    return docs.select(F.struct("*").alias("doc")).join(dropped, same, "left_anti").select("doc.*")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, 85 % overlap."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, percent=85)
