"""Resampling documents towards a target corpus by the importance of their n-grams.

An n-gram's bucket comes from the CRC-32 of its bytes. Running checksums over the words, each joined
to the next by one space, are computed once; the CRC of any run of words then follows from the two
checksums at its ends, because a checksum's bits can be shifted past the run's length and cancelled.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from carelens.llm.common import read_table, saved, ship_package
from carelens.operators.ranking import number_rows

#: A to Z in lower case; what is neither a letter, a digit nor part of a non-ASCII character becomes a space.
SEPARATED = bytes(b if 0x30 <= b < 0x3A or 0x61 <= b < 0x7B or b > 0x7F else b + 32 if 0x41 <= b < 0x5B else 32 for b in range(256))
#: Words whose n-grams are derived together.
CHUNK_WORDS = 1 << 15

ONES = 0xFFFFFFFF


def crc_after_byte(register: np.ndarray) -> np.ndarray:
    """Checksum registers after one more zero byte; linear over GF(2)."""
    for _ in range(8):
        register = (register >> 1) ^ (register & 1) * 0xEDB88320
    return register


def apply_shift(table: np.ndarray, register: np.ndarray, at: np.ndarray | int = 0) -> np.ndarray:
    """Registers shifted by the bytes that ``table`` (from ``at`` on) stands for: the shifts of their four bytes cancel into one."""
    parts = [table.take(at + (register >> 8 * i & 255) + 256 * i) for i in range(4)]
    return parts[0] ^ parts[1] ^ parts[2] ^ parts[3]


class CrcShift:
    """Moves checksums past any number of bytes by table lookups."""

    def __init__(self) -> None:
        table = (np.arange(256) << (8 * np.arange(4)[:, None])).ravel()
        tables = []
        for _ in range(257):
            tables.append(table)
            table = crc_after_byte(table)
        #: Up to 255 bytes: for each number of bytes, the shifted values of the register's four bytes.
        self.short = np.concatenate(tables[:256])
        #: For 256, 512, 1024, ... bytes.
        self.long = [tables[256]]
        for _ in range(22):
            self.long.append(apply_shift(self.long[-1], self.long[-1]))

    def __call__(self, register: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
        register = apply_shift(self.short, register, (n_bytes & 255) << 10)
        if n_bytes.max(initial=0) > 255:
            for i, table in enumerate(self.long):
                at = np.flatnonzero(n_bytes >> (8 + i) & 1)
                register[at] = apply_shift(table, register[at])
        return register


class RunHasher:
    """CRC-32 of every run of one to ``longest`` words."""

    def __init__(self, longest: int):
        self.longest, self.shift = longest, CrcShift()

    def runs(self, words: list[bytes], owner: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length, the owners and checksums of the runs of words that share an owner."""
        # Checksums of " w1", " w1 w2", ...: each word is read once.
        ends = np.fromiter(accumulate(words, lambda crc, word: zlib.crc32(word, zlib.crc32(b" ", crc)), initial=0), np.int64, len(words) + 1)
        starts = apply_shift(self.shift.short, ends[:-1] ^ ONES ^ ord(" "), 1 << 10) ^ ONES
        # Where words end, each with the space before it.
        upto = np.concatenate([[0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)])
        for n in range(1, min(self.longest, len(words)) + 1):
            whole = np.flatnonzero(owner[: len(words) - n + 1] == owner[n - 1 :])
            yield owner[whole], ends[whole + n] ^ self.shift(starts[whole], upto[whole + n] - upto[whole] - 1)


def chunks(texts: list[bytes | None]) -> Iterator[tuple[int, int, list[bytes], np.ndarray]]:
    """Positions of neighbouring texts (from, to), their words and the text that each is of, counted from the first."""
    start, words, sizes = 0, [], []
    for i, text in enumerate(texts):
        own = (text or b"").translate(SEPARATED).split()
        words += own
        sizes.append(len(own))
        if len(words) >= CHUNK_WORDS or i == len(texts) - 1:
            yield start, i + 1, words, np.repeat(np.arange(len(sizes)), sizes)
            start, words, sizes = i + 1, [], []


def bucket_counts(texts: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """How many runs of one to ``longest`` words of all ``text`` values fall into each bucket."""
    ship_package(texts.sparkSession)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, total = RunHasher(longest), np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, words, owner in chunks(batch["text"].to_pylist()):
                for _, crcs in hasher.runs(words, owner):
                    total += np.bincount(crcs % buckets, minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(total[found], pa.int64())], ["bucket", "n"])

    sums = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for row in sums.collect():
        total[row.bucket] = row.n
    return total


def bucket_gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the log of how much more frequent it is in the target, rounded down; each bucket counts once more than seen."""
    n_own, n_target, buckets = int(own.sum()), int(target.sum()), len(own)
    ratio = lambda s, t: float((t + 1) * (n_own + buckets)) / float((s + 1) * (n_target + buckets))
    return np.array([math.floor(1000 * math.log(ratio(s, t))) for s, t in zip(own.tolist(), target.tolist())], np.int64)


def importance_scores(docs: DataFrame, target: DataFrame, buckets: int = 10_000, longest: int = 3, seed: int = 42) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``text_key`` (its ``xxhash64``) of every document.

    Features are all runs of one to ``longest`` words, hashed into ``buckets``. A document's weight is
    the sum of its features' log importance in thousandths: how much likelier ``target`` has them than
    ``docs``. The score adds Gumbel noise that ``seed`` and the id fix, so the highest scores are a
    sample without replacement in proportion to importance.

    A null text has no features and weight 0. Repeated rows are scored alike; other columns are
    ignored; an empty table gives no rows, an empty target makes frequent features less important. Texts are
    read whole; a very long one takes memory in proportion to its words.
    """
    ship_package(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest)).astype(float)
    id_type = docs.schema["doc_id"].dataType
    schema = pa.schema([("doc_id", to_arrow_type(id_type)), ("text_key", pa.int64()), ("n_words", pa.int64()), ("n_features", pa.int64()), ("weight", pa.int64())])

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RunHasher(longest)
        for batch in batches:
            n_words, n_features, weight = np.zeros((3, len(batch)), np.int64)
            for start, stop, words, owner in chunks(batch["text"].to_pylist()):
                n_words[start:stop] = np.bincount(owner, minlength=stop - start)
                for owners, crcs in hasher.runs(words, owner):
                    n_features[start:stop] += np.bincount(owners, minlength=stop - start)
                    weight[start:stop] += np.bincount(owners, gains[crcs % buckets], stop - start).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], *(pa.array(c) for c in (n_words, n_features, weight))], schema=schema)

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.col("text").cast("binary").alias("text"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000.0 * F.log(-F.log(share)))
    weights = texts.mapInArrow(weighed, f"doc_id {id_type.simpleString()}, text_key long, n_words long, n_features long, weight long")
    return weights.withColumn("score", F.col("weight") + noise)


def rank_by_importance(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, **options: int) -> DataFrame:
    """Adds ``rank`` to ``importance_scores``: 1, 2, 3, ... for the drawn documents, null for the others.

    Of those with ``min_words`` words or more, ``percent`` % are drawn (rounded down), highest scores
    first, ties by smaller id, null ids last. Ranks are counted over sorted partitions, never in one task.
    """
    scored = saved(importance_scores(docs, target, **options))
    eligible = scored.where(F.col("n_words") >= min_words)
    drawn = percent * eligible.count() // 100
    ranked = number_rows(eligible, [F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("text_key")], "rank", "long")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(scored.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long")))


def draw_documents(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, **options: int) -> DataFrame:
    """The drawn documents, all columns. Repeated rows are drawn together."""
    drawn = rank_by_importance(docs, target, percent, min_words, **options).where("rank is not null")
    keys = drawn.select(F.struct("doc_id", "text_key").alias("_drawn")).distinct()
    same = F.col("_drawn.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("_drawn.text_key") == F.xxhash64("text"))
    return docs.join(keys, same, "left_semi")


def importance_report(spark: SparkSession, folder: str) -> DataFrame:
    """Importance of all ``documents`` for a corpus like ``benchmark``, and the rank of the 5 % drawn."""
    ranked = rank_by_importance(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")
