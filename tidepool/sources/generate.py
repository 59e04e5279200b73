"""Reproducible generated records, computed in parallel from row ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def generate_sort_records(spark: SparkSession, n: int, seed: int = 0, partitions: int | None = None) -> DataFrame:
    """``n`` 100-byte records addressed by row id: a 10-byte pseudo-random key and a 90-byte value
    holding the row id as 32 hex digits, filler and CR LF.  Any slice of ids can be regenerated."""
    ids = spark.range(0, n, numPartitions=partitions or spark.sparkContext.defaultParallelism)
    h1 = F.xxhash64(F.col("id"), F.lit(seed))
    h2 = F.xxhash64(F.col("id"), F.lit(seed + 1))
    key = F.substring(F.concat(F.unhex(F.lpad(F.hex(h1), 16, "0")), F.unhex(F.lpad(F.hex(h2), 16, "0"))), 1, 10)
    filler = F.substring(F.sha2(F.col("id").cast("string"), 256), 1, 52)
    value = F.concat(F.lit("  "), F.lpad(F.upper(F.hex(F.col("id"))), 32, "0"), F.lit("  "), F.upper(filler), F.lit("\r\n"))
    return ids.select("id", key.alias("rec_key"), F.encode(value, "US-ASCII").alias("rec_value"))


def generate_random_text(spark: SparkSession, rows: int, vocabulary: list[str], seed: int = 0,
                         min_words: int = 5, max_words: int = 9) -> DataFrame:
    """Rows of ``min_words``..``max_words`` words drawn from ``vocabulary`` by seeded hashes of the row id."""
    vocab = F.array(*[F.lit(w) for w in vocabulary])
    ids = spark.range(0, rows)
    length = F.lit(min_words) + F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(max_words - min_words + 1))
    words = F.transform(F.sequence(F.lit(1), length),
                        lambda i: F.element_at(vocab, (F.pmod(F.xxhash64(F.col("id"), i, F.lit(seed)), F.lit(len(vocabulary))) + 1).cast("int")))
    return ids.select("id", F.concat_ws(" ", words).alias("value"))


def generate_random_records(spark: SparkSession, rows: int, seed: int = 0, min_key: int = 10, max_key: int = 999,
                            min_value: int = 0, max_value: int = 19_999) -> DataFrame:
    """Rows of pseudo-random bytes: a key of ``min_key``..``max_key`` bytes and a value of
    ``min_value``..``max_value`` bytes, both derived from seeded SHA-256 digests of the row id,
    so any range of ids can be regenerated in parallel."""
    ids = spark.range(0, rows)
    klen = F.lit(min_key) + F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(max_key - min_key + 1))
    vlen = F.lit(min_value) + F.pmod(F.xxhash64("id", F.lit(seed + 1)), F.lit(max_value - min_value + 1))

    def block(salt: str, length):
        digest = F.sha2(F.concat_ws(":", F.lit(salt), F.lit(seed), F.col("id").cast("string")), 256)
        repeats = F.ceil(length / 32).cast("int") + 1
        return F.substring(F.unhex(F.repeat(digest, repeats)), 1, length)

    return ids.select("id", block("k", klen).alias("key"), block("v", vlen).alias("value"))
