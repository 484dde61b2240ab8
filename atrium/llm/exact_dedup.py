"""Exact duplicate texts by content-defined chunk recipes.

A text is cut where its own content says so: after at least ``MIN_CHUNK`` characters, at the
next sentence or clause end.  Each chunk is hashed once, in the scan that reads it.  Chunks
are then de-duplicated into identifiers: the 64-bit hash, told apart by the SHA-256 digest
where different chunks share a hash.  A document becomes the ordered list of its chunks'
identifiers, and two texts are equal exactly when their lists are.  Only hashes and lists move
between executors, never the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atrium.llm.staging import read_documents, stage, with_row_key, without_keys

MIN_CHUNK, MAX_CHUNK = 1024, 8192
# Blank runs other than a single space; replacing these by one space normalises a text.
UNEVEN_BLANKS = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
CHUNK = rf"(?s).{{{MIN_CHUNK},{MAX_CHUNK}}}?(?:[.,;:!?] |\z)|.{{1,{MAX_CHUNK}}}"


def normalised(text: Column) -> Column:
    """``text`` with every run of ASCII blanks as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), UNEVEN_BLANKS, " ")


def duplicate_groups(rows: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text",
                     hash_bits: int = 64) -> DataFrame:
    """One row per row of ``rows``: ``key``, ``keep_id``, ``keep_key``, ``group_size``, ``kept``
    and ``text_sha256``.

    ``key`` must be unique and not null.  In each group of equal normalised texts the row with
    the smallest id stays (null ids last; among equal ids, the smallest key).  Null and empty
    texts form one group.  An empty table gives an empty result.  ``hash_bits`` shortens the
    chunk hash, which only tests need.
    """
    chunk_hash = lambda c: F.shiftright(F.xxhash64(c), 64 - hash_bits)
    recipes = stage(
        rows.select(F.col(key).alias("k"), F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("t"))
        .select("k", "id", F.sha2("t", 256).alias("sha"),
                F.transform(F.regexp_extract_all("t", F.lit(CHUNK), F.lit(0)),
                            lambda c: F.struct(chunk_hash(c).alias("h"), F.unhex(F.sha2(c, 256)).alias("d"))
                            ).alias("chunks")),
        "recipes")
    parts = recipes.select("k", F.posexplode("chunks").alias("pos", "c")).select("k", "pos", "c.h", "c.d")
    # Distinct chunks only, so a chunk that millions of documents share is one row here.
    alike = Window.partitionBy("h").orderBy("d")
    identifiers = parts.select("h", "d").distinct().withColumn("n", F.row_number().over(alike))
    lists = (parts.join(identifiers, ["h", "d"])
             .groupBy("k").agg(F.sort_array(F.collect_list(F.struct("pos", "h", "n"))).alias("l"))
             .select("k", F.transform("l", lambda c: F.struct(c["h"].alias("h"), c["n"].alias("n"))).alias("ids")))
    listed = stage(recipes.select("k", "id", "sha").join(lists, "k", "left")
                   .withColumn("ids", F.coalesce("ids", F.array().cast(lists.schema["ids"].dataType))), "id-lists")
    first = F.min(F.struct(F.col("id").isNull().alias("none"), "id", "k"))
    groups = listed.groupBy("ids").agg(first.alias("keep"), F.count(F.lit(1)).alias("group_size"))
    return listed.join(groups, "ids").select(
        F.col("k").alias(key), F.col("keep.id").alias("keep_id"), F.col("keep.k").alias("keep_key"), "group_size",
        (F.col("k") == F.col("keep.k")).alias("kept"), F.col("sha").alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of every group of equal texts, all columns unchanged."""
    keyed, key = with_row_key(docs, "exact-dedup")
    dropped = stage(duplicate_groups(keyed, key, id_col, text_col).filter("NOT kept").select(key), "dropped")
    return without_keys(keyed, key, dropped).drop(key)


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, the document that stands for its text and the size of its group."""
    found = duplicate_groups(read_documents(spark, sf_dir), "doc_id")
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
