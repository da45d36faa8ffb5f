"""Exact de-duplication by naming text blocks.

Every text is cut into blocks of a fixed size. The different blocks are sorted and numbered, which
gives each a short integer name; then neighbouring names are paired and the different pairs are
numbered in the same way, until a single name is left for each text. Two texts with the same
number of blocks get the same name exactly when they are equal, whatever their length, and only
the first naming ever moves text between machines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.session import reliable_checkpoint

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text with every run of white space as one blank; null as empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def _numbered(values: DataFrame, order: list[str]) -> DataFrame:
    """The different rows of ``values`` with an integer ``name`` each. Rows are spread by value and
    sorted where they land, so a name is the sorted place within a task plus the task's offset."""
    return (values.distinct().sortWithinPartitions(*order)
            .withColumn("name", F.monotonically_increasing_id()))


def _block_names(blocks: DataFrame) -> DataFrame:
    """``id, digest, blocks, pos, name`` for ``blocks`` with the bytes of each block. Names are
    looked up by the block's hash, so the bytes are shuffled once; blocks whose hash belongs to
    several different blocks are looked up by their bytes."""
    names = reliable_checkpoint(_numbered(blocks.select("hash", "block"), ["block", "hash"])
                                .select("hash", "name"))
    shared = names.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash")
    rows = blocks.select("id", "digest", "blocks", "pos", "hash")
    if shared.isEmpty():
        return rows.join(names, "hash").drop("hash")
    shared = reliable_checkpoint(shared)
    clashing = blocks.join(shared, "hash", "left_semi")
    # Negative, so that they differ from the names given above.
    exact = reliable_checkpoint(_numbered(clashing.select("block"), ["block"])
                                .select("block", (F.lit(-2) - F.col("name")).alias("name")))
    return (rows.join(shared, "hash", "left_anti").join(names, "hash").drop("hash")
            .unionByName(clashing.join(exact, "block").drop("block", "hash")))


def name_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               block_bytes: int = 4096, hash_bits: int = 64) -> DataFrame:
    """``id, digest, blocks, name`` for every document: equal ``(blocks, name)`` means equal
    normalised text and nothing else does. ``digest`` is the SHA-256 of that text; here it only
    tells rows apart that share an id. Rows that repeat both id and text come back once.
    ``hash_bits`` shortens the hash that finds a block's name; results do not depend on it."""
    text = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("text"))
    cut = (f"transform(sequence(0, blocks - 1), i -> substring(bytes, i * {int(block_bytes)} + 1, "
           f"{int(block_bytes)}))")
    blocks = (text.select("id", F.unhex(F.sha2("text", 256)).alias("digest"),
                          F.col("text").cast("binary").alias("bytes"))
              .withColumn("blocks", F.greatest(
                  F.ceil(F.octet_length("bytes") / F.lit(block_bytes)), F.lit(1)).cast("int"))
              .select("id", "digest", "blocks", F.posexplode(F.expr(cut)).alias("pos", "block"))
              .withColumn("hash", F.shiftrightunsigned(F.xxhash64("block"), 64 - hash_bits)))
    level = reliable_checkpoint(_block_names(blocks).withColumn("left", F.col("blocks")))
    done = level.where("left = 1").select("id", "digest", "blocks", "name").distinct()
    level = level.where("left > 1")
    while not level.isEmpty():
        second = F.col("pos") % 2 == 1
        pairs = (level.groupBy("id", "digest", "blocks", "left", F.expr("pos div 2").cast("int").alias("pos"))
                 .agg(F.max(F.when(~second, F.col("name"))).alias("a"),
                      F.coalesce(F.max(F.when(second, F.col("name"))), F.lit(-1)).alias("b")))
        pairs = reliable_checkpoint(pairs)
        names = reliable_checkpoint(_numbered(pairs.select("a", "b"), ["a", "b"]))
        level = reliable_checkpoint(
            pairs.join(names, ["a", "b"]).drop("a", "b")
            .withColumn("left", F.ceil(F.col("left") / 2).cast("int")))
        done = done.union(level.where("left = 1").select("id", "digest", "blocks", "name"))
        level = level.where("left > 1")
    return done


def group_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 block_bytes: int = 4096, hash_bits: int = 64) -> DataFrame:
    """For every document ``id_col, keep_id, group_size, kept, text_sha256``: among equal texts the
    row with the smallest id stays.

    Texts are equal when they match after each run of white space is replaced by one blank; null
    counts as empty text. A null id stays only if no document of its group has an id. Rows that
    repeat both id and text are one document. Other columns are ignored; an empty table gives an
    empty result."""
    named = reliable_checkpoint(name_texts(docs, id_col, text_col, block_bytes, hash_bits))
    groups = reliable_checkpoint(named.groupBy("blocks", "name").agg(
        F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    return named.join(groups, ["blocks", "name"]).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns: one per different text."""
    kept = group_copies(docs, id_col, text_col).where("kept") \
        .select(F.col(id_col).alias("_kept_id"), F.col("text_sha256").alias("_kept_digest"))
    keyed = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"),
                        F.sha2(normalised(F.col(text_col)), 256).alias("digest"))
    return (keyed.join(kept, keyed["id"].eqNullSafe(kept["_kept_id"]) & (keyed["digest"] == kept["_kept_digest"]), "left_semi")
            .dropDuplicates(["id", "digest"]).select("row.*"))
