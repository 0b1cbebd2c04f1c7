"""Shards along a Hilbert curve, for file pruning on several metadata columns at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vercat.llm.order import hilbert_index, quantised, ranked

#: Bytes that a stored row takes besides its text.
ROW_OVERHEAD = 16


def curve_shards(docs: DataFrame, shards: int, dimensions: dict[str, Column], bits: int = 4,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(<id_col>, size, text_crc32, shard, slot)``: every row's place in ``shards`` files.

    The dimensions are cut into ``2**bits`` cells each, rows are sorted by
    their cell's Hilbert index, and the order is cut into runs whose row
    counts differ by at most one. A run covers a compact block of cells, so
    each file has narrow minima and maxima in every dimension. Within a cell,
    equal texts stay next to each other.

    Null text counts as empty, with checksum 0; a null dimension falls in the
    first cell; repeated rows each take a slot; an empty table gives no rows;
    with fewer rows than shards some shards are empty. Other columns are
    ignored. Only ids, checksums and keys are shuffled, never texts.
    """
    cells = quantised(docs, dimensions, bits)
    text = F.coalesce(F.col(text_col), F.lit(""))
    narrow = docs.select(F.col(id_col).alias("_id"), (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("_size"),
                         F.crc32(text.cast("binary")).alias("_crc"), hilbert_index(cells, bits).alias("_curve"))
    placed = ranked(narrow, ["_curve", "_crc", "_size", "_id"], "_rank")
    total = placed.count()
    shard = F.expr(f"_rank * {shards} div {max(total, 1)}")
    # The first rank r with r * shards div total = shard.
    first = F.expr(f"(_shard * {total} + {shards - 1}) div {shards}")
    return (placed.withColumn("_shard", shard)
            .select(F.col("_id").alias(id_col), F.col("_size").alias("size"), F.col("_crc").alias("text_crc32"),
                    F.col("_shard").cast("int").alias("shard"), (F.col("_rank") - first).cast("long").alias("slot")))


def document_dimensions() -> dict[str, Column]:
    """The metadata that readers of ``documents`` filter on: language, source and length."""
    return {"lang": F.col("lang"), "source": F.col("source"), "length": F.length(F.coalesce(F.col("text"), F.lit("")))}


def write_shards(docs: DataFrame, placed: DataFrame, out: str, id_col: str = "doc_id") -> None:
    """Write ``docs`` as one folder per shard, rows in slot order. ``id_col`` must be unique in ``docs``."""
    place = placed.select(id_col, "shard", "slot")
    (docs.drop("shard", "slot").join(place, id_col).repartition("shard")
     .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(out))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of equal row counts."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    placed = curve_shards(docs, 40, document_dimensions())
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
