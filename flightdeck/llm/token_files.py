"""Token ids as Parquet files that serve both selective and sequential reads.

Documents are written in ascending id order, with their ids as a list column. Row groups and
pages are small enough that the page index leads a reader to single documents, and the columns
doc_id, start and n_tokens answer questions about lengths and places without touching the ids.
"""

from __future__ import annotations

import os
import zlib
from functools import partial

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..sources.storage import new_run_dir
from .bpe import read_definition
from .encode import WordEncoder, encode_together
from .texts import cuts

#: Parquet settings: ids of a vocabulary below 2**16 pack into 16 bits each through a dictionary;
#: where a dictionary grows too large, version 2 pages fall back to delta encoding.
LAYOUT = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
    "compression": "zstd",
}


def write_tokens(docs: DataFrame, tokenizer_file: str | None, end_id: int, path: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, append end_id, and write the ids to a new folder in ascending id order.

    Columns: doc_id, start (ids before this document in its file), n_tokens and ids. Null ids
    come first; rows with equal ids stay next to each other. A null or empty text is end_id alone.
    The tokenizer must ignore white space between words.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_file))

    def run(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        tokenizer = tokenizers.Tokenizer.from_str(definition.value)
        encode = WordEncoder(partial(encode_together, tokenizer))
        passed = 0
        for batch in batches:
            for a, b in cuts(batch["text"]):
                ids, first = encode(batch["text"].slice(a, b - a))
                ids, first = np.insert(ids, first[1:], end_id), first + np.arange(len(first))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(a, b - a), pa.array(passed + first[:-1]), pa.array(np.diff(first).astype(np.int32)), pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids.astype(np.int32)))],
                    ["doc_id", "start", "n_tokens", "ids"],
                )
                passed += int(first[-1])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, start long, n_tokens int, ids array<int>").write.options(**LAYOUT).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token folder, with start counted over all files: doc_id, start, n_tokens, ids.

    Spark numbers its files in the order of their ids. The number of tokens in each file comes
    from a narrow read. It is one row for each file, at most as many as a shuffle has partitions,
    so the ids stay where they are while it is sent to them.
    """
    files = spark.read.parquet(path).select(F.col("_metadata.file_name").alias("file"), "n_tokens", "start", "doc_id", "ids")
    sizes = files.groupBy("file").agg(F.max(F.col("start") + F.col("n_tokens")).alias("size"))
    before = F.sum("size").over(Window.orderBy("file")) - F.col("size")
    return files.join(F.broadcast(sizes.select("file", before.alias("before"))), "file").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")


def stored_token_digests(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None, end_id: int = 1) -> DataFrame:
    """Write the token ids of all documents, read the files back, and give place and checksum of each."""
    path = new_run_dir(spark, "tokens")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    write_tokens(docs, tokenizer_file, end_id, path)

    def checksums(batches):
        for batch in batches:
            ids = batch["ids"]
            flat, ends = ids.flatten().to_numpy().astype("<u4"), np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy())])
            sums = [zlib.crc32(flat[a:b].tobytes()) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["start"], batch["n_tokens"].cast(pa.int64()), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return read_tokens(spark, path).mapInArrow(checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
