"""Store token ids as Parquet list columns that support predicate pushdown and column pruning.

`tokens/` holds the documents, sorted by ascending `doc_id` across files. Row groups and pages are
small and indexed, so a `doc_id` range scan reads only the matching pages, and lengths can be read
without the tokens. `index/` has one row per file with that file's global token offset.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tillbook.llm.tokens import Vocabulary, encode
from tillbook.operators.skew import dimension_join

_TOKENS_SCHEMA = (
    "doc_id long, n_tokens long, file_offset long, ids array<int>, file int"
)
_INDEX_SCHEMA = "file int, file_start long"


@dataclass(frozen=True)
class TokenLayout:
    """Parquet settings: token id encoding (`dictionary` or `delta`), row group and page sizes."""

    encoding: str = "dictionary"
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256

    def writer_options(self) -> dict[str, str]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding}")
        options = {
            # Parquet v2 delta-encodes every integer column that is not dictionary-encoded.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.dictionary.page.size": 4 << 20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
            "compression": "zstd",
        }
        return {name: str(value).lower() for name, value in options.items()}


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    eos_id: int,
    layout: TokenLayout = TokenLayout(),
) -> None:
    """Tokenize each text in full and write to a new directory, one file per shuffle partition.

    Null or empty text produces only the EOS token. Null ids sort first, and rows with duplicate ids
    are all written, ordered by text. Other columns are dropped; empty input produces an empty
    dataset. The index is written last, so a dataset without one is incomplete. Each text is
    tokenized by a single task, so its words and token ids must fit in that task's memory.
    """
    spark = docs.sparkSession
    num_files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_docs = (
        docs.select("doc_id", "text")
        .repartitionByRange(num_files, "doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    tokens = encode(sorted_docs, vocabulary, eos_id).withColumnRenamed(
        "offset", "file_offset"
    )
    writer = tokens.withColumn("file", spark_partition_id()).write
    writer.options(**layout.writer_options()).parquet(f"{path}/tokens")

    token_counts = (
        _read_tokens(spark, path).groupBy("file").agg(F.sum("n_tokens").alias("size"))
    )
    file_start = F.sum("size").over(Window.orderBy("file")) - col("size")
    token_counts.select("file", file_start.alias("file_start")).write.parquet(
        f"{path}/index"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    Filters on `doc_id` skip row groups and pages, and `ids` is read only if it is selected.
    """
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")
    start = (col("file_start") + col("file_offset")).alias("start")
    joined = dimension_join(_read_tokens(spark, path), index, ["file"], skewed=False)
    return joined.select("doc_id", start, "n_tokens", "ids")


def _read_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).parquet(f"{path}/tokens")
