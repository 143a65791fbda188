"""From raw documents to packed training sequences.

Low-quality documents go first, then passages of several lines that are repeated, then all but one
of each group of similar documents, then those that hold benchmark texts. What is left is packed
into sequences. Each stage is written to the shared work folder before the next one reads it, so a
lost executor costs no more than a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlytics.llm.decontamination import without_items
from meterlytics.llm.jaccard_join import one_of_each
from meterlytics.llm.line_dedup import remove_repeated_chunks
from meterlytics.llm.packing import pack, token_pieces
from meterlytics.llm.quality_model import keep_good, quality_labels, train
from meterlytics.session import new_work_dir
from meterlytics.sources.tables import table_path


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model, fitted on the labelled ones among them, doesn't reject."""
    return keep_good(docs, train(docs, quality_labels(spark, tables_dir), ["n_chars"]), ["n_chars"])


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with one copy of each passage of several lines; ``n_chars`` follows the text."""
    return remove_repeated_chunks(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of similar ones."""
    return one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any text of the benchmark."""
    return without_items(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token ids in pieces, each with its place in a training sequence."""
    return pack(token_pieces(docs))


STAGES = [
    ("quality", good_documents),
    ("line dedup", without_repeated_lines),
    ("near copies", without_near_copies),
    ("decontamination", without_benchmark),
    ("packing", sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; the packed pieces."""
    docs, folder = spark.read.parquet(table_path(tables_dir, "documents")), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
