"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, folder of tables) and returns the documents it
leaves, with their columns; the last returns the packed pieces.  ``run`` writes
every stage's result to the shared folder in ``spark.checkpoint.dir`` and reads
it back, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import divergence, jaccard, mixing, packing, secret_scan
from tessera.llm.tables import read_corpus
from tessera.session import scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that the quality rules reject."""
    return divergence.keep_good(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the smallest id of every group of documents that share 80 percent of their five-word shingles."""
    groups = jaccard.similar_components(docs)
    return docs.join(groups.where("component_id != doc_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mask_found_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Masks every secret in the texts; n_chars follows the new text."""
    return secret_scan.mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources meet their target weights."""
    copies = mixing.mix(docs).groupBy("doc_id").agg(F.max("copies").alias("copies"))
    return docs.join(copies, "doc_id").withColumn(
        "copy", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the tokenized texts into training sequences."""
    return packing.pack_pieces(packing.cut_pieces(docs, packing.default_vocabulary()))


STAGES = [
    ("quality rules", keep_good_documents),
    ("n-gram jaccard join", keep_one_of_near_copies),
    ("secret scans", mask_found_secrets),
    ("source mixing", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_corpus(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
