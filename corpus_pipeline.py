"""From raw documents to packed training sequences, stage by stage.

Each stage takes what the one before it kept. All but the last return the
columns of ``documents``; the last returns the pieces of the sequences.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenure.llm import line_dedup, mixing, near_duplicates, packing, quality_rules
from tenure.llm.tables import read, stored
from tenure.llm.tokens import tokenizer_file


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality_rules.filter_documents(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    cleaned = line_dedup.drop_frequent_lines(docs, line_dedup.add_documents(docs))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return near_duplicates.keep_one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, each from the files of the one before."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"stage-{name.replace(' ', '-')}")
    return docs
