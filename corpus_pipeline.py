"""From raw documents to packed training sequences, one stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.llm.mixing import mix_sources, repeated
from lineworks.llm.packing import pack_documents
from lineworks.llm.quality import judge_quality
from lineworks.llm.simhash import near_copies
from lineworks.llm.staging import staged
from lineworks.llm.substrings import remove_repeated_passages


#: Name of the operators' results while a stage works: no column of the documents has it.
FOUND = "__found"


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that pass the quality rules."""
    return judge_quality(docs, result_col=FOUND).where(F.col(FOUND)["kept"]).drop(FOUND)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; null ids stay.

    Where texts share an id, the id goes only if all of them are copies of others.
    """
    led = F.col("doc_id") == F.col("component_id")
    surplus = near_copies(docs).groupBy("doc_id").agg(F.max(led).alias("led")).where("not led").select("doc_id")
    return docs.join(surplus, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without passages of earlier ones; those of which nothing is left go."""
    found = F.col(FOUND)
    cut = remove_repeated_passages(docs, result_col=FOUND).where((found["n_removed"] == 0) | (found["n_removed"] < found["n_words"]))
    changed = {"text": found["kept_text"], "n_chars": F.length(found["kept_text"]).cast("long")}
    return cut.select(*[changed.get(c, F.col(c)).alias(c) for c in docs.columns])


def repeat_to_source_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of the sources takes it."""
    return repeated(mix_sources(docs, result_col=FOUND), FOUND)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids, with the place of each piece in sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("substring dedup", cut_repeated_passages),
    ("source mix", repeat_to_source_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; what each returns is written and reread."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
