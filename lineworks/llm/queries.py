"""Named jobs over the tables ``documents``, ``embeddings`` and ``labels`` of a folder."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.llm.chat import format_conversations, read_turns, unescaped
from lineworks.llm.fitting import fit_documents
from lineworks.llm.licenses import scan_licenses
from lineworks.llm.mixing import mix_sources, word_count
from lineworks.llm.packing import pack_documents
from lineworks.llm.phrases import mine_phrases
from lineworks.llm.quality import judge_quality
from lineworks.llm.sharding import assign_shards
from lineworks.llm.simhash import near_copies
from lineworks.llm.staging import staged
from lineworks.llm.substrings import remove_repeated_passages
from lineworks.llm.toxicity import learn_weights, toxicity
from lineworks.llm.vectors import near_vectors


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document's text and whether it is kept."""
    return judge_quality(table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "quality.*")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that an earlier one has."""
    cut = remove_repeated_passages(table(spark, folder, "documents").select("doc_id", "text"))
    one_spaced = F.trim(F.regexp_replace(F.coalesce("repeats.kept_text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "repeats.n_words", "repeats.n_removed", F.sha2(one_spaced, 256).alias("kept_sha256"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's number of links, its group of near copies and whether it is kept."""
    return near_vectors(table(spark, folder, "embeddings"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score of every document, learned from the labels of two thirds of the ids."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    docs = table(spark, folder, "documents").select("doc_id", "text", held_out.alias("held_out"))
    labels = table(spark, folder, "labels").where(~held_out)
    weights = learn_weights(docs, labels)
    scored = docs.select("doc_id", "held_out", toxicity(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Sizes and digests of all conversations and their loss masks, read back from the output."""

    @F.arrow_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string")
    def digests(formatted: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, turns in zip(formatted.to_pylist(), spans.to_pylist()):
            read = read_turns(text)
            learned = "".join(unescaped(text[t["text_start"] : t["text_end"]]) for t in turns if t["role"] == "assistant")
            whole = "".join(f"{t.role}\n{t.text}\n" for t in read)
            out.append((len(read), hashlib.sha256(whole.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest()))
        names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256"]
        return pa.StructArray.from_arrays([pa.array(c) for c in zip(*out)], names)

    rendered = format_conversations(conversations)
    read = rendered.withColumn("read", digests.asNondeterministic()("formatted", "turns"))
    return read.select("conv_id", "read.*", F.length("formatted").cast("long").alias("formatted_chars"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every tokenized document lies in sequences of 2048 tokens."""
    packed = pack_documents(table(spark, folder, "documents"), with_ids=False)
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def fitted_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every tokenized document lies in as few sequences of 2048 tokens as best fit finds."""
    fitted = fit_documents(table(spark, folder, "documents"), with_ids=False)
    return fitted.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def fixed_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 best-scoring phrases of each language of the documents."""
    return mine_phrases(table(spark, folder, "documents").select("lang", "text"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    docs = table(spark, folder, "documents")
    mixed = mix_sources(staged(docs.select("doc_id", "source", word_count(F.col("text")).alias("words"))), size_col="words")
    return mixed.select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken")
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The licence that every document is the text of, and those that its lines grant."""
    return scan_licenses(table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "license.*")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, as hexadecimal digits, and its group of near copies."""
    groups = near_copies(table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document in a reproducible shuffle with even row counts."""
    rows = table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text").cast("binary"), F.lit(b""))).alias("text_crc32"),
    )
    placed = assign_shards(rows, ["doc_id", "text_crc32", "size"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
