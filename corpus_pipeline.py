"""A corpus of documents made ready for training, in five stages.

Each stage works on what the one before it kept. All but the last return the
columns of `documents`; the last returns token ids and the text decoded from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.llm import bpe_codec, decontamination, quality_rules, simhash, substring_dedup
from snapmart.llm.common import read_table, stored, text_key, tokenizer_file
from snapmart.llm.jobs import WORD_BPE, quality_cutoffs, text_scores


def beside(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Working columns beside each document, which is packed into the column `row`:
    whatever columns the documents have, none clashes."""
    return docs.select(F.struct("*").alias("row"), *columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules reject. The cutoffs are fitted on
    the labelled ones."""
    labels = read_table(spark, folder, "labels")
    labelled = docs.select("doc_id", "lang", "text").join(labels.select("doc_id"), "doc_id", "left_semi")
    cutoffs = quality_cutoffs(text_scores(labelled), labels)
    counted = beside(docs, "lang", quality_rules.count_text("text").alias("counts")).select("row", "lang", "counts.*")
    return quality_rules.apply_rules(counted, cutoffs, "lang").where("kept").select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group,
    one row of it if it is repeated."""
    groups = simhash.near_duplicates(docs)
    chosen = groups.groupBy("group_key").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "text_key")).alias("first")
    ).select(F.col("first.doc_id").alias("id"), F.col("first.text_key").alias("key"))
    kept = beside(docs, "doc_id", F.xxhash64("text").alias("text_key")).join(
        chosen, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))
    )
    return kept.dropDuplicates(["id", "key"]).select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occurred in an earlier document, and drop documents of which nothing is left."""
    texts = substring_dedup.remove_repeats(docs, keep_layout=True).select(
        "key", "first_id", "n_words", "n_removed", F.when(F.col("n_removed") > 0, F.col("kept")).alias("kept")
    )
    joined = beside(docs, "doc_id", text_key("text").alias("own_key")).join(texts, F.col("own_key") == F.col("key"), "left")
    gone = substring_dedup.later_document() | ((F.col("n_removed") > 0) & (F.col("n_removed") == F.col("n_words")))
    row = F.col("row").withField("text", F.coalesce("kept", "row.text")).withField(
        "n_chars", F.coalesce(F.length("kept").cast("long"), "row.n_chars")
    )
    return joined.where(~F.coalesce(gone, F.lit(False))).select(row.alias("row")).select("row.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold too much benchmark text."""
    found = decontamination.find_passages(docs, read_table(spark, folder, "benchmark"))
    dropped = decontamination.contaminated(found).where("contaminated").select(
        F.col("doc_id").alias("id"), F.col("text_key").alias("key")
    )
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))
    return beside(docs, "doc_id", F.xxhash64("text").alias("text_key")).join(dropped, same, "left_anti").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document as little-endian unsigned 32-bit numbers, and the text decoded from them."""
    coded = bpe_codec.token_ids(docs, tokenizer_file(WORD_BPE), decoded=True)
    return docs.select("doc_id", coded.alias("out")).select(
        "doc_id", "out.ids", (F.octet_length("out.ids") / 4).cast("long").alias("n_tokens"), "out.decoded"
    )


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicate removal", keep_one_of_each_group),
    ("substring deduplication", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_passages),
    ("token encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table `documents`; each result is stored before the next stage reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
