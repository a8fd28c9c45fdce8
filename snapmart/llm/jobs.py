"""One entry point of (spark, folder) per corpus operator.

Each job applies its operator to the whole table in `folder` and derives
digests from the operator's outputs, so that results stay small and can be
compared between runs.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.llm import (
    bpe_codec, chat_format, decontamination, periodic_runs, quality_rules, sharding, simhash, spot_signatures,
    substring_dedup, suffix_dedup, token_alignment, token_counts, url_filter,
)
from snapmart.llm.common import read_table, stored, text_key, tokenizer_file

WORD_BPE, BYTE_BPE, PIECE_BPE = "word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"
EMPTY_SHA256 = hashlib.sha256(b"").hexdigest()
#: Hosts and paths to allow or block.
URL_RULES = [
    ("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"),
]


def quality_cutoffs(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Cutoffs per language, fitted on `labels` (doc_id, quality). A document
    labelled both good and bad takes no part."""
    agreed = labels.groupBy("doc_id").agg(F.min("quality").alias("low"), F.max("quality").alias("high")).where("low = high")
    labelled = scores.join(agreed.select("doc_id", (F.col("low") == 1).alias("good")), "doc_id")
    return quality_rules.fit_cutoffs(labelled, "lang", "good")


def text_scores(documents: DataFrame) -> DataFrame:
    """Stored counts of every document: doc_id, lang and the rules' COUNTS."""
    counts = documents.select("doc_id", "lang", quality_rules.count_text("text").alias("counts"))
    return stored(counts.select("doc_id", "lang", "counts.*"), "text-counts")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    scores = text_scores(read_table(spark, folder, "documents"))
    cutoffs = quality_cutoffs(scores, read_table(spark, folder, "labels"))
    return quality_rules.apply_rules(scores, cutoffs, "lang").drop("lang")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What byte-level deduplication removes from every document."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    texts = suffix_dedup.remove_repeated_bytes(documents).select(
        "key", "n_bytes",
        F.aggregate(F.zip_with("ends", "starts", lambda e, s: (e - s).cast("long")), F.lit(0).cast("long"), lambda a, x: a + x).alias("n_removed"),
        F.size("starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
    return documents.select("doc_id", text_key("text").alias("key")).join(texts, "key", "left").select(
        "doc_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_bytes", "n_removed", "n_spans")],
        F.coalesce("kept_sha256", F.lit(EMPTY_SHA256)).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    listing = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), listing)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's token ids, and of the text decoded from them."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    coded = bpe_codec.token_ids(documents, tokenizer_file(WORD_BPE), decoded=True)
    return documents.select("doc_id", coded.alias("out")).select(
        "doc_id", (F.octet_length("out.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("out.ids", 256).alias("ids_sha256"), F.sha2("out.decoded", 256).alias("decoded_sha256"),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Conversations formatted with their loss masks, stored, then read back:
    digests of all turns and of the text under the mask."""

    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def read_back(formatted: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, marks in zip(formatted, spans):
            turns = chat_format.read_turns(text)
            learned = "".join(chat_format.unescape(text[a:b]) for a, b in zip(marks[::2], marks[1::2]))
            whole = "".join(f"{role}\n{said}\n" for role, said in turns)
            rows.append((
                len(turns), hashlib.sha256(whole.encode()).hexdigest(),
                len(learned), hashlib.sha256(learned.encode()).hexdigest(), len(text),
            ))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    formatted = stored(
        chat_format.format_conversations(chat_format.thread_of_turns(conversations)), "formatted-conversations"
    )
    return formatted.select(F.col("tree_id").alias("conv_id"), read_back("formatted", "spans").alias("out")).select("conv_id", "out.*")


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """What word-level deduplication removes from every document."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    texts = substring_dedup.remove_repeats(documents).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
    later = substring_dedup.later_document()
    return documents.select("doc_id", text_key("text").alias("key")).join(texts, "key", "left").select(
        "doc_id", F.coalesce("n_words", F.lit(0)).cast("long").alias("n_words"),
        F.coalesce(F.when(later, F.col("n_words")).otherwise(F.col("n_removed")), F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce(F.when(later, F.lit(EMPTY_SHA256)).otherwise(F.col("kept_sha256")), F.lit(EMPTY_SHA256)).alias("kept_sha256"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shards, and its shard out of 25."""
    return sharding.assign_shards(read_table(spark, folder, "documents"), 24)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1,024 tokens."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return token_counts.count_tokens(documents, tokenizer_file(BYTE_BPE)).drop("text")


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and the items found."""
    found = decontamination.find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return decontamination.contaminated(found).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def run_digests(documents: DataFrame) -> DataFrame:
    """Per document the number of periodic runs, the longest one (first by start, then
    period, if several are) and digests of all runs and of the collapsed text."""
    runs = F.arrays_zip("out.starts", "out.lengths", "out.periods")
    longest = F.array_min(F.transform(runs, lambda r: F.struct(
        (-r["lengths"]).alias("length"), r["starts"].alias("start"), r["periods"].alias("period"))))
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["starts"], r["lengths"], r["periods"]), F.lit("\n")))
    found = documents.select("doc_id", periodic_runs.periodic_runs("text").alias("out")).select(
        "doc_id", F.size("out.starts").cast("long").alias("n_runs"), longest.alias("longest"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("out.collapsed", 256).alias("collapsed_sha256"),
    )
    length, period = -F.col("longest.length"), F.col("longest.period")
    return found.select(
        "doc_id", "n_runs", F.col("longest.start").alias("start"), length.alias("length"), period.alias("period"),
        F.expr("1000 * -longest.length DIV longest.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )


def edit_likeness(texts: DataFrame) -> DataFrame:
    """Fingerprints of each text and of its edited copy, and how much the text is like
    the copy and like the next document. `texts` has doc_id, text and edited, and
    the signatures of the text and of the next document."""
    found = texts.withColumn("edited_signatures", spot_signatures.signatures("edited"))
    return found.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        spot_signatures.fingerprint("signatures").alias("fingerprint"),
        spot_signatures.fingerprint("edited_signatures").alias("edited_fingerprint"),
        spot_signatures.likeness("signatures", "edited_signatures").alias("near_edited"),
        spot_signatures.likeness("signatures", "next_signatures").alias("near_next"),
    )


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers meet in every document. Every group of tokens
    ends with one link, so there are as many groups as links."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    out = token_alignment.alignment(documents, tokenizer_file(BYTE_BPE), tokenizer_file(PIECE_BPE))
    return documents.select("doc_id", out.alias("out")).select(
        "doc_id", "out.n_a", "out.n_b", F.col("out.n_links").alias("n_groups"), "out.n_links", "out.n_best", "out.count_sum",
        F.when(F.col("out.n_a") > 0, F.sha2("out.groups", 256)).otherwise("").alias("groups_sha256"),
    )
