"""Corpus jobs as functions of ``(spark, root)``, where ``root`` holds ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinegrid.llm import context_tree, decontamination, exact_dedup, hard_negatives, line_dedup, ngram_join, packing, phrases, quality_classifier, quality_rules, sharding, substring_dedup, url_filters
from dinegrid.llm.storage import saved

SHARDS = 24
GOOD_FROM = 0.3
SITE_RULES = [
    url_filters.site_rule("com", "/", "allow"),
    url_filters.site_rule("example.com", "/en/", "block"),
    url_filters.site_rule("www.example.com", "/en/", "allow"),
    url_filters.site_rule("net", "/es/", "block"),
    url_filters.site_rule("net", "/fr/", "block"),
]


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold, from the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def filter_urls(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every page's URL, by site rules and then by spam labels."""
    rules = SITE_RULES + [url_filters.host_word_rule(w, "block") for w in url_filters.SPAM_LABELS]
    pages = table(spark, root, "pages").select("page_id", "url")
    out = url_filters.judge_urls(pages, url_filters.rule_table(spark, rules))
    return out.select("page_id", "host", "path", "rule", "verdict", "pattern_rule")


def classify_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from the labels outside the held-out fold."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    labels = table(spark, root, "labels").select("doc_id", "quality").where(~held_out)
    model = quality_classifier.fit(docs, labels)
    return quality_classifier.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences of several permitted lengths."""
    return packing.pack_documents(table(spark, root, "documents"))


def apply_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Text measures of every document and whether the adaptive rules keep it."""
    docs = table(spark, root, "documents").select("doc_id", "text", "lang", "source")
    # The texts are read once; what follows needs only their measures.
    measured = saved(quality_rules.measures(docs).drop("text"))
    return quality_rules.judge(measured).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                            "base_failed", "kept", "reasons")


def shard_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard and its place there; shards have nearly equal bytes."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"))
    out = sharding.shard_rows(rows, SHARDS, "size", group=["text_hash"], ids=["doc_id"])
    return out.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item that a document contains, with the overlaps that prove it."""
    question, answer = decontamination.question_and_answer(F.col("text"))
    items = table(spark, root, "benchmark").select("item_id", question.alias("question"), answer.alias("answer"))
    return decontamination.find_leaks(table(spark, root, "documents"), items)


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the 35-word windows that occur again anywhere."""
    out = substring_dedup.remove_repeats(table(spark, root, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def link_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near copies, by three-word shingles at a similarity of 0.9."""
    return ngram_join.link_documents(table(spark, root, "documents"))


def remove_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that an earlier line repeats exactly or nearly."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs).select("doc_id", "n_lines", "n_removed_lines", F.col("kept_text").alias("text"))


def score_language(spark: SparkSession, root: str) -> DataFrame:
    """The probability of every document under a context-tree model of the other folds."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold("doc_id", 7) == 2, F.lit(False))
    out = context_tree.score_texts(docs, learn=~held_out)
    return out.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def mine_hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Rows of another label that score just below each anchor's nearest rows of its own."""
    rows = table(spark, root, "embeddings")
    # Every seventh row carries the next label: pairs that look alike but are labelled apart.
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_negatives(rows.select("vec_id", label.alias("label"), "embedding"), F.col("vec_id") % 50 == 0)


def find_exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of equal texts, and which row of it stays."""
    return exact_dedup.find_copies(table(spark, root, "documents"))


def mine_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The strongest fixed phrases of every language."""
    return phrases.mine_phrases(table(spark, root, "documents"))
