"""Prepare a text corpus for training: clean, deduplicate, decontaminate and pack it.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that it keeps,
with the same columns; the last one returns where each piece of text is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acervo.llm import decontamination, jaccard_join, packing, queries, substring_dedup, toxicity
from acervo.llm.tokens import default_vocabulary
from acervo.session import cut_lineage


def set_aside(docs: DataFrame, *made: str) -> dict[str, str]:
    """New names for columns of ``docs`` that a stage would overwrite."""
    return {name: f"_own_{name}" for name in docs.columns if name.lower() in made}


def restore(done: DataFrame, docs: DataFrame, aside: dict[str, str]) -> DataFrame:
    """The columns of ``docs`` under their own names again."""
    return done.select([F.col(aside.get(name, name)).alias(name) for name in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a toxicity score below 0.3.

    Null and empty texts get the score of texts without telling words and stay unless most
    such examples are toxic. Repeated rows score alike.
    """
    model = queries.learn_toxicity(docs, queries.table(spark, tables_dir, "labels"))
    aside = set_aside(docs, "score", "evidence")
    return restore(toxicity.score_texts(docs.withColumnsRenamed(aside), model).where("score < 0.3"), docs, aside)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group that shares 80 % of its 5-word shingles.

    A null id comes last. Rows that repeat both an id and a text are one document; different
    texts under one id, or without any, are documents of their own. Null and empty texts stay.
    """
    marked = docs.withColumn("_document", F.xxhash64("doc_id", "text"))
    linked = jaccard_join.link_texts(marked, size=5, percent=80, key="_document").select("_document", "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_document")).alias("first")
    kept = linked.join(marked.select("_document", "doc_id"), "_document").groupBy("component_id").agg(first)
    return marked.join(kept.select("first._document"), "_document", "left_semi").dropDuplicates(["_document"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of 20 words that occur earlier; those with nothing else go.

    Null texts become empty and stay, as do texts of fewer words.
    """
    aside = set_aside(docs, "n_words", "n_removed", "removed", "_id", "_mark", "_starts")
    cleaned = substring_dedup.remove_repeats(docs.withColumnsRenamed(aside)).where("n_words = 0 or n_removed < n_words")
    size = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    sized = cleaned.withColumn("n_chars", F.when(F.col("n_removed") > 0, size).otherwise(F.col("n_chars")))
    return restore(sized, docs, aside)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item.

    Whether a document leaks depends on its text alone, so a leaked text goes under any id,
    also a null one, and others with the same id stay. Null and empty texts stay.
    """
    content = F.sha2("text", 256).alias("_content")
    leaks = decontamination.find_leaks(docs.select(content, "text"), queries.table(spark, tables_dir, "benchmark"), key="_content")
    return docs.select("*", content).join(leaks.select("_content").distinct(), "_content", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each piece of the remaining texts with its place in a training sequence of 1024 tokens.

    A null or empty text is one piece, its end mark; rows with null or repeated ids are
    packed one by one.
    """
    return packing.pack(packing.encode_pieces(docs, default_vocabulary()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each to what the one before it wrote."""
    docs = queries.table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, tables_dir))
    return docs
