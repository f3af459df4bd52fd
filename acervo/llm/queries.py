"""The operators with their production settings, over the tables of one folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acervo.llm import decontamination, jaccard_join, katz, licences, packing, resampling, sharding, substring_dedup, token_counts, topk, toxicity
from acervo.llm.tokens import default_vocabulary


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents to 16 equal shards by their id."""
    shards = sharding.assign_shards(table(spark, tables_dir, "documents"), [1.0] * 16)
    return shards.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of up to 1024 tokens."""
    return packing.pack(packing.encode_pieces(table(spark, tables_dir, "documents"), default_vocabulary()))


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus token totals for every context limit."""
    return token_counts.totals_by_limit(
        token_counts.length_histogram(table(spark, tables_dir, "documents"), default_vocabulary())
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 best matches of every hundredth vector among all vectors."""
    return topk.search(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def learn_toxicity(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Fit on the labelled documents outside the held-out quarter."""
    return toxicity.fit(toxicity.pick_examples(documents, labels.where(~held_out(4, 2))))


def held_out(parts: int, part: int) -> Column:
    """Whether a document lies in the held-out part of a split by its id's checksum."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents; those with a score of at least 0.3 count as toxic."""
    documents = table(spark, tables_dir, "documents")
    model = learn_toxicity(documents, table(spark, tables_dir, "labels"))
    return toxicity.score_texts(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out(4, 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "evidence"
    )


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of all documents without passages of 20 words that occur earlier."""
    cleaned = substring_dedup.remove_repeats(table(spark, tables_dir, "documents").select("doc_id", "text"))
    words = F.btrim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "), F.lit(" "))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"), "removed")


def link_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their 3-word shingles."""
    return jaccard_join.link_texts(table(spark, tables_dir, "documents"), size=3, percent=90)


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with where and how closely."""
    return decontamination.find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def score_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of all documents under a model of those outside the held-out tenth."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = katz.learn(documents, where=~held_out(10, 0), key="doc_id")
    return katz.score_texts(documents, model).select(
        "doc_id", held_out(10, 0).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def scan_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in all documents; ``score`` is the largest share of a wording that was found."""
    found = licences.scan(table(spark, tables_dir, "documents").select("doc_id", "text"), licences.build_automaton())
    firsts, named = F.col("phrases.first"), F.array_sort(F.array_distinct("phrases.label"))
    labels = F.array_sort(F.array_distinct(F.concat("phrases.label", "spans.label")))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(firsts).alias("first_word"), F.array_max(firsts).alias("last_word"),
        F.array_join(named, ",").alias("base_labels"), F.array_join(labels, ",").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("spans.share"), F.lit(0.0))).alias("score"), "spans",
    )


def draw_benchmark_like(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of all documents, drawn by how much their words resemble the benchmark's."""
    return resampling.resample(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
