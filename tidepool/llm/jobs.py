"""Named jobs over a folder of corpus tables; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import centroids, filters, innerproduct, neardup, packing, passages, pieces, pitmanyor, quality, repeats, reputation

#: A document whose quality score is at least this is taken for a good one.
GOOD_SCORE = 0.7
DOCUMENT = ("doc_id", "text", "lang", "source", "n_chars")
#: Pages that are wanted or not whatever their host's reputation.
URL_RULES = (
    reputation.Rule("org", "/", "allow"),
    reputation.Rule("example.org", "/es/", "block"),
    reputation.Rule("example.org", "/en/1", "block"),
    reputation.Rule("com", "/fr/", "allow"),
    reputation.Rule("com", "/de/", "block"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once 13-word passages of earlier documents are taken out."""
    kept = passages.remove_repeated_passages(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_string_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document's bytes once every 400-byte string that occurs more than once is taken out."""
    kept = repeats.remove_repeated_strings(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates, and whether it is the one to keep."""
    return neardup.near_duplicates(_table(spark, folder, "documents"))


def _share(parts: int) -> Column:
    """A document's share of the corpus by its id, from 0; it decides who is held out from learning."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents, from a line model that has not seen the held-out quarter."""
    docs = _table(spark, folder, "documents")
    model = quality.learn_quality(docs, _table(spark, folder, "labels"), _share(4) != 2)
    scored = quality.score_quality(docs, model)
    predicted = (F.col("quality_score") >= GOOD_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", (_share(4) == 2).alias("held_out"), F.col("quality_score").alias("score"), predicted)


def _tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of 2,048-token training sequences."""
    return packing.pack_documents(_table(spark, folder, "documents"), _tokenizer_file())


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the line model takes for good ones."""
    model = quality.learn_quality(docs, _table(spark, folder, "labels"))
    return quality.score_quality(docs, model).where(F.col("quality_score") >= GOOD_SCORE).select(*DOCUMENT)


def keep_first_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    copies = neardup.near_duplicates(docs, percent=80).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*DOCUMENT)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the 13-word passages that an earlier one holds; texts without any stay as they are."""
    kept = passages.remove_repeated_passages(docs, carry=("text", "lang", "source"))
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return kept.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long")).select(*DOCUMENT)


def pack_kept_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as pieces of 2,048-token training sequences."""
    return packing.pack_documents(docs, _tokenizer_file())


def _whole_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings without missing or endless components, in whole steps of 1/256."""
    rows = _table(spark, folder, "embeddings").where("not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))")
    return rows.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding with all others, in whole steps of 1/256."""
    vectors = _whole_vectors(spark, folder)
    return innerproduct.top_inner_products(vectors, vectors.where("vec_id % 50 = 0"))


def word_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's whole sequence of SentencePiece ids, and the text that they decode to."""
    return pieces.encode_documents(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probabilities of all documents, under word counts and under a model that has not seen the held-out fifth."""
    held_out = (_share(5) == 1).alias("held_out")
    scores = pitmanyor.score_texts(_table(spark, folder, "documents"), _share(5) != 1)
    return scores.select("doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings in 40 clusters after five rounds, in whole steps of 1/256, with each final centroid's checksum."""
    found = centroids.cluster_vectors(_whole_vectors(spark, folder), width=64, clusters=40, rounds=5, seed=2)
    checksum = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256")
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", checksum)


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each language, for every order in which they can run."""
    return filters.filter_interactions(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is wanted, by rule or by its host's reputation."""
    return reputation.judge_urls(_table(spark, folder, "pages"), URL_RULES)
