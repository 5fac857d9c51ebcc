"""Jobs over a folder of tables: documents, embeddings, benchmark items and labels.

Each job has the signature ``job(spark, tables_folder) -> DataFrame``, reads whole tables and returns
one compact row per document or match. The operators they call return texts, spans and files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemill.llm import (
    bpe, contamination, kneser_ney, line_dedup, phrases, quality, sharding, shingle_join, simhash, token_files, top_k_search, toxicity, whitening,
)
from tracemill.llm.shared import new_folder, stored

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
FREE_ID = 50256  # the one id that the rank file leaves free, used as separator


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def rank_file(folder: str | None = None) -> bytes:
    """The rank file in a tokenizer folder, by default the one ``TOKENIZER_DIR`` names."""
    return bpe.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE))


def _key_part(parts: int) -> Column:
    """A fixed part of the documents, by a checksum of their id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def top_inner_products(spark: SparkSession, tables: str) -> DataFrame:
    """The 5 vectors of highest inner product for every 50th vector."""
    return top_k_search.top_k(table(spark, tables, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens per document, counted in flat token files: ``doc_id``, ``file``, ``position``, ``n_tokens``."""
    folder = new_folder(spark, "token-files")
    index = token_files.write_token_files(table(spark, tables, "documents"), folder, rank_file(), FREE_ID)
    blocks = token_files.token_file_blocks(spark, folder).join(index.select("file").distinct(), "file", "left_semi")
    counts = token_files.count_tokens(blocks, folder, FREE_ID)
    return index.join(counts, ["file", "position"]).select("doc_id", "file", "position", "n_tokens")


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line of the corpus."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    return line_dedup.dedup_lines(docs)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Expected grade of every document, its chance to be of good quality, and whether to keep it."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs, table(spark, tables, "labels"))
    scored = quality.score_quality(docs, model, reach=1).drop("text")
    return scored.withColumn("keep", F.col("reach_probability") >= 0.5)


def bpe_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Token count of every document with digests of its token ids and of the text decoded from them."""
    return bpe.round_trip_digests(table(spark, tables, "documents"), rank_file())


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id among its near-duplicates."""
    groups = simhash.near_duplicates(table(spark, tables, "documents"), shingle_words=3, max_bits=2)
    return groups.select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and which test items they come from."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    found = contamination.find_passages(docs, table(spark, tables, "benchmark"), window_words=13)
    return found.select(
        "doc_id",
        "n_words",
        contamination.hit_words().alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        contamination.contaminated().alias("contaminated"),
    )


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in one of 8 shards of near-equal bytes; a document counts a byte for its end."""
    text = F.coalesce("text", F.lit(""))
    records = stored(
        table(spark, tables, "documents").select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            sharding.slot_of("doc_id").alias("slot"),
        ),
        "shard-records",
    )
    sizes = stored(sharding.slot_sizes(records), "slot-sizes")
    slot_map = stored(sharding.balanced_map(sizes, n_shards=8), "slot-map")
    placed = sharding.place_records(records, slot_map, sizes, ["doc_id", "text_crc32"])
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        F.col("slot").alias("virtual_slot"),
    )


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels is held out from learning."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    held_out = _key_part(5) == 0
    model = toxicity.fit_toxicity(docs, table(spark, tables, "labels").where(~held_out))
    return toxicity.tag_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
        "toxic_spans",
    )


def document_log_probability(spark: SparkSession, tables: str) -> DataFrame:
    """Log-probability of every document under a model of word pairs learnt from six sevenths of them."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    held_out = _key_part(7) == 2
    model = kneser_ney.fit_pairs(docs.where(~held_out))
    return kneser_ney.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def linked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Number of 5-word shingles of every document and the smallest id among those at least 80 % alike."""
    groups = shingle_join.similar_documents(table(spark, tables, "documents"), words=5, percent=80)
    return groups.withColumnRenamed("component", "component_id")


def phrase_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 phrases of every language whose words stand together most, of those that occur 30 times or more."""
    return phrases.collocations(table(spark, tables, "documents"), support=30, top=2000)


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every usable vector on the first 8 principal components, one row per vector and component.

    Entries count as floor(1024 * x) + 100000. ``deviation`` is null where it doesn't fit 64 bits.
    """
    fixed = top_k_search.scaled_vector(F.col("embedding"), 1024)
    vectors = table(spark, tables, "embeddings").select("vec_id", F.transform(fixed, lambda x: x + 100_000).alias("vector"))
    turned = whitening.whiten(vectors, most=8)
    return turned.select("*", F.posexplode("whitened").alias("at", "value")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        "n",
        F.col("deviation").try_cast("long").alias("deviation"),
        F.col("value").alias("whitened"),
        F.get("explained", "at").alias("explained"),
        "identity_error",
    )
