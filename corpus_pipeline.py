"""From raw documents to token ids: select, clean, deduplicate, decontaminate and encode a corpus.

Every stage reads what the stage before it kept and writes a table of its own, so a run can be
inspected, or taken up again, between any two stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemill.llm import bpe, contamination, line_dedup, quality, simhash
from tracemill.llm.queries import rank_file, table
from tracemill.llm.shared import numbered, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely bad than good, by a model of the rated ones."""
    model = quality.fit_quality(docs, table(spark, sf_dir, "labels"))
    scored = quality.score_quality(docs, model, reach=1)
    return scored.where("reach_probability >= 0.5").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that repeat an earlier one; every document stays, with its new length."""
    cleaned = line_dedup.dedup_lines(docs).withColumn("n_chars", F.length("text").cast("long"))
    return cleaned.select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, that of smallest id; a null id is before all others."""
    rows = numbered(docs, "doc_id")
    groups = simhash.near_duplicates(rows, shingle_words=3, max_bits=2, key="_doc")
    return rows.join(groups.where("_doc = component").select("_doc"), "_doc", "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more lies in passages of the benchmark."""
    found = contamination.find_passages(docs, table(spark, sf_dir, "benchmark"), window_words=13)
    return found.where(~contamination.contaminated()).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left, with where it comes from."""
    encoded = bpe.with_token_ids(docs, rank_file())
    return encoded.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").alias("n_tokens"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE encoding and decoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.split()[0].lower()}")
    return docs
