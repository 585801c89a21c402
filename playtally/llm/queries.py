"""Entry points that run the corpus operators with production settings on Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from playtally.llm.columns import document_key, text_bytes
from playtally.llm.decontamination import find_contamination
from playtally.llm.line_dedup import dedup_lines
from playtally.llm.mixing import compute_capped_targets, mix_sources
from playtally.llm.nearest import find_nearest_neighbours
from playtally.llm.page_text import extract_main_text
from playtally.llm.quality import fit_quality_model
from playtally.llm.sharding import assign_shards
from playtally.llm.simhash import find_near_duplicate_groups

SHARDS = 40
RECORD_OVERHEAD_BYTES = 16


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def line_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove lines seen in earlier documents, and repeated runs of 3 lines or 50 words."""
    return dedup_lines(read_table(spark, corpus_dir, "documents"), min_documents=2)


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's position in a mix that caps sources at twice the typical size."""
    docs = read_table(spark, corpus_dir, "documents")
    return mix_sources(docs, compute_capped_targets(docs))


def html_extraction(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_table(spark, corpus_dir, "pages"))


def decontamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's word 13-gram overlap with the benchmark and the items it matches."""
    tables = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def vector_search(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read_table(spark, corpus_dir, "embeddings")
    return find_nearest_neighbours(vectors, vectors.filter(col("vec_id") % 100 == 0))


def sharding(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Build a manifest of 40 shards with balanced row counts, co-locating identical texts."""
    docs = read_table(spark, corpus_dir, "documents")
    records = docs.select(
        document_key().alias("key"),
        (length(text_bytes()).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
    )
    return (
        assign_shards(docs, SHARDS)
        .join(records.dropDuplicates(["key"]), "key")
        .select(
            "doc_id",
            "size",
            "text_crc32",
            lit("rows").alias("law"),
            "shard",
            "slot",
            lit(None).cast("int").alias("grown_shard"),
        )
    )


def simhash_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group, linked by Hamming distance <= 4."""
    groups = find_near_duplicate_groups(read_table(spark, corpus_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Fit a quality model on the unlabelled documents and score each one's probability of being good."""
    docs = read_table(spark, corpus_dir, "documents")
    return fit_quality_model(docs).score(docs)
