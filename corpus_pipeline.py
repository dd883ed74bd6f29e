"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages but the last return documents with the schema unchanged. Rows with a null ``doc_id``
are dropped up front, null text is treated as empty, and every stage accepts an empty table.
Texts are never truncated. Only the two deduplication stages collapse duplicate rows; the other
stages process each duplicate identically.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hinterland.llm import decontamination, exact, packing, quality, queries, simhash
from hinterland.runtime import new_scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents. If no rule is learned from the labels, keep them all."""
    model = queries.train_quality_model(docs, sf_dir)
    return quality.drop_low_quality(docs, model, queries.DECISION_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by lowest id."""
    return exact.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate group. Blank texts form one group."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Empty text never matches."""
    benchmark_df = queries.read_corpus_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(docs, benchmark_df)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids, their checksum and the sequence position of each document chunk."""
    packed_df = packing.pack_documents(
        docs, queries.END_OF_DOCUMENT_ID, queries.SEQUENCE_TOKENS
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, writing each output as Parquet to the shared scratch directory."""
    docs = queries.read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
