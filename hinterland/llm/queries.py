"""Predefined corpus queries over a folder with ``documents``, ``labels`` and ``benchmark`` tables.

Each query applies one operator to the whole corpus. Queries that train on the corpus exclude one
fold from training and flag it as ``held_out``, so the result also shows how well they generalise.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hinterland.llm import (
    class_model,
    decontamination,
    exact,
    language,
    packing,
    personal_data,
    quality,
    repeats,
    simhash,
    toxicity,
)
from hinterland.llm.corpus import in_fold
from hinterland.llm.personal_candidates import BASE_PII_KINDS
from hinterland.llm.personal_examples import generate_annotated_sentences

DECISION_THRESHOLD = 0.7
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    docs = read_corpus_table(spark, folder)
    groups_df = simhash.find_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove long paragraphs and passages that already appear in an earlier document."""
    return repeats.remove_repeats(read_corpus_table(spark, folder))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log probability under a class bigram model and a unigram model."""
    docs = read_corpus_table(spark, folder)
    held_out = in_fold(5, 1)
    model = class_model.fit_class_model(docs.filter(~held_out))
    return class_model.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that are identical apart from whitespace, and flag the one to keep."""
    return exact.find_exact_duplicates(
        exact.split_into_batches(read_corpus_table(spark, folder))
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the probability that each document is toxic."""
    docs = read_corpus_table(spark, folder)
    held_out = in_fold(3, 1)
    model = toxicity.fit_toxicity_model(
        docs, read_corpus_table(spark, folder, "labels").filter(~held_out)
    )
    return _scores_to_predictions(toxicity.score_toxicity(docs, model), held_out)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item."""
    benchmark = read_corpus_table(spark, folder, "benchmark")
    return decontamination.flag_contaminated(
        read_corpus_table(spark, folder), benchmark
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in a training sequence and its token id checksum."""
    docs = read_corpus_table(spark, folder)
    pieces_df = packing.cut_documents(docs, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS)
    checksums_df = pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(checksums_df, SEQUENCE_TOKENS)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the probability that each document is of good quality."""
    docs = read_corpus_table(spark, folder)
    scores_df = quality.score_quality(docs, train_quality_model(docs, folder))
    return _scores_to_predictions(scores_df, _is_quality_holdout())


def train_quality_model(docs: DataFrame, folder: str) -> quality.RuleEnsemble:
    """Train a quality model on ``docs`` with the folder's labels, excluding the holdout fold."""
    labels = read_corpus_table(docs.sparkSession, folder, "labels")
    return quality.fit_quality_model(docs, labels.filter(~_is_quality_holdout()))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the most likely language of each document."""
    docs = read_corpus_table(spark, folder)
    held_out = in_fold(5, 0)
    predictions_df = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits"
    )


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a hash of the strict-pattern matches."""
    model = personal_data.fit_span_model(generate_annotated_sentences(spark))
    redacted_df = personal_data.redact_pii(read_corpus_table(spark, folder), model)

    def format_spans_sql(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    def count_spans_sql(kind: str) -> str:
        return (
            f"bigint(array_size(filter(spans, s -> s.is_base AND s.kind = '{kind}')))"
        )

    return redacted_df.selectExpr(
        "doc_id",
        *(f"{count_spans_sql(kind)} AS n_{kind}" for kind in BASE_PII_KINDS),
        f"sha2({format_spans_sql('filter(spans, s -> s.is_base)')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def _is_quality_holdout() -> Column:
    return in_fold(4, 2)


def _scores_to_predictions(scores_df: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
    return scores_df.select("doc_id", held_out.alias("held_out"), "score", predicted)
