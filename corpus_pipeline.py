"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where sf_dir is the data directory, and processes the full output of the
previous stage. Every stage except the last preserves its input columns, including extra columns of any name.
No stage truncates long texts or reads the lang column, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm import jobs, mixing
from feedmart.llm.frames import stored
from feedmart.llm.linking import deduplicate_by_cluster
from feedmart.llm.minhash import MinHash, near_duplicates
from feedmart.llm.secret_ledger import PLACEHOLDER, SecretLedger
from feedmart.llm.toxicity import drop_toxic
from feedmart.session import configure, create_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labelled documents in the data directory.

    Only the text is scored, so identical texts get the same result. Null and empty texts are kept, like any
    other text with no matches.
    """
    return drop_toxic(docs, jobs.train_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% five-word shingle similarity and keep the lowest doc_id in each cluster.

    Duplicate rows are kept once. Null and blank texts never match other documents and are all kept.
    Rows with a null id are also kept, once per distinct text.
    """
    configure(spark)
    return deduplicate_by_cluster(
        docs, near_duplicates(docs, MinHash(shingle_words=5, percent=80))
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute n_chars for the redacted rows.

    All rows are kept, including duplicates. Rows without secrets are unchanged, including their nulls.
    """
    redacted_df = SecretLedger(
        configure(spark), create_scratch_path(spark, "ledger")
    ).redact(docs)
    text_length = F.length("text").cast("bigint")
    n_chars = F.when(F.col("text").contains(PLACEHOLDER), text_length).otherwise(
        F.col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Upsampled copies keep their doc_id.

    A null source forms its own group, and a null text has zero words. Rows with the same id, including a null
    id, use the same random draw.
    """
    configure(spark)
    sizes_df = stored(mixing.with_size(docs).select("doc_id", "source", "size"))
    return mixing.resample_corpus(docs, jobs.compute_mix_targets(sizes_df))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every row, including duplicates, to a 2048-token sequence.

    Each chunk includes its token `ids`, which `packing.assemble_sequences` concatenates into one row per sequence.
    A null or empty text yields one token, and a null id stays null. Columns other than doc_id and text are ignored.
    """
    configure(spark)
    return jobs.pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in sf_dir. Each stage's output is written to Parquet and read back."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
