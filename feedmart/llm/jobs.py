"""Jobs that run the corpus operators on a data directory with production settings.

The directory contains the Parquet tables `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id,
quality, toxic), `embeddings` (vec_id, embedding) and `pages` (page_id, url, html).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm import mixing
from feedmart.llm.edit_embedding import EditEmbedding, cluster_by_edit_distance
from feedmart.llm.frames import stored
from feedmart.llm.minhash import MinHash, near_duplicates
from feedmart.llm.neighbours import build_index, find_nearest_neighbours
from feedmart.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from feedmart.llm.quality import fit_quality_model, score_quality
from feedmart.llm.records import read_records, write_records
from feedmart.llm.secret_ledger import SecretLedger
from feedmart.llm.secret_rules import BASE_RULES, DEFAULT_RULES, Rule
from feedmart.llm.style_tree import extract_articles
from feedmart.llm.tokens import ID_TYPE, Encoder
from feedmart.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from feedmart.session import configure, create_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{data_dir}/{table_name}.parquet")


def edit_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint the documents and cluster those within 8 edits or 5 percent of the longer text's length."""
    return cluster_by_edit_distance(
        read_table(spark, data_dir, "documents"),
        EditEmbedding(),
        max_edits=8,
        percent=5,
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth vec_id, excluding self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(embeddings), embeddings.filter(F.col("vec_id") % 20 == 0), k=20
    )


def token_records(
    spark: SparkSession,
    data_dir: str,
    records_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as binary token id records, then read back each record's start, token count and checksum."""
    records_dir = records_dir or create_scratch_path(spark, "records")
    write_records(
        read_table(spark, data_dir, "documents"),
        records_dir,
        _load_encoder(spark, tokenizer_dir, end_id=1),
    )
    n_tokens = (F.octet_length("ids") / ID_TYPE.itemsize).cast("bigint")
    records = read_records(spark, records_dir)
    return records.select(
        "doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Scan content not yet in the ledger and return each document's secrets as kind:start:end spans.

    The counts and `base_sha256` cover the three base rules, so they stay comparable as rules are added.
    """
    ledger = SecretLedger(spark, ledger_dir or create_scratch_path(spark, "ledger"))
    findings_df = ledger.scan(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return findings_df.select(
        "doc_id",
        *(
            F.size(_format_spans((rule,))).cast("bigint").alias(f"n_{rule.kind}")
            for rule in BASE_RULES
        ),
        F.sha2(F.array_join(_format_spans(BASE_RULES), ","), 256).alias("base_sha256"),
        F.array_join(_format_spans(DEFAULT_RULES), ",").alias("spans"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences and return the placement of each piece."""
    return build_packing_layout(read_table(spark, data_dir, "documents"), tokenizer_dir)


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences and return each sequence with its token ids."""
    docs = read_table(spark, data_dir, "documents")
    encoder = _load_encoder(spark, tokenizer_dir, end_id=0)
    return assemble_sequences(
        pack_pieces(split_into_pieces(docs, encoder, SEQUENCE_TOKENS), SEQUENCE_TOKENS)
    )


def build_packing_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the placement of each document piece, with its token ids replaced by their checksum."""
    pieces = split_into_pieces(
        docs, _load_encoder(docs.sparkSession, tokenizer_dir, end_id=0), SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece with its placement, its token `ids` and their checksum.

    Token ids dominate the output size, so they are recomputed after packing rather than persisted.
    This reads `docs` twice, so it should be materialized first.
    """
    pieces = split_into_pieces(
        docs, _load_encoder(docs.sparkSession, tokenizer_dir, end_id=0), SEQUENCE_TOKENS
    )
    # doc_id can be duplicated or null, so join on content. The id only salts the key to avoid skew on common pieces.
    join_keys = {"digest": F.unhex(F.sha2("ids", 256)), "spread": F.xxhash64("doc_id")}
    keyed_df = pieces.withColumns(join_keys)
    layout_df = pack_pieces(
        keyed_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
    return layout_df.join(
        keyed_df.select(*join_keys, "ids").dropDuplicates([*join_keys]), [*join_keys]
    ).drop(*join_keys)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    articles = extract_articles(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return articles.withColumn("n_chars", F.length("text").cast("bigint"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on four of five folds and score every document. `held_out` marks the remaining fold."""
    scored_df = score_toxicity(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", (_assign_fold(5) == 0).alias("held_out"), "score", "predicted"
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the documents and labels in data_dir, holding out one of five folds."""
    labels = _read_labels(spark, data_dir, "toxic").filter(_assign_fold(5) != 0)
    return fit_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents that share at least 85 percent of their three-word shingles."""
    return near_duplicates(
        read_table(spark, data_dir, "documents"), MinHash(shingle_words=3, percent=85)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on two of three folds and score every document. `held_out` marks the remaining fold."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(3) == 1
    model = fit_quality_model(
        docs, _read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the sources by their mixture weights and return the word count each document contributes."""
    doc_sizes = stored(
        mixing.with_size(read_table(spark, data_dir, "documents")).select(
            "doc_id", "source", "size"
        )
    )
    plan_df = mixing.with_copies(doc_sizes, compute_mix_targets(doc_sizes))
    sampled_words = F.col("size") * F.col("copies")
    return plan_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "copies",
    )


def compute_mix_targets(doc_sizes: DataFrame) -> DataFrame:
    """Allocate 1.5x the corpus size across sources using cyclic 5:2:1 weights, capping upsampling at 2x per source."""
    sources = mixing.with_cyclic_weights(
        stored(mixing.compute_source_sizes(doc_sizes)), SOURCE_WEIGHTS
    )
    return mixing.with_closest_seed(
        mixing.compute_source_targets(sources, budget_share=1.5, max_rate=2), doc_sizes
    )


def _load_encoder(
    spark: SparkSession, tokenizer_dir: str | None, end_id: int
) -> Encoder:
    return Encoder(
        spark,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        end_id,
    )


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def _format_spans(rules: tuple[Rule, ...]) -> Column:
    """Format the findings of the given rules as kind:start:end, sorted by start offset and then rule order."""
    kinds = F.lit([rule.kind for rule in rules])
    matching_findings = F.filter(
        "findings", lambda finding: F.array_contains(kinds, finding.kind)
    )

    def to_sortable_struct(finding: Column) -> Column:
        text = F.concat_ws(":", finding.kind, finding.start, finding.end)
        return F.struct(
            finding.start, F.array_position(kinds, finding.kind), text.alias("text")
        )

    return F.sort_array(F.transform(matching_findings, to_sortable_struct))["text"]
