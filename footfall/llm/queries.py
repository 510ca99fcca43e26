"""Queries that run each corpus operator on the full tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.hyperplanes import find_near_duplicate_vectors
from footfall.llm.language import train_language_model, with_language
from footfall.llm.minhash import MinHash, find_near_duplicates
from footfall.llm.mixing import plan_mixture, round_robin_weights
from footfall.llm.neighbours import find_nearest_neighbours
from footfall.llm.packing import pack_pieces
from footfall.llm.repeats import remove_duplicate_spans
from footfall.llm.sharding import assign_shards, write_shards
from footfall.llm.tables import read_corpus_table
from footfall.llm.tokens import tokenize_pieces
from footfall.llm.toxicity import train_toxicity_model, with_toxicity
from footfall.llm.web_archive import archive_pages, sha1_base32, restore_pages
from footfall.plans.workspace import new_work_path

TOXICITY_THRESHOLD = 0.7
SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"

# Storage overhead per document, excluding its text.
_ROW_OVERHEAD_BYTES = 16


def hilbert_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten approximate nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(embeddings, F.col("vec_id") % 100 == 0, k=10)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained on two thirds of the labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, 3)
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    return with_toxicity(
        documents, train_toxicity_model(documents, train_labels)
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def standard_packing(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_pieces(
        documents, tokenizer_path, SEQUENCE_TOKENS, end_id=0, by_word=True
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `standard_packing` on all documents."""
    return standard_packing(read_corpus_table(spark, data_dir, "documents"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen lines and passages from each document and report the removed spans."""
    documents = read_corpus_table(spark, data_dir, "documents")
    cleaned = remove_duplicate_spans(documents.select("doc_id", "text"))
    removed_chars = F.aggregate(
        "removed", F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return cleaned.select(
        "doc_id", "text", removed_chars.alias("removed_chars"), "removed"
    )


def standard_mixture(documents: DataFrame) -> DataFrame:
    """Plan a mixture of 150% of the corpus with round-robin weights 3, 1, 2 and a two-epoch cap."""
    return plan_mixture(
        documents, round_robin_weights([3, 1, 2]), share=1.5, max_epochs=2
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that `standard_mixture` samples from each document."""
    plan = standard_mixture(read_corpus_table(spark, data_dir, "documents"))
    return plan.select(
        "document.doc_id", "size", "source_size", "target", "taken", "document.source"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the corpus."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, 4)
    model = train_language_model(documents.filter(~is_held_out))
    return with_language(documents, model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "bits"
    )


def hilbert_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write documents to 40 shards of equal row count, clustered by source, language and length.

    Identical texts with the same metadata are adjacent. Returns each document's stored location.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    sharded = assign_shards(
        documents,
        ["source", "lang", "n_chars"],
        shards=40,
        ties=[F.xxhash64("text"), "doc_id"],
    )
    text_bytes = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return write_shards(sharded, output or new_work_path(spark, "shards")).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + _ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC, read them back, and return each payload's size and digest."""
    archive_dir = output or new_work_path(spark, "warc")
    archive_pages(read_corpus_table(spark, data_dir, "pages"), archive_dir)

    def summarize_payload(payload: Column) -> Column:
        size = F.length(payload).cast("long")
        return F.struct(
            size.alias("payload_bytes"), sha1_base32(payload).alias("payload_digest")
        )

    pages = restore_pages(spark, archive_dir, summarize_payload)
    return pages.select("page_id", "content.*", "record_type", "refers_to")


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose word bigram sets have a Jaccard similarity of at least 0.8."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicates(documents, MinHash(shingle_words=2, threshold=0.8))


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings that share a label and have a cosine similarity of at least 0.98."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_near_duplicate_vectors(embeddings, threshold=0.98, within="label")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` assigns a row to ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
