"""The operators as jobs over an input folder's tables.

Each takes (spark, input folder) and applies one operator to its whole table.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm.infilling import fill_in_middle, restored
from cumulus.llm.language import identify_language
from cumulus.llm.ngram_join import similar_documents
from cumulus.llm.packing import pack_documents
from cumulus.llm.pieces import decode_pieces, encode_pieces
from cumulus.llm.pitman_yor import score_texts
from cumulus.llm.pivots import nearest
from cumulus.llm.substrings import remove_repeats
from cumulus.llm.training_order import checksums, read_training_order, write_training_order
from cumulus.llm.vector_dedup import similar_vectors
from cumulus.llm.warc import base32_sha1, read_archive, resolved, write_archive
from cumulus.session import fresh_work_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str) -> str:
    """Path of a public vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(id_col: str, folds: int):
    """A row's fold by the CRC-32 of its id's digits."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents linked by a similarity of 0.85 or more over 4-word shingles."""
    return similar_documents(table(spark, folder, "documents"), width=4, percent=85)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that start earlier."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(docs, length=100).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 2048."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return pack_documents(docs, vocabulary("byte_bpe_50k.tiktoken"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from three quarters of them."""
    docs = table(spark, folder, "documents").withColumn("held_out", F.coalesce(fold("doc_id", 4) == 2, F.lit(False)))
    return identify_language(docs.select("doc_id", "held_out", "text", "lang"), ~F.col("held_out")).select(
        "doc_id", "held_out", "lang_pred", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth embedding."""
    return nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def vector_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of a label linked by a cosine of 0.98 or more."""
    return similar_vectors(table(spark, folder, "embeddings"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document, learnt from nine tenths of them."""
    held_out = F.coalesce(fold("doc_id", 10) == 0, F.lit(False))
    return score_texts(table(spark, folder, "documents"), ~held_out).select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def training_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' tokens in training order and list the records as they are read back."""
    docs, out = table(spark, folder, "documents"), f"{fresh_work_dir(spark, 'training-order')}/shards"
    write_training_order(docs, out, vocabulary("byte_bpe_50k.tiktoken"))
    return checksums(read_training_order(spark, out))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again: number and checksum of its ids, and whether it is the same."""
    docs, model = table(spark, folder, "documents").select("doc_id", "text"), vocabulary("piece_bpe_32k.model")
    source = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("source_sha256"), "text")
    encoded = encode_pieces(source, model).withColumn("n_ids", F.size("ids").cast("long"))
    return decode_pieces(encoded, model).select("doc_id", "n_ids", "ids_crc32", (F.sha2("text", 256) == F.col("source_sha256")).alias("same"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a deduplicated archive and list its records with size and digest of their payloads, as read back."""
    out = f"{fresh_work_dir(spark, 'archive')}/warc"
    archive = write_archive(table(spark, folder, "pages"), out, dt.datetime.now(dt.timezone.utc))
    records = read_archive(spark, out, archive).withColumns({"payload_bytes": F.octet_length("payload"), "payload_digest": base32_sha1(F.col("payload"))})
    return resolved(records.drop("payload"), "payload_bytes", "payload_digest").select(
        F.col("id").cast("long").alias("page_id"), F.col("payload_bytes").cast("long").alias("payload_bytes"), "payload_digest",
        F.col("type").alias("record_type"), F.col("refers_to").cast("long").alias("refers_to"))


def infilling_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rearrange every document for infilling: its units, form and part lengths, and hashes of the output and of the text rebuilt from it."""
    docs = fill_in_middle(table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
