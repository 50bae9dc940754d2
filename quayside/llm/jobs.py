"""Jobs that apply this package's operators to a folder of tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from quayside.llm import alignment, decontamination, extraction, language_model, licences, near_duplicates, packing, shuffling, token_store, toxicity, vector_approximation, warc
from quayside.llm.tokens import default_tokenizer
from quayside.session import new_run_folder


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def token_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to grammar-compressed token shards and check what is read back."""
    folder = new_run_folder(spark, "token-shards")
    manifest = token_store.write_shards(_table(spark, tables_dir, "documents"), folder, default_tokenizer())
    return token_store.read_documents(manifest, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; one row per piece with a checksum of its ids."""
    pieces = packing.pack_documents(_table(spark, tables_dir, "documents"), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 highest inner products of every hundredth vector with all others."""
    hits = vector_approximation.top_k(_table(spark, tables_dir, "embeddings"), new_run_folder(spark, "nearest-vectors"), F.col("vec_id") % 100 == 0)
    return hits.select("query_id", "rank", "vec_id", "score")


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives and list the records read back."""
    folder = new_run_folder(spark, "page-archives")
    manifest = warc.write_archives(_table(spark, tables_dir, "pages"), folder, date="2024-01-01T00:00:00Z")
    return warc.read_archives(manifest, folder, with_payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def shuffled_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shuffle all documents into 8 shards of equal row counts."""
    written = shuffling.write_shuffled(_table(spark, tables_dir, "documents"), new_run_folder(spark, "shuffled-shards"), seed=20240229)
    text = F.coalesce("record.text", F.lit(""))
    return shuffling.equal_shards(written, 8).select(
        "record.doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of all documents: places of the base phrases, labels and a score."""
    notices = licences.BASE_NOTICES + licences.MORE_NOTICES
    found = licences.find_notices(_table(spark, tables_dir, "documents"), notices)
    base = F.filter("places", lambda p: p["notice"] < len(licences.BASE_NOTICES))
    start = lambda p: p["start"]
    return found.withColumn("base", base).select(
        "record.doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min(F.transform("base", start)).alias("first_word"), F.array_max(F.transform("base", start)).alias("last_word"),
        licences.label_text(F.col("base"), notices).alias("base_labels"), licences.label_text(F.col("places"), notices).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["covered"])), F.lit(0.0)).alias("score"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents quote, word for word or with a fifth of the words edited."""
    return decontamination.find_matches(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of toxic language in all documents, by a model of the labelled ones."""
    documents = _table(spark, tables_dir, "documents")
    return toxicity.score(documents, toxicity.train(documents, _table(spark, tables_dir, "labels")))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all pages."""
    return extraction.extract_text(_table(spark, tables_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicates among all documents: four-word shingles, a similarity of 0.8 or more."""
    settings = near_duplicates.Settings(shingle_words=4)
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"), new_run_folder(spark, "document-groups"), settings)


def tokenizer_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level vocabulary and a model of word pieces cut all documents, and how usual their shared ends are."""
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    found = alignment.align_tokenizers(_table(spark, tables_dir, "documents"), *paths, new_run_folder(spark, "tokenizer-agreement"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chances of all documents by a language model of four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    found = language_model.score_documents(_table(spark, tables_dir, "documents"), held_out, new_run_folder(spark, "language-model"))
    return found.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
