"""Jobs over the tables ``documents``, ``labels``, ``pages`` and ``embeddings`` of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir, read_table
from . import bpe, exact_dedup, language, licenses, mixing, near_dedup, neighbours, perplexity, sharding, toxicity, warc


def encode_and_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its token ids and of the decoded text."""
    vocabulary = bpe.read_vocabulary()
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    done = bpe.decode(bpe.encode(docs, vocabulary, drop_text=True), vocabulary)
    listed = F.array_join(F.col("ids").cast("array<string>"), " ")
    return done.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies and the class of equal texts of every document."""
    return near_dedup.near_duplicates(read_table(spark, tables_dir, "documents")).drop("row")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the document with the same text that stays."""
    return exact_dedup.exact_groups(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of those that state theirs."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(language.remainder("doc_id", 4) == 2, F.lit(False))
    model = language.learn_languages(docs.where(~held_out))
    return (language.label_languages(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "lang_spans"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    return mixing.mix_totals(read_table(spark, tables_dir, "documents"))


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document, learned from nine tenths of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(language.remainder("doc_id", 10) == 0, F.lit(False))
    return (perplexity.score_texts(docs, docs.where(~held_out))
            .select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document names by a fixed phrase, or quotes."""
    found = licenses.scan_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base, spans = F.col("phrases.label"), F.col("spans.label")
    names = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first_word").alias("first_word"), F.array_max("phrases.first_word").alias("last_word"),
        names(base).alias("base_labels"), names(F.concat(base, spans)).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("spans.coverage"), F.lit(0.0))).alias("score"), "spans")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that a document is toxic, learned from up to 50,000 of four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(language.remainder("doc_id", 5) == 0, F.lit(False))
    labels = read_table(spark, tables_dir, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    return toxicity.score_toxicity(docs, toxicity.labelled_texts(docs, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to a new archive and list the records that it gives back."""
    pages = read_table(spark, tables_dir, "pages")
    folder = fresh_dir(spark, "archive")
    warc.write_archive(pages, folder)
    records = warc.read_archive(spark, folder)
    return records.select(
        F.col("id").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        warc.sha1_base32(F.col("payload")).alias("payload_digest"), "record_type",
        F.col("refers_to").cast(pages.schema["page_id"].dataType).alias("refers_to"), "intact")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt to 24 shards of near equal byte size."""
    assigned = sharding.assign_shards(read_table(spark, tables_dir, "documents"), 24)
    return assigned.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                           F.lit(None).cast("int").alias("grown_shard"))
