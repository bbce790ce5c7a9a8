"""A corpus for training: from raw documents to token ids, in five stages.

Every stage takes the documents that the one before kept, written as Parquet and read again, so a
lost executor or a failed stage costs no earlier work.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pelican.llm.bpe import decode, encode, read_vocabulary
from pelican.llm.exact_dedup import distinct_texts
from pelican.llm.language import label_languages, learn_languages
from pelican.llm.mixing import mixed_documents
from pelican.llm.near_dedup import near_duplicates
from pelican.llm.stored import stored
from pelican.session import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in a language; null, empty and letterless texts go."""
    whole = docs.select(F.struct(*docs.columns).alias("document"), "text")  # no column can clash with a new one
    return label_languages(whole, learn_languages(docs), spans=False).where("lang_pred <> 'und'").select("document.*")


def placed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``__row``, which tells all rows apart and stays the same whenever they are read.

    Rows of Parquet files have such a place already. Others are stored first.
    """
    try:
        return docs.withColumn("__row", F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")))
    except AnalysisException:
        return placed(stored(docs, "rows"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each text: one with the largest id, or with none if no row has one."""
    return distinct_texts(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies: one with the smallest id, or with none if no row has one."""
    rows = placed(docs)
    place = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "__row")
    groups = near_duplicates(rows.select(place.alias("doc_id"), "text"))
    return rows.join(groups.where(~F.col("kept")).select("doc_id.__row"), "__row", "left_anti").drop("__row")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often, and as much of them, as the mix of sources takes.

    A document taken twice makes two rows with its id.
    """
    return mixed_documents(placed(docs), row="__row")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, with their number and the text that they decode to."""
    vocabulary = read_vocabulary()
    tokens = encode(docs.select("doc_id", "source", "text"), vocabulary, drop_text=True)
    return decode(tokens, vocabulary).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix_sources),
    ("encode", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
