"""Jobs over a folder of corpus tables: each reads its table whole, applies one
operator with production parameters and returns one row per input row."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import (bpe, decontaminate, imatch, infill, language_id, ngram_lm, pii, quality, simhash,
                          token_files, url_trust, warc)
from postlens.sources.tables import read_table


def fold(folds: int, held_out: int) -> Column:
    """Whether a document belongs to fold ``held_out`` of ``folds``, by the CRC-32 of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == held_out


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=3)

#: Rules that hold before the link graph is asked.
URL_RULES = [
    url_trust.Rule("block", "net", "/"),
    url_trust.Rule("allow", "example.net", "/en/"),
    url_trust.Rule("block", "example.com", "/de/"),
    url_trust.Rule("allow", "org", "/fr/"),
]


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded with the word vocabulary and decoded again, as digests."""
    return bpe.encode_digests(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def token_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's ids, with an end id after each, written as bit-plane files and read back."""
    return token_files.store_tokens(read_table(spark, tables_dir, "documents"),
                                    tokenizer_file("byte_bpe_50k.json"), end_id=2)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to ZIP-packaged WARC archives and read back."""
    return warc.archive_round_trip(read_table(spark, tables_dir, "pages"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from two thirds of the labelled ones."""
    return language_id.identify(read_table(spark, tables_dir, "documents"), fold(3, 1))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log-probability of every document under a model of six sevenths of them."""
    docs, held_out = read_table(spark, tables_dir, "documents"), fold(7, 2)
    return ngram_lm.score(docs, ngram_lm.train(docs.where(~held_out)), held_out=held_out)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    items = decontaminate.benchmark_items(read_table(spark, tables_dir, "benchmark"))
    return decontaminate.contaminated(read_table(spark, tables_dir, "documents"), items)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The places of personal data in every document, and how many the patterns find."""
    found = pii.find_personal_data(read_table(spark, tables_dir, "documents"))
    counts = [F.size(pii.of_kind(F.col("base"), k)).cast("long").alias(f"n_{k}") for k in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(pii.listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        pii.listed(F.col("spans")).alias("spans"))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every page is allowed or blocked, by rule or by the links of its host."""
    return url_trust.judge_pages(read_table(spark, tables_dir, "pages"), URL_RULES)


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The I-Match fingerprint of every document beside that of an edited form and of the next document."""
    return imatch.compare_with_edited(read_table(spark, tables_dir, "documents"))


def infill_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, and the text rebuilt from it, as digests."""
    made = infill.rearrange(read_table(spark, tables_dir, "documents"))
    back = infill.restored(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                       F.sha2(back.cast("binary"), 256).alias("restored_sha256"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learnt from four fifths of the labelled ones."""
    docs, held_out = read_table(spark, tables_dir, "documents"), fold(5, 0)
    model = quality.fit(docs, read_table(spark, tables_dir, "labels").where(~held_out), "quality")
    return quality.score(docs, model, ["doc_id", held_out.alias("held_out")]) \
        .withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
