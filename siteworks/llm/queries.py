"""Jobs over the tables of a folder: each takes (spark, folder) and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteworks.llm import language_id as languages
from siteworks.llm import byte_bpe, license_scan, main_text, minhash, packing, phrases, quality_rules, sharding, simhash, toxicity

LANGUAGE_FOLDS, LANGUAGE_HELD_OUT = 5, 0
TOXIC_FOLDS, TOXIC_HELD_OUT, TOXIC_SCORE = 4, 2, 0.3
SEQUENCE_TOKENS = 2048
SHARDS = 1024


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether an id falls into one of ``folds`` parts, by the checksum of its decimal text; NULL does not."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))


def language_model(docs: DataFrame) -> languages.LanguageModel:
    """Trees of every labelled document outside the held-out fold."""
    return languages.train_languages(docs.where(~in_fold("doc_id", LANGUAGE_FOLDS, LANGUAGE_HELD_OUT)
                                                & F.col("doc_id").isNotNull()))


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a fifth of the labels is held out of training."""
    docs = read(spark, folder, "documents")
    found = languages.language_of(language_model(docs))(F.col("text"))
    return docs.select("doc_id", in_fold("doc_id", LANGUAGE_FOLDS, LANGUAGE_HELD_OUT).alias("held_out"),
                       found.alias("found")).select("doc_id", "held_out", "found.*")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group it belongs to."""
    groups = simhash.near_duplicates(read(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def vocabulary() -> byte_bpe.Vocabulary:
    """The byte-level vocabulary of 50,256 tokens in the folder that TOKENIZER_DIR names."""
    return byte_bpe.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Learned from every text and the labels outside the held-out fold."""
    return toxicity.train_toxicity(docs, labels.where(~in_fold("doc_id", TOXIC_FOLDS, TOXIC_HELD_OUT)))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out of training."""
    docs = read(spark, folder, "documents")
    score = toxicity.toxicity_of(toxicity_model(docs, read(spark, folder, "labels")))
    return (docs.select("doc_id", in_fold("doc_id", TOXIC_FOLDS, TOXIC_HELD_OUT).alias("held_out"),
                        score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as token pieces, packed into sequences of at most 2,048 tokens."""
    return pack_documents(read(spark, folder, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """One row for each token piece of ``docs`` with its sequence and its offset there."""
    pieces = packing.token_pieces(vocabulary(), SEQUENCE_TOKENS)
    cut = docs.select("doc_id", F.explode(pieces(F.col("text"))).alias("at")).select("doc_id", "at.*")
    return packing.pack(cut, SEQUENCE_TOKENS, ["doc_id", "piece", "ids_crc32"])


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as counts and digests."""
    words = vocabulary()
    encoded = byte_bpe.encode_documents(read(spark, folder, "documents"), words)
    text = F.array_join(F.col("ids").cast("array<string>"), " ")
    return (encoded.withColumn("decoded", byte_bpe.decode(words)(F.col("ids")))
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                    F.sha2(text.cast("binary"), 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts, base rules and the verdict on every document."""
    judged = quality_rules.judge(read(spark, folder, "documents").select("doc_id", "source", "text"))
    return judged.select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "failure_rate")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard of every document; those without an id are placed by their text."""
    shards = [f"shard-{i:04d}" for i in range(SHARDS)]
    return (sharding.place(read(spark, folder, "documents").select("doc_id", "text"), shards, "doc_id", "text")
            .select("doc.doc_id", "slot", "shard"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    found = license_scan.find_licenses()(F.col("text"))
    docs = read(spark, folder, "documents").select("doc_id", found.alias("found")).select("doc_id", "found.*")

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return docs.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first_word").alias("first_word"), F.array_max("phrases.first_word").alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.covered"), F.lit(0.0))).alias("score"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    text = main_text.main_text(main_text.train_main_text(spark))
    return (read(spark, folder, "pages").select("page_id", "url", text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def shingle_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near-duplicates by shared shingles, and whether it stands for the group."""
    groups = minhash.near_duplicates(read(spark, folder, "documents"))
    return groups.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of every language."""
    return phrases.collocations(read(spark, folder, "documents"))
