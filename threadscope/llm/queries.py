"""Ready-made queries over a folder of corpus tables: each reads whole tables and returns one row per item."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.llm import alignment, exact, lexical, mixing, near, packing, pieces, quality, suffixes, token_files, toxicity, warc
from threadscope.session import workspace
from threadscope.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a vocabulary file in `folder`, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often the mix of sources takes each document, with sources weighing 1, 2, 3 in turn and prose preferred."""
    plan = mixing.plan_mix(read_table(spark, sf_dir, "documents"), weights=(1, 2, 3), share=1.0, max_copies=3,
                           appeal=mixing.plainness(F.col("text")))
    return plan.select("doc_id", "size", "source_size", "target",
                       (F.col("size") * F.col("copies")).alias("taken"), "copies")


def token_file_contents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents encoded into token files and read back: places, lengths and checksums."""
    files = token_files.write(read_table(spark, sf_dir, "documents"), tokenizer_file(WORD_TOKENIZER).decode(),
                              workspace(spark, "token_files"), end_id=1)
    return token_files.read(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pages written to packaged web archives and read back from them."""
    packages = warc.write(read_table(spark, sf_dir, "pages"), workspace(spark, "web_archives"))
    return warc.read(packages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's piece ids and their decoding, as digests."""
    model = tokenizer_file(PIECE_MODEL)
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    coded = pieces.decode(pieces.encode(docs, model).drop("text"), model)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact.copy_groups(read_table(spark, sf_dir, "documents"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the bytes of passages that also start earlier in the corpus."""
    cut = suffixes.drop_repeats(read_table(spark, sf_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    judged = quality.judge(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", *[f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "removed_chars")])


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups over two-word shingles at a similarity of 0.8."""
    return near.near_groups(read_table(spark, sf_dir, "documents"), shingle_words=2, percent=80)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity, learnt from labels outside a held-out fifth of the ids."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"), usable=~held_out)
    return toxicity.score(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "flagged")


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    aligned, _ = alignment.align(read_table(spark, sf_dir, "documents"), tokenizer_file(BYTE_TOKENIZER).decode(),
                                 tokenizer_file(PIECE_MODEL))
    return aligned


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 4096 tokens."""
    pieces = packing.pack(read_table(spark, sf_dir, "documents"), tokenizer_file(WORD_TOKENIZER).decode(), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def ranked_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 50 documents that best match each benchmark item."""
    return lexical.search(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"), k=50)
