"""Jobs ``(spark, data_dir) -> DataFrame`` that apply the operators to the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import (
    embedding_groups,
    lexical,
    licenses,
    nearest,
    packing,
    pieces,
    secrets,
    sharding,
    simhash,
    token_files,
    toxicity,
    whitening,
)
from gridcast.llm.tokenization import default_tokenizer_file
from gridcast.session import run_dir
from gridcast.sources.tables import read_table

END_OF_DOCUMENT = 2
END_OF_PACKED_DOCUMENT = 0


def token_file_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and return a checksum per document."""
    index = token_files.write_token_files(
        read_table(spark, data_dir, "documents"), run_dir(spark, "token_files"), default_tokenizer_file(), END_OF_DOCUMENT
    )
    return token_files.read_token_files(spark, index).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 ids and return a checksum per piece."""
    return packing_digest(read_table(spark, data_dir, "documents"))


def packing_digest(documents: DataFrame, cache_chunks: int = 1_500_000) -> DataFrame:
    """Packed pieces of ``documents`` with a checksum in place of their ids."""
    pieces = packing.pack_documents(documents, default_tokenizer_file(), END_OF_PACKED_DOCUMENT, cache_chunks=cache_chunks)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash near-duplicate group of every document, by 3-word shingles and at most 2 differing bits."""
    groups = simhash.simhash_components(read_table(spark, data_dir, "documents"), words=3, max_bits=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in every document: counts, digest of the spans found by patterns, and all spans."""
    return secrets.scan_secrets(read_table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that each document names."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with equal labels and a cosine of 0.98 or more."""
    return embedding_groups.embedding_groups(read_table(spark, data_dir, "embeddings"), min_cosine=0.98)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest.nearest_neighbours(embeddings, embeddings.where("vec_id % 20 = 0"), neighbours=20)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of every document, from a model fitted to the labelled ones."""
    scored = toxicity.toxicity_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return scored.select("doc_id", "expected_severity", "toxic")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document as a count and checksum, and whether decoding restores its text."""
    model = default_tokenizer_file("piece_bpe_32k.model")
    found = pieces.decode_pieces(pieces.encode_pieces(read_table(spark, data_dir, "documents").select("doc_id", "text"), model), model)
    restored = F.col("decoded") == F.coalesce("text", F.lit(""))
    return found.select("doc_id", (F.octet_length("piece_ids") / 4).cast("long").alias("n_pieces"), F.crc32("piece_ids").alias("ids_crc32"), restored.alias("restored"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that best match the words of each benchmark item."""
    index = lexical.build_index(read_table(spark, data_dir, "documents"), run_dir(spark, "lexical_index"))
    return lexical.search(index, read_table(spark, data_dir, "benchmark"), limit=20)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards by their id: size, checksum, place, and shard if there were one more."""
    sizes = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return sharding.assign_shards(sizes, "doc_id", 24).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 16 whitened components of every embedding."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings"), components=16).withColumn("deviation", F.col("deviation").cast("long"))
