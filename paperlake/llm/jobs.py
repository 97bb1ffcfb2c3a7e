"""One ``(spark, data_dir)`` entry point per corpus operator, with production parameters."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.llm import secret_scan, url_trust
from paperlake.llm.chat_format import ChatTemplate, format_conversations, read_back
from paperlake.llm.curve_shards import write_shards
from paperlake.llm.digest_index import DigestIndex
from paperlake.llm.id_files import read_ids, write_ids
from paperlake.llm.packing import pack_documents
from paperlake.llm.piece_codec import encode_texts
from paperlake.llm.prefix_trie import conversation_turns, prefix_trie
from paperlake.llm.simhash import near_duplicates
from paperlake.llm.source_audit import source_divergence
from paperlake.llm.toxicity import toxicity, train
from paperlake.llm.vector_search import nearest_vectors
from paperlake.sources.tables import fresh_dir, read_table

#: Near-duplicate fingerprints: words in a shingle, and the most bits in which linked ones differ.
SHINGLE_WORDS, MAX_BITS = 4, 4
#: Tokens in a training sequence.
SEQUENCE_TOKENS = 2048
#: The id that follows each document in files of token ids.
DOCUMENT_END = 1
SHARDS = 8
#: Texts with this score or a higher one are called toxic.
TOXIC_SCORE = 0.7
URL_RULES = [
    url_trust.Rule("net", "/", "block"),
    url_trust.Rule("example.net", "/en/", "allow"),
    url_trust.Rule("example.com", "/de/", "block"),
    url_trust.Rule("org", "/fr/", "allow"),
]


def _tokenizer_file(folder: str | None, name: str) -> bytes:
    """Content of a tokenizer file; the folder defaults to the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def held_out(doc_id: F.Column) -> F.Column:
    """Whether a document's label is kept from training, to measure accuracy."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for each text of ``documents``, by a new digest index."""
    index = DigestIndex(spark, fresh_dir(spark, "digest-index"))
    found = index.admit(read_table(spark, data_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of each of the ``documents``."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BITS)
    return found.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each of the ``documents``: counts by kind and the places of all spans."""
    found = secret_scan.scan_secrets(read_table(spark, data_dir, "documents"))
    of_kind = lambda kind: F.filter("spans", lambda s: s["kind"] == secret_scan.KINDS.index(kind))
    known = F.filter("spans", lambda s: s["kind"] < secret_scan.KINDS.index("random"))
    return found.select(
        F.col("id").alias("doc_id"),
        *(F.size(of_kind(kind)).cast("bigint").alias(f"n_{kind}") for kind in secret_scan.KINDS),
        F.sha2(secret_scan.written(known).cast("binary"), 256).alias("base_sha256"),
        secret_scan.written(F.col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each of the ``pages`` is allowed, by its url's rule or its host's links."""
    found = url_trust.judge_pages(read_table(spark, data_dir, "pages"), URL_RULES)
    return found.withColumnRenamed("id", "page_id")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ``documents`` in shards along a curve over their metadata, and describe what was written."""
    docs = read_table(spark, data_dir, "documents")
    written = write_shards(docs, fresh_dir(spark, "shards"), ["source", "lang", "n_chars", "doc_id"], SHARDS)
    text = F.coalesce("text", F.lit("")).cast("binary")
    return written.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the tokenised ``documents`` into training sequences, and describe each piece."""
    tokenizer = _tokenizer_file(tokenizer_dir, "byte_bpe_50k.json").decode()
    found = pack_documents(read_table(spark, data_dir, "documents"), tokenizer, SEQUENCE_TOKENS)
    return found.select(
        F.col("id").alias("doc_id"),
        "piece",
        "start",
        "length",
        F.crc32("tokens").alias("ids_crc32"),
        F.col("sequence").alias("sequence_id"),
        "offset",
    )


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode the ``documents`` into pieces and decode them again, with digests of both."""
    model = _tokenizer_file(tokenizer_dir, "piece_bpe_32k.model")
    found = encode_texts(read_table(spark, data_dir, "documents"), model)
    return found.select(
        F.col("id").alias("doc_id"),
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def stored_token_ids(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of the tokenised ``documents`` to packed files, and describe each document read back."""
    path = fresh_dir(spark, "token-ids")
    tokenizer = _tokenizer_file(tokenizer_dir, "word_bpe_49k.json").decode()
    write_ids(read_table(spark, data_dir, "documents"), path, tokenizer, DOCUMENT_END)
    return read_ids(spark, path).select(
        F.col("id").alias("doc_id"), "start", F.col("length").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of the ``documents`` differ from each other, and by which terms."""
    return source_divergence(read_table(spark, data_dir, "documents"), min_documents=30, top_terms=50)


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct beginning of the ``conversations``, and what storing it once would save."""
    return prefix_trie(conversation_turns(read_table(spark, data_dir, "conversations")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations with the default template and describe what is read back from the result."""
    template = ChatTemplate()
    return read_back(format_conversations(turns, template), template).withColumnRenamed("conversation", "conv_id")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest ``embeddings`` of every fiftieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.filter(F.col("vec_id") % 50 == 0)).withColumnRenamed("id", "vec_id")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all ``documents``, learnt from two thirds of the ``labels``; the other third is held out."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(~held_out(F.col("doc_id")))
    weights = train(docs, labels)
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), weights).alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_SCORE).cast("int")
    )
