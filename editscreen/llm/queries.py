"""Queries that run the corpus operators with production settings, given a Spark session and a data directory.

Tokenizer files are loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import crc32, expr, length, lower, lpad

from editscreen.llm import (
    alignment,
    byte_bpe,
    conversations,
    cross_entropy,
    exact_search,
    language,
    multiprobe,
    packing,
    quality,
    simhash,
    substrings,
    url_filter,
    warc,
)
from editscreen.llm.tasks import limit_arrow_batch_size
from editscreen.llm.token_spans import ByteLevelTokenizer, SentencePieceTokenizer
from editscreen.llm.url_filter import ALLOW, BLOCK, Rule
from editscreen.sources.scratch import materialize, temporary_folder
from editscreen.sources.tables import repartition_if_needed, table_path

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Limit the session's Arrow batch size and read a corpus table, repartitioning text tables to use all cores."""
    limit_arrow_batch_size(spark)
    df = spark.read.parquet(table_path(data_dir, name))
    return repartition_if_needed(df) if name in ("documents", "pages") else df


def _tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's cross-entropy difference, targeting documents labelled high quality and not toxic."""
    target = read_corpus_table(spark, data_dir, "labels").filter(
        "quality = 1 AND NOT toxic <=> 1"
    )
    return cross_entropy.cross_entropy_difference(
        read_corpus_table(spark, data_dir, "documents"), target
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for every 20th embedding, using multi-probe LSH."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return multiprobe.approximate_top_k(
        vectors, vectors.filter("vec_id % 20 = 0"), k=20
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality with a classifier co-trained on the labels and corpus."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return quality.score_quality(
        documents,
        quality.co_train(documents, read_corpus_table(spark, data_dir, "labels")),
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 10 neighbours by integer inner product for every 100th embedding, quantized to 1/1024.

    A finite vector whose quantized components or scores overflow 64 bits fails the query instead of being dropped.
    """
    overflow_error = "raise_error(concat('a component of the vector ', vec_id, ' does not fit into 64 bits'))"
    quantized = f"transform(embedding, x -> if(abs(double(x)) < pow(2, 53), floor(1024 * double(x)), {overflow_error}))"
    is_finite = "forall(embedding, x -> abs(double(x)) < double('inf'))"
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.selectExpr(
        "vec_id", f"if({is_finite}, {quantized}, NULL) AS embedding"
    )
    return exact_search.exact_top_k(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to trust propagated from the rules' hosts."""
    return url_filter.classify_urls(
        read_corpus_table(spark, data_dir, "pages"), URL_RULES
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents, marked ``held_out``, are excluded from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_holdout = expr("crc32(binary(string(doc_id))) % 3 <=> 1")
    predictions = language.identify_languages(
        documents, language.train_language_model(documents.filter(~is_holdout))
    )
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded text for auditing."""
    vocabulary = byte_bpe.ByteVocabulary.load(
        _tokenizer_path("byte_bpe_multi_50k.tiktoken")
    )
    encoded = byte_bpe.encode_documents(
        read_corpus_table(spark, data_dir, "documents"), vocabulary, decode_back=True
    )
    return encoded.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def chunk_with_checksums(documents: DataFrame) -> DataFrame:
    """Split documents into chunks of at most 2,048 tokens and add a checksum of each chunk's token ids."""
    tokenizer = packing.DocumentTokenizer(_tokenizer_path("word_bpe_49k.json"))
    return packing.chunk_documents(documents, tokenizer).withColumn(
        "ids_crc32", crc32("token_ids")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack chunks into 2,048-token sequences and return their positions, with checksums instead of token ids."""
    return packing.pack_sequences(
        chunk_with_checksums(read_corpus_table(spark, data_dir, "documents")).drop(
            "token_ids"
        )
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its cluster of exact and near duplicates."""
    clusters = simhash.near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC files, read them back and return each record's metadata. Any corruption fails the query."""
    archive_dir = warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"), temporary_folder(spark)
    )
    records = materialize(
        warc.read_archives(spark, archive_dir)
        .filter(
            "assert_true(problem IS NULL, concat_ws(' ', problem, 'at byte', offset, 'of', archive)) IS NULL"
        )
        .withColumn("payload_bytes", length("payload").cast("bigint"))
        .drop("archive", "url", "headers", "http_headers", "payload")
    )
    return warc.resolve_revisits(records, "page_id", "payload_bytes").selectExpr(
        "page_id",
        "if(record_type = 'revisit', original.payload_bytes, payload_bytes) AS payload_bytes",
        "substring_index(payload_digest, ':', -1) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )


def conversation_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation's structural errors and the minimum-cost edits that repair it."""
    turns = read_corpus_table(spark, data_dir, "conversations")
    return conversations.build_repair_report(conversations.repair_conversations(turns))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level BPE and SentencePiece tokens, and report link frequency statistics."""
    tokenizers = alignment.TokenizerPair(
        ByteLevelTokenizer(_tokenizer_path("byte_bpe_50k.json")),
        SentencePieceTokenizer(_tokenizer_path("piece_bpe_32k.model")),
    )
    aligned = alignment.align_documents(
        read_corpus_table(spark, data_dir, "documents"), tokenizers, with_spans=False
    )
    with_digests = aligned.selectExpr(
        "* EXCEPT (groups)", "if(n_groups = 0, '', sha2(groups, 256)) AS groups_sha256"
    )
    return alignment.with_link_statistics(with_digests, tokenizers).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages and return each document's word counts and a digest of its remaining text."""
    cleaned = substrings.remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), window=35
    )
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


QUERIES = (
    target_likeness,
    approximate_neighbours,
    quality_scores,
    exact_neighbours,
    url_verdicts,
    language_predictions,
    token_round_trip,
    packed_pieces,
    near_duplicate_components,
    archive_round_trip,
    conversation_repairs,
    token_alignment,
    repeated_passage_removal,
)
