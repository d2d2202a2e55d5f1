"""Predefined jobs over the ``documents``, ``conversations`` and ``embeddings`` tables in a data directory.

Each job runs one operator over a full table and returns counts and digests instead of large texts and token ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    split,
    transform,
    when,
)

from tidings.llm import quality
from tidings.llm.byte_bpe import BytePairCodec
from tidings.llm.chat_examples import build_chat_examples
from tidings.llm.common import (
    read_corpus_table,
    text_or_empty,
    resolve_tokenizer_path,
    working_space,
)
from tidings.llm.jaccard_join import near_duplicate_groups
from tidings.llm.language import train_language_model
from tidings.llm.line_dedup import deduplicate_lines
from tidings.llm.packing import SequenceLimits, pack_examples
from tidings.llm.pii import train_tagger
from tidings.llm.pii_patterns import PATTERN_KINDS
from tidings.llm.pivot_search import quantize_vector, top_k_by_inner_product
from tidings.llm.sentence_pieces import SentencePieceCodec
from tidings.llm.shingles import JaccardSimilarity
from tidings.llm.token_store import TokenStore
from tidings.llm.tokens import id_count, token_ids
from tidings.storage.scratch import materialize, new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"
WORD_LEVEL_EOS_ID = 49407
# Cap the tokens that contribute to the loss so sequences are weighted more evenly in a training step.
CHAT_LIMITS = SequenceLimits(tokens=4096, segments=8, loss_tokens=3200)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the quality rules."""
    docs = _read_documents(spark, data_dir)
    cascade = quality.plan_cascade(docs, quality.STYLE_RULES)
    stats_df = docs.withColumn("counts", quality.text_statistics()).select(
        "doc_id", "text", "counts.*"
    )
    # Derive the two content rules from the counts, which the output needs anyway.
    is_repetitive = 100 * col("n_repeat_words") > quality.MAX_REPEATED_PERCENT * col(
        "n_words"
    )
    base_failed = (col("n_words") < quality.MIN_WORDS) | is_repetitive
    passes_rules = when(base_failed, False).otherwise(
        quality.first_rejecting_rule(cascade).isNull()
    )
    return stats_df.withColumns(
        {"base_failed": base_failed, "kept": passes_rules}
    ).drop("text")


def line_dedup_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in an earlier document, and return line counts and a digest of each deduplicated text."""
    n_lines = size(split(text_or_empty(), "\n")).cast("long")
    docs = _read_documents(spark, data_dir).select(
        "doc_id", "text", n_lines.alias("n_lines")
    )
    deduplicated_df = deduplicate_lines(docs, dropped_column="n_dropped")
    return deduplicated_df.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def stored_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to a Huffman-coded store, read them back, and return offsets, counts and checksums."""
    ids = token_ids(spark, resolve_tokenizer_path(WORD_TOKENIZER), end_id=2)
    store = TokenStore(spark, new_scratch_path(spark, "tokens"))
    store.write(_read_documents(spark, data_dir).select("doc_id", ids.alias("ids")))
    decoded_df = store.read().select(
        "record", id_count("ids").alias("n_tokens"), crc32("ids").alias("ids_crc32")
    )
    return store.index().drop("n_tokens").join(decoded_df, "record").drop("record")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on an 80% split, and predict the language of every document."""
    docs = _read_documents(spark, data_dir)
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    model = train_language_model(docs.filter(~is_held_out))
    predictions_df = docs.select(
        "doc_id", is_held_out.alias("held_out"), model.predict().alias("prediction")
    )
    return predictions_df.select(
        "doc_id",
        "held_out",
        col("prediction.lang").alias("lang_pred"),
        "prediction.score",
    )


def byte_pair_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through byte-level BPE, and return digests of the ids and decoded text."""
    codec = BytePairCodec(spark, resolve_tokenizer_path(BYTE_RANKS))
    return _round_trip_digests(_read_documents(spark, data_dir), codec.round_trip())


def sentence_piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through a SentencePiece model, and return digests of the ids and decoded text."""
    codec = SentencePieceCodec(spark, resolve_tokenizer_path(PIECE_MODEL))
    return _round_trip_digests(_read_documents(spark, data_dir), codec.round_trip())


def _round_trip_digests(docs: DataFrame, round_trip: Column) -> DataFrame:
    return docs.select("doc_id", round_trip.alias("trip")).select(
        "doc_id",
        id_count("trip.ids").alias("n_tokens"),
        sha2("trip.ids", 256).alias("ids_sha256"),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents, each ending in EOS id 1, into 2,048-token sequences; return pieces with ids and checksums."""
    ids = token_ids(docs.sparkSession, resolve_tokenizer_path(WORD_TOKENIZER), end_id=1)
    pieces = pack_examples(
        docs.select("doc_id", ids.alias("ids")), SequenceLimits(), max_gap=16
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, and return each piece's position and checksum."""
    return pack_documents(_read_documents(spark, data_dir)).drop("ids")


def packed_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack conversations for instruction tuning, with loss on assistant tokens only; return one row per piece."""
    turns = read_corpus_table(spark, data_dir, "conversations")
    with working_space(spark) as materialize_result:
        examples = materialize(
            build_chat_examples(
                turns, resolve_tokenizer_path(WORD_TOKENIZER), WORD_LEVEL_EOS_ID
            ),
            "examples",
        )
        pieces = pack_examples(examples, CHAT_LIMITS, "loss_mask")
        placements_df = pieces.withColumn("ids_crc32", crc32("ids")).drop(
            "ids", "loss_mask"
        )
        return materialize_result(
            examples.select("doc_id", "conv_id", "first_turn")
            .join(placements_df, "doc_id")
            .drop("doc_id")
        )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document, and return all spans plus counts and a digest of the pattern matches."""
    docs = _read_documents(spark, data_dir)
    tagged_df = docs.select("doc_id", train_tagger(docs).spans().alias("found"))
    pattern_matches = F.filter("found", lambda span: span["by_pattern"])

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter(pattern_matches, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = sha2(format_spans(pattern_matches), 256).alias("base_sha256")
    return tagged_df.select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        digest,
        format_spans(col("found")).alias("spans"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents linked by at least 90% Jaccard similarity on three-word shingles."""
    return near_duplicate_groups(
        _read_documents(spark, data_dir), JaccardSimilarity(words=3, percent=90)
    )


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top five neighbours by inner product for every 50th embedding, excluding self-matches."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize_vector("embedding").alias("vector")
    )
    return top_k_by_inner_product(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)
