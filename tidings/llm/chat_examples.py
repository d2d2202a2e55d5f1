"""Build instruction-tuning examples from conversations, with the loss computed only on assistant tokens."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    posexplode,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tidings.llm.common import text_or_empty
from tidings.llm.tokens import id_count, token_ids


def build_chat_examples(
    turns: DataFrame,
    tokenizer_path: str,
    end_id: int,
    trained_role: str = "assistant",
    max_turns: int = 256,
) -> DataFrame:
    """Build ``(doc_id, conv_id, first_turn, n_turns, ids, loss_mask)`` from ``(conv_id, turn, role, text)`` rows.

    A turn is encoded as its role and its text, each followed by ``end_id``. The loss mask has one byte per id: 1 for
    the text of ``trained_role`` and its end token, and 0 elsewhere. Turns are bucketed by turn number into chunks of
    ``max_turns``, one example per chunk, so a very long conversation is never collected whole in a single task.
    ``doc_id`` is a 64-bit hash of the conversation id and the chunk, suitable for ``packing.pack_examples``.

    A null role or text is treated as empty. Rows with a null ``conv_id`` or ``turn`` are dropped. Rows with the same
    turn number are deduplicated, keeping the minimum by role and text, so a duplicate is trained on once; fix such
    conversations first with ``repair_conversations``. Other columns are ignored, and empty input produces empty output.
    """
    message = struct(text_or_empty("role").alias("role"), text_or_empty().alias("text"))
    valid_df = turns.filter("conv_id IS NOT NULL AND turn IS NOT NULL")
    deduped_df = valid_df.groupBy(
        "conv_id", col("turn").cast("long").alias("turn")
    ).agg(F.min(message).alias("said"))
    # Explode role and text into separate rows so that one tokenizer call handles both.
    parts = posexplode(array("said.role", "said.text")).alias("part", "text")
    ids = token_ids(turns.sparkSession, tokenizer_path, end_id)
    encoded_df = deduped_df.select("conv_id", "turn", "said.role", parts).withColumn(
        "ids", ids
    )
    mask_byte = when(
        (col("role") == trained_role) & (col("part") == 1), lit(b"\1")
    ).otherwise(lit(b"\0"))
    masked_df = encoded_df.withColumn(
        "loss_mask", rpad(lit(b""), id_count("ids").cast("int"), mask_byte)
    )

    def concat_parts(name: str) -> Column:
        return aggregate(
            col("parts")[name], lit(b""), lambda acc, part: concat(acc, part)
        ).alias(name)

    chunk_start = (col("turn") - pmod("turn", lit(max_turns))).alias("run")
    sorted_parts = sort_array(
        collect_list(struct("turn", "part", "ids", "loss_mask"))
    ).alias("parts")
    turn_stats = F.min("turn").alias("first_turn"), F.sum("part").alias("n_turns")
    examples_df = masked_df.groupBy("conv_id", chunk_start).agg(
        *turn_stats, sorted_parts
    )
    doc_id = xxhash64("conv_id", "run").alias("doc_id")
    return examples_df.select(
        doc_id,
        "conv_id",
        "first_turn",
        "n_turns",
        concat_parts("ids"),
        concat_parts("loss_mask"),
    )
