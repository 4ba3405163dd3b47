"""Round-trip checksums for verifying that chat formatting is lossless."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm import chat
from reelhouse.llm.chat import ChatTemplate
from reelhouse.llm.corpus import join_narrow
from reelhouse.sources.storage import materialize


def compute_digests(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format turns (conv_id, turn, role, text), parse the output, and hash each conversation.

    Returns `n_turns`, `turns_sha256` (over each role and text, newline-terminated), `loss_chars`
    and `loss_sha256` (over the unescaped text covered by the loss mask), `formatted_chars`, and the
    `chat.validate` columns. Malformed rows are handled as in `chat.build_segments`.

    Conversations with more than `chat.PART_TURNS` turns are validated, formatted and parsed in
    parts across tasks. SHA-256 cannot be parallelized, so the two hashed strings must still fit in
    a single task.
    """
    turns_df = turns_df.select(
        "conv_id", "turn", "role", "text", F.struct("conv_id").alias("key")
    )
    long_keys_df = (
        turns_df.groupBy("key").count().where(F.col("count") > chat.PART_TURNS)
    )
    long_keys_df = materialize(long_keys_df.select("key"))
    if long_keys_df.isEmpty():
        return _hash_conversations(
            _parse_assembled(chat.format_conversations(turns_df, template), template)
        )

    short_df, long_df = (
        join_narrow(turns_df, long_keys_df, ["key"], how) for how in ("anti", "semi")
    )
    parsed_short_df = _parse_assembled(
        chat.format_conversations(short_df, template), template
    )
    parts_df = _parse_assembled(
        chat.assemble_parts(chat.build_segments(long_df, template), template), template
    )
    return _hash_conversations(parsed_short_df).union(
        _hash_conversations(_merge_parts(parts_df))
    )


def _parse_assembled(assembled_df: DataFrame, template: ChatTemplate) -> DataFrame:
    formatted = F.col("formatted")
    newline = F.lit("\n")
    lines = F.transform(
        "turns", lambda t: F.concat(t["role"], newline, t["text"], newline)
    )
    return assembled_df.withColumn(
        "turns", chat.parse_turns(formatted, template)
    ).withColumns(
        {
            "n_turns": F.size("turns").cast("long"),
            "lines": F.concat_ws("", lines),
            "learned": chat.extract_loss_text(formatted, F.col("loss_spans"), template),
            "formatted_chars": F.length(formatted).cast("long"),
        }
    )


def _merge_parts(parts_df: DataFrame) -> DataFrame:
    def concat_in_order(name: str) -> Column:
        return F.concat_ws(
            "", F.sort_array(F.collect_list(F.struct("part", name)))[name]
        )

    first_fault = F.min("first_fault")
    return parts_df.groupBy("conv_id").agg(
        *(F.sum(name).alias(name) for name in ("n_turns", "formatted_chars")),
        *(concat_in_order(name).alias(name) for name in ("lines", "learned")),
        first_fault.alias("first_fault"),
        (first_fault.isNull() & F.max_by("accepted", "part")).alias("accepted"),
    )


def _hash_conversations(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.select(
        "conv_id",
        "n_turns",
        F.sha2("lines", 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
        "first_fault",
        "accepted",
    )
