"""Render each conversation once per participant, with that participant as the assistant and sole training target."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.llm.texts import SPANS
from tastegrid.sources.workspace import materialize_all

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"
UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: ``opening``, role, ``naming`` and name (users only), newline, text, ``closing``."""

    opening: str = "<|im_start|>"
    naming: str = " name="
    closing: str = "<|im_end|>"
    separator: str = "\n"


def render_per_speaker(
    turns_df: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 512,
) -> DataFrame:
    """Render rows of ``conv_id, turn, text`` and ``speaker_col`` from each participant's perspective.

    Output rows contain ``conv_id``, ``speaker``, ``first_turn``, ``slice``, ``messages`` (structs of ``role,
    name, content``), the rendered ``text``, and the loss ``mask``: the character spans to train on, covering
    the speaker's content and its closing markers. ``system`` keeps its role and is not a participant,
    so a conversation with only system turns produces no rows.

    Each row holds at most about ``turns_per_part`` turns. Longer conversations produce multiple rows per
    participant; concatenate their texts in ``first_turn, slice`` order to get the full conversation.

    Identical rows are deduplicated. Turns with the same number are ordered by speaker and text within their
    row, and null turn numbers sort first. Null text is treated as empty, a null or empty speaker becomes
    ``unknown``, and rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    turns_df = turns_df.select(
        "conv_id",
        F.col("turn").cast("bigint"),
        F.coalesce(F.nullif(speaker_col, F.lit("")), F.lit(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        F.coalesce("text", F.lit("")).alias("text"),
    ).withColumn("block", F.expr(f"turn div {turns_per_part}"))
    skewed_df, speakers_df = materialize_all(
        _find_skewed_blocks(turns_df, turns_per_part),
        _get_multipart_speakers(turns_df, turns_per_part),
    )

    joined_df = _null_safe_left_join(turns_df, skewed_df, "conv_id", "block")
    turn_key = F.when(F.col("n_slices").isNotNull(), F.col("turn")).alias("own_turn")
    salt = (
        F.coalesce(F.pmod(F.xxhash64("speaker", "text"), "n_slices"), F.lit(0))
        .cast("int")
        .alias("slice")
    )
    parts_df = joined_df.groupBy("conv_id", "block", turn_key, salt).agg(
        F.min("turn").alias("first_turn"),
        F.sort_array(F.collect_set(F.struct("turn", "speaker", "text"))).alias("turns"),
    )

    speakers = F.when(
        F.col("speaker").isNull(), F.array_distinct("turns.speaker")
    ).otherwise(F.array("speaker"))
    per_speaker_df = _null_safe_left_join(parts_df, speakers_df, "conv_id").withColumn(
        "speaker", F.explode(F.array_remove(speakers, SYSTEM))
    )
    messages = F.transform("turns", lambda turn: _build_message(turn, F.col("speaker")))
    return per_speaker_df.select(
        "conv_id", "speaker", "first_turn", "slice", messages.alias("messages")
    ).withColumns(
        {
            "text": _render_messages(F.col("messages"), template),
            "mask": _build_mask_spans(F.col("messages"), template),
        }
    )


def _find_skewed_blocks(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Return blocks that are oversized due to repeated turn numbers, with the ``n_slices`` to split each into."""
    n_slices = F.ceil(
        F.count_distinct(F.xxhash64("turn", "speaker", "text")) / turns_per_part
    )
    return (
        turns_df.groupBy("conv_id", "block")
        .agg(n_slices.alias("n_slices"))
        .filter("n_slices > 1")
    )


def _get_multipart_speakers(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Return the distinct speakers of conversations that may span multiple parts.

    Single-part conversations need no lookup because that part already contains all their speakers.
    """
    is_single_block = (F.min("block") == F.max("block")) & (
        F.count("block") == F.count("*")
    )
    is_short = F.coalesce(
        is_single_block & (F.count("*") <= turns_per_part), F.lit(False)
    )
    multipart_df = (
        turns_df.groupBy("conv_id")
        .agg(is_short.alias("is_short"))
        .filter("NOT is_short")
    )
    speakers_df = turns_df.select("conv_id", "speaker").distinct()
    return speakers_df.join(
        multipart_df.selectExpr("conv_id AS long_id"),
        F.expr("conv_id <=> long_id"),
        "left_semi",
    )


def _null_safe_left_join(
    left_df: DataFrame, right_df: DataFrame, *join_keys: str
) -> DataFrame:
    """Left join using null-safe equality on the join keys."""
    aliases = {key: f"of_{key}" for key in join_keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left_df.join(right_df.withColumnsRenamed(aliases), conditions, "left").drop(
        *aliases.values()
    )


def _build_message(turn: Column, assistant: Column) -> Column:
    speaker = turn["speaker"]
    role = (
        F.when(speaker == SYSTEM, SYSTEM)
        .when(speaker == assistant, ASSISTANT)
        .otherwise(USER)
    )
    name = F.when(role == USER, F.regexp_replace(speaker, r"[\s<>|]", "_"))
    return F.struct(
        role.alias("role"), name.alias("name"), turn["text"].alias("content")
    )


def _render_header(message: Column, template: ChatTemplate) -> Column:
    role_label = F.concat_ws(template.naming, message["role"], message["name"])
    return F.concat(F.lit(template.opening), role_label, F.lit("\n"))


def _render_messages(messages: Column, template: ChatTemplate) -> Column:
    suffix = F.lit(template.closing + template.separator)
    return F.array_join(
        F.transform(
            messages,
            lambda message: F.concat(
                _render_header(message, template), message["content"], suffix
            ),
        ),
        "",
    )


def _build_mask_spans(messages: Column, template: ChatTemplate) -> Column:
    """Return the loss mask spans for assistant messages.

    Offsets are computed from lengths rather than by searching for markers, so marker-like content cannot shift them.
    """

    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["offset"] + F.length(_render_header(message, template))
        end = start + F.length(message["content"]) + len(template.closing)
        updated_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(message["role"] == ASSISTANT, updated_spans).otherwise(
            acc["spans"]
        )
        return F.struct(
            (end + len(template.separator)).alias("offset"), spans.alias("spans")
        )

    initial_state = F.struct(
        F.lit(0).alias("offset"), F.array().cast(SPANS).alias("spans")
    )
    return F.aggregate(messages, initial_state, accumulate_spans)["spans"]
