"""Render each conversation once per participant, with that participant as the assistant.

Uses only DataFrame operations; no Python runs on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotevane.operators.groups import Groups, groups_from_sizes, assume_hot_groups
from quotevane.operators.ordered import with_lookback_columns, count_before, sum_before

# Bytes of text that count as one extra turn when detecting hot (skewed) conversations.
_BYTES_PER_TURN = 1_024
_PERSPECTIVE_KEY = ["conv_id", "perspective"]


@dataclass(frozen=True)
class ChatFormat:
    """Chat template settings: message markers, reserved speaker names and row size limits.

    ``narrator`` is never a participant: its turns are system messages in every perspective.
    ``unnamed`` is the default for turns with no speaker. A row has at most ``max_turns`` turns, and
    at most ``max_bytes`` of text plus one turn; neither limit changes the rendered content.
    """

    begin: str = "<|im_start|>"
    end: str = "<|im_end|>"
    narrator: str = "system"
    unnamed: str = "unknown"
    max_turns: int = 512
    max_bytes: int = 1 << 20


def render_perspectives(
    turns: DataFrame, speaker_column: str = "role", form: ChatFormat = ChatFormat()
) -> DataFrame:
    """Render conversations (``conv_id, turn, text`` and a speaker column) from every perspective.

    In each rendering, turns by ``perspective`` become assistant messages and turns by other
    participants become user messages tagged with the speaker's name::

        <|im_start|>user name=ada
        Hello<|im_end|>
        <|im_start|>assistant
        Hi<|im_end|>

    ``turn_mask`` flags the messages to train on. ``loss_spans`` gives the same mask as zero-based,
    end-exclusive character ranges of ``text``: each assistant message's content and end marker.

    Every perspective includes every turn. Long renderings are split into rows numbered by ``part``
    from 0, whose texts and masks concatenate to the whole; ``start`` is each row's character offset.

    Ties in ``turn`` are broken by speaker and text, null turns sort last and duplicate rows are all
    rendered. Null text is treated as empty. Markers in texts and names are replaced with spaces to
    prevent message injection. Rows with a null ``conv_id``, narrator-only conversations and empty
    input produce no rows.
    """
    speaker_name = _strip_markers(F.col(speaker_column).cast("string"), form)
    speaker_name = F.trim(F.regexp_replace(speaker_name, r"\s", " "))
    messages = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        F.coalesce(F.nullif(speaker_name, F.lit("")), F.lit(form.unnamed)).alias(
            "speaker"
        ),
        _strip_markers(F.coalesce("text", F.lit("")), form).alias("text"),
    )
    weight = F.sum(1 + F.floor(F.octet_length("text") / _BYTES_PER_TURN)).alias("count")
    dialogues = groups_from_sizes(messages.groupBy("conv_id").agg(weight), ["conv_id"])
    return dialogues.separately(
        messages, lambda df, groups: _render_dialogues(df, groups, form)
    )


def _render_dialogues(
    messages: DataFrame, dialogues: Groups, form: ChatFormat
) -> DataFrame:
    order_by = [F.col("turn").asc_nulls_last(), "speaker", "text"]
    lookbacks = {"place": count_before(), "n_bytes": sum_before(F.octet_length("text"))}
    chunk = F.floor(F.col("place") / form.max_turns) + F.floor(
        F.col("n_bytes") / form.max_bytes
    )
    chunks = (
        with_lookback_columns(messages, dialogues, order_by, **lookbacks)
        .groupBy("conv_id", chunk.alias("chunk"))
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "speaker", "text"))).alias(
                "turns"
            )
        )
    )
    if dialogues.all_hot:
        expanded = chunks.join(
            _expand_perspective_chunks(messages, chunks), ["conv_id", "chunk"]
        )
    else:
        speakers = F.collect_list("turns.speaker").over(Window.partitionBy("conv_id"))
        expanded = chunks.withColumn("speakers", F.array_distinct(F.flatten(speakers)))
        expanded = expanded.withColumn("perspective", F.explode("speakers"))

    formatted = F.transform(
        "turns", lambda turn: _format_message(turn, F.col("perspective"), form)
    )
    lines = F.transform(
        "messages", lambda m: F.concat(m["header"], m["body"], F.lit("\n"))
    )
    columns = {
        "text": F.array_join(lines, ""),
        "turn_mask": F.col("messages.own"),
        "loss_spans": _loss_spans(F.col("messages")),
    }
    rendered = (
        expanded.filter(F.col("perspective") != form.narrator)
        .withColumn("messages", formatted)
        .select(
            *_PERSPECTIVE_KEY,
            "chunk",
            *(column.alias(name) for name, column in columns.items()),
        )
    )
    groups = (
        assume_hot_groups(_PERSPECTIVE_KEY, distinct=True)
        if dialogues.all_hot
        else Groups(_PERSPECTIVE_KEY)
    )
    lookbacks = {"part": count_before(), "start": sum_before(F.length("text"))}
    parts = with_lookback_columns(rendered, groups, ["chunk"], **lookbacks)
    return parts.select("conv_id", "part", "perspective", *columns, "start")


def _expand_perspective_chunks(messages: DataFrame, chunks: DataFrame) -> DataFrame:
    """Pair each speaker in a hot conversation with each chunk, to distribute the join by chunk."""
    speakers = messages.select(
        "conv_id", F.col("speaker").alias("perspective")
    ).distinct()
    last_chunks = chunks.groupBy("conv_id").agg(F.max("chunk").alias("last"))
    chunk_id = F.explode(F.sequence(F.lit(0), "last")).alias("chunk")
    return speakers.join(last_chunks, "conv_id").select(*_PERSPECTIVE_KEY, chunk_id)


def _strip_markers(text: Column, form: ChatFormat) -> Column:
    for marker in (form.begin, form.end):
        text = F.replace(text, F.lit(marker), F.lit(" "))
    return text


def _format_message(turn: Column, perspective: Column, form: ChatFormat) -> Column:
    is_assistant = turn["speaker"] == perspective
    role = (
        F.when(is_assistant, "assistant")
        .when(turn["speaker"] == form.narrator, "system")
        .otherwise(F.concat(F.lit("user name="), turn["speaker"]))
    )
    return F.struct(
        is_assistant.alias("own"),
        F.concat(F.lit(form.begin), role, F.lit("\n")).alias("header"),
        F.concat(turn["text"], F.lit(form.end)).alias("body"),
    )


def _loss_spans(messages: Column) -> Column:
    """Compute the character spans of assistant message bodies using a running offset."""

    def make_state(position: Column, spans: Column) -> Column:
        return F.struct(position.alias("position"), spans.alias("spans"))

    def update_state(acc: Column, message: Column) -> Column:
        start = acc["position"] + F.length(message["header"])
        end = start + F.length(message["body"])
        appended = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        return make_state(
            end + 1, F.when(message["own"], appended).otherwise(acc["spans"])
        )

    empty_spans = F.array().cast("array<struct<start: long, end: long>>")
    initial_state = make_state(F.lit(0).cast("long"), empty_spans)
    return F.aggregate(messages, initial_state, update_state, lambda acc: acc["spans"])
