"""Rebuild conversations from their event logs and format them for training."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

TURN, END = "<|turn|>", "<|end|>"
#: What has a meaning to this template or to common tokenizers and so may not stand in a text.
CONTROL = [TURN, END, "<s>", "</s>", "<unk>", "<|endoftext|>", "<|startoftext|>", "[INST]", "[/INST]"]
TRAINED_ROLE = "assistant"

# A control string, with any number of backslashes after its first character.
_ANY = "|".join(f"(?<={re.escape(first)})(\\\\*)(?=(?:{'|'.join(re.escape(c[1:]) for c in CONTROL if c[0] == first)}))" for first in "<[")


def escape(text: Column) -> Column:
    """Put one more backslash after the first character of every control string, escaped ones included."""
    return F.regexp_replace(text, _ANY, r"\\$1$2")


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(_ANY, lambda m: (m[1] or m[2] or "")[1:], text)


def final_messages(events: DataFrame) -> DataFrame:
    """Fold an event log into the messages that stand at its end.

    ``events`` has ``conv_id``, ``message`` (orders a conversation's messages),
    ``seq`` (orders a message's events), ``kind``, ``role`` and ``text``. A
    ``delta`` adds to the message's text; a ``message``, an ``edit`` and a
    ``regenerate`` begin it anew with their own text. Deltas before any of
    these count too. The role is the newest one that isn't null.

    Messages are folded one by one, so that a very long conversation is shared
    out over tasks. Null texts are empty; an unknown or null kind is a delta.
    An event that was delivered twice counts once: rows equal in all columns are
    one event. Others with equal ``seq`` are taken in the order of kind, role and text.
    Returns ``conv_id``, ``message``, ``role`` and ``text``.
    """
    event = F.struct("seq", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))
    log = events.groupBy("conv_id", "message").agg(F.array_sort(F.collect_set(event)).alias("log"))
    fresh = F.transform("log", lambda e, i: F.when(e["kind"].isin("message", "edit", "regenerate"), i))
    log = log.withColumn("first", F.coalesce(F.array_max(fresh), F.lit(0)) + 1)
    standing = F.slice("log", F.col("first"), F.size("log") - F.col("first") + 1)
    roles = F.filter(F.col("log.role"), lambda r: r.isNotNull())
    return log.select("conv_id", "message", F.try_element_at(roles, F.lit(-1)).alias("role"), F.array_join(standing["text"], "").alias("text"))


def format_messages(messages: DataFrame) -> DataFrame:
    """Each message as its part of the formatted conversation.

    Joined in the order of ``message``, the ``formatted`` parts of a
    conversation are its training text. ``loss_from`` and ``loss_to`` bound the
    characters of the part that are trained on: an assistant's text, without
    the marks around it. They are equal for other roles. Control strings in
    roles and texts are escaped. A null role is empty, and a role's line
    breaks become blanks.
    """
    role = escape(F.translate(F.coalesce("role", F.lit("")), "\n", " "))
    head, body = F.concat(F.lit(TURN), role, F.lit("\n")), escape(F.coalesce("text", F.lit("")))
    trained = F.coalesce(F.col("role") == TRAINED_ROLE, F.lit(False))
    return messages.select("conv_id", "message", head.alias("head"), body.alias("body"), trained.alias("trained")).select(
        "conv_id", "message", F.concat("head", "body", F.lit(END + "\n")).alias("formatted"),
        F.length("head").alias("loss_from"), (F.length("head") + F.when(F.col("trained"), F.length("body")).otherwise(0)).alias("loss_to"))


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn in a formatted text."""
    turns = [part.partition("\n")[::2] for part in formatted.split(TURN)[1:]]
    return [(unescape(role), unescape(text.removesuffix(END + "\n"))) for role, text in turns]


def conversation_digests(parts: DataFrame) -> DataFrame:
    """What each conversation's training text says when it is read back, to compare stored texts with their source.

    ``parts`` is what ``format_messages`` returns. A conversation's parts are
    put in the order of ``message`` and read as a stream, so that a very long one
    needs no more memory than its longest part.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line break, text
    and line break of each turn), ``loss_chars`` and ``loss_sha256`` (of all text
    that is trained on, unescaped), and ``formatted_chars``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, state = None, None

        def result() -> pa.RecordBatch:
            n, turns, loss_chars, loss, chars = state
            return pa.RecordBatch.from_pylist([{"conv_id": conv, "n_turns": n, "turns_sha256": turns.hexdigest(), "loss_chars": loss_chars, "loss_sha256": loss.hexdigest(), "formatted_chars": chars}], schema)

        for batch in batches:
            for row in batch.to_pylist():
                if state is None or row["conv_id"] != conv:
                    if state:
                        yield result()
                    conv, state = row["conv_id"], [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in read_turns(row["formatted"]):
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode())
                trained = unescape(row["formatted"][row["loss_from"] : row["loss_to"]])
                state[2] += len(trained)
                state[3].update(trained.encode())
                state[4] += len(row["formatted"])
        if state:
            yield result()

    kind = parts.schema["conv_id"].dataType.simpleString()
    schema = pa.schema([("conv_id", to_arrow_type(parts.schema["conv_id"].dataType)), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    ordered = parts.repartition("conv_id").sortWithinPartitions("conv_id", "message")
    return ordered.mapInArrow(read, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
