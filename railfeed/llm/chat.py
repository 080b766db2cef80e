"""Chat formatting through a template that is only ever called, never read.

A template is any function from a list of messages to one text.  Successive
prefixes of a conversation are rendered and consecutive outputs compared: what
the longer one adds is the new turn's span, and an output that does not begin
with the one before shows that the template rewrites history.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

Message = dict[str, str]
Template = Callable[[list[Message]], str]

# A text that stands in for a turn's own, to find where a template puts it.
_PROBE = "\ue000"

TURN_SCHEMA = (
    "conv_id long, position long, role string, start long, formatted string, "
    "rewritten_chars long, loss_start long, loss_end long"
)


def escape(text: str) -> str:
    """Break up control strings: one more backslash goes between ``<`` and ``|``."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def marked_turns(messages: list[Message]) -> str:
    """The default template: every turn between ``<|im_start|>`` and ``<|im_end|>``."""
    return "".join(
        f"<|im_start|>{_one_line(escape(m['role']))}\n{escape(m['text'])}<|im_end|>\n" for m in messages
    )


def _one_line(role: str) -> str:
    return role.replace("%", "%25").replace("\n", "%0A")


def read_marked_turn(formatted: str) -> tuple[str, str]:
    """Role and text of one turn that ``marked_turns`` wrote."""
    role, _, text = formatted.removeprefix("<|im_start|>").removesuffix("<|im_end|>\n").partition("\n")
    return unescape(role.replace("%0A", "\n").replace("%25", "%")), unescape(text)


def format_conversations(
    turns: DataFrame,
    template: Template = marked_turns,
    learn_from: str = "assistant",
    restart_after: int | None = None,
) -> DataFrame:
    """One row per turn: its formatted span and the part a model should learn from.

    ``formatted`` is what the turn adds to the output and ``start`` its offset
    there; ``loss_start`` and ``loss_end`` bound the text of ``learn_from``
    turns within ``formatted``.  ``rewritten_chars`` counts characters of
    earlier output that the turn made the template change; it is 0 for
    templates that only append, and such a turn has no loss bounds otherwise.

    Turns are ordered by ``turn``, nulls first, ties by role and text, so
    repeated rows count as turns.  Null roles and texts are empty.  Rows of a
    conversation leave together and in order.

    A template may look at all turns, so each turn renders the conversation up
    to it, and memory and work per turn grow with its length.  For a template
    that is known to write every turn by itself, as the default one does,
    ``restart_after`` bounds both: once a prefix has so many turns, the next
    one starts at its last turn.
    """
    if restart_after is None and template is marked_turns:
        restart_after = 100
    ordered = (
        turns.select("conv_id", "turn", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
    )

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, prefix, before, position, offset = object(), [], "", 0, 0
        for batch in batches:
            rows = []
            for conv, role, text in zip(batch["conv_id"], batch["role"], batch["text"], strict=True):
                conv = None if pd.isna(conv) else int(conv)
                role, text = role or "", text or ""
                if conv != current:
                    current, prefix, before, position, offset = conv, [], "", 0, 0
                if restart_after and len(prefix) >= restart_after:
                    prefix = prefix[-1:]
                    before = template(prefix)
                prefix.append({"role": role, "text": text})
                output = template(prefix)
                same = len(before) if output.startswith(before) else len(os.path.commonprefix([before, output]))
                added, rewritten = output[same:], len(before) - same
                bounds = (None, None)
                if role == learn_from and not rewritten:
                    probed = template([*prefix[:-1], {"role": role, "text": _PROBE}])
                    at = probed.find(_PROBE, same)
                    if at >= 0:
                        bounds = (at - same, len(output) - same - (len(probed) - at - len(_PROBE)))
                offset -= rewritten
                rows.append((conv, position, role, offset, added, rewritten, *bounds))
                before, position, offset = output, position + 1, offset + len(added)
            yield _frame(rows, ("conv_id", "position", "role", "start", "formatted",
                                "rewritten_chars", "loss_start", "loss_end"))

    return ordered.mapInPandas(render, TURN_SCHEMA)


def _frame(rows: list[tuple], columns: tuple[str, ...]) -> pd.DataFrame:
    out = pd.DataFrame(rows, columns=list(columns))
    whole = [c for c in columns if c not in ("role", "formatted") and not c.endswith("sha256")]
    return out.astype({c: "Int64" for c in whole})


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, digests of what can be read back from its formatted turns.

    Takes the rows of ``format_conversations`` with the default template, in
    the order they come.  ``turns_sha256`` covers role, line feed, text, line
    feed of each turn; ``loss_sha256`` covers the texts to learn from, with
    nothing between them.  Conversations of any length take constant memory.
    """
    names = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_conv, state = None, None

        def row() -> tuple:
            n, turns, chars, loss, size = state
            return open_conv, n, turns.hexdigest(), chars, loss.hexdigest(), size

        for batch in batches:
            done = []
            for conv, piece, first, last in zip(
                batch["conv_id"], batch["formatted"], batch["loss_start"], batch["loss_end"], strict=True
            ):
                conv = None if pd.isna(conv) else int(conv)
                if state is None or conv != open_conv:
                    if state is not None:
                        done.append(row())
                    open_conv, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = read_marked_turn(piece)
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                if not pd.isna(first):
                    learned = unescape(piece[int(first):int(last)])
                    state[2] += len(learned)
                    state[3].update(learned.encode())
                state[4] += len(piece)
            yield _frame(done, names)
        if state is not None:
            yield _frame([row()], names)

    return formatted.mapInPandas(
        digest,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
