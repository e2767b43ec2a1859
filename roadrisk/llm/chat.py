r"""Chat formatting: normalize mixed-layout records to turns, then render text with a loss mask.

A turn is rendered as ``<|im_start|>role\ntext<|im_end|>\n``. Within a role or text, backslashes
are doubled and ``<|`` is escaped as ``<\|``, so content cannot inject control tokens and parsing
restores it exactly.

A null role or text is treated as empty. Records are ordered by position, nulls last, with ties
broken by their turns. Duplicates are kept. Rows with a null ``conv_id`` form one conversation.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from roadrisk.llm.batches import map_rows
from roadrisk.llm.chat_layouts import (
    LAYOUTS,
    ChatLayout,
    Turn,
    choose_layout,
    field_paths,
    fingerprint,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
LOSS_ROLE = "assistant"
_ESCAPE_PATTERN = re.compile(r"\\(.)")


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(
        lambda match: "\n" if match[1] == "n" else match[1], text
    )


def parse_turns(formatted: str) -> list[Turn]:
    """Parse formatted text back into its original turns."""
    blocks = (
        block.removeprefix(TURN_START) for block in formatted.split(TURN_END)[:-1]
    )
    return [tuple(map(unescape, block.split("\n", 1))) for block in blocks]


def _normalize_records(
    layouts: Sequence[ChatLayout], rows: Iterator[dict]
) -> Iterator[tuple]:
    @lru_cache(maxsize=4096)
    def detect_layout(paths: frozenset[str]) -> tuple[str, ChatLayout | None]:
        return fingerprint(paths), choose_layout(paths, layouts)

    for row in rows:
        try:
            record = json.loads(row["record"] or "null")
            schema_fingerprint, layout = detect_layout(frozenset(field_paths(record)))
        except (ValueError, RecursionError):
            schema_fingerprint, layout = None, None
        normalized = (layout.name, layout.turns(record)) if layout else (None, [])
        yield row["conv_id"], row["position"], schema_fingerprint, *normalized


def normalize_turns(
    records_df: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Parse each JSON ``record``, at ``position`` in conversation ``conv_id``, into turns.

    A record may contain one turn or a whole conversation. The result has one row per record:
    ``conv_id``, ``position``, ``fingerprint``, ``layout`` and ``turns``. Records that match no
    layout have a null layout and no turns, so counting them by fingerprint shows which mappings
    are missing. Invalid JSON also has a null fingerprint.
    """
    key_cols = (col(name).cast("bigint") for name in ("conv_id", "position"))
    return map_rows(
        records_df.select(*key_cols, "record"),
        partial(_normalize_records, layouts),
        "conv_id bigint, position bigint, fingerprint string, layout string, "
        "turns array<struct<role: string, text: string>>",
    )


def _render_parts(turns: Iterable[dict], part_chars: int) -> Iterator[tuple[str, list]]:
    rendered_turns, loss_spans, offset = [], [], 0
    for turn in turns:
        if offset >= part_chars:
            yield "".join(rendered_turns), loss_spans
            rendered_turns, loss_spans, offset = [], [], 0
        role = escape(turn["role"] or "").replace("\n", "\\n")
        header = f"{TURN_START}{role}\n"
        body = escape(turn["text"] or "")
        if role == LOSS_ROLE:
            loss_spans.append((offset + len(header), offset + len(header) + len(body)))
        rendered_turns.append(f"{header}{body}{TURN_END}")
        offset += len(rendered_turns[-1])
    yield "".join(rendered_turns), loss_spans


def _render_conversations(part_chars: int, rows: Iterator[dict]) -> Iterator[tuple]:
    for key, records in groupby(rows, itemgetter("conv_id", "section")):
        turns = (turn for record in records for turn in record["turns"] or ())
        for part, rendered in enumerate(_render_parts(turns, part_chars)):
            yield *key, part, *rendered


def format_conversations(
    turns_df: DataFrame, section_records: int = 1024, part_chars: int = 1 << 22
) -> DataFrame:
    """Render canonical turns as ``conv_id``, ``section``, ``part``, ``text`` and ``loss_spans``.

    Loss spans are half-open code point ranges covering each assistant text. A typical conversation
    produces one row. Large ones are partitioned across tasks in sections of ``section_records``
    positions, null section last. A section starts a new part after ``part_chars`` characters.
    """
    section_col = expr(f"position div {int(section_records)}").alias("section")
    sorted_df = (
        turns_df.select("conv_id", section_col, "position", "turns")
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", "position", "turns")
    )
    return map_rows(
        sorted_df,
        partial(_render_conversations, part_chars),
        "conv_id bigint, section bigint, part int, text string, "
        "loss_spans array<struct<start: int, end: int>>",
    )
