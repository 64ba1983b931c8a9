"""Count tokens per field or section of a document by tokenizing the full text once.

Tokenizing each section separately would split words at section boundaries, so the counts would differ from what a
model sees.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import run_start_mask, concat_ranges, chunk_texts
from starloom.llm.corpus import let
from starloom.llm.tokenizer import Encoder, broadcast_encoder

ATTRIBUTION_RULES = ("largest_overlap", "first", "proportional")

_COUNTS_SCHEMA = "doc_id long, section string, start long, end long, tokens double, crossing_tokens long, doc_tokens long"
_CHUNK_BYTES = 1 << 20


def count_section_tokens(
    docs: DataFrame,
    sections: Column,
    rule: str = "largest_overlap",
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Attribute each token of `text` to `sections`, an array of `name`, `start` and `end` in code points.

    `rule` assigns a token that overlaps several sections to the one containing most of its characters
    ("largest_overlap"; ties go to the earliest), to the earliest ("first"), or to each by its share of the characters
    ("proportional"). Sections may overlap or leave gaps. Tokens outside every section are counted in a row with null
    `section`, `start` and `end`, so a document's `tokens` always sum to its `doc_tokens`.

    Returns one row per section with `doc_id`, `section`, `start`, `end`, `tokens`, `crossing_tokens` (tokens that
    cross its boundary) and `doc_tokens`. Rows are processed independently with no shuffle, including duplicates and
    null ids. Null text is treated as empty, a section with a null bound has no tokens, and a document with no
    sections gets only the null row.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"The rule must be one of {', '.join(ATTRIBUTION_RULES)}.")
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    typed_sections = F.transform(
        sections,
        lambda section: _section(section["name"], section["start"], section["end"]),
    )

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_texts(batch["text"], _CHUNK_BYTES):
                yield _attribute_tokens(batch[chunk], get_encoder(), rule)

    return docs.select(
        F.col("doc_id").cast("long"), "text", typed_sections.alias("sections")
    ).mapInArrow(count_tokens, _COUNTS_SCHEMA)


def default_sections(text: Column) -> Column:
    """Split a text into three sections: `lead` (first sentence), `body` and `closing` (last line)."""
    text_or_empty = F.coalesce(text, F.lit(""))
    end = F.length(text_or_empty)

    def build_sections(lead_end: Column) -> Column:
        body_end = F.greatest(
            lead_end, end - F.length(F.substring_index(text_or_empty, "\n", -1))
        )
        bounds = {
            "lead": (F.lit(0), lead_end),
            "body": (lead_end, body_end),
            "closing": (body_end, end),
        }
        return F.array(*(_section(F.lit(name), *span) for name, span in bounds.items()))

    return let(
        F.length(F.regexp_extract(text_or_empty, r"\A[^.!?\n]*[.!?]*\s*", 0)),
        build_sections,
    )


def join_fields(
    docs: DataFrame, fields: Sequence[str], separator: str = "\n\n"
) -> DataFrame:
    """Join `fields` with `separator` into `text` and set `sections` to their offsets. Nulls are treated as empty."""
    values = [F.coalesce(field, F.lit("")) for field in fields]
    sections, start = [], F.lit(0)
    for field, value in zip(fields, values):
        sections.append(_section(F.lit(field), start, start + F.length(value)))
        start = start + F.length(value) + len(separator)
    return docs.withColumns(
        {"text": F.concat_ws(separator, *values), "sections": F.array(*sections)}
    )


def _section(name: Column, start: Column, end: Column) -> Column:
    return F.struct(
        name.cast("string").alias("name"),
        start.cast("long").alias("start"),
        end.cast("long").alias("end"),
    )


def _attribute_tokens(
    docs: pa.RecordBatch, encoder: Encoder, rule: str
) -> pa.RecordBatch:
    token_start, token_end, doc_offsets = encoder.character_spans(docs["text"])
    doc_tokens = np.diff(doc_offsets)
    sections = docs["sections"].flatten()
    section_counts = docs["sections"].value_lengths().fill_null(0).to_numpy()
    token_doc, section_doc = (
        np.repeat(np.arange(len(docs)), counts)
        for counts in (doc_tokens, section_counts)
    )

    # Pack the document index into the high 32 bits of each offset so spans from different documents never overlap.
    max_offset = (1 << 32) - 1
    token_start = token_start + (token_doc << 32)
    token_end = token_end + (token_doc << 32)
    start = sections.field("start").fill_null(max_offset).to_numpy().clip(
        0, max_offset
    ) + (section_doc << 32)
    end = sections.field("end").fill_null(0).to_numpy().clip(0, max_offset) + (
        section_doc << 32
    )

    first_token = np.searchsorted(token_end, start, "right")
    tokens_per_section = np.where(
        start < end, np.searchsorted(token_start, end) - first_token, 0
    )
    section_idx = np.repeat(np.arange(len(start)), tokens_per_section)
    token_idx = concat_ranges(first_token, tokens_per_section)
    overlap = np.minimum(token_end[token_idx], end[section_idx]) - np.maximum(
        token_start[token_idx], start[section_idx]
    )
    is_crossing = overlap < (token_end - token_start)[token_idx]

    sections_per_token = np.bincount(token_idx, minlength=len(token_doc))
    share = np.ones(len(token_idx))
    is_shared = sections_per_token[token_idx] > 1
    share[is_shared] = _compute_token_shares(
        token_idx[is_shared], overlap[is_shared], start[section_idx[is_shared]], rule
    )
    unassigned_counts = np.bincount(
        token_doc[sections_per_token == 0], minlength=len(docs)
    )
    null_row_docs = np.flatnonzero((unassigned_counts > 0) | (section_counts == 0))

    def pad_with_nulls(field: str) -> pa.Array:
        return pa.concat_arrays(
            [
                sections.field(field),
                pa.nulls(len(null_row_docs), sections.field(field).type),
            ]
        )

    doc_idx = np.concatenate([section_doc, null_row_docs])
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "section": pad_with_nulls("name"),
            "start": pad_with_nulls("start"),
            "end": pad_with_nulls("end"),
            "tokens": np.concatenate(
                [
                    np.bincount(section_idx, share, len(start)),
                    unassigned_counts[null_row_docs],
                ],
                dtype=float,
            ),
            "crossing_tokens": np.bincount(
                section_idx[is_crossing], minlength=len(doc_idx)
            ),
            "doc_tokens": doc_tokens[doc_idx],
        }
    )


def _compute_token_shares(
    token_idx: np.ndarray, overlap: np.ndarray, section_start: np.ndarray, rule: str
) -> np.ndarray:
    """Return the fraction of the token attributed to each (token, section) pair, for tokens in multiple sections."""
    if rule == "proportional":
        weight = np.maximum(overlap, 1)
        return weight / np.bincount(token_idx, weight)[token_idx]
    priority_order = np.lexsort(
        (section_start, -overlap, token_idx)
        if rule == "largest_overlap"
        else (section_start, token_idx)
    )
    share = np.zeros(len(token_idx))
    share[priority_order] = run_start_mask(token_idx[priority_order])
    return share
