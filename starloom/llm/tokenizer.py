"""Tokenize text on Spark executors using a Hugging Face `tokenizers` vocabulary file."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

from starloom.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    lengths_to_offsets,
    chunk_texts,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
CHUNK_BYTES = 2 << 20
# Split pattern of the byte-level pre-tokenizer.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class Encoder:
    """Encoder for any vocabulary, with no truncation, padding or added special tokens. Treats null as empty text."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and the offsets that delimit each text's IDs."""
        ids = [encoding.ids for encoding in self._encodings(texts)]
        return np.fromiter(chain.from_iterable(ids), "<u4"), lengths_to_offsets(
            list(map(len, ids))
        )

    def character_spans(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's start and end within its text, and the offsets that delimit each text's tokens.

        Positions are in code points. A token that contains part of a multi-byte character spans the whole character.
        """
        spans = [encoding.offsets for encoding in self._encodings(texts)]
        starts, ends = (
            np.array(list(chain.from_iterable(spans)), np.int64).reshape(-1, 2).T
        )
        return starts, ends, lengths_to_offsets(list(map(len, spans)))

    def _encodings(self, texts: pa.Array) -> Iterator[Encoding]:
        return (
            self._tokenizer.encode(text or "", add_special_tokens=False)
            for text in texts.to_pylist()
        )


class ByteLevelEncoder(Encoder):
    """Fast path for plain byte-level BPE that returns the same results as `Encoder`, several times faster.

    These vocabularies never merge across the start of whitespace, so each distinct word is encoded only once.
    """

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int]) -> None:
        self._merger = tiktoken.Encoding(
            "",
            pat_str=BYTE_LEVEL_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special,
        )
        tokens = ranks | {
            token.encode(): token_id for token, token_id in special.items()
        }
        self._token_bytes = np.zeros(max(tokens.values()) + 1, np.int32)
        self._token_bytes[list(tokens.values())] = list(map(len, tokens))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = to_byte_buffer(texts)
        is_word_start = _safe_split_mask(data)
        is_word_start[offsets] = True
        split_offsets = np.flatnonzero(is_word_start)
        words = to_binary_array(data, split_offsets).dictionary_encode()
        id_bytes, word_offsets = to_byte_buffer(
            self._encode_each(words.dictionary).take(words.indices)
        )
        return (
            id_bytes.view("<u4"),
            word_offsets[np.searchsorted(split_offsets, offsets)] // 4,
        )

    def character_spans(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, id_offsets = self.encode(texts)
        data, offsets = to_byte_buffer(texts)
        char_offsets = lengths_to_offsets((data & 0xC0) != 0x80)
        byte_offsets = lengths_to_offsets(self._token_bytes[ids])
        text_starts = np.repeat(char_offsets[offsets[:-1]], np.diff(id_offsets))
        return (
            char_offsets[byte_offsets[:-1] + 1] - 1 - text_starts,
            char_offsets[byte_offsets[1:]] - text_starts,
            id_offsets,
        )

    def _encode_each(self, words: pa.Array) -> pa.Array:
        """Return each word's token IDs, batching adjacent words wherever tiktoken will split at the same boundary."""
        data, offsets = to_byte_buffer(words)
        raw_bytes = data.tobytes()
        batch_offsets = offsets[~_safe_split_mask(data)[offsets]].tolist()
        batches = (
            raw_bytes[start:end].decode()
            for start, end in zip(batch_offsets, batch_offsets[1:])
        )
        batch_ids = [
            self._merger.encode_to_numpy(batch, allowed_special="all")
            for batch in batches
        ]
        ids = np.concatenate([np.empty(0, "<u4"), *batch_ids])
        return to_binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where a space or line feed follows a known non-whitespace character."""
    is_non_whitespace = (data > 0x20) & (data < 0x7F)
    # Two-byte characters from U+00C0 onward are never whitespace.
    is_non_whitespace[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    mask = np.zeros(len(data) + 1, bool)
    mask[1:-1] = is_non_whitespace[:-1] & ((data[1:] == 0x20) | (data[1:] == 0x0A))
    return mask


def _extract_bpe_ranks(definition: str) -> dict | None:
    """Return `ByteLevelEncoder` arguments, or None unless rank-based merging is guaranteed to give the same token IDs.

    The guarantee holds when IDs increase in merge order and every token's bytes merge back into that same token.
    """
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = [
        config["normalizer"],
        (config["post_processor"] or {}).get("trim_offsets"),
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ),
        *(
            token[name]
            for token in added_tokens
            for name in ("lstrip", "rstrip", "single_word")
        ),
        *(token["content"].split() != [token["content"]] for token in added_tokens),
    ]
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or "merges" not in model
        or any(unsupported_options)
    ):
        return None
    special = {token["content"]: token["id"] for token in added_tokens}
    vocabulary = {
        token: token_id
        for token, token_id in model["vocab"].items()
        if token not in special
    }
    merge_ids = [vocabulary["".join(pair).replace(" ", "")] for pair in model["merges"]]
    bpe_model = Tokenizer.from_str(definition).model
    if merge_ids != sorted(merge_ids) or any(
        len(bpe_model.tokenize(token)) != 1 for token in vocabulary
    ):
        return None
    # Byte-level BPE maps printable bytes to themselves, and space and non-printable bytes to code points from 256 up.
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(remapped_bytes, 256))
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in vocabulary.items()
    }
    return {"ranks": ranks, "special": special}


def broadcast_encoder(
    spark: SparkSession, path: str | None = None
) -> Callable[[], Encoder]:
    """Broadcast the tokenizer and return a function that lazily builds and caches one encoder per Python worker.

    The file is read on the driver and defaults to `byte_bpe_50k.json` in $TOKENIZER_DIR.
    """
    tokenizer_file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return _broadcast_definition(
        spark.sparkContext, tokenizer_file.read_text(encoding="utf-8")
    )


@lru_cache(maxsize=4)
def _broadcast_definition(
    context: SparkContext, definition: str
) -> Callable[[], Encoder]:
    bpe_kwargs = _extract_bpe_ranks(definition)
    encoder_cls = ByteLevelEncoder if bpe_kwargs else Encoder
    broadcast_state = context.broadcast(
        {"arguments": bpe_kwargs or {"definition": definition}}
    )

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = encoder_cls(
                **broadcast_state.value["arguments"]
            )
        return broadcast_state.value["encoder"]

    return get_encoder


def token_count(
    spark: SparkSession, text: Column, tokenizer_path: str | None = None
) -> Column:
    """Return the number of tokens in the untruncated text, or 0 for null."""
    get_encoder = broadcast_encoder(spark, tokenizer_path)

    @F.arrow_udf("long")
    def count_tokens(texts: pa.Array) -> pa.Array:
        counts = [
            np.diff(get_encoder().encode(texts[chunk])[1])
            for chunk in chunk_texts(texts, CHUNK_BYTES)
        ]
        return pa.array(np.concatenate(counts))

    return count_tokens(text)
