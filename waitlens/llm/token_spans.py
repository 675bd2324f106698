"""Compute token end offsets in bytes for byte-level BPE and SentencePiece tokenizers.

Both libraries report spans in whole characters, so they give no boundary between tokens that share a character. The
reported spans provide the coarse boundaries, and the remaining ones are derived from the decoded token lengths.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from waitlens.llm.vocabularies import get_byte_level_vocab, get_piece_vocab

# Per token: its id, the end byte offset of its reported span, and whether that offset is the token's exact end.
CoarseSpans = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass
class ByteLevelSpans:
    """Wrapper for a byte-level BPE tokenizer from the `tokenizers` library. `entries` maps token ids to bytes."""

    definition: str
    entries: pa.Array
    stops_at_spaces: bool

    @classmethod
    def from_file(cls, path: str | Path) -> ByteLevelSpans:
        """Load a tokenizer JSON file. Its content is sent to tasks, so executors don't need access to the file."""
        # A post-processor could trim the spans, and truncation or padding would change the tokens.
        config = json.loads(Path(path).read_bytes()) | {
            "post_processor": None,
            "truncation": None,
            "padding": None,
        }
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_plain = not config["normalizer"] and all(
            token["special"] for token in config["added_tokens"]
        )
        splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        definition = json.dumps(config)
        return cls(
            definition,
            pa.array(get_byte_level_vocab(Tokenizer.from_str(definition))),
            is_plain and splits_words,
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def coarse(self, text: np.ndarray) -> CoarseSpans:
        """Tokenize UTF-8 bytes. If a token ends mid-character, its span overlaps the next token's span."""
        encoding = self._tokenizer.encode(
            text.tobytes().decode(), add_special_tokens=False
        )
        starts, ends = (
            np.fromiter(chain.from_iterable(encoding.offsets), np.int64)
            .reshape(-1, 2)
            .T
        )
        char_to_byte = np.append(np.flatnonzero(text & 0xC0 != 0x80), len(text))
        return (
            np.array(encoding.ids, np.int32),
            char_to_byte[ends],
            ends <= np.append(starts[1:], ends[-1:]),
        )


@dataclass
class PieceSpans:
    """Wrapper for a SentencePiece model that adds its own leading space. `entries` maps token ids to bytes."""

    definition: bytes
    entries: pa.Array
    stops_at_spaces: bool

    @classmethod
    def from_file(cls, path: str | Path) -> PieceSpans:
        """Load a model file. Its content is sent to tasks, so executors don't need access to the file."""
        definition = Path(path).read_bytes()
        vocab = get_piece_vocab(SentencePieceProcessor(model_proto=definition))
        return cls(
            definition,
            pa.array(vocab),
            not any(b" " in piece.lstrip(b" ") for piece in vocab),
        )

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.definition)

    def coarse(self, text: np.ndarray) -> CoarseSpans:
        """Tokenize UTF-8 bytes that start with a space. Only a character's last byte-fallback token has a span."""
        pieces = self._processor.encode_as_proto(text[1:].tobytes().decode()).pieces
        ids, ends = (
            np.fromiter(
                chain.from_iterable(map(attrgetter("id", "end"), pieces)), np.int64
            )
            .reshape(-1, 2)
            .T
        )
        return ids.astype(np.int32), ends + 1, np.diff(ends, prepend=0) > 0


Spans = ByteLevelSpans | PieceSpans


def encode_with_end_offsets(
    tokenizer: Spans, data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode the texts delimited by `offsets`. Return the concatenated token ids and their end offsets in `data`."""
    encodings = [tokenizer.coarse(text) for text in np.split(data, offsets[1:-1])]
    ids, coarse_ends, is_exact = map(np.concatenate, zip(*encodings))
    coarse_ends += np.repeat(
        offsets[:-1], [len(token_ids) for token_ids, _, _ in encodings]
    )
    decoded_ends = np.cumsum(
        pc.binary_length(tokenizer.entries).to_numpy()[ids], dtype=np.int64
    )
    last_exact = np.maximum.accumulate(np.where(is_exact, np.arange(len(ids)), -1))
    return ids, decoded_ends + np.append(coarse_ends - decoded_ends, 0)[last_exact]
