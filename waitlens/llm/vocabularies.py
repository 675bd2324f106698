"""Token-ID-to-bytes vocabularies for public tokenizers."""

from __future__ import annotations

import os
from pathlib import Path

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"


def get_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path to `filename` in `directory`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / filename


def get_byte_level_vocab(tokenizer: Tokenizer) -> list[bytes]:
    """Return the bytes for each byte-level BPE token ID. Non-printable bytes are encoded as code points from U+0100."""
    printable_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    codepoint_to_byte = dict(
        enumerate(sorted(set(range(0x100)) - set(printable_bytes)), start=0x100)
    )
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(tokenizer.get_vocab_size())
    )
    return [
        token.translate(codepoint_to_byte).encode("latin-1", "ignore")
        for token in tokens
    ]


def get_piece_vocab(processor: SentencePieceProcessor) -> list[bytes]:
    """Return the bytes for each SentencePiece token ID.

    U+2581 decodes to a space, <0xHH> to a single byte, and special tokens to empty bytes.
    """

    def decode_token(token_id: int) -> bytes:
        piece = processor.id_to_piece(token_id)
        if processor.is_control(token_id) or processor.is_unknown(token_id):
            return b""
        return (
            bytes.fromhex(piece[3:5])
            if processor.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    return [decode_token(token_id) for token_id in range(len(processor))]
