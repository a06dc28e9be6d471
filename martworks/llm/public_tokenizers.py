"""Common interface for SentencePiece, Hugging Face and tiktoken vocabulary files."""

from __future__ import annotations

import base64
from collections.abc import Callable
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import tiktoken
import tokenizers

from martworks.llm.arrays import RaggedArray
from martworks.llm.texts import TextBatch
from martworks.llm.token_counts import BpeEncoder
from martworks.llm.vocabulary import resolve_tokenizer_path

# Pre-tokenization regex for tiktoken rank files, which don't store their own.
RANK_FILE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class PublicTokenizer(NamedTuple):
    """A loaded tokenizer. ``is_fallback`` flags the byte-fallback ids used for out-of-vocabulary characters."""

    encode: Callable[[TextBatch], RaggedArray]
    is_fallback: np.ndarray


def load_tokenizer(model: str, pattern: str = RANK_FILE_PATTERN) -> PublicTokenizer:
    """Load a ``.json``, ``.tiktoken`` or SentencePiece BPE file. Special tokens in the input encode as plain text."""
    path = Path(resolve_tokenizer_path(model))
    if path.suffix == ".json":
        tokenizer = tokenizers.Tokenizer.from_file(str(path))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        decoded_tokens = [
            tokenizer.decode([token_id])
            for token_id in range(tokenizer.get_vocab_size())
        ]
        return PublicTokenizer(
            partial(_encode_with_tokenizers, tokenizer),
            _partial_char_mask(decoded_tokens),
        )
    if path.suffix == ".tiktoken":
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, path.read_bytes().splitlines())
        }
        encoding = tiktoken.Encoding(
            path.stem, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        token_by_rank = {
            rank: token.decode(errors="replace") for token, rank in ranks.items()
        }
        decoded_tokens = [
            token_by_rank.get(rank, "") for rank in range(encoding.n_vocab)
        ]
        return PublicTokenizer(
            partial(_encode_with_tiktoken, encoding), _partial_char_mask(decoded_tokens)
        )
    encoder = BpeEncoder(model)
    is_fallback = encoder.vocabulary.is_byte.copy()
    # These models encode even line breaks and tabs as bytes. Exclude them, as they say nothing about the text.
    is_fallback[encoder.vocabulary.byte_symbols[list(b"\t\n\r")]] = False
    return PublicTokenizer(encoder.encode, is_fallback)


def _partial_char_mask(decoded_tokens: list[str]) -> np.ndarray:
    return np.array(["\N{REPLACEMENT CHARACTER}" in text for text in decoded_tokens])


def _encode_with_tokenizers(
    tokenizer: tokenizers.Tokenizer, texts: TextBatch
) -> RaggedArray:
    tokenizer.encode_special_tokens = True
    encoded = (
        tokenizer.encode(text, add_special_tokens=False)
        for text in texts.array.to_pylist()
    )
    return RaggedArray.from_rows(
        [np.array(encoding.ids, np.int32) for encoding in encoded]
    )


def _encode_with_tiktoken(encoding: tiktoken.Encoding, texts: TextBatch) -> RaggedArray:
    return RaggedArray.from_rows(
        [
            np.array(encoding.encode_ordinary(text), np.int32)
            for text in texts.array.to_pylist()
        ]
    )
