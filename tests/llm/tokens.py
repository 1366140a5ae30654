"""Reference encoders that call the tokenizer libraries directly on the full text."""

from __future__ import annotations

import struct
from collections.abc import Callable, Sequence
from functools import cache

import sentencepiece
import tokenizers

from barsmith.llm.tokenizing import TokenizerFile


@cache
def library_encoder(name: str) -> Callable[[str | None], list[int]]:
    content = TokenizerFile.read(name).content
    if name.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda text: processor.encode(text or "")
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def pack_token_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
