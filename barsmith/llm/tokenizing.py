"""A common tokenizer interface: split texts into pre-tokens that no token crosses, then encode each separately.

Words repeat so often that encoding each distinct pre-token once is many times faster than encoding the full
texts. If no safe split points are known for a tokenizer, each text is treated as a single pre-token, so the ids
always match those of the underlying library.
"""

from __future__ import annotations

import os
import re
from abc import ABC, abstractmethod
from array import array
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from barsmith.llm.tasks import from_binary, to_binary
from barsmith.llm.words import Words, split_words

TOKEN_ID_DTYPE = np.dtype("<u4")
CACHED_WORDS, LONGEST_CACHED_WORD = 500_000, 32
SPACE_MARK = "▁"
# Latin-1 letters, which Unicode normalization never combines with each other, and common trailing punctuation.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
TRAILING_MARKS = '.,;:!?")]*#$%&'
PLAIN_WORD_PATTERN = re.compile(f"([{LETTERS}]+)([{re.escape(TRAILING_MARKS)}]*)")
# Covers whitespace in every position: next to letters, digits, marks and out-of-vocabulary characters.
PROBE_TEXT = (
    "  It's  a\ttest,\r\n of 12 ﬁne\v́ ΟΔΟΣ\f!? \U0010fffd\n\n\U0010fffd  end. "
)


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a ``tokenizers`` ``.json`` or SentencePiece ``.model`` file, serialized with the tasks."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> TokenizerFile:
        """Read a tokenizer file from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
        if path.suffix not in (".json", ".model"):
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
        return cls(path.suffix, path.read_bytes())


@lru_cache(maxsize=1)
def load_tokenizer(file: TokenizerFile) -> Tokenizer:
    """Load a tokenizer. Each worker reuses its most recent tokenizer and word cache across tasks."""
    return (
        JsonTokenizer(file.content)
        if file.suffix == ".json"
        else PieceTokenizer(file.content)
    )


class Tokenizer(ABC):
    """Base tokenizer without BOS/EOS tokens, padding or truncation. Special tokens in text follow library defaults."""

    def __init__(self):
        self._known: dict[str, bytes] = {}

    @abstractmethod
    def pre_tokens(self, texts: pa.Array) -> Words:
        """Split non-null texts into pre-tokens whose concatenated ids equal the ids of the full text."""

    @abstractmethod
    def ids_of(self, pre_token: str) -> list[int]:
        """Encode one pre-token."""

    def piece_counts(self, pre_tokens: list[str]) -> list[int]:
        """Return the number of token ids for each pre-token."""
        return [len(self.ids_of(pre_token)) for pre_token in pre_tokens]

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the offsets of the texts."""
        words = self.pre_tokens(texts)
        get_cached = self._known.get
        packed = [
            get_cached(word) or self._learn(word)
            for word in words.vocabulary.to_numpy(zero_copy_only=False)
        ]
        ids, word_offsets = from_binary(
            pa.array(packed, pa.binary()).take(words.codes), np.uintc
        )
        offsets = word_offsets[words.offsets]
        return np.insert(ids, offsets[1:], end_id).astype(
            TOKEN_ID_DTYPE, copy=False
        ), offsets + np.arange(len(offsets))

    def _learn(self, word: str) -> bytes:
        return self._remember(word, self.ids_of(word))

    def _remember(self, word: str, ids: list[int]) -> bytes:
        """Pack the ids and cache them if within limits. Frequent words appear early, so no eviction is needed."""
        packed = array("I", ids).tobytes()
        if len(self._known) < CACHED_WORDS and len(word) <= LONGEST_CACHED_WORD:
            self._known[word] = packed
        return packed


class JsonTokenizer(Tokenizer):
    """Wraps ``tokenizers``. Splits into words if the tokenizer drops whitespace and no added token contains any.

    Normalization and pre-tokenization cost more than the merges. So if words matching ``PLAIN_WORD_PATTERN`` encode
    as their lowercased letters followed by their punctuation, a fast path passes the letters directly to the model.
    """

    def __init__(self, content: bytes):
        super().__init__()
        self._library = library = tokenizers.Tokenizer.from_buffer(content)
        library.no_truncation()
        library.no_padding()
        added_tokens = [
            token.content for token in library.get_added_tokens_decoder().values()
        ]
        per_word_ids = [
            token_id for word in PROBE_TEXT.split() for token_id in self.ids_of(word)
        ]
        self._by_word = per_word_ids == self.ids_of(PROBE_TEXT) and not re.search(
            r"\s", "".join(added_tokens)
        )
        self._merge = library.model.tokenize
        has_added_token_conflict = any(
            PLAIN_WORD_PATTERN.fullmatch(f"a{token}") for token in added_tokens
        )
        self._spellings = (
            self._spell_letters()
            if self._by_word and not has_added_token_conflict
            else None
        )

    def pre_tokens(self, texts: pa.Array) -> Words:
        return split_words(texts) if self._by_word else _as_single_pre_tokens(texts)

    def ids_of(self, pre_token: str) -> list[int]:
        return self._library.encode(pre_token, add_special_tokens=False).ids

    def _learn(self, word: str) -> bytes:
        if not (word_match := self._spellings and PLAIN_WORD_PATTERN.fullmatch(word)):
            return super()._learn(word)
        letters = word_match[1].lower()
        punctuation = word_match[2]
        if not (packed := self._known.get(letters)):
            packed = self._remember(
                letters,
                [token.id for token in self._merge(letters.translate(self._spellings))],
            )
        return (
            packed + (self._known.get(punctuation) or super()._learn(punctuation))
            if punctuation
            else packed
        )

    def _spell_letters(self) -> dict[int, str] | None:
        """Map letters to their normalized forms. Return None if any letter or punctuation breaks the fast path."""
        normalizer = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer
        if normalizer is None or pre_tokenizer is None:
            return None

        def preprocess(word: str) -> list[str]:
            return [
                part
                for part, _ in pre_tokenizer.pre_tokenize_str(
                    normalizer.normalize_str(word)
                )
            ]

        alphabet = "".join(filter(PLAIN_WORD_PATTERN.fullmatch, map(chr, range(256))))
        char_map = {
            ord(letter): "".join(preprocess(letter)) for letter in alphabet.lower()
        }
        normalized = alphabet.lower().translate(char_map)
        return (
            char_map
            if all(
                preprocess(alphabet + mark) == [normalized, *preprocess(mark)]
                for mark in TRAILING_MARKS
            )
            else None
        )


class PieceTokenizer(Tokenizer):
    """Wraps SentencePiece. Splits at space runs and newlines if the model preserves text and no piece spans them."""

    def __init__(self, content: bytes):
        super().__init__()
        self._library = library = sentencepiece.SentencePieceProcessor(
            model_proto=content
        )
        pieces = library.id_to_piece(list(range(library.get_piece_size())))
        self._line_break = library.encode("\n")
        self._by_word = (
            library.normalize(PROBE_TEXT) == f" {PROBE_TEXT}".replace(" ", SPACE_MARK)
            and library.is_byte(self._line_break[-1])
            and not any(
                "\n" in piece or SPACE_MARK in piece.lstrip(SPACE_MARK)
                for piece in pieces
            )
        )

    def pre_tokens(self, texts: pa.Array) -> Words:
        if not self._by_word:
            return _as_single_pre_tokens(texts)
        # SentencePiece treats its whitespace marker as a space and prepends one to every non-empty text.
        prefixed = pc.utf8_replace_slice(
            pc.replace_substring(texts, SPACE_MARK, " "), 0, 0, " "
        )
        text_bytes, offsets = from_binary(
            pc.if_else(pc.equal(texts, ""), texts, prefixed), np.uint8
        )
        is_space = text_bytes == ord(" ")
        is_newline = text_bytes == ord("\n")
        is_boundary = np.zeros(len(text_bytes) + 1, bool)
        is_boundary[1:-1] = (
            (is_space[1:] & ~is_space[:-1]) | is_newline[1:] | is_newline[:-1]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return Words.of(
            to_binary(text_bytes, boundaries).view(pa.string()),
            np.searchsorted(boundaries, offsets),
        )

    def ids_of(self, pre_token: str) -> list[int]:
        if not self._by_word:
            return self._library.encode(pre_token)
        # Prepend a newline to absorb SentencePiece's dummy prefix space, then drop their ids.
        return self._library.encode(f"\n{pre_token}")[len(self._line_break) :]

    def piece_counts(self, pre_tokens: list[str]) -> list[int]:
        if not self._by_word:
            return super().piece_counts(pre_tokens)
        encoded = self._library.encode(
            [f"\n{pre_token}" for pre_token in pre_tokens], num_threads=1
        )
        return [len(ids) - len(self._line_break) for ids in encoded]


def _as_single_pre_tokens(texts: pa.Array) -> Words:
    return Words.of(texts, np.arange(len(texts) + 1))
