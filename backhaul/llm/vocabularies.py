"""Tokenizers whose tokens stand for bytes, and encoding many words with them at once."""

from __future__ import annotations

import json
import os
from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

# Byte-level vocabularies write these bytes as themselves, and the others as the characters from U+0100 on.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_WORDS_PER_CALL = 32


@dataclass(frozen=True)
class Vocabulary(ABC):
    """The content of a tokenizer's file, which travels with the tasks. Special tokens are plain text to it."""

    model: bytes

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        return cls(Path(path).read_bytes())

    @abstractmethod
    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of texts that hold a space and then at least one more character."""

    @abstractmethod
    def spell(self) -> list[bytes]:
        """The bytes of every id."""

    @cached_property
    def tokens(self) -> pa.BinaryArray:
        return pa.array(self.spell(), pa.binary())

    @cached_property
    def keeps_words_apart(self) -> bool:
        """Whether no token reaches across a word break, so that a word's ids don't depend on its neighbours."""
        return not len(find_word_breaks(b"\n\n\n".join(self.tokens.to_pylist())))

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """The ids of each word with its leading space; null if their bytes don't spell it.

        Words are strung together, which saves most calls. Those of a string that comes back changed are
        encoded again one by one.
        """
        joined = b"".join(words.to_pylist())
        ends = np.cumsum(pc.binary_length(words).to_numpy())
        cut_after = ~_is_word_end(np.frombuffer(joined, np.uint8), ends) | (
            not self.keeps_words_apart
        )
        cut_after[::-_WORDS_PER_CALL] = True
        while True:
            strings = [
                joined[start:stop]
                for start, stop in pairwise([0, *ends[cut_after].tolist()])
            ]
            ids = pa.array(
                self.encode([string.decode() for string in strings]),
                pa.list_(pa.int32()),
            )
            spelt = pc.binary_join(
                pa.ListArray.from_arrays(ids.offsets, self.tokens.take(ids.values)),
                pa.scalar(b""),
            )
            faithful = pc.equal(spelt, pa.array(strings, pa.binary())).to_numpy(
                zero_copy_only=False
            )
            changed = ~faithful[np.cumsum(cut_after) - cut_after]
            if cut_after[changed].all():
                break
            cut_after |= changed
        kept = ids.filter(faithful).flatten()
        word_ends = np.cumsum(np.diff(ends, prepend=0) * ~changed)
        offsets = np.append(
            0, np.searchsorted(self.token_ends(kept.to_numpy()), word_ends, "right")
        )
        return pa.ListArray.from_arrays(offsets, kept, mask=pa.array(changed))

    def token_ends(self, ids: np.ndarray) -> np.ndarray:
        """The byte offset at which each of a sequence of tokens ends."""
        return np.cumsum(pc.binary_length(self.tokens).to_numpy()[ids])


class ByteLevelVocabulary(Vocabulary):
    """A byte-level BPE in the JSON format of the `tokenizers` package."""

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def spell(self) -> list[bytes]:
        hidden = dict(enumerate(sorted(set(range(256)) - set(_VISIBLE_BYTES)), 0x100))
        entries = {
            number: entry
            for entry, number in json.loads(self.model)["model"]["vocab"].items()
        }
        return [
            entries.get(n, "").translate(hidden).encode("latin-1", "replace")
            for n in range(max(entries) + 1)
        ]

    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer:
        # A task has one core, and the package would start a thread for each of the machine's.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self.model)
        tokenizer.encode_special_tokens = True
        return tokenizer


class SentencePieceVocabulary(Vocabulary):
    """A SentencePiece model that puts a space before each text by itself."""

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._processor.encode([text[1:] for text in texts], num_threads=1)

    def spell(self) -> list[bytes]:
        pieces = self._processor.id_to_piece(list(range(len(self._processor))))
        return [
            (
                bytes.fromhex(piece[3:-1])
                if self._processor.is_byte(number)
                else piece.replace(_SPACE_MARK, " ").encode()
            )
            for number, piece in enumerate(pieces)
        ]

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)


def find_word_breaks(text: bytes) -> np.ndarray:
    """The offsets of the spaces in UTF-8 text that follow a character which is surely no white space."""
    data = np.frombuffer(text, np.uint8)
    spaces = 1 + np.flatnonzero(data[1:] == ord(" "))
    return spaces[_is_word_end(data, spaces)]


def _is_word_end(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Beyond ASCII, all white space starts with the byte C2, E1, E2 or E3."""
    last, second_last, third_last = (
        data.take(ends - back, mode="clip") for back in (1, 2, 3)
    )
    return (
        (last > ord(" "))
        & (second_last != 0xC2)
        & ((third_last < 0xE1) | (third_last > 0xE3))
    )
