"""Fast, exact token ids from a byte-level BPE tokenizer file.

Such tokenizers cut a text into pre-tokens before they merge anything, and a single space or
line feed between two other characters always starts a new one.  So words can be encoded on
their own, each with the character before it.  Natural text repeats its words: a batch is cut
into words and these are numbered by Arrow, each worker encodes a word once, and the ids of
whole texts are gathered from those of their words.
"""

from __future__ import annotations

import os
import re
from array import array
from codecs import charmap_decode
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"

#: Words remembered by each worker, at most some 200 MB; when full, it starts afresh.
CACHED_WORDS = 1_000_000

#: Characters encoded together; longer texts are cut between two words.
_CHUNK_CHARS = 4_000_000
_BETWEEN_WORDS = re.compile(r"\S(?= \S)")

#: Below this character, Unicode has long settled what is a letter.
_SETTLED = "԰"


def tokenizer_path() -> str:
    """The default tokenizer file, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _byte_characters() -> str:
    """The character that byte-level vocabularies write for each byte: its own if it can be seen, else a new one."""
    seen = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    new = count(0x100)
    return "".join(chr(byte if byte in seen else next(new)) for byte in range(0x100))


def _cut(text: str) -> Iterator[str]:
    """A text in parts of bounded length that are encoded alike on their own."""
    start = 0
    while len(text) - start > _CHUNK_CHARS and (found := _BETWEEN_WORDS.search(text, start + _CHUNK_CHARS)):
        yield text[start:found.end()]
        start = found.end()
    yield text[start:]


class Encoder:
    """Encodes whole texts as the tokenizer does, without adding special tokens."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.special = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.dtype = np.dtype("<u2") if self.tokenizer.get_vocab_size() <= 2**16 else np.dtype("<u4")
        self.characters = _byte_characters()
        self.space = self.characters[ord(" ")]
        self.stops, self.line_feed = {x: self._whole(x) for x in ".,"}, self._whole("\n")
        self.words: dict[str, bytes | None] = {}
        self.firsts: dict[str, bytes | None] = {}

    def _bytes(self, ids: list[int]) -> bytes:
        return array(self.dtype.char, ids).tobytes()

    def _whole(self, text: str) -> bytes:
        return self._bytes(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids)

    def _letters(self, start: str, word: str) -> bytes:
        """The ids of letters, which are one pre-token, and what the vocabulary writes for a space before them."""
        text = word if word.isascii() else charmap_decode(word.encode(), "strict", self.characters)[0]
        return self._bytes([x.id for x in self.model.tokenize(start + text)])

    def _word(self, word: str) -> bytes | None:
        """The ids of a word and the space before it, or the line feed that it starts with.

        None if it touches more white space, which belongs together.
        """
        if word in ("", "\n"):
            return self._whole(word or " ")
        if word[-1] in self.stops and word[-2:-1].isalpha():
            stem = self._known(word[:-1])
            return None if stem is None else stem + self.stops[word[-1]]
        stem = word.removeprefix("\n")
        if stem.isalpha() and max(stem) < _SETTLED:
            return self._letters(self.space, stem) if stem is word else self.line_feed + self._letters("", stem)
        if not stem or stem != stem.strip():
            return None
        return self._whole(f" {word}" if stem is word else word)

    def _known(self, word: str) -> bytes | None:
        if word not in self.words:
            self.words[word] = self._word(word)
        return self.words[word]

    def _first(self, word: str) -> bytes | None:
        """The ids of a text's first word, without a space before it."""
        if word not in self.firsts:
            self.firsts[word] = self._whole(word) if word == word.rstrip() else None
        return self.firsts[word]

    def _chunk(self, texts: list[str]) -> list[bytes]:
        for cache in (self.words, self.firsts):
            if len(cache) > CACHED_WORDS:
                cache.clear()
        column = pa.array(texts, pa.large_string())
        split = pc.split_pattern(pc.replace_substring(column, "\n", " \n"), " ")
        starts = split.offsets.to_numpy()[:-1]
        numbered = split.values.dictionary_encode()
        at, words = numbered.indices.to_numpy().astype(np.int64), numbered.dictionary.to_numpy(zero_copy_only=False).tolist()
        firsts = [words[i] for i in at[starts].tolist()]
        at[starts] = np.arange(len(words), len(words) + len(texts))
        ids = [*map(self._known, words), *map(self._first, firsts)]

        # white space in runs is encoded as a whole, and so are strings that stand for special tokens
        unclear = np.array([x is None for x in ids])[at]
        space = np.array([x in ("", "\n") for x in words] + [False] * len(texts))[at]
        unclear[1:] |= space[1:] & space[:-1]
        slow = np.logical_or.reduceat(unclear, starts)
        for special in self.special:
            slow |= pc.match_substring(column, special).to_numpy(zero_copy_only=False)

        width = self.dtype.itemsize
        sizes = np.array([len(x or b"") // width for x in ids])
        table, size = np.frombuffer(b"".join(x or b"" for x in ids), self.dtype), sizes[at]
        ends = np.cumsum(size)
        shift = (np.cumsum(sizes) - sizes)[at] - (ends - size)
        found = table[np.repeat(shift, size) + np.arange(len(shift) and ends[-1])].tobytes()
        cuts = (np.append(0, ends)[np.append(starts, len(at))] * width).tolist()
        return [self._whole(text) if s else found[a:b] for text, s, a, b in zip(texts, slow.tolist(), cuts, cuts[1:])]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian bytes of ``dtype``; none for null."""
        out: list[list[bytes]] = [[] for _ in texts]
        owners, parts, size = [], [], 0

        def flush() -> None:
            for owner, ids in zip(owners, self._chunk(parts) if parts else []):
                out[owner].append(ids)

        for owner, text in enumerate(texts):
            for part in _cut(text or ""):
                owners.append(owner)
                parts.append(part)
                size += len(part)
                if size >= _CHUNK_CHARS:
                    flush()
                    owners, parts, size = [], [], 0
        flush()
        return [x[0] if len(x) == 1 else b"".join(x) for x in out]

    def lengths(self, texts: list[str | None]) -> list[int]:
        """The number of ids of each text."""
        return [len(x) // self.dtype.itemsize for x in self.encode(texts)]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file."""
    return Encoder(path)
