"""Count byte-pair tokens by merging whole batches of pre-tokens in step.

Pre-tokens lie end to end in one array of symbols. In each step every pre-token merges its own pair
of lowest rank, wherever it occurs, and pre-tokens with no pair left retire. The symbols that
survive are the tokens.
"""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from modulelake.llm.batches import Broadcast, text_or_empty, with_computed_columns
from modulelake.llm.words import lengths_to_offsets, ranges, split_words
from modulelake.sources.records import register_pickle_by_value

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Every slice of text is matched with all remembered words, so slices should not be small.
SLICE_BYTES = 3 << 20
MAX_CACHE_BYTES = 8 << 20

# Byte-level vocabularies write these bytes as themselves, and the others from U+0100 on.
_PRINTABLE_BYTES = (*range(33, 127), *range(161, 173), *range(174, 256))

# How the supported tokenizers normalise a text and cut it into pre-tokens.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_LETTER, _NUMBER, _SIGN, _IN_CONTEXT = range(4)
_NO_MERGE = np.iinfo(np.int32).max


def _char_class(character: str) -> int:
    """What a character is to ``_PRE_TOKEN``, if it is Latin and its neighbours do not matter."""
    if character in "'İ" or character.isspace() or not " " < character < "\u0180":
        return _IN_CONTEXT
    return {"L": _LETTER, "N": _NUMBER}.get(unicodedata.category(character)[0], _SIGN)


def _join_words(words: pa.Array) -> str:
    """The words, each followed by a space."""
    return b" ".join([*words.to_numpy(zero_copy_only=False), b""]).decode(
        errors="replace"
    )


class Vocabulary:
    """A lower-casing byte-level BPE tokenizer that marks word ends and drops spaces."""

    def __init__(self, definition: str) -> None:
        settings = json.loads(definition)
        model = settings["model"]
        suffix = model.get("end_of_word_suffix")
        normalizers = (settings["normalizer"] or {}).get("normalizers")
        splitter = (
            (settings["pre_tokenizer"] or {})
            .get("pretokenizers", [{}])[0]
            .get("pattern")
        )
        if (
            not suffix
            or normalizers != _NORMALIZERS
            or splitter != {"Regex": _PRE_TOKENIZER_PATTERN}
        ):
            raise ValueError(
                "only lower-casing BPE tokenizers that mark word ends are supported"
            )
        ids = model["vocab"]
        others = (value for value in range(256) if value not in _PRINTABLE_BYTES)
        letters = {value: chr(256 + number) for number, value in enumerate(others)}
        self._byte_ids, self._last_byte_ids = (
            np.array(
                [ids[letters.get(value, chr(value)) + end] for value in range(256)],
                np.int32,
            )
            for end in ("", suffix)
        )
        self._pairs = pd.Index(
            [ids[left] << 32 | ids[right] for left, right in model["merges"]]
        )
        self._merged = np.array(
            [ids[left + right] for left, right in model["merges"]], np.int32
        )

        self._special_ids = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        specials = sorted(self._special_ids, key=len, reverse=True)
        self._specials = re.compile(f"({'|'.join(map(re.escape, specials)) or '(?!)'})")
        self._kinds = np.array(
            [_char_class(chr(point)) for point in range(0x181)], np.uint8
        )
        self._kinds.put(
            [ord(special[0]) for special in specials], _IN_CONTEXT, mode="clip"
        )
        library = tokenizers.Tokenizer.from_str(definition)
        self._normalizer = library.normalizer
        self._splitter = library.pre_tokenizer[0]

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of binary words without ASCII white space, end to end, and how many each has."""
        kinds, is_gap = self._classify(_join_words(words))
        word_of = np.cumsum(is_gap)
        plain = np.ones(len(words), bool)
        plain[word_of[(kinds == _IN_CONTEXT) & ~is_gap]] = False
        parts = self._cut_plain(words.filter(plain)), self._cut_any(
            words.filter(~plain)
        )
        symbols, lengths, per_word = map(np.concatenate, zip(*parts))
        ids, counts = self.merge(symbols, lengths)
        offsets = lengths_to_offsets(counts)[lengths_to_offsets(per_word)]
        place = np.where(plain, np.cumsum(plain), plain.sum() + np.cumsum(~plain)) - 1
        counts = np.diff(offsets)[place]
        return ids[ranges(offsets[place], counts)], counts

    def merge(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges to a ragged array of symbols, and return what survives of it."""
        homes = lengths_to_offsets(lengths)[:-1]
        survivors = np.empty_like(symbols)
        counts = np.empty_like(lengths)
        active = np.arange(len(lengths))
        ranks = self._ranks(symbols, np.arange(len(symbols)))
        while len(active):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_MERGE
            lowest = np.minimum.reduceat(ranks, offsets[:-1])
            wanted = np.repeat(lowest, lengths)
            done = lowest == _NO_MERGE
            stays = wanted != _NO_MERGE
            survivors[ranges(homes[active[done]], lengths[done])] = symbols[~stays]
            counts[active[done]] = lengths[done]

            # In a run of equal symbols the pairs overlap; every other one merges, from the left.
            at = np.flatnonzero((ranks == wanted) & stays)
            run_starts = np.maximum.accumulate(
                np.where(np.diff(at, prepend=-2) > 1, at, 0)
            )
            at = at[(at - run_starts) % 2 == 0]
            merged = self._merged[ranks[at]]
            stays[at + 1] = False
            ranks[at] = -1
            lengths = np.add.reduceat(stays, offsets[:-1], dtype=np.int64)[~done]
            symbols = symbols[stays]
            ranks = ranks[stays]
            active = active[~done]
            at = np.flatnonzero(ranks < 0)
            symbols[at] = merged
            changed = np.concatenate([at - 1, at])
            ranks[changed] = self._ranks(symbols, changed)
        return survivors[ranges(homes, counts)], counts

    def _ranks(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        pairs = symbols[at].astype(np.int64) << 32 | symbols.take(at + 1, mode="wrap")
        found = self._pairs.get_indexer(pairs)
        return np.where(found < 0, _NO_MERGE, found).astype(np.int32)

    def _classify(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        return self._kinds.take(points, mode="clip"), points == ord(" ")

    def _symbols(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        symbols = self._byte_ids[data]
        lasts = np.cumsum(lengths) - 1
        symbols[lasts] = self._last_byte_ids[data[lasts]]
        return symbols

    def _cut_plain(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Symbols, pre-token lengths and pre-tokens per word, where kinds alone decide the cuts."""
        text = _join_words(words).lower()
        kinds, is_gap = self._classify(text)
        opens = ((kinds != np.roll(kinds, 1)) | (kinds == _NUMBER)) & ~is_gap
        data = np.frombuffer(text.encode().replace(b" ", b""), np.uint8)
        first_bytes = np.flatnonzero(data & 0xC0 != 0x80)
        lengths = np.diff(first_bytes[opens[~is_gap]], append=len(data))
        return (
            self._symbols(data, lengths),
            lengths,
            np.diff(np.cumsum(opens)[is_gap], prepend=0),
        )

    def _cut_any(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same for any words, with the library's own Unicode tables."""
        pieces, per_word, special_ids = [], [], {}
        for word in words.to_pylist():
            before = len(pieces)
            for part in self._specials.split(word.decode(errors="replace")):
                if part in self._special_ids:
                    special_ids[len(pieces)] = self._special_ids[part]
                    pieces.append(b" ")
                else:
                    cut = self._splitter.pre_tokenize_str(
                        self._normalizer.normalize_str(part)
                    )
                    pieces += [piece.encode() for piece, _ in cut]
            per_word.append(len(pieces) - before)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        symbols = self._symbols(np.frombuffer(b"".join(pieces), np.uint8), lengths)
        symbols[lengths_to_offsets(lengths)[list(special_ids)]] = list(
            special_ids.values()
        )
        return symbols, lengths, np.array(per_word, np.int64)


class Encoder:
    """Tokenizes the texts of one task. It remembers a bounded number of words and their ids."""

    def __init__(
        self, vocabulary: Vocabulary, remembered_bytes: int = MAX_CACHE_BYTES
    ) -> None:
        self._vocabulary = vocabulary
        self._remembered_bytes = remembered_bytes
        self._forget()

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each binary text."""
        words, offsets = self._look_up(texts)
        return np.diff(lengths_to_offsets(self._lengths[words])[offsets])

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The token ids of each binary text."""
        words, offsets = self._look_up(texts)
        known = pa.LargeListArray.from_arrays(
            lengths_to_offsets(self._lengths), self._ids
        )
        encoded = known.take(words)
        return np.split(
            encoded.values.to_numpy(), encoded.offsets.to_numpy()[offsets[1:]]
        )[:-1]

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids, self._lengths = np.empty(0, np.int32), np.empty(0, np.int64)

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each word's number among the remembered ones, and where each text's words start."""
        if self._words.nbytes > self._remembered_bytes:
            self._forget()
        words = split_words(texts, lower=False)
        known = len(self._words)
        numbered = pa.concat_arrays([self._words, words.as_array()]).dictionary_encode()
        self._words = numbered.dictionary
        ids, lengths = self._vocabulary.encode_words(self._words[known:])
        self._ids = np.concatenate([self._ids, ids])
        self._lengths = np.concatenate([self._lengths, lengths])
        return numbered.indices.to_numpy()[known:], words.offsets


@functools.lru_cache(maxsize=2)
def _parse_vocabulary(definition: str) -> Vocabulary:
    return Vocabulary(definition)


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a ``tokenizers`` JSON file, by default from the folder that ``TOKENIZER_DIR`` names.

    Only the submitting process needs the file.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return _parse_vocabulary(file.read_text(encoding="utf-8"))


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` of each whole text, without a shuffle.

    The count equals that of the ``tokenizers`` library without added special tokens; a special
    token written in a text counts as one. A null text is empty and has none. Rows are independent,
    so ids and repeats do not matter. An empty table gives an empty result.
    """
    vocabulary = Broadcast(docs.sparkSession, load_vocabulary(tokenizer_path))

    def prepare():
        encoder = Encoder(vocabulary.load())
        return lambda texts: (encoder.count(texts),)

    sized = docs.withColumn("n_bytes", octet_length(text_or_empty()).cast("long"))
    return with_computed_columns(
        sized, "n_tokens BIGINT", prepare, slice_bytes=SLICE_BYTES
    )


register_pickle_by_value(__name__)
