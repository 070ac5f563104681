"""Tokenize texts with a ``tokenizers`` file, caching the tokens of repeated words."""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from issueclock.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    from_binary,
    concat_ranges,
    row_sums,
)
from issueclock.llm.words import byte_table, character_offsets
from issueclock.sources import storage

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MAX_TOKENIZER_BYTES = 128 * 1024 * 1024

# Per-worker cache limit. Eviction affects performance only, never results.
_MAX_CACHED_TOKENS = 4_000_000
_PIECES_PER_CALL, _PIECES_PER_TEXT = 8_192, 256

_POSITION_WEIGHTS = np.random.default_rng(0).integers(2**63, size=256)

_PUNCTUATION = ".,!?;:"
_TOKEN_BOUNDARY_PATTERN = rf"[\s{_PUNCTUATION}]"
_WORD_END_TABLE = byte_table(f"[ \n{_PUNCTUATION}]").tobytes()
_LETTER = byte_table("[A-Za-z]")
_PRINTABLE = byte_table("[!-~]")
# Lead bytes of two-byte UTF-8 characters, in a range that contains no whitespace.
_LETTER_LEAD_BYTE_TABLE = byte_table(r"[\xC3-\xDF]")

# Latin letters with an optional leading space, which the byte-level pre-tokenizer never splits.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
# The vocabulary maps printable bytes to themselves and all others to code points from 256 up.
_IS_IDENTITY_BYTE = np.isin(np.arange(256), list(map(ord, ByteLevel.alphabet())))
_BYTE_TO_UNICODE = np.where(
    _IS_IDENTITY_BYTE, np.arange(256), 255 + np.cumsum(~_IS_IDENTITY_BYTE)
)


def _compute_fingerprints(pieces: pa.Array) -> np.ndarray:
    """Return an integer hash of each piece. Collisions are rare but possible."""
    offsets, content = from_binary(pieces, np.uint8)
    positions = concat_ranges(np.zeros(len(pieces), np.int64), np.diff(offsets))
    return row_sums(_POSITION_WEIGHTS.take(positions & 255) * content, offsets)


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer file's content, by default the byte-level BPE in ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    if os.path.isfile(path):
        path = f"file://{Path(path).resolve()}"
    if storage.file_size(spark, path) > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer")
    return spark.sparkContext.broadcast(storage.read_bytes(spark, path).decode())


@dataclass(frozen=True)
class Tokens:
    """The concatenated tokens of several texts; ``bounds`` holds each text's token offsets.

    ``starts`` and ``ends``, if requested, are code point offsets into the concatenated texts.
    """

    ids: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray | None = None
    ends: np.ndarray | None = None


def _can_split_at_word_ends(definition: dict) -> bool:
    """Return whether splitting a text at word ends leaves its tokens and spans unchanged."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and '"trim_offsets": true' not in json.dumps(definition.get("post_processor"))
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(
            token["rstrip"]
            or token["single_word"]
            or re.search(_TOKEN_BOUNDARY_PATTERN, token["content"])
            for token in definition.get("added_tokens", ())
        )
    )


def _follows_non_whitespace(content: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return whether the two bytes before each offset definitely end in non-whitespace."""
    return _PRINTABLE.take(content.take(ends - 1)) | _LETTER_LEAD_BYTE_TABLE.take(
        content.take(ends - 2)
    )


def _find_word_ends(content: np.ndarray) -> np.ndarray:
    """Find spaces and newlines after non-whitespace, and punctuation after an ASCII letter."""
    positions = (
        np.flatnonzero(
            np.frombuffer(content[2:].tobytes().translate(_WORD_END_TABLE), bool)
        )
        + 2
    )
    is_whitespace = content.take(positions) <= 0x20
    after_letter = _LETTER.take(content.take(positions - 1))
    return positions.compress(
        after_letter | is_whitespace & _follows_non_whitespace(content, positions)
    )


class Encoder:
    """A caching encoder whose output matches ``tokenizers`` exactly, without special tokens added.

    A byte-level BPE never merges across the end of a word, so texts are split there and each
    distinct piece is tokenized once. Any other kind of tokenizer receives whole texts.
    """

    def __init__(self, definition: str, with_spans: bool):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts_words = _can_split_at_word_ends(json.loads(definition))
        self._with_spans = with_spans
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._skips_splitter = self._cuts_words and not with_spans
        self._skips_splitter &= not any(
            token.content.isalpha() for token in added_tokens
        )
        if self._cuts_words:
            self._token_bytes = self._measure_tokens()
        self._pieces = pa.array([], pa.large_binary())
        self._bounds = np.zeros(1, np.int64)
        # Sorted fingerprints of the cached pieces, and the cache index for each fingerprint.
        self._prints = np.zeros(0, np.int64)
        self._owners = np.zeros(0, np.int32)
        # One row of ids and, with spans, one row each of start and end offsets within the piece.
        self._tokens = np.zeros((3 if with_spans else 1, 0), np.int32)

    def encode(self, texts: pa.Array) -> Tokens:
        text_offsets, content = from_binary(texts, np.uint8)
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[text_offsets] = True
        if self._cuts_words:
            is_boundary[_find_word_ends(content)] = True
        piece_offsets = np.flatnonzero(is_boundary)
        pieces = binary_array(piece_offsets, content).dictionary_encode()
        cache_indices = self._learn(pieces.dictionary)
        piece_indices = pieces.indices.to_numpy()
        cache_starts = self._bounds[cache_indices]
        lengths = (self._bounds[cache_indices + 1] - cache_starts)[piece_indices]
        positions = concat_ranges(cache_starts[piece_indices], lengths)
        ids, *spans = (row.take(positions) for row in self._tokens)
        token_offsets = lengths_to_offsets(lengths)[
            np.searchsorted(piece_offsets, text_offsets)
        ]
        if not self._with_spans:
            return Tokens(ids, token_offsets)
        piece_starts = np.repeat(
            character_offsets(content, piece_offsets[:-1]), lengths
        )
        return Tokens(
            ids, token_offsets, piece_starts + spans[0], piece_starts + spans[1]
        )

    def _learn(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct piece, tokenizing and caching any misses."""
        if self._bounds[-1] > _MAX_CACHED_TOKENS:
            # Evict the newest entries: the pieces seen first tend to be the most frequent.
            num_retained = (
                int(np.searchsorted(self._bounds, _MAX_CACHED_TOKENS // 2, "right")) - 1
            )
            self._pieces, self._bounds = (
                self._pieces[:num_retained],
                self._bounds[: num_retained + 1],
            )
            self._tokens = self._tokens[:, : self._bounds[-1]]
            is_retained = self._owners < num_retained
            self._prints, self._owners = (
                self._prints[is_retained],
                self._owners[is_retained],
            )
        fingerprints = _compute_fingerprints(pieces)
        cache_indices = np.full(len(pieces), -1)
        order = np.argsort(fingerprints)
        positions = np.searchsorted(self._prints, fingerprints[order])
        if len(self._prints):
            is_match = self._prints.take(positions, mode="clip") == fingerprints[order]
            matched = order[is_match]
            candidates = self._owners[positions[is_match]]
            cache_indices[matched] = np.where(
                pc.equal(pieces.take(matched), self._pieces.take(candidates)),
                candidates,
                -1,
            )
        missing = np.flatnonzero(cache_indices < 0)
        is_new = cache_indices[order] < 0
        is_word = self._is_plain_word(pieces.take(missing))
        words = missing[is_word]
        others = missing[~is_word]
        is_joinable = self._is_joinable(pieces.take(others))
        groups = words, others[is_joinable], others[~is_joinable]
        missing = np.concatenate(groups)
        cache_indices[missing] = len(self._pieces) + np.arange(len(missing))
        self._prints = np.insert(
            self._prints, positions[is_new], fingerprints[order[is_new]]
        )
        self._owners = np.insert(
            self._owners, positions[is_new], cache_indices[order[is_new]]
        )

        new_pieces = pieces.take(missing)
        lengths = [np.diff(self._bounds)]
        tokens = [self._tokens]
        encode_fns = [
            partial(self._ask_library, per_text=count)
            for count in (_PIECES_PER_TEXT, 1)
        ]
        for group, encode_fn in zip(groups, [self._ask_model, *encode_fns]):
            for start in range(0, len(group), _PIECES_PER_CALL):
                encoded = encode_fn(
                    pieces.take(group[start : start + _PIECES_PER_CALL])
                )
                lengths.append(encoded[0])
                tokens.append(encoded[1])
        self._pieces = pa.concat_arrays([self._pieces, new_pieces])
        self._bounds, self._tokens = lengths_to_offsets(
            np.concatenate(lengths)
        ), np.hstack(tokens)
        return cache_indices

    def _is_plain_word(self, pieces: pa.Array) -> np.ndarray:
        if not self._skips_splitter:
            return np.zeros(len(pieces), bool)
        return np.asarray(
            pc.match_substring_regex(
                pieces.cast(pa.large_string()), _PLAIN_WORD_PATTERN
            )
        )

    def _ask_model(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`_ask_library` for plain words, but skip pre-tokenization (half the cost)."""
        offsets, content = from_binary(words, np.uint8)
        code_points = np.insert(
            _BYTE_TO_UNICODE[content].astype("<u2"), offsets[1:-1], ord("\n")
        )
        tokenize = self._tokenizer.model.tokenize
        ids, ends = [], []
        for word in code_points.tobytes().decode("utf-16-le").split("\n"):
            ids += [token.id for token in tokenize(word)]
            ends.append(len(ids))
        return np.diff(ends, prepend=0), np.array([ids], np.int32)

    def _is_joinable(self, pieces: pa.Array) -> np.ndarray:
        """Flag pieces that are safe to concatenate: they start, but don't end, with whitespace."""
        offsets, content = from_binary(pieces, np.uint8)
        starts_with_whitespace = np.isin(content.take(offsets[:-1]), (0x20, 0x0A))
        has_multiple_bytes = np.diff(offsets) > 1
        return (
            starts_with_whitespace
            & has_multiple_bytes
            & _follows_non_whitespace(content, offsets[1:])
            & self._cuts_words
        )

    def _measure_tokens(self) -> np.ndarray:
        """Return the byte length of each token id. The vocabulary uses one character per byte."""
        sizes = {id_: len(token) for token, id_ in self._tokenizer.get_vocab().items()}
        for id_, token in self._tokenizer.get_added_tokens_decoder().items():
            sizes[id_] = len(token.content.encode())
        return np.bincount(list(sizes), list(sizes.values())).astype(np.int64)

    def _ask_library(
        self, pieces: pa.Array, per_text: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token counts and token rows, concatenating pieces to amortize call overhead."""
        offsets, content = from_binary(pieces, np.uint8)
        text_offsets = np.append(offsets[:-1:per_text], offsets[-1])
        texts = binary_array(text_offsets, content).cast(pa.large_string()).to_pylist()
        tokenizer = self._tokenizer
        encode = (
            tokenizer.encode_batch if self._with_spans else tokenizer.encode_batch_fast
        )
        encodings = encode(texts, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        rows = [np.fromiter(chain.from_iterable(ids), np.int32)]
        if per_text == 1:
            lengths = np.fromiter(map(len, ids), np.int64)
        else:
            lengths = np.diff(
                np.searchsorted(lengths_to_offsets(self._token_bytes[rows[0]]), offsets)
            )
        if self._with_spans:
            span_pairs = chain.from_iterable(encoding.offsets for encoding in encodings)
            spans = (
                np.fromiter(chain.from_iterable(span_pairs), np.int32).reshape(-1, 2).T
            )
            starts = character_offsets(content, offsets[:-1])
            starts_in_text = (
                starts - starts[np.arange(len(starts)) // per_text * per_text]
            )
            rows.extend(spans - np.repeat(starts_in_text, lengths).astype(np.int32))
        return lengths, np.vstack(rows)


@lru_cache(maxsize=1)
def worker_encoder(definition: str, with_spans: bool = False) -> Encoder:
    """Return the cached encoder shared by all tasks in a Python worker."""
    return Encoder(definition, with_spans)
