"""Byte-pair encoding and decoding with a vocabulary in the ``tokenizer.json`` format.

Both run in a single pass without a shuffle. The vocabulary is broadcast, and each worker keeps a
bounded cache of encoded words, since most words repeat.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from tillbook.llm.arrays import to_byte_strings, to_list_array, lengths_to_offsets
from tillbook.llm.tasks import broadcast_with_code, with_computed

Merges = Mapping[tuple[int, int], tuple[int, int]]

# Default pre-tokenization pattern for byte-level tokenizers that do not define their own.
_BYTE_LEVEL_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Tokenizer options that would change the encoding and are not implemented.
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "ignore_merges",
    "add_prefix_space",
    "single_word",
    "lstrip",
    "rstrip",
    "normalized",
)
_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 48
_ID_BYTES = 4
_TOMBSTONE = -1


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize ``text`` into a ``token_ids`` column, without truncation.

    Special tokens are not added, but any that appear in the text map to their ids. Null or empty
    text yields no tokens, and malformed UTF-8 is replaced with U+FFFD. Rows are encoded
    independently, so ids, duplicate rows and other columns are preserved, and empty input yields
    empty output.
    """
    tokenizer_bc = broadcast_with_code(docs.sparkSession, tokenizer)
    text = make_valid_utf8("text")
    return with_computed(
        docs,
        "token_ids",
        "array<int>",
        lambda batch: tokenizer_bc.value.encode(batch),
        text,
    )


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded_text`` column by concatenating their token strings.

    A byte-level decoder reconstructs the text. Without a decoder, the tokens are joined with
    spaces. Null and unknown ids are skipped, and a null list yields an empty string.
    """
    tokenizer_bc = broadcast_with_code(df.sparkSession, tokenizer)
    ids = col("token_ids")
    return with_computed(
        df,
        "decoded_text",
        "string",
        lambda batch: tokenizer_bc.value.decode(batch),
        ids,
    )


def encode_with_digests(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``token_ids`` and SHA-256 digests of the ids and decoded text.

    Ids are hashed as little-endian 32-bit integers, so consumers can verify a training file.
    """
    tokenizer_bc = broadcast_with_code(docs.sparkSession, tokenizer)

    # Compute all three fields in one UDF, since each extra UDF would occupy a Python worker per task.
    def encode_and_hash(texts: pa.Array) -> pa.Array:
        ids = tokenizer_bc.value.encode(texts)
        packed_ids = np.split(
            ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
        )[1:-1]
        columns = [
            ids,
            _sha256_digests(packed_ids),
            _sha256_digests(to_byte_strings(tokenizer_bc.value.decode(ids))),
        ]
        return pa.StructArray.from_arrays(
            columns, ["token_ids", "ids_sha256", "decoded_sha256"]
        )

    result_type = (
        "struct<token_ids: array<int>, ids_sha256: string, decoded_sha256: string>"
    )
    encoded = with_computed(
        docs, "encoded", result_type, encode_and_hash, make_valid_utf8("text")
    )
    return encoded.selectExpr(
        "doc_id", "bigint(size(encoded.token_ids)) AS n_tokens", "encoded.*"
    )


def merge_symbols(symbols: list[int], merges: Merges) -> list[int]:
    """Repeatedly merge the lowest-ranked pair, leftmost first, until no pair is in ``merges``.

    ``merges`` maps a pair to its rank and merged id. Symbols are stored in a doubly linked list
    and candidate pairs in a min-heap. Stale heap entries are skipped when popped, so a word of
    ``n`` symbols takes ``O(n log n)`` time.
    """
    get_merge = merges.get
    heap = [
        (merge, pos)
        for pos, pair in enumerate(pairwise(symbols))
        if (merge := get_merge(pair))
    ]
    heapify(heap)
    # The trailing sentinel marks both the end of the word and, at index -1, its start.
    symbols = [*symbols, _TOMBSTONE]
    next_indices = list(range(1, len(symbols) + 1))
    prev_indices = list(range(-1, len(symbols) - 1))
    while heap:
        merge, pos = heappop(heap)
        right_pos = next_indices[pos]
        if get_merge((symbols[pos], symbols[right_pos])) is not merge:
            continue
        symbols[pos] = merged_id = merge[1]
        symbols[right_pos] = _TOMBSTONE
        prev_pos = prev_indices[pos]
        next_pos = next_indices[right_pos]
        next_indices[pos], prev_indices[next_pos] = next_pos, pos
        if merge := get_merge((symbols[prev_pos], merged_id)):
            heappush(heap, (merge, prev_pos))
        if merge := get_merge((merged_id, symbols[next_pos])):
            heappush(heap, (merge, pos))
    return [symbol for symbol in symbols if symbol != _TOMBSTONE]


class Tokenizer:
    """A byte-level BPE tokenizer loaded from a local file, with an optional end-of-word suffix.

    Truncation, padding and post-processing settings are ignored. Any other unsupported setting
    raises ``ValueError``. Letters and accents follow Python's Unicode tables, so tools with other
    tables may split characters from the newest Unicode versions differently.
    """

    def __init__(self, path: str | Path) -> None:
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        pre_tokenizers = list(_flatten_steps(spec["pre_tokenizer"], "pretokenizers"))
        for component in (model, *pre_tokenizers, *spec["added_tokens"]):
            if unsupported := [
                name for name in _UNSUPPORTED_OPTIONS if component.get(name)
            ]:
                raise ValueError(f"{path} uses {unsupported}, which is not supported.")
        decoder = (spec["decoder"] or {}).get("type")
        if model["type"] != "BPE" or decoder not in (None, "ByteLevel"):
            raise ValueError(f"{path} is not a byte-level BPE tokenizer.")

        vocab = model["vocab"]
        alphabet = _build_byte_alphabet()
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._known = _WordEncodingCache(
            {
                (vocab[a], vocab[b]): (rank, vocab[a + b])
                for rank, (a, b) in enumerate(pairs)
            },
            inner_ids=[vocab[char] for char in alphabet],
            final_ids=[
                vocab[char + (model.get("end_of_word_suffix") or "")]
                for char in alphabet
            ],
        )
        self._words = _build_word_pattern(pre_tokenizers)
        self._normalisers = list(
            map(_build_normaliser, _flatten_steps(spec["normalizer"], "normalizers"))
        )
        self._special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._specials = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {
            n: bytes(map(char_to_byte.get, s)) if decoder else s.encode()
            for s, n in vocab.items()
        }
        id_to_bytes |= {n: content.encode() for content, n in self._special_ids.items()}
        self._strings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )
        self._separator = b"" if decoder else b" "

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        encoded = [
            b"".join(self._encode_parts(text or "")) for text in texts.to_pylist()
        ]
        offsets = lengths_to_offsets([len(ids) // _ID_BYTES for ids in encoded])
        return to_list_array(offsets, np.frombuffer(b"".join(encoded), np.int32))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(_TOMBSTONE).to_numpy()
        tokens = self._strings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._strings)))
        )
        cumulative_valid = lengths_to_offsets(
            tokens.is_valid().to_numpy(zero_copy_only=False)
        )
        offsets = cumulative_valid[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        joined = pc.binary_join(
            to_list_array(offsets, tokens.drop_null()), self._separator
        )
        return pa.array(
            [data.decode(errors="replace") for data in joined.to_pylist()], pa.string()
        )

    def _encode_parts(self, text: str) -> Iterator[bytes]:
        for part in self._specials.split(text):
            if part in self._special_ids:
                yield array("i", [self._special_ids[part]]).tobytes()
                continue
            for normalize in self._normalisers:
                part = normalize(part)
            yield b"".join(map(self._known.__getitem__, self._words.findall(part)))


class _WordEncodingCache(dict):
    """A bounded cache from words to packed token ids, populated on first lookup."""

    def __init__(
        self, merges: Merges, inner_ids: list[int], final_ids: list[int]
    ) -> None:
        super().__init__()
        self._merges = merges
        self._inner_ids = inner_ids
        self._final_ids = final_ids

    def __missing__(self, word: str) -> bytes:
        word_bytes = word.encode()
        inner_ids = self._inner_ids
        symbols = [inner_ids[byte] for byte in word_bytes]
        symbols[-1] = self._final_ids[word_bytes[-1]]
        packed_ids = array("i", merge_symbols(symbols, self._merges)).tobytes()
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        if len(word_bytes) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = packed_ids
        return packed_ids


def _sha256_digests(contents: Iterable[bytes | np.ndarray]) -> pa.Array:
    return pa.array(
        [hashlib.sha256(content).hexdigest() for content in contents], pa.string()
    )


def _build_byte_alphabet() -> list[str]:
    """Map bytes to vocabulary characters: visible Latin-1 to itself, the rest to U+0100 onward."""
    substitutes = map(chr, range(256, 512))
    characters = map(chr, range(256))
    return [
        c if c.isprintable() and c != " " else next(substitutes) for c in characters
    ]


def _flatten_steps(step: dict | None, children_key: str) -> Iterator[dict]:
    if step and step["type"] == "Sequence":
        for child in step[children_key]:
            yield from _flatten_steps(child, children_key)
    elif step:
        yield step


def _build_normaliser(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            # Match per-character lowercasing by bypassing Python's word-final sigma rule.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            # Equivalent to the configured pattern, but avoids matching every single space.
            return partial(regex.compile(r"\s(?:\s+|(?<! ))").sub, " ")
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": content}:
            return partial(regex.compile(pattern).sub, lambda _: content)
    raise ValueError(f"The normaliser {step} is not supported.")


def _build_word_pattern(steps: list[dict]) -> regex.Pattern:
    match steps:
        case [{"type": "ByteLevel", "use_regex": True}]:
            return regex.compile(_BYTE_LEVEL_WORD_PATTERN)
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "use_regex": False},
        ]:
            return regex.compile(pattern)
    raise ValueError(f"The pre-tokenizer {steps} is not supported.")
