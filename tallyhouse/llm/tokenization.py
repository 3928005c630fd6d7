"""BPE encoding and decoding of documents with a compiled tokenization automaton."""

from __future__ import annotations

import json
import os
import re
import struct
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import (
    Batches,
    to_bytes_list,
    to_list_array,
    to_string_list,
    split_batches_by_size,
    sizes_to_offsets,
)
from tallyhouse.llm.merge_automaton import MergeAutomaton, compile_merges

ID_TYPE = np.dtype("<u4")

# Limits for the per-task token id caches: maximum number of entries and maximum key length.
_MEMO_ENTRIES, _MEMO_KEY_BYTES = 500_000, 48

# Safe split point: a byte-level word never continues from a visible ASCII character into whitespace.
_BEFORE_SPACE_PATTERN = re.compile(rb"(?<=[!-~])(?=\s)")


def _build_symbol_to_byte_map() -> dict[str, int]:
    """Map byte-level symbols to bytes. Visible bytes use their Latin-1 character; the rest count up from U+0100."""
    printable = [byte for byte in range(0x21, 0x100) if chr(byte).isprintable()]
    non_printable = [byte for byte in range(0x100) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(code_point): byte for code_point, byte in enumerate(non_printable, 0x100)
    }


@dataclass(frozen=True)
class Tokenizer:
    """A compiled merge automaton with its special tokens and pre-tokenization config.

    A `byte_level` vocabulary preserves whitespace. Otherwise whitespace is dropped and an
    end-of-word suffix marks word boundaries.
    """

    automaton: MergeAutomaton
    special: dict[str, int]
    splitting: str
    byte_level: bool


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _is_byte_level(config: dict) -> bool:
    """Check whether the config applies the ByteLevel regex to unmodified text and uses a ByteLevel decoder."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    decoder = config["decoder"] or {}
    modifies_text = (
        config["normalizer"]
        or pre_tokenizer.get("add_prefix_space")
        or config["model"].get("end_of_word_suffix")
    )
    return (
        pre_tokenizer.get("type") == decoder.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not modifies_text
    )


def load_tokenizer(path: str) -> Tokenizer:
    """Load and compile a `tokenizers` JSON file for a byte-level BPE or a BPE with an end-of-word suffix."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    added_tokens = config["added_tokens"]
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    token_flags = ("single_word", "lstrip", "rstrip", "normalized")
    unsupported = [name for name in model_options if model.get(name)]
    unsupported += [
        name for name in token_flags if any(token[name] for token in added_tokens)
    ]
    word_suffix = model.get("end_of_word_suffix") or ""
    byte_level = _is_byte_level(config)
    if (
        unsupported
        or model["type"] != "BPE"
        or not (byte_level or word_suffix and not config["decoder"])
    ):
        raise ValueError(
            f"{path} is not a plain BPE of bytes or with word ends; unsupported: {unsupported}"
        )
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    return Tokenizer(
        compile_merges(model["vocab"], merges, word_suffix),
        {token["content"]: token["id"] for token in added_tokens},
        json.dumps(
            {
                **config,
                "added_tokens": [],
                "model": {"type": "BPE", "vocab": {}, "merges": []},
            }
        ),
        byte_level,
    )


class _BoundedCache(dict):
    """A memoization cache that is cleared when full. Subclasses `dict` for fast lookups."""

    def __init__(self, function):
        self._function = function

    def __missing__(self, key):
        value = self._function(key)
        if len(self) >= _MEMO_ENTRIES:
            self.clear()
        if len(key) <= _MEMO_KEY_BYTES:
            self[key] = value
        return value


class _Encoder:
    """Per-task encoder. The `tokenizers` library is used only for normalization and pre-tokenization."""

    def __init__(self, tokenizer: Tokenizer):
        hf_tokenizer = tokenizers.Tokenizer.from_str(tokenizer.splitting)
        self._normalise = (
            hf_tokenizer.normalizer.normalize_str if hf_tokenizer.normalizer else str
        )
        self._split = hf_tokenizer.pre_tokenizer.pre_tokenize_str
        self._special = {
            text: struct.pack("<I", token_id)
            for text, token_id in tokenizer.special.items()
        }
        special_pattern = "|".join(
            map(re.escape, sorted(self._special, key=len, reverse=True))
        )
        self._around_special = re.compile(f"({special_pattern or '(?!)'})").split
        self._path = tokenizer.automaton.encode
        self._cut = _BEFORE_SPACE_PATTERN.split if tokenizer.byte_level else bytes.split
        self._words, self._stretches = _BoundedCache(self._word_ids), _BoundedCache(
            self._stretch_ids
        )

    def _word_ids(self, word: str) -> bytes:
        token_ids = self._path(word)
        return struct.pack(f"<{len(token_ids)}I", *token_ids)

    def _stretch_ids(self, chunk: bytes) -> bytes:
        ids = []
        for part in self._around_special(chunk.decode(errors="replace")):
            if part in self._special:
                ids.append(self._special[part])
            else:
                ids += [
                    self._words[word] for word, _ in self._split(self._normalise(part))
                ]
        return b"".join(ids)

    def ids(self, text: bytes) -> bytes:
        """Return packed token ids, splitting at ASCII whitespace between words and encoding each chunk independently."""
        return b"".join(map(self._stretches.__getitem__, self._cut(text)))

    def forget(self) -> None:
        self._words.clear()
        self._stretches.clear()


class _Decoder:
    """Per-task decoder that maps each token id to its arc label in the automaton."""

    def __init__(self, tokenizer: Tokenizer):
        labels = dict(enumerate(tokenizer.automaton.labels))
        if tokenizer.byte_level:
            symbol_to_byte = _build_symbol_to_byte_map()
            labels = {
                token_id: bytes(symbol_to_byte[symbol] for symbol in label)
                for token_id, label in labels.items()
            }
        labels |= {token_id: text for text, token_id in tokenizer.special.items()}
        label_type = pa.binary() if tokenizer.byte_level else pa.string()
        self._labels = pa.array(
            [labels.get(token_id) for token_id in range(max(labels) + 1)], label_type
        )
        self._byte_level = tokenizer.byte_level

    def texts(self, ids: list[bytes]) -> pa.Array:
        offsets = (
            sizes_to_offsets(np.array([len(packed) for packed in ids]))
            // ID_TYPE.itemsize
        )
        labels = to_list_array(
            self._labels.take(np.frombuffer(b"".join(ids), ID_TYPE)), offsets
        )
        if self._byte_level:
            return pa.array(to_string_list(pc.binary_join(labels, b"")), pa.string())
        return pc.binary_join(labels, " ")


def encode_documents(
    docs: DataFrame, tokenizer: Tokenizer, decode: bool = False
) -> DataFrame:
    """Tokenize each row into `doc_id`, `n_tokens` and `ids`, packed as little-endian uint32 values.

    The ids match the `tokenizers` library with `add_special_tokens=False`; a special token that
    appears literally in the text is encoded as that token. If `decode` is set, the `decoded` column
    from `decode_documents` is added in the same pass. No shuffle is required.

    Null or blank texts produce no tokens, and there is no limit on text or word length. Rows are
    encoded independently, so null and duplicate `doc_id` values pass through. Other columns are
    ignored; empty input gives empty output.
    """

    def encode_batches(batches: Batches) -> Batches:
        encoder = _Encoder(tokenizer)
        decoder = _Decoder(tokenizer)
        for batch in split_batches_by_size(batches):
            ids = [encoder.ids(text) for text in to_bytes_list(batch["text"])]
            token_counts = [len(packed) // ID_TYPE.itemsize for packed in ids]
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": token_counts,
                "ids": pa.array(ids, pa.binary()),
            }
            yield pa.record_batch(
                columns | ({"decoded": decoder.texts(ids)} if decode else {})
            )
        encoder.forget()

    schema = "doc_id bigint, n_tokens bigint, ids binary" + ", decoded string" * decode
    return docs.selectExpr("bigint(doc_id)", "text").mapInArrow(encode_batches, schema)


def decode_documents(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode each row's token `ids` into text, returning `doc_id` and `decoded`.

    With an end-of-word suffix, tokens are joined by spaces. Byte-level tokens reproduce the
    original text exactly, with U+FFFD where the ids end in the middle of a character.

    Null `ids` are treated as empty, and an out-of-vocabulary id raises an error. Other columns are ignored.
    """

    def decode_batches(batches: Batches) -> Batches:
        decoder = _Decoder(tokenizer)
        for batch in split_batches_by_size(batches, "ids"):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "decoded": decoder.texts(to_bytes_list(batch["ids"])),
                }
            )

    return encoded_df.selectExpr("bigint(doc_id)", "ids").mapInArrow(
        decode_batches, "doc_id bigint, decoded string"
    )
