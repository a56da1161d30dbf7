"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from tiktoken import Encoding
from tokenizers import Tokenizer

from hourline.llm.arrays import text_or_empty
from hourline.llm.batches import flat_map

_ID_BYTES = 4
_MAX_CACHED_WORDS = 340_000
_MAX_CACHED_WORD_CHARS = 48
_WORD_SEPARATOR_RE = re.compile(r" (?=\S)")
_LATIN_TEXT_RE = re.compile(r"[\t\n\r -~\xa1-\u024f]*")
# Pre-tokenization pattern that byte-level BPE applies before merging.
_PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class CachingEncoder(dict):
    """Wrapper around a `tokenizers` tokenizer that caches token ids per word.

    Byte-level BPE never merges across the space before a word, so text can be encoded word by word.
    Other tokenizer types, and texts containing a special token, bypass the cache. Cache misses in
    Latin script are encoded by `tiktoken` with the same vocabulary, which is faster.
    """

    def __init__(self, definition: str) -> None:
        super().__init__()
        config = json.loads(definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._special = [token["content"] for token in config.get("added_tokens", [])]
        self._by_word = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not config.get("normalizer")
        )
        self._merger = (
            _build_tiktoken_encoding(config["model"]) if self._by_word else None
        )

    def encode(self, text: str) -> bytes:
        """Return the token ids of `text`, packed as little-endian unsigned 32-bit integers."""
        if not self._by_word or any(token in text for token in self._special):
            return self._whole(text)
        first_word, *remaining_words = _WORD_SEPARATOR_RE.split(text)
        return self._word(first_word) + b"".join(map(self.__getitem__, remaining_words))

    def __missing__(self, word: str) -> bytes:
        if len(word) > _MAX_CACHED_WORD_CHARS:
            return self._whole(" " + word)
        if len(self) >= _MAX_CACHED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached first.
            for _ in range(_MAX_CACHED_WORDS // 4):
                self.popitem()
        return self.setdefault(word, self._word(" " + word))

    def _word(self, word: str) -> bytes:
        if (
            self._merger
            and len(word) <= _MAX_CACHED_WORD_CHARS
            and _LATIN_TEXT_RE.fullmatch(word)
        ):
            return _pack_ids(self._merger.encode_ordinary(word))
        return self._whole(word)

    def _whole(self, text: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _build_tiktoken_encoding(model: dict) -> Encoding | None:
    """Convert a model to a `tiktoken` encoding.

    Return None unless the model is plain BPE with token ids that increase in merge order.
    """
    if not model.get("merges") or model.get("dropout"):
        return None
    printable = [
        *range(ord("!"), ord("~") + 1),
        *range(0xA1, 0xAD),
        *range(0xAE, 0x100),
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    codepoint_to_byte = dict(zip(printable, printable)) | dict(
        enumerate(non_printable, start=256)
    )
    merged_tokens = ("".join(pair).replace(" ", "") for pair in model["merges"])
    tokens = [*map(chr, codepoint_to_byte), *merged_tokens]
    ids = [model["vocab"].get(token, -1) for token in tokens]
    if min(ids) < 0 or ids[256:] != sorted(set(ids[256:])):
        return None
    ranks = {
        token.translate(codepoint_to_byte).encode("latin-1"): rank
        for token, rank in zip(tokens, ids)
    }
    return Encoding(
        "words", pat_str=_PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split into pieces of at most `capacity` tokens.

    Only documents longer than `capacity` are split, and only their first piece can be partial. Each
    output row has `doc_id`, the `piece` index, its token offset `start`, its `length`, its `ids`
    and their checksum `ids_crc32`. Null or empty text yields only the EOS token. Duplicate rows
    yield duplicate pieces. The tokenizer file is read once and broadcast.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )
    eos_bytes = struct.pack("<I", eos_id)

    def tokenize_document(doc_id: int | None, text: str) -> Iterator[tuple]:
        # Workers reuse broadcast values, so storing the encoder there keeps its cache across tasks.
        worker_state = encoder_broadcast.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = CachingEncoder(worker_state["definition"])
        ids = np.frombuffer(
            worker_state["encoder"].encode(text) + eos_bytes, f"<i{_ID_BYTES}"
        )
        start = 0
        for piece, end in enumerate(
            range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        ):
            yield doc_id, piece, start, end - start, zlib.crc32(ids[start:end]), ids[
                start:end
            ]
            start = end

    schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
        "piece int, start long, length long, ids_crc32 long, ids array<int>"
    )
    return flat_map(docs.select("doc_id", text_or_empty()), tokenize_document, schema)
