"""Pre-tokenization with a token id cache.

Pre-tokens are substrings that a tokenizer encodes independently. A text's token ids are the concatenated ids of its
pre-tokens, so each distinct pre-token needs encoding only once. Texts are split only at boundaries defined by the
tokenizer's own rules. Unrecognised tokenizer configurations fall back to encoding each text whole, which is slower
but still exact.
"""

import json
import os
import re
from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledger_sync.llm.corpus import lengths_to_offsets, python_values

# Per-worker cache limit. When it is exceeded, LRU eviction shrinks the cache to half this size.
CACHE_BYTES = 48 << 20

# Pipeline config for word-level BPE tokenizers, which lowercase text and drop whitespace.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRETOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# The only pipeline step for byte-level BPE tokenizers, which attach a space to the following word.
_BYTE_PRETOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": True,
}

# Byte-level vocabularies map non-printable Latin-1 bytes to code points starting at 256.
_BYTE_TO_CODE_POINT = {
    byte: 256 + rank for rank, byte in enumerate([*range(33), *range(127, 161), 173])
}


@dataclass(frozen=True)
class TokenizerFile:
    """Tokenizer file contents, serialized with the job so that executors need no access to the file."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, name: str, base_dir: str | None = None) -> "TokenizerFile":
        """Read a ``.json`` or ``.model`` file. Relative names resolve in ``base_dir`` (default ``$TOKENIZER_DIR``)."""
        path = (
            Path(name)
            if os.path.isabs(name)
            else Path(base_dir or os.environ["TOKENIZER_DIR"], name)
        )
        if path.suffix not in (".json", ".model"):
            raise ValueError(
                f"{name} is neither a tokenizers file (.json) nor a sentencepiece file (.model)"
            )
        return cls(path.suffix, path.read_bytes())


@dataclass(frozen=True)
class Pretokens:
    """Dictionary-encoded pre-tokens for a batch. Text ``i`` maps to ``distinct[indices[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    indices: np.ndarray
    offsets: np.ndarray


class CachedEncoder(ABC):
    """A tokenizer with a bounded LRU cache, stored in arrays because they use a fifth of the memory of a dict."""

    boundary: re.Pattern | None = None

    def __init__(self) -> None:
        self._cached = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._idle_batches = np.empty(0, np.int32)

    def pretokens(self, texts: pa.Array) -> Pretokens:
        splits = self._cut(texts)
        encoded = splits.flatten().dictionary_encode()
        return Pretokens(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(splits.value_lengths().to_numpy()),
        )

    def ids_of(self, pretokens: pa.Array) -> pa.ListArray:
        """Return the token ids for each of the distinct ``pretokens``, calling the tokenizer only on cache misses."""
        input_indices = pc.index_in(self._cached, value_set=pretokens)
        cache_indices = np.full(len(pretokens), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()
        misses = pretokens.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = np.arange(len(misses)) + len(self._cached)

        self._ids = pa.concat_arrays(
            [
                self._ids,
                pa.array(map(self._encode, python_values(misses)), self._ids.type),
            ]
        )
        self._cached = pa.concat_arrays([self._cached, misses.cast(pa.string())])
        self._idle_batches = np.pad(self._idle_batches + 1, (0, len(misses)))
        self._idle_batches[cache_indices] = 0
        ids = self._ids.take(cache_indices)
        if self.cache_bytes() > CACHE_BYTES:
            self._evict()
        return ids

    def lengths(self, pretokens: pa.Array) -> np.ndarray:
        return self.ids_of(pretokens).value_lengths().to_numpy().astype(np.int64)

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        pretokens = self.pretokens(texts)
        ids = self.ids_of(pretokens.distinct).take(pretokens.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[pretokens.offsets]

    def cache_bytes(self) -> int:
        return self._cached.nbytes + self._ids.nbytes

    def _evict(self) -> None:
        entry_sizes = (
            pc.binary_length(self._cached).to_numpy()
            + 4 * self._ids.value_lengths().to_numpy()
            + 8
        )
        recency_order = np.argsort(self._idle_batches, kind="stable")
        retained_indices = recency_order[
            np.cumsum(entry_sizes[recency_order]) <= CACHE_BYTES // 2
        ]
        self._cached, self._ids = self._cached.take(retained_indices), self._ids.take(
            retained_indices
        )
        self._idle_batches = self._idle_batches[retained_indices]

    def _cut(self, texts: pa.Array) -> pa.ListArray:
        splits = [
            self.boundary.split(text) if self.boundary else [text]
            for text in python_values(texts)
        ]
        return pa.array(splits, pa.list_(pa.string()))

    @abstractmethod
    def _encode(self, pretoken: str) -> list[int]:
        """Encode a single pre-token with the underlying tokenizer library."""


class _JsonEncoder(CachedEncoder):
    def __init__(self, content: bytes, boundary: re.Pattern | None = None) -> None:
        super().__init__()
        self.boundary = boundary
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def _encode(self, pretoken: str) -> list[int]:
        return self._tokenizer.encode(pretoken, add_special_tokens=False).ids


class _WordEncoder(_JsonEncoder):
    """Word-level BPE encoder. Latin-1 words are already NFC and have no added tokens, so go directly to the model."""

    _PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([-.,;:!?#$%&*()\"]*)")

    def __init__(self, content: bytes) -> None:
        super().__init__(content)
        self._merge = self._tokenizer.model.tokenize

    def _cut(self, texts: pa.Array) -> pa.ListArray:
        return pc.ascii_split_whitespace(texts)

    def _encode(self, pretoken: str) -> list[int]:
        if not (match := self._PLAIN_WORD.fullmatch(pretoken)):
            return super()._encode(pretoken)
        word, punctuation = match[1].lower(), match[2]
        tokens = self._merge(
            word
            if word.isascii()
            else word.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
        )
        return [
            token.id
            for token in (tokens + self._merge(punctuation) if punctuation else tokens)
        ]


class _SentencePieceEncoder(CachedEncoder):
    """SentencePiece encoder. Models that prepend a whitespace marker restore the space removed by splitting."""

    def __init__(self, content: bytes) -> None:
        super().__init__()
        self._model = model = SentencePieceProcessor(model_proto=content)
        spans_words = any(
            "▁" in model.id_to_piece(index).lstrip("▁")
            for index in range(model.vocab_size())
        )
        if not spans_words and model.encode("a b") == model.encode("a") + model.encode(
            "b"
        ):
            self.boundary = re.compile(r"(?<=[^\s▁]) (?=.)", re.DOTALL)

    def _encode(self, pretoken: str) -> list[int]:
        return self._model.encode(pretoken)


@lru_cache(maxsize=1)
def encoder_for(tokenizer: TokenizerFile) -> CachedEncoder:
    """Return the per-process encoder for ``tokenizer``. Its cache is reused across tasks."""
    if tokenizer.suffix == ".model":
        return _SentencePieceEncoder(tokenizer.content)
    spec = json.loads(tokenizer.content)
    normalizer = spec["normalizer"] or {}
    pretokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    if any(
        token["lstrip"] or token["rstrip"] or re.search(r"\s", token["content"])
        for token in added_tokens
    ):
        return _JsonEncoder(tokenizer.content)
    steps = normalizer.get("normalizers"), pretokenizer.get("pretokenizers")
    if steps == (_WORD_NORMALIZERS, _WORD_PRETOKENIZERS) and all(
        "<" in token["content"] for token in added_tokens
    ):
        return _WordEncoder(tokenizer.content)
    is_byte_level = not normalizer and pretokenizer == _BYTE_PRETOKENIZER
    return _JsonEncoder(
        tokenizer.content, re.compile(r"(?<=\S)(?= )") if is_byte_level else None
    )
