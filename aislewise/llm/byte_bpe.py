"""Byte-level BPE tokenizer for encoding and decoding batches of text on executors."""

import json
import os
import string
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from aislewise.errors import InputError
from aislewise.llm.tasks import slice_by_size, byte_sizes, to_python_values
from aislewise.sources.files import read_bytes

ID_TYPE = np.dtype("<u4")
# Larger blocks contain more repeated words, which only need to be encoded once.
ENCODING_BLOCK_BYTES = 16 * 2**20

_DEFAULT_FILE = "byte_bpe_50k.json"
_TOKENIZER_CALL_BYTES = 2**14
_SCAN_BYTES = 2**16
# Bytes that map to themselves in a byte-level vocabulary. The rest map to consecutive code points starting at 256.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_MAX_WHITESPACE_CODE_POINT = 0x3000


class ByteBpe:
    """A `tokenizers` wrapper with GPT-2 pre-tokenization. Special tokens in the input are recognised; none are added."""

    def __init__(self, tokenizer_json: str):
        _require_byte_level(json.loads(tokenizer_json))
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        special_tokens = {
            index: token.content.encode()
            for index, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        self._token_bytes = _build_token_bytes(
            self._tokenizer.get_vocab(), special_tokens
        )
        self._token_sizes = byte_sizes(self._token_bytes)
        self._opens_character = np.array(
            [token[:1] < b"\x80" or token[:1] > b"\xbf" for token in self.tokens()]
        )
        self._word_ends, self._space_ends = _build_boundary_tables(
            list(special_tokens.values())
        )

    def __setstate__(self, state: dict) -> None:
        """Unpickle without parallelism (a task has one core) or the word cache (its memory is never released)."""
        vars(self).update(state)
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer.model._resize_cache(0)

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "ByteBpe":
        """Load a tokenizer file, defaulting to the 50k vocabulary in the local `TOKENIZER_DIR` directory."""
        if path is None:
            if "TOKENIZER_DIR" not in os.environ:
                raise InputError(
                    f"Name a tokenizer file, or set TOKENIZER_DIR to the folder of {_DEFAULT_FILE}."
                )
            path = (
                f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{_DEFAULT_FILE}"
            )
        return cls(read_bytes(spark, path).decode())

    def tokens(self) -> list[bytes]:
        """Return the bytes of each token, indexed by token id."""
        return to_python_values(self._token_bytes)

    def opens_character(self, token_id: int) -> bool:
        """Return whether a token starts on a UTF-8 character boundary."""
        return self._opens_character[token_id]

    def spell(self, ids: np.ndarray) -> bytes:
        """Decode token ids to bytes, skipping out-of-vocabulary ids."""
        token_bytes = self._token_bytes.take(ids[ids < len(self._token_bytes)])
        return (
            token_bytes.buffers()[2]
            .slice(0, token_bytes.total_values_length)
            .to_pybytes()
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, using the replacement character for incomplete UTF-8 sequences."""
        return self.spell(ids).decode(errors="replace")

    def encode(self, text: str) -> np.ndarray:
        """Encode a single short text into token ids."""
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
        )

    def encode_all(self, texts: pa.Array) -> list[np.ndarray]:
        """Encode a batch of texts, returning one array of token ids per text.

        Texts are split at guaranteed pre-tokenizer word boundaries. BPE merges never cross these boundaries, so each
        distinct piece only needs to be encoded once.
        """
        pieces, piece_offsets = self._cut(to_python_values(texts.cast(pa.binary())))
        dict_array = pieces.dictionary_encode()
        piece_ids = self._encode_pieces(dict_array.dictionary)
        return [
            piece_ids.take(dict_array.indices[start:stop]).values.to_numpy()
            for start, stop in pairwise(piece_offsets)
        ]

    def _cut(self, texts: list[bytes]) -> tuple[pa.Array, list[int]]:
        """Split texts into pieces. Also return the index of each text's first piece, followed by the piece count."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_starts = np.cumsum([0, *map(len, texts)])
        is_boundary = np.zeros(len(data) + 1, bool)
        for start in range(0, len(data), _SCAN_BYTES):
            window = data[start : start + _SCAN_BYTES + 2]
            pairs = window[:-1].astype(np.intp) << 8 | window[1:]
            is_boundary[start + 2 : start + len(window)] = (
                self._word_ends[pairs[1:]] & ~self._space_ends[pairs[:-1]]
            )
        is_boundary[text_starts] = True
        offsets = np.flatnonzero(is_boundary).astype(np.int32)
        pieces = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
        )
        return pieces, np.searchsorted(offsets, text_starts.astype(np.int32)).tolist()

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        sizes = byte_sizes(pieces)
        encoded = []
        for block in slice_by_size(sizes, _TOKENIZER_CALL_BYTES):
            words = to_python_values(pieces[block])
            (encoding,) = self._tokenizer.encode_batch_fast(
                [words], is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, ID_TYPE)
            end_offsets = np.searchsorted(
                np.cumsum(self._token_sizes[ids]), np.cumsum(sizes[block]), side="right"
            )
            encoded.append(
                pa.ListArray.from_arrays(
                    np.append(0, end_offsets).astype(np.int32), ids
                )
            )
        return pa.concat_arrays(encoded)


def _require_byte_level(config: dict) -> None:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    uses_gpt2_regex = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    alters_text = config.get("normalizer") or pre_tokenizer.get("add_prefix_space")
    alters_merges = any(
        map(
            model.get,
            (
                "dropout",
                "ignore_merges",
                "continuing_subword_prefix",
                "end_of_word_suffix",
            ),
        )
    )
    is_context_sensitive = any(
        token["lstrip"] or token["rstrip"] or token["single_word"]
        for token in added_tokens
    )
    if (
        model.get("type") != "BPE"
        or not uses_gpt2_regex
        or alters_text
        or alters_merges
        or is_context_sensitive
    ):
        raise InputError(
            "The tokenizer must be plain byte-level BPE, which keeps every byte of a text."
        )


def _build_token_bytes(
    vocabulary: dict[str, int], special_tokens: dict[int, bytes]
) -> pa.Array:
    non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    code_point_to_byte = {
        256 + offset: byte for offset, byte in enumerate(non_printable)
    }
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, index in vocabulary.items():
        tokens[index] = special_tokens.get(index) or token.translate(
            code_point_to_byte
        ).encode("latin-1")
    return pa.array(tokens, pa.binary())


def _build_boundary_tables(
    special_tokens: list[bytes],
) -> tuple[np.ndarray, np.ndarray]:
    """Build two byte-pair lookup tables: pairs that span a word boundary, and pairs that may end a whitespace character.

    A word ends where ASCII punctuation follows an ASCII letter or digit, and where whitespace follows non-whitespace.
    Special tokens are never split.
    """
    word_ends, space_ends = np.zeros((2, 256, 256), bool)
    word_ends[:, list(string.whitespace.encode())] = True
    for pair in product(
        (string.ascii_letters + string.digits).encode(), string.punctuation.encode()
    ):
        word_ends[pair] = True
    for token in special_tokens:
        for pair in pairwise(token):
            word_ends[pair] = False
    for space in filter(str.isspace, map(chr, range(_MAX_WHITESPACE_CODE_POINT + 1))):
        *prefix, last_byte = space.encode()
        space_ends[prefix[-1] if prefix else slice(None), last_byte] = True
    return word_ends.ravel(), space_ends.ravel()
