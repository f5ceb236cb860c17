"""A byte-level BPE tokenizer for Arrow arrays, loaded from a Hugging Face ``tokenizers`` JSON file.

Token ids are stored as binary values of little-endian unsigned 32-bit integers, the format that training jobs read.
"""

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from undertone.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
)
from undertone.llm.merges import Merges

ID_TYPE = np.dtype("<u4")

# Normalizers and word pattern used by vocabularies that fold case and drop whitespace.
CASE_FOLDING_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Matches a chunk that is one word in both supported configurations and needs no normalization beyond ASCII lowercasing.
PLAIN_WORD_PATTERN = "^ ?[A-Za-zß-öø-ÿ]+$"

# Leading bytes of characters that are neither whitespace nor ASCII punctuation.
STARTS_WORD = np.array(
    [
        bytes([byte]).isalnum() or 0xC3 <= byte <= 0xE0 or byte >= 0xE4
        for byte in range(256)
    ]
)
ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])

# UTF-8 continuation bytes that encode a letter when they follow 0xC3.
ENDS_LATIN_LETTER = np.array(
    [0x80 <= byte < 0xC0 and chr(0x40 + byte).isalpha() for byte in range(256)]
)

# Vocabulary files map visible Latin-1 bytes to themselves, and all other bytes to code points starting at U+0100.
PRINTABLE_BYTES = [byte for byte in range(33, 256) if chr(byte).isprintable()]
NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
BYTE_TO_UNICODE = [
    chr(byte if byte in PRINTABLE_BYTES else 256 + NON_PRINTABLE_BYTES.index(byte))
    for byte in range(256)
]


class Tokenizer:
    """Produces the same ids as the ``tokenizers`` library without added special tokens, truncation or padding.

    A special token that appears literally in the text is encoded as its id. Raises ``ValueError`` if the file has
    unsupported settings that would change the ids.
    """

    def __init__(self, path: str | Path):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        if model["type"] != "BPE" or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ):
            raise ValueError("only plain BPE models are supported")
        self._splitter = WordSplitter(config)
        self._marks_word_ends = bool(model.get("end_of_word_suffix"))

        alphabet, token_bytes = list(BYTE_TO_UNICODE), [
            bytes([byte]) for byte in range(256)
        ]
        if self._marks_word_ends:
            alphabet += [token + model["end_of_word_suffix"] for token in alphabet]
            token_bytes += [text + b" " for text in token_bytes]
        token_to_index = {token: index for index, token in enumerate(alphabet)}
        merge_pairs = []
        for merge in model["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if (
                left not in token_to_index
                or right not in token_to_index
                or left + right in token_to_index
            ):
                raise ValueError(
                    f"the merge of {left!r} and {right!r} does not make a new token from earlier ones"
                )
            merge_pairs.append((token_to_index[left], token_to_index[right]))
            token_bytes.append(
                token_bytes[token_to_index[left]] + token_bytes[token_to_index[right]]
            )
            token_to_index[left + right] = len(token_to_index)
        if not token_to_index.keys() <= model["vocab"].keys():
            raise ValueError(
                "the vocabulary must hold every byte and the result of every merge"
            )

        self.merges = Merges(len(alphabet), merge_pairs)
        self._ids = np.array(
            [model["vocab"][token] for token in token_to_index], ID_TYPE
        )
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = dict(zip(self._ids.tolist(), token_bytes)) | {
            token_id: text.encode() for text, token_id in self._special_ids.items()
        }
        # The extra trailing entry is an empty placeholder for all out-of-range ids.
        self._texts = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 2)
            ],
            pa.large_binary(),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids. Each distinct chunk is split once, and each distinct word is encoded once."""
        data, offsets = get_bytes_and_offsets(texts)
        chunk_offsets = self._splitter.chunk_offsets(data, offsets)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        word_lists = self._splitter.split(chunks.dictionary.cast(pa.large_string()))
        words = word_lists.flatten().dictionary_encode()
        encoded_chunks = _concat_parts(
            self._encode_words(words.dictionary).take(words.indices),
            word_lists.offsets.to_numpy(),
        )
        return _concat_parts(
            encoded_chunks.take(chunks.indices), np.searchsorted(chunk_offsets, offsets)
        )

    def decode(self, id_lists: pa.Array) -> list[str]:
        """Decode each id list. Unknown ids are skipped, invalid UTF-8 becomes U+FFFD, end-of-word markers become spaces."""
        data, offsets = get_bytes_and_offsets(id_lists)
        if (offsets % ID_TYPE.itemsize).any():
            raise ValueError("token ids must take four bytes each")
        tokens = self._texts.take(np.minimum(data.view(ID_TYPE), len(self._texts) - 1))
        return [
            text.decode(errors="replace")
            for text in _concat_parts(tokens, offsets // ID_TYPE.itemsize).to_pylist()
        ]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(words)
        symbols = data.astype(np.int64)
        if self._marks_word_ends:
            symbols[offsets[1:] - 1] += 256
        tokens, word_indices = self.merges.encode(symbols, offsets)
        encoded = to_binary_array(
            self._ids[tokens],
            lengths_to_offsets(np.bincount(word_indices, minlength=len(words))),
        )
        for text, token_id in self._special_ids.items():
            encoded_special = pa.scalar(
                np.array(token_id, ID_TYPE).tobytes(), encoded.type
            )
            encoded = pc.if_else(pc.equal(words, text), encoded_special, encoded)
        return encoded


class WordSplitter:
    """Normalizes and pre-tokenizes text into the words within which BPE merges are applied.

    Anything other than a plain word falls back to the file's own normalizer and pre-tokenizer, whose Unicode version
    may differ from Python's.
    """

    def __init__(self, config: dict):
        self._folds = _uses_case_folding(config)
        for token in config["added_tokens"]:
            token_bytes = token["content"].encode()
            may_be_split = STARTS_WORD[token_bytes[0]] or re.search(rb"\s", token_bytes)
            if may_be_split or any(
                map(token.get, ("single_word", "lstrip", "rstrip", "normalized"))
            ):
                raise ValueError(
                    f"the added token {token['content']!r} is not a plain marker"
                )
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._specials = re.compile(
            "(" + ("|".join(map(re.escape, special_tokens)) or "(?!)") + ")"
        )
        self._separators = (np.arange(256) < 128) & ~ASCII_LETTER
        self._separators[list("".join(special_tokens).encode())] = False
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        hf_tokenizer = tokenizers.Tokenizer.from_str(json.dumps(config | empty_model))
        self._normalizer = hf_tokenizer.normalizer
        self._pre_tokenizer = hf_tokenizer.pre_tokenizer

    def chunk_offsets(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return byte offsets that split texts into independently tokenizable chunks, most of them single words.

        Boundaries fall between a Latin letter and a separator, before a space that precedes a word, and on both
        sides of a newline that precedes a word.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        positions = np.flatnonzero(self._separators[data[2:-1]]) + 2
        previous_byte = data[positions - 1]
        separator = data[positions]
        follows_letter = (
            ASCII_LETTER[previous_byte]
            | (data[positions - 2] == 0xC3) & ENDS_LATIN_LETTER[previous_byte]
        )
        precedes_word = STARTS_WORD[data[positions + 1]] & ~is_boundary[positions + 1]
        is_leading_newline = precedes_word & (separator == ord("\n"))
        is_boundary[
            positions[
                follows_letter
                | is_leading_newline
                | precedes_word & (separator == ord(" "))
            ]
        ] = True
        is_boundary[positions[is_leading_newline] + 1] = True
        return np.flatnonzero(is_boundary)

    def split(self, chunks: pa.Array) -> pa.Array:
        """Split each chunk into a list of words."""
        is_plain = pc.match_substring_regex(chunks, PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        words = pc.ascii_lower(pc.ascii_ltrim(chunks, " ")) if self._folds else chunks
        single_word_lists = pa.LargeListArray.from_arrays(
            np.arange(len(chunks) + 1), words
        )
        fallback_lists = pa.array(
            map(self._words_of, chunks.filter(~is_plain).to_pylist()),
            single_word_lists.type,
        )
        take_indices = np.where(
            is_plain, np.arange(len(chunks)), len(chunks) + np.cumsum(~is_plain) - 1
        )
        return pa.concat_arrays([single_word_lists, fallback_lists]).take(take_indices)

    def _words_of(self, chunk: str) -> list[str]:
        words = []
        for index, part in enumerate(self._specials.split(chunk)):
            if index % 2:
                words.append(part)
            else:
                part = self._normalizer.normalize_str(part) if self._folds else part
                words += [
                    part[start:stop]
                    for _, (start, stop) in self._pre_tokenizer.pre_tokenize_str(part)
                ]
        return words


def _uses_case_folding(config: dict) -> bool:
    """Return True for the case-folding configuration and False for the plain byte-level one; reject any other."""
    match config["normalizer"], config["pre_tokenizer"]:
        case None, {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}:
            return False
        case {"normalizers": normalizers}, {
            "pretokenizers": [
                {
                    "type": "Split",
                    "pattern": {"Regex": pattern},
                    "behavior": "Removed",
                    "invert": True,
                },
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]
        } if (normalizers, pattern) == (CASE_FOLDING_NORMALIZERS, WORD_SPLIT_PATTERN):
            return True
    raise ValueError("this normaliser and pre-tokenizer are not supported")


def _concat_parts(parts: pa.Array, group_offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary ``parts`` between consecutive ``group_offsets`` without copying them."""
    data, offsets = get_bytes_and_offsets(parts)
    return to_binary_array(data, offsets[group_offsets])
