"""Token counting with a BPE tokenizer compiled into finite-state transducers."""

import json
import re
import unicodedata
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Regex, normalizers, pre_tokenizers

from tallyworth.llm.documents import make_text_udf, sanitize_text
from tallyworth.llm.transducers import (
    PIECE_PATTERN,
    CharClass,
    BPETransducer,
    end_of_piece_symbol,
    find_piece_starts,
)
from tallyworth.llm.words import texts_from_bytes, sizes_to_offsets

# The supported normalizer and pre-tokenizer configs, as they appear in a tokenizer file.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": PIECE_PATTERN},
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

_CONTRACTION_KINDS = {
    "'": CharClass.APOSTROPHE,
    "stmd": CharClass.S_T_M_D,
    "rv": CharClass.R_V,
    "l": CharClass.L,
    "e": CharClass.E,
}


def read_tokenizer(path: str) -> dict:
    """Read a tokenizer file and return its ``merges`` (as ``BPETransducer`` symbols) and ``special`` tokens.

    Raises:
        ValueError: The file is not a lowercasing BPE tokenizer with an end-of-word suffix.
    """
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    added_tokens = config["added_tokens"]
    suffix = model.get("end_of_word_suffix")
    if (
        not suffix
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        or any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "normalized")
        )
        or (config["normalizer"] or {}).get("normalizers") != _NORMALIZERS
        or (config["pre_tokenizer"] or {}).get("pretokenizers") != _PRE_TOKENIZERS
    ):
        raise ValueError(
            f"{path} is not a lower-casing byte-pair tokenizer with word ends"
        )

    # Byte-level BPE maps bytes with no visible Latin-1 character to consecutive code points starting at U+0100.
    unprintable_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(unprintable_bytes, start=256))

    def to_symbols(token: str) -> str:
        decoded = token.removesuffix(suffix).translate(byte_decoder)
        return (
            decoded[:-1] + end_of_piece_symbol(decoded[-1])
            if token.endswith(suffix)
            else decoded
        )

    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return {
        "merges": [(to_symbols(left), to_symbols(right)) for left, right in pairs],
        "special": [token["content"] for token in added_tokens],
    }


class TokenCounter:
    """Normalizes text and counts its tokens with the splitter and BPE transducers.

    The ``tokenizers`` package is used only to normalize and classify characters, to match its Unicode version.
    """

    def __init__(self, merges: list[tuple[str, str]], special: list[str]) -> None:
        self._merger = BPETransducer(merges)
        self._special = re.compile(
            "|".join(map(re.escape, sorted(special, key=len, reverse=True))) or "(?!)"
        )
        self._normalizer = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        )
        self._splitter = pre_tokenizers.Split(
            Regex(PIECE_PATTERN), "removed", invert=True
        )
        self._kinds = np.zeros(0x110000, np.uint8)
        self._learn_kinds(np.arange(128))
        for characters, char_class in _CONTRACTION_KINDS.items():
            self._kinds[list(characters.encode())] = char_class
        self._byte_kinds = np.pad(
            self._kinds[:128], (0, 128), constant_values=CharClass.FOLLOWER
        )

    def count(self, texts: pa.Array) -> pa.Array:
        stripped_texts, special_counts = zip(
            *(self._special.subn(" ", text) for text in texts.to_pylist())
        )
        encoded = [f"{self._normalize(text)} ".encode() for text in stripped_texts]
        data = np.frombuffer(b"".join(encoded), np.uint8)
        char_classes = self._classify(data)
        starts = find_piece_starts(char_classes)
        is_piece = char_classes[starts] != CharClass.SPACE
        pieces = (
            texts_from_bytes(data, np.append(starts, len(data)))
            .filter(is_piece)
            .dictionary_encode()
        )

        unique_pieces = pieces.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        token_offsets = sizes_to_offsets(
            np.array(self._merger.count(unique_pieces), np.int64)[
                pieces.indices.to_numpy()
            ]
        )
        text_boundaries = np.searchsorted(
            starts[is_piece], sizes_to_offsets([len(text) for text in encoded])
        )
        return pa.array(np.diff(token_offsets[text_boundaries]) + special_counts)

    def _normalize(self, text: str) -> str:
        # str.lower() is much faster, and differs only on a final sigma and on characters unknown to Python.
        text = text.replace("\n", " ").replace("\t", " ")
        if (
            text.isprintable()
            and "Σ" not in text
            and unicodedata.is_normalized("NFC", text)
        ):
            return text.lower()
        return self._normalizer.normalize_str(text)

    def _classify(self, data: np.ndarray) -> np.ndarray:
        char_classes = self._byte_kinds.take(data)
        non_ascii = np.frombuffer(
            data[data >= 0x80].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        self._learn_kinds(non_ascii)
        char_classes[data >= 0xC0] = self._kinds[non_ascii]
        return char_classes

    def _learn_kinds(self, code_points: np.ndarray) -> None:
        """Infer and cache the class of each unseen character ``c`` from how the pattern splits ``"a" + c + c``."""
        class_by_ends = {
            (1,): CharClass.SPACE,
            (1, 2, 3): CharClass.DIGIT,
            (1, 3): CharClass.SIGN,
            (3,): CharClass.LETTER,
        }
        for code_point in np.unique(code_points[self._kinds[code_points] == 0]):
            pieces = self._splitter.pre_tokenize_str("a" + 2 * chr(code_point))
            self._kinds[code_point] = class_by_ends[
                tuple(end for _, (_, end) in pieces)
            ]


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, the token count of each full text, excluding any special tokens the tokenizer would add.

    A special token already in the text counts as one token. Null, empty and blank texts count as zero. The file is
    read on the driver and must describe a lowercasing BPE tokenizer with an end-of-word suffix.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_path)
    )

    def count_batch(texts: pa.Array) -> pa.Array:
        # Workers reuse broadcast values across tasks, so caching the counter here preserves its compiled transitions.
        tokenizer = broadcast_tokenizer.value
        if "counter" not in tokenizer:
            tokenizer["counter"] = TokenCounter(
                tokenizer["merges"], tokenizer["special"]
            )
        return tokenizer["counter"].count(texts)

    return docs.withColumn(
        "n_tokens", make_text_udf(count_batch, "long")(sanitize_text())
    )
