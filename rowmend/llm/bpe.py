"""Encoding texts with a byte-pair vocabulary, and decoding them again.

A task encodes each distinct word once, with `rowmend.llm.merges`, and assembles the texts in Arrow.
The ``tokenizers`` library only normalises and splits words, so that its Unicode tables apply.
"""

import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rowmend.llm.arrays import (
    sizes_to_offsets,
    list_parent_indices,
    pack,
    to_list_array,
    unpack,
)
from rowmend.llm.batches import BatchFunction, BatchCache, apply_text_udf
from rowmend.llm.merges import MergeTable
from rowmend.llm.words import Words

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "normalized", "lstrip", "rstrip")
_DECODE_BATCH_ROWS = 256

# The alphabet of byte-level vocabularies: visible bytes stand for themselves, the others count up from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_UNPRINTABLE_BYTE = dict(
    enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}), 0x100)
)

_WHITESPACE_LAST_BYTES = [
    character.encode()[-1]
    for character in map(chr, range(0x3001))
    if character.isspace()
]


@dataclass(frozen=True)
class BpeTokenizer:
    """A vocabulary, which travels to the tasks with the job. ``splitter`` is its file without the model.

    One that ``is_lossless`` keeps white space in its tokens, and decoding gives the text back exactly.
    """

    tokens: list[str]
    rules: np.ndarray
    word_end: str
    added_tokens: dict[str, int]
    splitter: str
    is_lossless: bool

    @classmethod
    def from_file(cls, path: str | Path) -> "BpeTokenizer":
        """Read a ``tokenizer.json`` of a byte-level BPE: a lossless one, or one that drops white space.

        The latter must have no decoder, and other kinds are refused. Its truncation and padding are not applied.
        """
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        added = config["added_tokens"]
        splitter = json.dumps(
            config
            | {"model": {"type": "BPE", "vocab": {}, "merges": []}, "added_tokens": []}
        )
        is_lossless = _is_lossless(config)
        if (
            model["type"] != "BPE"
            or any(map(model.get, _UNSUPPORTED_MODEL_OPTIONS))
            or any(
                token.get(option)
                for token in added
                for option in _UNSUPPORTED_TOKEN_OPTIONS
            )
            or any(re.search(r"\s", token["content"]) for token in added)
            or not (is_lossless or _drops_whitespace(config, splitter))
        ):
            raise ValueError(
                f"{path} is not a plain BPE that is lossless or drops white space"
            )
        ids = model["vocab"] | {token["content"]: token["id"] for token in added}
        names = {number: token for token, number in ids.items()}
        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        rules = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        return cls(
            tokens=[names.get(number) for number in range(max(names) + 1)],
            rules=np.array(rules, np.int32).reshape(-1, 3),
            word_end=model.get("end_of_word_suffix") or "",
            added_tokens={token["content"]: token["id"] for token in added},
            splitter=splitter,
            is_lossless=is_lossless,
        )

    def encode(self, docs: DataFrame, with_decoded: bool = False) -> DataFrame:
        """Add ``ids``: the tokens of the whole ``text``, or none if it is null. No special tokens are added.

        Those that the text spells out get their own ids. ``with_decoded`` also adds the result of `decode`.
        """

        def start() -> BatchFunction:
            encoder, decoder = _Encoder(self), _Decoder(self)

            def results(texts: pa.Array) -> list[pa.Array]:
                ids = encoder.encode(texts)
                return [ids, decoder.decode(ids)] if with_decoded else [ids]

            return results

        return apply_text_udf(
            docs,
            "ids array<int>, decoded string" if with_decoded else "ids array<int>",
            start,
        )

    def decode(self, rows: DataFrame) -> DataFrame:
        """Add ``decoded``: the tokens of ``ids``, special ones included, joined by spaces unless they are lossless.

        Null and unknown ids are skipped, a null list gives the empty text, and bytes that are not UTF-8 give U+FFFD.
        """

        @F.arrow_udf("string")
        def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decoder = _Decoder(self)
            for ids in batches:
                for start in range(0, len(ids), _DECODE_BATCH_ROWS):
                    yield decoder.decode(ids[start : start + _DECODE_BATCH_ROWS])

        return rows.withColumn("decoded", decoded("ids"))


class _Encoder:
    """Texts are cut at white space into chunks, chunks into added tokens and words, and words into tokens."""

    def __init__(self, tokenizer: BpeTokenizer):
        self._merges = MergeTable(tokenizer.rules, len(tokenizer.tokens))
        self._chunks = (
            _split_keeping_whitespace
            if tokenizer.is_lossless
            else _split_dropping_whitespace
        )
        self._split_words = _build_pre_tokenizer(tokenizer.splitter)
        self._added = {
            token: np.int32(number).tobytes()
            for token, number in tokenizer.added_tokens.items()
        }
        longest_first = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._added_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._of_chunks, self._of_words = BatchCache(self._encode_chunks), BatchCache(
            self._encode_words
        )

        ids = {token: number for number, token in enumerate(tokenizer.tokens)}
        alphabet = [token for token in ids if token and len(token) == 1]
        self._inner_symbol, self._last_symbol = np.full(
            (2, max(map(ord, alphabet)) + 1), -1
        )
        for character in alphabet:
            self._inner_symbol[ord(character)] = ids[character]
            self._last_symbol[ord(character)] = ids[character + tokenizer.word_end]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return to_list_array(*_lookup_token_ids(*self._chunks(texts), self._of_chunks))

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        if not self._added_pattern.search(" ".join(chunks)):
            return self._encode_plain(chunks)
        parts = list(map(self._added_pattern.split, chunks))
        plain = list({part for own in parts for part in own} - self._added.keys())
        encoded = dict(zip(plain, self._encode_plain(plain))) | self._added
        return [b"".join(map(encoded.get, own)) for own in parts]

    def _encode_plain(self, chunks: list[str]) -> list[bytes]:
        words = pa.array(list(map(self._split_words, chunks)), pa.list_(pa.string()))
        return _pack_token_ids(
            *_lookup_token_ids(words.values, words.offsets.to_numpy(), self._of_words)
        )

    def _encode_words(self, words: list[str]) -> list[bytes]:
        characters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        bounds = sizes_to_offsets(np.fromiter(map(len, words), np.int64, len(words)))
        symbols = self._inner_symbol[characters]
        symbols[bounds[1:] - 1] = self._last_symbol[characters[bounds[1:] - 1]]
        return _pack_token_ids(*self._merges.encode(symbols, bounds))


class _Decoder:
    def __init__(self, tokenizer: BpeTokenizer):
        def spelling(token: str) -> bytes:
            if tokenizer.is_lossless and token not in tokenizer.added_tokens:
                return token.translate(_CODEPOINT_TO_UNPRINTABLE_BYTE).encode("latin-1")
            return token.encode()

        self._spellings = pa.array(
            [token and spelling(token) for token in tokenizer.tokens], pa.binary()
        )
        self._separator = b"" if tokenizer.is_lossless else b" "

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        numbers = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._spellings.take(
            pa.array(numbers, mask=(numbers < 0) | (numbers >= len(self._spellings)))
        )
        bounds = sizes_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        if tokens.null_count:
            tokens, bounds = (
                tokens.drop_null(),
                sizes_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
                    bounds
                ],
            )
        joined = pc.binary_join(to_list_array(tokens, bounds), self._separator)
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()],
                pa.string(),
            )


def _split_dropping_whitespace(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    words = Words(texts)
    return words.strings(), words.bounds


def _split_keeping_whitespace(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """The texts cut where white space begins, which no word spans, but not after what may be a wider space."""
    words = Words(texts)
    data, text_bounds = unpack(texts.fill_null(""), np.uint8)
    ends = words.ends - list_parent_indices(words.bounds)
    cuts = np.union1d(
        text_bounds, ends[~np.isin(data[ends - 1], _WHITESPACE_LAST_BYTES)]
    )
    return pack(data, cuts, pa.string()), np.searchsorted(cuts, text_bounds)


def _lookup_token_ids(
    strings: pa.Array, bounds: np.ndarray, memo: BatchCache
) -> tuple[np.ndarray, np.ndarray]:
    """The ids and bounds of lists of strings, each distinct one of which ``memo`` turns into packed ids."""
    distinct = strings.dictionary_encode()
    packed = pa.array(
        memo(distinct.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.binary()
    )
    ids, string_bounds = unpack(packed.take(distinct.indices), np.int32)
    return ids, string_bounds[bounds]


def _pack_token_ids(ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    return pack(ids, bounds).to_numpy(zero_copy_only=False).tolist()


def _build_pre_tokenizer(config: str) -> Callable[[str], list[str]]:
    """Normalise a text, and give its words with one character per byte."""
    steps = Tokenizer.from_str(config)
    normalise = steps.normalizer.normalize_str if steps.normalizer else str
    split = (
        steps.pre_tokenizer.pre_tokenize_str
        if steps.pre_tokenizer
        else lambda text: [(text, None)]
    )

    def by_library(text: str) -> list[str]:
        return [word for word, _ in split(normalise(text))]

    # On printable ASCII, the usual steps come down to lower case and one pattern.
    match json.loads(config):
        case {
            "normalizer": {
                "normalizers": [
                    {"type": "NFC"},
                    {"pattern": {"Regex": r"\s+"}, "content": " "},
                    {"type": "Lowercase"},
                ]
            },
            "pre_tokenizer": {
                "pretokenizers": [
                    {
                        "pattern": {"Regex": pattern},
                        "behavior": "Removed",
                        "invert": True,
                    },
                    {
                        "type": "ByteLevel",
                        "add_prefix_space": False,
                        "use_regex": False,
                    },
                ]
            },
        } if (
            "(" not in pattern
        ):
            find = regex.compile(pattern).findall
            return lambda text: (
                find(text.lower())
                if text.isascii() and text.isprintable()
                else by_library(text)
            )
    return by_library


def _is_lossless(config: dict) -> bool:
    match config:
        case {
            "normalizer": None,
            "pre_tokenizer": {
                "type": "ByteLevel",
                "add_prefix_space": False,
            } as splitting,
            "decoder": {"type": "ByteLevel"},
        }:
            return splitting.get("use_regex", True) and not config["model"].get(
                "end_of_word_suffix"
            )
    return False


def _drops_whitespace(config: dict, splitter: str) -> bool:
    return not config["decoder"] and _build_pre_tokenizer(splitter)(
        " a\t\n\v\f\r b "
    ) == ["a", "b"]
