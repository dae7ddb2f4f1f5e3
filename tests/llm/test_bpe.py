"""Tests for byte-pair encoding against the tokenizers library and a naive reference implementation."""

import json
import os
import random
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from rowmend.llm.arrays import sizes_to_offsets
from rowmend.llm.bpe import BpeTokenizer
from rowmend.llm.jobs import TOKENIZER_FILE, load_default_tokenizer, tokenize_documents
from rowmend.llm.merges import NO_TOKEN, MergeTable
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    collect_by_doc_id,
    documents,
    with_clashing_columns,
)
from tests.support import create_df

TRICKY_TEXTS = [
    "It's they'RE we'll 'tis don't''s 12,345.6",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext|",
    "ΟΔΟΣ Σ e\u0301 \u0301e \u1100\u1161 \u212b ǅ ﬁ ² Ⅷ",
    "aaaaaaaaaaaaaaaaaaaaaaaaa !!!!!!!!!!!!!!!!! hahahahahahaha",
    "zero\u200bwidth\u2028line\u180evowel\ufeff",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


@pytest.fixture(scope="module")
def tokenizer():
    return load_default_tokenizer()


def encode_and_decode(reference_tokenizer, texts):
    encodings = reference_tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [
        (
            encoding.ids,
            reference_tokenizer.decode(encoding.ids, skip_special_tokens=False),
        )
        for encoding in encodings
    ]


def test_encode_and_decode_match_library_on_edge_cases(spark, tokenizer, library):
    rng = random.Random(0)
    code_points = [*range(0x3100), *range(0x1F300, 0x1F700), *range(0x10400, 0x10450)]
    unicode_chars = [*map(chr, code_points), *" " * 2_000]
    ascii_chars = [*map(chr, range(32, 127)), *"' st" * 9]
    texts = [
        *EDGE_CASE_TEXTS,
        *TRICKY_TEXTS,
        *(
            "".join(rng.choices(alphabet, k=80))
            for alphabet in [unicode_chars, ascii_chars] * 300
        ),
    ]
    docs = with_clashing_columns(documents(spark, texts), "ids")
    result = tokenizer.decode(tokenizer.encode(docs))
    assert collect_by_doc_id(result, "ids", "decoded") == encode_and_decode(
        library, texts
    )
    assert_input_columns_preserved(result, docs, replaced=["ids"])


def test_job_digests_match_library(spark, data_dir, library):
    texts = collect_by_doc_id(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "text"
    )
    expected = [
        (
            len(ids),
            sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            sha256(decoded.encode()).hexdigest(),
        )
        for ids, decoded in encode_and_decode(library, texts)
    ]
    assert (
        collect_by_doc_id(
            tokenize_documents(spark, data_dir),
            "n_tokens",
            "ids_sha256",
            "decoded_sha256",
        )
        == expected
    )


def test_unknown_and_null_ids_are_skipped(spark, tokenizer):
    df = create_df(
        spark,
        "doc_id int, ids array<bigint>",
        (0, None),
        (1, [None, -1, 320, 10**10, 49407]),
    )
    assert collect_by_doc_id(tokenizer.decode(df), "decoded") == [
        "",
        "a</w> <|endoftext|>",
    ]


def test_empty_input(spark, tokenizer):
    assert tokenizer.encode(create_df(spark, DOCUMENT_SCHEMA)).isEmpty()


class TestLosslessVocabulary:
    @pytest.fixture
    def path(self):
        return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def test_ids_match_library_and_round_trip(self, spark, path):
        rng = random.Random(0)
        whitespace = [
            character for character in map(chr, range(0x3100)) if character.isspace()
        ]
        fragments = [
            *whitespace,
            *" \n" * 9,
            *"a1.'sртà\u180e\u200b😀",
            "the",
            "'ll",
            "<|endoftext|>",
        ]
        texts = [
            *EDGE_CASE_TEXTS,
            *TRICKY_TEXTS,
            *("".join(rng.choices(fragments, k=size % 60)) for size in range(1_200)),
        ]
        tokenizer = BpeTokenizer.from_file(path)
        actual = collect_by_doc_id(
            tokenizer.decode(tokenizer.encode(documents(spark, texts))),
            "ids",
            "decoded",
        )
        assert actual == encode_and_decode(Tokenizer.from_file(str(path)), texts)
        assert [decoded for _, decoded in actual] == [text or "" for text in texts]

    def test_batch_of_null_and_empty_texts(self, spark, path):
        encoded = BpeTokenizer.from_file(path).encode(
            documents(spark, [None, ""], 1), with_decoded=True
        )
        assert collect_by_doc_id(encoded, "ids", "decoded") == [([], "")] * 2

    def test_invalid_utf8_replacement_matches_library(self, spark, path):
        rng = random.Random(0)
        id_lists = [rng.choices(range(300), k=12) for _ in range(300)]
        decoded = BpeTokenizer.from_file(path).decode(
            create_df(spark, "doc_id int, ids array<int>", *enumerate(id_lists))
        )
        assert collect_by_doc_id(decoded, "decoded") == Tokenizer.from_file(
            str(path)
        ).decode_batch(id_lists)

    @pytest.mark.parametrize(
        "change", [{"decoder": None}, {"normalizer": {"type": "NFKC"}}]
    )
    def test_rejects_unsupported_tokenizer_config(self, path, tmp_path, change):
        modified_path = tmp_path / "tokenizer.json"
        modified_path.write_text(
            json.dumps(json.loads(path.read_text(encoding="utf-8")) | change)
        )
        with pytest.raises(ValueError, match="lossless or drops white space"):
            BpeTokenizer.from_file(modified_path)


@pytest.mark.parametrize("seed", range(30))
def test_falls_back_to_exact_merge_only_when_longest_match_is_wrong(seed, monkeypatch):
    rng = random.Random(seed)
    vocab = [(0,), (1,)]
    rules = {}
    while len(vocab) < 25:
        left, right = (min(rng.choices(range(len(vocab)), k=3)) for _ in range(2))
        if vocab[left] + vocab[right] not in vocab:
            rules[left, right] = len(vocab)
            vocab.append(vocab[left] + vocab[right])

    def apply_merges(word):
        while candidates := [
            (rules[pair], pos)
            for pos, pair in enumerate(pairwise(word))
            if pair in rules
        ]:
            token, pos = min(candidates)
            word = [*word[:pos], token, *word[pos + 2 :]]
        return word

    def to_lists(values, offsets):
        return [
            [value for value in values[start:end] if value != NO_TOKEN]
            for start, end in pairwise(offsets)
        ]

    words = [
        rng.choices([0, 1], k=size) for size in [*range(1, 15)] * 15 + [64, 65, 150]
    ]
    symbols = np.concatenate(words)
    offsets = sizes_to_offsets([len(word) for word in words])
    merges = MergeTable(
        np.array([(*pair, token) for pair, token in rules.items()]), len(vocab)
    )
    fallback_words = []
    original_merge = merges.merge_exactly
    monkeypatch.setattr(
        merges,
        "merge_exactly",
        lambda *batch: fallback_words.extend(to_lists(*batch))
        or original_merge(*batch),
    )
    assert to_lists(*merges.encode(symbols, offsets)) == list(map(apply_merges, words))
    greedy_encodings = to_lists(merges.longest_matches(symbols, offsets), offsets)
    assert fallback_words == [
        word
        for word, encoding in zip(words, greedy_encodings)
        if encoding != apply_merges(word)
    ]
