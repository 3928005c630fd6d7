from __future__ import annotations

import hashlib
import json
import random
import struct
from itertools import product
from pathlib import Path

import pytest
import tokenizers

from tallyhouse.llm import queries
from tallyhouse.llm.merge_automaton import compile_merges
from tallyhouse.llm.stages import TOKENIZER_FILENAME
from tallyhouse.llm.tokenization import (
    decode_documents,
    encode_documents,
    load_tokenizer,
    resolve_tokenizer_path,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    read_parquet_rows,
    table,
)

BYTE_BPE_FILE = "byte_bpe_50k.json"
TRICKY = [
    "It's WE'LL 'tis ''s x's 12½ ΟΔΟΣ İ ǅ e\u0301 \u0301a \u212b",
    "a<|endoftext|>b <|startoftext|><|endoftext|>\u0301 <|ENDOFTEXT|> <|endof text|> </w> a</w>",
    "a\x1cb\x85c\u2028d\u3000e\u200bf\ufeffg 日本語 한국어 \U0001f469\u200d\U0001f4bb",
]


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer(resolve_tokenizer_path(TOKENIZER_FILENAME))


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILENAME))


def tokenize_with_reference(reference, rows):
    for doc_id, text in rows:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        yield doc_id, len(ids), struct.pack(f"<{len(ids)}I", *ids), reference.decode(
            ids, skip_special_tokens=False
        )


def test_query_matches_reference_tokenizer(spark, medium, library):
    expected = [
        (
            doc_id,
            count,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(decoded.encode()).hexdigest(),
        )
        for doc_id, count, ids, decoded in tokenize_with_reference(
            library, read_parquet_rows(medium, "documents", "doc_id", "text")
        )
    ]
    assert_rows_equal(queries.bpe_round_trip(spark, medium), expected)


def test_edge_case_rows_match_reference_tokenizer(spark, tokenizer, library):
    rng = random.Random(0)
    noise = "".join(
        chr(rng.choice([rng.randrange(0xD800), rng.randrange(0x250), 32]))
        for _ in range(20_000)
    )
    long_words = ["a" * 50_001, "".join(rng.choices("etaoinsh", k=100_000)), "!" * 999]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *TRICKY, noise, *long_words]),
        (None, "twice"),
        (None, "twice"),
    ]
    expected = list(tokenize_with_reference(library, rows))
    encoded_df = encode_documents(create_documents_df(spark, rows), tokenizer)
    assert_rows_equal(encoded_df, [row[:3] for row in expected])
    assert_rows_equal(
        decode_documents(encoded_df, tokenizer), [(row[0], row[3]) for row in expected]
    )


def test_concatenated_tokens_match_reference_tokenizer(tokenizer, library):
    rng = random.Random(1)
    subwords = [label.removesuffix("</w>") for label in tokenizer.automaton.labels]
    for word in [
        *subwords,
        *("".join(rng.choices(subwords, k=3)) for _ in range(20_000)),
    ]:
        assert tokenizer.automaton.encode(word) == [
            token.id for token in library.model.tokenize(word)
        ]


@pytest.mark.parametrize("seed", range(20))
def test_all_short_words_match_reference_with_random_merges(seed):
    rng = random.Random(seed)
    labels = ["a", "b", "a$", "b$"]
    merges = []
    while len(merges) < 10:
        left = rng.choice([label for label in labels if "$" not in label])
        right = rng.choice(labels)
        if left + right not in labels:
            labels.append(left + right)
            merges.append((left, right))
    vocabulary = {label: token_id for token_id, label in enumerate(labels)}
    automaton = compile_merges(vocabulary, merges, "$")
    model = tokenizers.models.BPE(vocabulary, merges, end_of_word_suffix="$")
    for word in (
        "".join(letters)
        for size in range(1, 10)
        for letters in product("ab", repeat=size)
    ):
        assert automaton.encode(word) == [token.id for token in model.tokenize(word)]


def test_byte_level_bpe_matches_reference_and_round_trips(spark, small):
    rng = random.Random(2)
    path = resolve_tokenizer_path(BYTE_BPE_FILE)
    tokenizer = load_tokenizer(path)
    reference = tokenizers.Tokenizer.from_file(path)
    fragments = [
        *" \t\n\r\x0b\x0c\x1c\x85\xa0\xad\u3000'a1!é日",
        "  ",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *TRICKY,
        "".join(map(chr, range(0x800))),
        " " * 999,
        "a" * 50_001,
    ]
    texts += ["".join(rng.choices(fragments, k=30)) for _ in range(2000)]
    texts += [
        reference.decode(rng.choices(range(reference.get_vocab_size()), k=40))
        for _ in range(2000)
    ]
    rows = list(
        enumerate(
            [
                *texts,
                *(text for (text,) in read_parquet_rows(small, "documents", "text")),
            ]
        )
    )
    encoded = encode_documents(
        create_documents_df(spark, rows).coalesce(1), tokenizer, decode=True
    ).toArrow()
    assert_rows_equal(encoded, tokenize_with_reference(reference, rows))
    assert_rows_equal(
        encoded.select(["doc_id", "decoded"]),
        [(doc_id, text or "") for doc_id, text in rows],
    )

    truncated_ids = reference.encode("\U0001f600").ids[:1]
    packed_df = table(
        spark,
        [(1, struct.pack("<I", *truncated_ids)), (2, None)],
        "doc_id long, ids binary",
    )
    assert_rows_equal(
        decode_documents(packed_df.coalesce(1), tokenizer),
        [(1, reference.decode(truncated_ids)), (2, "")],
    )


@pytest.mark.parametrize(
    "name, change",
    [
        (BYTE_BPE_FILE, {"normalizer": {"type": "Strip"}}),
        (
            BYTE_BPE_FILE,
            {"pre_tokenizer": {"type": "ByteLevel", "add_prefix_space": True}},
        ),
        (BYTE_BPE_FILE, {"pre_tokenizer": {"type": "ByteLevel", "use_regex": False}}),
        (TOKENIZER_FILENAME, {"decoder": {"type": "BPEDecoder"}}),
    ],
)
def test_rejects_unsupported_tokenizer_configs(tmp_path, name, change):
    config = json.loads(Path(resolve_tokenizer_path(name)).read_bytes())
    (tmp_path / name).write_text(json.dumps(config | change))
    with pytest.raises(ValueError, match="word ends"):
        load_tokenizer(resolve_tokenizer_path(name, str(tmp_path)))


def test_empty_input(spark, tokenizer):
    assert (
        encode_documents(create_documents_df(spark, []), tokenizer, decode=True).count()
        == 0
    )
