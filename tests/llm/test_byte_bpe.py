"""Tests for the SentencePiece-backed byte BPE tokenizer: tiktoken parity and round-trip decoding."""

import base64
import os
import random
from pathlib import Path

import pytest
import tiktoken
from pyspark.sql import functions as F

from tastegrid.llm.byte_bpe import SPLIT_PATTERN, ByteBpe
from tastegrid.llm.queries import RANK_FILE
from tests.comparing import rows_of
from tests.llm.corpus import get_physical_plan, generate_text, table

BYTE_VOCABULARY = {bytes([byte]): byte for byte in range(256)}
EDGE_CASE_CHARACTERS = (
    "ab's 1\t\n\r\0\x1c\x1f\x85\xa0\u2028\u200b\ufeff\u0301▁⁇ß漢字٣😀<|>"
)
TEXTS = [
    *[
        None,
        "",
        " ",
        "  leading and trailing  ",
        "It's WE'LL\r\n\r\n  x",
        "<|endoftext|> <unk> <s>",
        "ﬁ Ａ ½",
    ],
    *["a" * 5001, " " * 3000, "=" * 777, generate_text(1, 30_000), "same", "same"],
    "".join(map(chr, range(0x3000))),
    *[
        "".join(random.Random(seed).choices(EDGE_CASE_CHARACTERS, k=60))
        for seed in range(200)
    ],
]


@pytest.mark.parametrize("file_name", [RANK_FILE, "byte_bpe_50k.tiktoken"])
def test_encoding_matches_tiktoken_and_round_trips(spark, file_name):
    path = Path(os.environ["TOKENIZER_DIR"], file_name)
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    reference = tiktoken.Encoding(
        "expected", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    tokenizer = ByteBpe.from_rank_file(path)
    encoded = (
        table(spark, enumerate(TEXTS))
        .coalesce(2)
        .withColumn("ids", tokenizer.encode("text"))
    )
    result = encoded.withColumn("decoded", tokenizer.decode("ids"))
    assert get_physical_plan(result).count("apply(") == 1
    for row, text in zip(sorted(result.collect()), TEXTS, strict=True):
        assert row.ids == reference.encode_ordinary(text or "")
        assert row.decoded == (text or "").encode()


def test_merges_follow_rank_order_and_exact_token_matches_skip_merging(spark):
    tokenizer = ByteBpe(
        BYTE_VOCABULARY | {b"bc": 300, b"ab": 301, b"aa": 302, b"xyz": 400}
    )
    docs = table(spark, enumerate(["abc", "aaa", "xyz", "xyzz"]))
    expected = [(0, [97, 300]), (1, [302, 97]), (2, [400]), (3, [120, 121, 122, 122])]
    assert rows_of(docs.select("doc_id", tokenizer.encode("text"))) == expected
    assert (
        docs.limit(0).select(tokenizer.decode(tokenizer.encode("text"))).collect() == []
    )


def test_unknown_ids_decode_to_null_and_invalid_utf8_is_replaced(spark):
    tokenizer = ByteBpe(BYTE_VOCABULARY)
    ids_df = table(
        spark,
        enumerate([[104, 255], [], None, [104, None], [999]]),
        "number int, ids array<int>",
    )
    decoded = rows_of(ids_df.coalesce(1).select("number", tokenizer.decode("ids")))
    assert [content for _, content in decoded] == [b"h\xff", b"", None, None, None]
    assert spark.range(1).select(
        tokenizer.encode(F.lit(b"\xff").cast("string"))
    ).first()[0] == [0xEF, 0xBF, 0xBD]


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        ByteBpe({b"a": 0})
