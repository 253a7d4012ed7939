"""Byte-level BPE: exact round trips, and long texts encoded as if in one piece."""

import os

import numpy as np
import pytest
from crashwx.llm.byte_bpe import decode_documents, encode, encode_documents, encoding_of
from crashwx.llm.jobs import RANK_FILE


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


TEXTS = ["", "Hello world, it's 2024!", "naïve café \n\n  two  blanks \t tab", "x" * 5000, " " * 3000, " " * 3000 + "b",
         "a" + "\n \n" * 700 + "é", "<|endoftext|> is text", "日本語 テキスト 123abc", "don't   stop    em"]


def test_pieces_give_the_ids_of_the_whole_text(ranks):
    encoding = encoding_of(open(ranks, "rb").read())
    for text in [*TEXTS, " ".join(TEXTS)]:
        if "  " * 500 not in text and "\n \n" * 300 not in text:
            assert encode(encoding, text, size=3).tolist() == encoding.encode_ordinary(text)
        assert encoding.decode_bytes(encode(encoding, text).tolist()) == text.encode()


def test_long_blank_runs_are_one_match(ranks):
    encoding = encoding_of(open(ranks, "rb").read())
    # Short enough for the library itself, long enough for the separate path.
    for text in (" " * 1500, "a" + " " * 1500 + "b", "a" + " \n" * 800 + "b", " " * 1200 + "\n"):
        assert encode(encoding, text).tolist() == encoding.encode_ordinary(text)


def test_round_trip_of_a_table(spark, ranks):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(None, "null id"), (99, None), (1, TEXTS[1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = decode_documents(encode_documents(docs, ranks), ranks).collect()
    assert sorted(bytes(r["decoded"]) for r in out) == sorted((t or "").encode() for _, t in rows)
    assert all(len(np.frombuffer(r["tokens"], "<u4")) == r["n_tokens"] for r in out)
    assert encode_documents(docs.limit(0), ranks).count() == 0
