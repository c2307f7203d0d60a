import base64
import hashlib
import os
import random

import pyarrow as pa
import pytest
import tiktoken

from tablewright.llm import bpe

PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
ODD = ["", " ", "  ", "a  b", "a \n b", "it's 'sure 'll' ''s I'LL we'll've", "x\x00y　z 　", "'", "'r", "'re",
       "don't's", "  12ab٣ é́ ñ!!?  ", "\n\n\n", "tab\t\tend\t", "'s", "a 's", "日本語 テキスト 🙂🙂", "ab" * 4000, "a'",
       "9's9're", " '", "\n's", "q" * 3 + "'", "l'", "l 'l"]


@pytest.fixture(scope="module")
def library():
    content = open(bpe.default_rank_file(), "rb").read()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_tokens_equal_those_of_the_tokenizer_library(library):
    rng = random.Random(5)
    alphabet = "ab'strevmld  \n\t1é!Ω中 "
    texts = ODD + ["".join(rng.choices(alphabet, k=rng.randint(1, 60))) for _ in range(3000)]
    encode = bpe.encoder(bpe.encoding_tables(bpe.load_ranks(bpe.default_rank_file())))
    ids, ends = encode(pa.array(texts))
    for text, own, stop in zip(texts, ids.to_pylist(), ends.to_pylist()):
        assert list(memoryview(own).cast("I")) == library.encode_ordinary(text), repr(text)
        assert not own or memoryview(stop).cast("I")[-1] == len(text.encode())


def test_every_character_is_classed_as_the_tokenizer_library_does(library):
    """Between two letters, a letter joins both, white space or a number parts them in its own way."""
    encode = bpe.encoder(bpe.encoding_tables(bpe.load_ranks(bpe.default_rank_file())))
    points = [*range(1, 0xD800), *range(0xE000, 0x110000)]
    texts = ["".join(f"a{chr(p)}'s1{chr(p)}2!{chr(p)}!" for p in points[i:i + 500]) for i in range(0, 0x33000, 500)]
    ids, _ = encode(pa.array(texts))
    for text, own in zip(texts, ids.to_pylist()):
        assert list(memoryview(own).cast("I")) == library.encode_ordinary(text), hex(ord(text[1]))


def test_round_trip_of_odd_rows(spark):
    rows = [(i, t, "x") for i, t in enumerate(ODD)] + [(1, " ", "x"), (None, None, None)]
    docs = spark.createDataFrame(rows, "id long, text string, Token_Ids string")
    path = bpe.default_rank_file()
    out = bpe.decode_tokens(bpe.encode_texts(docs, path), path)
    assert out.columns == ["id", "text", "token_ids", "token_ends", "decoded"]
    got = out.collect()
    assert len(got) == len(rows)
    assert all(bytes(r.decoded) == (r.text or "").encode() for r in got)
    assert bpe.encode_texts(docs.limit(0), path).count() == 0


def test_documents_round_trip(spark, sf001):
    got = bpe.token_round_trip(spark, sf001).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()}
    assert len(got) == len(texts)
    assert all(r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest() for r in got)
