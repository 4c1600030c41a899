"""Token ids: chunked encoding against encoding each text in one go."""

import os

import pytest
import tiktoken

from popcover.llm import bpe


@pytest.fixture(scope="module")
def ranks():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return bpe.read_ranks(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))


# Made-up texts whose chunk ends fall into words, contractions, numbers and white space.
TEXTS = [None, "", " ", "plain words", "it's they'll we're " * 40, "a" * 500, "12 345   6\n\n\n7 \t " * 30, "schöne Grüße 日本語 🙂 " * 25,
         "<|endoftext|> x" * 20, " " * 300 + "end", "!?.. 'r 're 'reed" * 33, "word " + "b" * 400 + " word"]


@pytest.mark.parametrize("chunk, overlap", [(50_000, 1_000), (60, 15), (41, 7)])
def test_equal_to_encoding_the_whole_text(spark, ranks, chunk, overlap):
    whole = tiktoken.Encoding("whole", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame(list(enumerate(TEXTS)) + [(1, "")], "doc_id long, text string").selectExpr("*", "'x' AS ids", "struct(doc_id) AS extra")
    rows = bpe.decode(bpe.encode(docs, ranks, chunk=chunk, overlap=overlap), ranks).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        text = TEXTS[r["doc_id"]]
        assert r["text"] == text and r["extra"]["doc_id"] == r["doc_id"]
        assert r["ids"] == whole.encode_ordinary(text or "")
        assert bytes(r["decoded"]) == (text or "").encode()


def test_empty_table(spark, ranks):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.decode(bpe.encode(docs, ranks), ranks).collect() == []


def test_chunks_without_a_common_boundary_are_split_again():
    text = "start " + "x" * 90 + " end of it"
    step, overlap = 30, 5
    chunks = [text[i:i + step + overlap] for i in range(0, len(text) - overlap, step)]
    assert bpe.stitch(chunks, [bpe.boundaries(c) for c in chunks], step) == ["start", " " + "x" * 90, " end", " of", " it"]
