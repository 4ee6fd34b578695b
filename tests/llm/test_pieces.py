"""Encoding against the sentencepiece library, on texts made up for the test."""

import os

from sentencepiece import SentencePieceProcessor

from newslens.llm import pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

TEXTS = [
    None, "", " ", "  two  blanks ", "Hello, world!\nNew line\tand tab.", "▁marked▁ ▁", "a" * 3000,
    "<s> </s> <unk> <0x0A> ids", "naïve café 你好 😀 ²3.5e10", "x\x00y \r\n\r\n z", "the the the  the\n\nthe", "aaaa aaaaa ....... ((()))",
]


def test_ids_and_texts_equal_the_library(spark):
    library = SentencePieceProcessor(model_file=MODEL)
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, ids string")
    got = pieces.encode_texts(docs, MODEL).collect()
    assert len(got) == len(rows) + 1
    for r in got:
        ids = library.encode(TEXTS[r["doc_id"]] or "")
        assert r["ids"] == ids and r["n_tokens"] == len(ids), TEXTS[r["doc_id"]]
        assert r["decoded"] == library.decode(ids)


def test_empty_table(spark):
    assert pieces.encode_texts(spark.createDataFrame([], "doc_id long, text string"), MODEL).count() == 0
