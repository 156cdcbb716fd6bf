"""Encoding and decoding against the tokenizers library."""

import os

from tokenizers import Tokenizer

from reglink.llm.word_bpe import encode_documents


def test_equals_library(spark, sf0001):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    odd = [None, "", "  ", "It's<|endoftext|>HERE", "x" * 5000, "!?" * 90, "é 日本語 😀 \x1c\x85 ΑΣ 123", "a\n\n b"]
    texts = odd + [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = encode_documents(docs, path).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert encode_documents(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0
