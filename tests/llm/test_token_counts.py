"""Numbers of tokens, against the libraries' ids of whole texts."""

import os
import random

import pytest

from routelake.llm.token_counts import count_tokens

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not os.path.exists(os.path.join(FOLDER, "piece_bpe_32k.model")), reason="TOKENIZER_DIR holds no tokenizer files")


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_equal_the_library_however_texts_are_cut(spark, name):
    path, rng = os.path.join(FOLDER, name), random.Random(7)
    signs = [*"abcdeXY 0129  .,;\n\té你好世界▁'<|", "<s>", "</s>", "<|endoftext|>", "hello world ", "the "]
    texts = ["".join(rng.choices(signs, k=rng.randrange(300))) for _ in range(200)]
    texts += [None, "", " ", "▁", "x" * 5000, "rain and sun " * 20000, "same", "same"]
    if name.endswith(".json"):
        from tokenizers import Tokenizer
        library = Tokenizer.from_file(path)
        wanted = [len(library.encode(text or "", add_special_tokens=False).ids) for text in texts]
    else:
        from sentencepiece import SentencePieceProcessor
        wanted = [len(ids) for ids in SentencePieceProcessor(model_file=path).encode([text or "" for text in texts])]
    docs = spark.createDataFrame([(n, text, -1) for n, text in enumerate(texts)], "doc_id long, text string, n_tokens int")
    for part_chars, batch_bytes in ((7, 100), (1 << 16, 1 << 20)):
        got = sorted(count_tokens(docs, path, part_chars, batch_bytes).collect())
        assert [tuple(r) for r in got] == [(n, len((text or "").encode()), tokens) for n, (text, tokens) in enumerate(zip(texts, wanted))]
    assert count_tokens(docs.limit(0), path).count() == 0
