"""Word hashes and token ids against plain Python and the tokenizer library."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from ledgerflow.llm.bpe import Encoder, count_tokens
from ledgerflow.llm.words import NOT_SPACE, split_words

ODD = [None, "", " ", "it's he'll 'sabc  's !'s \n's", "a  b\n\n c \t\n", "x<|endoftext|>y <|endoftext|>", "aaaaaaaaaaa",
       "日本語 テスト １２３", "a'’s", "don't\x1ca\x85b　c", "'", "zwölf Öl", "a" * 30_000]


@pytest.fixture(scope="module")
def spec():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_equal_words_have_equal_hashes():
    texts = ["The the\tTHE cat", None, "", "cat", "  dog\x0bcat "]
    words = split_words(pa.array(texts), NOT_SPACE)
    assert np.diff(words.first).tolist() == [4, 0, 0, 1, 2]
    h = words.hashes.tolist()
    assert h[0] == h[1] == h[2] and h[3] == h[4] == h[6] and len(set(h)) == 3


def test_ids_equal_the_library(spec):
    from tokenizers import Tokenizer
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choices("'sdtrevml \n\t!1aé<|>漢", k=rng.randint(0, 40))) for _ in range(800)]
    ids, sizes = Encoder(spec, remember=500).encode(texts)
    got = np.split(ids, np.cumsum(sizes)[:-1])
    library = Tokenizer.from_str(spec)
    assert [g.tolist() for g in got] == [library.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_counts_keep_other_columns(spark, spec):
    docs = spark.createDataFrame([(1, "hello world", "x"), (1, None, "y"), (None, "", None)], "doc_id long, text string, n_tokens string")
    rows = count_tokens(docs, spec, limit=1).collect()
    assert [(r.doc_id, r.n_bytes, r.n_tokens, r.over_limit) for r in rows] == [(1, 11, 2, True), (1, 0, 0, False), (None, 0, 0, False)]
    assert count_tokens(docs.limit(0), spec).count() == 0
