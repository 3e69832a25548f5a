"""Token files: exact round trips, and ids equal to those of whole texts."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from hexwatch.llm.token_files import encode_documents, pack, unpack


@pytest.fixture(scope="module")
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def test_round_trip_of_all_widths():
    rng = np.random.default_rng(3)
    for n in (0, 1, 59, 60, 61, 127, 128, 129, 5000):
        for top in (1, 2, 9, 50_000, 1 << 20, 1 << 33, 1 << 59, 1 << 60, (1 << 64) - 1):
            ids = rng.integers(0, top, n, dtype=np.uint64, endpoint=True)
            ids[rng.random(n) < 0.5] = 0
            assert np.array_equal(unpack(*pack(ids), n), ids), (n, top)
    words, offsets, _ = pack(np.zeros(1280, np.uint64))
    assert len(words) == 30 and offsets.tolist() == list(range(0, 31, 3))


# Made up for the test.
TEXTS = ["", " ", "a", "Hello, it's me  and   you", "tabs\t \n lines \n\n  x ", "<|endoftext|> in <|endoftext|>text", "café ß 日本 \U0001f600", "x  y   z", None, "word " * 3000, "a \x1c b \x85 c"]


def test_ids_equal_whole_text_encoding(spark, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    rows = [(100 - i, t, 5) for i, t in enumerate(TEXTS)] + [(100, "", 5), (None, "b", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(5)
    found = encode_documents(docs, tokenizer_file).collect()
    start, expected = 0, []
    for d, t, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]
        expected.append((d, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, found), key=lambda r: r[1]) == expected


def test_empty_table(spark, tokenizer_file):
    assert encode_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file).collect() == []
