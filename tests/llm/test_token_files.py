import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from wardline.llm.token_files import END_ID, Encoder, read_tokens, write_tokens

# Pieces of made-up texts: contractions, runs of white space, several scripts, new and rare characters.
PIECES = [*" \n\t'strevldm.,A1é中²—’😀\x85\xa0\x1c ᠎ 　\U00020000", "  ", "'ll", "the", " of", "١٢", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer_file():
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


def _whole(tokenizer, text):
    return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4")


def test_words_give_the_ids_of_whole_texts(tokenizer_file):
    chance = random.Random(5)
    texts = ["", *["".join(chance.choices(PIECES, k=chance.randint(1, 25))) for _ in range(5000)]]
    with open(tokenizer_file, encoding="utf-8") as f:
        encoder = Encoder(f.read(), remembered=100)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for start in range(0, len(texts), 500):
        some = texts[start : start + 500]
        for text, ids in zip(some, encoder.encode(some)):
            assert np.array_equal(np.frombuffer(ids, "<u2"), _whole(tokenizer, text)), repr(text)


def test_new_words_share_calls_and_common_ones_stay_known(tokenizer_file, monkeypatch):
    given, ids = [], Encoder._ids
    monkeypatch.setattr(Encoder, "_ids", staticmethod(lambda tokenizer, texts: given.extend(texts) or ids(tokenizer, texts)))
    with open(tokenizer_file, encoding="utf-8") as f:
        encoder = Encoder(f.read(), remembered=100)
    texts = [" ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(600)), "it's 'll", ""]  # made-up words
    first = [bytes(x) for x in encoder.encode(texts)]
    assert len(given) < 20  # not one text for each of 600 words
    given.clear()
    assert [bytes(x) for x in encoder.encode(texts)] == first and not given


def test_files_hold_every_document_in_order(spark, tokenizer_file, tmp_path):
    rows = [(7, "the last one"), (1, None), (3, ""), (2, "don't  stop\n\nthere " * 3000), (5, "twice"), (5, "twice")]
    write_tokens(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), tokenizer_file, str(tmp_path / "files"))
    tokenizer, start, expected = Tokenizer.from_file(tokenizer_file), 0, []
    for doc, text in sorted(rows, key=lambda r: r[0]):
        ids = np.append(_whole(tokenizer, text or ""), END_ID).astype("<u4")
        expected.append((doc, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, read_tokens(spark, str(tmp_path / "files")).collect())) == expected
