import os
import random

import pytest
import tiktoken
import tokenizers

from roadwatch.llm.bpe import Codec, decoded, encoded, token_counts

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no vocabularies")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def odd_texts():
    """Made-up texts with every kind of spacing, script and length."""
    rng = random.Random(3)
    parts = [" ", "  ", "\n", " \n ", "\t", "\r\n", "\x1c", " ", "　", "it's", "THE", "été", "漢字", "1234", "½", "🙂👍🏽", "...!?", "<|endoftext|>", "é", "under_score", "the", " of", "\x00"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 60))) for _ in range(300)]
    return [*texts, "", None, " ", "a", "word " * 400 + " ", "x" * 5000, "abcdefgh" * 100, "é" * 900, "one two  three", "end "]


def test_counts_match_the_library(spark):
    texts = odd_texts()
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    frame = spark.createDataFrame(list(enumerate(texts)), "n long, text string")
    for r in token_counts(frame, path).collect():
        assert r.n_tokens == len(library.encode(r.text or "", add_special_tokens=False).ids), repr(r.text)
    assert token_counts(frame.limit(0), path).count() == 0


def test_ids_match_the_library_and_decode_exactly(spark):
    texts = odd_texts()
    path = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=Codec(file.read()).ranks, special_tokens={})
    frame = spark.createDataFrame(list(enumerate(texts)), "n long, text string")
    for r in decoded(encoded(frame, path), path).collect():
        assert r.ids == library.encode_ordinary(texts[r.n] or ""), repr(texts[r.n])
        assert bytes(r.decoded).decode() == (texts[r.n] or "")
    assert encoded(frame.limit(0), path).count() == 0
