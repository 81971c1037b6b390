"""Byte-level BPE against the tokenizers library, and its lookahead against brute force."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from deskpulse.llm import bpe


@pytest.fixture(scope="module")
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def vocabulary(tokenizer_file):
    return bpe.load_vocabulary(tokenizer_file)


def _vocabulary(pairs):
    """A vocabulary over single letters and the given merges."""
    letters = sorted({bytes([b]) for p in pairs for t in p for b in t})
    tokens = letters + [x + y for x, y in pairs]
    ids = {t: i for i, t in enumerate(tokens)}
    merges = {(ids[x], ids[y]): (rank, ids[x + y]) for rank, (x, y) in enumerate(pairs)}
    return bpe.Vocabulary(tokens, merges, {}, bpe.sufficient_lookahead(pairs), [ids.get(bytes([b]), 0) for b in range(256)])


def _random_merges(rnd, n):
    made, pairs = [b"a", b"b", b"c"], []
    while len(pairs) < n:
        x, y = rnd.choice(made), rnd.choice(made)
        if x + y not in made:
            made.append(x + y)
            pairs.append((x, y))
    return pairs


def _ends(text, vocabulary):
    return set(np.cumsum([len(vocabulary.tokens[i]) for i in bpe.merged(text, vocabulary)]).tolist())


def test_no_later_text_moves_a_boundary_before_the_lookahead():
    rnd = random.Random(3)
    for _ in range(300):
        vocabulary = _vocabulary(_random_merges(rnd, rnd.randint(1, 9)))
        for _ in range(20):
            start = bytes(rnd.choices(b"abc", k=rnd.randint(1, 30)))
            more = bytes(rnd.choices(b"abc", k=rnd.randint(1, 12)))
            settled = len(start) - vocabulary.lookahead
            here, longer = _ends(start, vocabulary), _ends(start + more, vocabulary)
            assert {e for e in here if e < settled} == {e for e in longer if e < settled}


def test_chunks_give_the_tokens_of_the_whole_piece():
    rnd = random.Random(4)
    for _ in range(200):
        vocabulary = _vocabulary(_random_merges(rnd, 8))
        text = bytes(rnd.choices(b"abc", k=200))
        size = rnd.randint(1, 40)
        chunks = [text[i : i + size] for i in range(0, len(text), size)]
        assert [t for part in bpe.stable_tokens(chunks, vocabulary) for t in part] == bpe.merged(text, vocabulary)


def test_a_run_without_end_is_held_within_a_bounded_window(vocabulary):
    held = []

    def chunks():
        for _ in range(50):
            yield b"=" * 1000

    for out in bpe.stable_tokens(chunks(), vocabulary):
        held.append(sum(len(vocabulary.tokens[i]) for i in out))
    assert sum(held) == 50_000
    assert max(held) <= 1000 + vocabulary.lookahead + max(map(len, vocabulary.tokens))


TEXTS = [
    None, "", " ", "\n\n  x", "I'll say it's   fine\t\t now", "<|endoftext|>a<|endoftext|>", "x" * 9000, " " * 5000 + "y",
    "naïve façade 漢字かな交じり文 🙂🙂", "1234567890 3.14", "a　b\x1cc\x85d", "ab" * 4000, "=" * 3001, "tail   <|endoftext|>",
]


def test_ids_and_texts_equal_those_of_the_tokenizers_library(spark, tokenizer_file, vocabulary):
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(tokenizer_file)
    rnd = random.Random(5)
    mixed = ["".join(rnd.choices("aeinrst  \n'.,0123é漢", k=200)) for _ in range(100)]
    rows = list(enumerate(TEXTS + mixed))
    df = spark.createDataFrame(rows, "n int, text string").withColumn("ids", bpe.token_ids(F.col("text"), vocabulary))
    for row in df.withColumn("back", bpe.token_text(F.col("ids"), vocabulary)).collect():
        want = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == want, row.text
        assert row.back == (row.text or "") == library.decode(want, skip_special_tokens=False)


def test_broken_bytes_decode_to_replacement_characters(vocabulary):
    half = vocabulary.byte_ids["é".encode()[0]]
    assert bpe.decode(np.array([half], "<u4").tobytes(), vocabulary) == "�"


def test_empty_table(spark, vocabulary):
    empty = spark.createDataFrame([], "text string")
    assert empty.select(bpe.token_text(bpe.token_ids(F.col("text"), vocabulary), vocabulary)).count() == 0
