"""Packing: exact token ids, gapless sequences, and fill close to the lower bound."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np

from weft.llm.packing import best_fit, pack, packed_documents, sequences, token_pieces

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [
    None, "", " ", "Hello, World.", "it's a test... of ,. punctuation,", "café CAFÉ x́. İΣ.",
    "tab\there\x1fthere \x01 \x01x", "<|endoftext|> <|ENDOFTEXT|>.", "a. 9. 9, a., 'S. Don'T,", "word " * 300, "中文 \U0001f600.",
]


def whole(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_pieces_match_the_tokenizer(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(FILE)
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(TEXTS)], "doc_id long, text string, piece int")
    got = token_pieces(docs, FILE, capacity=16, keep_ids=True).collect()
    by_doc = defaultdict(list)
    for r in sorted(got, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(by_doc[r.doc_id]) and r.length == len(r.ids) <= 16
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        by_doc[r.doc_id] += r.ids
    assert dict(by_doc) == {i: whole(tokenizer, t) for i, t in enumerate(TEXTS)}


def assert_gapless(rows, capacity):
    by_sequence = defaultdict(list)
    for r in rows:
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    return len(by_sequence)


def test_sequences_are_gapless_and_full(spark):
    rng = random.Random(3)
    lengths = [rng.choice([7, 7, 7, rng.randint(1, 100), 100]) for _ in range(3000)]
    pieces = spark.createDataFrame([(i % 2900, 0, n) for i, n in enumerate(lengths)], "doc_id long, piece int, length long")
    rows = pack(pieces, 100).collect()
    assert sorted(r.length for r in rows) == sorted(lengths)
    assert assert_gapless(rows, 100) <= 1.02 * sum(lengths) / 100 + 1


def test_best_fit_prefers_the_smallest_gap():
    # 60 leaves 40 and 70 leaves 30: the 30 belongs to the 70, the 40 to the 60.
    places = best_fit({70: 1, 60: 1, 40: 1, 30: 1}, 100)
    assert max(p[3] for p in places) == 1


def test_whole_sequences_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, None), (1, "one two")], "doc_id long, text string")
    packed = pack(token_pieces(docs, FILE, 8, keep_ids=True), 8)
    made = sequences(packed).collect()
    assert sum(len(r.ids) for r in made) == 7 and sum(len(r.doc_ids) for r in made) == 3
    assert packed_documents(docs.limit(0), FILE).count() == 0
