"""Tokens by line: they add up to the whole text's and follow the boundary rule."""

import base64
import os

import tiktoken

from weft.llm.tokencounts import PATTERN, line_token_counts

TEXTS = [None, "", "\n", "one line", "a\nb\r\n\n  c é\n", "x" * 3000 + "\n\n\n" + "word " * 500, "end\n\n\n"]


def test_lines_add_up(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    encoding = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame([(i, t, 3) for i, t in enumerate(TEXTS)], "doc_id long, text string, line int")
    for boundary in ("first", "last"):
        got = sorted(line_token_counts(docs, boundary=boundary).collect())
        for i, text in enumerate(TEXTS):
            text = text or ""
            lines = [r for r in got if r.doc_id == i]
            raw = text.encode().splitlines(keepends=True) if "\r" not in text else [x + b"\n" for x in text.encode().split(b"\n")[:-1]]
            assert [r.n_bytes for r in lines] == [len(x) for x in raw or [b""]]
            want, at = [0] * len(lines), 0
            for token in encoding.encode_ordinary(text):
                size = len(encoding.decode_single_token_bytes(token))
                byte = at if boundary == "first" else at + size - 1
                want[max(n for n, r in enumerate(lines) if r.start <= byte)] += 1
                at += size
            assert [r.n_tokens for r in lines] == want
    assert line_token_counts(docs.limit(0)).count() == 0
