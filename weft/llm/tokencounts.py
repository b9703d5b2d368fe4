"""Counts tokens by section while tokenizing each document only once.

A text is encoded whole, so counts are those of the text as a model reads it.  Tokens
have known lengths, which gives each its place in the text; joining these places with
the sections hands every token to one section.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# How texts are split before byte pairs are joined.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def line_token_counts(docs: DataFrame, ranks_file: str | None = None, boundary: str = "first") -> DataFrame:
    """Tokens in each line of each document (``doc_id, text``).

    A token that crosses the end of a line counts for the line of its ``first`` or its
    ``last`` byte, as ``boundary`` says, so the lines' tokens add up to the text's.
    ``ranks_file`` holds the tokenizer's ranks and defaults to ``byte_bpe_50k.tiktoken``
    in the folder named by ``TOKENIZER_DIR``.

    Returns ``(doc_id, line, start, n_bytes, n_tokens)``; lines count from 0 and include their
    line feed, ``start`` is a byte position.  Null and empty texts are one empty line;
    repeated rows are counted each.
    """
    if boundary not in ("first", "last"):
        raise ValueError("boundary must be 'first' or 'last'")
    file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(file, "rb") as lines:
        ranks = docs.sparkSession.sparkContext.broadcast(lines.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.value.splitlines())}
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=known, special_tokens={})
        size = np.zeros(max(known.values()) + 1, np.int64)
        size[list(known.values())] = [len(token) for token in known]
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                rows, starts, sizes, tokens = [], [], [], []
                for text in part.column("text").to_pylist():
                    text = text or ""
                    ends = np.cumsum(size[encoding.encode_ordinary(text)])
                    raw = np.frombuffer(text.encode(), np.uint8)
                    cuts = np.flatnonzero(raw == 10) + 1
                    start = np.concatenate([[0], cuts[cuts < len(raw)]])
                    place = np.concatenate([[0], ends[:-1]])[: len(ends)] if boundary == "first" else ends - 1
                    line = np.searchsorted(start, place, side="right") - 1
                    rows.append(len(start))
                    starts.append(start)
                    sizes.append(np.diff(np.append(start, len(raw))))
                    tokens.append(np.bincount(line, minlength=len(start)))
                if rows:
                    yield pa.record_batch(
                        {
                            "doc_id": part.column("doc_id").take(pa.array(np.repeat(np.arange(len(rows)), rows))),
                            "line": np.concatenate([np.arange(n, dtype=np.int32) for n in rows]),
                            "start": np.concatenate(starts).astype(np.int64),
                            "n_bytes": np.concatenate(sizes).astype(np.int64),
                            "n_tokens": np.concatenate(tokens).astype(np.int64),
                        }
                    )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {id_type}, line int, start long, n_bytes long, n_tokens long")
