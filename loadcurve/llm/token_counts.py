"""Token counts of whole documents, however long they are.

Short texts are counted word by word from a bounded memory of words. A huge
text is never given to the tokeniser in one piece: overlapping chunks are
encoded with offsets and spliced at a boundary that both encodings share and
that lies behind white space, which no token of a white-space pre-tokeniser
crosses. Where an overlap holds no such boundary it is widened until it does.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from loadcurve.llm.memo import BARE_PIECES, Memo
from loadcurve.llm.packing import load_tokenizer
from loadcurve.session import ship_library

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256
LIMIT_TOKENS = 2048

_AFTER_SPACE = re.compile(r"(?<=[ \t\n\r])[^\s]")


def _shared_boundary(text: str, left: list[int], right: list[int], start: int, stop: int) -> int | None:
    """The last position in [start, stop) behind white space where both encodings start a token."""
    both = set(left) & set(right)
    stable = [m.start() for m in _AFTER_SPACE.finditer(text, start, stop) if m.start() in both]
    return stable[-1] if stable else None


def count_by_chunks(
    text: str,
    starts: Callable[[str], list[int]],
    chunk: int = CHUNK_CHARS,
    overlap: int = OVERLAP_CHARS,
) -> int:
    """Tokens of ``text``; ``starts(part)`` gives the offset at which each token of a part starts."""
    total, begin, end = 0, 0, min(chunk, len(text))
    left = starts(text[begin:end])
    while end < len(text):
        wide, cut = overlap, None
        while cut is None:
            # The overlap reaches back into the left chunk, to its start at most;
            # beyond that, the left chunk itself grows.
            back = max(begin, end - wide)
            if back == begin:
                end = min(len(text), end + (end - begin))
                left = starts(text[begin:end])
                if end == len(text):
                    return total + len(left)
                wide = overlap
                continue
            stop = min(len(text), back + max(chunk, 2 * wide))
            right = [back + s for s in starts(text[back:stop])]
            cut = _shared_boundary(text, [begin + s for s in left], right, back + 1, end)
            wide *= 2
        total += sum(begin + s < cut for s in left)
        begin, end = cut, stop
        left = [s - cut for s in right if s >= cut]
    return total + len(left)


def count_tokens(docs: DataFrame, tokenizer_path: str, chunk: int = CHUNK_CHARS, limit: int = LIMIT_TOKENS) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit of every row of ``docs``.

    The tokeniser must drop white space. Special strings in a text count as the
    tokeniser library reads them by default; no begin or end token is added. A
    null or empty text has no bytes and no tokens.
    """
    ship_library(docs.sparkSession)
    model = load_tokenizer(docs.sparkSession, tokenizer_path)

    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(model.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        memo = Memo(lambda words: map(len, tokenizer.encode_batch_fast(words, add_special_tokens=False)))
        starts = lambda part: [a for a, _ in tokenizer.encode(part, add_special_tokens=False).offsets]
        for batch in rows:
            n_bytes, n_tokens = [], []
            for value in batch.column("text"):
                text = value.as_py() or ""
                n_bytes.append(len(text.encode("utf-8", "surrogatepass")))
                if len(text) > chunk:
                    n_tokens.append(count_by_chunks(text, starts, chunk))
                else:
                    n_tokens.append(sum(memo.get(BARE_PIECES.findall(text))))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(n_bytes, pa.int64()),
                    pa.array(n_tokens, pa.int64()),
                    pa.array([n > limit for n in n_tokens], pa.bool_()),
                ],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {id_type}, n_bytes long, n_tokens long, over_limit boolean"
    )
