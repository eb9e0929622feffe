"""Token counts of whole documents under a byte-level BPE vocabulary.

A huge document is encoded in chunks that overlap.  Two neighbouring chunks
are spliced at a place where both have a token boundary and where a blank
follows a visible ASCII character: the vocabulary's split pattern never joins
those two, so tokens before the place do not depend on what follows and the
other way round.  If the overlap holds no such place, it is widened.

Tokens come from tiktoken with ranks read from the tokenizer's own JSON file.
It gives the same tokens as the ``tokenizers`` library in a third of the
time, but gives up on very long runs of blanks; those texts go to that library.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from faretap.llm.tables import text_or_empty
from faretap.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
LIMIT = 512
#: Characters of a chunk, and those that it shares with the next one at first.
CHUNK = 50_000
OVERLAP = 500
#: How byte-level BPE splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=4)
def load_encoding(content: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding of a tokenizer file's text, and the bytes of each token."""
    tokenizer = json.loads(content)
    letters = _byte_letters()
    special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in tokenizer["model"]["vocab"].items() if token not in special}
    sizes = np.zeros(max([*ranks.values(), *special.values()]) + 1, dtype=np.int64)
    for token, i in [*ranks.items(), *((name.encode(), i) for name, i in special.items())]:
        sizes[i] = len(token)
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special), sizes


@lru_cache(maxsize=4)
def load_tokenizer(content: str) -> Tokenizer:
    return Tokenizer.from_str(content)


class TokenCounter:
    def __init__(self, content: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        self.content = content
        self.encoding, self.sizes = load_encoding(content)
        self.chunk, self.overlap = chunk, overlap

    def encode(self, text: str) -> list[int]:
        try:
            return self.encoding.encode(text, allowed_special="all")
        except ValueError:
            # The split pattern's matcher keeps a stack that long runs of blanks exceed.
            return load_tokenizer(self.content).encode(text, add_special_tokens=False).ids

    def boundaries(self, text: str) -> np.ndarray:
        """Byte offsets at which the tokens of ``text`` end."""
        return np.cumsum(self.sizes[self.encode(text)])

    def _splice(self, ends: np.ndarray, chunk: str, shared: int) -> int | None:
        """The first stable boundary within the last ``shared`` characters of ``chunk``."""
        tail = chunk[len(chunk) - shared :]
        start = len(chunk[: len(chunk) - shared].encode())
        data = np.frombuffer(tail.encode(), np.uint8)
        blank = (data[1:] == 32) | (data[1:] == 10)
        places = np.flatnonzero(blank & (data[:-1] > 32) & (data[:-1] < 127)) + 1
        common = np.intersect1d(np.intersect1d(start + places, ends), start + self.boundaries(tail))
        common = common[common < start + len(data)]
        return int(common[0]) if len(common) else None

    def count(self, text: str) -> int:
        """Number of tokens; equals the length of the encoding of the whole text."""
        total, at = 0, 0
        while len(text) - at > self.chunk + self.overlap:
            shared = self.overlap
            while True:
                piece = text[at : at + self.chunk + shared]
                if at + len(piece) == len(text):
                    return total + len(self.encode(piece))
                ends = self.boundaries(piece)
                place = self._splice(ends, piece, shared)
                if place is not None:
                    break
                shared *= 2
            total += int(np.searchsorted(ends, place, "right"))
            at += len(piece.encode()[:place].decode())
        return total + len(self.encode(text[at:]))


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = LIMIT) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit for each row; a null text counts as empty.

    ``vocabulary`` is the path of the tokenizer's JSON file on the driver.
    Special tokens spelled out in a text count as one token each.
    """
    with open(vocabulary, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(content.value)
        for batch in batches:
            yield batch.map(counter.count)

    text = text_or_empty()
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), tokens(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents; the tokenizer files lie in ``TOKENIZER_DIR``."""
    return count_tokens(read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
