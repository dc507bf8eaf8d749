"""Token counts of whole texts, exactly as a byte-level BPE tokenizer file gives them.

Most pre-tokens are single tokens.  Which vocabulary strings encode alone as
one token is established once per worker by encoding the whole vocabulary;
such pre-tokens are counted by lookup.  Only the others are merged, each
distinct one once, and remembered in a table of bounded size.

A null text counts as empty.  Strings of special tokens inside a text count as
one token each, as the tokenizer treats them by default.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebatewise.llm.tables import read, tokenizer_path

TOKEN_LIMIT = 1024
REMEMBERED = 300_000
CHUNK_CHARS = 1_000_000

# How byte-level BPE tokenizers of this family divide a text before merging.
PRE_TOKENS = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"""
    r"""|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""
)


class TokenCounter:
    """Counts tokens with the tokenizer file at ``path``."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.between = regex.compile("|".join(map(regex.escape, self.specials)) or r"(?!)")
        ids = range(self.tokenizer.get_vocab_size(with_added_tokens=False))
        strings = sorted(set(self.tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False)) - {*self.specials, ""})
        self.whole = {s: 1 for s, n in zip(strings, self._merge(strings)) if n == 1 and "�" not in s}
        self.known = dict(self.whole)

    def _merge(self, strings: list[str]) -> list[int]:
        return [len(e.ids) for e in self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)]

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        parts = [[PRE_TOKENS.findall(part) for part in self.between.split(text)] for text in texts]
        new = list(set().union(*(tokens for text in parts for tokens in text)) - self.known.keys())
        self.known.update(zip(new, self._merge(new)))
        size = self.known.__getitem__
        counts = [sum(sum(map(size, tokens)) for tokens in text) + len(text) - 1 for text in parts]
        # The pre-tokens met first are mostly the frequent ones; later ones are merged again when they return.
        for token in new[max(0, REMEMBERED - len(self.known) + len(new)) :]:
            del self.known[token]
        return counts


@functools.lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    """The counter for ``path``, kept for the life of a Python worker."""
    return TokenCounter(path)


def chunks(texts: pd.Series, limit: int = CHUNK_CHARS) -> Iterator[list[str]]:
    """``texts`` in order, in lists of about ``limit`` characters; null becomes empty."""
    held, chars = [], 0
    for text in texts:
        held.append(text or "")
        chars += len(held[-1])
        if chars >= limit:
            yield held
            held, chars = [], 0
    if held:
        yield held


def token_count(path: str):
    """A column function that counts the tokens of a text with the tokenizer file at ``path``."""

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([n for chunk in chunks(texts) for n in counter(path).count(chunk)], dtype="int64")

    return counted


def document_token_counts(spark: SparkSession, tables_dir: str, path: str | None = None, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    counted = token_count(tokenizer_path("byte_bpe_50k.json", path))
    docs = read(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sizes = docs.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), counted("text").alias("n_tokens"))
    return sizes.withColumn("over_limit", F.col("n_tokens") > limit)
