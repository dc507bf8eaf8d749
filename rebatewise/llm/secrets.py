"""Secrets in texts: fixed formats, and strings that a tokenizer cannot compress.

Random strings need far more tokens than language of the same length.  Every
unbroken run with letters is encoded with a byte-level BPE
vocabulary, and a low number of characters per token marks it as random.  If
readable text in the run hides that, the stretch of tokens with the fewest
characters each is judged by itself, out to the next separators.
Strings of letters alone are judged from 20 letters on, where words and random
letters no longer overlap.  Digests of known lengths, UUIDs, plain numbers and
the alphabet are no secrets to this test.  What the fixed formats match stays
reported, and what is joined to it is judged without it.

Null and empty texts have no spans.  Other columns are ignored by
``document_secrets`` and kept by ``redacted``.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Iterator
from itertools import accumulate
from string import ascii_lowercase

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebatewise.llm.spans import Span, digest, joined
from rebatewise.llm.tables import read, tokenizer_path

KINDS = ("assign", "access", "hex", "random")
CHARS_PER_TOKEN = 1.9
LEAST_CHARS = 16
LEAST_LETTERS = 20
# Characters in excess of CHARS_PER_TOKEN after which a stretch has ended in readable text.
READABLE = 6
MASK = "[secret]"

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_RUN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_LETTERS = re.compile(f"[A-Za-z]{{{LEAST_LETTERS},}}")
_SEPARATORS = "+/_=-"
# Known digests (MD5, SHA-1, SHA-2 in hexadecimal) and UUIDs.
_KNOWN = re.compile(r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12})")
_KNOWN_PART = re.compile(f"(?<![A-Za-z0-9]){_KNOWN.pattern}(?![A-Za-z0-9])")
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.lru_cache(maxsize=2)
def encoding(path: str):
    """The tiktoken encoding of the rank file at ``path``, kept for the life of a Python worker."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


def fixed_formats(text: str) -> tuple[list[Span], list[Span]]:
    """(spans of the fixed formats, the parts of them that are secret)."""
    spans, values = [], []
    for m in _ASSIGN.finditer(text):
        if len(m[2]) >= 12:
            spans.append(("assign", *m.span()))
            values.append(("assign", *m.span(2)))
    spans += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return spans, values + [s for s in spans if s[0] != "assign"]


def looks_random(string: str, path: str) -> bool:
    """Whether ``string`` has few characters per token and is no known digest or id.

    It has to mix letters and digits, or to be a long word of letters.
    """
    if _LETTERS.fullmatch(string):
        if string.lower() in 2 * ascii_lowercase:
            return False
    elif not re.search("[0-9]", string) or not re.search("[A-Za-z]", string) or _KNOWN.fullmatch(string):
        return False
    return len(string) < CHARS_PER_TOKEN * len(encoding(path).encode_ordinary(string))


def _dense_stretches(ends: list[int]) -> Iterator[tuple[int, int]]:
    """(start, end) of stretches with few characters per token, given where each token ends."""
    excess = [CHARS_PER_TOKEN * k - end for k, end in enumerate(ends)]
    low = high = 0
    for k, value in enumerate(excess):
        if value < max(excess[low], excess[high] - READABLE):
            if low < high:
                yield ends[low], ends[high]
            low = high = k
        elif value > excess[high]:
            high = k
    if low < high:
        yield ends[low], ends[high]


def random_parts(string: str, path: str) -> list[tuple[int, int]]:
    """(start, end) of what looks random in ``string``: all of it, or parts that readable text is joined to."""
    if looks_random(string, path):
        return [(0, len(string))]
    if not re.search("[0-9]", string):
        return [m.span() for m in _LETTERS.finditer(string) if looks_random(m[0], path)]
    if not re.search("[A-Za-z]", string):
        return []
    found, left = [], 0
    for stop, after in [*(m.span() for m in _KNOWN_PART.finditer(string)), (len(string), 0)]:
        tokens = encoding(path).decode_tokens_bytes(encoding(path).encode_ordinary(string[left:stop]))
        for start, end in _dense_stretches([*accumulate(map(len, tokens), initial=left)]):
            inner = string[start:end].lstrip(_SEPARATORS)
            start = end - len(inner)
            # Letters of a secret that happen to form a long token at its edge belong to it.
            while inner and start > left and string[start - 1] not in _SEPARATORS:
                start -= 1
            while inner and end < stop and string[end - 1] not in _SEPARATORS and string[end] not in _SEPARATORS:
                end += 1
            if any(len(part) >= LEAST_CHARS and looks_random(part, path) for part in (inner, string[start:end])):
                found.append((start, end))
                left = end
        left = after
    return found


def random_strings(text: str, known: list[Span], path: str) -> list[Span]:
    """Runs and parts of runs that look random, outside of the ``known`` spans."""
    found = []
    cuts = [*sorted((start, end) for _, start, end in known), (len(text), len(text))]
    at = 0
    for m in _RUN.finditer(text):
        left = m.start()
        while left < m.end():
            while cuts[at][1] <= left and at + 1 < len(cuts):
                at += 1
            right = max(left, min(m.end(), cuts[at][0]))
            if right - left >= LEAST_CHARS:
                found += [("random", left + s, left + e) for s, e in random_parts(text[left:right], path)]
            left = max(right, cuts[at][1]) if right < m.end() else right
    return found


def secret_spans(path: str):
    """A column function that gives the spans of a text: counts, digest of the fixed formats, and all spans."""

    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                base, _ = fixed_formats(text or "")
                kinds = [kind for kind, _, _ in base]
                every = base + random_strings(text or "", base, path)
                rows.append((*map(kinds.count, KINDS[:3]), digest(joined(base, KINDS)), joined(every, KINDS)))
            yield pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return found


def redact(text: str, path: str) -> str:
    """``text`` with every secret replaced by ``MASK``; the name in an assignment stays."""
    base, values = fixed_formats(text)
    end, kept = 0, []
    for _, start, stop in sorted(values + random_strings(text, base, path), key=lambda s: (s[1], -s[2])):
        if start >= end:
            kept += [text[end:start], MASK]
        end = max(end, stop)
    return "".join([*kept, text[end:]])


def redacted(docs: DataFrame, path: str | None = None, text: str = "text") -> DataFrame:
    """``docs`` with the secrets in their texts replaced; null texts stay null."""
    path = tokenizer_path("byte_bpe_50k.tiktoken", path)

    @F.pandas_udf("string")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([None if t is None else redact(t, path) for t in texts], dtype=object)

    return docs.withColumn(text, clean(docs[text]))


def document_secrets(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The secrets of every document."""
    find = secret_spans(tokenizer_path("byte_bpe_50k.tiktoken", path))
    docs = read(spark, tables_dir, "documents")
    return docs.select("doc_id", find("text").alias("found")).select("doc_id", "found.*")
