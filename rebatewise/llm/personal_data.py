"""Personal data in texts: fixed formats, made consistent by a skip-chain conditional random field.

The fixed formats find e-mail addresses, IP addresses, card numbers and phone
numbers.  Mentions that they miss, such as a phone number repeated without its
country code, are labelled by a conditional random field over the words that
contain a digit or an ``@`` (other words are never personal data of these
kinds).  Neighbouring words share a potential, and so do distant words of a
text that are equal or differ only in case, punctuation or separators: all
mentions of a word are linked to one node of their own, however far apart they
are.  Loopy message passing over both kinds of links gives each word its label.

The potentials are log ratios of counts taken over all documents, with the
fixed formats as labels.  Words inside a fixed match keep its label.  What a
repeated word looks like counts once for all its unlabelled mentions, in the
counts as in the field, so they cannot outvote a mention that is clear.  A card
number is only added with a right check digit.

Null texts count as empty.  Repeated rows and ids each get their own row.  Other columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebatewise.llm.spans import Span, digest, joined
from rebatewise.llm.tables import read
from rebatewise.llm.token_counts import chunks

KINDS = ("email", "ip", "card", "phone")
LABELS = 1 + len(KINDS)
LIKELY = 0.5
LONG_WORD = 8
FREE_SWEEPS = 50

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehind changes no match; it spares a second try inside a run of digits.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_MARK = re.compile("[0-9@]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_SEPARATORS = re.compile(r"[^0-9a-z@]+")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from their ``@``, which keeps long runs without one cheap."""
    free, at = 0, text.find("@")
    while at >= 0:
        name = text[free:at]
        start = at - (len(name) - len(name.rstrip(_LOCAL)))
        domain = _DOMAIN.match(text, at + 1)
        if start < at and domain:
            yield start, domain.end()
        free = domain.end() if start < at and domain else at + 1
        at = text.find("@", free)


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a card number."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def is_card(text: str) -> bool:
    """Whether the digits of a text are a card number."""
    digits = re.sub("[^0-9]", "", text)
    return 12 <= len(digits) <= 19 and luhn(digits)


def is_address(text: str) -> bool:
    """Whether all parts are at most 255; leading zeros do not matter, however many."""
    return all(len(part) < 4 and int(part or 0) < 256 for part in (p.lstrip("0") for p in text.split(".")))


def fixed_formats(text: str) -> list[Span]:
    """Spans of the fixed formats, kind by kind."""
    if not _MARK.search(text):
        return []
    found = [("email", *span) for span in emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if is_address(m[0])]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if is_card(m[0])]
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def shape(word: str) -> str:
    """What a word looks like: its marks, and how many digits and dots it has (a bounded number of shapes)."""
    marks = [m for m in "@+()-" if m in word]
    return f"{''.join(marks)}{min(sum(map(str.isdigit, word)), 20)}.{min(word.strip('.').count('.'), 4)}{'a' * any(map(str.isalpha, word))}"


class Graph:
    """The candidate words of several texts, with their links.

    ``near`` holds pairs of neighbouring words and ``mentions`` the words that are mentioned more than once in a text.
    """

    def __init__(self, texts: list[str], found: list[list[Span]]):
        self.text, self.start, self.end, self.shape, self.label = [], [], [], [], []
        self.near: list[tuple[int, int]] = []
        self.mentions: list[list[int]] = []
        self.lengths: list[int] = []
        self.alone: list[int] = []
        for i, (text, spans) in enumerate(zip(texts, found)):
            if _MARK.search(text):
                self._add(i, text, sorted(spans, key=lambda s: s[1]))

    def _add(self, i: int, text: str, spans: list[Span]) -> None:
        last, at = -2, 0
        seen: dict[str, list[int]] = {}
        for place, m in enumerate(_WORD.finditer(text)):
            if not _MARK.search(m[0]):
                continue
            start, end = m.span()
            while at < len(spans) and spans[at][2] <= start:
                at += 1
            label = next((1 + KINDS.index(k) for k, s, e in spans[at : at + 4] if s < end and start < e), 0)
            node = len(self.start)
            for values, value in ((self.text, i), (self.start, start), (self.end, end), (self.shape, shape(m[0])), (self.label, label)):
                values.append(value)
            if last == place - 1:
                self.near.append((node - 1, node))
            seen.setdefault(_SEPARATORS.sub("", m[0].lower()), []).append(node)
            last = place
        for key, nodes in seen.items():
            if len(nodes) > 1:
                self.mentions.append(nodes)
                self.lengths.append(min(len(key), LONG_WORD))
            else:
                self.alone += nodes


def _counts(texts: pa.Array) -> pa.RecordBatch:
    """How often each (shape, label) and each pair of linked labels occurs, as rows (what, label, other, n)."""
    rows: dict[tuple[str, int, int], int] = {}
    for chunk in chunks(texts.to_pylist()):
        graph = Graph(chunk, [fixed_formats(t) for t in chunk])
        seen = [(graph.shape[node], graph.label[node], 0) for node in graph.alone]
        seen += [("near", graph.label[a], graph.label[b]) for a, b in graph.near]
        for nodes, length in zip(graph.mentions, graph.lengths):
            labels = Counter(graph.label[node] for node in nodes)
            seen += [(graph.shape[nodes[0]], label, 0) for label in labels]
            seen += [(f"far {length}", a, b) for a in labels for b in labels if a != b or labels[a] > 1]
        for key in seen:
            rows[key] = rows.get(key, 0) + 1
    what, label, other = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(what, pa.string()), pa.array(label, pa.int32()), pa.array(other, pa.int32()), pa.array(rows.values(), pa.int64())],
        ["what", "label", "other", "n"],
    )


class Potentials:
    """Log potentials of shapes and links, from counts over a corpus (see ``fit``)."""

    def __init__(self, rows: list[tuple[str, int, int, int]]):
        self.shapes: dict[str, np.ndarray] = {}
        near = np.ones((LABELS, LABELS))
        far = np.tile(4 * np.eye(LABELS) + 0.2, (LONG_WORD + 1, 1, 1))  # before any counts, equal words mean the same
        for what, label, other, n in rows:
            if what == "near":
                near[label, other] += n
            elif what.startswith("far "):
                far[int(what[4:]), label, other] += n
            else:
                self.shapes.setdefault(what, np.full(LABELS, 0.1))[label] += n
        self.shapes = {s: np.log(n / n.sum()) for s, n in self.shapes.items()}
        self.unseen = np.log(np.array([0.96] + [0.01] * len(KINDS)))
        near /= near.sum()
        self.near = np.log(near / np.outer(near.sum(1), near.sum(0)))
        # The label of a mention given that of the word, by the word's length: short numbers mean many things.
        self.far = np.log(far / far.sum(2, keepdims=True))


def fit(docs: DataFrame) -> Potentials:
    """Potentials from all texts of ``docs``; the counts are at most a few thousand rows."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _counts(batch.column(0))

    rows = docs.select("text").mapInArrow(counted, "what string, label int, other int, n long")
    return Potentials([tuple(r) for r in rows.groupBy("what", "label", "other").agg(F.sum("n")).collect()])


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis, keepdims=True))).squeeze(axis)


def beliefs(graph: Graph, potentials: Potentials) -> np.ndarray:
    """Probability of every label for every word of ``graph``, by loopy sum-product message passing until it settles."""
    label = np.array(graph.label)
    words, copies = len(label), np.ones(len(label))
    for nodes in graph.mentions:
        copies[nodes] = max(1, sum(label[nodes] == 0))
    unary = np.array([potentials.shapes.get(s, potentials.unseen) for s in graph.shape]).reshape(-1, LABELS) / copies[:, None]
    fixed = np.flatnonzero(label)
    unary[fixed] = -50.0
    unary[fixed, label[fixed]] = 0.0
    unary = np.concatenate([unary, np.zeros((len(graph.mentions), LABELS))])
    near = np.array(graph.near, np.int64).reshape(-1, 2)
    sizes = [len(nodes) for nodes in graph.mentions]
    far = np.array([np.repeat(np.arange(len(sizes)) + words, sizes), [n for nodes in graph.mentions for n in nodes]], np.int64).T
    links = np.concatenate([near, far.reshape(-1, 2)])
    forward = np.concatenate([potentials.near / copies[near].max(1)[:, None, None], potentials.far[np.repeat(np.array(graph.lengths, int), sizes)]])
    source, target = np.concatenate([links, links[:, ::-1]]).T
    potential = np.concatenate([forward, forward.transpose(0, 2, 1)])
    back = np.roll(np.arange(len(source)), len(links))
    sent, total = np.zeros((len(source), LABELS)), unary
    step, change, sweep = 0.5, len(source), 0
    while change > 1e-3:
        new = _log_sum((total[source] - sent[back])[:, :, None] + potential, 1)
        move = step * (new - _log_sum(new, 1)[:, None] - sent)
        sent = sent + move
        total = unary.copy()
        np.add.at(total, target, sent)
        change, sweep = np.abs(move).max(), sweep + 1
        step *= 1 if sweep < FREE_SWEEPS else 0.98  # messages that go round in circles come to rest as well
    return np.exp(total - _log_sum(total, 1)[:, None])[:words]


def added_spans(texts: list[str], found: list[list[Span]], potentials: Potentials) -> list[list[Span]]:
    """Mentions beyond ``found`` that the field finds likely; neighbouring words of one kind form one span."""
    graph = Graph(texts, found)
    added: list[list[Span]] = [[] for _ in texts]
    if all(graph.label):
        return added
    probability = beliefs(graph, potentials)
    near, last = {b for _, b in graph.near}, -2
    runs: list[tuple[int, str, list[tuple[int, int]]]] = []
    for node in np.flatnonzero((np.array(graph.label) == 0) & (probability[:, 1:].max(1) > LIKELY)):
        i, word = graph.text[node], texts[graph.text[node]][graph.start[node] : graph.end[node]]
        start = graph.start[node] + len(word) - len(word.lstrip("\"'([{<,;:!?.*#$%&|"))
        end = graph.start[node] + len(word.rstrip("\"')]}>,;:!?.*#$%&|"))
        kind = KINDS[int(probability[node, 1:].argmax())]
        if start >= end:
            continue
        if last == node - 1 and node in near and runs[-1][:2] == (i, kind):
            runs[-1][2].append((start, end))
        else:
            runs.append((i, kind, [(start, end)]))
        last = node
    for i, kind, parts in runs:
        whole = (parts[0][0], parts[-1][1])
        if kind == "card" and not is_card(texts[i][slice(*whole)]):
            added[i] += [(kind, *part) for part in parts if is_card(texts[i][slice(*part)])]
        else:
            added[i].append((kind, *whole))
    return added


def personal_spans(potentials: Potentials):
    """A column function that gives the spans of a text: counts and digest of the fixed formats, and all spans."""

    @F.pandas_udf("n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")
    def labelled(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for chunk in chunks(texts):
                found = [fixed_formats(text) for text in chunk]
                for base, more in zip(found, added_spans(chunk, found, potentials)):
                    kinds = [kind for kind, _, _ in base]
                    rows.append((*map(kinds.count, KINDS), digest(joined(base, KINDS)), joined(base + more, KINDS)))
            yield pd.DataFrame(rows, columns=[f"n_{k}" for k in KINDS] + ["base_sha256", "spans"])

    return labelled


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data of every document."""
    docs = read(spark, tables_dir, "documents")
    find = personal_spans(fit(docs))
    return docs.select("doc_id", find("text").alias("found")).select("doc_id", "found.*")
