"""Helpers for spans (kind, start, end) found in texts; positions are code points, the end is exclusive."""

from __future__ import annotations

import hashlib

Span = tuple[str, int, int]


def joined(spans: list[Span], kinds: tuple[str, ...]) -> str:
    """``kind:start:end`` of every span by start, then by the order of ``kinds``, comma-joined."""
    order = {kind: i for i, kind in enumerate(kinds)}
    ordered = sorted(spans, key=lambda s: (s[1], order[s[0]], s[2]))
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in ordered)


def digest(spans: str) -> str:
    """SHA-256 of a joined span list, in lower-case hexadecimal."""
    return hashlib.sha256(spans.encode()).hexdigest()
