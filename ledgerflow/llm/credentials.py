"""Secrets in texts, also those given in several parts.

Assigned secrets, cloud access keys and long hexadecimal keys are reported wherever they stand.
Weaker candidates -- account names, opaque strings that could be keys, and endpoints -- are
common in harmless text; they are joined by their positions within a paragraph and reported
only where the parts that make a usable credential stand together.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerflow.llm.arrow import add_columns

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
#: What stands alone as a secret, in the order of reports.
STRONG = ("assign", "access", "hex")
ACCESS, HEX = re.compile(r"AKIA[A-Z0-9]{16,}"), re.compile(r"[0-9a-f]{24,}")
#: Parts that count only together.
WEAK = {
    "account": re.compile(r"""\b(?:user(?:name)?|login|account|client_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?([\w.@+-]{3,})""", re.ASCII | re.IGNORECASE),
    "key": re.compile(r"""\b(?i:pwd|pass|auth|private_?key|credential)["']?\x20*[:=]\x20*["']?([^\s"']{6,})|(?<![\w+/=-])(?=[\w+/-]*[0-9])(?=[\w+/-]*[a-z])(?=[\w+/-]*[A-Z])[\w+/-]{32,}={0,2}(?![\w+/=-])""", re.ASCII),
    "endpoint": re.compile(r"""\b(?:https?|jdbc:\w+|postgres(?:ql)?|mysql|mongodb|redis|amqp|ftp)://[^\s"'<>]+|\b(?:host|server|endpoint)["']?\x20*[:=]\x20*["']?([\w.-]{4,})""", re.ASCII | re.IGNORECASE),
}
#: Parts of one credential lie within so many characters of each other.
REACH = 300
Span = tuple[str, int, int]


def strong_spans(text: str) -> list[Span]:
    return [*(("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6),
            *(("access", *m.span()) for m in ACCESS.finditer(text)), *(("hex", *m.span()) for m in HEX.finditer(text))]


def near(these: np.ndarray, those: np.ndarray) -> np.ndarray:
    """Which of the intervals (start, end, paragraph), sorted by start, have one of ``those`` within reach in their paragraph."""
    if not len(these) or not len(those):
        return np.zeros(len(these), bool)
    # Of those in the paragraph that start early enough, the one that ends last decides; it may hold others.
    paragraph = max(these[:, 1].max(), those[:, 1].max()) + REACH + 1
    latest = np.maximum.accumulate(those[:, 2] * paragraph + those[:, 1])
    early = np.searchsorted(those[:, 0], these[:, 1] + REACH, side="right")
    last = np.minimum(early, np.searchsorted(those[:, 2], these[:, 2], side="right")) - 1
    return (last >= 0) & (latest[last] >= these[:, 2] * paragraph + np.maximum(these[:, 0] - REACH, 0))


def find_spans(text: str) -> list[Span]:
    """All secrets in a text as (kind, start, end), by start, then by kind."""
    strong = strong_spans(text)
    order = [*STRONG, *WEAK]
    if ":" not in text and "=" not in text and not any(k == "access" for k, _, _ in strong):  # nothing a key could belong to
        return sorted(strong, key=lambda s: (s[1], order.index(s[0])))
    taken = sorted((a, b) for _, a, b in strong)
    parts = {}
    for kind, pattern in WEAK.items():
        spans = np.array([m.span() for m in pattern.finditer(text)], np.int64).reshape(-1, 2)
        if taken and len(spans):  # a part inside a reported secret is not another one
            at = np.searchsorted([a for a, _ in taken], spans[:, 1])
            ends = np.maximum.accumulate([b for _, b in taken])
            spans = spans[(at == 0) | (ends[at - 1] <= spans[:, 0])]
        parts[kind] = spans
    breaks = np.array([m.start() for m in re.finditer(r"\n\s*\n", text)] if any(map(len, parts.values())) else [], np.int64)
    placed = lambda spans: np.column_stack([spans, np.searchsorted(breaks, spans[:, 0])])
    account, key, endpoint = (placed(parts[k]) for k in WEAK)
    sure = placed(np.array([(a, b) for a, b in taken], np.int64).reshape(-1, 2))
    ids = placed(np.array(sorted([*map(tuple, account[:, :2]), *((a, b) for k, a, b in strong if k == "access")]), np.int64).reshape(-1, 2))
    keys = key[near(key, ids)]
    secrets = np.array(sorted(map(tuple, [*keys, *sure])), np.int64).reshape(-1, 3)
    accounts = account[near(account, secrets)]
    endpoints = endpoint[near(endpoint, secrets) & near(endpoint, ids)]
    weak = [(kind, int(a), int(b)) for kind, spans in zip(WEAK, (accounts, keys, endpoints)) for a, b, _ in spans]
    return sorted([*strong, *weak], key=lambda s: (s[1], order.index(s[0])))


def redacted(text: str, spans: list[Span], mark: str = "[secret]") -> str:
    """``text`` with every span replaced by ``mark``; overlapping spans count as one."""
    out, end = [], 0
    for _, a, b in sorted(spans, key=lambda s: s[1]):
        if a >= end:
            out += [text[end:a], mark]
        end = max(end, b)
    return "".join([*out, text[end:]])


def scan(docs: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``secrets``, an array of (kind, start, end) in characters, and ``redacted_text``.

    ``redacted_text`` is null where nothing was found. Null texts are empty.
    """
    def start():
        def compute(texts: pa.Array) -> list:
            found = [(t or "", find_spans(t or "")) for t in texts.to_pylist()]
            return [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in spans] for _, spans in found],
                             pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}.items()))),
                    pa.array([redacted(t, spans) if spans else None for t, spans in found], pa.string())]
        return compute

    return add_columns(docs, text, "secrets array<struct<kind:string,start:long,end:long>>, redacted_text string", start, keep_text)
