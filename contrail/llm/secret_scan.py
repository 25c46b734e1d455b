"""Find and mask secrets: fixed patterns, and formats learned from what they find."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.credential_model import CredentialModel
from contrail.llm.samples import first_by_hash

KINDS = ("assign", "access", "hex", "format")
#: Example credentials that the format model learns from, at most.
MAX_EXAMPLES = 1000
MASK = "[secret]"

_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{6,}")
_PART = re.compile(r"[^=/]{6,}")
#: The values of the patterns above.
_EXAMPLES = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_=-]{6,128})(?![A-Za-z0-9+/_.=-])""",
    r"(?<![A-Za-z0-9+/_.=-])(AKIA[A-Z0-9]{16,124})(?![A-Za-z0-9+/_.=-])",
    r"(?<![A-Za-z0-9+/_.=-])([0-9a-f]{24,128})(?![A-Za-z0-9+/_.=-])",
)


def find_secrets(text: str | None, model: CredentialModel | None = None) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by start and then by kind as in ``KINDS``.

    ``format`` spans are strings that the model takes for credentials and that
    no other span holds whole.  A null text has none.
    """
    text = text or ""
    found = [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    if model:
        known, i, reach = sorted(s[1:] for s in found), 0, 0
        for start, end in _learned(text, model):
            # The farthest end of the spans that start no later: it lies behind this one if a span holds it whole.
            while i < len(known) and known[i][0] <= start:
                reach, i = max(reach, known[i][1]), i + 1
            if reach < end:
                found.append(("format", start, end))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _learned(text: str, model: CredentialModel) -> Iterator[tuple[int, int]]:
    """Strings that the model takes for credentials; a longer one also by its parts, as in ``?key=...`` and ``host/...``."""
    for m in _CANDIDATE.finditer(text):
        if model.accepts(m[0]):
            yield m.span()
        elif "=" in m[0] or "/" in m[0]:
            yield from ((m.start() + p.start(), m.start() + p.end()) for p in _PART.finditer(m[0]) if model.accepts(p[0]))


def mask_secrets(text: str | None, model: CredentialModel | None = None) -> str | None:
    """The text with each secret replaced by a mark; overlapping spans are one."""
    parts, done = [], 0
    for _, start, end in find_secrets(text, model):
        if start >= done:
            parts += [text[done:start], MASK]
        done = max(done, end)
    return "".join([*parts, text[done:]]) if parts else text


def learn_formats(docs: DataFrame, text: str = "text", max_examples: int = MAX_EXAMPLES) -> CredentialModel:
    """A format model from at most ``max_examples`` different credentials that the fixed patterns find."""
    t = F.col(f"`{text}`")
    values = F.explode(F.concat(*[F.regexp_extract_all(t, F.lit(p), F.lit(1)) for p in _EXAMPLES])).alias("value")
    return CredentialModel([r["value"] for r in first_by_hash(docs.select(values).distinct(), max_examples, "value").collect()])


def scan_secrets(docs: DataFrame, model: CredentialModel | None, text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: an array of (kind, start, end), empty where there are none.

    Null and empty texts have none, repeated rows the same, an empty table gives
    an empty result, and a column named ``secrets`` is replaced.
    """

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t, model)] for t in texts], dtype=object)

    return docs.select(*[F.col(f"`{c}`") for c in docs.columns if c != "secrets"], scan(F.col(f"`{text}`")).alias("secrets"))


def redact(docs: DataFrame, model: CredentialModel | None, text: str = "text") -> DataFrame:
    """``docs`` with secrets masked in the text; other rows and columns are as before."""

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return pd.Series([mask_secrets(t, model) for t in texts], dtype=object)

    return docs.withColumn(text, mask(F.col(f"`{text}`")))
