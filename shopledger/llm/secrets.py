"""Secrets in texts: known formats, and strings whose characters look random.

Random-looking strings are found by the Shannon entropy of a sliding window.  The window's
character counts are updated by one character in and one out, so a string costs time in proportion to
its length.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm.storage import table

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Unbroken strings that may hold a secret of unknown format.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

WINDOW = 20
_CAPITAL, _SMALL, _DIGIT, _LETTER = (re.compile(p) for p in ("[A-Z]", "[a-z]", "[0-9]", "[A-Za-z]"))
#: Letters between digits; a long word with a number behind it has none.
_AMONG_DIGITS = re.compile(r"[0-9][A-Za-z]+[0-9]")


class CharacterClass(NamedTuple):
    """Runs of these characters that hold all the ``needed`` ones count as random from this many bits a character on."""

    run: re.Pattern
    needed: tuple[re.Pattern, ...]
    bits: float

    def runs(self, text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
        for run in self.run.finditer(text, start, end):
            if all(n.search(text, *run.span()) for n in self.needed):
                yield run.span()


CLASSES = (
    CharacterClass(re.compile(r"[0-9A-Fa-f]{20,}"), (_DIGIT, _LETTER), 3.0),
    CharacterClass(re.compile(r"[A-Z0-9]{20,}"), (_AMONG_DIGITS,), 3.6),
    CharacterClass(re.compile(r"[a-z0-9]{20,}"), (_AMONG_DIGITS,), 3.6),
    CharacterClass(re.compile(r"[A-Za-z0-9+/_=-]{20,}"), (_DIGIT, _CAPITAL, _SMALL), 3.9),
    CharacterClass(re.compile(r"[A-Za-z]{20,}"), (_CAPITAL, _SMALL), 4.0),
)
#: Public identifiers that look random: UUIDs, content hashes with their algorithm, and placeholders.
ALLOWED = (
    re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"),
    re.compile(r"(md5|sha1|sha256|sha384|sha512)[-_=].*", re.I),
    re.compile(r".*(example|placeholder|your[-_]).*", re.I),
)

KINDS = ("assign", "access", "hex", "entropy")
_N_LOG_N = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def random_runs(text: str, start: int, end: int, bits: float, window: int = WINDOW) -> Iterator[tuple[int, int]]:
    """Spans of ``text[start:end]`` covered by windows with at least ``bits`` of entropy a character."""
    counts: dict[str, int] = {}
    spread, begin, last = 0.0, None, None
    for i in range(start, end):
        n = counts.get(text[i], 0)
        counts[text[i]] = n + 1
        spread += _N_LOG_N[n + 1] - _N_LOG_N[n]
        if i - start >= window - 1:
            if math.log2(window) - spread / window >= bits:
                if begin is not None and i - window + 1 > last:
                    yield begin, last
                    begin = None
                begin, last = (i - window + 1 if begin is None else begin), i + 1
            out = text[i - window + 1]
            n = counts[out]
            counts[out] = n - 1
            spread += _N_LOG_N[n - 1] - _N_LOG_N[n]
    if begin is not None:
        yield begin, last


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, end, index of the kind) of secrets in a known format."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), m.end(), 0) for m in ASSIGNMENT.finditer(text) if m.end(2) - m.start(2) >= 12]
    found += [(m.start(), m.end(), 1) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], s[2]))


def random_strings(text: str, known: list[tuple[int, int, int]],
                   allowed: tuple[re.Pattern, ...] = ALLOWED) -> list[tuple[int, int, int]]:
    """Random-looking spans outside the ``known`` ones and not on the allow-list."""
    found = []
    starts, reach = [a for a, _, _ in known], [0, *accumulate((b for _, b, _ in known), max)]
    for candidate in CANDIDATE.finditer(text):
        if any(a.fullmatch(candidate[0]) for a in allowed):
            continue
        for kind in CLASSES:
            spans = [s for run in kind.runs(text, *candidate.span()) for s in random_runs(text, *run, kind.bits)]
            spans = [s for s in spans if reach[bisect_left(starts, s[1])] <= s[0]]  # no known one overlaps
            if spans:
                found += [(*s, 3) for s in spans]
                break
    return found


def secret_spans(docs: DataFrame) -> DataFrame:
    """Secrets of every whole text: doc_id, n_assign, n_access, n_hex, base_sha256 and spans.

    ``spans`` lists kind:start:end, comma-joined, in code points with the end exclusive, by start and
    then kind; ``base_sha256`` is the SHA-256 of the same list without the random-looking strings.
    Null and empty texts have no secrets.  Repeated rows and null ids each give their row; other columns are
    not read.
    """
    def listed(spans: list[tuple[int, int, int]]) -> str:
        return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, end, kind in spans)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, spans = ([], [], []), [], []
            for value in batch["text"]:
                text = value.as_py() or ""
                known = known_secrets(text)
                for kind, column in enumerate(counts):
                    column.append(sum(s[2] == kind for s in known))
                digests.append(hashlib.sha256(listed(known).encode()).hexdigest())
                spans.append(listed(sorted(known + random_strings(text, known), key=lambda s: (s[0], s[2]))))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, pa.int64()) for c in counts), pa.array(digests, pa.string()),
                 pa.array(spans, pa.string())], ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        rows, f"doc_id {kind}, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in ``documents``."""
    return secret_spans(table(spark, root, "documents"))
