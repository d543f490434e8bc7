"""Find credentials in texts.

One pass of an Aho-Corasick automaton finds the places where a credential can begin; regular
expressions run only there, anchored. Kinds that carry a checksum or a decodable header are kept
only when it is right, so look-alikes are not reported.

A text's findings are ``(kind, start, end)`` in code points, end exclusive. Findings of one kind
never overlap, the leftmost wins; kinds may overlap each other. Null and empty texts have none.
Repeated rows each get a row; an empty table gives an empty result.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lineagebook.llm.tokenizing import batches
from lineagebook.sources.tables import read_table

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def _base62_crc(match: re.Match) -> bool:
    """Access tokens of code hosts end in six base-62 digits: the CRC-32 of the 30 before them."""
    value, digits = zlib.crc32(match[1].encode()), ""
    for _ in range(6):
        value, d = divmod(value, 62)
        digits = BASE62[d] + digits
    return digits == match[2]


def _signed_token(match: re.Match) -> bool:
    """The first part of a signed web token is base64 of a JSON object that names its algorithm."""
    try:
        header = json.loads(base64.urlsafe_b64decode(match[1] + "=" * (-len(match[1]) % 4)))
    except (ValueError, binascii.Error, RecursionError):  # nested too deeply to be a header
        return False
    return isinstance(header, dict) and "alg" in header


# kind: keywords in lower case, pattern from the keyword's start, and the test a match must pass.
KINDS = {
    "assign": (("password", "passwd", "secret", "token", "apikey", "api_key"),
               re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), lambda m: len(m[2]) >= 6),
    "access": (("akia",), re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    "hex": ((), re.compile("[0-9a-f]{24,}"), lambda m: True),
    "host_token": (("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
                   re.compile("(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])"), _base62_crc),
    "signed_token": (("eyj",), re.compile(r"(?<![\w-])(eyJ[\w-]+)\.eyJ[\w-]+\.[\w-]+", re.ASCII), _signed_token),
}
BASE_KINDS = ("assign", "access", "hex")


def keyword_automaton():
    import ahocorasick
    found = ahocorasick.Automaton()
    for kind, (words, _, _) in KINDS.items():
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def find_secrets(text: str | None, automaton) -> list[tuple[str, int, int]]:
    """All findings in ``text`` by start, then in the order of :data:`KINDS`."""
    if not text:
        return []
    lower = text.lower()
    if len(lower) != len(text):  # one letter, the dotted capital I, grows when lower-cased
        lower = text.replace("İ", "i").lower()
    spans, ends = [], dict.fromkeys(KINDS, 0)
    for last, (kind, length) in automaton.iter(lower):
        start = last - length + 1
        if start >= ends[kind] and (m := KINDS[kind][1].match(text, start)):
            ends[kind] = m.end()
            if KINDS[kind][2](m):
                spans.append((kind, start, m.end()))
    # Hexadecimal runs have no keyword; the pattern itself skips ahead at the first other letter.
    spans += [("hex", *m.span()) for m in KINDS["hex"][1].finditer(text)]
    rank = {kind: i for i, kind in enumerate(KINDS)}
    return sorted(spans, key=lambda s: (s[1], rank[s[0]]))


def joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def scan(docs: DataFrame) -> DataFrame:
    """Findings per row of ``docs`` (doc_id, text): counts of the three general kinds, a digest of
    their spans for comparing runs without storing places, and all spans."""
    def run(stream):
        automaton = keyword_automaton()
        for batch in batches(stream):
            found = [find_secrets(t, automaton) for t in batch.column("text").to_pylist()]
            base = [[s for s in spans if s[0] in BASE_KINDS] for spans in found]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                **{f"n_{k}": pa.array([sum(s[0] == k for s in b) for b in base], pa.int64()) for k in BASE_KINDS},
                "base_sha256": [hashlib.sha256(joined(b).encode()).hexdigest() for b in base],
                "spans": [joined(spans) for spans in found]})

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        run, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def scan_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Findings in every document of the corpus."""
    return scan(read_table(spark, sf_dir, "documents"))
