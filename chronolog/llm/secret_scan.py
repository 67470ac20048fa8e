"""Secrets in texts: known forms, and strings that a tokenizer finds random.

A byte-pair vocabulary spends few tokens on names and words, however they are joined,
and many on random characters. Strings of letters and digits with few characters per
token are reported, except for digests of known length and numbered identifiers. In
strings of letters only the words count, not how they are joined.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolog.llm.spans import SPANS, count_of, written
from chronolog.llm.tables import read_documents
from chronolog.llm.text_arrays import slices

KINDS = ["assign", "access", "hex"]
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")

LONG = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
RANDOM_BELOW = 2.0  # characters per token; joined words have over 3
DIGEST = re.compile(r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})", re.I)
IDENTIFIER = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9/+_=-]+", re.I)
NAME = re.compile(r"(?:[A-Za-z]+[/_=+-]+)*[A-Za-z]*[0-9]{0,4}")
WORD = re.compile(r"[A-Za-z]{4,}")  # shorter ones are a token or two, random or not

# Texts with none of these have no secret; the expression runs over whole columns.
POSSIBLE = r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]|AKIA[A-Z0-9]|[A-Za-z0-9+/_=-]{20}"

# How the vocabulary's tokenizer splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class Scanner:
    def __init__(self, ranks: dict[bytes, int]):
        import tiktoken

        self.encoding = tiktoken.Encoding("secrets", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def is_random(self, text: str) -> bool:
        """Whether ``text`` has too few characters per token for words or names."""
        if DIGEST.fullmatch(text) or IDENTIFIER.fullmatch(text):
            return False
        parts = [text]
        if NAME.fullmatch(text):  # the vocabulary has few words in capitals
            parts = [word.lower() if word.isupper() else word for word in WORD.findall(text)]
        return sum(map(len, parts)) < RANDOM_BELOW * sum(len(self.encoding.encode_ordinary(part)) for part in parts)

    def base(self, text: str) -> list[tuple[int, int, str]]:
        """``(start, place of the kind, end)`` of the known forms, in order."""
        found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
        return sorted(found)

    def scan(self, text: str) -> list[tuple[str, int, int]]:
        base = self.base(text)
        known = bytearray(len(text)) if base else b""
        for start, _, end in base:
            known[start:end] = b"\1" * (end - start)
        more = [
            (m.start(), len(KINDS), m.end())
            for m in LONG.finditer(text)
            if not any(known[m.start() : m.end()]) and self.is_random(m[0])
        ]
        return [([*KINDS, "random"][kind], start, end) for start, kind, end in sorted(base + more)]


def _scan(ranks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(ranks.value)
        for batch in slices(batches):
            possible = pc.match_substring_regex(batch["text"], POSSIBLE).to_pylist()
            spans = [scanner.scan(batch["text"][i].as_py()) if hit else [] for i, hit in enumerate(possible)]
            rows = [[{"kind": k, "start": s, "end": e} for k, s, e in x] for x in spans]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.record_batch([batch["doc_id"], pa.array(rows, kind)], ["doc_id", "spans"])

    return run


def find_secrets(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end in characters) for each row of
    ``docs (doc_id, text)``, ordered by start, then kind.

    Kinds are ``assign`` (a value given to a password, secret, token or key), ``access``
    (cloud access keys), ``hex`` (24 or more lower-case digits) and ``random``, which never
    overlaps the others. ``vocabulary`` is the path of a file of byte-pair ranks.

    A null or empty text has no spans. Repeated rows are scanned alike; an empty table
    gives no rows."""
    with open(vocabulary or default_vocabulary(), "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(_scan(shared), f"doc_id long, spans {SPANS}")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many secrets each document has, a digest of the known forms, and all spans."""
    found = find_secrets(read_documents(spark, data_dir))
    base = F.filter("spans", lambda x: x["kind"] != "random")
    counts = [count_of("spans", kind).alias(f"n_{kind}") for kind in [*KINDS, "random"]]
    return found.select("doc_id", *counts[:3], F.sha2(written(base), 256).alias("base_sha256"), written("spans").alias("spans"), counts[3])
