"""Credentials in documents, told apart from copied examples by who has them.

Each text is scanned for assigned secrets, access keys and long hexadecimal
strings, and for other tokens that look random. The hash of every candidate is
counted over the whole corpus by distinct repository and owner: a value that many
owners share is a published example, one that stays with few looks live. Random
tokens become findings of their own (kind ``owned``) only when they look live.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from math import log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.storage import prepare, stored

#: Kinds in the order in which findings at one place are listed.
KINDS = ["assign", "access", "hex", "owned"]
ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
RANDOM = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
KEYWORDS = ("passw", "secret", "token", "api")
MIN_ASSIGNED = 12
#: Shannon entropy, in bits per character, from which a token counts as random.
MIN_ENTROPY = 3.5
#: A value held by more owners than this is a published example.
MAX_OWNERS = 2

SPAN = "struct<start:int,rank:int,end:int,hash:string>"


def value_hash(value: str) -> str:
    return sha256(value.encode()).hexdigest()[:32]


def entropy(token: str) -> float:
    n = len(token)
    return -sum(c / n * log2(c / n) for c in Counter(token).values())


def _random(token: str) -> bool:
    return (any(c.isdigit() for c in token) and any(c.isupper() for c in token)
            and any(c.islower() for c in token) and entropy(token) >= MIN_ENTROPY)


def candidates(text: str) -> list[tuple[int, int, int, str]]:
    """``(start, rank of kind, end, value)`` of each candidate, by place in code points."""
    found = []
    lower = text.lower()
    if any(word in lower for word in KEYWORDS):
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    random = [m for m in RANDOM.finditer(text) if _random(m[0])]
    if random:
        taken = bytearray(len(text))
        for start, _, end, _ in found:
            taken[start:end] = b"\1" * (end - start)
        found += [(m.start(), 3, m.end(), m[0]) for m in random if not any(taken[m.start():m.end()])]
    return sorted(found)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("end", pa.int32()), ("hash", pa.string())])
    for batch in batches:
        spans = [[{"start": a, "rank": k, "end": b, "hash": value_hash(v)}
                  for a, k, b, v in candidates(text or "")] for text in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns[:1], *batch.columns[2:], pa.array(spans, pa.list_(span))],
                                         ["doc_id", "repository", "owner", "spans"])


def _has_rank(rank: int, span: Column) -> Column:
    return span.rank == rank


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s.rank + 1), s.start.cast("string"), s.end.cast("string"))), ",")


def find_secrets(docs: DataFrame, repository: Column, owner: Column, max_owners: int = MAX_OWNERS) -> DataFrame:
    """Findings per row of ``docs`` (``doc_id``, ``text``).

    ``repository`` and ``owner`` are expressions over ``docs``; NULL owners
    count as one owner. Returns ``doc_id``, the ``findings`` (kind, start and
    end in code points, the value's hash, numbers of repositories and owners
    that hold it, and ``live``), counts per kind, ``n_live``, and the text forms
    ``base_spans`` and ``all_spans`` of the findings. NULL and empty texts have
    none. Repeated rows each keep a row.
    """
    prepare(docs.sparkSession)
    scanned = stored(
        docs.select("doc_id", "text", F.coalesce(repository.cast("string"), F.lit("")).alias("repository"),
                    F.coalesce(owner.cast("string"), F.lit("")).alias("owner"))
        .mapInArrow(_scan, f"doc_id long, repository string, owner string, spans array<{SPAN}>")
        .withColumn("row", F.monotonically_increasing_id()))
    each = scanned.select("row", "repository", "owner", F.explode("spans").alias("span"))
    held = each.select(F.col("span.hash").alias("hash"), "repository", "owner").distinct()
    # stored, so that the join reads it through an exchange of its own and Spark can split a frequent value
    owners = stored(held.groupBy("hash").agg(F.count_distinct("repository").alias("n_repositories"),
                                             F.count_distinct("owner").alias("n_owners")))
    judged = (each.select("row", "span", F.col("span.hash").alias("hash")).join(owners, "hash")
              .withColumn("live", F.col("n_owners") <= max_owners)
              .where((F.col("span.rank") < 3) | F.col("live"))
              .groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
                  "span.start", "span.rank", "span.end", "hash", "n_repositories", "n_owners", "live"))).alias("found")))
    empty = F.array().cast(judged.schema["found"].dataType)
    rows = scanned.select("row", "doc_id").join(judged, "row", "left").withColumn("found", F.coalesce("found", empty))
    names = F.array(*[F.lit(k) for k in KINDS])
    counts = [F.size(F.filter("found", partial(_has_rank, rank))).cast("long").alias(f"n_{kind}")
              for rank, kind in enumerate(KINDS)]
    return rows.select(
        "doc_id", *counts, F.size(F.filter("found", lambda s: s.live)).cast("long").alias("n_live"),
        _listed(F.filter("found", lambda s: s.rank < 3)).alias("base_spans"), _listed(F.col("found")).alias("all_spans"),
        F.transform("found", lambda s: F.struct(
            F.element_at(names, s.rank + 1).alias("kind"), s.start.alias("start"), s.end.alias("end"),
            s.hash.alias("hash"), s.n_repositories.alias("n_repositories"), s.n_owners.alias("n_owners"),
            s.live.alias("live"))).alias("findings"))
