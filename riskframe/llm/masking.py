"""Live credentials taken out of texts."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.secrets import MAX_OWNERS, candidates, find_secrets, value_hash
from riskframe.llm.storage import split_rows, stored_alone

MASK = "[secret]"


def masked(text: str, hashes: set[str]) -> str:
    """``text`` with each run of candidates whose value's hash is in ``hashes`` replaced."""
    parts, done, end = [], 0, -1
    for start, _, stop, value in candidates(text):
        if value_hash(value) not in hashes:
            continue
        if start >= end:
            parts += [text[done:start], MASK]
        done = end = max(end, stop)
    return "".join([*parts, text[done:]])


def mask_live_secrets(docs: DataFrame, repository: Column, owner: Column, max_owners: int = MAX_OWNERS) -> DataFrame:
    """``docs`` with live-looking credentials masked in ``text``; all columns stay.

    Credentials that more than ``max_owners`` owners hold are published
    examples and stay. NULL texts stay NULL. Rows that share a ``doc_id``, or
    have none, are each masked by what was found in any of them.
    """
    def hashes_of_documents() -> DataFrame:
        found = find_secrets(docs, repository, owner, max_owners)
        return (found.select("doc_id", F.explode("findings").alias("f")).where("f.live")
                .groupBy(F.col("doc_id").alias("masked_id")).agg(F.collect_set("f.hash").alias("hashes")))

    live = stored_alone(hashes_of_documents)
    touched, others = split_rows(docs, "doc_id", live.select("masked_id"))

    @F.pandas_udf("string")
    def mask(texts: pd.Series, hashes: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else masked(t, set(h)) for t, h in zip(texts, hashes)])

    joined = touched.join(live, touched["doc_id"].eqNullSafe(live["masked_id"]), "left")
    text = F.coalesce(mask(F.when(live["hashes"].isNotNull(), touched["text"]), live["hashes"]), touched["text"]).alias("text")
    return joined.select(*[text if c == "text" else touched[c] for c in docs.columns]).union(others)
