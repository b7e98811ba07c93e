"""Secrets in texts, found by one automaton for all rules."""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.automaton import Automaton, compile_rules


@dataclass(frozen=True)
class Rule:
    """What a kind of secret looks like: something ``before`` it, then a ``value`` of at least ``least`` characters."""

    kind: str
    before: str
    value: str
    least: int


#: Names that secrets are assigned to, access key ids, and long hexadecimal numbers.
BASE_RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", r"[A-Za-z0-9+/_.=-]+", 12),
    Rule("access", "", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", "", r"[0-9a-f]{16,}", 16),
)
#: Tokens with a prefix of their own, and private keys.
PREFIX_RULES = (
    Rule("forge_token", "", r"gh[oprsu]_[A-Za-z0-9]+", 40),
    Rule("chat_token", "", r"xox[abeoprs]-[A-Za-z0-9-]+", 20),
    Rule("cloud_key", "", r"AIza[A-Za-z0-9_-]+", 39),
    Rule("payment_key", "", r"[rs]k_live_[A-Za-z0-9]+", 24),
    Rule("web_token", "", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    Rule("private_key", "", r"-----BEGIN ([A-Z]+ )*PRIVATE KEY-----", 27),
)
RULES = BASE_RULES + PREFIX_RULES


class Scanner:
    """Finds the leftmost, longest matches of each rule that do not overlap.

    One pass over the bytes, from the end to the start, finds every place where
    a match of any rule begins.  Only from there are matches followed to their
    ends.  A match whose value is too short is dropped, but still covers its
    characters.
    """

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        self.begins = compile_rules([r.before + r.value for r in rules], anywhere=True, backwards=True)
        self.whole = [compile_rules([r.before + r.value]) for r in rules]
        self.before = [compile_rules([r.before]) if r.before else None for r in rules]

    def _beginnings(self, data: bytes) -> list[tuple[int, int]]:
        table, complete, state, at, found = self.begins.table, self.begins.complete, 0, len(data), []
        for kind in reversed(data.translate(self.begins.kinds)):
            at -= 1
            state = table[state + kind]
            if state >= complete:
                found.append((at, state))
        return found[::-1]

    @staticmethod
    def _end(automaton: Automaton, data: memoryview, at: int) -> int:
        state, end = 0, at
        for place, byte in enumerate(data[at:], at + 1):
            state = automaton.table[state + automaton.kinds[byte]]
            if state >= automaton.complete:
                end = place
            elif state == automaton.stuck:
                break
        return end

    def spans(self, text: str | None) -> list[tuple[str, int, int]]:
        """Kind, start and end of each secret in characters, by start and then in the order of the rules."""
        data = (text or "").encode()
        view, covered, found = memoryview(data), [0] * len(self.rules), []
        for at, state in self._beginnings(data):
            for i in self.begins.rules[state]:
                if at >= covered[i]:
                    covered[i] = end = self._end(self.whole[i], view, at)
                    value = self._end(self.before[i], view, at) if self.before[i] else at
                    if end - value >= self.rules[i].least:
                        found.append((self.rules[i].kind, at, end))
        if not found or len(data) == len(text):
            return found
        places, before, count = {}, 0, 0
        for place in sorted({p for _, *span in found for p in span}):
            count += len(data[before:place].decode())
            places[place], before = count, place
        return [(kind, places[start], places[end]) for kind, start, end in found]


def secrets_in(text: Column | str, rules: tuple[Rule, ...] = RULES) -> Column:
    """Secrets of each whole text as an array of ``kind``, ``start`` and ``end`` (exclusive) in characters; null and empty texts have none."""
    scanner = Scanner(rules)

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end"), span)) for span in scanner.spans(text)] for text in texts], dtype=object)

    return found(text)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Secrets of every document: ``doc_id, secrets``.

    Repeated rows give repeated results, a null id stays null, and other columns
    are ignored.  No row moves between tasks.
    """
    return docs.select("doc_id", secrets_in("text", rules).alias("secrets"))


def _of_kinds(*kinds: str) -> Column:
    return F.filter("secrets", lambda s: s["kind"].isin(*kinds))


def _written(secrets: Column) -> Column:
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in the table ``documents``: counts of the base kinds, a digest of their places, and the places of all kinds."""
    found = find_secrets(spark.read.parquet(f"{base_dir}/documents.parquet"))
    kinds = [r.kind for r in BASE_RULES]
    counts = [F.size(_of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(_written(_of_kinds(*kinds)), 256).alias("base_sha256"), _written(F.col("secrets")).alias("spans"))
