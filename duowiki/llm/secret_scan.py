"""Secrets in texts, found by one automaton for all rules."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from duowiki.llm.automaton import backwards, compile_rules, parse


@dataclass(frozen=True)
class Rule:
    """A secret is what ``head`` and ``value`` match together, if the value
    has ``least`` characters.  Both hold ASCII only."""

    kind: str
    head: str
    value: str
    least: int


# A run of hexadecimal digits is as long as it can be, so its least length may
# stand in the expression; that keeps ordinary words out of the matches.
RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""", r"[A-Za-z0-9+/_.=\-]+", 12),
    Rule("access", "", "AKIA[A-Z0-9]+", 18),
    Rule("hex", "", "[0-9a-f]{16,}", 16),
    Rule("github", "", "gh[opsur]_[A-Za-z0-9]+", 40),
    Rule("private_key", "", r"\-\-\-\-\-BEGIN [A-Z ]*PRIVATE KEY\-\-\-\-\-", 0),
    # Tokens of well-known services, told by their prefixes and usual lengths.
    Rule("github_app", "", "github_pat_[A-Za-z0-9_]+", 80),
    Rule("gitlab", "", r"glpat\-[A-Za-z0-9_\-]+", 26),
    Rule("slack", "", r"xox[abeoprs]\-[A-Za-z0-9\-]+", 20),
    Rule("stripe", "", "(sk|rk|pk)_(live|test)_[A-Za-z0-9]+", 24),
    Rule("google_key", "", r"AIza[A-Za-z0-9_\-]+", 39),
    Rule("google_client", "", r"GOCSPX\-[A-Za-z0-9_\-]+", 35),
    Rule("npm", "", "npm_[A-Za-z0-9]+", 40),
    Rule("pypi", "", r"pypi\-[A-Za-z0-9_\-]+", 60),
    Rule("sendgrid", "", r"SG\.[A-Za-z0-9_\-]+\.[A-Za-z0-9_\-]+", 60),
    Rule("json_web", "", r"eyJ[A-Za-z0-9_\-]+\.eyJ[A-Za-z0-9_\-]+\.[A-Za-z0-9_\-]+", 40),
    Rule("hugging_face", "", "hf_[A-Za-z0-9]+", 37),
    Rule("digital_ocean", "", "do[opr]_v1_[0-9a-f]+", 71),
    Rule("shopify", "", "shp(at|ca|pa|ss)_[0-9a-fA-F]+", 38),
    Rule("docker", "", r"dckr_pat_[A-Za-z0-9_\-]+", 36),
    Rule("databricks", "", "dapi[0-9a-f]+", 36),
    Rule("postman", "", r"PMAK\-[0-9a-f]+\-[0-9a-f]+", 60),
    Rule("grafana", "", "glsa_[A-Za-z0-9]+_[0-9a-f]+", 46),
    Rule("new_relic", "", r"NRAK\-[A-Z0-9]+", 32),
    Rule("vault", "", r"hvs\.[A-Za-z0-9_\-]+", 94),
    Rule("square", "", r"sq0(atp|csp)\-[A-Za-z0-9_\-]+", 29),
    Rule("linear", "", "lin_api_[A-Za-z0-9]+", 48),
    Rule("sentry", "", "sntrys_[A-Za-z0-9+/=_]+", 60),
    Rule("age", "", r"AGE\-SECRET\-KEY\-1[A-Z0-9]+", 74),
)
LANE = 1024
CHUNK_BYTES = 1 << 23


class Scanner:
    """Finds, for each rule, the leftmost longest matches that do not overlap.

    One automaton of all reversed rules reads the bytes once, from the right;
    it accepts wherever a match starts.  Only from there does the rule's own
    automaton run forward to the match's end.  Texts are read in lanes side by
    side, cut at bytes that no rule holds, where the automaton starts afresh.
    """

    def __init__(self, rules: tuple[Rule, ...]):
        whole = [parse(r.head + r.value) for r in rules]
        self.rules = rules
        self.starts = compile_rules([backwards(w) for w in whole], anywhere=True)
        self.ends = [compile_rules([w], anywhere=False) for w in whole]
        self.heads = [compile_rules([parse(r.head)], anywhere=False) for r in rules]
        table = self.starts.moves.reshape(-1, self.starts.width)
        self.resets = (table == 0).all(0)
        assert self.resets[self.starts.kind[0]], "no rule may hold the byte 0, which separates texts"

    def match_starts(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Positions where matches start, ascending, and the numbers of the sets
        of rules that match there."""
        auto = self.starts
        kinds = np.frombuffer(data.translate(auto.kind.ljust(256, b"\0")), np.uint8)
        cuts = np.flatnonzero(self.resets[kinds])
        right = np.append(cuts[np.searchsorted(cuts, np.arange(0, cuts[-1] + 1 if len(cuts) else 0, LANE))], len(data))
        right = np.unique(right)
        length = np.diff(right, prepend=0)
        order = np.argsort(-length, kind="stable")
        at, length = right[order] - 1, length[order]
        active = len(length) - np.searchsorted(length[::-1], np.arange(length[0] if len(length) else 0), side="right")
        state, found = np.zeros(len(at), np.int32), []
        for n in active.tolist():
            state = auto.moves[state[:n] * auto.width + kinds[at[:n]]]
            hit = auto.accepts[state]
            if hit.any():
                where = np.flatnonzero(hit)
                found.append((at[where], hit[where]))
            at = at[:n] - 1
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int32)
        where, sets = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(where)
        return where[order], sets[order]

    def scan(self, texts: list[bytes]) -> list[list[tuple[int, int, int]]]:
        """(start, rule, end) of each text's secrets, in code points, in order."""
        out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        data = b"\0".join(texts) + b"\0"
        begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
        where, sets = self.match_starts(data)
        if not len(where):
            return out
        # How many characters begin before each byte, to tell places in code points.
        characters = np.cumsum(np.append(0, np.frombuffer(data, np.uint8) & 0xC0 != 0x80), dtype=np.int32)
        for k, rule in enumerate(self.rules):
            own, i = where[np.array([k in rules for rules in self.starts.accepted])[sets]], 0
            while i < len(own):
                start = int(own[i])
                end = self.ends[k].longest(data, start)
                if end - self.heads[k].longest(data, start) >= rule.least:
                    doc = int(np.searchsorted(begins, start, side="right")) - 1
                    before = int(characters[start] - characters[begins[doc]])
                    out[doc].append((before, k, before + end - start))
                i = int(np.searchsorted(own, end))
        return [sorted(spans) for spans in out]


def secret_spans(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The secrets of each document: doc_id and secrets, an array of kind,
    start and end (code points, end exclusive) by start, then by order of the
    rules.  Null and empty texts have none; repeated rows each get theirs."""
    scanner = Scanner(rules)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, texts, size = [], [], 0
            for text in batch["text"].cast(pa.binary()):
                texts.append(text.as_py() or b"")
                size += len(texts[-1])
                if size >= CHUNK_BYTES:
                    found += scanner.scan(texts)
                    texts, size = [], 0
            found += scanner.scan(texts)
            rows = [[{"kind": rules[k].kind, "start": s, "end": e} for s, k, e in spans] for spans in found]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, kind)], ["doc_id", "secrets"])

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(
        scanned, "doc_id bigint, secrets array<struct<kind:string,start:bigint,end:bigint>>")
