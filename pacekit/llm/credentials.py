"""Find credentials in texts by reading assignments, and by their form.

Three forms are always secrets: a value assigned to a password-like key, an
access key id, and a long hexadecimal number. Beyond these, a lexer reads the
assignments that source code and configuration files have in common (``name =
"literal"``, ``name: literal``, ``"name": "literal"``, ``name := other_name``)
into name and literal pairs. Parts of a literal that are joined by ``+`` are one. A literal is propagated through names that are
assigned from each other, then scored by the most sensitive name it reaches.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekit.llm.texts import map_texts
from pacekit.sources.tables import read_table

ASSIGN = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "literal")

#: A string literal, with its prefix if it has one, on one line or in triple quotes.
QUOTED = r"""(?>(?P<prefix>[A-Za-z]{0,2})(?:\"{3}((?:[^\\]|\\[\s\S])*?)\"{3}|'{3}((?:[^\\]|\\[\s\S])*?)'{3}
                |"((?:[^"\\\n]|\\.)*)"|'((?:[^'\\\n]|\\.)*)'))"""
BARE = r"""(?P<bare>\$\{[\w.-]+\}|[^\s"',;(){}\[\]+]+)"""
VALUE = re.compile(f"{QUOTED}|{BARE}", re.VERBOSE)


def _uncaptured(pattern: str) -> str:
    return re.sub(r"(?<!\\)\((?!\?[:>])(\?P<\w+>)?", "(?:", pattern)


#: A name, its type where one is declared, and the values joined by ``+`` or listed in brackets. In brackets, a string
#: that ``:`` or ``=>`` follows is a name itself.
STATEMENT = re.compile(
    r"""(?<![\w.$-])["']?[.$-]*+(?P<name>[A-Za-z_][\w.-]*+)["']?\]?
        (?:(?:\s*+:[ \t]*+[A-Za-z_][\w.]*+(?:[\[<][^\[\]<>=\n]*+[\]>])?|[ \t]++string\b)(?=[ \t]*+=(?![=>])))?
        \s*+(?::=|=>|=(?!=)|:(?![:/]))[ \t]*+
        (?P<values>(?:[(\[]\s*+STRING(?:\s*+[,+]?\s*+STRING)*+|ANY(?:[ \t]*+\+[ \t]*+ANY)*+)?)"""
    .replace("STRING", rf"{_uncaptured(QUOTED)}(?!\s*+(?:=>|:))").replace("ANY", f"(?:{_uncaptured(QUOTED)}|{_uncaptured(BARE)})"),
    re.VERBOSE,
)
FIELD = re.compile(r"\{[^{}]*\}")
#: What a name can be written with where its value is used: ``$name``, ``${name}``, ``@name``, ``$this->name``.
REFERENCE = re.compile(r"(?:[$@]\w+->|[$@]?\{?)([A-Za-z_][\w.-]*)\}?")
CALL = re.compile(r"[A-Za-z_.]+\(")
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|\d+")

#: How sensitive a name is that holds these words; a pair counts when both are in it.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "pass phrase": 1.0, "secret": 1.0, "token": 0.9, "apikey": 1.0,
    "credential": 0.9, "credentials": 0.9, "private key": 1.0, "api key": 1.0, "access key": 1.0, "secret key": 1.0,
    "auth key": 1.0, "signing key": 1.0, "encryption key": 1.0, "connection string": 0.8,
}
#: Names of secrets that may consist of many words.
PHRASE = re.compile(r"pass[_.-]?phrase", re.I)
#: Words in literals that stand for a value instead of being one.
PLACEHOLDER = re.compile(r"example|change.?me|placeholder|your[_-]|xxx|\*\*\*|<.*>|^\[.*\]$|\$\{|\{\{|^(true|false|null|none|nil)$", re.I)
THRESHOLD = 0.5


def sensitivity(name: str) -> float:
    """How likely a variable or key of this name holds a credential, 0 to 1."""
    words = [w.lower() for w in NAME_PARTS.findall(name)]
    pairs = [f"{a} {b}" for a, b in zip(words, words[1:])]
    return max((SENSITIVE.get(w, 0.0) for w in words + pairs), default=0.0)


def randomness(literal: str, phrase: bool = False) -> float:
    """How much a literal looks like a generated or chosen credential, 0 to 1; only a ``phrase`` has many words."""
    if len(literal) < 6 or PLACEHOLDER.search(literal) or (literal.count(" ") > 2 and not phrase):
        return 0.0
    n = len(literal)
    entropy = -sum(c / n * math.log2(c / n) for c in Counter(literal).values())
    classes = sum(any(f(c) for c in literal) for f in (str.islower, str.isupper, str.isdigit)) + (not literal.isalnum())
    return min(1.0, entropy / 4) * (0.4 + 0.2 * min(classes, 3))


def assigned_literals(text: str) -> list[tuple[int, int, float]]:
    """Start, end and score of the literals that reach a sensitive name.

    A literal in several parts reaches from the first to the last. An unquoted value is a reference where the text assigns a name like it, and a literal otherwise.
    """
    statements = list(STATEMENT.finditer(text))
    names = {m["name"] for m in statements}
    literals: list[tuple[int, int, str]] = []
    held: dict[str, set[int]] = {}  # name: the literals it was given directly
    sources: dict[str, set[str]] = {}  # name: the names it was assigned from
    for m in statements:
        name, end = m["name"], None  # where the literal ended that the next value may continue
        for v in VALUE.finditer(text, *m.span("values")):
            value, bare = v[v.lastindex], v["bare"] is not None
            if bare and (used := REFERENCE.fullmatch(value)) and used[1] in names:
                sources.setdefault(name, set()).add(used[1])
                end = None
            elif bare and CALL.fullmatch(text, v.start(), v.end() + 1):
                end = None
            else:
                if "f" in (v["prefix"] or "").lower():
                    value = FIELD.sub("", value)
                start, stop = v.span(v.lastindex)
                if end is not None and "," not in text[end : v.start()]:
                    start, _, before = literals.pop()
                    value = before + value
                held.setdefault(name, set()).add(len(literals))
                literals.append((start, stop, value))
                end = v.end()
    reached: dict[int, tuple[float, bool]] = {}  # literal: sensitivity of its name, and whether that is a passphrase
    seen: set[str] = set()
    # From the most sensitive name on, passphrases first, so what a name reaches first has its final score.
    for weight, phrase, name in sorted(((sensitivity(n), bool(PHRASE.search(n)), n) for n in names), reverse=True):
        waiting = [name] if weight > 0 and name not in seen else []
        seen.update(waiting)
        while waiting:
            for i in held.get(current := waiting.pop(), ()):
                reached.setdefault(i, (weight, phrase))
            new = sources.get(current, set()) - seen
            seen |= new
            waiting += new
    scored = ((*literals[i][:2], weight * randomness(literals[i][2], phrase)) for i, (weight, phrase) in reached.items())
    return sorted(x for x in scored if x[2] >= THRESHOLD)


def find_spans(text: str) -> list[tuple[int, int, str, int, int]]:
    """Secrets as (start, end, kind, start and end of the secret value), in order of start, then kind."""
    found = []
    if ":" in text or "=" in text:
        found += [(*m.span(), "assign", *m.span(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(*m.span(), "access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(*m.span(), "hex", *m.span()) for m in HEX.finditer(text)]
    if ":" in text or "=" in text:
        known = sorted(x[3:] for x in found)
        starts, reach = [s for s, _ in known], [0, *accumulate((e for _, e in known), max)]
        found += [(a, b, "literal", a, b) for a, b, _ in assigned_literals(text) if reach[bisect_right(starts, a)] < b]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def scan_secrets(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``key`` and ``secrets`` of every row: structs of start, end, kind, value_start, value_end.

    Positions count code points from 0, ends are exclusive, and the value is the
    part to hide. Kinds: ``assign``, ``access``, ``hex`` and, where none of
    these covers it whole, ``literal``. Null and empty texts have no secrets. Repeated
    rows give repeated rows.
    """
    names = ("start", "end", "kind", "value_start", "value_end")

    def start():
        return lambda texts: [
            _spans_array([[dict(zip(names, s)) for s in find_spans(t)] for t in texts])
        ]

    return map_texts(df, key, text, "secrets array<struct<start:int,end:int,kind:string,value_start:int,value_end:int>>",
                     start)


def _spans_array(rows: list):
    fields = [("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("value_start", pa.int32()),
              ("value_end", pa.int32())]
    return pa.array(rows, pa.list_(pa.struct(fields)))


def redact(text: str, mark: str = "[removed]") -> str:
    """The text with the value of every secret replaced by ``mark``."""
    parts, end = [], 0
    for start, stop in sorted(x[3:] for x in find_spans(text)):
        if start >= end:
            parts += [text[end:start], mark]
        end = max(end, stop)
    return "".join([*parts, text[end:]])


def redact_secrets(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with the secrets of its text column replaced; null texts stay null."""

    @F.arrow_udf("string")
    def hidden(texts: pa.Array) -> pa.Array:
        return pa.array([redact(t.as_py()) if t.is_valid else None for t in texts], pa.string())

    return df.withColumn(text, hidden(F.col(text)))


def document_secrets(spark, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by form, all spans, and a digest of the spans found by form."""
    found = scan_secrets(read_table(spark, tables_dir, "documents"))

    def of(kind):
        return F.filter("secrets", lambda s: s["kind"] == kind)

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("secrets", lambda s: s["kind"] != "literal")
    return found.select(
        "doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
    )
