"""Secrets in texts: known credential forms, and random strings found by how badly they tokenize.

A byte-pair vocabulary learned from ordinary text covers words, code and names with long tokens.
Random keys fall apart into tokens of one or two characters, so few characters per token mark a string
as a likely secret even when nothing around it says so.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyflow.llm.vocabulary import encoding, read_ranks

#: Span kinds in the order that breaks ties between spans with the same start.
KINDS = ("assign", "access", "hex", "random")
BASE_KINDS = KINDS[:3]

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
MIN_ASSIGNED = 12
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX_RUN = re.compile(r"[0-9a-f]{16,}")

#: Strings that the token test looks at: long runs of key characters.
RUN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}")
MAX_CHARS_PER_TOKEN = 2.2
#: Random-looking but public: digests of the usual lengths, and UUIDs.
DIGEST = re.compile(r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})", re.IGNORECASE)
UUID = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}", re.IGNORECASE)
#: Names in code and paths are words joined by separators, each with digits only at its end.
SEPARATORS = re.compile(r"[+/_-]+")
FIRST_WORD = re.compile(r"(?:[A-Z]*[a-z]*|[A-Z]?[a-z]+(?:[A-Z][a-z]+)*)[0-9]*")
LATER_WORD = re.compile(r"(?:[A-Z]*[a-z]+|[A-Z]+)[0-9]*|[0-9]+")
LETTERS = re.compile(r"[A-Za-z]+")

SPANS = "array<struct<kind:string,start:int,end:int>>"


def _tokenizes_badly(parts: list[str], count_tokens) -> bool:
    return sum(map(len, parts)) < MAX_CHARS_PER_TOKEN * sum(map(count_tokens, parts))


def _is_name(run: str) -> bool:
    """Whether separators part the run into words.  Each is tested on its own, so long runs take no longer for it."""
    if not SEPARATORS.search(run):
        return False
    words = list(filter(None, SEPARATORS.split(run)))
    return not words or bool(FIRST_WORD.fullmatch(words[0])) and all(map(LATER_WORD.fullmatch, words[1:]))


def _looks_public(run: str, count_tokens) -> bool:
    """Digests, UUIDs, and names whose letters are words; keys in groups have the form of names, but no words."""
    if DIGEST.fullmatch(run) or UUID.fullmatch(run):
        return True
    return _is_name(run) and not _tokenizes_badly(LETTERS.findall(run), count_tokens)


def find_spans(text: str, count_tokens) -> list[tuple[str, int, int]]:
    """Spans of one text by start, then kind; positions are code points and ends are exclusive."""
    spans = [("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    spans += [("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX_RUN.finditer(text)]
    spans += [
        ("random", *m.span())
        for m in RUN.finditer(text)
        if _tokenizes_badly([m[0]], count_tokens) and not _looks_public(m[0], count_tokens)
    ]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_spans(docs: DataFrame, ranks_path: str) -> DataFrame:
    """All columns of the documents and ``secret_spans``, an array of kind, start and end.

    A null text counts as empty; texts without secrets have an empty array.  A column of that name in
    the input is replaced.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def scan(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = encoding(ranks.value)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

        def count(run: str) -> int:
            return len(codec.encode_ordinary(run))

        for batch in texts:
            found = (find_spans(t.as_py() or "", count) for t in batch)
            yield pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in x] for x in found], kind)

    return docs.withColumn("secret_spans", F.arrow_udf(scan, SPANS)(F.col("text").cast("string")))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(docs: DataFrame, ranks_path: str, mark: str = "[secret]") -> DataFrame:
    """The documents with every secret replaced by a mark; ``n_chars`` follows the new text.

    Overlapping spans become one mark.  Documents without secrets, null texts included, are unchanged.
    """
    # The end of the text copied so far, and the text itself.
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, span: Column) -> Column:
        fresh = span["start"] >= done["at"]
        between = F.substring(F.col("text"), done["at"] + 1, span["start"] - done["at"])
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(fresh, F.concat(done["out"], between, F.lit(mark))).otherwise(done["out"]).alias("out"),
        )

    def finish(done: Column) -> Column:
        return F.concat(done["out"], F.substring(F.col("text"), done["at"] + 1, F.length("text")))

    # All columns travel in one, so none can clash with those added here.
    found = secret_spans(docs.select(F.struct("*").alias("document"), "text"), ranks_path)
    text = F.when(F.size("secret_spans") > 0, F.aggregate("secret_spans", start, step, finish)).otherwise(F.col("text"))
    changed = found.select("document", F.size("secret_spans").alias("n_secrets"), text.alias("text"))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        new["n_chars"] = F.when(F.col("n_secrets") > 0, length).otherwise(F.col("document")["n_chars"])
    return changed.select(*[new.get(c, F.col("document")[c]).alias(c) for c in docs.columns])
