"""Secrets in texts: known forms, and strings that a tokenizer can't compress.

Three patterns find what credentials usually look like.  A fourth test finds
the rest: a public byte-pair vocabulary spends few tokens on words and many on
random characters, so a long unbroken string with few characters per token is
random, as is such a stretch within a longer path or name.  Digests and identifiers
look random too but are no secrets; they are left out of that test.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

#: Kind, pattern, group that must have the length, least length.  A match that is too short is dropped.
FORMS = (
    ("assign", re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 1, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 32),
)
KINDS = (*(form[0] for form in FORMS), "random")
#: How the vocabulary's tokenizer cuts a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAST_RANDOM = 20
UNBROKEN = re.compile(rf"[A-Za-z0-9+/_=-]{{{LEAST_RANDOM},}}")
DIGIT_OR_CASE_CHANGE = re.compile(r"[0-9]|[a-z][A-Z]")
#: Hexadecimal digests, UUIDs and plain numbers.
IDENTIFIER = (
    r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})"
    r"|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"
)
KNOWN_HARMLESS = re.compile(rf"(?i:{IDENTIFIER}|[0-9_=+/-]+)")
HARMLESS_PART = re.compile(rf"(?i:(?<![0-9a-z])(?:{IDENTIFIER})(?![0-9a-z]))")
#: A known form without an end of its own may take so many characters of a random string that it touches.
MOST_TAKEN = 4
#: A random stretch ends where what follows has this many characters more than its tokens would have at the limit.
WORDS_FOLLOW = 6.0


def vocabulary_file(folder: str | None = None) -> str:
    """The byte-pair ranks in ``folder`` (default: the folder named by TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def may_be_secret(string: str) -> bool:
    return bool(DIGIT_OR_CASE_CHANGE.search(string)) and not KNOWN_HARMLESS.fullmatch(string)


def random_stretches(string: str, encoding: tiktoken.Encoding, most_chars_per_token: float) -> Iterator[tuple[int, int]]:
    """Stretches of LEAST_RANDOM characters or more that are random by themselves, whatever they are joined to.

    ``gain`` grows with each token shorter than the limit and falls with each
    longer one, so a stretch is random if its gain is higher at the end than at the start.
    Marks between words don't count: paths and file names have many.
    """
    ends, gain = [0], [0.0]
    for token in encoding.encode_ordinary(string):
        piece = encoding.decode_single_token_bytes(token)
        ends.append(ends[-1] + len(piece))
        gain.append(gain[-1] + (most_chars_per_token - len(piece) if piece.isalnum() else 0))
    first = behind = lowest = 0
    at = 1
    while at < len(ends):
        while ends[at] - ends[behind] >= LEAST_RANDOM:
            lowest = behind if gain[behind] <= gain[lowest] else lowest
            behind += 1
        if behind == first or gain[at] <= gain[lowest]:
            at += 1
            continue
        last = at
        while at < len(ends) and gain[at] > gain[last] - WORDS_FOLLOW:
            last = at if gain[at] > gain[last] else last
            at += 1
        lowest = min((k for k in range(first, last) if ends[last] - ends[k] >= LEAST_RANDOM), key=lambda k: (gain[k], -k))
        # Letters and digits without a mark between them belong together.
        start, end = ends[lowest], ends[last]
        while start > ends[first] and string[start].isalnum() and string[start - 1].isalnum():
            start -= 1
        while end < len(string) and string[end].isalnum() and string[end - 1].isalnum():
            end += 1
        if may_be_secret(string[start:end]):
            yield start, end
        first = behind = lowest = bisect_left(ends, end)
        at = first + 1


def outside(start: int, end: int, spans: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """What is left of start to end without ``spans``, which are in order and don't overlap."""
    for a, b in spans[bisect_right(spans, start, key=lambda span: span[1]) :]:
        if a >= end:
            break
        if a > start:
            yield start, a
        start = b
    if start < end:
        yield start, end


def random_strings(text: str, encoding: tiktoken.Encoding, most_chars_per_token: float, known: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Random strings outside the ``known`` spans."""
    for match in UNBROKEN.finditer(text):
        for first, last in outside(*match.span(), known):
            while first > match.start() and first < last and not text[first].isalnum():
                first += 1  # the mark after a known span
            string = text[first:last]
            touches = first > match.start() and text[first - 1].isalnum() or last < match.end() and text[last].isalnum()
            if len(string) < LEAST_RANDOM - touches * MOST_TAKEN or not may_be_secret(string):
                continue
            if len(string) < most_chars_per_token * len(encoding.encode_ordinary(string)):
                yield first, last
                continue
            harmless = [part.span() for part in HARMLESS_PART.finditer(string)]
            for a, b in outside(0, len(string), harmless):
                for start, end in random_stretches(string[a:b], encoding, most_chars_per_token):
                    yield first + a + start, first + a + end


def joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same places as spans in order that don't overlap."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def find_secrets(text: str, encoding: tiktoken.Encoding, most_chars_per_token: float) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of every secret, in order; ends are exclusive, counted in code points."""
    found = [
        (match.start(), kind, match.end())
        for kind, (_, pattern, group, least) in enumerate(FORMS)
        for match in pattern.finditer(text)
        if match.end(group) - match.start(group) >= least
    ]
    known = joined([(start, end) for start, _, end in found])
    found += [(start, len(FORMS), end) for start, end in random_strings(text, encoding, most_chars_per_token, known)]
    return sorted(found)


def written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


SCHEMA = "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string, n_random bigint"


def scan_secrets(docs: DataFrame, tokenizer_dir: str | None = None, most_chars_per_token: float = 1.8) -> DataFrame:
    """Find secrets in the whole ``text`` of every row of ``docs`` (doc_id, text).

    Returns one row per input row: doc_id, the number of spans of each known
    form, ``base_sha256`` (digest of those spans as ``kind:start:end`` joined by
    commas), ``spans`` (all spans, random strings included, written alike) and
    n_random.  A null text has no spans.  A null doc_id stays null, repeated
    rows are scanned each, and other columns are ignored.
    """
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(vocabulary_file(tokenizer_dir)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks.value, special_tokens={})
        for batch in batches:
            rows = []
            for text in batch["text"]:
                spans = find_secrets(text.as_py() or "", encoding, most_chars_per_token)
                base = [span for span in spans if span[1] < len(FORMS)]
                counts = [sum(kind == k for _, kind, _ in spans) for k in range(len(KINDS))]
                rows.append((*counts[:3], hashlib.sha256(written(base).encode()).hexdigest(), written(spans), counts[3]))
            columns = [list(column) for column in zip(*rows)] or [[]] * 6
            kinds = [pa.int64()] * 3 + [pa.string()] * 2 + [pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *map(pa.array, columns, kinds)],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_random"],
            )

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text").mapInArrow(scan, SCHEMA)


def redact_secrets(docs: DataFrame, tokenizer_dir: str | None = None, most_chars_per_token: float = 1.8, mark: str = "[secret]") -> DataFrame:
    """The rows of ``docs`` with ``mark`` in place of every secret in ``text``; all other columns stay as they are."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary_file(tokenizer_dir)))

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks.value, special_tokens={})
        for batch in batches:
            texts = []
            for text in batch["text"].to_pylist():
                pieces, at = [], 0
                for start, _, end in find_secrets(text or "", encoding, most_chars_per_token):
                    if end > at:
                        pieces += [text[at:start], mark] if start >= at else []
                        at = end
                texts.append("".join([*pieces, text[at:]]) if pieces else text)
            place = batch.schema.get_field_index("text")
            yield batch.set_column(place, "text", pa.array(texts, batch.schema.field(place).type))

    return docs.mapInArrow(redact, docs.schema)
