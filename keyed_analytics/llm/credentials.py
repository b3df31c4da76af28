"""Finding secrets in text: fixed patterns, plus a guess-cost estimate of values in credential context.

Patterns find tokens of known shape. A password has none, so every value that follows a
credential word is rated by how many guesses it would take. Dynamic programming finds the
cheapest way to write the value as dictionary words, dates, repeated units, keyboard walks
and single brute-force characters. ``password: changeme`` is cheap and ignored;
``password: k3j9x2qa`` is dear and reported.

The dictionary comes from the corpus itself: the more documents use a word, the fewer guesses it
takes. Ordinary words such as in ``auth: understanding`` are therefore cheap in any language that the
corpus holds.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyed_analytics.llm.text import prepare_session

# Kinds of spans in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "guess")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")

CONTEXT_WORDS = ("pass", "pwd", "secret", "token", "apikey", "api_key", "api-key", "access_key", "private_key",
                 "credential", "auth")
CONTEXT = re.compile(
    r"""(?:passphrase|password|passwd|pass|pwd|secret|token|api[_-]?key|access_key|private_key|credentials?|auth)"""
    r"""["'\]]{0,2}[\x20\t]*(?::=|=>|[:=])[\x20\t]*["'`]?([^\s"'`,;<>]+)""", re.IGNORECASE | re.ASCII)

# Words common in passwords and placeholders, most common first. They stand before the words of the corpus.
PASSWORD_WORDS = (
    "password pass admin welcome login letmein secret token user test guest root master hello dragon monkey "
    "shadow sunshine princess football baseball superman batman summer winter spring autumn monday friday "
    "love money freedom computer internet server system default changeme change example sample demo "
    "your here none null true false value string key my the this that required optional redacted "
    "placeholder removed hidden private public access account email name service manager support "
    "company office home work phone apple google orange banana cookie ginger pepper purple silver golden "
    "flower tiger eagle falcon hunter ranger soccer hockey michael jordan daniel thomas robert"
).split()
#: Length of the longest dictionary word, and the number of words that are taken from a corpus.
LONGEST_WORD, CORPUS_WORDS = 16, 10_000
PLAIN = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
LOOKALIKES = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ@4301$57!", "abcdefghijklmnopqrstuvwxyzaaeolssti")
DATES = [(re.compile(p), math.log2(n)) for p, n in (
    (r"(?=((?:19|20)\d\d[-/._]?(?:0[1-9]|1[0-2])[-/._]?(?:0[1-9]|[12]\d|3[01])))", 365 * 200),
    (r"(?=((?:0[1-9]|[12]\d|3[01])[-/._]?(?:0[1-9]|1[0-2])[-/._]?(?:19|20)\d\d))", 365 * 200),
    (r"(?=((?:19|20)\d\d))", 200))]
WALKS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz", "0123456789")
NEIGHBOURS = {pair for row in WALKS for a, b in zip(row, row[1:]) for pair in ((a, b), (b, a))}
LONGEST_UNIT = 8


def word_ranks(words: Iterable[str] = ()) -> dict[str, int]:
    """The number of guesses of each dictionary word: common password words, then ``words`` in their order."""
    return {word: rank for rank, word in enumerate(dict.fromkeys([*PASSWORD_WORDS, *words]), 1)}


PASSWORD_RANKS = word_ranks()


def common_words(docs: DataFrame, text_col: str = "text", most: int = CORPUS_WORDS) -> list[str]:
    """The words that most documents use, most common first and ties by spelling; all documents are counted.

    Words have 4 to 16 letters a-z, in either case, and stand in two documents or more. Values in credential
    context don't count, so a password that was copied many times doesn't become a word. The words are
    ranked in 32 groups first, so the driver gets at most 32 times ``most`` of them, whatever the corpus.
    """
    prose = F.lower(F.regexp_replace(text_col, f"(?i){CONTEXT.pattern}", " "))
    letters = F.regexp_extract_all(prose, F.lit(rf"(?<![\p{{L}}\p{{N}}])[a-z]{{4,{LONGEST_WORD}}}(?![\p{{L}}\p{{N}}])"), F.lit(0))
    counted = docs.select(F.explode(F.array_distinct(letters)).alias("word")).groupBy("word").count().where("count > 1")
    in_group = Window.partitionBy(F.pmod(F.xxhash64("word"), F.lit(32))).orderBy(F.desc("count"), "word")
    leading = counted.withColumn("_place", F.row_number().over(in_group)).where(F.col("_place") <= most)
    return [r["word"] for r in leading.orderBy(F.desc("count"), "word").limit(most).collect()]


def _runs(follows: list[bool]):
    """(first, last) of each longest stretch of true values."""
    start = None
    for i, yes in enumerate([*follows, False]):
        if yes and start is None:
            start = i
        elif not yes and start is not None:
            yield start, i - 1
            start = None


def _segments(value: str, char_bits: float, ranks: Mapping[str, int]) -> dict[int, list[tuple[int, float]]]:
    """Every cheap segment of ``value``, as (start, bits) by its end."""
    found = defaultdict(list)
    for spelled, extra in ((value.translate(PLAIN), 0.0), (value.translate(LOOKALIKES), 2.0)):
        for i in range(len(value)):
            for n in range(2, min(LONGEST_WORD, len(value) - i) + 1):
                if rank := ranks.get(spelled[i:i + n]):
                    capitals = 0.0 if value[i:i + n].islower() else 1.0
                    found[i + n].append((i, math.log2(rank + 1) + capitals + extra))
    for pattern, bits in DATES:
        for m in pattern.finditer(value):
            found[m.end(1)].append((m.start(1), bits))
    for unit in range(1, min(LONGEST_UNIT, len(value) // 2) + 1):
        for first, last in _runs([a == b for a, b in zip(value, value[unit:])]):
            times = (last - first + 1) // unit + 1
            if times > 1 and unit * times > 2:
                found[first + unit * times].append((first, unit * char_bits + math.log2(times)))
    low = value.translate(PLAIN)
    for first, last in _runs([pair in NEIGHBOURS for pair in zip(low, low[1:])]):
        if last - first >= 1:
            found[last + 2].append((first, math.log2(len(NEIGHBOURS)) + math.log2(last - first + 2)))
    return found


def guess_bits(value: str, ranks: Mapping[str, int] = PASSWORD_RANKS) -> float:
    """Base-2 logarithm of the guesses that the cheapest segmentation of ``value`` needs.

    Linear in the length of the value: repeats and walks count as the longest run at each
    place, and words have a bounded length. An empty value takes 0 bits.
    """
    classes = ((re.compile("[a-z]"), 26), (re.compile("[A-Z]"), 26), (re.compile("[0-9]"), 10),
               (re.compile("[^A-Za-z0-9]"), 33))
    char_bits = math.log2(max(2, sum(n for p, n in classes if p.search(value))))
    cheap = _segments(value, char_bits, ranks)
    best = [0.0]
    for end in range(1, len(value) + 1):
        best.append(min([best[end - 1] + char_bits, *(best[start] + bits for start, bits in cheap.get(end, ()))]))
    return best[-1]


def secret_spans(text: str | None, least_bits: float,
                 ranks: Mapping[str, int] = PASSWORD_RANKS) -> list[tuple[str, int, int, float | None]]:
    """(kind, start, end, bits) of each secret, by start and kind; positions are code points, the end is exclusive."""
    if not text:
        return []
    low = text.lower()
    found = [("hex", m.start(), m.end(), None) for m in HEX.finditer(text)]
    if "AKIA" in text:
        found += [("access", m.start(), m.end(), None) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    if any(w in low for w in CONTEXT_WORDS) or "passwd" in low:
        found += [("assign", m.start(), m.end(), None) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
        for m in CONTEXT.finditer(text):
            if (bits := guess_bits(m[1], ranks)) >= least_bits:
                found.append(("guess", m.start(1), m.end(1), bits))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def find_secrets(docs: DataFrame, text_col: str = "text", out_col: str = "secrets", least_bits: float = 36.0,
                 words: Iterable[str] | None = None) -> DataFrame:
    """Add ``out_col``: the secrets of each text as an array of (kind, start, end, bits).

    ``assign``, ``access`` and ``hex`` spans come from patterns. ``guess`` spans are values in
    credential context whose cheapest segmentation takes ``least_bits`` or more; ``bits`` is
    null for the other kinds. Eight random small letters take 37.6 bits, two ordinary words at most 27.
    ``words`` are dictionary words, most common first; without them, those of ``docs`` are counted
    first, which reads the texts once more. Null and empty texts have no secrets. Repeated rows are treated
    alike, and other columns pass through; one named ``out_col`` is replaced.
    """
    prepare_session(docs.sparkSession)
    ranks = word_ranks(common_words(docs, text_col) if words is None else words)

    @F.pandas_udf("array<struct<kind:string,start:int,end:int,bits:double>>")
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end", "bits"), s)) for s in secret_spans(t, least_bits, ranks)]
                          for t in texts], dtype=object)

    return docs.withColumn(out_col, scan(F.col(text_col)))


def spans_text(spans):
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
