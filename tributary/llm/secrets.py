"""Secret scans: known forms of credentials, and strings whose characters look random.

Candidate strings (long runs of hex or base64 characters) are read through a sliding
window.  The window's Shannon entropy follows from the counts of its characters; moving
on by one character changes two counts only.  A candidate is reported where the entropy
of its character class is high.  Letters without digits need a higher entropy, since long
words look alike.  Links, paths and identifiers join many ordinary words by separators, which
looks random too.  So words and numbers between separators are cut out, as is each segment that
an allow-list pattern matches, and what stands around them is still read.  Everything is a Spark expression: texts are read
once and nothing is shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import read_table, replace_columns

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEX_RUN = r"[0-9a-f]{16,}"
LEAST_VALUE = 12
SPAN = "struct<start:int,end:int,kind:string,rank:int>"

# Strings that look random but are no secrets: UUIDs, and values marked as examples.
ALLOWED = (r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$", r"(?i)example|sample|placeholder")

# A part between separators that is no key: words, also joined by capitals or with a short number, and numbers.
PLAIN = r"(?<![A-Za-z0-9+])(?:(?:[A-Z]?[a-z]{2,19})+[0-9]{0,4}|[A-Z]{1,12}[0-9]{0,4}|[a-z][0-9]{0,4}|[0-9]{1,8})(?![A-Za-z0-9+])"


@dataclass(frozen=True)
class CharacterClass:
    """Candidates are runs of the ``alphabet``; windows of ``window`` characters with ``bits`` entropy count.

    Candidates without digits need ``letter_bits``.
    """

    name: str
    pattern: str
    alphabet: str
    fold: bool
    bits: float
    letter_bits: float
    window: int = 20


HEX = CharacterClass("random_hex", r"[0-9A-Fa-f-]{20,}", "0123456789abcdef-", True, 2.9, 2.9)
BASE64 = CharacterClass("random_base64", r"[A-Za-z0-9+/_=-]{20,}",
                        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-", False, 3.7, 3.8)


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """``array<struct<start, end, hit, value>>`` of a pattern's leftmost matches; ``value`` is the given group.

    Positions count code points.  They come from the lengths of the matches and of the
    pieces between them.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else hits
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), hits.alias("hit"), values.alias("value"))
    found = "array<struct<start:int,end:int,hit:string,value:string>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(found).alias("found"))

    def step(done: Column, piece: Column) -> Column:
        begin = done["at"] + F.char_length(piece["gap"])
        end = begin + F.char_length(piece["hit"])
        one = F.array(F.struct(begin.alias("start"), end.alias("end"), piece["hit"].alias("hit"),
                               piece["value"].alias("value"))).cast(found)
        return F.struct(F.coalesce(end, begin).alias("at"),
                        F.when(piece["hit"].isNull(), done["found"]).otherwise(F.concat(done["found"], one)).alias("found"))

    return F.when(text.rlike(pattern), F.aggregate(pieces, start, step)["found"]).otherwise(F.array().cast(found))


def candidates(text: Column, kind: CharacterClass, allowed: tuple[str, ...]) -> Column:
    """``array<struct<start, hit, bits>>``: runs without their allowed segments, and the entropy each one needs."""
    def part(start: Column, hit: Column) -> Column:
        bits = F.when(hit.rlike("[0-9]"), kind.bits).otherwise(kind.letter_bits)
        return F.struct(start.alias("start"), hit.alias("hit"), bits.alias("bits"))

    def around(run: Column) -> Column:
        whole = F.array(part(run["start"], run["hit"]))
        segment = "|".join([*[f"(?<![A-Za-z0-9+])[A-Za-z0-9+]*?(?:{p})[A-Za-z0-9+]*" for p in allowed], PLAIN])
        marked = matches(run["hit"], segment)
        gaps = F.arrays_zip(F.concat(F.array(F.lit(0)), F.transform(marked, lambda m: m["end"])).alias("a"),
                            F.concat(F.transform(marked, lambda m: m["start"]), F.array(F.char_length(run["hit"]))).alias("b"))
        return F.when(run["hit"].rlike(segment), F.transform(gaps, lambda g: part(
            run["start"] + g["a"], F.substring(run["hit"], g["a"] + 1, g["b"] - g["a"])))).otherwise(whole)

    parts = F.flatten(F.transform(matches(text, kind.pattern), around))
    return F.filter(parts, lambda m: F.char_length(m["hit"]) >= kind.window)


def random_stretch(hit: Column, kind: CharacterClass, bits: Column) -> Column:
    """``struct<first, last>``: where the first and the last window of high entropy end (-1: none).

    With counts c of a window of w characters, entropy is log2(w) - sum(c log2 c) / w.
    """
    w = kind.window
    c_log_c = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(w + 2)])
    letters = F.split(F.lower(hit) if kind.fold else hit, "")
    codes = F.transform(letters, lambda ch: F.instr(F.lit(kind.alphabet), ch))
    most = w * (math.log2(w) - bits)
    shape = "struct<counts:array<int>,sum:double,at:int,first:int,last:int>"
    zero = F.struct(F.array_repeat(F.lit(0), len(kind.alphabet)).alias("counts"), F.lit(0.0).alias("sum"),
                    F.lit(0).alias("at"), F.lit(-1).alias("first"), F.lit(-1).alias("last")).cast(shape)

    def step(codes: Column, state: Column, come: Column) -> Column:
        at = state["at"]
        gone = F.when(at >= w, F.get(codes, at - w)).otherwise(0)
        same = gone == come
        had, has = F.get(state["counts"], gone - 1), F.get(state["counts"], come - 1)
        less = F.when((gone == 0) | same, 0.0).otherwise(F.get(c_log_c, had - 1) - F.get(c_log_c, had))
        more = F.when(same, 0.0).otherwise(F.get(c_log_c, has + 1) - F.get(c_log_c, has))
        total = state["sum"] + less + more
        high = (at >= w - 1) & (total <= most + 1e-9)
        counts = F.when(same, state["counts"]).otherwise(F.transform(
            state["counts"], lambda c, i: c + F.when(i == come - 1, 1).when(i == gone - 1, -1).otherwise(0)))
        return F.struct(counts.alias("counts"), total.alias("sum"), (at + 1).alias("at"),
                        F.when(high & (state["first"] < 0), at + 1).otherwise(state["first"]).alias("first"),
                        F.when(high, at + 1).otherwise(state["last"]).alias("last")).cast(shape)

    # inside an array of one, the codes are computed once and not again for each character
    return F.get(F.transform(F.array(codes), lambda all_codes: F.aggregate(
        all_codes, zero, lambda state, come: step(all_codes, state, come),
        lambda s: F.struct(s["first"].alias("first"), s["last"].alias("last")))), F.lit(0))


def random_strings(text: Column, kind: CharacterClass, rank: int, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """Spans of candidates, from the start of the first random window to the end of the last."""
    scored = F.transform(candidates(text, kind, allowed), lambda m: F.struct(
        m["start"].alias("start"), random_stretch(m["hit"], kind, m["bits"]).alias("found")))
    return F.transform(F.filter(scored, lambda m: m["found"]["first"] > 0), lambda m: F.struct(
        (m["start"] + m["found"]["first"] - kind.window).alias("start"), (m["start"] + m["found"]["last"]).alias("end"),
        F.lit(kind.name).alias("kind"), F.lit(rank).alias("rank")).cast(SPAN))


def find_secrets(df: DataFrame, text: str = "text", allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Add ``known`` and ``secrets``: arrays of spans in order of start, then kind.

    ``known`` has assignments to names like password with a value of 12 characters or
    more, AKIA access keys and runs of lower-case hex digits; ``secrets`` has these and
    the random strings.  The allow-list holds back random strings only.  Null and empty
    texts have no spans.  Existing columns of the added names are replaced.
    """
    df = replace_columns(df, ["known", "secrets"])
    body = F.coalesce(F.col(text), F.lit(""))
    form = lambda found, kind, rank: F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), F.lit(kind).alias("kind"), F.lit(rank).alias("rank")).cast(SPAN))
    in_order = lambda spans: F.transform(
        F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["rank"], s["end"], s["kind"]))),
        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), s["rank"].alias("rank")))
    assigned = F.filter(matches(body, ASSIGNMENT, 2), lambda m: F.char_length(m["value"]) >= LEAST_VALUE)
    known = F.concat(form(assigned, "assign", 0), form(matches(body, ACCESS_KEY), "access", 1),
                     form(matches(body, HEX_RUN), "hex", 2))
    random = F.concat(random_strings(body, HEX, 3, allowed), random_strings(body, BASE64, 4, allowed))
    return (df.withColumn("_known", known).withColumn("known", in_order(F.col("_known")))
            .withColumn("secrets", in_order(F.concat("_known", random))).drop("_known"))


def redacted(df: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """The same rows and columns with every secret in ``text`` replaced by ``mark``; ``n_chars`` follows if present."""
    own = df.columns
    found = find_secrets(df.select(F.struct(*own).alias("_row"), F.col(text).alias("_text")), "_text")
    body = F.col("_text")
    state = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(body, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        out = F.when(span["start"] >= done["at"], F.concat(done["out"], gap, F.lit(mark))).otherwise(done["out"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), out.alias("out"))

    done = F.aggregate("secrets", state, step)
    clean = F.when(F.size("secrets") == 0, body).otherwise(
        F.concat(done["out"], F.substring(body, done["at"] + 1, F.char_length(body))))
    out = found.withColumn("_clean", clean).select("_row", "_clean")
    changed = {text: F.col("_clean"), "n_chars": F.char_length("_clean").cast("long")}
    return out.select(*[(changed[c] if c in changed else F.col(f"_row.`{c}`")).alias(c) for c in own])


def scanned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of all documents: counts by known form, a digest of the known spans, and all spans as text."""
    name = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    of = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", of("assign"), of("access"), of("hex"),
                        F.sha2(F.array_join(F.transform("known", name), ",").cast("binary"), 256).alias("base_sha256"),
                        F.array_join(F.transform("secrets", name), ",").alias("spans"))
