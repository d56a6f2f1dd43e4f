"""Find secrets in texts: fixed patterns plus strings that look random to a character model.

Everything here is a column expression. Two Markov models give the chance of a character after another, one
for random strings and one for ordinary identifiers; a long string is reported when the sum of their log
ratios speaks for the random one. The models are trained on labelled samples and amount to one table of
ratios, whose size is that of the alphabet squared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.tables import require_columns

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Patterns of runs may name their least length at once: a run is matched from its start or not at all.
PATTERNS = {"assign": ASSIGN, "access": r"AKIA[A-Z0-9]{12,}", "hex": r"[0-9a-f]{32,}"}
LEAST_ASSIGNED = 8

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
# Mean log ratio per character from which a string counts as random.
LEAST_EVIDENCE = 1.5
# A string's parts: letters and digits with the joints after them.
PART = r"[A-Za-z0-9]+[+/_=-]*|[+/_=-]+"
LEAST_LENGTH = 20
# What each character of a stretch of parts has to exceed, so that ordinary parts end the stretch.
PART_LEVEL = 1.0
# Matches that are put into one list before lists are joined; joining copies all that came before.
LISTED = 256
# Texts from which ordinary identifiers are learned, and random strings made for them.
TRAINING_TEXTS = 400


SPAN = "struct<start:int,end:int,kind:int,found:string>"


def _running(items: Column, step, result: str) -> Column:
    """The results of ``step`` for every item in turn, as an array of ``result`` types.

    ``step`` takes a number, 0 at first, and an item; it gives the number for the next item and the result.
    """
    state = lambda at, results: F.struct(at.alias("at"), results.alias("results"))

    def add(seen, item):
        at, found = step(seen["at"], item)
        return state(at, F.concat(seen["results"], F.array(found)))

    def add_part(seen, part):
        more = F.aggregate(part, state(seen["at"], F.array().cast(f"array<{result}>")), add)
        return state(more["at"], F.concat(seen["results"], F.array(more["results"])))

    def cut(items):
        return F.transform(F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(LISTED)), lambda i: F.slice(items, i, LISTED))

    # As the element of an array the items are worked out once, not for every part.
    parts = F.transform(F.array(items), cut)[0]
    return F.flatten(F.aggregate(parts, state(F.lit(0), F.array().cast(f"array<array<{result}>>")), add_part, lambda seen: seen["results"]))


def _spans(text: Column, kind: int, pattern: str) -> Column:
    """All matches of a pattern from left to right: (start, end, kind, found), counted in code points."""
    lengths = F.transform(F.split(text, pattern, -1), F.length)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def step(at, match):
        start = at + match["gap"]
        end = start + F.coalesce(F.length(match["found"]), F.lit(0))
        return end, F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), match["found"].alias("found"))

    # The text after the last match is an item without a match.
    every = _running(F.arrays_zip(lengths.alias("gap"), found.alias("found")), step, SPAN)
    return F.when(text.rlike(pattern), F.filter(every, lambda s: s["found"].isNotNull())).otherwise(F.array().cast(f"array<{SPAN}>"))


def _marked(spans: Column, base: Column) -> Column:
    """``(span, free)`` for spans that don't overlap each other; free ones overlap no base span either.

    In the order of their starts a span is free if all base spans before it have ended and none begins within it.
    """
    ordered = F.array_sort(F.concat(base, spans))
    pairs = F.arrays_zip(ordered.alias("span"), F.slice(ordered, 2, F.greatest(F.size(ordered), F.lit(1))).alias("next"))

    def step(reached, pair):
        span, added = pair["span"], pair["span"]["kind"] == len(PATTERNS)
        free = (reached <= span["start"]) & (pair["next"].isNull() | (pair["next"]["start"] >= span["end"]))
        return F.when(added, reached).otherwise(F.greatest(reached, span["end"])), F.struct(span.alias("span"), free.alias("free"))

    return F.filter(_running(pairs, step, f"struct<span:{SPAN},free:boolean>"), lambda m: m["span"]["kind"] == len(PATTERNS))


def base_spans(text: Column) -> Column:
    """Matches of the fixed patterns that are long enough, ordered by start and kind."""
    assigned = F.filter(_spans(text, 0, PATTERNS["assign"]),
                        lambda s: F.length(F.regexp_extract(s["found"], PATTERNS["assign"], 2)) >= LEAST_ASSIGNED)
    return F.array_sort(F.concat(assigned, _spans(text, 1, PATTERNS["access"]), _spans(text, 2, PATTERNS["hex"])),
                        lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["kind"] - b["kind"]))


def labelled_strings(docs: DataFrame, id_col: str, text_col: str, texts: int = TRAINING_TEXTS) -> DataFrame:
    """``(string, is_random)``: training samples from a seeded choice of at most ``texts`` documents.

    Ordinary identifiers are a text's words, joined the way programmers join them, and numbers; random ones
    are hashes of the document's id in base 64, base 16 and upper case.
    """
    chosen = (docs.select(F.col(id_col).cast("string").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
                  .orderBy(F.xxhash64("id"), "text").limit(texts).repartition("id"))
    words = F.regexp_extract_all("text", F.lit("[A-Za-z]{2,}"), F.lit(0))
    triples = F.transform(F.sequence(F.lit(1), F.greatest(F.size("words"), F.lit(1)), F.lit(3)),
                          lambda i: F.array_join(F.slice("words", i, 3), " "))
    joined = F.concat(F.transform("triples", lambda t: F.translate(t, " ", "_")),
                      F.transform("triples", lambda t: F.replace(F.initcap(t), F.lit(" "), F.lit(""))),
                      F.transform("triples", lambda t: F.translate(F.lower(t), " ", "-")),
                      F.transform("triples", lambda t: F.translate(F.lower(t), " ", "/")),
                      F.transform("triples", lambda t: F.abs(F.xxhash64(t)).cast("string")))
    ordinary = (chosen.withColumn("words", words).withColumn("triples", triples)
                      .select(F.explode(joined).alias("string"), F.lit(False).alias("is_random")))
    seeds = chosen.select(F.explode(F.transform(F.sequence(F.lit(1), F.lit(20)), lambda i: F.concat_ws(":", "id", i))).alias("seed"))
    digest = F.sha2("seed", 256)
    made = F.array(F.base64(F.unhex(digest)), F.substring(digest, 1, 40), F.upper(F.translate(F.base64(F.unhex(digest)), "+/=", "")))
    return ordinary.unionByName(seeds.select(F.explode(made).alias("string"), F.lit(True).alias("is_random")))


def _nth(letter: Column) -> Column:
    return F.instr(F.lit(ALPHABET), letter)


def character_ratios(samples: DataFrame) -> list[float]:
    """Log ratio of the two models for every pair of characters, from ``(string, is_random)`` samples.

    Row ``a``, column ``b`` of the flat table holds the ratio for ``b`` after ``a``; characters count from
    1 and others are 0. One is added to every count, and pairs that no sample holds say nothing.
    """
    size = len(ALPHABET) + 1
    letters = samples.where(F.length("string") > 1).select(
        "is_random", F.explode(F.transform(F.sequence(F.lit(1), F.length("string") - 1), lambda i: F.substring("string", i, F.lit(2)))).alias("pair"))
    pairs = letters.groupBy("is_random", "pair").agg(F.count(F.lit(1)).alias("n"))
    counted = pairs.groupBy("is_random", _nth(F.substring("pair", 1, 1)).alias("a"), _nth(F.substring("pair", 2, 1)).alias("b")).agg(F.sum("n").alias("n"))
    counts = {label: [[1.0] * size for _ in range(size)] for label in (True, False)}
    for row in counted.collect():  # at most twice the alphabet squared
        counts[row["is_random"]][row["a"]][row["b"]] += row["n"]
    totals = {label: [sum(row) for row in table] for label, table in counts.items()}

    def ratio(a: int, b: int) -> float:
        random, ordinary = counts[True][a][b], counts[False][a][b]
        seen = random + ordinary > 2
        return math.log(random / totals[True][a]) - math.log(ordinary / totals[False][a]) if seen else 0.0

    return [ratio(a, b) for a in range(size) for b in range(size)]


def evidence(string: Column, ratios: list[float]) -> Column:
    """Mean log ratio of a string's characters; above zero it looks more random than ordinary."""
    table = F.split(F.lit(",".join(f"{r:.6g}" for r in ratios)), ",").cast("array<double>")
    state = lambda before, total: F.struct(before.alias("before"), total.alias("sum"))

    def step(s, letter):
        nth = _nth(letter)
        return state(nth, s["sum"] + F.when(s["before"] < 0, 0.0).otherwise(F.element_at(table, s["before"] * (len(ALPHABET) + 1) + nth + 1)))

    # The string is taken apart once; looking up its characters by number would start from its beginning each time.
    return F.when(F.length(string) > 1, F.aggregate(F.split(string, ""), state(F.lit(-1), F.lit(0.0)), step, lambda s: s["sum"] / F.length(string))).otherwise(0.0)


def random_stretches(span: Column, ratios: list[float]) -> Column:
    """Stretches of a span's parts that look random, as spans.

    Parts are added up from left to right. A stretch ends where the sum is used up or has fallen by as much as
    a key needs, so every key is inside a stretch whatever stands around it.
    """
    least = LEAST_LENGTH * (LEAST_EVIDENCE - PART_LEVEL)
    none = F.array().cast("array<struct<start:int,end:int>>")
    fresh = lambda at, found: F.struct(at.alias("at"), F.lit(0.0).alias("sum"), at.alias("start"), F.lit(0.0).alias("peak"),
                                       at.alias("end"), found.alias("found"))
    closed = lambda s: F.when((s["peak"] >= least) & (s["end"] - s["start"] >= LEAST_LENGTH), F.concat(
        s["found"], F.array(F.struct(s["start"].alias("start"), s["end"].alias("end"))))).otherwise(s["found"])

    def step(s, part):
        at = s["at"] + part["length"]
        total = s["sum"] + part["score"]
        higher = total > s["peak"]
        longer = F.struct(at.alias("at"), total.alias("sum"), s["start"].alias("start"), F.greatest(total, s["peak"]).alias("peak"),
                          F.when(higher, at).otherwise(s["end"]).alias("end"), s["found"].alias("found"))
        return F.when((total <= 0) | (s["peak"] - total >= least), fresh(at, closed(s))).otherwise(longer)

    parts = F.transform(F.regexp_extract_all(span["found"], F.lit(PART), F.lit(0)), lambda p: F.struct(
        F.length(p).alias("length"), (F.length(p) * (evidence(p, ratios) - PART_LEVEL)).alias("score")))
    found = F.aggregate(parts, fresh(F.lit(0), none), step, closed)
    return F.transform(found, lambda s: F.struct(
        (span["start"] + s["start"]).alias("start"), (span["start"] + s["end"]).alias("end"), span["kind"].alias("kind"),
        F.substring(span["found"], s["start"] + 1, s["end"] - s["start"]).alias("found")))


def scan_secrets(docs: DataFrame, id_col: str, text_col: str, ratios: list[float]) -> DataFrame:
    """All columns of ``docs`` under ``doc`` (a struct), with the secrets in each text.

    ``base`` holds the matches of the fixed patterns and ``spans`` those and the strings that only the
    character models report, both as arrays of (start, end, kind, found) by start. Kinds are 0 to 2 in the
    order of ``PATTERNS`` and 3 for random strings. Positions count code points and the end is exclusive.
    Null and empty texts have no secrets; every input row gives one row.
    """
    require_columns(docs, [id_col, text_col], "documents")
    text = F.coalesce(F.col(f"doc.`{text_col}`"), F.lit(""))
    rows = docs.select(F.struct("*").alias("doc")).withColumn("base", base_spans(text)).withColumn("long", _spans(text, len(PATTERNS), CANDIDATE))
    random = lambda m: m["free"] & (evidence(m["span"]["found"], ratios) >= LEAST_EVIDENCE)
    added = F.flatten(F.transform(_marked(F.col("long"), F.col("base")), lambda m: F.when(random(m), F.array(m["span"])).otherwise(random_stretches(m["span"], ratios))))
    rows = rows.withColumn("added", F.when(F.size("long") > 0, added).otherwise(F.col("long")))
    free = F.transform(F.filter(_marked(F.col("added"), F.col("base")), lambda m: m["free"]), lambda m: m["span"])
    return rows.select("doc", "base", F.when(F.size("added") > 0, F.array_sort(F.concat("base", free))).otherwise(F.col("base")).alias("spans"))


def remove_secrets(text: Column, spans: Column, mark: str = "[secret removed]") -> Column:
    """The text with every reported string replaced, longest first."""
    found = F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["found"])),
                         lambda a, b: F.length(b) - F.length(a))
    return F.aggregate(found, text, lambda t, s: F.replace(t, s, F.lit(mark)))


def describe(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, [*PATTERNS, "random"]))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")
