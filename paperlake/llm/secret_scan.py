"""Secrets in texts: known shapes, and strings that a battery of tests finds random.

Three kinds have a fixed shape: assignments to secret-like names, access key ids and long
hexadecimal strings. Any other long run of code characters is a candidate. Its encoding
is inferred (hexadecimal, also in groups joined by hyphens, base32 or base36 in either case,
or base64) and three tests ask whether its symbols could be uniform random draws from that
alphabet:

- chi-squared over three groups of symbols (few enough for short strings);
- runs: how often the symbols cross the middle of the alphabet;
- serial correlation of neighbouring symbols.

Fisher's method combines them. Ordinary words and identifiers fail; since longer strings
fail more clearly, candidates are judged within classes of similar length, each with its
own Benjamini-Hochberg threshold, so that of the strings set aside as ordinary at most the
given share are random ones. What is not set aside is reported as ``random``.

All of it is column expressions: no text leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
#: All of a run, so that a shorter run is passed over and not collected.
LONG_HEX = r"(?<![0-9a-f])[0-9a-f]{32,}+"
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
KNOWN = {"assign": ASSIGN, "access": ACCESS, "hex": LONG_HEX}
LEAST_CHARS = {"assign": 8, "access": 16, "hex": 32}
#: Stands for a character of a known secret; candidates that touch one are passed over.
COVER = "\x7f"
FREE_CANDIDATE = rf"(?<![A-Za-z0-9+/_{COVER}-])[A-Za-z0-9+/_-]{{20,}}+(?!{COVER})"
#: Values that are summed up at a time.
STRETCH = 128

SPAN = "struct<start:int,kind:int,end:int,found:string>"
#: Letters by how common they are, so that words in a single case stand out from random draws.
LETTERS = "etaoinshrdlucmfwypvbgkqjxz"
#: Alphabets in symbol order, and the sizes of three groups of neighbouring symbols.
ALPHABETS = {
    "hex": ("0123456789abcdef", (5, 5, 6)),
    "base32": (LETTERS + "234567", (12, 14, 6)),
    "base36": (LETTERS + "0123456789", (12, 14, 10)),
    "base64": ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", (26, 26, 12)),
}
#: Length classes double in width: 20-39, 40-79, ... characters; the last is open.
LENGTH_CLASSES = 8
#: p-values are counted in steps of a tenth of a power of ten, down to 1e-30.
STEPS = 300


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """``join`` (associative, with 0 as its zero) of each of the ints ``values``, of which there is one or more, and all before it.

    An array is copied for each value appended to it, so values are taken in short stretches:
    the time then grows with their number and not with its square.
    """
    append = lambda sums, v: F.array_append(sums, join(F.element_at(sums, -1), v))

    def cut(values: Column) -> Column:
        last = F.floor((F.size(values) - 1) / STRETCH).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(values, i * STRETCH + 1, F.lit(STRETCH)))

    def by_stretch(stretches: Column) -> Column:
        totals = F.transform(stretches, lambda s: F.aggregate(s, F.lit(0), join))
        starts = F.slice(F.aggregate(totals, F.array(F.lit(0)), append), F.lit(1), F.size(stretches))
        return F.flatten(F.zip_with(stretches, starts, lambda s, start: F.slice(F.aggregate(s, F.array(start), append), 2, STRETCH)))

    return _let(_let(values, cut), by_stretch)


def _matches(text: Column, kind: str, pattern: str, keep: Callable[[Column], Column]) -> Column:
    """Leftmost non-overlapping matches that pass ``keep``, with their places in code points."""

    def placed(found: Column) -> Column:
        gaps = F.slice(F.transform(F.split(text, pattern, -1), F.char_length), F.lit(1), F.size(found))
        ends = _running(F.zip_with(found, gaps, lambda m, gap: gap + F.char_length(m)), lambda a, b: a + b)

        def span(m: Column, end: Column) -> Column:
            start = end - F.char_length(m)
            return F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), m.alias("found"))

        return F.filter(F.zip_with(found, ends, span), lambda s: keep(s["found"])).cast(f"array<{SPAN}>")

    none = F.array().cast(f"array<{SPAN}>")
    return _let(F.regexp_extract_all(text, F.lit(pattern), 0), lambda found: F.when(F.size(found) == 0, none).otherwise(placed(found)))


def _long_enough(kind: str) -> Callable[[Column], Column]:
    secret = (lambda m: F.regexp_extract(m, ASSIGN, 2)) if kind == "assign" else (lambda m: m)
    return lambda m: F.char_length(secret(m)) >= LEAST_CHARS[kind]


def known_spans(text: Column) -> Column:
    """Spans of the three fixed kinds, by start and then kind; ``text`` must not be NULL."""
    return F.array_sort(F.concat(*(_matches(text, kind, pattern, _long_enough(kind)) for kind, pattern in KNOWN.items())))


def _covered(text: Column) -> Column:
    """``text`` with ``COVER`` in place of each character of a secret of a fixed kind.

    Kinds are covered one after another. Where two overlap, the later one may be found only in
    part or not at all, but each run of code characters that holds a secret gets some cover.
    """
    text = F.translate(text, COVER, "\n")
    for kind in KNOWN:
        text = _cover(text, kind)
    return text


def _cover(text: Column, kind: str) -> Column:
    keep, pattern = _long_enough(kind), KNOWN[kind]
    hidden = lambda m: F.when(keep(m), F.repeat(F.lit(COVER), F.char_length(m))).otherwise(m)

    def over(x: Column) -> Column:
        text, found = x["text"], x["found"]
        parts = F.zip_with(F.split(text, pattern, -1), found, lambda gap, m: F.concat(gap, F.coalesce(hidden(m), F.lit(""))))
        return F.when(F.size(found) == 0, text).otherwise(F.array_join(parts, ""))

    return _let(_let(text, lambda t: F.struct(t.alias("text"), F.regexp_extract_all(t, F.lit(pattern), 0).alias("found"))), over)


def _two_sided(z: Column) -> Column:
    """Probability of a standard normal value at least as far from 0 (logistic approximation)."""
    return F.lit(2.0) / (1 + F.exp(F.least(1.5976 * F.abs(z) + 0.07056 * F.pow(F.abs(z), F.lit(3)), F.lit(600.0))))


def _randomness(token: Column, encoding: str) -> Column:
    """Combined p-value of the three tests for one string in the given encoding."""
    symbols, groups = ALPHABETS[encoding]
    k = len(symbols)

    def battery(values: Column) -> Column:
        n = F.size(values)

        def tests(sums: Column) -> Column:
            chi = sum(F.pow(sums[f"g{i}"] - n * size / k, F.lit(2)) / (n * size / k) for i, size in enumerate(groups))
            crossings = (2 * sums["crossed"] - (n - 1)) / F.sqrt(n - 1)
            serial = sums["products"] / ((k * k - 1) / 12) / F.sqrt(n - 1)
            logs = F.least(chi / 2, F.lit(600.0)) - F.log(_two_sided(crossings)) - F.log(_two_sided(serial))
            return _let(logs, lambda h: F.exp(-h) * (1 + h + h * h / 2))

        first = groups[0]
        second = groups[0] + groups[1]

        def add(s: Column, v: Column) -> Column:
            return F.struct(
                (s["g0"] + F.when(v < first, 1).otherwise(0)).alias("g0"),
                (s["g1"] + F.when((v >= first) & (v < second), 1).otherwise(0)).alias("g1"),
                (s["g2"] + F.when(v >= second, 1).otherwise(0)).alias("g2"),
                (s["crossed"] + F.when((s["last"] >= 0) & ((s["last"] < k // 2) != (v < k // 2)), 1).otherwise(0)).alias("crossed"),
                (s["products"] + F.when(s["last"] >= 0, (s["last"] - (k - 1) / 2) * (v - (k - 1) / 2)).otherwise(0.0)).alias("products"),
                v.alias("last"),
            )

        zero = F.struct(*(F.lit(0).alias(x) for x in ("g0", "g1", "g2", "crossed")), F.lit(0.0).alias("products"), F.lit(-1).alias("last"))
        return _let(F.aggregate(values, zero, add), tests)

    return _let(F.transform(F.split(token, ""), lambda c: F.instr(F.lit(symbols), c) - 1), battery)


def randomness(found: Column) -> Column:
    """p-value of ``found`` as random symbols of the narrowest alphabet that it fits.

    Lower-case words, and dates and numbers joined by hyphens, fit the narrow alphabets by
    their shape alone, so these are tried there only if they hold both letters and digits.
    """
    plain = F.translate(found, "-_", "+/")
    mixed = found.rlike("[0-9]") & found.rlike("[A-Za-z]")
    grouped = found.rlike("^([0-9a-f]{2,}(-[0-9a-f]{2,})+|[0-9A-F]{2,}(-[0-9A-F]{2,})+)$")
    return (
        F.when(found.rlike("^([0-9a-f]+|[0-9A-F]+)$") | (mixed & grouped), _randomness(F.lower(F.translate(found, "-", "")), "hex"))
        .when(found.rlike("^[A-Z2-7]+$") | (mixed & found.rlike("^[a-z2-7]+$")), _randomness(F.lower(found), "base32"))
        .when(mixed & found.rlike("^([a-z0-9]+|[A-Z0-9]+)$"), _randomness(F.lower(found), "base36"))
        .otherwise(_randomness(plain, "base64"))
    )


def _length_class(found: Column) -> Column:
    return F.least(F.floor(F.log2(F.char_length(found) / 20)), F.lit(LENGTH_CLASSES - 1)).cast("int")


def ordinary_thresholds(docs: DataFrame, text_col: str = "text", false_share: float = 0.05) -> list[float]:
    """For each length class, the p-value up to which a candidate counts as ordinary text.

    Benjamini-Hochberg over all candidates of ``docs``: the largest p with
    p * candidates / (candidates up to p) <= ``false_share``, on a fixed grid of p-values.
    The counts brought to the driver are bounded by the grid. No candidates: nothing is ordinary.
    """
    found = docs.select(F.explode(F.regexp_extract_all(F.coalesce(F.col(text_col), F.lit("")), F.lit(CANDIDATE), 0)).alias("found"))
    step = F.floor(-10 * F.log10(F.greatest(randomness(F.col("found")), F.lit(10.0 ** (-STEPS / 10)))))
    counts = (
        found.select(_length_class(F.col("found")).alias("class"), F.least(F.greatest(step, F.lit(0)), F.lit(STEPS)).cast("int").alias("step"))
        .groupBy("class", "step")
        .count()
        .collect()
    )
    thresholds = [0.0] * LENGTH_CLASSES
    for length_class in range(LENGTH_CLASSES):
        of_class = {r["step"]: r["count"] for r in counts if r["class"] == length_class}
        total, below = sum(of_class.values()), 0
        for step_no in sorted(of_class, reverse=True):
            below += of_class[step_no]
            p = 10 ** (-step_no / 10)
            if p * total / below <= false_share:
                thresholds[length_class] = p
    return thresholds


def secret_spans(text: Column, thresholds: list[float]) -> Column:
    """All spans (start, kind, end, found), by start and then kind; ``kind`` indexes ``KINDS``.

    Places count code points, ends are exclusive. Random strings are added where no span
    of a fixed kind overlaps them. ``text`` must not be NULL.
    """
    limits = F.array(*map(F.lit, thresholds))

    reported = lambda found: randomness(found) > F.element_at(limits, _length_class(found) + 1)
    free = _let(_covered(text), lambda rest: _matches(rest, "random", FREE_CANDIDATE, reported))
    known = known_spans(text)
    return F.when(text.rlike(CANDIDATE), F.array_sort(F.concat(known, free))).otherwise(known)


def redacted(text: Column, thresholds: list[float]) -> Column:
    """``text`` with each stretch covered by secrets replaced by ``[secret]``; NULL stays NULL."""

    def without(spans: Column) -> Column:
        """The text between the secrets, taken from its characters: a substring would count them from the start each time."""
        ends = _running(F.transform(spans, lambda s: s["end"]), lambda a, b: F.greatest(a, b))

        def joined(x: Column) -> Column:
            chars, ends = x["chars"], x["ends"]

            def part(s: Column, i: Column) -> Column:
                at = F.when(i == 0, 0).otherwise(F.element_at(ends, F.greatest(i, F.lit(1))))
                gap = F.array_join(F.slice(chars, at + 1, F.greatest(s["start"] - at, F.lit(0))), "")
                return F.when(s["start"] >= at, F.concat(gap, F.lit("[secret]"))).otherwise("")

            rest = F.slice(chars, F.element_at(ends, -1) + 1, F.size(chars))
            return F.concat(F.array_join(F.transform(spans, part), ""), F.array_join(rest, ""))

        return _let(F.struct(F.split(text, "").alias("chars"), ends.alias("ends")), joined)

    clean = _let(secret_spans(text, thresholds), lambda spans: F.when(F.size(spans) == 0, text).otherwise(without(spans)))
    return F.when(text.isNotNull(), clean)


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", false_share: float = 0.05) -> DataFrame:
    """One row per row of ``docs``: ``id`` and its ``spans`` (see ``secret_spans``).

    NULL and empty texts have no spans. Repeated rows are each reported. The thresholds
    come from all texts of ``docs``. Other columns, whatever their names, are not read.
    """
    thresholds = ordinary_thresholds(docs, text_col, false_share)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.select("id", secret_spans(F.col("text"), thresholds).alias("spans"))
