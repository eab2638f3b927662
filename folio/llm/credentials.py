"""Find credentials in texts: known forms, and strings that pass for random.

Known forms are assignments of a secret, access keys and long hexadecimal
strings. Other long strings with letters are tested for randomness in
the smallest encoding that they fit: a chi-squared test of the symbols' counts, a
runs test of high and low symbols and the serial correlation of neighbours.
Strings without digits may be words, which have more vowels than random ones. A
string is ordinary if the tests together reject randomness. Many strings are
tested at once, and short ones vary more, so that the level of rejection is set
for each class of length, with and without digits, by the Benjamini-Hochberg rule over the whole corpus: of
those rejected, at most a given share may be random.

Everything is a column expression. A null or empty text has no spans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: Pattern, the group that counts and its least length, by kind.
FORMS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RANDOM = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}"
#: The symbols of each encoding in order, smallest first.
ENCODINGS = {
    "0123456789abcdef": "^[0-9a-f]+$",
    "0123456789ABCDEF": "^[0-9A-F]+$",
    "abcdefghijklmnopqrstuvwxyz": "^[a-z]+$",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ": "^[A-Z]+$",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567": "^[A-Z2-7]+$",
    "0123456789abcdefghijklmnopqrstuvwxyz": "^[a-z0-9]+$",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ": "^[A-Z0-9]+$",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz": "^[A-Za-z]+$",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_": "",
}
FALSE_REJECTIONS = 0.01
LEVELS = 400
_BLOCK = 256


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value) with the value computed once, however often use mentions it."""
    return F.transform(F.array(value), use)[0]


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda a, x: a + x)


def _running_totals(numbers: Column) -> Column:
    """The sum of the numbers up to each one, by way of blocks' sums so that long arrays don't take quadratic time."""
    def totals(a: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(a) - 1) / _BLOCK).cast("int")),
                             lambda b: _total(F.slice(a, b * _BLOCK + 1, _BLOCK)))
        return _let(blocks, lambda sums: F.transform(a, lambda _, i: (
            _total(F.slice(sums, 1, F.floor(i / _BLOCK).cast("int")))
            + _total(F.slice(a, F.floor(i / _BLOCK).cast("int") * _BLOCK + 1, i % _BLOCK + 1)))))
    return _let(numbers, totals)


def _found(text: Column, pattern: str, group: int, least: int, kind: int) -> Column:
    """start, stop, kind and value of each match whose group has the least length, in code points from 0."""
    def spans(x: Column) -> Column:
        step = lambda gap, i: F.char_length(gap) + F.when(i == 0, 0).otherwise(F.char_length(F.get(x.all, i - 1)))
        starts = _running_totals(F.transform(F.slice(x.gaps, 1, F.size(x.all)), step))
        return F.filter(
            F.zip_with(F.arrays_zip(x.all.alias("all"), x.values.alias("value")), starts, lambda m, start: F.struct(
                start.alias("start"), (start + F.char_length(m["all"])).alias("stop"), F.lit(kind).alias("kind"), m["value"].alias("value"))),
            lambda s: F.char_length(s.value) >= least)

    parts = F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("all"),
                     F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("values"))
    return F.when(text.rlike(pattern), _let(parts, spans)).otherwise(F.array().cast("array<struct<start:int,stop:int,kind:int,value:string>>"))


def randomness(value: Column) -> Column:
    """The chance that a random string of the value's encoding fares worse in the tests."""
    symbols = F.coalesce(*[F.when(value.rlike(p), F.lit(a)) if p else F.lit(a) for a, p in ENCODINGS.items()])

    def tests(x: Column) -> Column:
        n, k, middle = F.size(x.codes), F.char_length(x.symbols), (F.char_length(x.symbols) - 1) / 2
        number = lambda f, a: F.aggregate(a, F.lit(0.0), lambda s, c: s + f(c))
        squares = number(lambda c: F.pow(F.char_length(x.value) - F.char_length(F.replace(x.value, c, F.lit(""))), F.lit(2)), F.split(x.symbols, ""))
        uniform = F.greatest(F.lit(0.0), (squares * k / n - n - (k - 1)) / F.sqrt(2.0 * (k - 1)))
        pairs = F.zip_with(F.slice(x.codes, 1, n - 1), F.slice(x.codes, 2, n - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        turns = number(lambda p: F.when((p.a > middle) != (p.b > middle), 1.0).otherwise(0.0), pairs)
        runs = (turns - (n - 1) / 2) / (F.sqrt(n - 1.0) / 2)
        serial = (number(lambda p: (p.a - middle) * (p.b - middle), pairs)
                  / F.greatest(number(lambda c: F.pow(c - middle, F.lit(2)), x.codes), F.lit(1.0)) * F.sqrt(n.cast("double")))
        vowels = lambda s: F.char_length(s) - F.char_length(F.translate(s, "aeiouAEIOU", ""))
        share = vowels(x.symbols) / k
        voiced = F.greatest(F.lit(0.0), (vowels(x.value) - n * share) / F.sqrt(n * share * (1 - share)))
        # The squared scores together, as a normal score by the cube root rule, and its upper tail.
        normal = lambda squares, m: (F.pow(squares / m, F.lit(1 / 3)) - (1 - 2 / (9 * m))) / (2 / (9 * m)) ** 0.5
        squares = uniform * uniform + runs * runs + serial * serial
        score = F.when(x.value.rlike("[0-9]"), normal(squares, 3)).otherwise(normal(squares + voiced * voiced, 4))
        return 1 / (1 + F.exp(F.least(1.5976 * score + 0.07056 * F.pow(score, F.lit(3)), F.lit(600.0))))

    coded = lambda x: F.struct(x.value.alias("value"), x.symbols.alias("symbols"), F.transform(
        F.split(x.value, ""), lambda c: F.instr(x.symbols, c) - 1).alias("codes"))
    return _let(_let(F.struct(value.alias("value"), symbols.alias("symbols")), coded), tests)


def _tested(documents: DataFrame) -> DataFrame:
    """documents with _forms, the spans of known forms, and _strings, other long strings with their class and level.

    The class is the length's binary logarithm, and 32 more without digits, the level the negative logarithm of the chance that a
    random string fares worse, in twentieths.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    forms = F.concat(*[_found(text, *form, kind) for kind, form in enumerate(FORMS.values())])
    strings = F.filter(_found(text, RANDOM, 0, 24, len(FORMS)), lambda s: s.value.rlike("[A-Za-z]"))
    level = lambda p: F.least(F.floor(-20 * F.log10(F.greatest(p, F.lit(1e-30)))), F.lit(LEVELS)).cast("int")
    return documents.withColumns({"_forms": forms, "_strings": F.transform(strings, lambda s: F.struct(
        s.start.alias("start"), s.stop.alias("stop"), s.kind.alias("kind"),
        (F.floor(F.log2(F.char_length(s.value))) + F.when(s.value.rlike("[0-9]"), 0).otherwise(32)).cast("int").alias("size"), level(randomness(s.value)).alias("level")))})


def _rejected_from(tested: DataFrame, false_rejections: float) -> dict[int, int]:
    """The least level at which strings of each class of length count as ordinary."""
    counts = tested.select(F.explode("_strings").alias("s")).groupBy("s.size", "s.level").count().collect()  # 64 classes at most
    limits = {}
    for size in {r["size"] for r in counts}:
        own = {r["level"]: r["count"] for r in counts if r["size"] == size}
        total, above = sum(own.values()), 0
        limits[size] = LEVELS + 1
        for level in range(LEVELS, -1, -1):
            above += own.get(level, 0)
            if 10 ** (-level / 20) * total <= false_rejections * above:
                limits[size] = level
    return limits


def secret_spans(documents: DataFrame, false_rejections: float = FALSE_REJECTIONS) -> DataFrame:
    """documents (text and others) with spans: start, stop and kind of each secret, by start and then kind.

    Places are code points from 0, stop exclusive. Spans of random strings that touch one of a known
    form are left to that.
    """
    tested = _tested(documents.drop("spans", "_forms", "_strings"))
    limits = _rejected_from(tested, false_rejections)
    limit = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair]) if limits else F.create_map(F.lit(0), F.lit(0))
    new = F.filter("_strings", lambda s: (s.level < limit[s["size"]]) & ~F.exists("_forms", lambda f: (f.start < s.stop) & (s.start < f.stop)))
    plain = lambda spans: F.transform(spans, lambda s: F.struct(s.start.alias("start"), s.kind.alias("kind"), s.stop.alias("stop")))
    names = F.array(*map(F.lit, [*FORMS, "random"]))
    spans = F.transform(F.array_sort(F.concat(plain(F.col("_forms")), plain(new))), lambda s: F.struct(
        s.start.alias("start"), s.stop.alias("stop"), names[s.kind].alias("kind")))
    return tested.withColumn("spans", spans).drop("_forms", "_strings")


def without_secrets(documents: DataFrame, mark: str = "[secret]") -> DataFrame:
    """documents with each secret in text replaced by a mark; overlapping ones by one mark."""
    found = secret_spans(documents)
    stops = lambda a, s: F.greatest(a.stop, s.stop)
    piece = lambda start, n: F.substring(F.col("text"), start + 1, n)
    redacted = F.aggregate(
        "spans", F.struct(F.lit(0).alias("stop"), F.array().cast("array<string>").alias("parts")),
        lambda a, s: F.struct(stops(a, s).alias("stop"), F.when((s.start < a.stop), a.parts).otherwise(
            F.concat(a.parts, F.array(F.concat(piece(a.stop, s.start - a.stop), F.lit(mark))))).alias("parts")),
        lambda a: F.concat(F.array_join(a.parts, ""), piece(a.stop, F.char_length("text") - a.stop)))
    return found.withColumn("text", F.when(F.size("spans") > 0, redacted).otherwise(F.col("text"))).drop("spans")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document of the folder's table, as counts and places."""
    found = secret_spans(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.stop.cast("string"))), ",")
    return found.select("doc_id", *map(count, FORMS), F.sha2(listed(F.filter("spans", lambda s: s.kind != "random")), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
