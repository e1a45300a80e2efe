"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Fixed rules find what is written in full.  Wider patterns then propose other spellings, such as a phone number without
its country code or an address with a bracketed "at".  Boosted trees judge these by their format and surroundings; they
learn from the proposals that the rules settle: parts of what the rules found, and numbers that fail a check
or belong to a longer word.  For each kind, the score from which a proposal counts is set on proposals that the trees
have not seen.  All of it runs on Spark's own expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopledger.llm.storage import stored, table

#: In the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone")

#: What a text must hold to have any span; most texts are settled by this one search.
_MAY_HOLD = r"[0-9@]|[(\[]at[)\]]"
# Each pattern comes with a character that all its matches hold, if there is one.  Each run of characters is
# read once: a match starts at the run's first character or where the last match ended.
_RULES = {
    "email": ("@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": (".", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"),
    "card": ("", r"[0-9](?:[ -]?[0-9])++"),
    "phone": ("+", r"\+[0-9][ ().0-9-]+[0-9]"),
}
_PROPOSALS = {
    "email": ("", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++ ?+(?:@|[(\[]at[)\]]) ?+[A-Za-z0-9-]++"
             r"(?: ?+(?:\.|[(\[]dot[)\]]) ?+[A-Za-z0-9-]++)++"),
    "ip": (":", r"(?:\G|(?<![0-9A-Fa-f:]))[0-9A-Fa-f]{1,4}+(?::[0-9A-Fa-f]{1,4}+){7}+"),
    "card": ("", r"[0-9]{4}(?:[ .-]{0,3}+[0-9]{3,6}){2,4}"),
    "phone": ("", r"[(]?[0-9]{2,4}[)]?[ ./-]{0,2}[0-9]{3,4}[ ./-][0-9]{4}"),
}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"

#: Share of proposals above a kind's threshold that must be personal data.
PRECISION = 0.95
_FEATURES = ("kind_no", "digits", "length", "breaks", "brackets", "checked", "variety", "glued", "sign", "named")
#: Words that announce an address or number.
_NAMES = r"(?i)(?:mail|contact|call|phone|tel|fax|mobil|card|visa|pay|host|server|\bip)\W{0,3}(?:\w+\W{1,3})?$"
_MARK = "\x01"
_BLOCK = 64


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda a, x: a + x)


def _sums_before(numbers: Column) -> Column:
    """The sum of all numbers before each one, by way of sums of whole blocks."""
    def in_blocks(n: Column) -> Column:
        last = F.floor((F.size(n) - 1) / _BLOCK).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda k: _total(F.slice(n, k * _BLOCK + 1, F.lit(_BLOCK))))

    def before(blocks: Column) -> Column:
        return F.transform(blocks, lambda _, k: _total(F.slice(blocks, F.lit(1), k)))

    return _let(numbers, lambda n: _let(_let(in_blocks(n), before), lambda b: F.transform(
        n, lambda _, i: b[F.floor(i / _BLOCK).cast("int")] + _total(F.slice(n, i - i % _BLOCK + 1, i % _BLOCK)))))


def _matches(text: Column, needs: str, pattern: str) -> Column:
    """All matches from the left as (start, end, value, before, after); positions are code points.

    ``before`` and ``after`` hold a few characters around the match.  ``text`` must be free of the mark.
    """
    marked = F.when(text.contains(needs), F.regexp_replace(text, F.lit(pattern), F.lit(f"{_MARK}$0{_MARK}")))
    pieces = F.split(marked, _MARK)

    def found(p: Column) -> Column:
        return _let(_sums_before(F.transform(p, F.length)), lambda at: F.transform(
            F.sequence(F.lit(1), F.size(p) - 2, F.lit(2)),
            lambda i: F.struct(at[i].alias("start"), (at[i] + F.length(p[i])).alias("end"), p[i].alias("value"),
                               F.right(p[i - 1], F.lit(24)).alias("before"), F.left(p[i + 1], F.lit(8)).alias("after"))))

    none = F.array().cast("array<struct<start:int,end:int,value:string,before:string,after:string>>")
    return _let(pieces, lambda p: F.when(F.size(p) > 1, found(p)).otherwise(none))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    """Whether the check digit of a card number with 13 to 19 digits is right."""
    def right(digits: Column) -> Column:
        doubled = F.translate(digits, "0123456789", "0246813579")
        turned = F.sequence(F.lit(1), F.length(digits))
        return _total(F.transform(turned, lambda i: F.when(i % 2 == 1, F.substr(digits, -i, F.lit(1)))
                                  .otherwise(F.substr(doubled, -i, F.lit(1))).cast("int"))) % 10 == 0

    return _let(_digits(value), lambda d: F.when(F.length(d).between(13, 19), right(d)).otherwise(False))


def _passes(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return _passes_luhn(value)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _plain(docs: DataFrame) -> Column:
    return F.translate(F.coalesce(docs["text"].cast("string"), F.lit("")), _MARK, "\x02")


def _version(docs: DataFrame) -> Column:
    return F.xxhash64(docs["text"].cast("string"))


def _listed(spans: Column, kind: str) -> Column:
    return F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))


def personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_email, n_ip, n_card and n_phone (found by the rules), base_sha256 and spans.

    ``spans`` lists all spans as kind:start:end in code points, end exclusive, by kind and start, joined by commas;
    base_sha256 is the SHA-256 of such a list of the rules' spans alone.  Rules match from the left without overlap; an
    IP address needs parts up to 255, a card number 13 to 19 digits and a right check digit, a phone number 9 to 15 digits.
    Null and empty texts have no spans.  Repeated rows each give their row, rows without an id too.  Other columns are not read.
    """
    text = _plain(docs)
    found = F.when(text.rlike(_MAY_HOLD), F.struct(*(
        F.transform(F.filter(_matches(text, *_RULES[kind]), lambda m: _passes(kind, m["value"])),
                    lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"))).alias(kind) for kind in KINDS)))
    rows = docs.select("doc_id", _version(docs).alias("version"), found.alias("found")) \
        .select("doc_id", "version", *(F.coalesce(f"found.{kind}", F.array()).alias(kind) for kind in KINDS))
    added = _judged(_proposed(docs)).groupBy(F.col("doc_id").alias("_doc_id"), F.col("version").alias("_version")).agg(
        F.collect_set(F.struct("kind", "start", "end")).alias("added"))
    both = rows.join(added, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("version") == F.col("_version")), "left")

    def with_added(kind: str) -> Column:
        free = F.filter("added", lambda a: (a["kind"] == kind) & ~F.exists(
            kind, lambda b: (b["start"] < a["end"]) & (a["start"] < b["end"])))
        more = F.coalesce(F.transform(free, lambda a: F.struct(a["start"].alias("start"), a["end"].alias("end"))), F.array())
        return F.when(F.col("added").isNull(), F.col(kind)).otherwise(F.array_sort(F.concat(kind, more)))

    return both.select(
        "doc_id", *(F.size(kind).cast("bigint").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(F.array_join(F.concat(*(_listed(F.col(kind), kind) for kind in KINDS)), ","), 256).alias("base_sha256"),
        F.array_join(F.concat(*(_listed(with_added(kind), kind) for kind in KINDS)), ",").alias("spans"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every text of ``documents``."""
    return personal_data(table(spark, root, "documents"))


def _proposed(docs: DataFrame) -> DataFrame:
    """Every match of the wider patterns with its features, and a label where the rules settle it."""
    text = _plain(docs)
    found = F.concat(*(F.transform(_matches(text, *patterns), lambda m: F.struct(
        F.lit(kind).alias("kind"), F.lit(KINDS.index(kind)).alias("kind_no"), m.alias("m"))) for kind, patterns in _PROPOSALS.items()))
    rows = docs.where(text.rlike(_MAY_HOLD)).select("doc_id", _version(docs).alias("version"), F.explode(found).alias("f")) \
        .select("doc_id", "version", "f.kind", "f.kind_no", "f.m.*")
    value, digits = F.col("value"), _digits(F.col("value"))
    around = F.concat(F.right("before", F.lit(1)), F.lit(" "), F.left("after", F.lit(1)))
    rows = stored(rows.withColumns({
        "digits": F.length(digits), "length": F.length("value"), "breaks": F.regexp_count(value, F.lit("[ ./-]+")),
        "brackets": F.regexp_count(value, F.lit(r"[(\[]")), "checked": _passes_luhn(value).cast("int"),
        "variety": F.size(F.array_distinct(F.split(digits, ""))), "glued": F.regexp_count(around, F.lit("[A-Za-z0-9]")),
        "sign": F.col("before").rlike(r"[+][0-9 ().-]*$").cast("int"), "named": F.col("before").rlike(_NAMES).cast("int")}),
        "proposals")
    by_rule = F.when(F.col("kind") == "card", F.col("checked") == 1) \
        .when(F.col("kind") == "phone", F.col("sign") == 1).otherwise(value.contains("@"))
    wrong = (F.col("glued") > 0) | (F.col("kind") == "card")
    return rows.withColumn("label", F.when(by_rule, 1.0).when(wrong, 0.0))


# a country code is what the open phone numbers lack, so the trees may not lean on it
_LEARNT = [f for f in _FEATURES if f != "sign"]


def _settled(proposals: DataFrame) -> DataFrame:
    """All settled proposals; those alike in everything the trees see are one row with their number as ``weight``."""
    return proposals.where("label is not null") \
        .groupBy("kind", "label", *_LEARNT, (F.xxhash64("version") % 3 == 0).alias("unseen")) \
        .agg(F.count("*").cast("double").alias("weight"))


def _judged(proposals: DataFrame) -> DataFrame:
    """The open proposals that the trees take for personal data."""
    settled = stored(_settled(proposals), "settled-proposals")
    seen = settled.where("not unseen")
    if seen.select("label").distinct().count() < 2:
        return proposals.where("false")
    trees = Pipeline(stages=[VectorAssembler(inputCols=_LEARNT, outputCol="features"),
                             GBTClassifier(labelCol="label", weightCol="weight", maxIter=12, maxDepth=4, seed=1)]).fit(seen)

    def scored(rows: DataFrame) -> DataFrame:
        return trees.transform(rows).withColumn("score", vector_to_array("probability")[1])

    best_first = Window.partitionBy("kind").orderBy(F.col("score").desc()).rangeBetween(Window.unboundedPreceding, 0)
    thresholds = scored(settled.where("unseen")).groupBy("kind", "score") \
        .agg(F.sum(F.col("label") * F.col("weight")).alias("true"), F.sum("weight").alias("all")) \
        .withColumn("right", F.sum("true").over(best_first) / F.sum("all").over(best_first)) \
        .where(F.col("right") >= PRECISION).groupBy("kind").agg(F.min("score").alias("threshold"))
    return scored(proposals.where("label is null")).join(F.broadcast(thresholds), "kind") \
        .where(F.col("score") >= F.greatest("threshold", F.lit(0.5))).select("doc_id", "version", "kind", "start", "end")
