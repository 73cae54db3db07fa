"""Find personal data, and terms that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
pattern. Other words can identify the same person: a name that appears together
with one address again and again says as much as the address. Every word of the
texts that hold a value is therefore judged by what the corpus tells: its
pointwise mutual information with the value, as a share of the value's own
information content.
Where a word supplies DISCLOSURE of it or more, the word is protected too, in
every document that holds the value.

Everything is DataFrame functions; texts never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.session import materialize

KINDS = ["email", "ip", "card", "phone", "term"]
LEAST_DOCUMENTS = 3
DISCLOSURE = 0.8
BROADCAST_ROWS = 50_000
PIECE = 256

# A match starts where a run of its characters starts, or right after the match
# before it; possessive repeats keep long runs linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
_SPAN = "array<struct<kind:int,start:int,end:int,value:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit is right: every second digit from the end counts double."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def _valid(kind: str) -> Callable[[Column], Column]:
    """The test that a matching span must pass."""
    def check(span: Column) -> Column:
        value = span["value"]
        n = F.length(_digits(value))
        return {"email": F.lit(True), "ip": value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
                "card": F.when(n.between(16, 19), _luhn(_digits(value))).otherwise(F.lit(False)),
                "phone": n.between(8, 15)}[kind]

    return check


def _matches(text: Column, pattern: Column) -> Column:
    """All matches with the text before each one."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"))
    return F.filter(parts, lambda part: part["value"].isNotNull())  # the text after the last match has none


def _placed(matches: Column, kind: str) -> Column:
    """Spans of `matches`, by the lengths of the matches and of the texts between them.

    They are placed in pieces of PIECE that are joined afterwards, because adding to an
    array copies it."""
    def step(found: Column, part: Column) -> Column:
        start = found["next"] + F.length(part["gap"])
        end = start + F.length(part["value"])
        return F.struct(end.alias("next"), F.concat(found["spans"], F.array(F.struct(
            F.lit(KINDS.index(kind)).alias("kind"), start.alias("start"), end.alias("end"),
            part["value"].alias("value")))).alias("spans"))

    def joined(found: Column, piece: Column) -> Column:
        moved = F.transform(piece["spans"], lambda s: F.struct(
            s["kind"].alias("kind"), (s["start"] + found["next"]).alias("start"), (s["end"] + found["next"]).alias("end"),
            s["value"].alias("value")))
        return F.struct((found["next"] + piece["next"]).alias("next"), F.concat(found["spans"], moved).alias("spans"))

    none = F.struct(F.lit(0).alias("next"), F.array().cast(_SPAN).alias("spans"))

    def placed(matches: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(matches), F.lit(1)), F.lit(PIECE))
        pieces = F.transform(starts, lambda at: F.aggregate(F.slice(matches, at, PIECE), none, step))
        return F.aggregate(pieces, none, joined)["spans"]

    # the argument of a function is computed once, a column may be computed again for every piece
    return F.when(matches.isNotNull(), F.flatten(F.transform(F.array(matches), placed))).otherwise(F.array().cast(_SPAN))


def _words(text: Column) -> Column:
    """Words of three letters or more, as written and each once."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"\p{L}{3,}"), F.lit(0)))


def _term_matches(text: Column, terms: Column) -> Column:
    """Matches of all whole words of `text` that are one of `terms` in lower case.

    The texts between the matches give their places, so a term is never placed
    inside another word.
    """
    held = F.filter(_words(text), lambda w: F.array_contains(terms, F.lower(w)))
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join(held, "|"), F.lit(r")(?!\p{L})"))
    return F.when(F.size(held) > 0, _matches(text, pattern))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add `base_spans`: kind, start, end (code points, end exclusive) and value,
    by kind and then by start."""
    text = F.col("text")
    has_digit = text.rlike("[0-9]")
    worth = {"email": F.contains(text, F.lit("@")), "ip": has_digit, "card": has_digit, "phone": F.contains(text, F.lit("+"))}
    found = docs.withColumns({f"_{kind}": F.when(worth[kind] & text.rlike(pattern), _matches(text, F.lit(pattern)))
                              for kind, pattern in PATTERNS.items()})
    spans = [F.filter(_placed(F.col(f"_{kind}"), kind), _valid(kind)) for kind in PATTERNS]
    return found.withColumn("base_spans", F.concat(*spans)).drop(*(f"_{kind}" for kind in PATTERNS))


def _terms(text: Column) -> Column:
    return F.array_distinct(F.transform(_words(text), lambda w: F.lower(w)))


def value_holders(found: DataFrame) -> DataFrame:
    """(text_id, values, terms) of every different text that holds a value."""
    return (found.select("text", F.array_distinct("base_spans.value").alias("values")).where(F.size("values") > 0)
            .distinct().select(F.xxhash64("text").alias("text_id"), "values", _terms(F.col("text")).alias("terms")))


def _different_texts(docs: DataFrame) -> DataFrame:
    """Every text once. Unless very many have copies, only these are shuffled; of the others, just hashes are."""
    texts = docs.select("text", F.xxhash64("text").alias("text_id"))
    copied = materialize(texts.groupBy("text_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("text_id"))
    if copied.count() > BROADCAST_ROWS:
        return docs.select("text").distinct()
    single, copies = (texts.join(F.broadcast(copied), "text_id", how).select("text") for how in ("left_anti", "left_semi"))
    return single.unionByName(copies.distinct())


def revealing_terms(docs: DataFrame, holders: DataFrame) -> DataFrame:
    """(value, term) pairs in which the term discloses the value, over all texts in `docs`.

    Any word of a text that holds the value can be such a term. Values, terms and
    pairs are all counted in different documents: equal texts are one document, so
    copies prove nothing, while one contact line in many documents does. A term
    must occur together with the value in LEAST_DOCUMENTS of them.
    `holders` are the `value_holders` among the texts.
    """
    held = holders.select("text_id", F.explode("values").alias("value"))
    times = held.groupBy("value").agg(F.count(F.lit(1)).alias("n_value")).where(F.col("n_value") >= LEAST_DOCUMENTS)
    # only values that occur often enough meet the words of their texts
    often = (held.join(times, "value").groupBy("text_id")
             .agg(F.collect_list(F.struct("value", "n_value")).alias("often")))
    pairs = materialize(
        holders.join(often, "text_id").select(F.explode("often").alias("v"), "terms")
        .select("v.*", F.explode("terms").alias("term"))
        .groupBy("value", "n_value", "term").agg(F.count(F.lit(1)).alias("n_both"))
        .where(F.col("n_both") >= LEAST_DOCUMENTS))
    tested = pairs.select("term").distinct()
    spread = _different_texts(docs).select(F.explode(_terms(F.col("text"))).alias("term"))
    if tested.count() <= BROADCAST_ROWS:  # else all words are counted
        spread = spread.join(F.broadcast(tested), "term", "left_semi")
    spread = spread.groupBy("term").agg(F.count(F.lit(1)).alias("n_term"))
    total = F.lit(docs.select(F.xxhash64("text")).distinct().count()).cast("double")
    both = F.log(total * F.col("n_both") / F.col("n_term") / F.col("n_value"))
    return (pairs.join(spread, "term").where(both >= DISCLOSURE * F.log(total / F.col("n_value")))
            .where(F.col("n_value") < total).select("value", "term"))


def _all_spans(docs: DataFrame) -> DataFrame:
    """(row, text, base_spans, spans): every given row, without its text, as a struct beside what was found in it."""
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("row"), "doc_id",
                       F.coalesce("text", F.lit("")).alias("text"))
    found = find_personal_data(rows)
    # only texts with a value can need terms; all others stay where they are
    holding = materialize(found.where(F.size("base_spans") > 0))
    others = found.where(F.size("base_spans") == 0).withColumn("base_spans", F.array().cast(_SPAN))
    reveals = materialize(revealing_terms(rows, materialize(value_holders(holding))))
    held = materialize(holding.select("doc_id", F.explode("base_spans.value").alias("value"))
                       .join(reveals, "value").groupBy("doc_id").agg(F.collect_set("term").alias("terms")))
    # unless they share the doc_id of one that does
    repeated = (rows.select("doc_id").join(held, "doc_id", "left_semi")
                .groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    shared = materialize(held.join(repeated, "doc_id", "left_semi"))
    if shared.count() <= BROADCAST_ROWS:
        shared = F.broadcast(shared)
    apart = F.filter(_placed(F.col("matches"), "term"), lambda t: ~F.exists(
        "base_spans", lambda b: (t["start"] < b["end"]) & (b["start"] < t["end"])))
    return (holding.join(held, "doc_id", "left").unionByName(others.join(shared, "doc_id", "left"))
            .withColumn("matches", F.when(F.col("terms").isNotNull(), _term_matches(F.col("text"), F.col("terms"))))
            .select("row", "text", "base_spans", F.concat("base_spans", apart).alias("spans")))


def sanitise(docs: DataFrame) -> DataFrame:
    """Add `base_spans` and `spans` (base and term spans) to every row of `docs`.

    Needs `doc_id` and `text`. A null text is empty; repeated rows get equal spans; rows
    that share a doc_id share their terms. Other columns are kept, but columns with the
    names of the two new ones are replaced. Term spans never overlap base spans.
    """
    kept = [f"row.{c}" for c in docs.columns if c not in ("text", "base_spans", "spans")]
    return _all_spans(docs).select(*kept, "text", "base_spans", "spans")


def without_personal_data(docs: DataFrame) -> DataFrame:
    """`docs` with every span replaced by its kind in the text; all other columns stay."""
    clean = replaced_text(F.col("text"), F.col("spans"))
    return _all_spans(docs).select(*[clean.alias(c) if c == "text" else F.col(f"row.{c}") for c in docs.columns])


def _listed(spans: str) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def replaced_text(text: Column, spans: Column) -> Column:
    """`text` with every span replaced by its kind in brackets; of overlapping
    spans the first counts and the others are cut off."""
    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                                  s["kind"].alias("kind"))))
    names = F.array(*(F.lit(f"[{k}]") for k in KINDS))

    def step(done: Column, s: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.concat(
            done["out"], gap, F.when(s["start"] >= done["at"], F.element_at(names, s["kind"] + 1))
            .otherwise(F.lit(""))).alias("out"))

    none = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        by_start, none, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = sanitise(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    kinds = F.transform("base_spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}")
              for k, name in enumerate(KINDS[:4])]
    return found.select("doc_id", *counts, F.sha2(_listed("base_spans"), 256).alias("base_sha256"),
                        _listed("spans").alias("spans"))
