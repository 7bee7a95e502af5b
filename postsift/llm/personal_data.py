"""Personal data in text, and the terms that give it away.

Patterns find the protected entities.  The terms of the documents that hold an
entity are weighed by how often they occur with it against how often they
occur at all; those that disclose one are removed from every document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.llm.spans import match_spans, replace_spans
from postsift.session import bounded_broadcast, materialize

KINDS = ("email", "ip", "card", "phone", "term")
# Possessive quantifiers and looks behind keep long runs of letters or digits linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
TERM = r"(?<!\p{L})\p{L}{4,}+"
LEAST_SHARE = 0.5
LEAST_BITS = 4.0
LEAST_DOCUMENTS = 2


def _luhn(digits: Column) -> Column:
    back = F.reverse(digits)
    value = lambda i: F.substring(back, i, F.lit(1)).cast("int")
    doubled = lambda i: F.when(i % 2 == 0, value(i) * 2 - F.when(value(i) > 4, 9).otherwise(0)).otherwise(value(i))
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda a, i: a + doubled(i)) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def entities(text: Column) -> Column:
    """(kind, start, end, value) of all protected entities, by kind and start."""
    whole = F.coalesce(text.cast("string"), F.lit(""))

    def of_kind(number: int, kind: str) -> Column:
        valid = F.filter(match_spans(whole, PATTERNS[kind]), lambda s: _valid(kind, s["value"]))
        return F.transform(valid, lambda s: F.struct(F.lit(number).alias("kind"), s["start"].alias("start"),
                                                     s["end"].alias("end"), s["value"].alias("value")))

    return F.concat(*[of_kind(number, kind) for number, kind in enumerate(PATTERNS)])


def _terms(text: Column) -> Column:
    """The distinct words of a text that can disclose an entity."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0)))


def disclosing_terms(found: DataFrame, docs: DataFrame, least_share: float = LEAST_SHARE, least_bits: float = LEAST_BITS,
                     least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Terms that reveal an entity, with counts over all documents.

    ``found`` has the ``entities`` of the documents and, as ``text``, what stands around them.

    Of the documents that hold the term, at least ``least_share`` hold the
    entity too, and the term raises the entity's probability by ``least_bits``
    bits.
    """
    total = docs.count()
    held = found.where(F.size("entities") > 0).select("text", F.explode(F.array_distinct(
        F.transform("entities", lambda e: F.lower(e["value"])))).alias("entity"))
    # An entity of fewer documents has no term in enough of them.
    held_by = held.groupBy("entity").agg(F.count("*").alias("n_entity")).where(F.col("n_entity") >= least_documents)
    together = held.join(held_by, "entity").select("entity", "n_entity", F.explode(_terms(F.col("text"))).alias("term")).groupBy(
        "entity", "term").agg(F.count("*").alias("n_both"), F.first("n_entity").alias("n_entity")).where(
        F.col("n_both") >= least_documents)
    terms = docs.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    bits = F.log2(F.col("n_both") * F.lit(float(total)) / F.col("n_term") / F.col("n_entity"))
    return together.join(terms, "term").where(
        (F.col("n_both") >= least_share * F.col("n_term")) & (bits >= least_bits)).select("term").distinct()


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, spans) with all entities and disclosing terms as (kind, start, end).

    Positions count code points, the end is exclusive, and spans are sorted by
    kind and start; ``kind`` indexes ``KINDS``.  Null and empty texts have
    none.  ``doc_id`` must identify a row.
    """
    plain = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    found = plain.withColumn("entities", entities(F.col("text")))
    # The text is kept for the few rows that hold an entity, without the entities.
    by_start = F.array_sort(F.transform("entities", lambda e: F.struct(e["start"].alias("start"), e["end"].alias("end"))))
    around = replace_spans(F.col("text"), by_start, lambda s: F.lit(" "))
    found = materialize(found.withColumn("text", F.when(F.size("entities") > 0, around)))
    revealing = bounded_broadcast(disclosing_terms(found, plain))
    held = plain.select("doc_id", F.explode(_terms(F.col("text"))).alias("term")).join(revealing, "term").groupBy(
        "doc_id").agg(F.concat_ws("|", F.collect_set("term")).alias("held"))
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.col("held"), F.lit(r")(?!\p{L})"))
    places = plain.join(held, "doc_id").select("doc_id", match_spans(F.col("text"), pattern).alias("places"))
    # Terms inside an entity go with it.
    outside = F.filter("places", lambda w: ~F.exists("entities", lambda e: (e["start"] < w["end"]) & (w["start"] < e["end"])))
    terms = F.transform(outside, lambda w: F.struct(F.lit(len(KINDS) - 1).alias("kind"), w["start"].alias("start"), w["end"].alias("end")))
    own = F.transform("entities", lambda e: F.struct(e["kind"].alias("kind"), e["start"].alias("start"), e["end"].alias("end")))
    return found.select("doc_id", "entities").join(places, "doc_id", "left").select("doc_id", F.when(
        F.col("places").isNull(), own).otherwise(F.concat(own, terms)).alias("spans"))


def sanitize(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with entities generalized to their kind and disclosing terms removed."""
    found = find_personal_data(docs, doc_id, text).select(F.col("doc_id").alias("_id"), F.array_sort(F.transform(
        "spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))).alias("_spans"))
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS[:-1]], F.lit(""))
    row = docs.select(F.struct("*").alias("_row")).join(found, F.col(f"_row.`{doc_id}`") == F.col("_id"), "left")
    clean = replace_spans(F.col(f"_row.`{text}`"), F.col("_spans"), lambda s: F.get(names, s["kind"]))
    return row.withColumn("_row", F.col("_row").withField(f"`{text}`", clean)).select("_row.*")


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts and positions of the personal data of every document."""
    count = lambda n: F.size(F.filter("spans", lambda s: s["kind"] == n)).cast("long").alias(f"n_{KINDS[n]}")
    base = F.filter("spans", lambda s: s["kind"] < len(KINDS) - 1)
    return find_personal_data(docs).select("doc_id", *[count(n) for n in range(4)],
                                           F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def personal_data_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the personal data of all documents."""
    return personal_data_report(spark.read.parquet(f"{sf_dir}/documents.parquet"))
