"""Personal data in documents, and words that give it away.

Mail addresses, IP addresses, card numbers and phone numbers are found by
pattern. Other words can still point to their owner: a name that stands in the
same documents as one address identifies it. So the words of all documents with an
entity are counted over the whole corpus. With N documents, of which n(e) hold
entity e, n(t) the word t and n(e, t) both, the word discloses

    log2(P(e | t) / P(e)) / log2(1 / P(e)),   P(e | t) = n(e, t) / n(t), P(e) = n(e) / N

of the information content of e: 1 if the word tells the entity for certain, 0 or
less if it tells nothing. Above one threshold a word is removed, above a lower
one it is generalised to its initial. Everything is built-in column functions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.storage import stored

# Runs start where a match can start, and never give characters back, so the time is linear in the text.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
REMOVE_AT = 0.9
GENERALISE_AT = 0.7
MIN_CONTEXTS = 3
NEAR = 60  # characters on each side of an entity that are its surroundings
_WORD = r"\p{L}++"
_LISTED = 64
_SPANS = "array<struct<start:int,end:int,value:string,before:string,after:string>>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _found(text: Column, pattern: Column, valid: Callable[[Column], Column] = lambda value: F.lit(True)) -> Column:
    """All valid matches in order: ``start, end`` (code points), ``value`` and the text ``before`` and ``after``.

    Adding to a list copies it. So matches are listed in parts of ``_LISTED``, with
    positions in the part, and the parts are then moved to their places.
    """
    gaps = F.split(text, pattern, -1)
    values = F.regexp_extract_all(text, pattern, F.lit(0))
    followed = F.zip_with(values, F.slice(gaps, F.lit(2), F.size(values)), lambda value, gap: F.struct(
        value.alias("value"), F.left(gap, F.lit(NEAR)).alias("after")))
    pairs = F.zip_with(F.slice(gaps, F.lit(1), F.size(values)), followed, lambda gap, value: F.struct(
        F.length(gap).alias("gap"), F.right(gap, F.lit(NEAR)).alias("before"), value["value"].alias("value"), value["after"].alias("after")))

    def step(seen: Column, pair: Column) -> Column:
        start = seen["end"] + pair["gap"]
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"), pair["before"].alias("before"), pair["after"].alias("after"))
        return F.struct(end.alias("end"), F.when(valid(pair["value"]), F.concat(seen["spans"], F.array(span))).otherwise(seen["spans"]).alias("spans"))

    def listed(all_pairs: Column) -> Column:
        start = F.struct(F.lit(0).alias("end"), F.array().cast(_SPANS).alias("spans"))
        last = F.floor(F.size(all_pairs) / _LISTED).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.aggregate(F.slice(all_pairs, i * _LISTED + 1, F.lit(_LISTED)), start, step))

    def moved(parts: Column) -> Column:
        starts = F.aggregate(parts, F.array(F.lit(0)), lambda seen, part: F.concat(seen, F.array(F.element_at(seen, -1) + part["end"])))
        return _let(starts, lambda at: F.flatten(F.transform(parts, lambda part, i: F.transform(part["spans"], lambda s: F.struct(
            (s["start"] + F.get(at, i)).alias("start"), (s["end"] + F.get(at, i)).alias("end"), s["value"].alias("value"),
            s["before"].alias("before"), s["after"].alias("after"))))))

    return _let(_let(pairs, listed), moved)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits pass the Luhn check: from the right, every second one counts double."""
    digits = F.split(F.reverse(_digits(value)), "")
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).otherwise(F.translate(d, "0123456789", "0246813579")))
    total = F.aggregate(doubled, F.lit(0), lambda n, d: n + F.coalesce(d.try_cast("int"), F.lit(0)))
    return total % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    n = F.length(_digits(value))
    if kind == "card":
        return n.between(14, 19) & _luhn(value)
    if kind == "phone":
        return n.between(10, 15)
    return F.lit(True)


def _entities(text: Column) -> Column:
    """All valid matches of all kinds as one array, by start and then kind."""
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string,before:string,after:string>>")
    parts = []
    for k, (kind, pattern) in enumerate(PATTERNS.items()):
        valid = _found(text, F.lit(pattern), partial(_valid, kind))
        spans = F.transform(valid, lambda s: F.struct(
            s["start"].alias("start"), F.lit(k).alias("kind"), s["end"].alias("end"), s["value"].alias("value"),
            s["before"].alias("before"), s["after"].alias("after")))
        # Every match of the pattern passes this cheaper test.
        may_hold = text.contains("@") if kind == "email" else text.rlike(r"\+[0-9]" if kind == "phone" else "[0-9] ?-?[0-9.]")
        parts.append(F.when(may_hold, spans).otherwise(none))
    return F.sort_array(F.concat(*parts))


def _keyed(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", F.xxhash64("text").alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))


def _same_row(a: str, b: str) -> Column:
    return ((F.col(f"{a}.text_key") == F.col(f"{b}.text_key"))
            & F.col(f"{a}.doc_id").eqNullSafe(F.col(f"{b}.doc_id")))


def disclosing_terms(keyed: DataFrame, spans: DataFrame, min_contexts: int) -> DataFrame:
    """``doc_id, text_key, term, disclosure``: each document's words that give an entity away.

    A word and an entity must have met in ``min_contexts`` different surroundings,
    so that copies of one text count once.
    """
    def distinct_words(text: Column) -> Column:
        return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(0)))

    def counted(pairs: DataFrame, n: Column) -> DataFrame:
        return (pairs.groupBy("entity", "term", "context").agg(n.alias("n"))
                .groupBy("entity", "term").agg(F.count("*").alias("contexts"), F.sum("n").alias("n_both"))
                .where(F.col("contexts") >= min_contexts).select("entity", "term", "n_both"))

    around = F.concat_ws(" ", "s.before", "s.after")
    near = (spans.select("doc_id", "text_key", F.explode("spans").alias("s"))
            .select("doc_id", "text_key", F.xxhash64("s.kind", F.lower("s.value")).alias("entity"),
                    F.xxhash64("s.before", "s.after").alias("context"), distinct_words(around).alias("terms")))
    held = stored(near.groupBy("doc_id", "text_key", "entity").agg(F.min("context").alias("context")), "held-entities")
    entities = stored(held.groupBy("entity").agg(F.count("*").alias("n_entity"), F.count_distinct("context").alias("contexts")), "entities")
    # Words are paired with entities of enough documents alone. The others, most of them in a mail archive, cannot
    # meet a word often enough.
    holders = stored(held.join(entities.where(F.col("contexts") >= min_contexts), "entity", "left_semi")
                     .groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("entity", "context")).alias("held")), "holders")
    together = (keyed.alias("d").join(holders.alias("h").hint("shuffle_hash"), _same_row("d", "h"))
                .select("h.held", F.explode(distinct_words(F.col("d.text"))).alias("term"))
                .select("term", F.explode("held").alias("e")).select("term", "e.entity", "e.context"))
    beside = near.select("doc_id", "text_key", "entity", "context", F.explode("terms").alias("term"))
    pairs = (counted(together, F.count("*")).unionByName(counted(beside, F.count_distinct("doc_id", "text_key")))
             .join(entities, "entity"))
    pairs = stored(pairs.groupBy("term").agg(F.collect_set(F.struct("n_both", "n_entity")).alias("pairs")), "term-pairs")
    words = keyed.select("doc_id", "text_key", F.explode(distinct_words(F.col("text"))).alias("term"))
    counts = words.groupBy("term").agg(F.count("*").alias("n_term"))
    size = spans.agg(F.count("*").alias("n_documents"))

    def disclosure(pair: Column) -> Column:
        rarity = F.col("n_documents") / pair["n_entity"]
        return F.try_divide(F.log2(F.least(F.lit(1.0), pair["n_both"] / F.col("n_term")) * rarity), F.log2(rarity))

    terms = stored(pairs.join(counts, "term").join(F.broadcast(size))  # one row
                   .select("term", F.array_max(F.transform("pairs", disclosure)).alias("disclosure"))
                   .where(F.col("disclosure") >= GENERALISE_AT), "terms")
    return words.join(terms, "term")


def find_private_data(documents: DataFrame, min_contexts: int = MIN_CONTEXTS) -> DataFrame:
    """``doc_id, text_key, spans`` for every row: ``start, kind, end, value, action`` by start and kind.

    ``kind`` indexes ``KINDS``; positions count code points, and the end is
    exclusive. ``action`` is ``remove`` or ``generalise``. A null text is empty.
    Repeated rows get equal results, and a match that fails its check (number
    range, digits, Luhn) is left out without another try inside it. Words count as
    disclosing from ``min_contexts`` different surroundings on. An empty table gives
    an empty result.
    """
    keyed = _keyed(documents)
    base = stored(keyed.select("doc_id", "text_key", _entities(F.col("text")).alias("spans")), "private-spans")
    terms = stored(disclosing_terms(keyed, base, min_contexts).groupBy("doc_id", "text_key").agg(
        F.collect_set("term").alias("terms"),
        F.collect_set(F.when(F.col("disclosure") >= REMOVE_AT, F.col("term"))).alias("removed")).distinct(), "disclosing")
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("terms", "|"), F.lit(r")(?!\p{L})"))
    words = F.transform(_found(F.col("text"), pattern), lambda s: F.struct(
        s["start"].alias("start"), F.lit(len(PATTERNS)).alias("kind"), s["end"].alias("end"), s["value"].alias("value"),
        F.when(F.array_contains("removed", F.lower(s["value"])), "remove").otherwise("generalise").alias("action")))
    more = keyed.alias("d").join(terms.alias("t").hint("shuffle_hash"), _same_row("d", "t")) \
        .select("d.doc_id", "d.text_key", words.alias("words")).dropDuplicates(["doc_id", "text_key"])
    own = F.transform("b.spans", lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), s["value"].alias("value"),
        F.lit("remove").alias("action")))
    spans = F.when(F.col("m.words").isNull(), own).otherwise(F.sort_array(F.concat(own, F.col("m.words"))))
    return base.alias("b").join(more.alias("m"), _same_row("b", "m"), "left").select(
        "b.doc_id", "b.text_key", spans.alias("spans"))


def sanitise(documents: DataFrame) -> DataFrame:
    """``doc_id, text`` with removed spans replaced by their kind in brackets, and generalised words by their initial."""
    names = F.array(*[F.lit(f"[{k}]") for k in KINDS])

    def step(done: Column, s: Column) -> Column:
        mask = F.when(s["action"] == "remove", F.element_at(names, s["kind"] + 1)).otherwise(
            F.concat(F.left(s["value"], F.lit(1)), F.lit(".")))
        more = F.concat(done["text"], F.substring(F.col("d.text"), done["end"] + 1, s["start"] - done["end"]), mask)
        return F.struct(F.greatest(done["end"], s["end"]).alias("end"),
                        F.when(s["start"] >= done["end"], more).otherwise(done["text"]).alias("text"))

    clean = F.aggregate("f.spans", F.struct(F.lit(0).alias("end"), F.lit("").alias("text")), step, lambda done: F.concat(
        done["text"], F.substring(F.col("d.text"), done["end"] + 1, F.length("d.text"))))
    found = find_private_data(documents).dropDuplicates(["doc_id", "text_key"])
    return _keyed(documents).alias("d").join(found.alias("f"), _same_row("d", "f")).select("d.doc_id", clean.alias("text"))
