"""Personal data in texts, by patterns and by contexts learned from what they find.

Well-formed e-mail addresses, IP addresses, card numbers and phone numbers are
found by pattern. They and long random keys are seeds: the words that stand
before seeds become lexical patterns, and a graph ties each pattern to all the
identifier-like strings that follow it. Scores go back and forth a few times: a
pattern is as good as the share of its instances that are known, an instance as
good as its patterns together. Whatever follows a pattern of high confidence is
reported too, also if it looks like none of the seeds.

All of it is DataFrame functions. The graph holds each pattern and instance pair
once, however often it occurs.

Defined results: a null text is empty and has no spans; repeated rows have equal
spans; positions count code points, ends are exclusive. Spans of one kind never
overlap; spans of different kinds may.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurekit.llm.rows import KEYS, keyed_documents, keyed_results, text_hash
from featurekit.llm.storage import store

#: What each kind looks like. Starts are tied to the start of a run of characters or to the end of
#: the last match, and repetitions give nothing back, so that time is linear in the text.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A character without which a text can't hold the kind.
NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}

#: Identifier-like strings: at least eight letters, digits or joining marks, with a digit.
INSTANCE = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{8,}+"
#: Keys: long runs of hexadecimal digits with both letters and digits.
KEY = r"^(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]{32,}$"
LEARNED = "secret"


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _is_card(found: Column) -> Column:
    digits = _digits(found)
    return F.when(F.length(digits).between(14, 19), F.call_function("luhn_check", digits)).otherwise(False)


#: Which matches of a pattern count.
VALID = {
    "email": lambda found: F.lit(True),
    "ip": lambda found: ~F.exists(F.split(found, r"\."), lambda part: F.length(
        F.ltrim(part, F.lit("0"))) > 3) & ~F.exists(F.split(found, r"\."), lambda part: F.right(
            part, F.lit(3)).cast("int") > 255),
    "card": _is_card,
    "phone": lambda found: F.length(_digits(found)).between(10, 15),
}


def _matches(text: Column, pattern: str, needs: str, rank: int) -> Column:
    """All matches in order, each with what stands between it and the one before."""
    found, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    matches = F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda value, gap: F.struct(
        F.lit(rank).alias("rank"), value.alias("value"), F.length(gap).alias("skipped"),
        F.right(gap, F.lit(48)).alias("gap")))
    return F.when(text.contains(needs) & text.rlike(pattern), matches).otherwise(F.array())


def _places(rows: DataFrame) -> DataFrame:
    """One row per match that counts: its place, instance and context.

    by_pattern: found by one of PATTERNS, so reported anyway; covered: overlaps such a
    match. Sums and extremes run along each text, so the time is linear in its matches.
    """
    value, rank, of_text = F.col("value"), F.col("rank"), Window.partitionBy("row")
    valid = F.lit(True)
    for i, kind in enumerate(PATTERNS):
        valid = F.when(rank == i, VALID[kind](value)).otherwise(valid)
    placed = rows.select("row", F.posexplode("matches").alias("at", "match")).select("row", "at", "match.*") \
        .withColumn("end", F.sum(F.col("skipped") + F.length(value)).over(
            Window.partitionBy("row", "rank").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)).cast("int")) \
        .withColumn("start", F.col("end") - F.length(value)) \
        .filter(valid).withColumn("by_pattern", rank < len(PATTERNS))
    upto = of_text.orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    onward = of_text.orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, 0)
    base = lambda column: F.when(F.col("by_pattern"), F.col(column))
    return placed.withColumns({"last_start": F.max(base("start")).over(upto), "last_end": F.max(base("end")).over(upto),
                               "next_start": F.min(base("start")).over(onward)}) \
        .filter(F.col("by_pattern") | ~F.col("start").eqNullSafe(F.col("last_start"))) \
        .select("row", "start", "end", "rank", "by_pattern",
                F.coalesce((F.col("last_end") > F.col("start")) | (F.col("next_start") < F.col("end")),
                           F.lit(False)).alias("covered"),
                F.xxhash64(value).alias("instance"), _context(F.col("gap")).alias("context"),
                (F.col("by_pattern") | value.rlike(KEY) | _is_card(value)).alias("seed"))


def _context(gap: Column) -> Column:
    """The last words before an instance, without case, their digits as zeros."""
    return F.regexp_replace(F.lower(F.regexp_extract(gap, r"(?:\S++\s++){0,2}\S*+$", 0)), "[0-9]", "0")


def _learn_contexts(graph: DataFrame, rounds: int, least_seeds: int, confidence: float) -> DataFrame:
    """The contexts of high confidence in a graph of (context, instance, seed)."""
    # a context with few instances can't reach the support it needs
    wide = graph.groupBy("context").agg(F.count("*").alias("n")).filter(F.col("n") >= least_seeds)
    graph = store(graph.join(wide.drop("n"), "context"), "context-graph")
    scored = graph.withColumn("known", F.col("seed").cast("double"))
    for left in reversed(range(rounds)):
        contexts = scored.groupBy("context").agg(F.sum("known").alias("support"), F.count("*").alias("n")) \
            .filter(F.col("support") >= least_seeds) \
            .select("context", (F.col("support") / (F.col("n") + 1)).alias("score"))
        if left:
            instances = graph.join(contexts, "context").groupBy("instance").agg(
                (1 - F.exp(F.sum(F.log1p(-F.col("score"))))).alias("score"))
            scored = graph.join(instances, "instance", "left").withColumn(
                "known", F.greatest(F.col("seed").cast("double"), F.coalesce("score", F.lit(0.0)))).drop("score")
    return contexts.filter(F.col("score") >= confidence).select("context")


def find_personal_data(docs: DataFrame, rounds: int = 3, least_seeds: int = 5,
                       confidence: float = 0.8) -> DataFrame:
    """doc_id, text_hash and spans (start, rank, kind, end; sorted) of every document.

    text_hash tells texts of a repeated doc_id apart. A learned context needs
    least_seeds known instances and a score of at least confidence.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    source = docs.select(F.col("doc_id").cast("long"), text.alias("text"))
    rows = store(source.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", text_hash().alias("text_hash"),
        F.concat(*[_matches(F.col("text"), pattern, NEEDS[kind], rank)
                   for rank, (kind, pattern) in enumerate(PATTERNS.items())],
                 _matches(F.col("text"), INSTANCE, "", len(PATTERNS))).alias("matches")), "personal-data")
    # where a pattern's match starts, its whole value is the instance
    places = store(_places(rows.filter(F.size("matches") > 0)), "personal-data-places")

    told = places.filter("context <> ''")
    graph = told.groupBy("context", "instance").agg(F.max("seed").alias("seed"))
    # what a pattern has found already isn't reported again
    learned = told.filter("not by_pattern and not covered").join(
        _learn_contexts(graph, rounds, least_seeds, confidence), "context")
    kinds = F.array(*[F.lit(kind) for kind in [*PATTERNS, LEARNED]])
    spans = places.filter("by_pattern").select("row", "start", "rank", "end") \
        .unionByName(learned.select("row", "start", "rank", "end")) \
        .groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
            "start", "rank", kinds[F.col("rank")].alias("kind"), "end"))).alias("spans"))
    return rows.drop("matches").join(spans, "row", "left").select(
        "doc_id", "text_hash", F.coalesce("spans", F.array()).alias("spans"))


def mask_personal_data(docs: DataFrame, found: DataFrame) -> DataFrame:
    """docs with every span of its text replaced by its kind in angle brackets.

    found is what find_personal_data returns for docs; overlapping spans become
    one mask, named for the first.
    """
    spans = keyed_results(found.filter(F.size("spans") > 0)).withColumnRenamed("spans", "_spans") \
        .dropDuplicates(KEYS)
    text = F.col("text")
    masked = F.aggregate(
        "_spans", F.struct(F.lit(0).alias("end"), F.array().cast("array<string>").alias("parts")),
        lambda state, span: F.struct(
            F.greatest(state["end"], span["end"]).alias("end"),
            F.when(span["start"] < state["end"], state["parts"]).otherwise(F.concat(
                state["parts"], F.array(text.substr(state["end"] + 1, span["start"] - state["end"]),
                                        F.concat(F.lit("<"), span["kind"], F.lit(">"))))).alias("parts")),
        lambda state: F.concat(F.array_join(state["parts"], ""),
                               text.substr(state["end"] + 1, F.length(text))))
    return keyed_documents(docs).join(spans, KEYS, "left") \
        .withColumn("text", F.when(F.col("_spans").isNull(), text).otherwise(masked)) \
        .select(*docs.columns)
