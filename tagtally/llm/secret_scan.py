"""Secrets in texts, found by regular expressions behind a trigram index.

Each rule's expression is turned into a Boolean query over trigrams: one set of
trigrams for each way through the expression, of which a text must hold one set
completely.  The index lists, for every trigram that some query asks for, the
texts that hold it.  Only texts that answer a rule's query are searched with
its expression.  A rule that can match without any fixed trigram searches every
text.  The index ignores case, so it may offer a text too many, never one too
few.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.llm.texts import documents

try:
    from re import _parser as expression_parser
except ImportError:  # before Python 3.11
    import sre_parse as expression_parser

#: Ways through one expression that are told apart; a part that would exceed them counts as unknown text.
MAX_WAYS = 64
#: Matches of a text that are placed together.  Appending copies a block's spans, so blocks stay short.
BLOCK_MATCHES = 256


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: its expression, the group that holds the value and that value's least length."""

    kind: str
    pattern: str
    value_group: int = 0
    least: int = 1
    any_case: bool = False
    base: bool = True

    @property
    def expression(self) -> str:
        return f"(?i){self.pattern}" if self.any_case else self.pattern


RULES = [
    SecretRule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               value_group=2, least=8, any_case=True),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
    SecretRule("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", base=False),
]


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Lower-case trigram sets, one of which every match holds; empty if some match needs none."""
    # A way is what has to be in a match: finished literal runs, and the run that is still growing.
    def walk(parts, ways: set[tuple[frozenset[str], str]]) -> set[tuple[frozenset[str], str]]:
        for op, value in parts:
            name = str(op)
            if name == "LITERAL":
                after = {(done, run + chr(value).lower()) for done, run in ways}
            elif name == "SUBPATTERN":
                after = walk(value[-1], ways)
            elif name == "BRANCH":
                after = set().union(*(walk(branch, ways) for branch in value[1]))
            elif name in ("MAX_REPEAT", "MIN_REPEAT") and value[:2] == (0, 1):
                after = ways | walk(value[2], ways)
            elif name in ("MAX_REPEAT", "MIN_REPEAT") and value[0] > 0:
                after = cut(walk(value[2], ways))
            else:
                after = cut(ways)
            ways = after if len(after) <= MAX_WAYS else cut(ways)
        return ways

    def cut(ways):
        return {(done | {run}, "") for done, run in ways}

    sets = {frozenset(run[i:i + 3] for run in done for i in range(len(run) - 2))
            for done, _ in cut(walk(expression_parser.parse(pattern), {(frozenset(), "")}))}
    return [] if frozenset() in sets else sorted((s for s in sets if not any(t < s for t in sets)), key=sorted)


def candidates(docs: DataFrame, rules: list[SecretRule]) -> DataFrame:
    """``candidate_id, kinds``: for each id, the indexed rules whose trigram query one of its texts may answer."""
    asked = [(rule.kind, way, len(grams), gram) for rule in rules
             for way, grams in enumerate(trigram_query(rule.pattern)) for gram in grams]
    spark = docs.sparkSession
    queries = spark.createDataFrame(asked, "kind string, way int, needed int, gram string")
    grams = F.lit(sorted({gram for *_, gram in asked})).cast("array<string>")
    held = F.transform(F.array(F.lower("text")), lambda text: F.filter(grams, lambda gram: F.contains(text, gram)))[0]
    postings = docs.select(F.col("doc_id").alias("candidate_id"), F.explode(held).alias("gram"))
    return (postings.join(F.broadcast(queries), "gram")
            .groupBy("candidate_id", "kind", "way", "needed").agg(F.count_distinct("gram").alias("found"))
            .where("found = needed").groupBy("candidate_id").agg(F.collect_set("kind").alias("kinds")))


def rule_spans(text: Column, rule: SecretRule, place: int) -> Column:
    """Matches from left to right without overlap: an array of ``start, place, kind, end``.

    Positions count code points from 0, ``end`` is the first one after the
    match; ``place`` orders spans with the same start.
    """
    pattern = F.lit(rule.expression)
    found = F.arrays_zip(F.split(text, rule.expression, -1).alias("before"),
                         F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.value_group)).alias("value"))
    nothing = F.lit([]).cast("array<struct<start:int,place:int,kind:string,end:int>>")

    def matched(part: Column) -> Column:
        return F.coalesce(F.length(part["match"]), F.lit(0))

    def step(so_far: Column, part: Column) -> Column:
        start = so_far["at"] + F.length(part["before"])
        end = start + matched(part)
        span = F.struct(start.alias("start"), F.lit(place).alias("place"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        kept = F.coalesce(F.length(part["value"]) >= rule.least, F.lit(False))
        return F.struct(end.alias("at"), F.when(kept, F.array_append(so_far["spans"], span))
                        .otherwise(so_far["spans"]).alias("spans"))

    def in_blocks(parts: Column) -> Column:
        last = F.floor((F.size(parts) - 1) / BLOCK_MATCHES).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda b: F.slice(parts, b * BLOCK_MATCHES + 1, F.lit(BLOCK_MATCHES)))

    def placed(blocks: Column) -> Column:
        lengths = F.transform(blocks, lambda block: F.aggregate(
            block, F.lit(0), lambda n, part: n + F.length(part["before"]) + matched(part)))
        starts = F.aggregate(lengths, F.struct(F.lit(0).alias("at"), F.lit([]).cast("array<int>").alias("starts")),
                             lambda s, n: F.struct((s["at"] + n).alias("at"), F.array_append(s["starts"], s["at"]).alias("starts")))
        return F.flatten(F.zip_with(blocks, starts["starts"], lambda block, at: F.aggregate(
            block, F.struct(at.alias("at"), nothing.alias("spans")), step)["spans"]))

    # A transform over one element evaluates its input once, however often the function uses it.
    blocks = F.transform(F.array(found), in_blocks)
    return F.transform(blocks, placed)[0]


def find_secrets(docs: DataFrame, rules: list[SecretRule] = RULES) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs`` (``doc_id``, ``text``).

    ``spans`` holds ``start, place, kind, end`` of each secret in text order;
    null and empty texts have none.  Repeated rows are judged one by one, also
    where rows with one id differ in their text.
    """
    indexed = {rule.kind for rule in rules if trigram_query(rule.pattern)}
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    offered = candidates(texts, rules)
    joined = texts.join(offered, F.col("doc_id").eqNullSafe(F.col("candidate_id")), "left")
    none = F.lit([]).cast("array<struct<start:int,place:int,kind:string,end:int>>")
    spans = [F.when(F.array_contains("kinds", rule.kind), rule_spans(F.col("text"), rule, place)).otherwise(none)
             if rule.kind in indexed else
             F.when(F.rlike("text", F.lit(rule.expression)), rule_spans(F.col("text"), rule, place)).otherwise(none)
             for place, rule in enumerate(rules)]
    return joined.select("doc_id", F.sort_array(F.concat(*spans)).alias("spans"))


def written(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts of the three base kinds, a digest of their spans, and all spans."""
    found = find_secrets(documents(spark, tables_dir))
    base = F.lit([rule.kind for rule in RULES if rule.base])

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(written(F.filter("spans", lambda s: F.array_contains(base, s["kind"]))), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))
