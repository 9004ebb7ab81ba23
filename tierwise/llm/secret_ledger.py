"""Find credentials in versioned texts with an incremental ledger of scanned contents.

Every version of a text is addressed by the SHA-256 of its content (its blob). The ledger
says which rules, in which version, have seen which blob and what they found. An update
scans only blob and rule pairs that the ledger lacks; findings are then joined back to
every path that holds the blob. Copies, however many, are scanned once. All work is
DataFrame functions; regular expressions run inside the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of credential: matches whose `group` has at least `least` characters."""

    kind: str
    pattern: str
    least: int
    group: int = 0
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


ASSIGN = Rule(
    "assign",
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    8,
    group=2,
)
ACCESS = Rule("access", "AKIA[A-Z0-9]+", 16)
HEX = Rule("hex", "[0-9a-f]+", 32)
#: A repeated group would cost the regular expression engine a stack frame for each word.
PRIVATE_KEY = Rule("private_key", r"-----BEGIN [A-Z ]*\bPRIVATE KEY-----", 1, version=2)
#: In the order in which findings with equal starts are listed.
RULES = (ASSIGN, ACCESS, HEX, PRIVATE_KEY)

#: Spans that are masked at a time.
STRIDE = 256

LEDGER = "blob binary, rules array<string>, spans array<struct<start:int,end:int,rule:string>>"
NO_MATCHES = "cast(array() as array<struct<rule:string,i:int,gap:int,hit:int,long:boolean>>)"


def blob_of(text: Column) -> Column:
    """Content address of a text; null counts as the empty text."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def matches(text: Column, rule: Rule) -> Column:
    """Leftmost non-overlapping matches of `rule`: (rule, number, length of the text since the match before,
    length of the match, whether it is long enough)."""
    # A run of one class can't hold a longer match than itself, so its length may stand in the test.
    pattern = rule.pattern.removesuffix("+") + f"{{{rule.least},}}" if rule is HEX else rule.pattern
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(rule.group)).alias("value"),
    )
    found = F.transform(
        parts,
        lambda p, i: F.struct(
            F.lit(rule.key).alias("rule"), i.alias("i"), F.length(p["gap"]).alias("gap"),
            F.coalesce(F.length(p["hit"]), F.lit(0)).alias("hit"), F.coalesce(F.length(p["value"]) >= rule.least, F.lit(False)).alias("long"),
        ),
    )
    return F.when(text.rlike(pattern), found).otherwise(F.expr(NO_MATCHES))


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger at `path`; empty if nothing has been written there yet."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.read.schema(LEDGER).parquet(path)
    return spark.createDataFrame([], LEDGER)


def update_ledger(texts: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> None:
    """Scan the column `text` of `texts` where the ledger lacks a blob and rule pair, and append what is found.

    Copies meet in one group, of which each task passes on one text.
    """
    spark = texts.sparkSession
    known = read_ledger(spark, ledger).select("blob", F.explode("rules").alias("rule")).groupBy("blob")
    known = known.agg(F.collect_set("rule").alias("known"))
    blobs = texts.select(blob_of(F.col("text")).alias("blob"), "text").groupBy("blob").agg(F.first("text").alias("text"))
    unseen = F.array_except(F.array(*[F.lit(r.key) for r in rules]), F.coalesce("known", F.expr("cast(array() as array<string>)")))
    todo = blobs.join(known, "blob", "left").select("blob", "text", unseen.alias("rules")).where(F.size("rules") > 0)
    text = F.coalesce("text", F.lit(""))
    found = [F.when(F.array_contains("rules", r.key), matches(text, r)).otherwise(F.expr(NO_MATCHES)) for r in rules]
    # A match's place is the sum of all lengths before it; rows of lengths take no more memory for many matches.
    lengths = todo.select("blob", "rules", F.explode_outer(F.concat(*found)).alias("m"))
    before = Window.partitionBy("blob", "m.rule").orderBy("m.i")
    ends = lengths.withColumn("end", F.sum(F.col("m.gap") + F.col("m.hit")).over(before).cast("int"))
    span = F.struct((F.col("end") - F.col("m.hit")).alias("start"), "end", F.col("m.rule").alias("rule"))
    scanned = ends.groupBy("blob").agg(F.first("rules").alias("rules"), F.collect_list(F.when(F.col("m.long"), span)).alias("spans"))
    scanned.write.mode("append").parquet(ledger)


def findings(texts: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """`texts` (any columns, one named `text`) with `spans`: what the ledger holds for each text's blob.
    A column of that name is replaced.

    Spans are sorted by start, then in the order of `rules`; findings of other rule versions don't count.
    """
    keys = F.array(*[F.lit(r.key) for r in rules])
    current = F.filter(F.flatten(F.collect_list("spans")), lambda s: F.array_contains(keys, s["rule"]))
    place = F.transform(
        current, lambda s: F.struct(s["start"], F.array_position(keys, s["rule"]).alias("place"), s["end"], s["rule"])
    )
    held = read_ledger(texts.sparkSession, ledger).groupBy(F.col("blob").alias("_blob")).agg(F.array_sort(place).alias("spans"))
    held = held.where(F.size("spans") > 0)
    spans = F.transform("spans", lambda s: F.struct(s["start"], s["end"], F.substring_index(s["rule"], "@", 1).alias("kind")))
    joined = texts.drop("spans").withColumn("_blob", blob_of(F.col("text"))).join(held.select("_blob", spans.alias("spans")), "_blob", "left")
    empty = F.expr("cast(array() as array<struct<start:int,end:int,kind:string>>)")
    return joined.withColumn("spans", F.coalesce("spans", empty)).drop("_blob")


def redacted(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """`text` with every span, or run of overlapping spans, replaced by `mask`. Spans are sorted by start.

    STRIDE spans at a time are replaced in the stretch of text that they cover, so that a text with many
    of them isn't copied, or walked from its start, for each.
    """

    def last_end(some: Column) -> Column:
        return F.coalesce(F.array_max(F.transform(some, lambda s: s["end"])), F.lit(0))

    def stretch(k: Column) -> Column:
        some = F.slice(spans, k * STRIDE + 1, F.lit(STRIDE))
        start = last_end(F.slice(spans, F.lit(1), k * STRIDE))
        covered = F.substring(text, start + 1, F.greatest(last_end(some) - start, F.lit(0)))
        return F.struct(start.alias("start"), covered.alias("text"), some.alias("spans"))

    def masked(part: Column) -> Column:
        def step(state: Column, span: Column) -> Column:
            begin, end = span["start"] - part["start"], span["end"] - part["start"]
            gap = F.substring(part["text"], state["at"] + 1, begin - state["at"])
            return F.struct(
                F.greatest(state["at"], end).alias("at"),
                F.when(begin >= state["at"], F.concat(state["out"], gap, F.lit(mask))).otherwise(state["out"]).alias("out"),
            )

        return F.aggregate(part["spans"], F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step, lambda s: s["out"])

    stretches = F.transform(F.sequence(F.lit(0), F.floor((F.size(spans) - 1) / STRIDE).cast("int")), stretch)
    rest = F.substring(text, last_end(spans) + 1, F.length(text))
    return F.when(F.size(spans) > 0, F.concat(F.array_join(F.transform(stretches, masked), ""), rest)).otherwise(text)


def span_list(spans: Column) -> Column:
    """Spans as `kind:start:end`, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
