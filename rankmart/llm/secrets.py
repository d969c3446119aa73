"""Secret scans: credentials that stand alone, and multipart ones whose parts occur near each other.

Some strings are secrets by their form: key-value assignments, cloud access identifiers and long hex
strings. Others only matter in company: a client id, a random-looking string or a service address is
harmless alone, but together they open a door. Such weak candidates are reported only if a
complementary part lies in the same paragraph within ``REACH`` characters: a secret for an identifier
or an endpoint, and one of those for a secret. That interval join within scopes runs as range windows
over the parts of a text, so its cost follows their number and not that of their pairs.

Only DataFrame functions are used. A regular expression's matches and the text between them give every
match's position by running sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankmart.sources.tables import read_table

#: Default of the largest distance in characters between the starts of two parts of one credential.
REACH = 400

#: Strings that are secrets by their form, in the order in which kinds are listed.
STRONG = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
}
#: Parts that are reported in company only.
WEAK = {
    "identifier": r"""(?i)\b(?:client|account|tenant|user|access_?key)_?(?:id|name)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@_.-]{4,}""",
    "random": r"\b[A-Za-z0-9+/]{40}\b",
    "endpoint": r"""\b[a-z][a-z0-9+]{1,9}://[^\s"'<>|]{4,}""",
}
_BREAK = r"\n[\x20\t\r]*\n"
_KINDS = [*STRONG, *WEAK]
_SECRETS, _OWNERS = ("assign", "hex", "random"), ("access", "identifier", "endpoint")


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """An array with, for each match, its number, the length of the text since the last one, its own
    length and whether it counts. An assignment needs a value of 8 characters or more."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(2)) if kind == "assign" else found
    # Zipped, each array is made once per text and not once per match.
    zipped = F.arrays_zip(found, F.split(text, pattern, -1), values)

    def part(match: Column, n: Column) -> Column:
        counts = F.length(match["2"]) >= 8 if kind == "assign" else F.lit(True)
        return F.struct(F.lit(kind).alias("kind"), n.alias("n"), F.length(match["1"]).alias("gap"), F.length(match["0"]).alias("size"), counts.alias("counts"))

    # The piece of text behind the last match belongs to none.
    return F.transform(F.filter(zipped, lambda match: match["0"].isNotNull()), part)


def find_secrets(docs: DataFrame, reach: int | None = REACH) -> DataFrame:
    """Secrets of every document: ``doc_id`` and ``spans``, an array of (kind, start, end, strong).

    Positions count characters from 0, ends are exclusive. Spans are ordered by start, then kind;
    those of one kind never overlap. NULL and empty texts have no spans; repeated rows are scanned
    each on its own. Parts of a credential link within ``reach`` characters of the same paragraph, or
    anywhere in it if that is None.
    """
    text, nothing = F.coalesce("text", F.lit("")), F.array().cast("array<struct<kind:string,n:int,gap:int,size:int,counts:boolean>>")
    found = [F.when(text.rlike(p), _matches(text, k, p)).otherwise(nothing) for k, p in (STRONG | WEAK).items()]
    parts = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), text.alias("text"), F.concat(*found).alias("parts"))
    breaks = F.when(F.size("parts") > 1, _matches(F.col("text"), "break", _BREAK)).otherwise(nothing)
    parts = parts.select("doc_id", "row", F.explode_outer(F.concat("parts", breaks)).alias("p")).select("doc_id", "row", "p.*").repartition("row")

    in_order = Window.partitionBy("row", "kind").orderBy("n")
    parts = parts.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(in_order)).withColumn("start", F.col("end") - F.col("size"))
    parts = parts.withColumn("kind", F.when(F.col("counts"), F.col("kind")))
    parts = parts.withColumn("scope", F.count_if(F.col("kind") == "break").over(Window.partitionBy("row").orderBy("start")))
    near = Window.partitionBy("row", "scope")
    if reach is not None:
        near = near.orderBy("start").rangeBetween(-reach, reach)

    def company(kinds: tuple[str, ...]) -> Column:
        return F.count_if(F.col("kind").isin(*kinds)).over(near) > 0

    strong = F.col("kind").isin(*STRONG)
    linked = F.when(F.col("kind").isin(*_SECRETS), company(_OWNERS)).otherwise(company(_SECRETS))
    rank = F.array_position(F.array(*map(F.lit, _KINDS)), F.col("kind"))
    span = F.struct("start", rank.alias("rank"), "end", "kind", strong.alias("strong"))
    parts = parts.select("doc_id", "row", F.when(F.col("kind").isin(*_KINDS) & (strong | linked), span).alias("span"))
    spans = parts.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_list("span")).alias("spans"))
    return spans.select("doc_id", F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["strong"].alias("strong"))).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the secrets of every document and list their places, with a digest of the strong ones."""
    found = find_secrets(read_table(spark, data_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    digest = F.sha2(listed(F.filter("spans", lambda s: s["strong"])).cast("binary"), 256)
    return found.select("doc_id", *map(count, STRONG), digest.alias("base_sha256"), listed(F.col("spans")).alias("spans"))
