"""Find credentials in texts, and link the parts of credentials that only count together.

Strong patterns report every match. Weak ones (a user name, a short password, an endpoint address) are common
in harmless text, so a weak part is reported only when its complements stand near it in the same paragraph: an
identifier needs a secret, a secret needs an identifier, an endpoint needs both. The parts are joined by their
positions with range frames, which never builds pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brickyard.llm.expressions import let

VALUE = r"""["']?\x20*[:=]\x20*["']?"""


@dataclass(frozen=True)
class Kind:
    """One kind of part: what it matches, and which role it plays in a credential.

    `least` is the smallest length of the match, or of its group `value`, in characters.
    """

    name: str
    pattern: str
    role: str
    strong: bool
    value: int = 0
    least: int = 1


STRONG = [
    Kind("assign", rf"(?i)(password|passwd|secret|token|api_?key){VALUE}([A-Za-z0-9+/_.=-]+)", "secret", True, 2, 8),
    Kind("access", r"AKIA[A-Z0-9]{12,}", "identifier", True),
    Kind("hex", r"[0-9a-f]{32,}", "secret", True),
]
WEAK = [
    Kind("identifier", rf"(?i)\b(username|user_?id|login|client_?id|account){VALUE}([A-Za-z0-9@._-]+)", "identifier", False, 2, 3),
    Kind("value", rf"(?i)\b(pwd|pass|passphrase|credentials?|auth){VALUE}([A-Za-z0-9+/_.=-]+)", "secret", False, 2, 6),
    Kind("endpoint", r"(?i)\b(?:https?|jdbc:[a-z]+|postgres|mysql|mongodb|redis|s3)://[A-Za-z0-9._:@/-]+", "endpoint", False),
]
BREAK = Kind("break", r"\n[\x20\t\r]*\n", "break", False)
KINDS = [*STRONG, *WEAK, BREAK]
LINK_CHARS = 300  # how far apart, in characters, the parts of one credential may begin


def matches(text: Column, kind: Kind) -> Column:
    """All matches of a kind, left to right without overlap: characters before each one, and its length.

    Splitting a text by a pattern gives the gaps between its matches, which is where the positions come from.
    """
    none = F.array().cast("array<struct<rank:int,kind:string,nth:int,gap:int,length:int,valid:boolean>>")
    pattern = F.lit(kind.pattern)

    def found(parts: Column) -> Column:
        return F.transform(
            parts["whole"],
            lambda m, i: F.struct(
                F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind.name).alias("kind"), i.alias("nth"),
                F.char_length(F.get(parts["gaps"], i)).alias("gap"), F.char_length(m).alias("length"),
                (F.char_length(F.get(parts["value"], i)) >= kind.least).alias("valid"),
            ),
        )

    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    parts = F.struct(
        F.split(text, kind.pattern, -1).alias("gaps"), whole.alias("whole"),
        (F.regexp_extract_all(text, pattern, F.lit(kind.value)) if kind.value else whole).alias("value"),
    )
    return F.when(text.rlike(kind.pattern), let(parts, found)).otherwise(none)


def find_parts(texts: DataFrame) -> DataFrame:
    """One row per valid part of each distinct (doc_id, text_key): rank, kind, start and end (exclusive)."""
    candidate = reduce(Column.__or__, [F.col("text").rlike(k.pattern) for k in KINDS[:-1]])
    key = ["doc_id", "text_key"]
    one = (
        texts.where(candidate)
        .select(*key, F.explode(F.concat(*[matches(F.col("text"), k) for k in KINDS])).alias("m"))
        .select(*key, "m.*")
        .dropDuplicates([*key, "rank", "nth"])
    )
    so_far = Window.partitionBy(*key, "rank").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("length")).over(so_far)
    return one.withColumn("end", end).where("valid").select(*key, "rank", "kind", (F.col("end") - F.col("length")).alias("start"), "end")


def link_parts(parts: DataFrame, reach: int = LINK_CHARS) -> DataFrame:
    """Keep strong parts, and weak ones with all their complements within reach in the same paragraph."""
    roles = {k.name: k.role for k in KINDS}
    role = F.create_map(*[F.lit(x) for pair in roles.items() for x in pair])[F.col("kind")]
    document = Window.partitionBy("doc_id", "text_key")
    breaks = F.count_if(F.col("kind") == BREAK.name).over(document.orderBy("start").rangeBetween(Window.unboundedPreceding, 0))
    near = Window.partitionBy("doc_id", "text_key", "paragraph").orderBy("start").rangeBetween(-reach, reach)
    has = lambda r: F.max(F.col("role") == r).over(near)
    placed = parts.withColumns({"role": role, "paragraph": breaks}).where(F.col("role") != BREAK.role)
    linked = placed.withColumns({"has_identifier": has("identifier"), "has_secret": has("secret")})
    complete = (
        F.when(F.col("role") == "identifier", F.col("has_secret"))
        .when(F.col("role") == "secret", F.col("has_identifier"))
        .otherwise(F.col("has_identifier") & F.col("has_secret"))
    )
    return linked.where((F.col("rank") < len(STRONG)) | complete).select(*parts.columns)


def rows_with_spans(docs: DataFrame, text: str) -> DataFrame:
    """Every row as `whole_row`, a struct of all its columns, beside its `spans`."""
    key = F.xxhash64(F.col(text))
    texts = docs.select("doc_id", key.alias("text_key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    spans = (
        link_parts(find_parts(texts))
        .groupBy(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key"))
        .agg(F.sort_array(F.collect_list(F.struct("start", "rank", "kind", "end"))).alias("found"))
    )
    rows = docs.select(F.struct("*").alias("whole_row"), F.col("doc_id").alias("row_id"), key.alias("row_key"))
    same = F.col("row_id").eqNullSafe(F.col("found_id")) & (F.col("row_key") == F.col("found_key"))
    none = F.array().cast("array<struct<start:bigint,rank:int,kind:string,end:bigint>>")
    return rows.join(spans, same, "left").select("whole_row", F.coalesce("found", none).alias("spans"))


def find_credentials(docs: DataFrame, text: str = "text", into: str = "credentials") -> DataFrame:
    """Add an array of (start, rank, kind, end) per row: every reported part, by start and then kind.

    Positions count code points; ends are exclusive. NULL and empty texts have none. Rows that repeat get equal
    arrays; rows that share a doc_id but not a text are told apart. A column named `into` is replaced.
    """
    return rows_with_spans(docs, text).select(F.col("whole_row").withField(into, F.col("spans")).alias("whole_row")).select("whole_row.*")


def credential_spans(docs: DataFrame) -> DataFrame:
    """Counts and positions of the credentials in every document."""
    found = find_credentials(docs.select("doc_id", "text")).drop("text")
    spans = F.col("credentials")
    strong = F.filter(spans, lambda s: s["rank"] < len(STRONG))
    written = lambda of: F.array_join(F.transform(of, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda name: F.size(F.filter(spans, lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")
    return found.select(
        "doc_id", *[count(k.name) for k in STRONG], F.sha2(written(strong), 256).alias("base_sha256"), written(spans).alias("spans")
    )


def redact(docs: DataFrame, mask: str = "[REDACTED]", text: str = "text") -> DataFrame:
    """Replace every reported part of a credential by `mask`; overlapping parts share one mask.

    NULL texts stay NULL; texts without credentials stay as they are, and so do all other columns, whatever their
    names. Repeated rows are treated alike; none is dropped.
    """
    whole = F.col("whole_row")[text]

    def cut(spans: Column) -> Column:
        """What stands before each part, and the mask where a part begins after the furthest end so far."""
        state = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("end"))

        def step(a: Column, s: Column) -> Column:
            gap = F.concat(a["out"], F.substring(whole, (a["end"] + 1).cast("int"), (s["start"] - a["end"]).cast("int")), F.lit(mask))
            return F.struct(
                F.when(s["start"] >= a["end"], gap).otherwise(a["out"]).alias("out"), F.greatest(a["end"], s["end"]).alias("end")
            )

        rest = lambda a: F.concat(a["out"], F.substring(whole, (a["end"] + 1).cast("int"), F.char_length(whole)))
        return F.aggregate(spans, state, step, rest)

    masked = F.when(F.size("spans") > 0, cut(F.col("spans"))).otherwise(whole)
    return rows_with_spans(docs, text).select(F.col("whole_row").withField(text, masked).alias("whole_row")).select("whole_row.*")
