"""Finding and redacting personal data with boosted trees over candidate spans.

Strict patterns with check sums find the certain cases, which always count.
Wide generators propose more spans, overlapping ones included.  Boosted trees
learn from format and context to tell the certain cases, also when written in
other ways, from proposals that fail a check and from equal numbers that stand
for orders, parts and the like.  A threshold for each kind, calibrated on all
examples kept from training, selects the proposals to add.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starlog.llm.common import free_name, read_table
from starlog.session import Workspace

KINDS = ["email", "ip", "card", "phone"]
# The strict patterns.  Possessive repeats and the look-behinds change no
# match; they keep long runs of letters or digits from being tried over and over.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
WIDE = [
    ("email", r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}\x20?(?:@|[(\[]at[)\]])\x20?[\p{L}\p{N}-]{1,63}+(?:\.[\p{L}\p{N}-]{1,63}+){1,9}+"),
    ("ip", r"(?<![0-9.])[0-9]{1,3}(?:(?:[.,]|[(\[]\.[)\]])[0-9]{1,3}){3}(?!\.?[0-9])"),
    ("card", r"(?<![0-9A-Za-z])[0-9]{4}(?:[\x20._-]?[0-9]{2,6}){2,4}(?![0-9A-Za-z])"),
    ("card", r"(?<![0-9A-Za-z])[0-9]{12,19}+(?![0-9A-Za-z])"),  # also right after another number
    ("phone", r"(?<![0-9A-Za-z])(?:\+|00)?[(]?[0-9]{1,4}[)]?(?:[\x20./()-]{1,2}[0-9]{2,5}){2,5}(?![0-9A-Za-z])"),
]
# Dates, lists of years and numbers with grouped thousands, which have as many digits as phone numbers.
NO_PHONE = (r"^(?:(?:19|20)[0-9]{2}[\x20./-].*|[0-9]{1,2}[./-][0-9]{1,2}[./-](?:19|20)[0-9]{2}(?![0-9]).*"
            r"|[1-9][0-9]{0,2}(?:\x20[0-9]{3})+|[1-9][0-9]{0,2}(?:\.[0-9]{3})+)$")
CONTEXT = 24  # characters looked at on each side of a proposal
CUES = {"email": "mail|contact", "ip": "ip|host|server|address", "card": "card|visa|pay", "phone": "phone|tel|call|fax|mobil"}
# Words before numbers that name a thing, not a person.
THINGS = ["order", "part", "isbn", "version", "invoice", "item", "serial", "reference"]
NAMES_THING = r"\b(?:" + "|".join(THINGS) + r")s?\b[^\p{L}0-9]*(?:(?:no|nr|number|code|id)\b[^\p{L}0-9]*)?$"
TRAINING_SPANS = 20_000  # the bound on the sample that the trees are fitted on, shared by kinds and labels
PRECISION = 0.98


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def part(digit: Column, i: Column) -> Column:
        doubled = digit.cast("int") * (i % 2 + 1)
        return doubled - F.when(doubled > 9, 9).otherwise(0)
    figures = F.filter(F.split(F.reverse(number), ""), lambda d: d != "")
    return F.aggregate(F.transform(figures, part), F.lit(0), lambda total, x: total + x) % 10 == 0


def _valid(kind: str) -> Callable[[Column], Column]:
    """The check that a strict match of ``kind`` must pass."""
    digits = lambda s: F.length(_digits(s["hit"]))
    small = lambda part: F.coalesce(part.try_cast("decimal(38,0)") <= 255, F.lit(False))
    return {
        "email": lambda s: F.lit(True),
        "ip": lambda s: F.forall(F.split(s["hit"], r"\."), small),
        "card": lambda s: digits(s).between(12, 19) & luhn(_digits(s["hit"])),
        "phone": lambda s: digits(s).between(9, 15),
    }[kind]


def _of_kind(span: Column, columns: dict[str, Column]) -> Column:
    return reduce(lambda out, k: F.when(span["kind"] == KINDS.index(k), columns[k]).otherwise(out), KINDS, F.lit(None))


def _plausible(span: Column, left: Column) -> Column:
    """The check that a proposal must pass, however it is written; ``left`` is the text before it."""
    hit, figures = span["hit"], _digits(span["hit"])
    small = F.forall(F.split(hit, "[^0-9]+"), lambda part: part.cast("int") <= 255)
    return _of_kind(span, {
        "email": hit.rlike(r"\.\p{L}[\p{L}\p{N}-]+$"),
        # numbers between commas are a list, unless the text speaks of an address
        "ip": small & (~hit.contains(",") | F.lower(left).rlike(CUES["ip"])),
        "card": F.length(figures).between(12, 19) & luhn(figures),
        "phone": F.length(figures).between(9, 15) & ~hit.rlike(NO_PHONE),
    })


def _rewritten(span: Column) -> Column:
    """A certain case in one of the ways that the strict patterns don't know, drawn by its hash."""
    hit, draw = span["hit"], F.xxhash64(span["hit"])
    pick = lambda *forms: F.get(F.array(*map(F.lit, forms)), F.pmod(draw, F.lit(4)).cast("int"))
    # without the plus, and for half of the numbers without the country
    bare = F.when(draw < 0, F.regexp_replace(hit, r"^\+[0-9]{1,3}[\x20.-]+|^\+", "")).otherwise(F.ltrim(hit, F.lit("+")))
    return _of_kind(span, {
        "email": F.replace(hit, F.lit("@"), pick(" (at) ", "(at)", "[at]", " [at] ")),
        "ip": F.replace(hit, F.lit("."), pick("[.]", "(.)", "[.]", "(.)")),
        "card": F.regexp_replace(_digits(hit), F.lit("([0-9]{4})(?=[0-9])"), pick("$1.", "$1_", "$1-", "$1 ")),
        "phone": F.when(F.pmod(draw, F.lit(4)) == 0, bare).otherwise(
            F.regexp_replace(F.ltrim(bare, F.lit("(")), F.lit("[^0-9]+"), pick("", "-", ".", " "))),
    })


def spans(text: Column, kind: str, pattern: str) -> Column:
    """All matches as structs (start, kind, end, hit), in code points from 0; kind is its place in KINDS."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    row = lambda start, hit: F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                                      (start + F.length(hit)).alias("end"), hit.alias("hit"))
    empty = F.struct(F.lit(0).alias("at"), F.lit([]).cast("array<struct<start:int,kind:int,end:int,hit:string>>").alias("out"))

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        return F.struct((start + F.length(pair["hit"])).alias("at"), F.concat(state["out"], F.array(row(start, pair["hit"]))).alias("out"))

    pairs = F.arrays_zip(F.slice(F.split(text, pattern, -1), 1, F.size(hits)).alias("gap"), hits.alias("hit"))
    return F.aggregate(pairs, empty, add, lambda state: state["out"])


def _overlaps(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def _features(span: Column, left: Column, right: Column) -> dict[str, Column]:
    hit, digits = span["hit"], _digits(span["hit"])
    count = lambda pattern: F.length(F.regexp_replace(hit, f"[^{pattern}]", ""))
    cues = reduce(lambda a, b: a + b, [
        F.when((span["kind"] == i) & F.lower(left).rlike(CUES[k]), 1).otherwise(0) for i, k in enumerate(KINDS)])
    columns = {
        "kind": span["kind"], "length": F.length(hit), "digits": F.length(digits), "letters": count("A-Za-z"),
        "dots": count("."), "dashes": count("-"), "blanks": count(r"\x20"), "brackets": count("()"),
        "groups": F.size(F.split(hit, "[^0-9]+")), "first": F.ascii(hit), "checks": luhn(digits), "cue": cues,
        "before": F.ascii(F.right(left, F.lit(1))), "after": F.ascii(right), "thing": F.lower(left).rlike(NAMES_THING),
    }
    return {f"f_{name}": F.coalesce(c.cast("double"), F.lit(-1.0)) for name, c in columns.items()}


def _lowest(steps: list[Row]) -> float:
    """The score down to which enough examples are right, with both labels taken as equally common."""
    all_right, all_wrong = sum(s.right for s in steps), sum(s.wrong for s in steps)
    if not all_wrong:
        return 0.0  # nothing speaks against what passes the check
    right = wrong = 0
    limit, fails = 1.01, -1
    for s in sorted(steps, key=lambda s: -s.step):
        right, wrong = right + s.right, wrong + s.wrong
        share, false = right / all_right, wrong / all_wrong
        if share >= PRECISION * (share + false):
            limit, fails = s.step / 100, -1
        elif fails < 0:
            fails = s.step
    # no example speaks against scores between the last right step and the next wrong one
    return limit if limit > 1 else min(limit, max(0.5, (fails + 1) / 100))


def _thresholds(scored: DataFrame) -> dict[int, float]:
    """The least score of an added proposal for each kind; one without certain examples takes that of all kinds."""
    label = F.col("label")
    steps = scored.groupBy("kind", F.floor(F.col("score") * 100).alias("step")).agg(
        F.sum(label).alias("right"), F.sum(1 - label).alias("wrong")).collect()
    shown = {s.kind for s in steps if s.right}
    every = _lowest(steps) if shown else 0.5
    return {k: _lowest([s for s in steps if s.kind == k]) if k in shown else every for k in range(len(KINDS))}


def find_personal_data(docs: DataFrame, workspace: Workspace, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, certain, spans) for each row: sorted arrays of (start, kind, end), in code points, end exclusive.

    ``spans`` holds the certain cases and the added ones, which overlap no
    other span.  Null and empty texts have none.  Repeated rows and null ids
    are kept apart.  Without both certain and failed proposals to learn from,
    all proposals that pass the check of their kind are added.
    """
    given = F.col(f"`{text_col}`").cast("string")
    # only texts with a digit or an at sign are kept for the patterns; most have neither
    texts = workspace.save(
        docs.select(F.col(f"`{id_col}`").alias("id"), F.monotonically_increasing_id().alias("row"),
                    F.when(given.rlike(r"[0-9@]|[(\[]at[)\]]"), given).otherwise("").alias("text")), "texts")
    text = F.col("text")
    strict = F.flatten(F.array(*(F.filter(spans(text, k, STRICT[k]), _valid(k)) for k in KINDS)))
    wide = F.array_distinct(F.flatten(F.array(*(spans(text, k, pattern) for k, pattern in WIDE))))
    around = lambda s: F.struct(
        s.alias("span"), F.substring(text, F.greatest(s["start"] - CONTEXT, F.lit(0)) + 1, F.least(s["start"], F.lit(CONTEXT))).alias("left"),
        F.substring(text, s["end"] + 1, F.lit(1)).alias("right"))
    rows = workspace.save(
        texts.select("id", "row", strict.alias("certain"), F.transform(wide, around).alias("proposals")), "proposals")
    each = rows.select("row", "certain", F.explode("proposals").alias("p")).select("row", "certain", "p.*")
    span = F.col("span")
    touches = lambda of: F.exists("certain", lambda c: of(c["kind"], span["kind"]) & _overlaps(c, span))
    each = (each.withColumn("passes", F.coalesce(_plausible(span, F.col("left")), F.lit(False)))
            .withColumn("same", touches(operator.eq)).withColumn("other", touches(operator.ne)))
    # what passes and touches no certain case is not labelled: it may be added
    label = F.when(F.col("same") & F.col("passes"), 1.0).when(~F.col("same") & (F.col("other") | ~F.col("passes")), 0.0)
    each = each.withColumn("label", label).where(F.col("label").isNotNull() | ~F.col("same"))
    form = lambda hit, left, label: F.struct(hit.alias("hit"), left.alias("left"), label.cast("double").alias("label"))
    as_is = form(span["hit"], F.col("left"), F.col("label"))
    thing = F.concat(F.get(F.array(*map(F.lit, THINGS)), F.pmod(F.xxhash64("row", span["start"]), F.lit(len(THINGS))).cast("int")), F.lit(" "))
    forms = F.when(F.col("label") == 1, F.array(as_is, form(_rewritten(span), F.col("left"), F.lit(1)))).otherwise(F.array(as_is))
    # the same figures after a word like 'order' are no personal data; an address with an at sign always is
    numbers = (F.col("label") == 1) & (span["kind"] != KINDS.index("email"))
    forms = F.when(numbers, F.concat(forms, F.array(form(_rewritten(span), thing, F.lit(0))))).otherwise(forms)
    each = (each.withColumn("form", F.explode(forms)).withColumn("span", span.withField("hit", F.col("form.hit")))
            .withColumns({"left": F.col("form.left"), "label": F.col("form.label")})
            .select("row", "span", "label", *(c.alias(n) for n, c in _features(span, F.col("left"), F.col("right")).items())))
    names = [c for c in each.columns if c.startswith("f_")]
    each = workspace.save(each, "features")
    added = _added(each, names, workspace)
    bare = lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))
    certain = F.array_sort(F.transform("certain", bare))
    added = workspace.save(added, "added").withColumnRenamed("row", "of_row")
    everything = F.array_sort(F.concat(F.transform("certain", bare), F.coalesce(F.col("added"), F.array().cast("array<struct<start:int,kind:int,end:int>>"))))
    return (rows.join(added, F.col("row") == F.col("of_row"), "left")
            .select("id", certain.alias("certain"), everything.alias("spans")))


def _added(each: DataFrame, names: list[str], workspace: Workspace) -> DataFrame:
    known, free = each.where(F.col("label").isNotNull()), each.where(F.col("label").isNull())
    kind, label = F.col("span.kind"), F.col("label")
    sizes = known.groupBy(kind.alias("kind"), "label").count().collect()
    # at most half of each group is for fitting, so that every kind has examples left to calibrate on
    share = F.lit(0.0)
    for group in sizes:
        part = min(0.5, TRAINING_SPANS / (2 * len(KINDS)) / group["count"])
        share = F.when((kind == group.kind) & (label == group.label), part).otherwise(share)
    fitting = F.pmod(F.xxhash64("row", "span"), F.lit(2 ** 40)) / 2 ** 40 < share
    sample = workspace.save(known.where(fitting).coalesce(4), "sample")
    vectors = VectorAssembler(inputCols=names, outputCol="features")
    chosen = free.withColumn("score", F.lit(1.0))
    if sample.agg(F.countDistinct("label")).first()[0] == 2:
        model = GBTClassifier(labelCol="label", maxIter=10, maxDepth=4, seed=1).fit(vectors.transform(sample))
        scored = lambda df: model.transform(vectors.transform(df)).withColumn("score", vector_to_array("probability")[1])
        limits = _thresholds(scored(known.where(~fitting)).select(kind.alias("kind"), "score", "label"))
        chosen = scored(free).where(F.col("score") >= F.get(F.array(*(F.lit(limits[k]) for k in range(len(KINDS)))), kind))
    chosen = chosen.select("row", F.struct((-F.col("score")).alias("cost"), "span.start", "span.kind", "span.end").alias("s"))
    apart = F.aggregate(
        F.sort_array(F.collect_list("s")), F.array().cast("array<struct<start:int,kind:int,end:int>>"),
        lambda kept, s: F.when(F.exists(kept, lambda k: _overlaps(k, s)), kept).otherwise(
            F.concat(kept, F.array(F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))))))
    return chosen.groupBy("row").agg(apart.alias("added"))


def redacted(docs: DataFrame, workspace: Workspace, text_col: str = "text") -> DataFrame:
    """``docs`` with each piece of personal data replaced by its kind, such as ``[email]``.

    Spans that overlap are replaced together, under the kind of the first.
    """
    row, found = free_name(docs, "row_number"), free_name(docs, "found")
    numbered = workspace.save(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    hits = workspace.save(
        find_personal_data(numbered, workspace, row, text_col).where(F.size("spans") > 0)
        .select(F.col("id").alias(row), F.col("spans").alias(found)), "hits")
    text = F.col(f"`{text_col}`")
    label = lambda s: F.element_at(F.array(*(F.lit(f"[{k}]") for k in KINDS)), s["kind"] + 1)

    def replace(state: Column, s: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        clear = s["start"] >= state["at"]
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.when(clear, F.concat(state["text"], gap, label(s))).otherwise(state["text"]).alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    clean = F.aggregate(found, start, replace, lambda state: F.concat(state["text"], F.substring(text, state["at"] + 1, F.length(text))))
    joined = numbered.join(hits, row, "left")
    return joined.withColumn(text_col, F.when(F.col(found).isNotNull(), clean).otherwise(text)).select(
        *(F.col(f"`{c}`") for c in docs.columns))


def _listed(found: Column) -> Column:
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds e-mail addresses, IP addresses, card and phone numbers."""
    found = find_personal_data(read_table(spark, folder, "documents"), Workspace(spark, name="personal-data"))
    count = lambda i: F.size(F.filter("certain", lambda s: s["kind"] == i)).cast("long")
    return found.select(F.col("id").alias("doc_id"), *(count(i).alias(f"n_{k}") for i, k in enumerate(KINDS)),
                        F.sha2(_listed(F.col("certain")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
