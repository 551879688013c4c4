"""Personal data in texts: fixed patterns, and spans that several weak labelers agree on.

Four kinds are found: email and IP addresses, payment cards and phone numbers.  Spans that
match a kind's base pattern always count.  Other patterns propose further ones (written-out
addresses, numbers with unusual separators or right beside other numbers), and three labelers vote on every span: one on
its form, one by lists of known names and prefixes, one by the words before it.
Expectation-maximisation estimates how reliable each labeler is from how they agree over
all documents; the resulting chances train the final classifier over the span's features,
which decides on the proposed spans.

Everything that touches texts consists of Spark's built-in functions.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.llm.storage import prepare, stored

KINDS = ("email", "ip", "card", "phone")

# Each search may begin where a run of its first characters does, or right after the last
# match; possessive repeats keep the time in proportion to the text's length.
_BASE = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_PROPOSED = {
    "email": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64}+ ?(?:\(at\)|\[at\]|\{at\}| at ) ?[a-z0-9-]{1,63}+(?: ?(?:\.|\(dot\)|\[dot\]| dot ) ?[a-z]{2,24}+)",
    "ip": r"(?i)(?<![0-9a-f:])(?:[0-9a-f]{1,4}:){7}[0-9a-f]{1,4}(?![0-9a-f:])",
    "card": r"(?<![0-9.-])(?:[0-9]{16}(?![0-9])|[0-9]{4}(?:[ ./-][0-9]{4}){3}(?![ ./-]?[0-9]))",
    "phone": r"(?<![0-9+().-])(?:(?:\+|00)[1-9][0-9]{0,2}[ .-]?)?\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
}
_IP_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# Lists the second labeler looks into, and words before a span that speak for its kind or against it.
_KNOWN = {
    "email": r"(?i)(?:\.|dot\W*)(?:com|org|net|edu|gov|info|io|de|fr|es|uk|it|nl|eu)$",
    "ip": r"(?i)^(?:2[0-9a-f]{3}|fe80|fd[0-9a-f]{2}):|^[1-9]",
    "card": r"^(?:4|5[1-5]|3[47]|6011|65)",
    "phone": r"^(?:\+|00)[1-9]|^\(?[2-9][0-9]{2}",
}
_FOR = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|write|reach|correo|courriel|kontakt)\b",
    "ip": r"(?i)\b(?:ip|ipv6|address|host|server|from)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|amex|credit|payment|karte|carte|tarjeta)\b",
    "phone": r"(?i)\b(?:phone|tel|call|mobile|cell|fax|telefon|telefono|fon)\b",
}
_AGAINST = r"(?i)\b(?:isbn|issn|order|invoice|version|ticket|item|sku|serial|doi|id|no)\b"

_RUN = 256  # matches, and spans, that are looked at together, so that texts full of them take little longer
_CONTEXT = 40  # characters before a span that the third labeler reads


def _with_matches(docs: DataFrame, text: Column, patterns: dict[str, str]) -> DataFrame:
    """Adds columns ``_found_`` and a kind, the matches of its pattern, and ``_pieces_`` and it, the text around them.

    Plain columns of their own let each search run once, however often it is used; within a
    struct the optimizer would repeat it for every use.
    """
    docs = docs.withColumns({f"_found_{k}": F.regexp_extract_all(text, F.lit(p), F.lit(0)) for k, p in patterns.items()})
    docs = docs.withColumns({f"_pieces_{k}": F.when(F.size(f"_found_{k}") > 0, F.split(text, p, -1)) for k, p in patterns.items()})
    return docs.withColumns({f"_offsets_{k}": _offsets(F.col(f"_found_{k}"), F.col(f"_pieces_{k}")) for k in patterns})


def _width(parts: Column) -> Column:
    return F.aggregate(parts, F.lit(0), lambda sofar, part: sofar + F.length(part))


def _runs(items: Column) -> Column:
    """Numbers of the runs that an array with items falls into."""
    return F.sequence(F.lit(0), F.floor((F.size(items) - 1) / _RUN).cast("int"))


def _in_runs(items: Column) -> Column:
    """The array cut into runs; NULL if it is empty."""
    return F.when(F.size(items) > 0, F.transform(_runs(items), lambda run: F.slice(items, run * _RUN + 1, F.lit(_RUN))))


def _offsets(found: Column, pieces: Column) -> Column:
    """How much text lies before every run of matches; NULL without any."""
    add = lambda sofar, run: F.concat(sofar, F.array(
        F.element_at(sofar, -1) + _width(F.slice(pieces, run * _RUN + 1, F.lit(_RUN))) + _width(F.slice(found, run * _RUN + 1, F.lit(_RUN)))))
    return F.when(F.size(found) > 0, F.aggregate(_runs(found), F.array(F.lit(0)), add))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _is_valid(kind: str, value: Column) -> Column:
    """Whether a match of the base pattern counts."""
    if kind == "ip":
        return value.rlike(rf"^{_IP_PART}(?:\.{_IP_PART}){{3}}$")
    if kind == "card":
        return F.length(_digits(value)).between(12, 19) & _passes_luhn(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _features(kind: str, value: Column, before: Column) -> dict[str, Column]:
    """Votes of the three labelers (1 for, -1 against, 0 none) and a coarse form for the classifier."""
    vote = lambda yes, no: F.when(yes, 1).when(no, -1).otherwise(0)
    digits = _digits(value)
    form = {
        "email": vote(value.contains("@") | value.rlike(r"(?i)[(\[{]at"), ~value.rlike(r"(?i)[.@(\[{]")),
        "ip": vote(value.rlike(r"(?i)^[0-9a-f.:]+$"), F.lit(False)),
        "card": vote(_passes_luhn(digits), ~_passes_luhn(digits)),
        "phone": vote(F.length(digits).between(10, 15), F.length(digits) < 9),
    }[kind]
    known = value.rlike(_KNOWN[kind])
    return {
        "form": form.cast("int"), "listed": vote(known, ~known).cast("int"),
        "context": vote(before.rlike(_FOR[kind]), before.rlike(_AGAINST)).cast("int"),
        "shape": F.concat_ws("/", F.least(F.length(value) / 8, F.lit(5)).cast("int").cast("string"),
                             F.regexp_extract(value, r"[^\p{L}\p{N}]", 0), F.substring(F.trim(before), -1, 1).rlike(r"[\p{L}\p{N}]").cast("string")),
    }


def _spans(kind: str, base: bool) -> Column:
    """All matches as (start, kind, end, base, features); positions count code points from 0, the end is exclusive."""
    found, pieces, offsets = (F.col(f"_{name}_{kind}") for name in ("found", "pieces", "offsets"))
    k = KINDS.index(kind)
    places = F.sequence(F.lit(0), F.size(found) - 1)
    if base:
        places = F.filter(places, lambda i: _is_valid(kind, F.get(found, i)))

    def span(i: Column) -> Column:
        value, before = F.get(found, i), F.substring(F.get(pieces, i), -_CONTEXT, _CONTEXT)
        run = F.floor(i / _RUN).cast("int")
        start = F.get(offsets, run) + _width(F.slice(pieces, run * _RUN + 1, i % _RUN + 1)) + _width(F.slice(found, run * _RUN + 1, i % _RUN))
        return F.struct(start.alias("start"), F.lit(k).alias("kind"), (start + F.length(value)).alias("end"), F.lit(base).alias("base"),
                        *[c.alias(n) for n, c in _features(kind, value, before).items()])

    spans = F.transform(places, span)
    # Naming the offsets here too keeps them a column, found once for all matches.
    return F.when(offsets.isNotNull(), spans).otherwise(F.array().cast(
        "array<struct<start:int,kind:int,end:int,base:boolean,form:int,listed:int,context:int,shape:string>>"))


def find_spans(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the text but with ``spans``: base spans, and proposed ones that overlap none of them."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = _with_matches(docs, text, _BASE).withColumns({f"_base_{k}": _spans(k, True) for k in KINDS})
    # Spans of a kind follow each other, so a run of them covers one stretch of the text.
    base = base.withColumn("_runs", F.flatten(F.array_compact(F.array(*[_in_runs(F.col(f"_base_{k}")) for k in KINDS]))))
    extra = _with_matches(base, text, _PROPOSED).withColumn("_extra", F.concat(*[_spans(k, False) for k in KINDS]))
    meets = lambda first, last, e: (first["start"] < e["end"]) & (last["end"] > e["start"])
    apart = F.filter("_extra", lambda e: ~F.exists("_runs", lambda run: meets(F.get(run, 0), F.element_at(run, -1), e) & F.exists(
        run, lambda b: meets(b, b, e))))
    apart = F.when(F.size("_runs") > 0, apart).otherwise(F.col("_extra"))
    return extra.select(*[c for c in docs.columns if c != text_col], F.array_sort(F.concat(F.flatten("_runs"), apart)).alias("spans"))


_VOTES = ("form", "listed", "context")


def reliabilities(votes: dict[tuple, int], rounds: int = 30) -> dict[tuple, float]:
    """The chance that spans with these votes are personal data, by expectation-maximisation.

    ``votes`` counts the spans for each combination of votes.  Labelers are taken to err
    independently; the first guess is their majority.
    """
    chance = {v: min(0.95, max(0.05, 0.5 + 0.2 * sum(v))) for v in votes}
    for _ in range(rounds):
        sides = (defaultdict(lambda: 0.5), defaultdict(lambda: 0.5))
        totals = [1.5, 1.5]
        for v, n in votes.items():
            for side, share in enumerate((1 - chance[v], chance[v])):
                totals[side] += n * share
                for labeler, vote in enumerate(v):
                    sides[side][labeler, vote] += n * share
        for v in votes:
            odds = math.log(totals[1] / totals[0]) + sum(
                math.log(sides[1][labeler, vote] / totals[1]) - math.log(sides[0][labeler, vote] / totals[0])
                for labeler, vote in enumerate(v))
            chance[v] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return chance


def accepted_features(spans: DataFrame, threshold: float = 0.5) -> list[tuple]:
    """The (kind, votes, shape) of proposed spans that the final classifier takes for personal data.

    ``spans`` has a row per combination with its count; there are few, whatever the data.
    """
    rows = spans.collect()
    taken = []
    for kind in range(len(KINDS)):
        own = [r for r in rows if r["kind"] == kind]
        votes: dict[tuple, int] = defaultdict(int)
        for r in own:
            votes[tuple(r[v] for v in _VOTES)] += r["n"]
        chance = reliabilities(votes)
        weights: dict[tuple, list[float]] = defaultdict(lambda: [1.0, 1.0])
        for r in own:  # naive Bayes over the features, with the estimated chances as labels
            p = chance[tuple(r[v] for v in _VOTES)]
            for key in (("all",), *((f, r[f]) for f in (*_VOTES, "shape"))):
                weights[key][0] += r["n"] * (1 - p)
                weights[key][1] += r["n"] * p
        no, yes = weights["all",]
        for r in own:
            odds = math.log(yes / no) + sum(math.log(weights[f, r[f]][1] / yes) - math.log(weights[f, r[f]][0] / no) for f in (*_VOTES, "shape"))
            # The classifier only speaks for spans that at least one labeler vouches for on balance.
            if not r["base"] and 1 / (1 + math.exp(-max(-30.0, min(30.0, odds)))) >= threshold and sum(r[v] for v in _VOTES) > 0:
                taken.append((kind, *(r[v] for v in _VOTES), r["shape"]))
    return taken


def _key(span: Column) -> Column:
    return F.concat_ws("|", span["kind"], *[span[v] for v in _VOTES], span["shape"])


def decide(found: DataFrame) -> DataFrame:
    """Drops from ``spans`` the proposed ones that the classifier, trained on all of ``found``, rejects."""
    combined = (found.select(F.explode("spans").alias("s")).select("s.*")
                .groupBy("kind", "base", *_VOTES, "shape").agg(F.count("*").alias("n")))
    taken = ["|".join(map(str, t)) for t in accepted_features(combined)]
    good = lambda s: s["base"] | (_key(s).isin(taken) if taken else F.lit(False))
    return found.withColumn("spans", F.filter("spans", good))


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, n_email, n_ip, n_card, n_phone, base_sha256, spans, n_added) for every text.

    Counts and checksum cover the base spans, ``spans`` lists all of them as
    kind:start:end, by start and then by kind.  NULL and empty texts have none; repeated
    rows are reported each.
    """
    prepare(docs.sparkSession)
    found = stored(find_spans(docs.select(F.col(id_col), F.col(text_col)), text_col), "personal-data")
    base = F.filter("spans", lambda s: s["base"])
    count = lambda k: F.size(F.filter("spans", lambda s: s["base"] & (s["kind"] == k))).cast("long")
    return decide(found).select(
        id_col, *[count(k).alias(f"n_{name}") for k, name in enumerate(KINDS)], F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"), F.size(F.filter("spans", lambda s: ~s["base"])).cast("long").alias("n_added"))


def _replacing(kind: str, base: bool, taken: list[str]) -> Callable[[Column], Column]:
    """Turns a match and the text before it into that text and the kind's mark, or leaves the match as it is."""

    def shown(m: Column) -> Column:
        good = _is_valid(kind, m["value"])
        if not base:
            features = _features(kind, m["value"], F.substring(m["before"], -_CONTEXT, _CONTEXT))
            good = F.concat_ws("|", F.lit(KINDS.index(kind)), *features.values()).isin(taken)
        return F.concat(m["before"], F.when(good, f"[{kind.upper()}]").otherwise(m["value"]))

    return shown


def redacted(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in brackets, such as [EMAIL].

    Kinds are replaced one after another, proposed spans by the classifier that all texts
    train.  Other columns stay as they are, and so does a NULL text.
    """
    prepare(docs.sparkSession)
    found = stored(find_spans(docs.select(text_col), text_col), "personal-data")
    combined = found.select(F.explode("spans").alias("s")).select("s.*").groupBy("kind", "base", *_VOTES, "shape").agg(F.count("*").alias("n"))
    taken = accepted_features(combined)
    columns = docs.columns
    for patterns, base in ((_BASE, True), (_PROPOSED, False)):
        for k, kind in enumerate(KINDS):
            own = ["|".join(map(str, t)) for t in taken if t[0] == k]
            if not base and not own:
                continue

            docs = _with_matches(docs, F.col(text_col), {kind: patterns[kind]})
            matches, pieces = F.col(f"_found_{kind}"), F.col(f"_pieces_{kind}")
            zipped = F.arrays_zip(matches.alias("value"), F.slice(pieces, 1, F.size(matches)).alias("before"))
            replaced = F.concat(F.array_join(F.transform(zipped, _replacing(kind, base, own)), ""), F.element_at(pieces, -1))
            docs = docs.withColumn(text_col, F.when(F.size(matches) > 0, replaced).otherwise(F.col(text_col)))
    # Written here, as a filter behind it would be moved before the searches and repeat them for every match.
    return stored(docs.select(*columns), "redacted")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and the place of each span."""
    return personal_data(prepare(spark).read.parquet(f"{tables_dir}/documents.parquet"))
