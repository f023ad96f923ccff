"""Find and remove personal data, and the words that give it away.

Addresses and numbers are found by pattern.  A name that keeps appearing next
to one of them reveals it even after its removal, so co-occurrence over the
whole corpus decides which names have to go as well: with ``N`` documents, of
which ``n(e)`` hold the protected value ``e``, ``n(t)`` the name ``t``, and
``n(e, t)`` both close together, the name discloses
``log(N n(e, t) / (n(e) n(t)))`` of the ``log(N / n(e))`` that ``e`` itself
carries.  Names disclosing more than a given share are replaced by a general
term.  Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.llm.common import stored

KINDS = ("email", "ip", "card", "phone")
NAME = "name"
# An ordinary word shows as such in this many times the documents with a value.
ORDINARY = 50
# Passages are compared by this many least hashes of their pairs of words.
SKETCHES = 8

# Possessive runs and the look-behinds give the same leftmost matches as plain
# greedy patterns, without trying every start inside a long run again.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # Runs of digits with single separators, of 16 to 19 digits altogether.
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Capitalised words inside a sentence.
NAME_PATTERN = r"(?<=[\p{Ll}\p{Nd},;:)] )\p{Lu}\p{L}+(?![\p{L}\p{N}@])"
# Chinese and Japanese put no spaces between words; there every two
# neighbouring characters count as a word.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}]"
IN_WORD = rf"[\p{{L}}\p{{M}}\p{{N}}_&&[^{UNSPACED[1:-1]}]]"
WORD_PATTERN = rf"(?=({IN_WORD}++|{UNSPACED}{{2}}))(?:{IN_WORD}++|{UNSPACED})"
PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""
    values = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise((2 * d.cast("int")) % 10 + F.floor(d.cast("int") / 5).cast("int")),
    )
    return F.aggregate(values, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


CHECKS = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: value.rlike(rf"^{PART}\.{PART}\.{PART}\.{PART}$"),
    "card": lambda value: passes_luhn(_digits(value)),
    "phone": lambda value: F.length(_digits(value)).between(8, 15),
}


def _valid(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda span: CHECKS[kind](span["value"]))


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def located(matches: Column, between: Column, kind: str) -> Column:
    """The matches as ``kind, start, end, value``, in code points, from the
    texts between them.  Both must be plain columns: an expression would be
    computed anew for every match."""
    at = F.aggregate(
        F.sequence(F.lit(0), F.size(matches) - 1),
        F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>").alias("spans")),
        lambda done, i: _next_span(done, F.length(F.get(between, i)), F.get(matches, i), kind),
    )
    nothing = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")
    return F.when(F.size(matches) > 0, at["spans"]).otherwise(nothing)


def _next_span(done: Column, gap: Column, value: Column, kind: str) -> Column:
    start = done["end"] + gap
    end = start + F.length(value)
    span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), value.alias("value"))
    return F.struct(end.alias("end"), F.concat(done["spans"], F.array(span)).alias("spans"))


def with_spans(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep``, then ``_text`` and ``_spans``: personal data by
    kind and start."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(*keep, text.alias("_text"))
    rows = rows.withColumns({f"_{kind}": F.regexp_extract_all("_text", F.lit(pattern), F.lit(0)) for kind, pattern in PATTERNS.items()})
    between = {f"_not_{kind}": F.when(F.size(f"_{kind}") > 0, F.split("_text", pattern)) for kind, pattern in PATTERNS.items()}
    rows = rows.withColumns(between)
    rows = rows.withColumns({f"_at_{kind}": located(F.col(f"_{kind}"), F.col(f"_not_{kind}"), kind) for kind in PATTERNS})
    checked = [_valid(F.col(f"_at_{kind}"), kind) for kind in KINDS]
    return rows.select(*keep, "_text", F.concat(*checked).alias("_spans"))


def words_of(text: Column) -> Column:
    """The distinct words of a text."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(1)))


def _surroundings(span: Column, reach: int) -> Column:
    """The text within ``reach`` characters of a span, without cut words."""
    first = F.greatest(span["start"] - reach, F.lit(0))
    before = F.substring("_text", first + 1, span["start"] - first)
    after = F.substring("_text", span["end"] + 1, F.lit(reach))
    before = F.when(first > 0, F.regexp_replace(before, rf"^{IN_WORD}++", "")).otherwise(before)
    after = F.when(F.length("_text") > span["end"] + reach, F.regexp_replace(after, rf"(?<!{IN_WORD}){IN_WORD}++$", "")).otherwise(after)
    return F.concat_ws("\n", before, after)


def _least_hash(words: Column, seed: int) -> Column:
    """The least hash of the neighbouring words of a passage: two passages agree
    in it as often as they share such pairs."""
    return F.array_min(F.transform(words, lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.lit(seed))))


def revealing_names(docs: DataFrame, share: float = 0.8, least_documents: int = 3, reach: int = 100) -> DataFrame:
    """``name``: words that disclose a protected value.

    A word discloses a value if it carries at least ``share`` of its
    information and stands within ``reach`` characters of it in at least
    ``least_documents`` documents.  Words not as often capitalised inside
    a sentence there need as many passages that differ, since copies
    of a text, slightly changed or not, make all its words look revealing; and
    ``docs`` must hold ``ORDINARY`` times the documents with the value.
    """
    near = F.transform("_spans", lambda s: F.struct(s["value"].alias("value"), _surroundings(s, reach).alias("passage")))
    found = with_spans(docs, []).filter(F.size("_spans") > 0).select(F.monotonically_increasing_id().alias("row"), F.explode(near).alias("near"))
    found = stored(found.select("row", "near.*"), "near-personal-data")
    total = docs.count()
    # One passage for each document and value, then equal ones together.
    joined = found.groupBy("row", "value").agg(F.array_join(F.array_sort(F.collect_list("passage")), "\n").alias("passage"))
    passages = joined.groupBy("value", "passage").agg(F.count("*").alias("documents"))
    values = passages.groupBy("value").agg(F.sum("documents").alias("of_value"))
    named = F.regexp_extract_all("passage", F.lit(NAME_PATTERN), F.lit(0))
    passages = passages.withColumns({"named": named, "words": F.regexp_extract_all("passage", F.lit(WORD_PATTERN), F.lit(1))})
    sketches = [f"sketch_{i}" for i in range(SKETCHES)]
    passages = passages.withColumns({name: _least_hash(F.col("words"), i) for i, name in enumerate(sketches)})
    words = passages.select("value", "documents", "named", *sketches, F.explode(F.array_distinct("words")).alias("name"))
    pairs = words.filter(F.col("name").rlike(r"\p{L}")).groupBy("value", "name").agg(
        F.sum("documents").alias("both"), F.count("*").alias("passages"), F.sum(F.when(F.array_contains("named", F.col("name")), F.col("documents"))).alias("named"),
        (sum(F.approx_count_distinct(name, 0.1) for name in sketches) / SKETCHES).alias("different"),
    )
    pairs = pairs.join(values, "value")
    differ = (F.col("different") > least_documents - 0.3) & (F.col("different") >= F.col("passages") / 4)
    enough = differ & (F.col("of_value") * ORDINARY <= total)
    candidate = (F.coalesce("named", F.lit(0)) >= least_documents) | enough
    pairs = stored(pairs.filter((F.col("both") >= least_documents) & (F.col("of_value") < total) & candidate), "names-near-personal-data")
    names = _held_words(docs, pairs.select("name").distinct()).groupBy("name").agg(F.count("*").alias("of_name"))
    disclosed = F.log(total * F.col("both") / (F.col("of_value") * F.col("of_name")))
    carried = F.log(total / F.col("of_value"))
    return stored(pairs.join(names, "name").filter(disclosed >= share * carried).select("name").distinct(), "revealing-names")


def _held_words(docs: DataFrame, names: DataFrame) -> DataFrame:
    """``name, _id``: which of the names each document holds, anywhere."""
    return docs.select(F.col("doc_id").alias("_id"), F.explode(words_of(F.col("text"))).alias("name")).join(names, "name")


def with_all_spans(docs: DataFrame, keep: list[str], share: float, least_documents: int) -> DataFrame:
    """``with_spans`` and ``_all``, which adds every occurrence of a revealing
    name outside the other spans."""
    names = revealing_names(docs, share, least_documents)
    hidden = stored(_held_words(docs, names).groupBy("_id").agg(F.collect_set("name").alias("_hidden")), "names-to-hide")
    rows = with_spans(docs.join(hidden, F.col("doc_id") == F.col("_id"), "left"), [*keep, "_hidden"])
    rows = rows.withColumn("_pattern", _occurrences(F.col("_hidden")))
    rows = rows.withColumn("_found", F.coalesce(F.regexp_extract_all("_text", F.col("_pattern"), F.lit(0)), F.array()))
    rows = rows.withColumn("_between", F.when(F.size("_found") > 0, F.split("_text", F.col("_pattern"))))
    rows = rows.withColumn("_names", located(F.col("_found"), F.col("_between"), NAME))
    apart = lambda name: ~F.exists("_spans", lambda s: (s["start"] < name["end"]) & (s["end"] > name["start"]))
    return rows.withColumn("_all", F.concat("_spans", F.filter("_names", apart)))


def _occurrences(names: Column) -> Column:
    """A pattern for the names as whole words.  Names without spaces around
    them are pairs of characters that may overlap; their stretches join up."""
    first, second = (lambda name, i=i: F.substring(name, i, 1) for i in (1, 2))
    pair = lambda name: F.concat(first(name), F.lit("(?="), second(name), F.lit(")|(?<="), first(name), F.lit(")"), second(name))
    word = lambda name: F.concat(F.lit(f"(?<!{IN_WORD})"), name, F.lit(f"(?!{IN_WORD})"))
    each = F.transform(F.array_sort(names), lambda name: F.when(name.rlike(f"^{UNSPACED}"), pair(name)).otherwise(word(name)))
    return F.when(F.size(names) > 0, F.concat(F.lit("(?:"), F.array_join(each, "|"), F.lit(")+")))


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_personal_data(docs: DataFrame, share: float = 0.8, least_documents: int = 3) -> DataFrame:
    """``doc_id``, the number of spans of each kind, ``base_spans`` and
    ``spans`` for each row of ``docs``.

    Spans are ``kind:start:end`` in code points, end exclusive, by kind and
    start, comma-joined; ``spans`` adds the revealing names.  A null text is
    empty; rows that repeat an id share their revealing names; other columns
    are ignored.
    """
    found = with_all_spans(docs, ["doc_id"], share, least_documents)
    counts = [_count(F.col("_spans"), kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, joined_spans(F.col("_spans")).alias("base_spans"), joined_spans(F.col("_all")).alias("spans"))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with ``[KIND]`` in place of each span; of overlapping spans the
    first names the whole stretch."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def replace(done: Column, span: Column) -> Column:
        before = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        mark = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        parts = F.when(span["start"] >= done["at"], F.concat(done["parts"], F.array(before, mark))).otherwise(done["parts"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), parts.alias("parts"))

    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    join_up = lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(by_start, start, replace, join_up)).otherwise(text)


def remove_personal_data(docs: DataFrame, share: float = 0.8, least_documents: int = 3) -> DataFrame:
    """``docs`` with personal data and revealing names replaced in ``text``.

    All rows and columns stay; ``n_chars``, where present, follows the text.
    Null texts stay null.
    """
    clean = with_all_spans(docs, docs.columns, share, least_documents)
    clean = clean.withColumn("text", redacted(F.col("text"), F.col("_all")))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(*docs.columns)
