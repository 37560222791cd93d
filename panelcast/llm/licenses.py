"""Find licence notices in texts with ordered signature rules.

A cheap test picks the texts that can hold a notice at all. In those, each
rule whose keyword occurs is matched, giving intervals of characters. A match
that lies inside a match of the same or a better tier is suppressed, so
"GNU General Public License, version 3" yields ``gpl-3.0`` alone. Everything
is a DataFrame expression on one row, so nothing is shuffled.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.license_rules import BETWEEN_WORDS, signature_rules
from panelcast.llm.tables import read_text_table

# Characters of words: ASCII letters and digits and everything outside ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Phrases that always give their label, compared word by word.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
STEM = "licen"
TIER_CONFIDENCE = {1: 1.0, 2: 0.8, 3: 0.4}
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _may_hold_notice(lowered: Column) -> Column:
    """True for every text in which a base phrase or a rule can match.

    Most patterns need the stem "licen" outside their optional groups, the
    others need their keyword. Its words may stand on different lines, so they
    are matched with gaps, but only where the longest of them occurs.
    """
    needs_stem = lambda pattern: STEM in re.sub(r"\([^()]*\)\?", "", pattern)
    keywords = {keyword for _, _, keyword, pattern in signature_rules() if not needs_stem(pattern)} - {"cc"} | {"cc by"}
    found = F.contains(lowered, F.lit(STEM))
    for keyword in sorted(k for k in keywords if not any(o != k and o in k for o in {*keywords, STEM})):
        words = keyword.split()
        held = F.contains(lowered, F.lit(max(words, key=len)))
        found = found | (held & lowered.rlike(BETWEEN_WORDS.join(words)) if len(words) > 1 else held)
    return found


def _phrase_places(words: Column) -> Column:
    """Array of ``(start, label)`` for every place where a base phrase's words stand in a row."""
    def at(w: Column, i: Column) -> Column:
        case = None
        for phrase, label in BASE_PHRASES.items():
            first, *rest = phrase.split()
            hit = w == first
            for k, word in enumerate(rest, 1):
                hit = hit & (F.get(words, i + k) == word)
            place = F.struct(i.cast("long").alias("start"), F.lit(label).alias("label"))
            case = F.when(hit, place) if case is None else case.when(hit, place)
        return case
    return F.filter(F.transform(words, at), lambda p: p.isNotNull())


def _rules_by_keyword() -> Column:
    """Array of ``(keyword, rules)``, so each keyword is looked for once."""
    groups: dict[str, list[Column]] = {}
    for i, (label, tier, keyword, pattern) in enumerate(signature_rules()):
        groups.setdefault(keyword, []).append(F.struct(
            F.lit(i).alias("rule"), F.lit(label).alias("label"), F.lit(tier).alias("tier"),
            F.lit(pattern).alias("pattern")))
    return F.array(*[F.struct(F.lit(k).alias("keyword"), F.array(*rules).alias("rules")) for k, rules in groups.items()])


_MATCH = "struct<start:int,neg_end:int,tier:int,rule:int,label:string>"


def _matches(lowered: Column, rule: Column) -> Column:
    """Intervals of one rule's matches: the text is cut at the matches, and lengths are summed."""
    found = F.regexp_extract_all(lowered, rule["pattern"], F.lit(0))
    pieces = F.split(lowered, rule["pattern"], -1)

    def add(acc: Column, pair: Column) -> Column:
        start = acc["at"] + F.length(pair["piece"])
        end = start + F.length(pair["match"])
        match = F.struct(start.alias("start"), (-end).alias("neg_end"), rule["tier"].alias("tier"),
                         rule["rule"].alias("rule"), rule["label"].alias("label"))
        return F.struct(end.alias("at"), F.concat(acc["out"], F.array(match)).cast(f"array<{_MATCH}>").alias("out"))

    pairs = F.zip_with(F.slice(pieces, 1, F.size(found)), found,
                       lambda p, m: F.struct(p.alias("piece"), m.alias("match")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_MATCH}>").alias("out"))
    return F.aggregate(pairs, start, add, lambda acc: acc["out"])


def _unsuppressed(matches: Column) -> Column:
    """Matches not inside another match of the same or a better tier.

    In order of start (longest first) every container comes before what it
    contains, so the furthest end seen in each tier decides, in one pass.
    """
    def step(acc: Column, m: Column) -> Column:
        end = -m["neg_end"]
        reach = F.when(m["tier"] == 1, acc["e1"]).when(m["tier"] == 2, F.greatest(acc["e1"], acc["e2"])) \
            .otherwise(F.greatest(acc["e1"], acc["e2"], acc["e3"]))
        ends = [F.when(m["tier"] == t, F.greatest(acc[f"e{t}"], end)).otherwise(acc[f"e{t}"]).alias(f"e{t}")
                for t in (1, 2, 3)]
        kept = F.when(reach >= end, acc["kept"]).otherwise(F.concat(acc["kept"], F.array(m)))
        return F.struct(*ends, kept.cast(f"array<{_MATCH}>").alias("kept"))

    start = F.struct(*[F.lit(-1).alias(f"e{t}") for t in (1, 2, 3)], F.array().cast(f"array<{_MATCH}>").alias("kept"))
    return F.aggregate(F.array_sort(matches), start, step, lambda acc: acc["kept"])


def scan_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add licence findings to every row of ``docs``.

    Columns added: ``n_words``; ``phrase_places`` (array of word position and
    label for each base phrase); ``license_matches`` (array of ``start``,
    ``end`` in characters, ``tier`` and ``label`` that survive suppression).
    A null text counts as empty: no words and empty arrays. Columns of these
    names in ``docs`` are replaced; other columns pass through.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    none = F.array().cast(f"array<{_MATCH}>")
    out = docs.withColumn("n_words", F.regexp_count(text, F.lit(WORD)).cast("long"))
    out = out.withColumn("_plain", F.lower(text))  # a column of its own, so it is computed once
    out = out.withColumn("_lowered", F.when(_may_hold_notice(F.col("_plain")), F.translate(text, UPPER, LOWER)))
    out = out.withColumn("_words", F.when(F.col("_lowered").isNotNull(),
                                          F.regexp_extract_all(F.col("_lowered"), F.lit(WORD), F.lit(0)))
                         .otherwise(F.array().cast("array<string>")))
    out = out.withColumn("phrase_places", _phrase_places(F.col("_words")))
    # The text with single blanks is the variable of a lambda, so it is computed once and not for each keyword.
    spaced = F.array(F.regexp_replace("_lowered", BETWEEN_WORDS, " "))
    present = F.flatten(F.transform(spaced, lambda s: F.filter(_rules_by_keyword(), lambda g: F.contains(s, g["keyword"]))))
    rules = F.flatten(F.transform(present, lambda g: g["rules"]))
    found = F.flatten(F.transform(rules, lambda r: _matches(F.col("_lowered"), r)))
    out = out.withColumn("_found", F.when(F.col("_lowered").isNotNull(), found).otherwise(none))
    out = out.withColumn("license_matches", F.transform(_unsuppressed(F.col("_found")), lambda m: F.struct(
        m["start"].alias("start"), (-m["neg_end"]).alias("end"), m["tier"].alias("tier"), m["label"].alias("label"))))
    return out.drop("_plain", "_lowered", "_words", "_found")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document, with the places of the base phrases.

    ``score`` is the confidence of the best match: 1 for an exact licence and
    version, 0.8 for a named licence, 0.4 for a hint, 0 for none.
    """
    docs = read_text_table(spark, data_dir, "documents").select("doc_id", "text")
    found = scan_licenses(docs).drop("text")
    places, matches = F.col("phrase_places"), F.col("license_matches")
    starts = F.transform(places, lambda p: p["start"])
    base = F.array_distinct(F.transform(places, lambda p: p["label"]))
    method = F.transform(matches, lambda m: m["label"])
    confidence = F.transform(matches, lambda m: F.when(m["tier"] == 1, TIER_CONFIDENCE[1])
                             .when(m["tier"] == 2, TIER_CONFIDENCE[2]).otherwise(TIER_CONFIDENCE[3]))
    return found.select(
        "doc_id", "n_words",
        F.size(places).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(F.concat(base, method))), ",").alias("labels"),
        F.greatest(F.coalesce(F.array_max(confidence), F.lit(0.0)),
                   F.when(F.size(places) > 0, TIER_CONFIDENCE[2]).otherwise(0.0)).alias("score"))
